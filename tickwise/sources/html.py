"""HTML tables of fetched pages as rows.

Each page is parsed on the executors with the standard library's event-driven
``html.parser`` inside ``mapInPandas``; pages are independent, so the work
spreads over however many partitions the pages table has.  Parsing emits, per
``<table>`` in document order, one marker row for its header (``row_idx`` −1,
``cells`` equal to the header) and one row per later ``<tr>``.  Cell text has
entities decoded and tags removed, and is returned untrimmed.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_ROWS = "page_id bigint, table_idx int, row_idx int, header array<string>, cells array<string>"
HEADER_ROW = -1


class _Tables(HTMLParser):
    """Collects the rows of every ``<table>``: a list of tables, each a list of rows of cell texts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self._open: list[list[list[str]]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell))
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None and self._open:
            self._open[-1].append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._close_row()
            rows: list[list[str]] = []
            self.tables.append(rows)
            self._open.append(rows)
        elif tag == "tr" and self._open:
            self._close_row()
            self._row = []
        elif tag in ("td", "th") and self._open:
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table" and self._open:
            self._close_row()
            self._open.pop()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def parse_tables(html: str) -> list[list[list[str]]]:
    """Every table of a page as rows of cell texts."""
    parser = _Tables()
    parser.feed(html)
    parser.close()
    return parser.tables


def _page_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out: dict[str, list] = {"page_id": [], "table_idx": [], "row_idx": [], "header": [], "cells": []}
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            if html is None:
                continue
            for t, rows in enumerate(parse_tables(html)):
                header = rows[0] if rows else []
                for r, cells in enumerate([header, *rows[1:]], start=HEADER_ROW):
                    out["page_id"].append(int(page_id))
                    out["table_idx"].append(t)
                    out["row_idx"].append(r)
                    out["header"].append(header)
                    out["cells"].append(cells)
        if out["page_id"]:
            yield pd.DataFrame(out)


def table_rows(pages: DataFrame) -> DataFrame:
    """All table rows of all pages, header marker rows included."""
    return pages.select("page_id", "html").mapInPandas(_page_rows, TABLE_ROWS)


def trim_cells(cells: Column) -> Column:
    """Each cell trimmed of surrounding white space (Unicode-aware)."""
    return F.transform(cells, lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))


def extract_html_tables(pages: DataFrame) -> DataFrame:
    """One row per table row after the header, with trimmed header and cell texts."""
    rows = table_rows(pages).where(F.col("row_idx") >= 0)
    return rows.select(
        "page_id", "table_idx", "row_idx", trim_cells(F.col("header")).alias("header"), trim_cells(F.col("cells")).alias("cells")
    )
