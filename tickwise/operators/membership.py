"""Index membership from fetched constituent pages, and its merge into the registry.

Each index publishes its members in a differently shaped table; a parsing
rule per index picks the member table and the symbol and name columns from
the header cells.  All of it is column expressions over the parsed table
rows, evaluated for every page at once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exprs import ntz
from tickwise.sources.html import HEADER_ROW, table_rows, trim_cells

_WS = r"(?U)^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _WS, "")


@dataclass(frozen=True)
class IndexRule:
    """How one index's pages list their members.

    ``pick`` chooses the member table: the first whose trimmed header has a cell
    satisfying it, else table ``fallback`` (``None``: always ``fallback``).
    Symbol and name columns are the first header names present, in order.
    """

    index_symbol: str
    fallback: int
    pick: object  # a function Column -> Column over one header cell, or None
    symbol_columns: tuple[str, ...]
    name_columns: tuple[str, ...]
    dot_to_dash: bool
    ns_suffix: bool
    extra_columns: tuple[tuple[str, str], ...] = ()


# Parsing rules of the three indices: benchmark composite, tech 100 and fifty.
COMPOSITE = IndexRule("^QXC", 0, None, ("Symbol",), ("Security",), True, False, (("sector", "GICS Sector"),))
TECH100 = IndexRule(
    "^QNT", 3, lambda h: F.lower(h).isin("ticker", "symbol"),
    ("Ticker", "Symbol", "ticker", "symbol"), ("Company", "Security", "company", "security"), True, False,
)
FIFTY = IndexRule(
    "^QIN", 1, lambda h: F.lower(h).contains("symbol") | F.lower(h).contains("company"),
    ("Symbol", "symbol", "NSE Symbol"), ("Company name", "Company", "company"), False, True,
)
RULES = (COMPOSITE, TECH100, FIFTY)


def _first_position(header: Column, names: tuple[str, ...]) -> Column:
    """1-based position of the first of ``names`` present in ``header``, else NULL."""
    return F.coalesce(*[F.nullif(F.array_position(header, n), F.lit(0)) for n in names], F.lit(None).cast("bigint"))


def constituents(pages: DataFrame, rule: IndexRule, parsed: DataFrame | None = None) -> DataFrame:
    """Members on each of ``rule``'s pages: ``page_id, symbol, name`` (plus extra columns).

    Symbols are trimmed (and ``.`` mapped to ``-`` or ``.NS`` appended, per
    rule); blank and ``nan`` symbols are dropped; the first row wins for a
    symbol repeated on a page.
    """
    pages = pages.where(F.col("index_symbol") == rule.index_symbol)
    rows = parsed if parsed is not None else table_rows(pages)
    rows = rows.join(pages.select("page_id"), "page_id", "left_semi").withColumn("header", trim_cells(F.col("header")))
    headers = rows.where(F.col("row_idx") == HEADER_ROW).select("page_id", "table_idx", "header")
    if rule.pick is None:
        chosen = headers.select("page_id").distinct().withColumn("table_idx", F.lit(rule.fallback))
    else:
        matches = F.exists("header", rule.pick)
        chosen = headers.groupBy("page_id").agg(
            F.coalesce(F.min(F.when(matches, F.col("table_idx"))), F.lit(rule.fallback)).alias("table_idx")
        )
    body = rows.where(F.col("row_idx") >= 0).join(chosen, ["page_id", "table_idx"], "left_semi")
    sym_pos = _first_position(F.col("header"), rule.symbol_columns)
    name_pos = _first_position(F.col("header"), rule.name_columns)
    symbol = _strip(F.try_element_at("cells", sym_pos.cast("int")))
    if rule.dot_to_dash:
        symbol = F.translate(symbol, ".", "-")
    extras = [
        F.try_element_at("cells", _first_position(F.col("header"), (col,)).cast("int")).alias(out)
        for out, col in rule.extra_columns
    ]
    picked = body.select(
        "page_id",
        "row_idx",
        symbol.alias("symbol"),
        F.try_element_at("cells", name_pos.cast("int")).alias("name"),
        *extras,
    ).where(F.col("symbol").isNotNull() & (F.col("symbol") != "") & (F.lower("symbol") != "nan"))
    if rule.ns_suffix:
        picked = picked.withColumn(
            "symbol", F.when(F.col("symbol").endswith(".NS"), F.col("symbol")).otherwise(F.concat("symbol", F.lit(".NS")))
        )
    fields = ["name", *[out for out, _ in rule.extra_columns]]
    first = picked.groupBy("page_id", "symbol").agg(F.min_by(F.struct(*fields), "row_idx").alias("r"))
    return first.select("page_id", "symbol", *[F.col(f"r.{f}").alias(f) for f in fields])


def all_members(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Distinct (index_symbol, symbol, name, rule order) over every page of the three indices.

    Pass the parsed table rows (``sources.html.table_rows``), stored once, so
    the three rules share one parse of the pages.
    """
    parsed = parsed if parsed is not None else table_rows(pages)
    parts = []
    for order, rule in enumerate(RULES):
        c = constituents(pages, rule, parsed)
        parts.append(
            c.join(pages.select("page_id", "fetched_at"), "page_id")
            .select(F.lit(rule.index_symbol).alias("index_symbol"), "symbol", "name", F.lit(order).alias("rule_order"),
                    "fetched_at", "page_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # One name per (index, symbol): the one on its latest page.
    return out.groupBy("index_symbol", "symbol").agg(
        F.max_by(F.struct("name", "rule_order"), F.struct("fetched_at", "page_id")).alias("m")
    ).select("index_symbol", "symbol", "m.name", "m.rule_order")


def upsert_index_constituents(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Membership merge on (index, stock): incoming pairs overwrite weight and both dates; others stay."""
    new = incoming.select("index_symbol", "stock_symbol").distinct().select(
        "index_symbol",
        "stock_symbol",
        F.lit(None).cast("decimal(8,4)").alias("weight"),
        F.lit(None).cast("date").alias("added_date"),
        F.lit(None).cast("date").alias("removed_date"),
    )
    kept = stored.dropDuplicates(["index_symbol", "stock_symbol"]).join(new, ["index_symbol", "stock_symbol"], "left_anti")
    return kept.unionByName(new)


def membership_edits(members: DataFrame, index_names: DataFrame, now: dt.datetime) -> DataFrame:
    """Registry ``add`` edits for the indices and their members, in rule order.

    Indices register as active ``index`` rows on exchange ``INDEX``; members as
    active stocks on ``NSE`` (``.NS`` symbols) or ``US``.  A symbol in several
    indices takes the row of the later index.
    """
    stamp = ntz(now)
    idx = index_names.select(
        stamp.alias("edited_at"),
        F.col("rule_order").cast("long").alias("edit_id"),
        F.lit("add").alias("action"),
        F.col("index_symbol").alias("symbol"),
        "name",
        F.lit("index").alias("instrument_type"),
        F.lit("INDEX").alias("exchange"),
        F.lit(True).alias("is_active"),
    )
    stocks = members.select(
        stamp.alias("edited_at"),
        (F.col("rule_order") + 100).cast("long").alias("edit_id"),
        F.lit("add").alias("action"),
        "symbol",
        F.coalesce("name", F.lit("")).alias("name"),
        F.lit("stock").alias("instrument_type"),
        F.when(F.col("symbol").endswith(".NS"), "NSE").otherwise("US").alias("exchange"),
        F.lit(True).alias("is_active"),
    )
    return idx.unionByName(stocks)


def members_by_page(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every member on every page of the three indices: index_symbol, page_id, symbol."""
    parts = [constituents(pages, rule, parsed).select(F.lit(rule.index_symbol).alias("index_symbol"), "page_id", "symbol") for rule in RULES]
    return parts[0].union(parts[1]).union(parts[2])


def membership_stays(members: DataFrame) -> DataFrame:
    """When each stock joined and left each index, from the members found on each fetch date.

    ``members`` has index_symbol, stock_symbol and date.  A stay is a run of
    successive fetches of an index that all have the stock; it ends with the
    index's next fetch, or not yet (NULL).
    """
    members = members.distinct()
    in_index = Window.partitionBy("index_symbol").orderBy("date")  # a row for each fetch date of an index
    fetches = members.select("index_symbol", "date").distinct()
    fetches = fetches.select("index_symbol", "date", F.row_number().over(in_index).alias("_n"), F.lead("date").over(in_index).alias("_next"))
    of_stock = Window.partitionBy("index_symbol", "stock_symbol").orderBy("date")
    runs = members.join(fetches, ["index_symbol", "date"]).withColumn("_run", F.col("_n") - F.row_number().over(of_stock))
    stays = runs.groupBy("index_symbol", "stock_symbol", "_run").agg(
        F.min("date").alias("added_date"), F.max_by("_next", "date").alias("removed_date")
    )
    return stays.drop("_run")


def latest_sectors(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """The sector of each member of the composite index, from the latest page that lists it; blank ones are left out."""
    found = constituents(pages, COMPOSITE, parsed).join(pages.select("page_id", "fetched_at"), "page_id")
    latest = found.groupBy("symbol").agg(F.max_by(F.struct(_strip(F.col("sector")).alias("sector")), F.struct("fetched_at", "page_id")).alias("m"))
    return latest.select("symbol", "m.sector").where("sector <> ''")
