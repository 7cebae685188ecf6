"""Parsing constituent pages.  The pages below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tickwise.operators import membership as M
from tickwise.sources import html

PAGE_COMPOSITE = """<html><body><p>intro &amp; text</p>
<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th></tr>
<tr><td> BRK.B </td><td> Berk &amp; Co </td><td>Fin</td></tr>
<tr><td><a href="x">AAPL</a></td><td>Apple</td><td>Tech</td></tr>
<tr><td>nan</td><td>Gone</td><td>X</td></tr>
<tr><td></td><td>Blank</td><td>X</td></tr>
<tr><td>AAPL</td><td>Apple again</td><td>Tech</td></tr>
</table>
<table><tr><th>Date</th></tr></table>
</body></html>"""

PAGE_TECH = """<table><tr><th>Key</th></tr><tr><td>a</td></tr></table>
<table><tr><td>Name</td><td>ticker</td></tr></table>
<table><tr><th>Company</th><th>Ticker</th></tr><tr><td>Late</td><td>ZZZ</td></tr></table>
<table><tr><th>Security</th><th>Symbol</th></tr><tr><td>Fourth</td><td>QQQ</td></tr></table>"""

PAGE_TECH_FALLBACK = """<table><tr><th>A</th></tr></table><table><tr><th>B</th></tr></table>
<table><tr><th>C</th></tr></table>
<table><tr><th>Company</th><th>Ticker</th></tr><tr><td>One &amp; Two</td><td>ab.c</td></tr><tr><td>x</td><td>NaN</td></tr></table>"""

PAGE_FIFTY = """<table><tr><th>Links</th></tr><tr><td>m</td></tr></table>
<table><tr><th>Company name</th><th>Symbol</th></tr>
<tr><td>Tata</td><td>TCS</td></tr><tr><td>Infy</td><td>INFY.NS</td></tr><tr><td>n</td><td> nan </td></tr></table>"""

PAGE_NO_TABLE = "<html><body><p>no tables here</p></body></html>"


def _pages(spark):
    t = dt.datetime(2024, 12, 1)
    rows = [
        (1, "^QXC", "u1", t, PAGE_COMPOSITE),
        (2, "^QNT", "u2", t, PAGE_TECH),
        (3, "^QNT", "u3", t, PAGE_TECH_FALLBACK),
        (4, "^QIN", "u4", t, PAGE_FIFTY),
        (5, "^QXC", "u5", t, PAGE_NO_TABLE),
    ]
    return spark.createDataFrame(rows, "page_id long, index_symbol string, url string, fetched_at timestamp_ntz, html string")


def test_parser_decodes_entities_and_drops_tags():
    tables = html.parse_tables(PAGE_COMPOSITE)
    assert len(tables) == 2
    assert tables[0][1] == [" BRK.B ", " Berk & Co ", "Fin"]
    assert tables[0][2][0] == "AAPL"
    assert tables[1] == [["Date"]]


def test_extract_rows(spark):
    rows = html.extract_html_tables(_pages(spark)).where("page_id = 1").orderBy("table_idx", "row_idx").collect()
    assert [(r.table_idx, r.row_idx) for r in rows] == [(0, i) for i in range(5)]
    assert rows[0].header == ["Symbol", "Security", "GICS Sector"]
    assert rows[0].cells == ["BRK.B", "Berk & Co", "Fin"]
    assert html.extract_html_tables(_pages(spark)).where("page_id = 5").count() == 0


def test_composite(spark):
    got = {(r.symbol, r.name, r.sector) for r in M.constituents(_pages(spark), M.COMPOSITE).collect()}
    assert got == {("BRK-B", " Berk & Co ", "Fin"), ("AAPL", "Apple", "Tech")}


def test_tech100_picks_first_ticker_table_or_the_fourth(spark):
    got = {(r.page_id, r.symbol, r.name) for r in M.constituents(_pages(spark), M.TECH100).collect()}
    # Page 2: the second table matches (header cell "ticker") but has no rows.
    # Page 3: no table has a ticker or symbol header, so the fourth is used.
    assert got == {(3, "ab-c", "One & Two")}


def test_fifty_appends_suffix(spark):
    got = {(r.symbol, r.name) for r in M.constituents(_pages(spark), M.FIFTY).collect()}
    assert got == {("TCS.NS", "Tata"), ("INFY.NS", "Infy")}


def test_membership_merge_keeps_leavers(spark):
    stored = spark.createDataFrame(
        [("^QXC", "OLD", 1.5, None, None), ("^QXC", "AAPL", 2.0, dt.date(2020, 1, 1), None)],
        "index_symbol string, stock_symbol string, weight double, added_date date, removed_date date",
    ).selectExpr("index_symbol", "stock_symbol", "CAST(weight AS DECIMAL(8,4)) AS weight", "added_date", "removed_date")
    incoming = spark.createDataFrame([("^QXC", "AAPL"), ("^QXC", "NEW")], "index_symbol string, stock_symbol string")
    got = {(r.stock_symbol, r.weight is None, r.added_date) for r in M.upsert_index_constituents(stored, incoming).collect()}
    assert got == {("OLD", False, None), ("AAPL", True, None), ("NEW", True, None)}
