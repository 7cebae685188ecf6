"""Stored tables and deliveries on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.exprs import round_half_away
from tickwise.functions.ranking import number_by_symbol
from tickwise.operators.analytics import return_correlation
from tickwise.operators.store import VersionedTable
from tickwise.plans import loads
from tickwise.plans.warehouse import Warehouse
from tickwise.sources.tables import SCHEMAS
from tickwise.streaming.ingest import process_batch


def no_requests(spark):
    return spark.createDataFrame([], SCHEMAS["fetch_requests"])


def feed(spark, symbol, volume=100.0, seq=1):
    day = dt.datetime(2024, 3, 4)
    row = {"row_seq": seq, "batch_id": seq, "symbol": symbol, "timestamp": day, "fetched_at": day, "volume": volume}
    row |= {c: 5.0 for c in ("open", "high", "low", "close", "adj_close", "dividends")}
    schema = SCHEMAS["daily_feed"]
    return spark.createDataFrame([tuple(row[c] for c in schema.fieldNames())], schema)


def symbols(table):
    return {r["symbol"] for r in table.read().collect()}


def test_different_deliveries_both_land(spark):
    wh = Warehouse.fresh(spark, "test")
    for symbol in "AB":
        loads.merge_feed(wh.prices, feed(spark, symbol))
    assert symbols(wh.prices) == {"A", "B"}


def test_two_streams_into_one_warehouse(spark):
    wh = Warehouse.fresh(spark, "test")
    for symbol in "ABB":  # the last is a replay
        process_batch(wh, feed(spark, symbol), 0, no_requests(spark), now=dt.datetime(2024, 3, 5))
    assert symbols(wh.prices) == {"A", "B"}
    assert sorted(r["symbol"] for r in wh.log.read().collect()) == ["A", "B"]


def test_missing_volume_is_logged_as_stored(spark):
    wh = Warehouse.fresh(spark, "test")
    process_batch(wh, feed(spark, "A", None), 0, no_requests(spark), now=dt.datetime(2024, 3, 5))
    assert [(r["status"], r["rows_ingested"]) for r in wh.log.read().collect()] == [("success", 1)]


def test_rounding_keeps_whole_numbers(spark):
    values = [155159660.0, 12345678.0, 1e11, -7.0, 1.00005, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_away("v", 4)).collect()]
    assert got == [155159660.0, 12345678.0, 1e11, -7.0, 1.0001, -2.5]


def test_numbers_follow_binary_order(spark):
    names = ["B", "AB", "A", "ABC", "ABB", "^I", "é", "", None, "AA", "a"]
    df = spark.createDataFrame([(n,) for n in names], "symbol string").repartition(3)
    got = {r["symbol"]: r["n"] for r in number_by_symbol(df, "n").collect()}
    assert got == {n: i for i, n in enumerate(sorted(names, key=lambda n: (n is not None, (n or "").encode())), 1)}


def test_empty_table_takes_rows_later(spark):
    table = VersionedTable(spark, Warehouse.fresh(spark, "test").path("names"), SCHEMAS["index_members"])
    table.write(table.read())
    one = spark.createDataFrame([("^I", "A", None, None, None)], SCHEMAS["index_members"])
    assert table.write(one).count() == 1
    assert table.version() == 2 and table.read().count() == 1


def test_members_without_common_dates_have_rows(spark):
    rows = [("A", dt.date(2024, 1, d), d / 100) for d in (1, 2, 3)] + [("B", dt.date(2024, 2, d), d / 100) for d in (1, 2, 3)]
    returns = spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    got = {(r[0], r[1]): r[2] for r in return_correlation(returns, returns.select("symbol")).collect()}
    assert got == {("A", "A"): 1.0, ("B", "B"): 1.0, ("A", "B"): None, ("B", "A"): None}


def test_exported_symbols_keep_spaces(spark, tmp_path):
    path = str(tmp_path / "csv")
    spark.createDataFrame([(" A ",)], "symbol string").write.options(header=True, **loads.SPACES_KEPT).csv(path)
    back = spark.read.schema("symbol string").options(header=True, **loads.SPACES_KEPT).csv(path)
    assert back.select(F.col("symbol")).first()[0] == " A "
