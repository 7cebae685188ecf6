"""Browsing jobs over the stored prices and the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import explore as E
from tickwise.operators.signals import date_range
from tickwise.plans import layers, sql

AS_OF = dt.date(2024, 12, 31)


def stock_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = layers.registry(spark, data_dir)
    return reg.where(F.col("instrument_type") == "stock").select("symbol")


def filter_prices(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    """Stored bars of ``symbols`` (default: every registered stock) in an inclusive date range."""
    if symbols is None:
        symbols = stock_symbols(spark, data_dir)
    return E.filter_prices(layers.stored(spark, data_dir), symbols, start, end)


def recent_prices(spark: SparkSession, data_dir: str, as_of=AS_OF, days_back: int = 7, symbols=None) -> DataFrame:
    return E.recent_prices(layers.stored(spark, data_dir), as_of, days_back, symbols)


def filter_marts(spark: SparkSession, data_dir: str, mart: str = "daily", symbols=None,
                 start=AS_OF - dt.timedelta(days=90), end=AS_OF) -> DataFrame:
    """Slice the daily (default) or indicator mart by symbols and inclusive dates."""
    if mart == "daily":
        rows = date_range(layers.daily(spark, data_dir), start, end, F.col("date"))
    elif mart == "indicators":
        rows = date_range(layers.indicators(spark, data_dir), start, end)
    else:
        raise ValueError(f"unknown mart {mart!r}")
    return E.by_symbols(rows, symbols)


def browse_prices(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None,
                  max_rows: int = 500) -> DataFrame:
    return E.browse_prices(filter_prices(spark, data_dir, symbols, start, end), max_rows)


def latest_prices(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return E.latest_prices(layers.stored(spark, data_dir), n)


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.latest_bar(layers.stored(spark, data_dir, ["high", "low", "close", "volume"]))


def price_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.price_table_stats(layers.stored(spark, data_dir, []))


def distinct_symbols(spark: SparkSession, data_dir: str, source: str = "raw") -> DataFrame:
    """Distinct symbols of the stored bars (``raw``), the daily mart or the indicator mart.

    Every delivered key is a stored bar, so the raw symbols come straight from
    the feed with a partial distinct, without deduplicating the bars first.
    """
    if source == "raw":
        return E.distinct_symbols(layers.daily_feed(spark, data_dir).where(F.col("timestamp").isNotNull()))
    tables = {"daily": layers.daily, "indicators": layers.indicators}
    return E.distinct_symbols(tables[source](spark, data_dir))


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.describe_prices(layers.stored(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.latest_snapshot(layers.daily(spark, data_dir))


def price_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.price_range_stats(layers.daily(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above with their defaults.
_STOCK_BARS = "SELECT * FROM stored WHERE symbol IN (SELECT symbol FROM instrument_registry WHERE instrument_type = 'stock')"

FILTER_PRICES_SQL = sql.with_ctes(*sql.BASE, body=_STOCK_BARS)

RECENT_PRICES_SQL = sql.with_ctes(*sql.BASE, body="SELECT * FROM stored WHERE timestamp >= TIMESTAMP '2024-12-24'")

FILTER_MARTS_SQL = sql.with_ctes(
    *sql.WITH_DAILY, body="SELECT * FROM daily WHERE date BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'"
)

BROWSE_PRICES_SQL = sql.with_ctes(
    *sql.BASE,
    f"f AS ({_STOCK_BARS})",
    body=f"""SELECT CAST(row_number() OVER (ORDER BY symbol, timestamp DESC) AS INTEGER) AS rn, symbol,
  strftime(timestamp, '%Y-%m-%d') AS date,
  printf('%.4f', {sql.rnd('open', 4)}) AS open, printf('%.4f', {sql.rnd('high', 4)}) AS high,
  printf('%.4f', {sql.rnd('low', 4)}) AS low, printf('%.4f', {sql.rnd('close', 4)}) AS close,
  volume, (SELECT count(*) FROM f) AS total
FROM f ORDER BY symbol, timestamp DESC LIMIT 500""",
)

LATEST_PRICES_SQL = sql.with_ctes(
    *sql.BASE,
    body="""SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS INTEGER) AS rank
  FROM stored) WHERE rank <= 100""",
)

LATEST_BAR_SQL = sql.with_ctes(
    *sql.BASE,
    body="""SELECT symbol, timestamp, close, high, low, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rn FROM stored) WHERE rn = 1""",
)

PRICE_TABLE_STATS_SQL = sql.with_ctes(
    *sql.BASE,
    body="""SELECT count(*) AS row_count, count(DISTINCT symbol) AS symbols, CAST(min(timestamp) AS DATE) AS earliest,
  CAST(max(timestamp) AS DATE) AS latest FROM stored""",
)

DISTINCT_SYMBOLS_SQL = sql.with_ctes(
    *sql.BASE,
    body="""SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS rn, symbol
FROM (SELECT DISTINCT symbol FROM stored)""",
)

_LONG = " UNION ALL ".join(
    f"SELECT symbol, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM stored" for c in E.OHLCV
)

DESCRIBE_PRICES_SQL = sql.with_ctes(
    *sql.BASE,
    f"long AS ({_LONG})",
    body=f"""SELECT symbol, "column", count(value) AS count, {sql.rnd('avg(value)', 4)} AS mean,
  {sql.rnd('stddev_samp(value)', 4)} AS std, {sql.rnd('min(value)', 4)} AS min,
  {sql.rnd('quantile_cont(value, 0.25)', 4)} AS p25, {sql.rnd('quantile_cont(value, 0.5)', 4)} AS p50,
  {sql.rnd('quantile_cont(value, 0.75)', 4)} AS p75, {sql.rnd('max(value)', 4)} AS max
FROM long GROUP BY 1, 2""",
)

LATEST_SNAPSHOT_SQL = sql.with_ctes(
    *sql.WITH_DAILY,
    body=f"""SELECT symbol, date, {sql.rnd('daily_open', 2)} AS daily_open, {sql.rnd('daily_high', 2)} AS daily_high,
  {sql.rnd('daily_low', 2)} AS daily_low, {sql.rnd('daily_close', 2)} AS daily_close, daily_volume
FROM daily WHERE date = (SELECT max(date) FROM daily)""",
)

PRICE_RANGE_STATS_SQL = sql.with_ctes(
    *sql.WITH_DAILY,
    body=f"""SELECT symbol, count(daily_close) AS data_points, min(daily_close) AS min_price, max(daily_close) AS max_price,
  {sql.rnd('stddev_samp(daily_close)', 2)} AS volatility_stddev FROM daily GROUP BY symbol""",
)
