"""Jobs over the marts: the staging table, the marts themselves and their signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import marts, signals
from tickwise.plans import layers, sql

CROSS_COLUMNS = ["symbol", "date", "timestamp", "type", "desc", "is_bullish"]


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.clean(spark, data_dir)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.pct_change(layers.clean(spark, data_dir))


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.daily(spark, data_dir)


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sma(layers.close_only(spark, data_dir))


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.ema(layers.close_only(spark, data_dir))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.indicators(spark, data_dir)


def daily_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_pct_change(layers.daily(spark, data_dir))


def crossovers(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Golden and death crosses on the rounded indicator mart within ``[start, end]``."""
    return signals.crossovers(layers.indicators(spark, data_dir), start, end).select(*CROSS_COLUMNS)


def recent_crossovers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return signals.recent_crossovers(signals.crossovers(layers.indicators(spark, data_dir)), n)


def trend_signals(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return signals.trend_signals(layers.indicators(spark, data_dir), start, end)


def ma_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.ma_signal(layers.indicators(spark, data_dir))


def candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.candle_direction(layers.stored(spark, data_dir, ["open", "close"]))


# Reference SQL (DuckDB) for the jobs above, over the landed tables.
CROSS_EVENTS = """
diffs AS (
  SELECT *, sma_20 - sma_50 AS d1, lag(sma_20 - sma_50) OVER w AS p1,
            ema_50 - ema_200 AS d2, lag(ema_50 - ema_200) OVER w AS p2
  FROM indicators WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)),
events AS (
  SELECT symbol, timestamp, close, 'Golden Cross (SMA 20/50)' AS type, 'SMA 20 crossed above SMA 50 at ' AS pre,
         TRUE AS is_bullish, 0 AS pair_order FROM diffs WHERE d1 > 0 AND p1 <= 0
  UNION ALL
  SELECT symbol, timestamp, close, 'Death Cross (SMA 20/50)', 'SMA 20 crossed below SMA 50 at ', FALSE, 0
  FROM diffs WHERE d1 < 0 AND p1 >= 0
  UNION ALL
  SELECT symbol, timestamp, close, 'Golden Cross (EMA 50/200)', 'EMA 50 crossed above EMA 200 at ', TRUE, 1
  FROM diffs WHERE d2 > 0 AND p2 <= 0
  UNION ALL
  SELECT symbol, timestamp, close, 'Death Cross (EMA 50/200)', 'EMA 50 crossed below EMA 200 at ', FALSE, 1
  FROM diffs WHERE d2 < 0 AND p2 >= 0),
crosses AS (
  SELECT symbol, strftime(timestamp, '%Y-%m-%d') AS date, timestamp, type,
         pre || printf('%.2f', """ + sql.rnd("close", 2) + """) AS "desc", is_bullish, pair_order
  FROM events)"""

CLEAN_PRICES_SQL = sql.with_ctes(*sql.BASE, body="SELECT * FROM clean")

PCT_CHANGE_SQL = sql.with_ctes(
    *sql.BASE,
    body="SELECT *, " + sql.rnd("(close - lag(close) OVER w) / lag(close) OVER w * 100", 2)
    + " AS pct_change FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)",
)

DAILY_PRICES_SQL = sql.with_ctes(*sql.WITH_DAILY, body="SELECT * FROM daily")

SMA_SQL = sql.with_ctes(
    *sql.BASE, sql.INDICATOR_CTES[0], body="SELECT symbol, timestamp, close, sma_20, sma_50 FROM numbered"
)

EMA_SQL = sql.with_ctes(
    *sql.BASE, *sql.INDICATOR_CTES[:2],
    body="SELECT n.symbol, n.timestamp, n.close, e.ema_50, e.ema_200 FROM numbered n JOIN averages e USING (symbol, rn)",
)

TECHNICAL_INDICATORS_SQL = sql.with_ctes(*sql.WITH_INDICATORS, body="SELECT * FROM indicators")

DAILY_PCT_CHANGE_SQL = sql.with_ctes(
    *sql.WITH_DAILY,
    body="SELECT symbol, date, daily_open, daily_close, "
    + sql.rnd("(daily_close - daily_open) / nullif(daily_open, 0) * 100", 2)
    + " AS pct_change_daily FROM daily",
)

CROSSOVERS_SQL = sql.with_ctes(
    *sql.WITH_INDICATORS, CROSS_EVENTS,
    body="SELECT symbol, date, timestamp, type, \"desc\", is_bullish FROM crosses",
)

RECENT_CROSSOVERS_SQL = sql.with_ctes(
    *sql.WITH_INDICATORS, CROSS_EVENTS,
    body="""SELECT symbol, rank, date, timestamp, type, "desc", is_bullish FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, pair_order) AS INTEGER) AS rank
  FROM crosses) WHERE rank <= 15""",
)

TREND_SIGNALS_SQL = sql.with_ctes(
    *sql.WITH_INDICATORS,
    body="""SELECT symbol, timestamp, sma_20 - sma_50 AS sma_diff,
  CASE WHEN sma_20 - sma_50 IS NULL THEN 'No Data' WHEN sma_20 - sma_50 > 0 THEN 'Bullish' ELSE 'Bearish' END AS sma_signal,
  ema_50 - ema_200 AS ema_diff,
  CASE WHEN ema_50 - ema_200 IS NULL THEN 'No Data' WHEN ema_50 - ema_200 > 0 THEN 'Bullish' ELSE 'Bearish' END AS ema_signal,
  CASE WHEN close - ema_200 IS NULL THEN 'No Data' WHEN close - ema_200 > 0 THEN 'Bull Market' ELSE 'Bear Market' END AS trend,
  (close - ema_200) / nullif(ema_200, 0) * 100 AS pct_vs_ema200
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS rn FROM indicators) WHERE rn = 1""",
)

MA_SIGNAL_SQL = sql.with_ctes(
    *sql.WITH_INDICATORS,
    body="""SELECT symbol, timestamp, close, sma_20, sma_50,
  CASE WHEN sma_20 > sma_50 THEN 'Bullish' WHEN sma_20 < sma_50 THEN 'Bearish' ELSE 'Neutral' END AS signal
FROM indicators""",
)

CANDLE_DIRECTION_SQL = sql.with_ctes(
    *sql.BASE,
    body="SELECT symbol, timestamp, open, close, CASE WHEN close >= open THEN 'up' ELSE 'down' END AS direction FROM stored",
)
