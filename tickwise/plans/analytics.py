"""Analytics jobs over the daily mart, with their default date ranges.

The default window is the 90 days ending 2024-12-31, both ends inclusive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import analytics as A
from tickwise.operators import marts
from tickwise.plans import layers, sql
from tickwise.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)
START_90 = AS_OF - dt.timedelta(days=90)
YEAR_START, YEAR_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def members_of(spark: SparkSession, data_dir: str, index_symbol: str) -> DataFrame:
    m = read_table(spark, data_dir, "index_members")
    return m.where(F.col("index_symbol") == index_symbol).select(F.col("stock_symbol").alias("symbol"))


def daily_returns(spark: SparkSession, data_dir: str, start=START_90, end=AS_OF) -> DataFrame:
    return A.daily_returns(layers.daily(spark, data_dir), start, end)


def cumulative_returns(spark: SparkSession, data_dir: str, start=START_90, end=AS_OF) -> DataFrame:
    return A.cumulative_returns(layers.daily(spark, data_dir), start, end)


def rolling_volatility(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    return A.rolling_volatility(daily_returns(spark, data_dir, start, end))


def volatility(spark: SparkSession, data_dir: str, start=START_90, end=AS_OF) -> DataFrame:
    return A.volatility(daily_returns(spark, data_dir, start, end))


def volume_spikes(spark: SparkSession, data_dir: str, start=START_90, end=AS_OF) -> DataFrame:
    return A.volume_spikes(layers.daily(spark, data_dir), start, end)


def recent_volume_spikes(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    return A.recent_volume_spikes(volume_spikes(spark, data_dir), n)


def return_correlation(spark: SparkSession, data_dir: str, index_symbol: str = "^QNT",
                       start=YEAR_START, end=YEAR_END) -> DataFrame:
    returns = daily_returns(spark, data_dir, start, end)
    return A.return_correlation(returns, members_of(spark, data_dir, index_symbol))


def returns_pivot(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                  index_symbol: str = "^QNT", start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Date × symbol return matrix; columns are ``symbols`` or the index's members.

    The member list is a dimension (one row per member) and is the only thing
    brought to the driver, to name the pivot columns; a member without returns
    in range gets an all-NULL column.
    """
    returns = daily_returns(spark, data_dir, start, end)
    if symbols is None:
        members = members_of(spark, data_dir, index_symbol).distinct()
        symbols = sorted(r["symbol"] for r in members.collect())
    return A.returns_pivot(returns.where(F.col("symbol").isin(symbols)), symbols)


def trailing_performance(spark: SparkSession, data_dir: str, start=START_90, end=AS_OF) -> DataFrame:
    return A.trailing_performance(layers.daily(spark, data_dir), start, end)


def period_summary(spark: SparkSession, data_dir: str, start="2024-01-01", end="2025-01-01") -> DataFrame:
    return A.period_summary(layers.stored(spark, data_dir, ["high", "low", "close"]), start, end)


def period_kpis(spark: SparkSession, data_dir: str, start=START_90, end=AS_OF) -> DataFrame:
    return A.period_kpis(layers.daily(spark, data_dir), start, end)


def top_performers(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    pct = marts.daily_pct_change(layers.daily(spark, data_dir))
    return A.top_performers(pct, as_of - dt.timedelta(days=days))


def weekly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = layers.daily(spark, data_dir)
    return A.weekly_volatility(daily, marts.daily_pct_change(daily))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_performance(layers.daily(spark, data_dir))


def trend_detection(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return A.trend_detection(layers.daily(spark, data_dir), as_of)


def pair_correlation(spark: SparkSession, data_dir: str, index_symbol: str = "^QNT", as_of=AS_OF,
                     days: int = 90) -> DataFrame:
    pct = marts.daily_pct_change(layers.daily(spark, data_dir))
    pct = pct.where(F.col("date") > F.lit(as_of - dt.timedelta(days=days)))
    return A.pair_correlation(pct, members_of(spark, data_dir, index_symbol))


# Reference SQL (DuckDB) for the jobs above with their defaults.
def _returns_cte(start: dt.date, end: dt.date) -> str:
    return f"""returns AS (
  SELECT symbol, date, daily_close, daily_close / lag(daily_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return
  FROM daily WHERE date BETWEEN DATE '{start}' AND DATE '{end}')"""


RET_90 = [*sql.WITH_DAILY, _returns_cte(START_90, AS_OF)]
RET_YEAR = [*sql.WITH_DAILY, _returns_cte(YEAR_START, YEAR_END)]
PCT_CTE = ("pct AS (SELECT symbol, date, daily_open, daily_close, daily_volume, "
           + sql.rnd("(daily_close - daily_open) / nullif(daily_open, 0) * 100", 2) + " AS pct_change_daily FROM daily)")

DAILY_RETURNS_SQL = sql.with_ctes(*RET_90, body="SELECT * FROM returns")

CUMULATIVE_RETURNS_SQL = sql.with_ctes(
    *sql.WITH_DAILY,
    body=f"""SELECT symbol, date, daily_close,
  (daily_close / first_value(daily_close) OVER (PARTITION BY symbol ORDER BY date) - 1) * 100 AS cumulative_return
FROM daily WHERE date BETWEEN DATE '{START_90}' AND DATE '{AS_OF}'""",
)

ROLLING_VOLATILITY_SQL = sql.with_ctes(
    *RET_YEAR,
    body="""SELECT symbol, date, rolling_vol FROM (
  SELECT symbol, date, stddev_samp(daily_return) OVER w * 100 * sqrt(252) AS rolling_vol, count(daily_return) OVER w AS n
  FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
WHERE n = 20""",
)

VOLATILITY_SQL = sql.with_ctes(
    *RET_90,
    body=f"""SELECT symbol, {sql.rnd('stddev_samp(daily_return) * 100', 3)} AS daily_vol,
  {sql.rnd('stddev_samp(daily_return) * 100 * sqrt(252)', 2)} AS annual_vol
FROM returns GROUP BY symbol HAVING count(*) >= 2""",
)

_SPIKES_CTE = f"""spikes AS (
  SELECT symbol, date, daily_volume AS volume, avg_v AS avg_volume, daily_volume / avg_v AS ratio,
    'Volume spike of ' || format('{{:,}}', daily_volume) || ' shares (' || printf('%.1f', {sql.rnd('daily_volume / avg_v', 1)})
    || 'x the period average of ' || format('{{:,}}', CAST(floor(avg_v) AS BIGINT)) || ')' AS "desc"
  FROM (SELECT *, count(*) OVER w AS n, avg(daily_volume) OVER w AS avg_v, stddev_samp(daily_volume) OVER w AS sd
        FROM daily WHERE date BETWEEN DATE '{START_90}' AND DATE '{AS_OF}' WINDOW w AS (PARTITION BY symbol))
  WHERE n >= 10 AND daily_volume > avg_v + 2 * sd)"""

VOLUME_SPIKES_SQL = sql.with_ctes(*sql.WITH_DAILY, _SPIKES_CTE, body="SELECT * FROM spikes")

RECENT_VOLUME_SPIKES_SQL = sql.with_ctes(
    *sql.WITH_DAILY, _SPIKES_CTE,
    body="""SELECT CAST(row_number() OVER (ORDER BY date DESC, symbol) AS INTEGER) AS rank, symbol, date, volume, ratio
FROM spikes ORDER BY date DESC, symbol LIMIT 12""",
)

RETURN_CORRELATION_SQL = sql.with_ctes(
    *RET_YEAR,
    """syms AS (SELECT DISTINCT symbol FROM returns WHERE symbol IN
  (SELECT stock_symbol FROM index_members WHERE index_symbol = '^QNT'))""",
    """pairs AS (
  SELECT x.symbol AS symbol_a, y.symbol AS symbol_b,
    CASE WHEN count(*) FILTER (WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL) < 2
           OR stddev_samp(a.daily_return) FILTER (WHERE b.daily_return IS NOT NULL) = 0
           OR stddev_samp(b.daily_return) FILTER (WHERE a.daily_return IS NOT NULL) = 0 THEN NULL
         ELSE corr(a.daily_return, b.daily_return) END AS c
  FROM syms x CROSS JOIN syms y JOIN returns a ON a.symbol = x.symbol
  LEFT JOIN returns b ON b.symbol = y.symbol AND b.date = a.date
  GROUP BY 1, 2)""",
    body=f"""SELECT symbol_a, symbol_b, {sql.rnd('c', 4)} AS corr FROM pairs
WHERE (SELECT count(*) FROM syms) >= 2""",
)

TRAILING_PERFORMANCE_SQL = sql.with_ctes(
    *sql.WITH_DAILY,
    f"""r AS (SELECT *, max(date) OVER (PARTITION BY symbol) AS latest FROM daily
          WHERE date BETWEEN DATE '{START_90}' AND DATE '{AS_OF}')""",
    """b AS (SELECT symbol, arg_max(date, date) FILTER (WHERE date <= latest - INTERVAL 7 DAY) AS bd,
                 min(date) AS fd, max(date) AS ld FROM r GROUP BY symbol)""",
    body="""SELECT b.symbol, b.ld AS latest_date, coalesce(b.bd, b.fd) AS base_date,
  CASE WHEN b.bd IS NOT NULL THEN '7-Day Performance' ELSE 'Period Performance' END AS label,
  (l.daily_close - s.daily_close) / s.daily_close * 100 AS pct_change, l.daily_close - s.daily_close AS abs_change
FROM b JOIN r l ON l.symbol = b.symbol AND l.date = b.ld
       JOIN r s ON s.symbol = b.symbol AND s.date = coalesce(b.bd, b.fd)""",
)

PERIOD_SUMMARY_SQL = sql.with_ctes(
    *sql.BASE,
    """p AS (SELECT * FROM stored WHERE timestamp >= TIMESTAMP '2024-01-01' AND timestamp < TIMESTAMP '2025-01-01')""",
    """f AS (SELECT symbol, arg_min(close, timestamp) FILTER (WHERE close IS NOT NULL) AS fc,
                 arg_max(close, timestamp) FILTER (WHERE close IS NOT NULL) AS lc,
                 count(close) AS n, max(high) AS hi, min(low) AS lo FROM p GROUP BY symbol)""",
    body="""SELECT symbol, lc AS latest_close, lc - fc AS change,
  CASE WHEN fc = 0 THEN 0.0 ELSE (lc - fc) / fc * 100 END AS pct_change, hi AS period_high, lo AS period_low
FROM f WHERE n > 0""",
)

PERIOD_KPIS_SQL = sql.with_ctes(
    *sql.WITH_DAILY,
    body=f"""SELECT symbol, arg_max(daily_close, date) AS latest_close, max(daily_high) AS period_high,
  min(daily_low) AS period_low, CAST(trunc(avg(daily_volume)) AS BIGINT) AS avg_volume
FROM daily WHERE date BETWEEN DATE '{START_90}' AND DATE '{AS_OF}' GROUP BY symbol""",
)

TOP_PERFORMERS_SQL = sql.with_ctes(
    *sql.WITH_DAILY, PCT_CTE,
    body=f"""SELECT CAST(row_number() OVER (ORDER BY pct_change_daily DESC, symbol, date) AS INTEGER) AS rank,
  symbol, date, daily_close, pct_change_daily
FROM pct WHERE date >= DATE '{AS_OF - dt.timedelta(days=30)}' AND pct_change_daily IS NOT NULL
ORDER BY pct_change_daily DESC, symbol, date LIMIT 10""",
)

WEEKLY_VOLATILITY_SQL = sql.with_ctes(
    *sql.WITH_DAILY, PCT_CTE,
    body="""SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS days,
  stddev_samp(pct_change_daily) AS volatility, avg(daily_volume) AS avg_volume
FROM pct GROUP BY 1, 2""",
)

MONTHLY_PERFORMANCE_SQL = sql.with_ctes(
    *sql.WITH_DAILY,
    body=f"""SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, arg_min_null(daily_open, date) AS month_open,
  arg_max(daily_close, date) AS month_close, min(daily_low) AS month_low, max(daily_high) AS month_high,
  {sql.rnd('sum(daily_volume) / 1e6', 2)} AS volume_m
FROM daily GROUP BY 1, 2""",
)

TREND_DETECTION_SQL = sql.with_ctes(
    *sql.WITH_DAILY,
    body=f"""SELECT symbol, ma_20, ma_50, CASE WHEN ma_20 > ma_50 THEN 'Uptrend' ELSE 'Downtrend' END AS trend FROM (
  SELECT symbol,
    avg(daily_close) FILTER (WHERE date > DATE '{AS_OF}' - INTERVAL 20 DAY AND date <= DATE '{AS_OF}') AS ma_20,
    avg(daily_close) FILTER (WHERE date > DATE '{AS_OF}' - INTERVAL 50 DAY AND date <= DATE '{AS_OF}') AS ma_50
  FROM daily GROUP BY symbol)""",
)

PAIR_CORRELATION_SQL = sql.with_ctes(
    *sql.WITH_DAILY, PCT_CTE,
    f"""m AS (SELECT * FROM pct WHERE date > DATE '{AS_OF - dt.timedelta(days=90)}'
          AND symbol IN (SELECT stock_symbol FROM index_members WHERE index_symbol = '^QNT'))""",
    body="""SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
  count(*) FILTER (WHERE a.pct_change_daily IS NOT NULL AND b.pct_change_daily IS NOT NULL) AS days,
  CASE WHEN count(*) FILTER (WHERE a.pct_change_daily IS NOT NULL AND b.pct_change_daily IS NOT NULL) < 2
         OR stddev_samp(a.pct_change_daily) FILTER (WHERE b.pct_change_daily IS NOT NULL) = 0
         OR stddev_samp(b.pct_change_daily) FILTER (WHERE a.pct_change_daily IS NOT NULL) = 0 THEN NULL
       ELSE corr(a.pct_change_daily, b.pct_change_daily) END AS corr
FROM m a JOIN m b ON a.date = b.date AND a.symbol < b.symbol GROUP BY 1, 2""",
)
