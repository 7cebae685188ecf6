"""Momentum mart, stored trading signals, a test of crossover signals on history, volatility forecasts, and gaps to load again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import analytics as A
from tickwise.operators import forecast as V
from tickwise.operators import momentum as M
from tickwise.operators import quality as Q
from tickwise.operators import signals
from tickwise.plans import layers, sql
from tickwise.plans.signals import CROSS_EVENTS
from tickwise.plans.warehouse import Warehouse

BENCHMARK = "^QXC"


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI, MACD with its signal line, and Bollinger Bands of every clean bar."""
    return M.momentum_indicators(layers.close_only(spark, data_dir))


def trading_signals(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every buy and sell signal of average crosses, RSI and MACD, stored as a table that each run replaces."""
    wh = warehouse or Warehouse.fresh(spark, "trading-signals")
    crosses = signals.crossovers(layers.indicators(spark, data_dir))
    crosses = crosses.select("symbol", "timestamp", F.col("type").alias("signal_type"), "close", "is_bullish")
    found = crosses.unionByName(M.momentum_signals(momentum_indicators(spark, data_dir)))
    return wh.mart("trading_signals").write(found)


def crossover_backtest(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Trades that follow the SMA 20/50 crosses, and what the benchmark did meanwhile."""
    events = signals.crossovers(layers.indicators(spark, data_dir)).where("pair_order = 0")
    return M.crossover_trades(events, layers.close_only(spark, data_dir), benchmark)


def volatility_forecast(spark: SparkSession, data_dir: str, split: dt.date = dt.date(2024, 1, 1), warehouse: Warehouse | None = None,
                        train: bool = True) -> DataFrame:
    """Each symbol's expected volatility over its next 20 trading days, for every date from ``split`` on, and what it came to.

    The model learns from what was known before ``split`` and is stored as the
    table ``volatility_model``; with ``train`` off, the stored one is used.
    """
    wh = warehouse or Warehouse.fresh(spark, "volatility")
    # Training and forecasts both read the history: its windows are computed once.
    history = wh.mart("volatility_history").write(V.volatility_history(A.daily_returns(layers.daily(spark, data_dir))))
    models = wh.mart("volatility_model")
    if train:
        model = V.train_volatility(history, split)
        models.write(spark.createDataFrame([(model.intercept, model.weights, model.trained_before)], V.VolatilityModel.SCHEMA))
    model = V.VolatilityModel(**models.read().first().asDict())
    later = history.where(F.col("date") >= F.lit(split))
    return later.select("symbol", "date", model.forecast().alias("forecast_vol"), "actual_vol")


def backfill_plan(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1), benchmark: str = BENCHMARK) -> DataFrame:
    """Date ranges to request again, as active symbols lack their bars."""
    return Q.missing_ranges(layers.registry(spark, data_dir), layers.close_only(spark, data_dir), as_of, benchmark)


# Reference SQL (DuckDB) for the jobs above with their defaults.
def _average(value: str, share: str, first: int = 1) -> str:
    weight = f"CASE WHEN rn = {first} THEN 1.0 ELSE {share} END * pow(1 - {share}, {first} - rn)"
    return f"pow(1 - {share}, rn - {first}) * sum(CASE WHEN rn >= {first} THEN {weight} * {value} END) OVER (PARTITION BY symbol ORDER BY rn)"


_MOMENTUM = [
    """moves AS (SELECT symbol, timestamp, close, row_number() OVER w AS rn, close - lag(close) OVER w AS d
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))""",
    """firsts AS (SELECT *, avg(greatest(d, 0)) OVER w AS up, avg(greatest(-d, 0)) OVER w AS down
  FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY rn ROWS 13 PRECEDING))""",
    f"""lines AS (SELECT *, {_average('CASE WHEN rn = 15 THEN up ELSE greatest(d, 0) END', '(1 / 14.0::DOUBLE)', 15)} AS g,
  {_average('CASE WHEN rn = 15 THEN down ELSE greatest(-d, 0) END', '(1 / 14.0::DOUBLE)', 15)} AS l,
  {_average('close', '(2 / 13.0::DOUBLE)')} - {_average('close', '(2 / 27.0::DOUBLE)')} AS m,
  avg(close) OVER w AS mid, stddev_pop(close) OVER w AS dev
  FROM firsts WINDOW w AS (PARTITION BY symbol ORDER BY rn ROWS 19 PRECEDING))""",
    f"signalled AS (SELECT *, {_average('m', '(2 / 10.0::DOUBLE)')} AS s FROM lines)",
    f"""momentum AS (SELECT symbol, timestamp, close, {sql.rnd('(100 * g / nullif(g + l, 0))', 4)} AS rsi_14,
  {sql.rnd('m', 4)} AS macd, {sql.rnd('s', 4)} AS macd_signal, {sql.rnd('(m - s)', 4)} AS macd_hist,
  CASE WHEN rn >= 20 THEN {sql.rnd('(mid + 2 * dev)', 4)} END AS bb_upper,
  CASE WHEN rn >= 20 THEN {sql.rnd('(mid - 2 * dev)', 4)} END AS bb_lower FROM signalled)""",
]

MOMENTUM_INDICATORS_SQL = sql.with_ctes(*sql.BASE, *_MOMENTUM, body="SELECT * FROM momentum")

TRADING_SIGNALS_SQL = sql.with_ctes(
    *sql.WITH_INDICATORS, CROSS_EVENTS, *_MOMENTUM,
    """steps AS (SELECT *, lag(rsi_14) OVER w AS r0, lag(macd_hist) OVER w AS h0
  FROM momentum WINDOW w AS (PARTITION BY symbol ORDER BY timestamp))""",
    body="""SELECT symbol, timestamp, type AS signal_type, close, is_bullish FROM events
UNION ALL SELECT symbol, timestamp, 'RSI Overbought', close, FALSE FROM steps WHERE rsi_14 > 70 AND r0 <= 70
UNION ALL SELECT symbol, timestamp, 'RSI Oversold', close, TRUE FROM steps WHERE rsi_14 < 30 AND r0 >= 30
UNION ALL SELECT symbol, timestamp, 'MACD Bullish', close, TRUE FROM steps WHERE macd_hist > 0 AND h0 <= 0
UNION ALL SELECT symbol, timestamp, 'MACD Bearish', close, FALSE FROM steps WHERE macd_hist < 0 AND h0 >= 0""",
)

CROSSOVER_BACKTEST_SQL = sql.with_ctes(
    *sql.WITH_INDICATORS, CROSS_EVENTS,
    "sells AS (SELECT symbol, timestamp, close FROM events WHERE type = 'Death Cross (SMA 20/50)')",
    """buys AS (SELECT e.symbol, e.timestamp, e.close, min(s.timestamp) AS sold FROM events e
  LEFT JOIN sells s ON s.symbol = e.symbol AND s.timestamp > e.timestamp
  WHERE e.type = 'Golden Cross (SMA 20/50)' GROUP BY ALL)""",
    """trades AS (SELECT symbol, min(timestamp) AS entry_time, arg_min(close, timestamp) AS entry_close, sold
  FROM buys GROUP BY symbol, sold)""",
    "ends AS (SELECT symbol, max(timestamp) AS final FROM clean GROUP BY symbol)",
    """valued AS (SELECT t.symbol, entry_time, entry_close, c.timestamp AS exit_time, c.close AS exit_close, sold IS NULL AS is_open
  FROM trades t JOIN ends USING (symbol) JOIN clean c ON c.symbol = t.symbol AND c.timestamp = coalesce(sold, final))""",
    "market AS (SELECT timestamp AS at, close AS level FROM clean WHERE symbol = '^QXC')",
    body="""SELECT v.*, (exit_close / entry_close - 1) * 100 AS return_pct, (b.level / a.level - 1) * 100 AS benchmark_pct
FROM valued v ASOF LEFT JOIN market a ON v.entry_time >= a.at ASOF LEFT JOIN market b ON v.exit_time >= b.at""",
)

BACKFILL_PLAN_SQL = sql.with_ctes(
    *sql.BASE,
    "has AS (SELECT DISTINCT symbol, CAST(timestamp AS DATE) AS date FROM clean)",
    """wanted AS (SELECT r.symbol, r.instrument_type, coalesce(min(date), DATE '2024-01-01') AS since
  FROM instrument_registry r LEFT JOIN has USING (symbol) WHERE is_active GROUP BY 1, 2)""",
    "days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '1990-01-01', DATE '2025-01-01', INTERVAL 1 DAY))",
    """expected AS (SELECT w.symbol, d.date, h.symbol IS NOT NULL AS there FROM wanted w JOIN days d ON d.date >= w.since
  LEFT JOIN has h ON h.symbol = w.symbol AND h.date = d.date
  WHERE instrument_type = 'crypto' OR d.date IN (SELECT date FROM has WHERE symbol = '^QXC'))""",
    "runs AS (SELECT *, count(*) FILTER (WHERE there) OVER (PARTITION BY symbol ORDER BY date) AS run FROM expected)",
    body="""SELECT symbol, min(date) AS start_date, CAST(max(date) + 1 AS DATE) AS end_date, count(*) AS days
FROM runs WHERE NOT there GROUP BY symbol, run""",
)
