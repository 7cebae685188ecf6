"""Reference SQL (DuckDB dialect) for the layers, used to test the Spark jobs.

Each job module keeps the SQL of what it computes next to its code; this
module holds the shared building blocks: the stored bars, clean bars, the
daily mart and the indicator mart, written independently of the Spark plans
(row_number dedupe, a recursive EMA) so the comparison is meaningful.
The SQL reads the landed tables as views named after them.
"""

from __future__ import annotations

from tickwise.functions import exprs


def rnd(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding with the same noise allowance as the Spark helper."""
    scale = f"{10 ** digits}.0"
    scaled = f"(abs({expr}) * {scale})"
    excess = f"{scaled} * {exprs.NOISE} + {exprs.LEAST_NOISE}" if exprs.NOISE_ALLOWANCE else "0.0"
    return f"(sign({expr}) * floor({scaled} + 0.5 + {excess}) / {scale} + 0.0)"


def running_average(share: float) -> str:
    """Exponential average of ``close`` in the order of ``rn``, seeded with the first close."""
    weight = f"CASE WHEN rn = 1 THEN 1.0 ELSE {share} END"
    total = f"sum({weight} * close * pow(1 - {share}, -rn)) OVER (PARTITION BY symbol ORDER BY rn)"
    return f"pow(1 - {share}, rn) * {total}"


def nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def vol_long(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE CAST(trunc({expr}) AS BIGINT) END)"


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def stored_cte(name: str = "stored", feed: str = "daily_feed", where: str = "TRUE") -> str:
    return f"""{name} AS (
  SELECT symbol, timestamp,
         {nan_null('open')} AS open, {nan_null('high')} AS high, {nan_null('low')} AS low,
         {nan_null('close')} AS close, {vol_long('volume')} AS volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timestamp
                                     ORDER BY fetched_at DESC, row_seq DESC) AS rn_
        FROM {feed} WHERE {where}) WHERE rn_ = 1)"""


def merged_cte(name: str = "merged", feed: str = "daily_feed") -> str:
    """Latest good delivery per key: rows with a NaN volume are rejected first."""
    return stored_cte(name, feed, "NOT isnan(volume) OR volume IS NULL")


CLEAN_CTE = "clean AS (SELECT * FROM stored WHERE close > 0)"

DAILY_CTE = """daily AS (
  SELECT symbol, CAST(timestamp AS DATE) AS date, min(open) AS daily_open, max(high) AS daily_high,
         min(low) AS daily_low, max(close) AS daily_close, CAST(sum(volume) AS BIGINT) AS daily_volume
  FROM clean GROUP BY 1, 2)"""

INDICATOR_CTES = [
    """numbered AS (
  SELECT symbol, timestamp, close,
         avg(close) OVER (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
         avg(close) OVER (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sma_50,
         row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS rn
  FROM clean)""",
    # With falling weights q^0, q^1, ... an average is a running sum of close / q^rn, scaled back by q^rn.
    f"""averages AS (
  SELECT symbol, rn, {running_average(0.03921568627)} AS ema_50, {running_average(0.009950248756)} AS ema_200
  FROM numbered)""",
    f"""indicators AS (
  SELECT n.symbol, n.timestamp, n.close, {rnd('n.sma_20', 4)} AS sma_20, {rnd('n.sma_50', 4)} AS sma_50,
         {rnd('e.ema_50', 4)} AS ema_50, {rnd('e.ema_200', 4)} AS ema_200
  FROM numbered n JOIN averages e USING (symbol, rn))""",
]

BASE = [stored_cte(), CLEAN_CTE]
WITH_DAILY = [*BASE, DAILY_CTE]
WITH_INDICATORS = [*BASE, *INDICATOR_CTES]
