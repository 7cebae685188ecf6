"""Trading signals read off the indicator mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exprs import date_text, fixed_text, series_window

# (label, fast column, slow column, fast name, slow name); list order is the
# tie-break when one bar carries two events.
CROSS_PAIRS = [
    ("SMA 20/50", "sma_20", "sma_50", "SMA 20", "SMA 50"),
    ("EMA 50/200", "ema_50", "ema_200", "EMA 50", "EMA 200"),
]


def date_range(df: DataFrame, start: dt.date | str | None, end: dt.date | str | None,
               col: Column | None = None) -> DataFrame:
    """Rows whose date (of ``timestamp`` unless ``col`` is given) lies in ``[start, end]``."""
    d = F.to_date("timestamp") if col is None else col
    if start is not None:
        df = df.where(d >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(d <= F.lit(end).cast("date"))
    return df


def crossovers(indicators: DataFrame, start=None, end=None) -> DataFrame:
    """Golden and death crosses of SMA 20/50 and EMA 50/200 within ``[start, end]``.

    The previous difference is taken after the date filter, so the first row in
    range never fires.  A bar may yield two events (one per pair).
    """
    w = series_window()
    rows = date_range(indicators, start, end)
    for _, fast, slow, _, _ in CROSS_PAIRS:
        d = F.col(fast) - F.col(slow)
        rows = rows.withColumn(f"_d_{fast}", d).withColumn(f"_p_{fast}", F.lag(d).over(w))
    events = []
    price = fixed_text("close", 2)
    for order, (label, fast, slow, fast_name, slow_name) in enumerate(CROSS_PAIRS):
        d, p = F.col(f"_d_{fast}"), F.col(f"_p_{fast}")
        golden = d.isNotNull() & p.isNotNull() & (d > 0) & (p <= 0)
        death = d.isNotNull() & p.isNotNull() & (d < 0) & (p >= 0)

        def event(kind: str, verb: str, bullish: bool) -> Column:
            return F.struct(
                F.lit(f"{kind} Cross ({label})").alias("type"),
                F.concat(F.lit(f"{fast_name} crossed {verb} {slow_name} at "), price).alias("desc"),
                F.lit(bullish).alias("is_bullish"),
                F.lit(order).alias("pair_order"),
            )

        events.append(
            F.when(golden, event("Golden", "above", True)).when(death, event("Death", "below", False))
        )
    exploded = rows.select("symbol", "timestamp", "close", F.explode(F.array_compact(F.array(*events))).alias("e"))
    return exploded.select(
        "symbol",
        date_text("timestamp").alias("date"),
        "timestamp",
        "e.type",
        "e.desc",
        "e.is_bullish",
        "e.pair_order",
        "close",
    )


def recent_crossovers(events: DataFrame, n: int = 15) -> DataFrame:
    """Newest ``n`` events per symbol: newest first, SMA pair before EMA pair on one bar."""
    w = Window.partitionBy("symbol").orderBy(F.desc("timestamp"), F.asc("pair_order"))
    return (
        events.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("symbol", "rank", "date", "timestamp", "type", "desc", "is_bullish")
    )


def _bull_bear(diff: Column) -> Column:
    return F.when(diff.isNull(), "No Data").when(diff > 0, "Bullish").otherwise("Bearish")


def trend_signals(indicators: DataFrame, start=None, end=None) -> DataFrame:
    """Signals on each symbol's latest indicator row within ``[start, end]``."""
    rows = date_range(indicators, start, end)
    latest = rows.groupBy("symbol").agg(
        F.max_by(F.struct("timestamp", "close", "sma_20", "sma_50", "ema_50", "ema_200"), "timestamp").alias("r")
    ).select("symbol", "r.*")
    sma_diff = F.col("sma_20") - F.col("sma_50")
    ema_diff = F.col("ema_50") - F.col("ema_200")
    gap = F.col("close") - F.col("ema_200")
    return latest.select(
        "symbol",
        "timestamp",
        sma_diff.alias("sma_diff"),
        _bull_bear(sma_diff).alias("sma_signal"),
        ema_diff.alias("ema_diff"),
        _bull_bear(ema_diff).alias("ema_signal"),
        F.when(gap.isNull(), "No Data").when(gap > 0, "Bull Market").otherwise("Bear Market").alias("trend"),
        (F.try_divide(gap, F.col("ema_200")) * 100).alias("pct_vs_ema200"),
    )


def ma_signal(indicators: DataFrame) -> DataFrame:
    """Bullish, Bearish or Neutral per row from SMA 20 against SMA 50 (equal or NULL: Neutral)."""
    s = (
        F.when(F.col("sma_20") > F.col("sma_50"), "Bullish")
        .when(F.col("sma_20") < F.col("sma_50"), "Bearish")
        .otherwise("Neutral")
    )
    return indicators.select("symbol", "timestamp", "close", "sma_20", "sma_50", s.alias("signal"))


def candle_direction(bars: DataFrame) -> DataFrame:
    """``up`` when close is at least open, otherwise (NULLs included) ``down``."""
    up = F.coalesce(F.col("close") >= F.col("open"), F.lit(False))
    return bars.select("symbol", "timestamp", "open", "close", F.when(up, "up").otherwise("down").alias("direction"))
