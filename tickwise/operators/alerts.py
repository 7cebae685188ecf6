"""Bars whose volume stands out from the days before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALERT_SCHEMA = "symbol string, timestamp timestamp_ntz, volume long, avg_volume double, ratio double"


def volume_alerts(bars: DataFrame, days: int = 7, least: int = 10, sigmas: float = 2.0) -> DataFrame:
    """Bars with a volume above the mean plus ``sigmas`` sample deviations of the symbol's bars in the ``days`` before.

    Bars without a volume count nowhere, and one with fewer than ``least`` others
    before it gives no alert.  Sums over the span are differences of two running
    sums, so a bar costs the same however many lie in its span.  They are
    exact whole numbers, which also tells equal volumes from nearly equal ones,
    for volumes up to 10^15; bars beyond give no alert if their squares outgrow 38 digits.
    """
    series = "(PARTITION BY symbol ORDER BY timestamp"
    before = f"{series} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    too_old = f"{series} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{days} 00:00:00.000001' DAY TO SECOND PRECEDING)"

    def in_span(total: str) -> Column:
        return F.expr(f"coalesce({total} OVER {before}, 0) - coalesce({total} OVER {too_old}, 0)")

    volume = F.col("volume").cast("decimal(19,0)")
    rows = bars.where("volume IS NOT NULL").select("symbol", "timestamp", "volume", volume.alias("_v"), F.try_multiply(volume, volume).alias("_vv"))
    rows = rows.select("symbol", "timestamp", "volume", in_span("count(1)").alias("_n"), in_span("try_sum(_v)").alias("_sum"), in_span("try_sum(_vv)").alias("_squares"))
    n = F.col("_n").cast("decimal(19,0)")
    spread = F.try_subtract(F.try_multiply(n, F.col("_squares")), F.try_multiply(F.col("_sum"), F.col("_sum")))
    deviation = F.sqrt(spread.cast("double") / (F.col("_n") * (F.col("_n") - 1)))
    mean = F.col("_sum").cast("double") / F.col("_n")
    found = rows.where(F.col("_n") >= max(least, 2)).select("symbol", "timestamp", "volume", mean.alias("avg_volume"), deviation.alias("_deviation"))
    found = found.where(F.col("volume") > F.col("avg_volume") + sigmas * F.col("_deviation"))
    return found.select("symbol", "timestamp", "volume", "avg_volume", F.try_divide("volume", "avg_volume").alias("ratio"))
