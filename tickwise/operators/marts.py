"""Staging and mart tables built from stored bars.

Every series operator works on all symbols at once over one window partitioned
by symbol and ordered by time; Spark's window operator streams through each
sorted partition and spills, so no per-symbol loop or driver round trip exists.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exprs import round_half_away, series_window

# Smoothing factors of the 50- and 200-bar EMAs, as truncated decimal literals
# (2/51 and 2/201 cut after 11 and 12 decimals).  Other periods use 2/(n+1).
EMA_ALPHA = {50: 0.03921568627, 200: 0.009950248756}


def ema_alpha(period: int) -> float:
    return EMA_ALPHA.get(period, 2.0 / (period + 1))


def clean_prices(bars: DataFrame) -> DataFrame:
    """Stored bars with a symbol, a timestamp and a positive close (NULL close dropped)."""
    return bars.where(
        F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & (F.col("close") > 0)
    )


def pct_change(clean: DataFrame) -> DataFrame:
    """Percent change of close from the symbol's previous clean bar, 2 dp; first bar NULL."""
    prev = F.lag("close").over(series_window())
    return clean.withColumn("pct_change", round_half_away((F.col("close") - prev) / prev * 100, 2))


def daily_prices(clean: DataFrame, mode: str = "min_max") -> DataFrame:
    """One bar per symbol and calendar date.

    ``min_max`` (the mart's rule): open is the day's minimum open and close its
    maximum close.  ``first_last``: open of the earliest and close of the latest bar.
    """
    if mode == "min_max":
        open_, close = F.min("open"), F.max("close")
    elif mode == "first_last":
        open_, close = F.min_by("open", "timestamp"), F.max_by("close", "timestamp")
    else:
        raise ValueError(f"unknown daily mode {mode!r}")
    return clean.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        open_.alias("daily_open"),
        F.max("high").alias("daily_high"),
        F.min("low").alias("daily_low"),
        close.alias("daily_close"),
        F.sum("volume").cast("bigint").alias("daily_volume"),
    )


def sma(clean: DataFrame, periods: tuple[int, ...] = (20, 50), time_col: str = "timestamp") -> DataFrame:
    """Mean of the last n closes per symbol; early bars average what exists."""
    w = series_window(time_col)
    out = clean
    for n in periods:
        out = out.withColumn(f"sma_{n}", F.avg("close").over(w.rowsBetween(1 - n, 0)))
    return out


def _block_rows(alphas: list[float], cap: int = 512) -> int:
    """Rows per scan block so that (1 - a) ** -rows stays far from overflow."""
    rows = cap
    for a in alphas:
        if 0 < a < 1:
            rows = min(rows, max(1, int(600 / -math.log(1 - a))))
    return rows


def ema(clean: DataFrame, periods: tuple[int, ...] = (50, 200), time_col: str = "timestamp",
        block_rows: int | None = None) -> DataFrame:
    """EMA per symbol: ``e[1] = close[1]``, ``e[t] = close[t]·a + e[t-1]·(1 - a)``.

    The recursion is evaluated as a blocked parallel scan, entirely with window
    functions.  Each symbol's series is cut into blocks of a fixed number of
    rows.  Inside a block the EMA started from zero is a running weighted sum
    ``z[t] = a·q^t·Σ close[k]·q^-k`` (``q = 1 - a``; all terms positive, so no
    cancellation).  Block ends are then chained: the EMA entering block ``b``
    folds the previous blocks' end values, ``E = z_end + q^len·E``, seeded with
    the symbol's first close, over a bounded frame of recent blocks (older
    ones weigh less than double precision resolves).  Finally
    ``e[t] = z[t] + q^t·E``.  No group is ever materialised whole and every
    frame is bounded, so a very long series costs no more memory than a short
    one.  The result is clamped to the running close range, which only
    removes last-bit rounding noise (an EMA is a convex combination of closes).
    """
    alphas = {n: ema_alpha(n) for n in periods}
    block = block_rows or _block_rows(list(alphas.values()))
    w = series_window(time_col)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    df = (
        clean.withColumn("_rn", F.row_number().over(w))
        .withColumn("_lo", F.min("close").over(run))
        .withColumn("_hi", F.max("close").over(run))
        .withColumn("_blk", F.floor((F.col("_rn") - 1) / block))
        .withColumn("_t", F.col("_rn") - F.col("_blk") * block)
    )
    wb = Window.partitionBy("symbol", "_blk").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    running = {}
    for n, a in alphas.items():
        q = 1.0 - a
        if q <= 0:
            running[f"_z{n}"] = F.col("close")
        else:
            scaled = F.col("close") * F.pow(F.lit(q), -F.col("_t"))
            running[f"_z{n}"] = F.lit(a) * F.pow(F.lit(q), F.col("_t")) * F.sum(scaled).over(wb)
    df = df.withColumns(running)

    ends = df.groupBy("symbol", "_blk").agg(
        F.min_by("close", "_t").alias("_first"),
        *[F.max_by(f"_z{n}", "_t").alias(f"_end{n}") for n in alphas],
    )
    # Every block before a symbol's last one is full, so the EMA entering block
    # b is E[b] = z_end[b-1] + D·E[b-1] with D = q^block, seeded by the first
    # close.  Older blocks weigh D^k, below 1e-17 after a few blocks, so only
    # the last `reach` block ends are folded (a bounded frame) and the seed
    # enters as c0·D^b.
    wk = Window.partitionBy("symbol").orderBy("_blk")
    seed = F.first("_first").over(wk.rowsBetween(Window.unboundedPreceding, 0))
    decay = {n: (1.0 - a) ** block for n, a in alphas.items() if a < 1}
    reach = max([1, *[math.ceil(40 / -math.log(d)) for d in decay.values() if 0 < d < 1]])
    carries = []
    for n, d in decay.items():
        prior = F.collect_list(F.col(f"_end{n}")).over(wk.rowsBetween(-reach, -1))
        start = seed * F.pow(F.lit(d), F.col("_blk") - F.size(prior))
        fold = F.aggregate(prior, start, lambda acc, z: z + F.lit(d) * acc)
        carries.append(fold.alias(f"_in{n}"))
    entry = ends.select("symbol", "_blk", *carries)

    out = df.join(entry, ["symbol", "_blk"])
    for n, a in alphas.items():
        q = 1.0 - a
        raw = F.col(f"_z{n}") if n not in decay else F.col(f"_z{n}") + F.pow(F.lit(q), F.col("_t")) * F.col(f"_in{n}")
        out = out.withColumn(f"ema_{n}", F.least(F.greatest(raw, F.col("_lo")), F.col("_hi")))
    helpers = ["_rn", "_lo", "_hi", "_blk", "_t", *[f"_z{n}" for n in alphas], *[f"_in{n}" for n in decay]]
    return out.drop(*helpers)


def technical_indicators(clean: DataFrame) -> DataFrame:
    """Indicator mart: close, SMA 20/50 and EMA 50/200 per clean bar, indicators at 4 dp.

    Everything is computed on the full history before rounding.
    """
    base = clean.select("symbol", "timestamp", "close")
    ind = ema(sma(base))
    return ind.select(
        "symbol",
        "timestamp",
        "close",
        *[round_half_away(c, 4).alias(c) for c in ("sma_20", "sma_50", "ema_50", "ema_200")],
    )


def daily_pct_change(daily: DataFrame) -> DataFrame:
    """Percent change from daily open to daily close, 2 dp; NULL when the open is 0 or NULL."""
    pct = F.try_divide(F.col("daily_close") - F.col("daily_open"), F.col("daily_open")) * 100
    return daily.select(
        "symbol", "date", "daily_open", "daily_close", round_half_away(pct, 2).alias("pct_change_daily")
    )
