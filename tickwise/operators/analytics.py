"""Return, volatility, volume and correlation analytics over the daily mart.

All operators take the daily mart (``symbol, date, daily_*``) and work on every
symbol in one plan: per-symbol windows for series, grouped aggregates for
summaries, and a pre-aggregated pair-statistics job for correlation.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.exprs import ntz, round_half_away, series_window
from tickwise.operators.signals import date_range
from tickwise.operators.store import write_table
from tickwise.session import new_work_dir

ANNUALISE = math.sqrt(252)
RATIO_NOISE = 1e-14  # changes computed from prices differ by so much though they are equal


def in_range(daily: DataFrame, start, end) -> DataFrame:
    return date_range(daily, start, end, F.col("date"))


def daily_returns(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Fractional change of daily close from the previous row in range (first row NULL)."""
    rows = in_range(daily, start, end)
    prev = F.lag("daily_close").over(series_window("date"))
    return rows.select(
        "symbol", "date", "daily_close", (F.try_divide(F.col("daily_close"), prev) - 1).alias("daily_return")
    )


def cumulative_returns(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Percent change of daily close from the symbol's first close in range."""
    rows = in_range(daily, start, end)
    first = rows.groupBy("symbol").agg(F.min_by("daily_close", "date").alias("_first"))
    return rows.join(first, "symbol").select(
        "symbol", "date", "daily_close",
        ((F.try_divide(F.col("daily_close"), F.col("_first")) - 1) * 100).alias("cumulative_return"),
    )


def rolling_volatility(returns: DataFrame, window: int = 20) -> DataFrame:
    """Sample deviation of the last ``window`` returns × 100 × √252, full windows only."""
    frame = series_window("date").rowsBetween(1 - window, 0)
    return (
        returns.select(
            "symbol",
            "date",
            (F.stddev_samp("daily_return").over(frame) * 100 * ANNUALISE).alias("rolling_vol"),
            F.count("daily_return").over(frame).alias("_n"),
        )
        .where(F.col("_n") == window)
        .drop("_n")
    )


def volatility(returns: DataFrame) -> DataFrame:
    """Daily volatility in percent (3 dp) and annualised (2 dp); symbols with < 2 rows omitted."""
    sd = F.stddev_samp("daily_return") * 100
    agg = returns.groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows"), sd.alias("_sd"))
    return agg.where(F.col("_rows") >= 2).select(
        "symbol",
        round_half_away("_sd", 3).alias("daily_vol"),
        round_half_away(F.col("_sd") * ANNUALISE, 2).alias("annual_vol"),
    )


def _thousands(c) -> F.Column:
    return F.format_number(c, 0)


def volume_spikes(daily: DataFrame, start=None, end=None, min_rows: int = 10, sigmas: float = 2.0) -> DataFrame:
    """Days whose volume exceeds the symbol's mean + ``sigmas`` sample deviations in range.

    The per-symbol statistics are an aggregation (partial sums before the
    shuffle), joined back to the rows; the statistics table has one row per
    symbol, so the join is broadcast when it is small and skew-split when not.
    """
    rows = in_range(daily, start, end)
    stats = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg("daily_volume").alias("avg_volume"),
        F.stddev_samp("daily_volume").alias("_sd"),
    ).where(F.col("_rows") >= min_rows)
    spikes = rows.join(stats, "symbol").where(F.col("daily_volume") > F.col("avg_volume") + sigmas * F.col("_sd"))
    ratio = F.try_divide(F.col("daily_volume"), F.col("avg_volume"))
    desc = F.concat(
        F.lit("Volume spike of "),
        _thousands(F.col("daily_volume")),
        F.lit(" shares ("),
        F.format_string("%.1f", round_half_away(ratio, 1)),
        F.lit("x the period average of "),
        _thousands(F.floor("avg_volume")),
        F.lit(")"),
    )
    return spikes.select(
        "symbol",
        "date",
        F.col("daily_volume").alias("volume"),
        "avg_volume",
        ratio.alias("ratio"),
        desc.alias("desc"),
    )


def newest(df: DataFrame, n: int, order: list, columns: list[str]) -> DataFrame:
    """Global top-n by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    n rows per partition, so no full sort or single-partition shuffle of the
    input happens; only the final n rows are numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", *columns)


def recent_volume_spikes(spikes: DataFrame, n: int = 12) -> DataFrame:
    return newest(spikes, n, [F.desc("date"), F.asc("symbol")], ["symbol", "date", "volume", "ratio"])


# ---------------------------------------------------------------- correlation

PAIR_STATS = T.StructType(
    [
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("common", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("sa", T.DoubleType()),
        T.StructField("sb", T.DoubleType()),
        T.StructField("saa", T.DoubleType()),
        T.StructField("sbb", T.DoubleType()),
        T.StructField("sab", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in ("least_a", "most_a", "least_b", "most_b")],
    ]
)


def _ranges(x: np.ndarray, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of each column of ``x`` over the dates that each column of the other side has too."""
    least = np.full((x.shape[1], other.shape[1]), np.inf)
    most = -least
    for values, mine, theirs in zip(x, own > 0, other > 0):
        both = mine[:, None] & theirs
        np.minimum(least, values[:, None], out=least, where=both)
        np.maximum(most, values[:, None], out=most, where=both)
    return least, most


def _tile_pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pair sums between the two symbol tiles of one chunk of dates, as matrix products.

    Rows carry ``side`` 0 (left tile), 1 (right tile) or 2 (both, when the two
    tiles are the same).  A missing or NULL value is masked out, so each pair
    is summed over the dates where both sides have a value.  Pairs are emitted
    once, ordered ``symbol_a <= symbol_b``, with each side's least and greatest
    value over their dates.
    """
    dates = pd.Index(sorted(pdf["date"].unique()))

    def side(rows: pd.DataFrame):
        present = rows.pivot_table(index="date", columns="symbol", values="present", aggfunc="max", fill_value=0)
        values = rows.pivot_table(index="date", columns="symbol", values="value", aggfunc="first", dropna=False)
        present = present.reindex(index=dates, fill_value=0)
        values = values.reindex(index=dates, columns=present.columns)
        v = values.to_numpy(dtype=np.float64)
        return (np.array(present.columns, dtype=object), present.to_numpy(dtype=np.float64),
                (~np.isnan(v)).astype(np.float64), np.nan_to_num(v))

    same = bool((pdf["side"] == 2).any())
    left = side(pdf[pdf["side"].isin([0, 2])])
    right = left if same else side(pdf[pdf["side"].isin([1, 2])])
    (sa_sym, pa, ma, xa), (sb_sym, pb, mb, xb) = left, right
    common = pa.T @ pb
    n = ma.T @ mb
    sum_a = xa.T @ mb
    sum_b = ma.T @ xb
    sq_a = (xa * xa).T @ mb
    sq_b = ma.T @ (xb * xb)
    cross = xa.T @ xb
    least_a, most_a = _ranges(xa, ma, mb)
    least_b, most_b = (r.T for r in _ranges(xb, mb, ma))
    if same:
        i, j = np.triu_indices(len(sa_sym))
    else:
        i, j = (g.ravel() for g in np.meshgrid(np.arange(len(sa_sym)), np.arange(len(sb_sym)), indexing="ij"))
    keep = common[i, j] > 0
    i, j = i[keep], j[keep]
    a, b = sa_sym[i], sb_sym[j]
    swap = a > b

    def pick(m1: np.ndarray, m2: np.ndarray) -> np.ndarray:
        return np.where(swap, m2[i, j], m1[i, j])

    return pd.DataFrame(
        {
            "symbol_a": np.where(swap, b, a),
            "symbol_b": np.where(swap, a, b),
            "common": common[i, j].astype(np.int64),
            "n": n[i, j].astype(np.int64),
            "sa": pick(sum_a, sum_b),
            "sb": pick(sum_b, sum_a),
            "saa": pick(sq_a, sq_b),
            "sbb": pick(sq_b, sq_a),
            "sab": cross[i, j],
            "least_a": pick(least_a, least_b),
            "most_a": pick(most_a, most_b),
            "least_b": pick(least_b, least_a),
            "most_b": pick(most_b, most_a),
        }
    )


def pair_statistics(series: DataFrame, value_col: str, chunk: str = "month", tile_symbols: int = 256,
                    n_symbols: int | None = None) -> DataFrame:
    """Per pair ``a <= b``: dates both present, dates both non-NULL, and the sums a
    Pearson correlation needs, over those dates.

    This is a blocked matrix product.  Dates are cut into chunks (calendar
    months by default) and symbols into hash tiles of about ``tile_symbols``;
    each (chunk, tile pair) group builds two dense date × symbol matrices and
    emits one row of partial sums per symbol pair.  No group holds more than a
    month of dates for two tiles of symbols, pairs are never expanded per
    date, and the partial sums are then added up per pair (with a map-side
    partial aggregation).  The number of tiles comes from one count of the
    distinct symbols.  Values are taken from their symbol's mean, so that sums
    keep the digits of a series that hardly varies.
    """
    value = F.col(value_col).cast("double")
    means = series.groupBy("symbol").agg(F.avg(value).alias("_mean"))
    rows = series.join(means, "symbol").select(
        "symbol",
        "date",
        (value - F.col("_mean")).alias("value"),
        F.lit(1).alias("present"),
        F.date_trunc(chunk, "date").alias("_chunk"),
    )
    if n_symbols is None:
        n_symbols = rows.select("symbol").distinct().count()
    tiles = max(1, -(-n_symbols // tile_symbols))
    tile = F.pmod(F.xxhash64("symbol"), F.lit(tiles))
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("_other")
    spread = rows.withColumn("_tile", tile).select("*", other)
    keyed = spread.select(
        "symbol", "date", "value", "present", "_chunk",
        F.least("_tile", "_other").alias("_ta"),
        F.greatest("_tile", "_other").alias("_tb"),
        F.when(F.col("_tile") == F.col("_other"), 2).when(F.col("_tile") < F.col("_other"), 0).otherwise(1).alias("side"),
    )
    partial = keyed.groupBy("_chunk", "_ta", "_tb").applyInPandas(
        lambda pdf: _tile_pair_sums(pdf.drop(columns=["_chunk", "_ta", "_tb"])), PAIR_STATS
    )
    return partial.groupBy("symbol_a", "symbol_b").agg(
        *[F.sum(c).alias(c) for c in ("common", "n", "sa", "sb", "saa", "sbb", "sab")],
        *[F.min(c).alias(c) for c in ("least_a", "least_b")],
        *[F.max(c).alias(c) for c in ("most_a", "most_b")],
    )


def correlation_from_sums() -> F.Column:
    """Pearson correlation from pair sums; NULL under two dates or with a constant side."""
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    va = n * F.col("saa") - sa * sa
    vb = n * F.col("sbb") - sb * sb
    cov = n * F.col("sab") - sa * sb
    varied = (F.col("most_a") - F.col("least_a") > RATIO_NOISE) & (F.col("most_b") - F.col("least_b") > RATIO_NOISE)
    corr = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(cov, F.sqrt(va) * F.sqrt(vb))))
    return F.when((n >= 2) & varied, corr)


def return_correlation(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Symmetric correlation matrix (long form, diagonal included) of member returns, 4 dp.

    ``members`` has a ``symbol`` column.  Fewer than two symbols with returns
    give no rows.
    """
    rows = returns.join(members.select("symbol").distinct(), "symbol", "left_semi")
    present = rows.select("symbol").distinct()
    n_symbols = present.count()
    if n_symbols < 2:
        present = present.limit(0)
    stats = pair_statistics(rows, "daily_return", n_symbols=n_symbols)
    stats = write_table(stats, os.path.join(new_work_dir(rows.sparkSession, "correlation"), "pairs"))
    # Every pair has a row, also one without a common date.
    a, b = present.withColumnRenamed("symbol", "symbol_a"), present.withColumnRenamed("symbol", "symbol_b")
    pairs = a.join(b, F.col("symbol_a") <= F.col("symbol_b")).join(stats, ["symbol_a", "symbol_b"], "left")
    pairs = pairs.select("symbol_a", "symbol_b", round_half_away(correlation_from_sums(), 4).alias("corr"))
    turned = pairs.where("symbol_a <> symbol_b").select(F.col("symbol_b"), F.col("symbol_a"), "corr")
    return pairs.union(turned)


def pair_correlation(pct: DataFrame, members: DataFrame) -> DataFrame:
    """Correlation of daily percent change for member pairs a < b with a common date."""
    symbols = members.select("symbol").distinct()
    rows = pct.join(symbols, "symbol", "left_semi")
    stats = pair_statistics(rows, "pct_change_daily", n_symbols=symbols.count())
    return stats.where(F.col("symbol_a") < F.col("symbol_b")).select(
        "symbol_a", "symbol_b", F.col("n").alias("days"), correlation_from_sums().alias("corr")
    )


def returns_pivot(returns: DataFrame, symbols: list[str]) -> DataFrame:
    """Date × symbol matrix of daily returns for the given symbols; gaps NULL."""
    return returns.groupBy("date").pivot("symbol", symbols).agg(F.first("daily_return"))


# ---------------------------------------------------------------- performance

def trailing_performance(daily: DataFrame, start=None, end=None, days: int = 7) -> DataFrame:
    """Change from the last close on or before latest date − ``days``, else from the first close."""
    rows = in_range(daily, start, end)
    latest = rows.groupBy("symbol").agg(F.max("date").alias("_latest"))
    rows = rows.join(latest, "symbol")
    point = F.struct("date", "daily_close")
    cutoff = F.date_sub("_latest", days)
    agg = rows.groupBy("symbol").agg(
        F.max_by(point, "date").alias("l"),
        F.max_by(point, F.when(F.col("date") <= cutoff, F.col("date"))).alias("b"),
        F.min_by(point, "date").alias("f"),
    )
    base = F.coalesce(F.col("b"), F.col("f"))
    change = F.col("l.daily_close") - base["daily_close"]
    return agg.select(
        "symbol",
        F.col("l.date").alias("latest_date"),
        base["date"].alias("base_date"),
        F.when(F.col("b").isNotNull(), F.lit(f"{days}-Day Performance")).otherwise("Period Performance").alias("label"),
        (F.try_divide(change, base["daily_close"]) * 100).alias("pct_change"),
        change.alias("abs_change"),
    )


def period_summary(bars: DataFrame, start="2024-01-01", end="2025-01-01") -> DataFrame:
    """Per symbol over bars in ``[start, end)``: latest close, change from the first close, range."""
    rows = bars
    if start is not None:
        rows = rows.where(F.col("timestamp") >= ntz(start))
    if end is not None:
        rows = rows.where(F.col("timestamp") < ntz(end))
    has_close = F.when(F.col("close").isNotNull(), F.col("timestamp"))
    agg = rows.groupBy("symbol").agg(
        F.min_by("close", has_close).alias("_first"),
        F.max_by("close", has_close).alias("latest_close"),
        F.count("close").alias("_n"),
        F.max("high").alias("period_high"),
        F.min("low").alias("period_low"),
    )
    change = F.col("latest_close") - F.col("_first")
    pct = F.when(F.col("_first") == 0, F.lit(0.0)).otherwise(change / F.col("_first") * 100)
    return agg.where(F.col("_n") > 0).select(
        "symbol", "latest_close", change.alias("change"), pct.alias("pct_change"), "period_high", "period_low"
    )


def period_kpis(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Latest close, period high and low, and mean volume truncated to an integer."""
    return in_range(daily, start, end).groupBy("symbol").agg(
        F.max_by("daily_close", "date").alias("latest_close"),
        F.max("daily_high").alias("period_high"),
        F.min("daily_low").alias("period_low"),
        F.avg("daily_volume").cast("bigint").alias("avg_volume"),
    )


def top_performers(pct: DataFrame, since, n: int = 10) -> DataFrame:
    """The ``n`` best symbol-days by daily percent change on or after ``since``."""
    rows = pct.where((F.col("date") >= F.lit(since).cast("date")) & F.col("pct_change_daily").isNotNull())
    return newest(
        rows,
        n,
        [F.desc("pct_change_daily"), F.asc("symbol"), F.asc("date")],
        ["symbol", "date", "daily_close", "pct_change_daily"],
    )


def weekly_volatility(daily: DataFrame, pct: DataFrame) -> DataFrame:
    """Per symbol and Monday-started week: days, deviation of daily percent change, mean volume."""
    rows = pct.join(daily.select("symbol", "date", "daily_volume"), ["symbol", "date"])
    return rows.groupBy("symbol", F.date_trunc("week", "date").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("days"),
        F.stddev_samp("pct_change_daily").alias("volatility"),
        F.avg("daily_volume").alias("avg_volume"),
    )


def monthly_performance(daily: DataFrame) -> DataFrame:
    """First open, last close, low, high and volume in millions (2 dp) per symbol and month."""
    return daily.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.min_by("daily_open", "date").alias("month_open"),
        F.max_by("daily_close", "date").alias("month_close"),
        F.min("daily_low").alias("month_low"),
        F.max("daily_high").alias("month_high"),
        round_half_away(F.sum("daily_volume") / 1e6, 2).alias("volume_m"),
    )


def trend_detection(daily: DataFrame, as_of, short: int = 20, long: int = 50) -> DataFrame:
    """Mean close over the last ``short`` and ``long`` calendar days; Uptrend if the shorter is higher."""
    as_of_d = F.lit(as_of).cast("date")

    def mean_since(days: int):
        inside = (F.col("date") > F.date_sub(as_of_d, days)) & (F.col("date") <= as_of_d)
        return F.avg(F.when(inside, F.col("daily_close")))

    agg = daily.groupBy("symbol").agg(mean_since(short).alias(f"ma_{short}"), mean_since(long).alias(f"ma_{long}"))
    up = F.coalesce(F.col(f"ma_{short}") > F.col(f"ma_{long}"), F.lit(False))
    return agg.withColumn("trend", F.when(up, "Uptrend").otherwise("Downtrend"))


def monthly_returns(daily: DataFrame) -> DataFrame:
    """Percent change from the last close of the month before to the last of the month; none without a close in both."""
    months = daily.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(F.max_by("daily_close", "date").alias("_last"))
    series = series_window("month")
    before = F.when(F.lag("month").over(series) == F.add_months("month", -1), F.lag("_last").over(series))
    change = (F.try_divide(F.col("_last"), before) - 1) * 100
    return months.select("symbol", "month", change.alias("return_pct")).where(F.col("return_pct").isNotNull())


def sector_returns(monthly: DataFrame, sectors: DataFrame, benchmark: str) -> DataFrame:
    """Per sector and month: its stocks with a return, their mean return, and the benchmark's."""
    of_sector = monthly.join(sectors, "symbol").groupBy("sector", "month").agg(
        F.count("*").alias("stocks"), F.avg("return_pct").alias("return_pct")
    )
    own = monthly.where(F.col("symbol") == benchmark).select("month", F.col("return_pct").alias("benchmark_pct"))
    return of_sector.join(own, "month", "left").select("sector", "month", "stocks", "return_pct", "benchmark_pct")
