"""Browsing and describing the stored prices and the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exprs import date_text, fixed_text, ntz, round_half_away
from tickwise.functions.ranking import number_by_symbol
from tickwise.operators.analytics import newest

OHLCV = ["open", "high", "low", "close", "volume"]


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def by_symbols(bars: DataFrame, symbols: DataFrame | list[str] | None) -> DataFrame:
    """Rows whose symbol is in ``symbols`` (exact match).

    A Python list becomes an ``IN`` filter that reaches the Parquet scan; a
    DataFrame of symbols becomes a semi join; ``None`` keeps everything.  An
    empty list keeps nothing.
    """
    if symbols is None:
        return bars
    if isinstance(symbols, DataFrame):
        return bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    if not symbols:
        return bars.where(F.lit(False))
    return bars.where(F.col("symbol").isin(list(symbols)))


def filter_prices(bars: DataFrame, symbols, start=None, end=None) -> DataFrame:
    """Bars of ``symbols`` with ``start 00:00 <= timestamp < end + 1 day 00:00``."""
    rows = by_symbols(bars, symbols)
    if start is not None:
        rows = rows.where(F.col("timestamp") >= ntz(_as_date(start)))
    if end is not None:
        stop = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
        rows = rows.where(F.col("timestamp") < ntz(stop))
    return rows


def recent_prices(bars: DataFrame, as_of, days_back: int = 7, symbols=None) -> DataFrame:
    """Bars from midnight of ``as_of − days_back`` onward."""
    since = dt.datetime.combine(_as_date(as_of) - dt.timedelta(days=days_back), dt.time())
    return by_symbols(bars, symbols).where(F.col("timestamp") >= ntz(since))


def browse_prices(rows: DataFrame, max_rows: int = 500) -> DataFrame:
    """Rows sorted by symbol then newest first, cut to ``max_rows``, with the uncut total.

    The cut is a top-n (per-partition partial sort, then a merge of at most
    ``max_rows`` per partition); the total is a scalar subquery, evaluated once.
    """
    order = [F.asc("symbol"), F.desc("timestamp")]
    cols = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
    top = newest(rows, max_rows, order, cols).withColumnRenamed("rank", "rn")
    total = rows.agg(F.count(F.lit(1))).scalar()
    shown = top.withColumn("total", total)
    return shown.select(
        F.col("rn").cast("int").alias("rn"),
        "symbol",
        date_text("timestamp").alias("date"),
        *[fixed_text(c, 4).alias(c) for c in ("open", "high", "low", "close")],
        "volume",
        "total",
    )


def latest_prices(bars: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest bars per symbol, ranked 1 (newest) to n."""
    w = Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
    return bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def latest_bar(bars: DataFrame) -> DataFrame:
    """Each symbol's latest bar: close, high, low and volume as stored."""
    last = F.max_by(F.struct("timestamp", "close", "high", "low", "volume"), "timestamp")
    return bars.groupBy("symbol").agg(last.alias("b")).select("symbol", "b.*")


def price_table_stats(bars: DataFrame) -> DataFrame:
    day = F.to_date("timestamp")
    return bars.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("symbol").alias("symbols"),
        F.min(day).alias("earliest"),
        F.max(day).alias("latest"),
    )


def distinct_symbols(table: DataFrame) -> DataFrame:
    """Distinct symbols ranked in binary order."""
    ranked = number_by_symbol(table.select("symbol").distinct(), "rn")
    return ranked.select(F.col("rn").cast("int").alias("rn"), "symbol")


def describe_prices(bars: DataFrame, digits: int = 4) -> DataFrame:
    """Per symbol and OHLCV column: count, mean, sample std, min, quartiles, max.

    Quartiles interpolate linearly between order statistics at position
    ``(n − 1)·q``, computed exactly by Spark's ``percentile`` aggregate, which
    combines partial value counts before the shuffle (a group holds at most
    one value per bar of one symbol).  All columns are aggregated together and
    turned into rows afterwards, so each bar is read as one row.
    """

    def described(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.struct(
            F.lit(column).alias("column"),
            F.count(value).alias("count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"),
            F.max(value).alias("max"),
        ).alias(column)

    stats = bars.groupBy("symbol").agg(*map(described, OHLCV)).select("symbol", F.inline(F.array(*OHLCV)))
    quartile = {name: F.col("_q")[i] for i, name in enumerate(("p25", "p50", "p75"))}
    out = [F.col("symbol"), F.col("column"), F.col("count")]
    for name in ("mean", "std", "min"):
        out.append(round_half_away(name, digits).alias(name))
    for name in ("p25", "p50", "p75"):
        out.append(round_half_away(quartile[name], digits).alias(name))
    out.append(round_half_away("max", digits).alias("max"))
    return stats.select(*out)


def latest_snapshot(daily: DataFrame) -> DataFrame:
    """Daily bars on the single latest date of the mart, prices at 2 dp."""
    rows = daily.where(F.col("date") == daily.agg(F.max("date")).scalar())
    return rows.select(
        "symbol",
        "date",
        *[round_half_away(c, 2).alias(c) for c in ("daily_open", "daily_high", "daily_low", "daily_close")],
        "daily_volume",
    )


def price_range_stats(daily: DataFrame) -> DataFrame:
    """Per symbol over all history: close count, min, max and sample std (2 dp)."""
    return daily.groupBy("symbol").agg(
        F.count("daily_close").alias("data_points"),
        F.min("daily_close").alias("min_price"),
        F.max("daily_close").alias("max_price"),
        round_half_away(F.stddev_samp("daily_close"), 2).alias("volatility_stddev"),
    )
