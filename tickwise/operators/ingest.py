"""Loading delivered bars: normalisation, per-request outcomes, scheduled loads and the audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.exprs import nan_to_null, ntz, volume_to_long
from tickwise.functions.ranking import number_by_symbol
from tickwise.operators.bars import PRICE_FIELDS

# Load kinds whose missing values are filled with zero; the others keep NULL.
ZERO_FILL_KINDS = ("scheduled", "backfill")


def batch_load_kinds(requests: DataFrame) -> DataFrame:
    """One load kind per delivery batch (every request of a batch shares it)."""
    return requests.groupBy("batch_id").agg(F.max("load_kind").alias("load_kind"))


def normalize_bars(feed: DataFrame, kinds: DataFrame) -> DataFrame:
    """Delivered rows in the stored schema, with a ``usable`` flag.

    A NaN price becomes NULL; a NaN volume becomes NULL and makes the row
    unusable.  In zero-fill batches (scheduled, backfill) a NULL price or
    volume as delivered becomes 0; in the others it stays NULL.
    """
    rows = feed.join(kinds, "batch_id", "left")
    zero = F.coalesce(F.col("load_kind").isin(*ZERO_FILL_KINDS), F.lit(False))

    prices = [
        F.when(zero & F.col(c).isNull(), F.lit(0.0)).otherwise(nan_to_null(c)).alias(c) for c in PRICE_FIELDS
    ]
    volume = F.when(zero & F.col("volume").isNull(), F.lit(0).cast("bigint")).otherwise(volume_to_long("volume"))
    return rows.select(
        "row_seq",
        "batch_id",
        "symbol",
        "timestamp",
        *prices,
        volume.alias("volume"),
        "fetched_at",
        (~F.coalesce(F.isnan("volume"), F.lit(False))).alias("usable"),
    )


def feed_outcomes(feed: DataFrame) -> DataFrame:
    """Per (batch, symbol) of a feed: rows delivered and rows with an unusable volume."""
    bad = F.col("volume").isNull() | F.isnan("volume")
    return feed.groupBy("batch_id", "symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("_bad")
    )


def outcome_status(rows: Column, bad: Column) -> Column:
    return F.when(F.coalesce(rows, F.lit(0)) == 0, "skipped").when(bad > 0, "failed").otherwise("success")


def request_outcomes(requests: DataFrame, daily_feed: DataFrame, intraday_feed: DataFrame) -> DataFrame:
    """What each fetch request produced: rows delivered and success, skipped or failed.

    The feeds are reduced to one row per (batch, symbol) before the join, so a
    symbol that rides along with every request costs one row per batch.
    """
    delivered = feed_outcomes(daily_feed).withColumn("feed", F.lit("1d")).unionByName(
        feed_outcomes(intraday_feed).withColumn("feed", F.lit("5m"))
    )
    rows = requests.join(delivered, ["feed", "batch_id", "symbol"], "left")
    n = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return rows.select(
        "request_id", "batch_id", "symbol", n.alias("rows"), outcome_status(n, F.col("_bad")).alias("status")
    )


def window_bars(bars: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Bars dated from ``as_of − days`` to ``as_of``, inclusive."""
    d = F.to_date("timestamp")
    return bars.where((d >= F.lit(as_of - dt.timedelta(days=days))) & (d <= F.lit(as_of)))


def ingest_results(active: DataFrame, window: DataFrame, ingestion_type: str = "daily") -> DataFrame:
    """Per active symbol: failed (0 rows) if a bar lacks a volume, skipped (0) with no bars, else success.

    One symbol's outcome never depends on another's: each is one group of an
    aggregation joined back to the symbol list.
    """
    per_symbol = window.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("volume").isNull()).alias("_bad")
    )
    rows = active.select("symbol").distinct().join(per_symbol, "symbol", "left")
    status = outcome_status(F.col("_n"), F.col("_bad"))
    return rows.select(
        "symbol",
        F.lit(ingestion_type).alias("ingestion_type"),
        status.alias("status"),
        F.when(status == "success", F.col("_n")).otherwise(0).cast("int").alias("rows_ingested"),
    )


def log_entries(results: DataFrame, last_id: Column, now: dt.datetime) -> DataFrame:
    """Audit rows for ingestion results, one per symbol: ids continue after ``last_id`` in symbol order."""
    stamp = F.date_trunc("second", ntz(now)).cast("timestamp_ntz")
    return number_by_symbol(results, "_rank").select(
        (F.coalesce(last_id, F.lit(0)) + F.col("_rank")).cast("bigint").alias("id"),
        "symbol",
        "ingestion_type",
        "status",
        F.col("rows_ingested").cast("int").alias("rows_ingested"),
        stamp.alias("started_at"),
        stamp.alias("completed_at"),
    )


def years_before(day: dt.date, years: int) -> dt.date:
    try:
        return day.replace(year=day.year - years)
    except ValueError:  # 29 February
        return day.replace(year=day.year - years, day=28)


def refresh_starts(stored: DataFrame, registry: DataFrame, as_of: dt.date, lookback_years: int = 1) -> DataFrame:
    """Per registered symbol, the first timestamp to load: the day after its latest stored bar,
    or ``as_of`` minus one year for a symbol with no bars."""
    marks = stored.groupBy("symbol").agg(F.max("timestamp").alias("_last"))
    default = dt.datetime.combine(years_before(as_of, lookback_years), dt.time())
    start = F.coalesce(
        F.date_add(F.to_date("_last"), 1).cast("timestamp_ntz"), ntz(default)
    )
    return registry.select("symbol").distinct().join(marks, "symbol", "left").select("symbol", start.alias("_from"))
