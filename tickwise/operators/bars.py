"""Turning delivered bar rows into stored bars.

A vendor delivers the same ``(symbol, timestamp)`` bar many times: windows of
deliveries overlap, provisional bars are re-sent once final, and revision
batches re-deliver history.  The stored value of a bar is its latest delivery,
ordered by ``(fetched_at, row_seq)``.

The dedupe is a hash-partitioned aggregation on ``(symbol, timestamp)`` with a
map-side partial step, so a symbol that rides along with every request (and
holds a large share of the raw rows) is collapsed before the shuffle and is
spread over partitions by timestamp rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.exprs import nan_to_null, volume_to_long

PRICE_FIELDS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "timestamp", *PRICE_FIELDS, "volume"]


def typed_bars(feed: DataFrame) -> DataFrame:
    """Delivered rows with NaN prices as NULL and volume as ``bigint`` (NaN volume NULL).

    Keeps the landing columns ``fetched_at`` and ``row_seq`` that order deliveries.
    """
    return feed.select(
        "symbol",
        "timestamp",
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
        volume_to_long("volume").alias("volume"),
        "fetched_at",
        "row_seq",
    )


def latest_per_key(rows: DataFrame, keep_order: bool = False, columns: list[str] | None = None) -> DataFrame:
    """For each ``(symbol, timestamp)`` the row with the greatest ``(fetched_at, row_seq)``.

    ``rows`` must hold the bar columns plus ``fetched_at`` and ``row_seq``.  With
    ``keep_order`` the two ordering columns are returned too, so a later merge
    can still decide which delivery is newer.  ``columns`` limits the carried
    values (all prices and volume by default): the winner is a struct compared
    during the sort-based aggregation, so a narrower struct is cheaper.
    """
    carried = list(columns) if columns is not None else [*PRICE_FIELDS, "volume"]
    winner = F.max(F.struct("fetched_at", "row_seq", *carried)).alias("w")
    out = rows.groupBy("symbol", "timestamp").agg(winner)
    cols = [F.col(f"w.{c}").alias(c) for c in carried]
    if keep_order:
        cols += [F.col("w.fetched_at").alias("fetched_at"), F.col("w.row_seq").alias("row_seq")]
    return out.select("symbol", "timestamp", *cols)


def stored_bars(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The prices table as the feed defines it: latest delivery per key, every row kept.

    NaN prices are NULL and a NaN volume is a NULL volume (not a rejected row).
    ``columns`` keeps only some value columns (all by default).
    """
    return latest_per_key(typed_bars(feed), columns=columns)


def good_deliveries(feed: DataFrame) -> DataFrame:
    """Delivered rows that may be stored: a NaN volume makes a row unusable."""
    return typed_bars(feed.where(~F.isnan("volume") | F.col("volume").isNull())).where(
        F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
    )


def rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Delivered rows that are never stored, with the reason."""
    reason = (
        F.when(F.col("symbol").isNull() | F.col("timestamp").isNull(), F.lit("null key"))
        .when(F.isnan("volume"), F.lit("volume is NaN"))
    )
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def merged_bars(feed: DataFrame) -> DataFrame:
    """Result of merging every good delivery into an empty table: the latest good row per key."""
    return latest_per_key(good_deliveries(feed))
