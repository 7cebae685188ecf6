"""The derived layers every job starts from, read from a folder of landed tables.

raw (stored bars) -> staging (clean bars with percent change) -> daily mart and
indicator mart.  Each function only declares the plan; nothing runs until an
action, so Catalyst prunes the columns and pushes the filters of whatever job
sits on top down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars, marts
from tickwise.sources.tables import read_table

PART_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PART_ROWS = 200_000  # delivered bars for each part of the symbols


def daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_feed")


def stored(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest delivery per (symbol, timestamp), NaN as NULL, volume as bigint.

    ``columns`` narrows the value columns carried (all by default), so a job
    that needs a few of them scans and sorts only those.
    """
    return bars.stored_bars(daily_feed(spark, data_dir), columns)


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prices table a merge of every good delivery produces (NaN-volume rows rejected)."""
    return bars.merged_bars(daily_feed(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.clean_prices(stored(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_prices(clean(spark, data_dir))


def close_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with only the close: what the indicator mart needs, deduplicated narrowly.

    Shuffles are read in small parts from here on: a few bytes of each bar
    unfold to hundreds while a task sorts the series for its many windows.
    The symbols are dealt into as many parts as the number of deliveries asks
    for, so the memory of a task stays the same when the feed grows.
    """
    spark.conf.set(PART_BYTES, str(4 << 20))
    feed = daily_feed(spark, data_dir)
    clean = marts.clean_prices(bars.stored_bars(feed, columns=["close"]))
    return clean.repartition(feed.count() // PART_ROWS + 1, "symbol")


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.technical_indicators(close_only(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instrument_registry")
