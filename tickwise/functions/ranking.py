"""Numbering rows over a whole table without sending them all to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_by_symbol(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 1, 2, … in binary order of ``symbol``, which is unique in ``rows``.

    Rows are numbered among those whose symbols begin with the same two
    characters, and shifted by the count of rows before these.  Only the counts,
    one for each such beginning, meet in one task.
    """
    columns = rows.columns
    rows = rows.withColumn("_prefix", F.coalesce(F.substring("symbol", 1, 2), F.lit("")))
    before = F.sum("_n").over(Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_n"))
    shifts = counts.select("_prefix", F.coalesce(before, F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_prefix").orderBy("symbol"))
    numbered = rows.withColumn("_rank", rank).join(shifts, "_prefix")
    return numbered.select(*columns, (F.col("_before") + F.col("_rank")).alias(name))
