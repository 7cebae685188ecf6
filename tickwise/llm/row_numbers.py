"""Consecutive numbers for the rows of a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import Steps

NUMBER = "number"
PLACES = 33  # low bits of monotonically_increasing_id that count the rows of one partition


def number_rows(rows: DataFrame, steps: Steps, name: str = "numbered") -> tuple[DataFrame, int]:
    """``rows`` with a column ``NUMBER`` from 0 without gaps, in the order of their partitions, and how many there are.

    The rows are stored with their places first, so that a lost executor cannot
    deal other numbers.  Only one count for each partition passes the driver.
    """
    placed = steps.store(rows.withColumn(NUMBER, F.monotonically_increasing_id()), name)
    part = F.shiftright(NUMBER, PLACES).alias("part")
    offsets, total = [], 0
    for row in sorted(placed.groupBy(part).count().collect()):
        offsets.append((row["part"], total - (row["part"] << PLACES)))
        total += row["count"]
    shifts = rows.sparkSession.createDataFrame(offsets, "part_of_rows long, shift long")
    dense = placed.join(F.broadcast(shifts), F.shiftright(NUMBER, PLACES) == F.col("part_of_rows"))
    return dense.select(*rows.columns, (F.col(NUMBER) + F.col("shift")).alias(NUMBER)), total
