"""Steps stored in the cluster's shared folder, and the session settings that text jobs rely on."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import new_work_dir

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
ROW = "row_of_table"  # column of row numbers
LAST = (1 << 63) - 1  # place of rows without an id: after all others


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def documents_of(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A table of the corpus, with Arrow batches limited by bytes.

    Batches limited by rows alone would hold gigabytes where texts are long.
    """
    spark.conf.set(BATCH_BYTES, str(16 << 20))
    return spark.read.parquet(f"{folder}/{table}.parquet")


def with_own_names(docs: DataFrame) -> DataFrame:
    """The same columns in the same order; all but ``doc_id`` and ``text`` get names that no step uses for its own."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)])


class Steps:
    """Intermediate tables of one run, each written once and read back.

    Reading a written table cuts the lineage: a lost executor costs a re-read,
    not the steps before.  The shuffle files of a step are freed when its
    table is complete, so disk use follows the largest step, not their sum.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_work_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        with _setting(self.spark, CLEAN_SHUFFLES, "true"):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def number(self, df: DataFrame) -> DataFrame:
        """The same rows with a unique number in column ``ROW``, as ids may be NULL or occur again.

        The numbers are stored with the rows, so every later step reads the same ones.
        """
        return self.store(df.withColumn(ROW, F.monotonically_increasing_id()), "rows")
