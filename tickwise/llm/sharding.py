"""A reproducible shuffle of a corpus into shards, by a Feistel permutation of its row numbers.

Rows are numbered in the order of their ids.  A keyed permutation of the
numbers then gives every row its place in the shuffled corpus, and the place
gives shard and slot.  Nothing is drawn at random and no shuffled list is
stored: any worker can compute where a row went, and which row lies in a slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.row_numbers import NUMBER, number_rows
from tickwise.llm.storage import ROW, Steps, documents_of
from tickwise.llm.text import MULTIPLIER, mix

SHARDS = 24
TURNS = 4


class Permutation:
    """A keyed one-to-one mapping of 0 to n - 1 onto itself.

    A number is split into two halves, x = low + width * high, and in each turn
    a hash of one half is added to the other.  The halves span a little more
    than n numbers; where a result falls outside, it is mapped again until it
    lies inside (cycle walking), which keeps the mapping one-to-one.
    """

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        width = math.isqrt(max(n - 1, 0)) + 1
        self.sizes = np.uint64(width), np.uint64(max(1, -(-n // width)))
        self.keys = mix((np.arange(2 * TURNS, dtype=np.uint64) + np.uint64(1)) * MULTIPLIER + np.uint64(seed))

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        halves = [x % self.sizes[0], x // self.sizes[0]]
        for turn in range(2 * TURNS)[:: -1 if back else 1]:
            side = turn % 2
            size = self.sizes[side]
            step = mix(halves[1 - side] * MULTIPLIER ^ self.keys[turn]) % size
            halves[side] = (halves[side] + (size - step if back else step)) % size
        return halves[0] + self.sizes[0] * halves[1]

    def _walk(self, x: np.ndarray, back: bool) -> np.ndarray:
        x = self._once(np.asarray(x, np.uint64), back)
        outside = np.flatnonzero(x >= self.n)
        while len(outside):
            x[outside] = self._once(x[outside], back)
            outside = outside[x[outside] >= self.n]
        return x.astype(np.int64)

    def place_of(self, number: np.ndarray) -> np.ndarray:
        return self._walk(number, back=False)

    def number_at(self, place: np.ndarray) -> np.ndarray:
        return self._walk(place, back=True)


def place_rows(rows: DataFrame, order: list[str], steps: Steps, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with shard and slot (both long): shards differ by one row at most, slots count from 0 without gaps.

    ``order`` names the columns that number the rows; they decide the result
    alone, however the table is partitioned.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered, n = number_rows(sorted_rows, steps)
    permutation = Permutation(n, seed)
    schema = numbered.drop(NUMBER).schema.add("shard", "long").add("slot", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = permutation.place_of(batch.column(NUMBER).to_numpy())
            columns = [batch.column(c) for c in schema.names[:-2]]
            yield pa.record_batch([*columns, pa.array(at % shards), pa.array(at // shards)], schema.names)

    return numbered.mapInArrow(place, schema)


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Where each document goes: doc_id, size (bytes of text and 8 for its id), text_crc32, shard and slot.

    A NULL text counts as empty.  Documents are numbered by doc_id, NULL first,
    then by content, so rows that share an id still have fixed places; rows
    that are alike in all of it are interchangeable.
    """
    steps = Steps(docs.sparkSession, "sharding")
    rows = steps.number(_measured(docs))
    return place_rows(rows, ["doc_id", "text_crc32", "size", ROW], steps, shards, seed).drop(ROW)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write whole rows below ``path``, one folder for each shard, in order of their slots.

    Files hold the columns slot and document (all columns of the row), so names never clash.
    """
    steps = Steps(docs.sparkSession, "sharding")
    rows = steps.number(docs.select("doc_id", "text", F.struct(*docs.columns).alias("document")))
    measured = _measured(rows.withColumn("doc_id", F.struct("doc_id", ROW))).select("doc_id.*", "size", "text_crc32")
    places = place_rows(measured, ["doc_id", "text_crc32", "size", ROW], steps, shards, seed)
    whole = rows.select(ROW, "document").join(places.select(ROW, "shard", "slot"), ROW).drop(ROW)
    whole.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document.  Shards have equal row counts, give or take one."""
    placed = shard_documents(documents_of(spark, folder))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, F.col("shard").cast("int").alias("shard"), "slot", grown)
