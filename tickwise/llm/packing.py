"""Packing token sequences: a fixed number of open windows per partition, best fit, leftovers merged at the end."""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.byte_pairs import PIECES, RANK_FILE, Encoder, Splitter, read_ranks
from tickwise.llm.storage import Steps, documents_of

LENGTH = 1024
OPEN = 64  # windows open at once
END = 0  # id that closes each document
LONG_GAP = 100_000  # characters of white space in a row that tiktoken is not asked to split
MERGE = 64  # partitions whose leftovers one task packs together

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, window_id long, place long, filled long, closed boolean"


class Windows:
    """Open windows of a packer, by free space; ``put`` returns the window and the place a run of ids gets."""

    def __init__(self, first: int, length: int, most: int):
        self.next, self.length, self.most = first, length, most
        self.free: list[tuple[int, int]] = []  # (free ids, window), ascending
        self.closed: dict[int, int] = {}  # window: ids in it

    def put(self, n: int) -> tuple[int, int]:
        at = bisect.bisect_left(self.free, (n, -1))
        if at < len(self.free):  # the fullest window with room
            free, window = self.free.pop(at)
        else:
            if len(self.free) == self.most:
                free, full = self.free.pop(0)
                self.closed[full] = self.length - free
            free, window = self.length, self.next
            self.next += 1
        place = self.length - free
        if free == n:
            self.closed[window] = self.length
        else:
            bisect.insort(self.free, (free - n, window))
        return window, place


class Tokens:
    """Token ids of whole texts.

    tiktoken is fastest, but fails on very long runs of white space; texts that
    hold one are encoded by tree reduction, with the same result.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.fast = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ranks, self.split, self.encode = ranks, None, None

    def __call__(self, text: str) -> list[int]:
        if len(text) < LONG_GAP or all(len(gap) < LONG_GAP for gap in re.findall(r"\s+", text)):
            return self.fast(text)
        if self.split is None:
            self.split, self.encode = Splitter(), Encoder(self.ranks).encode
        return [i for piece in self.split(text) for i in self.encode(piece.encode())]


def _pack(ranks, length: int, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        windows = Windows(TaskContext.get().partitionId() << 36, length, OPEN)
        encode = Tokens(ranks.value)
        waiting: dict[int, list[tuple]] = {}  # pieces of windows still open

        def done(everything: bool = False) -> Iterator[pa.RecordBatch]:
            full = list(windows.closed.items())
            windows.closed.clear()
            left = [(w, length - free) for free, w in windows.free] if everything else []
            rows = [(*piece, w, *place, n, k < len(full)) for k, (w, n) in enumerate(full + left) for *piece, place in waiting.pop(w)]
            if rows:
                types = [pa.int64()] * 5 + [pa.list_(pa.int32())] + [pa.int64()] * 3 + [pa.bool_()]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "window_id", "place", "filled", "closed"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        held = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END], "<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    window, place = windows.put(len(piece))
                    row = (doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype(np.int32) if with_ids else None, (place,))
                    waiting.setdefault(window, []).append(row)
                held += len(ids)
                if held > 1 << 19:
                    yield from done()
                    held = 0
        yield from done(everything=True)

    return pack


def _merge(length: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack the leftover windows of several partitions as wholes into common ones."""
        windows = None
        for batch in batches:
            rows = []
            for window, filled in zip(batch.column("window_id").to_pylist(), batch.column("filled").to_pylist()):
                # A merged window is named after a leftover of this task, so names never meet.
                windows = windows or Windows(0, length, MERGE * OPEN)
                number, place = windows.put(filled)
                rows.append((window, number, place))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["window_id", "number", "shift"])

    return merge


def pack_documents(docs: DataFrame, length: int = LENGTH, with_ids: bool = True, rank_file: str | None = None) -> DataFrame:
    """Place every document's ids in sequences of at most ``length``, with little padding.

    A document is its text's ids and then id 0; a NULL text is empty, so it has
    one id.  It is cut only where it is longer than a sequence.  Returns one row
    per piece: doc_id, start, length, ids_crc32 (of the ids as little-endian
    32-bit numbers), doc_tokens, ids (unless ``with_ids`` is false), sequence_id
    and offset.  Pieces of a sequence follow each other without a gap from 0.

    Each partition holds ``OPEN`` windows.  A piece goes to the fullest window
    with room; if none has room, the fullest is closed.  What is still open at
    the end is merged with the leftovers of other partitions.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "packing")
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))
    pieces = steps.store(docs.select("doc_id", "text").mapInArrow(_pack(ranks, length, with_ids), PIECE), "pieces")

    left = pieces.where("not closed").select("window_id", "filled").distinct()
    part = F.shiftright("window_id", 36)
    left = left.withColumn("group", F.floor(part / MERGE))
    merged = steps.store(
        left.repartition("group")
        .sortWithinPartitions("group", F.desc("filled"), "window_id")
        .withColumn("task", F.spark_partition_id().cast("long"))
        .select("window_id", "filled")
        .mapInArrow(_merge(length), "window_id long, number long, shift long")
        .withColumn("sequence_id", -1 - F.shiftleft(F.spark_partition_id().cast("long"), 36) - F.col("number")),
        "merged",
    )
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    whole = pieces.where("closed").select(*kept, F.col("window_id").alias("sequence_id"), F.col("place").alias("offset"))
    open_ = pieces.where("not closed").join(merged, "window_id").select(*kept, "sequence_id", (F.col("place") + F.col("shift")).alias("offset"))
    return whole.union(open_)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its ids."""
    return pack_documents(documents_of(spark, folder), with_ids=False)
