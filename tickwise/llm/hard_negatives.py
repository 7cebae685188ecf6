"""Hard negatives: for anchors and their nearest vectors of the same label, those of other labels that come closest.

Vectors are scanned column by column (branch and bound on decomposed data).
Each anchor reads the dimensions in which it is largest first.  What the
remaining ones can still add lies between bounds known from the least and
greatest entry of each column, so candidates whose score can no longer fall
into the wanted range drop out before most of their columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.row_numbers import NUMBER, number_rows
from tickwise.llm.storage import ROW, Steps

STEPS_TO_ONE = 256
POSITIVES = NEGATIVES = 5
LEAST_SHARE = 80  # a negative scores at least so many hundredths of the positive, and at most as much
AT_ONCE = 8  # columns read between two looks at the bounds
BLOCK_ENTRIES = 1 << 22  # entries of the vectors scanned together
ANCHOR_ENTRIES = 1 << 20  # entries of the anchors sent to every task at once


class Columns:
    """Vectors of one length as columns, in order of label."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("label")
        self.rows, self.ids, self.labels = (table[c].to_numpy() for c in (ROW, "vec_id", "label"))
        flat = pa.concat_arrays(table["vector"].chunks).flatten().to_numpy()
        self.columns = np.ascontiguousarray(flat.reshape(len(table), -1).T.astype(np.float64))
        self.ranges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def places(self, label: int) -> tuple[int, int]:
        """First place of a label and the place after its last."""
        return int(np.searchsorted(self.labels, label)), int(np.searchsorted(self.labels, label, "right"))

    def scan(self, start: int, stop: int, anchor: np.ndarray, low: float, high: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places from ``start`` to ``stop`` whose score lies in [low, high], and the scores.

        With ``most``, only those are needed that can be among so many highest.
        """
        if start == stop:
            return np.zeros(0, np.int64), np.zeros(0)
        if (start, stop) not in self.ranges:
            part = self.columns[:, start:stop]
            self.ranges[start, stop] = part.min(1), part.max(1)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * end for end in self.ranges[start, stop]], axis=0)[:, order]
        least, greatest = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in ends)  # of what is left after each dimension
        at, score = np.arange(start, stop), np.zeros(stop - start)
        for k in range(0, len(order), AT_ONCE):
            some = order[k : k + AT_ONCE]
            part = self.columns[some, start:stop] if len(at) == stop - start else self.columns[some[:, None], at]
            score += anchor[some] @ part
            rest = min(k + AT_ONCE, len(order))
            if most is not None and len(at) > most:
                low = max(low, np.partition(score, -most)[-most] + least[rest])
            stays = (score + greatest[rest] >= low) & (score + least[rest] <= high)
            if not stays.all():
                at, score = at[stays], score[stays]
        return at, score


def _best(columns: Columns, at: np.ndarray, score: np.ndarray, most: int) -> list[tuple[int, int, int]]:
    """The highest scores, ties by smaller id and row: (-score, vec_id, row)."""
    order = np.lexsort((columns.rows[at], columns.ids[at], -score))[:most]
    return [(-int(s), int(i), int(r)) for s, i, r in zip(score[order], columns.ids[at[order]], columns.rows[at[order]])]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """The vectors of a task in blocks of bounded size, each of vectors of one length."""
    held: dict[int, list[pa.RecordBatch]] = {}
    rows: dict[int, int] = {}
    for batch in batches:
        sizes = np.diff(batch.column("vector").offsets.to_numpy()[: len(batch) + 1])
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            held.setdefault(size, []).append(part)
            rows[size] = rows.get(size, 0) + len(part)
            if size * rows[size] >= BLOCK_ENTRIES:
                yield Columns(pa.Table.from_batches(held.pop(size)))
                rows[size] = 0
    for parts in held.values():
        yield Columns(pa.Table.from_batches(parts))


class Anchor(NamedTuple):
    row: int
    vec_id: int
    label: int
    vector: np.ndarray
    ranges: list[tuple[float, float]]  # of scores asked for


def _search(anchors: Broadcast, find: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that keeps, for each anchor and each of its ranges, the best rows of all its blocks.

    ``find`` adds the best rows of a block to the lists of one anchor.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[[] for _ in anchor.ranges] for anchor in anchors.value]
        for columns in _blocks(batches):
            for found, anchor in zip(best, anchors.value):
                if len(anchor.vector) == len(columns.columns):
                    find(columns, anchor, found)
        rows = ((anchor.row, place, -s, i, r) for found, anchor in zip(best, anchors.value) for place, own in enumerate(found) for s, i, r in own)
        while part := list(islice(rows, 50_000)):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*part)], ["anchor", "place", "score", "other_id", "other"])

    return search


def _find_positives(columns: Columns, anchor: Anchor, found: list) -> None:
    most = POSITIVES + 1  # the anchor itself may be among them
    low = -found[0][-1][0] if len(found[0]) == most else -np.inf
    at, score = columns.scan(*columns.places(anchor.label), anchor.vector, low, np.inf, most)
    found[0] = sorted(found[0] + _best(columns, at, score, most))[:most]


def _find_negatives(columns: Columns, anchor: Anchor, found: list) -> None:
    least = [-rows[-1][0] if len(rows) == NEGATIVES else low for rows, (low, _) in zip(found, anchor.ranges)]
    highest = max(high for _, high in anchor.ranges)
    first, last = columns.places(anchor.label)
    for start, stop in ((0, first), (last, len(columns.ids))):
        at, score = columns.scan(start, stop, anchor.vector, min(least), highest)
        for place, (_, high) in enumerate(anchor.ranges):
            inside = (score >= least[place]) & (score <= high)
            if inside.any():
                found[place] = sorted(found[place] + _best(columns, at[inside], score[inside], NEGATIVES))[:NEGATIVES]


def _first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id", "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` chooses, among all rows (vec_id, embedding, label).

    Entries are taken as fixed-point numbers, so scores (inner products) are
    exact.  An anchor's positives are the five other rows of its label that score
    highest; ties go to the smaller vec_id.  For each positive the five highest
    rows of other labels follow, with a score from 80 to 100 hundredths of the
    positive's.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without an id, label or vector, and those with NULL, NaN or infinite
    entries, take no part.  Only vectors of equal length are compared.  Rows that
    share an id count as rows of their own.  Scores are exact for entries below
    4096 in size.

    Each task scans its share of all rows for a bounded number of anchors and
    passes on its best rows alone; further anchors follow in further passes.
    """
    spark = vectors.sparkSession
    steps = Steps(spark, "hard-negatives")
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & e.isNotNull() & sound)
    vector = F.transform(e, lambda x: F.floor(x.cast("double") * STEPS_TO_ONE)).alias("vector")
    rows = steps.number(usable.select("vec_id", F.col("label").cast("long").alias("label"), vector, is_anchor.alias("is_anchor")))
    candidates = rows.select(ROW, "vec_id", "label", "vector")
    anchors, n = number_rows(rows.where("is_anchor").drop("is_anchor"), steps, "anchors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    at_once = max(1, ANCHOR_ENTRIES // longest)

    def search(asked: list[Anchor], find: Callable, keys: list[str], most: int, name: str) -> DataFrame:
        shared = spark.sparkContext.broadcast(asked)
        found = candidates.mapInArrow(_search(shared, find), "anchor long, place long, score long, other_id long, other long")
        found = steps.store(_first(found.where("anchor <> other"), keys, most), name)
        shared.unpersist()
        return found

    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for start in range(0, n, at_once):
        chosen = anchors.where(F.col(NUMBER).between(start, start + at_once - 1)).select(ROW, "vec_id", "label", "vector").toArrow()
        values = chosen["vector"].combine_chunks()
        asked = [
            Anchor(row, vec_id, label, values[i].values.to_numpy().astype(np.float64), [(-np.inf, np.inf)])
            for i, (row, vec_id, label) in enumerate(zip(*(chosen[c].to_pylist() for c in (ROW, "vec_id", "label"))))
        ]
        positives: dict[int, list[tuple[int, int]]] = {}
        for r in search(asked, _find_positives, ["anchor"], POSITIVES, f"positives-{start}").orderBy("anchor", "rank").collect():
            positives.setdefault(r["anchor"], []).append((r["score"], r["other_id"]))

        asked = [a._replace(ranges=[(-(-LEAST_SHARE * s // 100), s) for s, _ in positives[a.row]]) for a in asked if a.row in positives]
        pairs = [(a.row, place, a.vec_id, i, s) for a in asked for place, (s, i) in enumerate(positives[a.row])]
        pairs = spark.createDataFrame(pairs, "anchor long, place long, anchor_id long, positive_id long, positive_score long")
        best = search(asked, _find_negatives, ["anchor", "place"], NEGATIVES, f"ranked-{start}").join(F.broadcast(pairs), ["anchor", "place"])
        steps.store(best.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), f"negatives-{start}")
    return spark.read.schema(result).parquet(f"{steps.folder}/negatives-*") if n else spark.createDataFrame([], result)
