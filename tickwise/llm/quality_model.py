"""Document quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector.  A word's own vector is the sum of
the index vectors of what stands around it in the corpus: its neighbours and
its ending.  A document is the mean of its words' vectors, and a network of
two layers turns it into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import documents_of
from tickwise.llm.text import Hasher, mix, text_blocks

WORDS = 1 << 13  # vectors are kept by word hash, so their table has one size for any corpus
SIZE = 64
PARTS = 16
LABELLED = 20_000  # documents the network is trained on, at most
HIDDEN, EPOCHS = 32, 300


def _tokens(hasher: Hasher, data: np.ndarray, offsets: np.ndarray):
    """Word slots, slots of their last two bytes, and for each text the index of its first word."""
    words, start, stop, at = hasher.words(data, offsets)
    ending = data[stop - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(start, stop - 2)]
    slots = (words >> np.uint64(51)).astype(np.int64)
    return slots, (mix(ending + np.uint64(1 << 20)) >> np.uint64(51)).astype(np.int64), at


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of index vectors around every word of a task; an index vector has one 1 and one -1."""
    hasher, total = Hasher(), np.zeros(WORDS * SIZE)
    up, down = ((mix(np.arange(WORDS, dtype=np.uint64) + np.uint64(k << 32)) >> np.uint64(58)).astype(np.int64) for k in (1, 2))
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column("text")):
            slots, endings, at = _tokens(hasher, data, offsets)
            if len(slots) < 2:
                continue
            inner = np.ones(len(slots), bool)
            inner[at[:-1][at[:-1] < len(slots)]] = False  # no neighbour across texts
            after = np.flatnonzero(inner)
            word = np.concatenate([slots[after], slots[after - 1], slots, endings]) * SIZE
            around = np.concatenate([slots[after - 1], slots[after], endings, endings])
            total += np.bincount(word + up[around], minlength=len(total)) - np.bincount(word + down[around], minlength=len(total))
    parts = [x.tobytes() for x in total.reshape(PARTS, -1)]
    yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
            totals[part] = totals.get(part, 0) + np.frombuffer(sums)
    for part, total in totals.items():
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, gathered over all documents and scaled to length 1."""
    sums = docs.select("text").mapInArrow(_gather, "part int, sums binary")
    table = np.zeros((PARTS, WORDS * SIZE // PARTS))
    for part, total in sums.repartition(PARTS, "part").mapInArrow(_add, "part int, sums binary").collect():
        table[part] = np.frombuffer(total)
    table = table.reshape(WORDS, SIZE)
    table -= table.mean(0)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(vectors: np.ndarray, hasher: Hasher, column: pa.Array) -> np.ndarray:
    """Mean vectors of each text's words and of their endings, side by side; zeros for an empty text."""
    out = np.zeros((len(column), 2 * SIZE), np.float32)
    for first, data, offsets in text_blocks(column):
        slots, endings, at = _tokens(hasher, data, offsets)
        for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if b > a:
                out[first + i, :SIZE] = vectors[slots[a:b]].mean(0)
                out[first + i, SIZE:] = vectors[endings[a:b]].mean(0)
    return out


@dataclass
class Network:
    """Two layers on standardised vectors, and the temperature that their output is divided by."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((x - self.mean) / self.spread @ w + b) @ v + c

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit the network by Adam on four fifths of the rows, and its temperature on the rest.

    With one label only, the share of good rows is all that is learnt.
    """
    rng = np.random.default_rng(0)
    net = Network(x.mean(0) if len(x) else 0.0, (x.std(0) if len(x) else 0.0) + 1e-3, [])
    share = float(np.clip((y.sum() + 1) / (len(y) + 2), 0.01, 0.99))
    width = x.shape[1]
    net.layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    if len(set(y.tolist())) < 2:
        return net
    rest = rng.random(len(x)) < 0.2
    z, t = (x[~rest] - net.mean) / net.spread, y[~rest]
    first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    for turn in range(1, EPOCHS + 1):
        w, b, v, c = net.layers
        hidden = np.tanh(z @ w + b)
        miss = (1 / (1 + np.exp(-np.clip(hidden @ v + c, -30, 30))) - t) / len(t)
        back = np.outer(miss, v) * (1 - hidden**2)
        slopes = [z.T @ back + 1e-4 * w, back.sum(0), hidden.T @ miss + 1e-4 * v, miss.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            net.layers[i] = net.layers[i] - 0.01 * (first[i] / (1 - 0.9**turn)) / (np.sqrt(second[i] / (1 - 0.999**turn)) + 1e-8)
    if rest.any():
        logits, t = net.logits(x[rest]), y[rest]
        losses = {k: np.logaddexp(0, np.where(t > 0, -logits, logits) / k).mean() for k in np.geomspace(0.25, 8, 41)}
        net.temperature = float(min(losses, key=losses.get))
    return net


def _held_out(column: str) -> Column:
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(3)) == 1


def _pool(vectors) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            rows = [r.tobytes() for r in _pooled(vectors.value, hasher, batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "vector"])

    return pool


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of each whole text: doc_id and score from 0 to 1.

    The network learns from at most ``LABELLED`` labelled documents, those of
    smallest hash, and never from those whose crc32(doc_id) leaves 1 when
    divided by 3.  NULL and empty texts are scored as an all-zero vector.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs))
    known = labels.where(F.col("quality").isNotNull() & ~_held_out("doc_id")).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id")).limit(LABELLED)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", F.col("quality").cast("double"))
    rows = sorted(rows.mapInArrow(_pool(vectors), "doc_id long, quality double, vector binary").collect())
    x = np.array([np.frombuffer(r.vector, np.float32) for r in rows], np.float64).reshape(-1, 2 * SIZE)
    network = spark.sparkContext.broadcast(train_network(x, np.array([r.quality for r in rows])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            scores = network.value.probability(_pooled(vectors.value, hasher, batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the rows kept from training marked."""
    scored = score_quality(documents_of(spark, folder), documents_of(spark, folder, "labels"))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
