"""Toxic documents, by a support vector machine on a subsequence string kernel.

The kernel compares words by the subsequences of four to six characters they share,
with a weight that falls for every character skipped.  So an insult is known
again with another ending, with letters put in, or with dots between them.
Landmark words turn the kernel into a short vector (the Nyström method), and a
linear machine on it separates insults from other words.  A document is as
toxic as its worst word.

As landmarks, kernel and machine are all sums over shared subsequences, the
trained model folds into one weight for each subsequence, and scoring a word
takes a few table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import documents_of, with_own_names
from tickwise.llm.text import Hasher, text_blocks

DECAY = 0.6
# Places of a subsequence's further characters after its first.
GAPS = [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4), (2, 4, 6), (1, 2, 3, 4), (1, 2, 3, 5), (1, 2, 4, 5), (1, 3, 4, 5), (1, 2, 3, 4, 5)]
FACTORS = (0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0x61C88647)
SLOTS = 1 << 18
WIDTH = 24  # bytes of a word seen at once; longer ones are seen in overlapping parts

LABELLED = 5_000  # documents a model is trained on, at most
LANDMARKS = 500
ROUNDS = 4


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts without the lead bytes of characters beyond ASCII, so that an accented letter is one byte."""
    keep = data < 0xC0
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _grid(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Words as rows of bytes in lower case, with a mark at both ends and zeros after it."""
    at = np.arange(-1, WIDTH + 1)
    place = start[:, None] + at
    row = data[np.clip(place, 0, len(data) - 1)]
    row = np.where((row >= 65) & (row <= 90), row + 32, row)
    row[:, 0] = 1
    row[place >= stop[:, None]] = 0
    row[np.arange(len(row)), np.minimum(stop - start + 1, WIDTH + 1)] = 1
    return row


def _subsequences(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot and weight of each subsequence; weights make every word's vector about one long."""
    c = grid.astype(np.uint32)
    slots, weights = [], []
    for places in GAPS:
        n = c.shape[1] - places[-1]
        code = c[:, :n] * np.uint32(0x9E3779B1)
        for k, factor in zip(places, FACTORS):
            code += c[:, k : k + n] * np.uint32(factor)
        code ^= code >> np.uint32(15)
        slots.append((code * np.uint32(0x2C1B3C6D)) >> np.uint32(14))
        weights.append(np.where(c[:, places[-1] :] > 0, np.float32(DECAY ** (places[-1] - len(places))), np.float32(0)))
    slots, weights = np.concatenate(slots, 1), np.concatenate(weights, 1)
    return slots, weights / np.sqrt(np.maximum((weights**2).sum(1, keepdims=True), 1e-9))


def _units(hasher: Hasher, data: np.ndarray, offsets: np.ndarray):
    """What is scored in a block: words, parts of long words, and runs of single letters with spaces between."""
    words, start, stop, at = hasher.words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    single = np.zeros(len(start) + 2, np.int8)
    single[1:-1] = stop - start == 1
    border = np.zeros(len(start), bool)
    border[at[:-1][at[:-1] < len(start)]] = True
    edge = np.flatnonzero((single[1:-1] == 1) & ((single[:-2] == 0) | border))
    last = np.flatnonzero((single[1:-1] == 1) & ((single[2:] == 0) | np.append(border[1:], True)))
    spelled = last - edge >= 2
    starts, stops, texts = [start, start[edge[spelled]]], [stop, stop[last[spelled]]], [text, text[edge[spelled]]]
    start, stop, text = map(np.concatenate, (starts, stops, texts))
    long = np.flatnonzero(stop - start > WIDTH)
    if len(long):
        parts = [(s, min(s + WIDTH, stop[i]), text[i]) for i in long for s in range(start[i] + WIDTH // 2, stop[i] - WIDTH // 4, WIDTH // 2)]
        more = np.array(parts, np.int64).reshape(-1, 3).T
        start, stop, text = (np.concatenate(x) for x in zip((start, stop, text), more))
    return start, stop, text


@dataclass
class Machine:
    """A trained model: a weight for each subsequence, and the line from a word's value to a log-odds."""

    weights: np.ndarray
    bias: float
    slope: float

    def values(self, grid: np.ndarray) -> np.ndarray:
        values = [np.zeros(0)]
        for i in range(0, len(grid), 2000):  # a word's subsequences take some kilobytes
            slots, weights = _subsequences(grid[i : i + 2000])
            values.append((self.weights[slots] * weights).sum(1) + self.bias)
        return np.concatenate(values)

    def probability(self, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * value, -30, 30)))


class Landmarks:
    """Subsequences of the landmark words in order of slot, to compare other words with them."""

    def __init__(self, grid: np.ndarray):
        slots, weights = _subsequences(grid)
        mark, place = np.nonzero(weights)
        order = np.argsort(slots[mark, place], kind="stable")
        self.slots, self.weights, self.marks = slots[mark, place][order], weights[mark, place][order], mark[order]
        self.starts = np.searchsorted(self.slots, np.arange(SLOTS + 1))
        self.count = len(grid)

    def kernel(self, grid: np.ndarray) -> np.ndarray:
        """Kernel of each word with each landmark."""
        parts = [np.zeros((0, self.count), np.float32)]
        for i in range(0, len(grid), 500):
            slots, weights = _subsequences(grid[i : i + 500])
            word, place = np.nonzero(weights)
            first = self.starts[slots[word, place]]
            shared = self.starts[slots[word, place] + np.uint32(1)] - first
            own = np.repeat(np.arange(len(word)), shared)
            other = np.arange(len(own)) + np.repeat(first - np.cumsum(shared) + shared, shared)
            cell = word[own] * self.count + self.marks[other]
            sums = np.bincount(cell, weights[word, place][own] * self.weights[other], len(slots) * self.count)
            parts.append(sums.reshape(-1, self.count).astype(np.float32))
        return np.concatenate(parts)

    def fold(self, line: np.ndarray) -> np.ndarray:
        """A weight for each slot, from one for each landmark."""
        return np.bincount(self.slots, self.weights * line[self.marks], SLOTS).astype(np.float32)


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear machine by Newton steps on the squared hinge loss, both classes weighing the same."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    width = x.shape[1] + 1
    w = np.zeros(width)
    for _ in range(20):
        square, side = penalty * np.eye(width), np.zeros(width)
        for i in range(0, len(x), 1000):
            part = np.column_stack([x[i : i + 1000], np.ones(len(x[i : i + 1000]))])
            near = y[i : i + 1000] * (part @ w) < 1
            part, weighed = part[near], part[near] * share[i : i + 1000][near, None]
            square += weighed.T @ part
            side += weighed.T @ y[i : i + 1000][near]
        new = np.linalg.solve(square, side)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted({w.strip(".,;:!?\"'()").lower() for w in text.as_py().split()} - {""}) for text in batch.column("text")]
        yield pa.record_batch([pa.array(words, pa.list_(pa.string())), batch.column("toxic")], ["words", "toxic"])


def words_of_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct words of each labelled document, and whether it is toxic; whole texts stay on the executors."""
    texts = docs.select("doc_id", "text").join(known, "doc_id").where("text is not null")
    return texts.select("text", F.col("toxic").cast("boolean").alias("toxic")).mapInArrow(_distinct_words, "words array<string>, toxic boolean")


def _grid_of(words: pa.Array) -> np.ndarray:
    _, data, offsets = next(text_blocks(words, 1 << 62), (0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    data, offsets = _letters(data, offsets)
    return _grid(data, offsets[:-1], offsets[1:])


def _highest(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Place of the highest value in each group, the first of equals."""
    order = np.lexsort((-value, group))
    return order[np.flatnonzero(np.diff(group[order], prepend=-1))]


def train_machine(words_of: pa.ListArray, toxic: np.ndarray) -> Machine:
    """Fit the machine to the distinct words of labelled documents.

    Only documents are labelled, so the insults in them are found by turns.  The
    first ones are the words that toxic documents share and no clean one holds,
    too often for chance.  The machine trained on these against words of clean
    documents then names further ones, and is trained again.  Without toxic or
    without clean documents nothing can be learnt, and all score low.
    """
    # Each distinct word is held once, in alphabetical order; documents hold numbers.
    coded = words_of.flatten().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    words, number = coded.dictionary.take(order), np.argsort(order.to_numpy())[coded.indices.to_numpy()]
    doc = np.repeat(np.arange(len(words_of)), np.diff(words_of.offsets.to_numpy()))
    seen_clean = np.bincount(number[~toxic[doc]], minlength=len(words))
    seen_toxic = np.bincount(number[toxic[doc]], minlength=len(words))
    clean = np.argsort(-seen_clean, kind="stable")[: np.count_nonzero(seen_clean)]
    suspicious = seen_clean[number] == 0
    guilty, own = doc[suspicious], number[suspicious]
    if not len(guilty) or not len(clean):
        return Machine(np.zeros(SLOTS, np.float32), -1.0, 4.0)
    order = np.lexsort((own, -seen_toxic[own], guilty))
    guilty, own = guilty[order], own[order]
    suspects, place = np.unique(own, return_inverse=True)

    rng = np.random.default_rng(0)
    common = np.concatenate([clean[:2000], clean[rng.choice(len(clean), min(len(clean), 4000), replace=False)]])
    grids, every = _grid_of(words.take(pa.array(suspects))), _grid_of(words.take(pa.array(clean)))
    common_grid = _grid_of(words.take(pa.array(common)))
    # A word in n documents is in toxic ones alone by chance with odds of (share of toxic) ** n.
    often, times = np.sort(seen_clean + seen_toxic), seen_toxic[suspects]
    sure = suspects[toxic.mean() ** times * (len(often) - np.searchsorted(often, times)) < 0.5]
    if not len(sure):
        sure = np.unique(own[_highest(guilty, seen_toxic[own])])

    worst, machine, hard = sure, None, np.zeros(0, np.int64)
    for _ in range(ROUNDS):
        bad = words.take(pa.array(worst)).to_pylist()
        # Made-up disguises of the insults: a mark between letters, or one letter put in.
        disguised = [mark.join(w) for w in bad for mark in ".-*"] + [w[: len(w) // 2] + "x" + w[len(w) // 2 :] for w in bad]
        top = worst[np.argsort(-seen_toxic[worst], kind="stable")][: LANDMARKS // 4]
        # Clean words that were taken for insults are landmarks too, so that the machine can tell them apart.
        top = np.concatenate([top, clean[hard[: LANDMARKS // 4]]])
        landmarks = _grid_of(words.take(pa.array(np.concatenate([top, common[: LANDMARKS - len(top)]]))))
        marks = Landmarks(landmarks)
        value, vector = np.linalg.eigh(marks.kernel(landmarks).astype(np.float64))
        sound = value > 0.1
        project = (vector[:, sound] / np.sqrt(value[sound])).astype(np.float32)

        groups = [_grid_of(pa.array(bad, pa.string())), _grid_of(pa.array(disguised, pa.string())), common_grid, every[hard]]
        x = np.concatenate([marks.kernel(g) @ project for g in groups])
        w, b = _separate(x, np.repeat([1.0, 1.0, -1.0, -1.0], [len(g) for g in groups]))
        machine = Machine(marks.fold(project @ w), float(b), 4.0)
        values = machine.values(grids)
        named = place[_highest(guilty, values[place])]
        worst = np.union1d(sure, suspects[named[values[named] > 1]])
        now = np.argsort(-machine.values(every))[:1000]
        hard = np.concatenate([now, hard[~np.isin(hard, now)]])
    # The threshold lies between the worst words of clean and of toxic documents.
    score = np.zeros(len(words))
    score[clean], score[suspects] = machine.values(every), values
    highest = np.full(len(toxic), -1.0)
    highest[guilty] = -np.inf
    np.maximum.at(highest, doc, score[number])
    low, high = np.sort(highest[~toxic]), np.sort(highest[np.unique(guilty)])
    cuts = np.unique(np.concatenate([low, high]))
    errors = (len(low) - np.searchsorted(low, cuts, "right")) / max(1, len(low)) + np.searchsorted(high, cuts, "right") / len(high)
    best = np.flatnonzero(errors == errors.min())
    machine.bias -= (cuts[best[0]] + cuts[min(best[-1] + 1, len(cuts) - 1)]) / 2
    return machine


def _held_out(column: str) -> Column:
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(5)) == 0


def machine_for(docs: DataFrame, labels: DataFrame) -> Machine:
    """Train on documents with a known label, leaving out those whose crc32(doc_id) is a multiple of 5.

    At most ``LABELLED`` documents are used, those of smallest hash.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~_held_out("doc_id")).select("doc_id", "toxic")
    known = known.orderBy(F.xxhash64("doc_id")).limit(LABELLED)
    rows = words_of_labelled(docs, known).toArrow().combine_chunks()
    words = pa.concat_arrays(rows["words"].chunks) if len(rows) else pa.array([], pa.list_(pa.string()))
    return train_machine(words, rows["toxic"].to_numpy())


def _scores(model: Machine, hasher: Hasher, column: pa.Array) -> np.ndarray:
    worst = np.full(len(column), -np.inf)
    for first, data, offsets in text_blocks(column):
        data, offsets = _letters(data, offsets)
        start, stop, text = _units(hasher, data, offsets)
        if not len(start):
            continue
        # Equal words have equal values: each is looked up once per block.
        own = hasher.span(hasher.prefix(data), start, stop)
        _, unique, back = np.unique(own, return_index=True, return_inverse=True)
        np.maximum.at(worst, first + text, model.values(_grid(data, start[unique], stop[unique]))[back])
    return np.where(np.isinf(worst), 0.0, model.probability(worst))


def score_documents(docs: DataFrame, machine: Machine) -> DataFrame:
    """Toxicity of each whole text: doc_id and score from 0 to 1.  NULL and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(fold_case=True)
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(_scores(shared.value, hasher, batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, machine: Machine) -> DataFrame:
    """The rows, with all their columns, whose text scores below one half."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(fold_case=True)
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, hasher, batch.column("text")) < 0.5))

    rows = with_own_names(docs)
    return rows.mapInArrow(keep, rows.schema).toDF(*docs.columns)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the rows kept from training marked."""
    docs = documents_of(spark, folder)
    scored = score_documents(docs, machine_for(docs, documents_of(spark, folder, "labels")))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
