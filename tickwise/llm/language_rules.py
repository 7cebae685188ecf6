"""Quality rules: texts whose characters or common words are spread unlike their language's.

Every language's own documents give its reference: how often each class of
characters and each common word occurs.  A document fails when its
Jensen-Shannon distance from the reference is too large, or its common words
are those of another language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import Steps, documents_of
from tickwise.llm.text import Hasher, text_blocks

SYMBOLS = b"#*$%&|<>"
SLOTS = 4096  # words are counted by hash
COMMON = 50  # most frequent slots of a language that stand for its common words
LEAST_WORDS = 50  # below it the histograms say little, and the text fails for its length
CLASS_DISTANCE = 0.25
# Limits in common words, from 10,000 documents in four languages.  A text with n of its language's common
# words has a squared distance of at most LONG_TEXT + CHANCE / n; texts with marks stuck to their words lie above
# WORD_DISTANCE.  These limits and the comparison with other languages keep 98 % of a language's sound texts
# and 1 % of those in another language.
WORD_DISTANCE, LONG_TEXT, CHANCE = 0.8, 0.22, 7.5
CLEARLY = 0.05  # variants of one language, such as en and en-GB, lie closer together

# Character classes: space, lower case, upper case, digits, sentence marks, symbols, other marks, beyond ASCII.
CLASSES = 8
CLASS_OF = np.full(256, 6, np.int64)
CLASS_OF[[9, 10, 11, 12, 13, 32]] = 0
CLASS_OF[97:123], CLASS_OF[65:91], CLASS_OF[48:58] = 1, 2, 3
CLASS_OF[list(b".,;:?'\"-()")] = 4
CLASS_OF[list(SYMBOLS)] = 5
CLASS_OF[128:] = 7

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _again(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs elsewhere in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _measure(hasher: Hasher, column: pa.Array):
    """(row, counts, character classes, word slots) of each text."""
    for first, data, offsets in text_blocks(column):
        words, start, stop, at = hasher.words(data, offsets)
        sums = hasher.prefix(data)
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
        chars = lead[stop] - lead[start]
        slots = (words >> np.uint64(52)).astype(np.int64)
        triples = words[:-2] * np.uint64(3) + (words[1:-1] ^ (words[2:] >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + words[2:]
        for i in range(len(offsets) - 1):
            a, b, lo, hi = at[i], at[i + 1], offsets[i], offsets[i + 1]
            text = data[lo:hi]
            classes = np.bincount(CLASS_OF[text], minlength=CLASSES)
            # Lines that hold a word, and those equal to an earlier one.
            breaks = np.flatnonzero(text == 10) + lo
            begin, end = np.concatenate([[lo], breaks + 1]), np.concatenate([breaks, [hi]])
            filled = np.searchsorted(start[a:b], begin) < np.searchsorted(start[a:b], end)
            lines = hasher.span(sums, begin[filled], end[filled])
            repeated = np.zeros(b - a, bool)
            if b - a > 3:
                again = np.flatnonzero(_again(triples[a : b - 2]))
                for k in range(3):
                    repeated[again + k] = True
            counts = (b - a, chars[a:b].sum(), classes[5], len(lines) - len(np.unique(lines)), repeated.sum())
            yield first + i, counts, classes, slots[a:b]


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of a task: counts of character classes and word slots."""
    hasher, totals = Hasher(), {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, data, offsets in text_blocks(batch.column("text")):
            words, _, _, at = hasher.words(data, offsets)
            slots = (words >> np.uint64(52)).astype(np.int64)
            for i in range(len(offsets) - 1):
                total = totals.setdefault(languages[first + i], np.zeros(CLASSES + SLOTS, np.int64))
                total[:CLASSES] += np.bincount(CLASS_OF[data[offsets[i] : offsets[i + 1]]], minlength=CLASSES)
                np.add.at(total, CLASSES + slots[at[i] : at[i + 1]], 1)
    for language, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array([language] * len(at), pa.string()), at, total[at]], ["lang", "slot", "n"])


def language_references(docs: DataFrame) -> DataFrame:
    """One row per language: counts of its character classes, and slots and counts of its common words.

    Counted over all documents.  Documents without a language share a reference of their own.
    """
    counts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(_language_counts, "lang string, slot long, n long")
    counts = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    every = F.collect_list(F.struct((-F.col("n")).alias("n"), "slot"))  # a fixed number of slots per language
    words = F.slice(F.sort_array(F.filter(every, lambda x: x["slot"] >= CLASSES)), 1, COMMON)
    classes = F.filter(every, lambda x: x["slot"] < CLASSES)
    return counts.groupBy("lang").agg(classes.alias("classes"), words.alias("words"))


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of histograms along the last axis, from 0 (alike) to 1; 0 if either is empty."""
    p, q = np.broadcast_arrays(p, q)
    filled = (p.sum(-1) > 0) & (q.sum(-1) > 0)
    p, q = (x / np.maximum(x.sum(-1, keepdims=True), 1) for x in (p, q))
    m = (p + q) / 2

    def gain(x: np.ndarray) -> np.ndarray:
        return (x * np.log2(np.divide(x, m, out=np.ones_like(m), where=x > 0))).sum(-1)

    return np.where(filled, np.maximum(0.0, (gain(p) + gain(q)) / 2) ** 0.5, 0.0)


class References:
    """What is usual in each language, as arrays with one row per language."""

    def __init__(self, rows: list):
        self.row_of = {row["lang"]: i for i, row in enumerate(rows)}
        self.classes = np.zeros((len(rows), CLASSES))
        self.slots, self.share = np.zeros((len(rows), COMMON), np.int64), np.zeros((len(rows), COMMON))
        for i, row in enumerate(rows):
            for x in row["classes"]:
                self.classes[i, x["slot"]] = -x["n"]
            for k, x in enumerate(row["words"]):
                self.slots[i, k], self.share[i, k] = x["slot"] - CLASSES, -x["n"]
        self.named = np.array([row["lang"] != "" for row in rows], bool)

    def word_distance(self, language: str, slots: np.ndarray) -> tuple[float, bool]:
        """Distance of a text from its language in common words, and whether that is near enough.

        Only common words are compared, each among the others.  The fewer a
        text has, the farther chance takes it.  Another language must not be
        clearly nearer.  A text without a language is held against the nearest.
        """
        own = np.bincount(slots, minlength=SLOTS)[self.slots] * (self.share > 0)
        found = own.sum(1)
        distance = np.where(found > 0, divergence(own, self.share), 1.0)
        i = self.row_of[language] if language else int(distance.argmin())
        limit = min(WORD_DISTANCE, (LONG_TEXT + CHANCE / max(1, found[i])) ** 0.5)
        nearest = distance[self.named].min(initial=1.0)
        return float(distance[i]), bool(distance[i] <= limit and (not language or distance[i] <= nearest + CLEARLY))


def _judge(references: References) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", *COUNTS, "class_distance", "word_distance", "usual_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            rows = []
            for row, counts, classes, slots in _measure(hasher, batch.column("text")):
                known = references.classes[references.row_of[languages[row]]] if languages[row] in references.row_of else np.zeros(CLASSES)
                words = references.word_distance(languages[row], slots) if len(slots) else (0.0, False)
                rows.append((*map(int, counts), float(divergence(classes, known)), *words))
            if rows:
                yield pa.record_batch([batch.column("doc_id"), *(np.array(c) for c in zip(*rows))], names)

    return judge


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts of each document, its distances from its language, and whether it is kept.

    A text is kept if it has ``LEAST_WORDS`` words, at most half of them in
    repeated three-word windows, and is close enough to its language in
    character classes and common words.  NULL texts read as empty and fail.
    """
    steps = Steps(docs.sparkSession, "language-rules")
    references = References(steps.store(language_references(docs), "references").collect())  # a fixed size per language
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, class_distance double, word_distance double, usual_words boolean"
    judged = texts.mapInArrow(_judge(references), schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.col("class_distance") <= CLASS_DISTANCE) & F.col("usual_words")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & near).drop("usual_words")


def divergence_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    return judge_documents(documents_of(spark, folder))
