"""Near-copies by the Jaccard similarity of five-word shingles, found with parity sketches.

A set's shingles are dealt into blocks by hash, and each block keeps the XOR
of its shingles' hashes.  Two sets differ in at most as many blocks as they
have shingles that only one of them holds, so sets similar enough must agree
in many blocks even among those that each set lists first in a common order.
Joining these finds every pair.  Rare blocks come first in the order, and sets
that agree with others in too few blocks are left out, so that widespread
passages bring nothing together by themselves.  The sets left over must also
agree in a quarter of their runs of three shingles, so that groups stay small in
large corpora, where chains of single shared blocks would join most texts.  What
meets is compared by a parity sketch of one bit per shingle, whose Hamming
distance is a lower bound of the difference, and then exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.storage import LAST, ROW, Steps, documents_of, with_own_names
from tickwise.llm.text import MULTIPLIER, Hasher, mix, text_blocks

WORDS = 5
COUNTERS, PARTS = 1 << 20, 64  # shingle counts kept by hash: 4 MB at any corpus size
SKETCH_BITS = 2048
PRUNED = 2  # times that sets with too few shared blocks are left out
SHARES = 3  # keys are sorted in so many turns, as all at once take up to three times the disk space of the texts
TILE = 2_000  # sets compared with each other at once

PROFILE = f"doc_id long, {ROW} long, set_id long, n_shingles long, part int, counts binary"


def shingle_sets(hasher: Hasher, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text; shorter texts are one shingle, empty ones none."""
    factors = mix(np.arange(1, WORDS + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)
    for first, data, offsets in text_blocks(column):
        words, _, _, at = hasher.words(data, offsets)
        runs = max(0, len(words) - WORDS + 1)
        total = np.zeros(runs, np.uint64)
        for i in range(WORDS):
            total += words[i : i + runs] * factors[i]
        total = mix(total)
        for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if b - a >= WORDS:
                yield first + i, np.unique(total[a : b - WORDS + 1])
            elif b > a:
                yield first + i, mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield first + i, words[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles.sum(keepdims=True) ^ np.uint64(len(shingles))).view(np.int64)[0])


def _count(counts: np.ndarray, shingles: list[np.ndarray]) -> None:
    slots = (np.concatenate(shingles) & np.uint64(COUNTERS - 1)).astype(np.int64)
    counts += np.bincount(slots, minlength=COUNTERS).astype(np.uint32)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and identity of each document's set; at the end of a task, its counts of shingles by hash."""
    hasher, counts = Hasher(fold_case=True), np.zeros(COUNTERS, np.uint32)
    names = ["doc_id", ROW, "set_id", "n_shingles", "part", "counts"]
    for batch in batches:
        ids, sizes, pending = [], [], [np.zeros(0, np.uint64)]
        for _, shingles in shingle_sets(hasher, batch.column("text")):
            ids.append(_set_id(shingles))
            sizes.append(len(shingles))
            pending.append(shingles)
            if len(pending) > 200:
                _count(counts, pending)
                pending = [shingles[:0]]
        _count(counts, pending)
        part, slices = pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column(ROW), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), part, slices], names)
    none = pa.nulls(PARTS, pa.int64())
    slices = pa.array([x.tobytes() for x in counts.reshape(PARTS, -1)], pa.binary())
    yield pa.record_batch([none, none, none, none, pa.array(range(PARTS), pa.int32()), slices], names)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            more = np.frombuffer(counts, np.uint32).astype(np.uint64)
            totals[part] = totals[part] + more if part in totals else more
    for part, total in totals.items():
        least = np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes()
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([least], pa.binary())], ["part", "counts"])


def shingle_counts(profile: DataFrame) -> np.ndarray:
    """Counts over the whole corpus, added up in a fixed number of counters; they only order the blocks."""
    parts = profile.where("part is not null").select("part", "counts")
    sums = parts.repartition(PARTS, "part").mapInArrow(_add_counts, "part int, counts binary").collect()
    totals = np.zeros((PARTS, COUNTERS // PARTS), np.uint32)
    for part, counts in sums:
        totals[part] = np.frombuffer(counts, np.uint32)
    return totals.ravel()


def _bands(size: int) -> list[int]:
    """Size bands a set takes part in: its own, and the one below if a smaller partner may be there.

    A band's blocks outnumber the shingles of its sets, so blocks hold one or two each.
    """
    own = max(0, (size.bit_length() - 10) // 5)
    lower = max(0, ((3 * size // 4).bit_length() - 10) // 5)
    return sorted({own, lower})


def _block_keys(counts, share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The blocks under which each set is looked for: as many of its rarest as a partner may miss, and a quarter more.

    Partners share at least this quarter of the smaller set; ``need`` is what that comes to at least.
    Of the keys, those of one of the ``SHARES`` are given out; equal keys are in the same share.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, frequency, done = Hasher(fold_case=True), counts.value, set()
        for batch in batches:
            keys, sets, needs = [], [], []
            for _, shingles in shingle_sets(hasher, batch.column("text")):
                n = len(shingles)
                own = _set_id(shingles)
                if not n or own in done:
                    continue
                done.add(own)
                common = frequency[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
                for band in _bands(n):
                    block = shingles >> np.uint64(64 - min(40, 16 + 5 * band))
                    start = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
                    parity = mix(np.bitwise_xor.reduceat(shingles, start) + np.uint64(band))
                    rarest = np.lexsort((parity, np.minimum.reduceat(common, start)))
                    # Sets of sizes a <= b with similarity 3/4 differ in at most (a + b) / 7 <= a / 3 shingles.
                    found = parity[rarest[: n // 3 + max(1, n // 4)]]
                    keys.append(found[found % np.uint64(SHARES) == share])
                    sets.append(np.full(len(keys[-1]), own))
                    needs.append(np.full(len(keys[-1]), max(1, 3 * n // 4 // 4), np.int32))
            if keys:
                yield pa.record_batch([np.concatenate(keys).view(np.int64), np.concatenate(sets), np.concatenate(needs)], ["key", "set_id", "need"])

    return keys


def _run_keys(share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each set's runs of three shingles that follow each other by hash; after the last comes the first again.

    Sets of similarity 3/4 differ in at most a quarter of the shingles that
    either has.  Each of these breaks at most three runs, so a quarter stays whole.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(fold_case=True)
        for batch in batches:
            own, keys, sets, needs = batch.column("set_id").to_numpy(), [], [], []
            for row, shingles in shingle_sets(hasher, batch.column("text")):
                run = mix(shingles + mix(np.roll(shingles, -1) + mix(np.roll(shingles, -2))))
                keys.append(run[run % np.uint64(SHARES) == share])
                sets.append(np.full(len(keys[-1]), own[row]))
                needs.append(np.full(len(keys[-1]), (len(shingles) + 3) // 4, np.int32))
            if keys:
                yield pa.record_batch([np.concatenate(keys).view(np.int64), np.concatenate(sets), np.concatenate(needs)], ["key", "set_id", "need"])

    return keys


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key and set: one row for each set of a key, for keys that several sets have."""
    names, last, held = ["key", "set_id", "need"], None, None
    for batch in batches:
        key, own, need = (batch.column(i).to_numpy() for i in range(3))
        if not len(key):
            continue
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        new[0] = (key[0], own[0]) != last
        last = (key[-1], own[-1])
        key, own, need = key[new], own[new], need[new]
        if not len(key):
            continue
        if held is not None:  # the last row so far, and whether it was given out
            key, own, need = (np.concatenate([[h], x]) for h, x in zip(held, (key, own, need)))
        same = key[1:] == key[:-1]
        several = np.zeros(len(key), bool)
        several[1:] |= same
        several[:-1] |= same
        if held is not None:
            several[0] &= not given
        yield pa.record_batch([key[several], own[several], need[several].astype(np.int32)], names)
        given = bool(several[-1]) or (len(key) == 1 and held is not None and given)
        held = key[-1], own[-1], need[-1]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key: link every set with the first one of its key."""
    last_key, hub = None, None
    for batch in batches:
        key, own = (batch.column(i).to_numpy() for i in range(2))
        if not len(key):
            continue
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        least = np.minimum.reduceat(own, start)
        if key[0] == last_key:
            least[0] = min(least[0], hub)
            if least[0] != hub:
                yield pa.record_batch([np.array([hub]), least[:1]], ["a", "b"])
        last_key, hub = key[-1], least[-1]
        least = np.repeat(least, np.diff(np.append(start, len(key))))
        far = own != least
        yield pa.record_batch([own[far], least[far]], ["a", "b"])


def _links(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that hold the group's similar sets together: a forest, as further links would join nothing new."""
    n = np.array([len(s) for s in sets])
    sketch = np.zeros((len(sets), SKETCH_BITS // 8), np.uint8)
    for i, s in enumerate(sets):
        bits = np.bincount((s & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
        sketch[i] = np.packbits((bits & 1).astype(bool))
    sketch = sketch.view(np.uint64)
    root = np.arange(len(sets))
    a, b = [], []
    for i in range(1, len(sets)):
        near = np.flatnonzero((root[:i] != root[i]) & (4 * np.minimum(n[:i], n[i]) >= 3 * np.maximum(n[:i], n[i])))
        apart = np.bitwise_count(sketch[near] ^ sketch[i]).sum(1, dtype=np.int64)
        maybe = 7 * apart <= n[near] + n[i]
        for j in near[maybe][np.argsort(apart[maybe], kind="stable")]:
            if root[j] == root[i]:
                continue
            at = np.minimum(np.searchsorted(sets[j], sets[i]), n[j] - 1)
            shared = int((sets[j][at] == sets[i]).sum())
            if 100 * shared >= 75 * (n[i] + n[j] - shared):
                root[root == root[i]] = root[j]
                a.append(ids[i])
                b.append(ids[j])
    return a, b


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group: compare the texts of each group, one group in memory at a time."""
    hasher = Hasher(fold_case=True)
    group, ids, sets = None, [], []

    def solved() -> pa.RecordBatch:
        a, b = _links(np.array(ids), sets)
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        groups = list(zip(batch.column("component").to_pylist(), batch.column("tile").to_pylist()))
        own = batch.column("set_id").to_pylist()
        for row, shingles in shingle_sets(hasher, batch.column("text")):
            if groups[row] != group:
                if len(ids) > 1:
                    yield solved()
                group, ids, sets = groups[row], [], []
            ids.append(own[row])
            sets.append(shingles)
    if len(ids) > 1:
        yield solved()


def _classes(docs: DataFrame, steps: Steps) -> DataFrame:
    """Of numbered rows: doc_id, row number, n_shingles and ``least``, the doc_id and number of the first row of its class.

    Equal sets are compared once.  Sets that may be similar form groups; a
    group of more than ``TILE`` sets is compared in pairs of tiles.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", ROW, "text")
    profile = steps.store(texts.mapInArrow(_profile, PROFILE), "profile")
    counts = spark.sparkContext.broadcast(shingle_counts(profile))

    def shared(keys: DataFrame, name: str) -> DataFrame:
        return steps.store(keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_shared, keys.schema), name)

    def strong(rows: DataFrame) -> DataFrame:
        sets = rows.groupBy("set_id").agg(F.count("*").alias("n"), F.max("need").alias("least")).where("n >= least")
        return rows.join(sets.select("set_id"), "set_id").select("key", "set_id", "need")

    def agreeing(rows: DataFrame, keys_of: Callable, name: str) -> DataFrame:
        shares = [rows.mapInArrow(keys_of(i), "key long, set_id long, need int") for i in range(SHARES)]
        return strong(reduce(DataFrame.union, [shared(keys, f"{name}-{i}") for i, keys in enumerate(shares)]))

    rows = agreeing(texts.select("text"), lambda i: _block_keys(counts, i), "shared-0")
    for turn in range(1, PRUNED):
        rows = strong(shared(rows, f"shared-{turn}"))
    met = rows.select("set_id").distinct()
    profile = profile.where("part is null").select("doc_id", ROW, "set_id", "n_shingles")
    first = profile.where("n_shingles > 0").groupBy("set_id").agg(F.min(ROW).alias(ROW))
    texts = steps.store(texts.select(ROW, "text").join(first.join(met, "set_id"), ROW).select("set_id", "text"), "met")
    rows = agreeing(texts, _run_keys, "runs")
    edges = rows.select("key", "set_id").repartition("key").sortWithinPartitions("key").mapInArrow(_neighbours, "a long, b long").distinct()
    groups = components(edges, steps, "candidates")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("set_id"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    members = (
        groups.withColumnRenamed("node", "set_id")
        .join(sizes, "component")
        .select("set_id", "component", own.alias("own"), other.alias("other"))
        .select("set_id", "component", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )
    compared = (
        texts.join(members, "set_id")
        .repartition("component", "tile")
        .sortWithinPartitions("component", "tile")
        .mapInArrow(_compare, "a long, b long")
    )
    classes = components(steps.store(compared, "links"), steps, "classes")

    class_id = F.coalesce("component", "set_id")
    named = profile.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("class", class_id)
    own = F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("place"), "doc_id", ROW)  # rows without an id come last
    least = named.where("n_shingles > 0").groupBy("class").agg(F.min(own).alias("least"))
    return named.join(least, "class", "left").select(
        "doc_id", ROW, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(own).alias("least")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """Classes of documents that links of similarity 0.75 or more connect.

    Words are runs of characters other than space and controls 9 to 13, with
    A-Z in lower case.  A document's set holds its distinct five-word shingles;
    with fewer words, the whole sequence as one; without any, nothing, and it
    links with nothing.  Returns doc_id, n_shingles, component_id (the smallest
    doc_id of its class).  Other columns are not read; NULL texts read as empty.
    """
    steps = Steps(docs.sparkSession, "similar-text")
    classes = _classes(steps.number(docs.select("doc_id", "text")), steps)
    return classes.select("doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows, with all their columns, that stand for their class of similar documents: one row of each class."""
    steps = Steps(docs.sparkSession, "similar-text")
    rows = steps.number(with_own_names(docs))
    first = _classes(rows, steps).where(F.col(ROW) == F.col(f"least.{ROW}")).select(ROW)
    return rows.join(first, ROW, "left_semi").drop(ROW).toDF(*docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest document that links lead to."""
    return similar_documents(documents_of(spark, folder))
