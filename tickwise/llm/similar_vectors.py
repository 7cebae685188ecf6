"""Near-copies among vectors, by sorted projection passes.

Each pass gives every vector a code of random hyperplane signs, sorts by label
and code, and compares each vector with its nearest neighbours in that order.
Vectors that are alike agree in the first signs of some pass, so they stand
close there.  Links found in any pass join vectors to classes.  Where very many
vectors are nearly alike a pass finds fewer of the links, so passes go on in
each label until they join no more classes.  A class may
hold more vectors than a window, so its links are counted by comparing all its
members, in tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.storage import ROW, Steps, documents_of

LEAST_COSINE = 0.98
PASSES, TOGETHER = 16, 4  # passes over every label, and how many share a shuffle
WINDOW = 100  # neighbours on each side
BITS = 62
TILE = 4_000  # vectors of a class compared with each other at once


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _codes(passes: range) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = len(batch)
            for size in set(batch.column("size").to_pylist()):
                part = batch.filter(pa.array(batch.column("size").to_numpy() == size)) if rows else batch
                x = _matrix(part.column("vector"))
                for turn in passes:
                    planes = np.random.default_rng(turn).standard_normal((size, BITS))
                    codes = (x @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                    columns = [pa.array(np.full(len(part), turn), pa.int32()), part.column("label"), pa.array(codes), part.column("vec_id"), part.column("vector")]
                    yield pa.record_batch(columns, ["turn", "label", "code", "vec_id", "vector"])

    return code


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of pass, label and code: compare each with those up to ``WINDOW`` places before it.

    Gives the links that hold together what is alike, not every pair of a dense group.
    """
    rest = None
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = pa.Table.from_batches([batch.slice(start, 1000)])
            before = 0 if rest is None else len(rest)
            table = part if rest is None else pa.concat_tables([rest, part]).combine_chunks()
            group = table["turn"].to_numpy().astype(np.int64) << 32 | table["label"].to_numpy().astype(np.int64) & 0xFFFFFFFF
            ids, vectors = table["vec_id"].to_numpy(), table["vector"].combine_chunks()
            vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                x = _matrix(vectors.take(pa.array(same)))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                new = np.flatnonzero(same >= before)
                if not len(new):
                    continue
                alike = x @ x.T >= LEAST_COSINE
                i, j = np.nonzero(alike[new])
                i = new[i]
                near = (j < i) & (same[i] - same[j] <= WINDOW) & (group[same[i]] == group[same[j]])
                i, j = i[near], j[near]
                nearest = np.zeros(len(same), np.int64)
                np.maximum.at(nearest, i, j)
                # What the nearest one links with is joined through it.
                needed = (j == nearest[i]) | ~alike[nearest[i], j]
                a, b = ids[same[i[needed]]], ids[same[j[needed]]]
                yield pa.record_batch([np.maximum(a, b), np.minimum(a, b)], ["a", "b"])
            rest = table.slice(max(0, len(table) - WINDOW))


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of class and tiles: with how many others of its group each vector links, copies counted."""

    def counted(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, times, own, low, high = (table[c].to_numpy() for c in ("vec_id", "times", "own", "low", "high"))
        x = _matrix(pa.concat_arrays(table["vector"].chunks))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for start in range(0, len(ids), 500):
            rows = np.arange(start, min(start + 500, len(ids)))
            near = x[rows] @ x.T >= LEAST_COSINE
            near[rows - start, rows] = False
            if low[0] != high[0]:  # pairs within a tile are counted where the tile meets itself
                near &= own[rows, None] != own
            yield pa.record_batch([pa.array(ids[rows]), pa.array(near @ times)], ["first", "others"])

    group, held = None, []
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy() for c in ("component", "low", "high")])
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])) if len(keys) else []
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if group is not None and tuple(keys[start]) != group:
                yield from counted(pa.Table.from_batches(held))
                held = []
            group = tuple(keys[start])
            held.append(batch.slice(start, stop - start))
    if held:
        yield from counted(pa.Table.from_batches(held))


def _pairs(distinct: DataFrame, passes: range, steps: Steps) -> DataFrame:
    """Links (a, b) found in some passes."""
    found, kind = [], distinct.schema["vector"].dataType.simpleString()  # of float or double
    for start in passes[::TOGETHER]:
        coded = distinct.mapInArrow(_codes(range(start, start + TOGETHER)), f"turn int, label int, code long, vec_id long, vector {kind}")
        ordered = coded.repartitionByRange("turn", "label", "code").sortWithinPartitions("turn", "label", "code")
        found.append(steps.store(ordered.mapInArrow(_compare, "a long, b long").distinct(), f"pairs-{start}"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct()


def _classes(distinct: DataFrame, steps: Steps) -> DataFrame:
    """Classes of linked vectors, (node, component).

    After the first passes, more follow in the labels where the last ones still
    joined classes, twice as many each time.
    """
    classes = components(steps.store(_pairs(distinct, range(PASSES), steps), "pairs"), steps, "classes")
    done, more, open_ = PASSES, TOGETHER, distinct
    while True:
        joined = _pairs(open_, range(done, done + more), steps)
        for end in ("a", "b"):
            own = classes.select(F.col("node").alias(end), F.col("component").alias("class"))
            joined = joined.join(own, end, "left").withColumn(end, F.coalesce("class", end)).drop("class")
        joined = steps.store(joined.where("a <> b").select("a", "b").distinct(), f"joined-{done}")
        if joined.isEmpty():
            return classes
        classes = components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(joined), steps, f"classes-{done}")
        labels = distinct.join(joined.select(F.col("a").alias("vec_id")).distinct(), "vec_id", "left_semi").select("label").distinct()
        open_ = distinct.join(steps.store(labels, f"labels-{done}"), "label", "left_semi").select(distinct.columns)
        done, more = done + more, 2 * more


def _links_in_classes(classes: DataFrame, distinct: DataFrame, times: DataFrame) -> DataFrame:
    """Links of each vector, (first, others).  A class of more than ``TILE`` vectors is compared in pairs of tiles."""
    tiles = classes.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    members = classes.withColumnRenamed("node", "vec_id").join(tiles, "component").select("vec_id", "component", own.alias("own"), other.alias("other"))
    members = members.join(times.withColumnRenamed("first", "vec_id"), "vec_id").join(distinct.select("vec_id", "vector"), "vec_id")
    groups = members.select("vec_id", "times", "vector", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    key = ["component", "low", "high"]
    counts = groups.repartition(*key).sortWithinPartitions(*key).mapInArrow(_count_links, "first long, others long")
    return counts.groupBy("first").agg(F.sum("others").alias("others"))


def _links_and_classes(vectors: DataFrame, steps: Steps) -> DataFrame:
    """For vectors with unique ids: vec_id, n_links and class, the smallest id that links lead to."""
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    usable = vectors.where(e.isNotNull() & F.col("label").isNotNull() & sound)
    plain = F.transform(e, lambda x: x + F.lit(0).cast("float")).alias("vector")  # -0.0 equals 0.0
    copies = usable.select("vec_id", "label", plain).withColumn("content", F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256))
    groups = copies.groupBy("label", "content").agg(F.min("vec_id").alias("first"), F.count("*").alias("times"))
    member = steps.store(copies.select("vec_id", "label", "content").join(groups, ["label", "content"]).select("vec_id", "first", "times"), "copies")
    distinct = vectors.join(member.where("vec_id = first").select("vec_id"), "vec_id").select("vec_id", "label", plain)
    distinct = steps.store(distinct.withColumn("size", F.size("vector")), "distinct")

    times = member.where("vec_id = first").select("first", "times")
    classes = _classes(distinct, steps)
    linked = _links_in_classes(classes, distinct, times)
    known = member.join(linked, "first", "left").join(classes.withColumnRenamed("node", "first"), "first", "left")
    known = known.select("vec_id", (F.col("times") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("class"))
    result = vectors.select("vec_id").join(known, "vec_id", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class", "vec_id").alias("class"))


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Links and classes of vectors with equal labels and a cosine of at least 0.98.

    Returns vec_id, n_links, component_id and kept (whether the vector stands
    for its class).  Vectors that are NULL, zero, or hold NULL, NaN or infinite
    components, and those without a label, link with nothing.  Equal vectors
    are compared once and counted as often as they occur, so any number of
    copies costs one row in each pass.  Rows that share an id, or have none,
    count as vectors of their own.
    """
    steps = Steps(vectors.sparkSession, "similar-vectors")
    numbered = steps.number(vectors.select("vec_id", "label", "embedding"))
    found = _links_and_classes(numbered.select(F.col(ROW).alias("vec_id"), "label", "embedding"), steps)
    named = numbered.select(ROW, "vec_id").join(found.withColumnRenamed("vec_id", ROW), ROW)
    # A class is named after its smallest id.
    least = named.groupBy("class").agg(F.min("vec_id").alias("component_id"))
    result = named.join(least, "class").select("vec_id", "n_links", "component_id")
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links, its class and whether it stands for the class."""
    return similar_vectors(documents_of(spark, folder, "embeddings"))
