"""Removal of text that repeats earlier text, by longest previous factors in suffix order.

A byte goes when a string of ``length`` bytes that covers it also starts
earlier in the corpus.  In the array of longest previous factors that is every
position whose entry reaches ``length``; only suffixes with equal first
``length`` bytes can cause it, and in suffix order these stand in one run.
The corpus has no single suffix array here.  Instead:

1.  Each text is cut into regions: maximal runs of windows (strings of
    ``length`` bytes) that share the place of their smallest 32-byte gram, by
    hash.  Equal windows have the same smallest gram, so they meet under one
    key, and no region repeats itself.
2.  Under each key a region equal to an earlier one is a repeat as a whole.
    The others, where repeats begin and end, go on with their bytes.
3.  Those few regions are dealt by key, their suffixes are sorted, and the
    previous and next smaller positions in suffix order decide for each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import LAST, ROW, Steps, documents_of, with_own_names
from tickwise.llm.text import Hasher, mix, text_blocks

GRAM = 32
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
LENGTH = 100
GROUP = 20_000  # regions of one key that are sorted together; keys with more are dealt by window

REGION = f"key long, content long, doc_id long, {ROW} long, start long, windows int"
INTERVAL = f"{ROW} long, start long, stop long"


def _least_in_windows(grams: np.ndarray, width: int) -> np.ndarray:
    least, size = grams, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def _regions(hasher: Hasher, data: np.ndarray, offsets: np.ndarray, length: int):
    """Regions of a block: key, hash of their bytes, start and number of windows."""
    gram = min(GRAM, length)
    at = np.arange(len(data) - gram + 1)
    sums = hasher.prefix(data)
    grams = hasher.span(sums, at, at + gram)
    # Half hash, half position: the least is the first of the smallest grams.
    least = _least_in_windows((grams >> HALF << HALF) | at.astype(np.uint64), length - gram + 1)
    inside = np.ones(len(least), bool)
    for edge in offsets[1:-1]:
        inside[max(0, edge - length + 1) : edge] = False
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(least))
    start, stop = start[inside[start]], stop[inside[start]]
    key = grams[(least[start] & LOW).astype(np.int64)]
    return key, hasher.span(sums, start, stop - 1 + length), start, stop - start


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids, rows = batch.column("doc_id").to_numpy(), batch.column(ROW).to_numpy()
            for first, data, offsets in text_blocks(batch.column("text")):
                if len(data) < length:
                    continue
                key, content, start, windows = _regions(hasher, data, offsets, length)
                text = np.searchsorted(offsets, start, "right") - 1
                doc, row, start = ids[first + text], rows[first + text], start - offsets[text]
                # Of equal regions in a block only the first can matter to others: the rest are known repeats,
                # dealt by their own place so that copies do not crowd one key.
                order = np.lexsort((start, row, doc, content, key))
                key, content, doc, row, start, windows = (x[order] for x in (key, content, doc, row, start, windows))
                repeat = np.zeros(len(key), bool)
                repeat[1:] = (key[1:] == key[:-1]) & (content[1:] == content[:-1])
                key = np.where(repeat, mix(row.astype(np.uint64) + start.astype(np.uint64)), key)
                yield pa.record_batch(
                    [key.view(np.int64), content.view(np.int64), doc, row, start, np.where(repeat, -windows, windows).astype(np.int32)],
                    ["key", "content", "doc_id", ROW, "start", "windows"],
                )

    return cut


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regions sorted by key, content and place: mark whole repeats, keep those whose key has several contents.

    Only the last row of a batch is carried to the next, so a key may have any number of regions.
    """
    names = ["key", ROW, "start", "windows", "whole"]
    last_key = last_content = None
    held = None  # first region of a key, until a second content shows up
    for batch in batches:
        key, content, row, start, windows = (batch.column(c).to_numpy() for c in ("key", "content", ROW, "start", "windows"))
        known = windows < 0
        if known.any():
            yield pa.record_batch([key[known], row[known], start[known], -windows[known], np.ones(known.sum(), bool)], names)
            key, content, row, start, windows = (x[~known] for x in (key, content, row, start, windows))
        if not len(key):
            continue
        new_key, new_content = np.ones(len(key), bool), np.ones(len(key), bool)
        new_key[1:] = key[1:] != key[:-1]
        new_content[1:] = content[1:] != content[:-1]
        new_key[0] = last_key is None or key[0] != last_key
        new_content[0] = new_key[0] or content[0] != last_content
        new_content |= new_key
        last_key, last_content = key[-1], content[-1]
        heads = np.flatnonzero(new_content)
        first = new_key[heads]
        several = ~first
        several[:-1] |= ~first[1:]
        if len(heads) and held is not None:
            if not first[0]:
                yield pa.record_batch([np.array([x]) for x in held] + [np.array([False])], names)
            held = None
        if len(heads) and not several[-1]:
            i = heads[-1]
            held = (key[i], row[i], start[i], windows[i])
        keep = np.concatenate([np.flatnonzero(~new_content), heads[several]])
        whole = np.arange(len(keep)) < (~new_content).sum()
        yield pa.record_batch([key[keep], row[keep], start[keep], windows[keep], whole], names)


def _slices(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Take the bytes of each open region from its text; keys with very many regions are dealt window by window."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for i, regions in enumerate(batch.column("regions")):
                text = texts[i].as_buffer()
                rows = []
                key, start, windows, crowded = (regions.values.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                for k, s, n, many in zip(key, start, windows, crowded):
                    if not many:
                        rows.append((k, s, text[s : s + n - 1 + length].to_pybytes()))
                        continue
                    part = np.frombuffer(text, np.uint8)[s : s + n - 1 + length]
                    at = np.arange(n)
                    own = mix(hasher.span(hasher.prefix(part), at, at + length) ^ np.int64(k).view(np.uint64)).view(np.int64)
                    rows += [(own[j], s + j, part[j : j + length].tobytes()) for j in range(n)]
                if rows:
                    keys, starts, parts = zip(*rows)
                    own = [pa.repeat(batch.column(c)[i], len(rows)) for c in ("doc_id", ROW)]
                    yield pa.record_batch(
                        [pa.array(keys, pa.int64()), *own, pa.array(starts, pa.int64()), pa.array(parts, pa.binary())],
                        ["key", "doc_id", ROW, "start", "bytes"],
                    )

    return take


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """For each position with ``length`` bytes after it, the rank of these bytes: by prefix doubling, equal bytes get equal ranks."""
    rank = data.astype(np.uint64)
    width = 1
    while width < 8 and 2 * width <= length:  # the first bytes fit a number
        rank = (rank[:-width] << np.uint64(8 * width)) | rank[width:]
        width *= 2
    while width < length:
        step = min(width, length - width)
        _, rank = np.unique(rank, return_inverse=True)
        rank = (rank[:-step].astype(np.uint64) << np.uint64(32)) | rank[step:].astype(np.uint64)
        width += step
    return rank


def previous_factors(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """For each position in ``places``, its longest previous factor as far as it matters: ``length``, or 0 if it is shorter.

    ``places`` are positions in ``data`` in order of precedence, each with
    ``length`` bytes after it.  The longest match of a suffix with an earlier one
    is with the previous or the next smaller position in suffix order.  It
    reaches ``length`` if that neighbour stands in the same run of suffixes whose
    first ``length`` bytes are equal.
    """
    if not len(places):
        return np.zeros(0, np.int64)
    rank = suffix_ranks(data, length)[places]
    order = np.argsort(rank)
    run = np.cumsum(np.concatenate([[0], rank[order[1:]] != rank[order[:-1]]]))
    # Each run lies below those before it and above those after it, so that a minimum never looks beyond its own.
    below, above = order - run * len(places), order + run * len(places)
    matched = np.zeros(len(places), bool)
    matched[1:] = np.minimum.accumulate(below)[:-1] < below[1:]  # a previous smaller position
    matched[:-1] |= np.minimum.accumulate(above[::-1])[::-1][1:] < above[:-1]  # a next smaller position
    factors = np.zeros(len(places), np.int64)
    factors[order[matched]] = length
    return factors


def _sorted_suffixes(length: int, limit: int = 1 << 20) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Regions sorted by key and place, to intervals that repeat earlier text; whole keys are sorted together."""

    def solve(key, row, start, parts) -> pa.RecordBatch:
        sizes = np.array([len(p) for p in parts])
        data = np.frombuffer(b"".join(parts), np.uint8)
        base = np.cumsum(sizes) - sizes
        n = sizes - length + 1
        region = np.repeat(np.arange(len(parts)), n)
        shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found = previous_factors(data, base[region] + shift, length) >= length
        # Join the windows found into runs.
        edge = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
        at, to = edge[::2], edge[1::2]
        cuts = np.flatnonzero(shift == 0)  # a run must not pass into the next region
        inner = cuts[found[cuts] & (cuts > 0)]
        inner = inner[found[inner - 1]]
        at, to = np.sort(np.concatenate([at, inner])), np.sort(np.concatenate([to, inner]))
        begin = start[region[at]] + shift[at]
        return pa.record_batch([row[region[at]], begin, begin + (to - at) - 1 + length], [ROW, "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, size = [], 0
        for batch in batches:
            rest.append(batch)
            size += batch.nbytes
            if size < limit:
                continue
            table = pa.Table.from_batches(rest)
            keys = table["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield _solved(table.slice(0, last), solve)
                table = table.slice(last)
            elif len(keys) > 2 * GROUP:  # only windows dealt singly reach this; they are all equal, the first stands for all
                yield _solved(table, solve)
                table = table.slice(0, 1)
            rest, size = table.combine_chunks().to_batches(), table.nbytes
        if rest:
            yield _solved(pa.Table.from_batches(rest), solve)

    return run


def _solved(table: pa.Table, solve) -> pa.RecordBatch:
    return solve(table["key"].to_numpy(), table[ROW].to_numpy(), table["start"].to_numpy(), table["bytes"].to_pylist())


def repeated_spans(docs: DataFrame, steps: Steps, length: int = LENGTH) -> DataFrame:
    """Byte intervals (row number, start, stop) that repeat earlier text of numbered rows; intervals may overlap.

    Earlier means a smaller ``doc_id``, an earlier row of the same ``doc_id``,
    or the same row and an earlier start.  Rows without a ``doc_id`` come last.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), ROW, "text")
    regions = texts.mapInArrow(_cut(length), REGION)
    regions = regions.repartition("key").sortWithinPartitions("key", "content", "doc_id", ROW, "start")
    found = steps.store(
        regions.mapInArrow(_classify, f"key long, {ROW} long, start long, windows int, whole boolean"), "regions"
    )
    open_ = found.where("not whole")
    crowded = open_.groupBy("key").count().where(F.col("count") > GROUP).select("key", F.lit(True).alias("crowded"))
    wanted = (
        open_.join(crowded, "key", "left")
        .groupBy(ROW)
        .agg(F.collect_list(F.struct("key", "start", "windows", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("regions"))
    )
    parts = texts.join(wanted, ROW).mapInArrow(_slices(length), f"key long, doc_id long, {ROW} long, start long, bytes binary")
    edges = (
        parts.repartition("key").sortWithinPartitions("key", "doc_id", ROW, "start").mapInArrow(_sorted_suffixes(length), INTERVAL)
    )
    whole = found.where("whole").select(ROW, "start", (F.col("start") + F.col("windows") - 1 + length).alias("stop"))
    return whole.union(steps.store(edges, "edges"))


def _runs(cuts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching intervals joined to maximal ones."""
    if not cuts.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, stop = (cuts.values.field(k).to_numpy() for k in range(2))
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > reach[:-1]
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _without(text: bytes, start: np.ndarray, stop: np.ndarray) -> bytes:
    edges = [0, *np.stack([start, stop], 1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        runs = [_runs(cuts) for cuts in batch.column("cuts_of_text")]
        kept = [_without(text.as_py(), *run) for text, run in zip(texts, runs)]
        removed = [int((stop - start).sum()) for start, stop in runs]
        spans = [list(zip(start.tolist(), stop.tolist())) for start, stop in runs]
        arrays = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pair))]
        yield pa.record_batch([batch.column("doc_id"), *arrays], ["doc_id", "kept", "n_removed", "spans"])


def _with_cuts(docs: DataFrame, length: int) -> DataFrame:
    """The rows with their repeats as intervals in ``cuts_of_text``."""
    steps = Steps(docs.sparkSession, "repeated-text")
    docs = steps.number(docs)
    cuts = repeated_spans(docs, steps, length).groupBy(ROW).agg(F.collect_list(F.struct("start", "stop")).alias("cuts_of_text"))
    return docs.join(cuts, ROW, "left").drop(ROW)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's text without what repeats earlier text.

    Returns doc_id, kept (the remaining bytes), n_removed and spans (the maximal
    removed runs as byte offsets, end exclusive).  NULL texts read as empty;
    texts shorter than ``length`` bytes stay whole; of equal texts the one with
    the smallest ``doc_id`` stays, and one row where that occurs again.  Other columns are not read.  A cut may
    fall inside a character, so the result is bytes.
    """
    schema = "doc_id long, kept binary, n_removed long, spans array<struct<start:long,stop:long>>"
    return _with_cuts(docs.select("doc_id", "text"), length).mapInArrow(_remove, schema)


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            _without(text.encode(), *_runs(cuts)).decode(errors="ignore") if text and cuts.is_valid else text
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts_of_text"))
        ]
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        yield batch.drop_columns(["cuts_of_text"])


def shorten_documents(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The same rows and columns with repeats taken out of ``text``; a character cut in two goes as well."""
    rows = with_own_names(docs)
    return _with_cuts(rows, length).mapInArrow(_shorten, rows.schema).toDF(*docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes before, bytes and runs removed as repeats, and a digest of what is left."""
    kept = remove_repeats(documents_of(spark, folder))
    return kept.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
