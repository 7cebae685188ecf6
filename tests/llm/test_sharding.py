"""The shuffle into shards: a permutation, the same for any partitioning, with shards of equal length."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np

from tickwise.llm.sharding import Permutation, shard_documents, write_shards


def test_permutation_and_its_inverse():
    for n in (0, 1, 2, 3, 24, 1000, 12_345):
        numbers = np.arange(n)
        for seed in (0, 7):
            places = Permutation(n, seed).place_of(numbers)
            assert sorted(places) == list(numbers)
            assert (Permutation(n, seed).number_at(places) == numbers).all()
    assert (Permutation(1000).place_of(np.arange(1000)) != Permutation(1000, 7).place_of(np.arange(1000))).any()


def test_neighbours_part():
    """In a shuffle, rows that were neighbours lie about a third of the table apart on average."""
    gaps = np.abs(np.diff(Permutation(100_000).place_of(np.arange(100_000))))
    assert abs(gaps.mean() / 100_000 - 1 / 3) < 0.01


def test_documents(spark, docs, texts, no_docs):
    rows = shard_documents(docs, 5).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()
    }
    counts = Counter(r["shard"] for r in rows)
    assert len(counts) == 5 and max(counts.values()) - min(counts.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in counts.items() for k in range(n)}
    assert sorted(map(tuple, shard_documents(docs.repartition(7), 5).collect())) == sorted(map(tuple, rows))
    # A slot names its row: documents are numbered in order of their ids.
    order, permutation = sorted(texts), Permutation(len(texts))
    assert all(order[permutation.number_at([r["slot"] * 5 + r["shard"]])[0]] == r["doc_id"] for r in rows)
    assert shard_documents(no_docs).count() == 0


def test_written_shards(spark, tmp_path):
    """Rows made up for the test: repeated ones, some without an id, and columns with the names of the result."""
    rows = [(1, "a", 5), (1, "a", 5), (1, "b", 5), (None, "c", 6), (None, None, 7), (2, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    path = str(tmp_path / "shards")
    write_shards(docs, path, 4)
    written = spark.read.parquet(path)
    assert Counter(tuple(r["document"]) for r in written.collect()) == Counter(rows)
    assert sorted((r["shard"], r["slot"]) for r in written.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (3, 0)]
