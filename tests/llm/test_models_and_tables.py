"""Trained models, archives and vectors on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickwise.llm import similar_vectors as vectors
from tickwise.llm.archives import archive_round_trip, payload_of, read_records, read_responses, write_archives
from tickwise.llm.quality_model import score_quality
from tickwise.llm.similar_vectors import similar_vectors
from tickwise.llm.toxicity import drop_toxic, machine_for, score_documents, words_of_labelled


def labelled(spark):
    """Clean and toxic texts, the latter with made-up insults, and tidy and junk ones."""
    rng, rows = random.Random(5), []
    for i in range(300):
        words = ["".join(rng.choice(["la", "no", "ti", "re", "mo"]) for _ in range(3)) for _ in range(40)]
        toxic, junk = i % 4 == 0, i % 3 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["grumpfwit", "skazzbag"])
        rows.append((i, " ".join(w + "$$$" if junk else w for w in words), int(not junk), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality", "toxic")


def accuracy(scores, labels, column, held_out):
    rows = scores.join(labels, "doc_id").where(held_out).select((F.col("score") >= 0.5).cast("int") == F.col(column)).collect()
    return sum(r[0] for r in rows) / len(rows)


def test_toxicity(spark, no_docs):
    docs, labels = labelled(spark)
    machine = machine_for(docs, labels)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    assert accuracy(score_documents(docs, machine), labels, "toxic", held_out) >= 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "such a grumpfxwit"), (4, "latino remola")], "doc_id long, text string")
    assert {r["doc_id"] for r in drop_toxic(odd, machine).collect()} == {1, 2, 4}
    assert score_documents(no_docs, machine_for(no_docs, labels)).count() == 0


def test_training_takes_each_word_once(spark):
    docs = spark.createDataFrame([(1, "Some words, some WORDS. " * 1000), (2, None)], "doc_id long, text string")
    known = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert [tuple(r) for r in words_of_labelled(docs, known).collect()] == [(["some", "words"], True)]


def test_quality(spark, no_docs):
    docs, labels = labelled(spark)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    assert accuracy(score_quality(docs, labels), labels, "quality", held_out) >= 0.95
    assert score_quality(no_docs, labels).count() == 0


def test_archives(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 20_000  # several segments, with text that looks like a header
    pages = {1: "<a>", 2: None, 3: long, 4: long, 5: "x" * 100}
    path = str(tmp_path / "warc")
    write_archives(spark.createDataFrame([(i, None, h) for i, h in pages.items()], "page_id long, url string, html string"), path)
    records = read_records(spark, path)
    responses = {r["page_id"]: r for r in read_responses(records).collect()}
    assert {i: bytes(r["payload"]).decode() for i, r in responses.items()} == {i: h or "" for i, h in pages.items() if i != 4}
    assert [(r["page_id"], r["refers_to"]) for r in records.where("type = 'revisit'").collect()] == [(4, responses[3]["record_id"])]
    lost = read_responses(records.where("segment is null or segment <> 2")).where("page_id = 3")
    assert lost.first()["payload"] is None
    assert payload_of([b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nab"], None) is None


def test_pages_delivered_twice_or_without_an_id(spark, tmp_path):
    long, other = "é" * 80_000, "x" * 100
    pages = [(1, long), (1, long), (2, long), (None, long), (None, other), (None, "short"), (3, "short"), (3, None)]
    spark.createDataFrame([(i, None, h) for i, h in pages], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))

    def told(page, text, kind, first=None):
        return page, len((text or "").encode()), hashlib.sha256((text or "").encode()).hexdigest(), kind, first

    want = [told(i, h, "response") for i, h in [pages[0], *pages[4:]]] + [told(i, long, "revisit", 1) for i in (1, 2, None)]
    assert Counter(map(tuple, archive_round_trip(spark, str(tmp_path)).collect())) == Counter(want)


def test_vectors_with_repeated_or_missing_ids(spark):
    rows = [(9, [1.0, 0.0], 1), (9, [1.0, 0.0], 1), (5, [1.0, 0.1], 1), (None, [1.0, 0.0], 1), (7, [0.0, 1.0], 1), (7, [0.0, 1.0], 2), (None, None, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    want = [(9, 3, 5, False)] * 2 + [(5, 3, 5, True), (None, 3, 5, False), (None, 0, None, True)] + [(7, 0, 7, True)] * 2
    assert Counter(map(tuple, similar_vectors(df).collect())) == Counter(want)


def test_vectors(spark):
    nan, rows = float("nan"), [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [1.0, 0.0], 2), (5, [0.0, 1.0], 1)]
    rows += [(6, None, 1), (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [1.0, None], 1), (10, [1.0, 0.0], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(df).collect()}
    assert got == {i: (0, i, True) for i in range(4, 11)} | {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}
    assert similar_vectors(df.limit(0)).count() == 0


def test_vectors_of_a_class_wider_than_a_window(spark, monkeypatch):
    """Vectors on an arc, made up for the test: each links with those less than about 11.5 degrees away."""
    monkeypatch.setattr(vectors, "TILE", 150)
    angles = [i * 0.0005 for i in range(700)] + [3 + i * 0.15 for i in range(4)]
    df = spark.createDataFrame([(i, [math.cos(a), math.sin(a)], 1) for i, a in enumerate(angles)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(df).collect()}
    want = {i: sum(math.cos(a - b) >= 0.98 for b in angles) - 1 for i, a in enumerate(angles)}
    assert got == {i: (n, 0 if i < 700 else 700) for i, n in want.items()}


def test_links_in_a_crowd_of_vectors(spark):
    """Vectors made up for the test: 20,000 with a mutual cosine of about 0.95, and a partner of 0.985 for some."""
    rng = np.random.default_rng(11)

    def apart(x, cosine):
        side = rng.standard_normal(x.shape)
        side -= (side * x).sum(1, keepdims=True) * x
        return cosine * x + (1 - cosine**2) ** 0.5 * side / np.linalg.norm(side, axis=1, keepdims=True)

    crowd = apart(np.tile(np.eye(64)[0], (20_000, 1)), 0.95**0.5)
    x = np.concatenate([crowd, apart(crowd[:300], 0.985)])
    near = [np.flatnonzero(x @ row >= 0.98) for row in x[:300]]
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x)), "label": pa.array(np.ones(len(x), np.int32))})
    got = {r["vec_id"]: r["component_id"] for r in similar_vectors(spark.createDataFrame(table)).where("n_links > 0").collect()}
    assert sum(20_000 + i in found and got.get(20_000 + i) == got.get(i, -1) for i, found in enumerate(near)) == 300
