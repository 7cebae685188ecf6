"""Whitening and hard negatives against plain versions, on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import hard_negatives
from tickwise.llm.hard_negatives import mine_negatives
from tickwise.llm.whitening import whiten_vectors, whitened_components

ODD = [(None, [0.5] * 6, 1), (900, None, 1), (901, [], 1), (902, [float("nan")] * 6, 1), (903, [0.1] * 5 + [None], 1), (904, [float("inf")] * 6, 1), (905, [0.5, 0.5], 1)]


def table(spark, n=400, extra=()):
    rng = np.random.default_rng(2)
    x = rng.normal(3, 1, (n, 6)) * [1, 0.5, 2, 0.1, 1.5, 0.7]
    rows = [(i, x[i].tolist(), int(rng.integers(4))) for i in range(n)]
    schema = "vec_id long, embedding array<double>, label int"
    return rows, spark.createDataFrame([*rows, *extra], schema).withColumn("number", F.lit("own")).repartition(5)


def test_whitening(spark, tmp_path):
    rows, df = table(spark, extra=ODD)
    rows = [*rows, ODD[0]]
    x = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(object)
    apart = len(x) * x - x.sum(0)
    centred = (apart / len(x)).astype(float)
    value, vector = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ vector / np.sqrt(value))[:, ::-1][:, :4]

    result = whiten_vectors(df, 4)
    got = {r["vec_id"]: r for r in result.rows.collect()}
    assert result.n == len(rows) == len(got)
    assert all(got[i]["deviation"] == d for (i, *_), d in zip(rows, (apart * apart).sum(1)))
    found = np.array([got[i]["whitened"] for i, *_ in rows])
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert np.allclose(result.explained, value[::-1][:4] / value.sum(), rtol=1e-9)
    assert result.identity_error < 1e-9

    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    long = whitened_components(spark, str(tmp_path)).collect()
    assert len(long) == 6 * len(rows) and {r["component"] for r in long} == set(range(1, 7))


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten_vectors(spark.createDataFrame([], schema)).rows.count() == 0
    same = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema))
    assert same.explained == [0, 0] and [r["whitened"] for r in same.rows.collect()] == [[None, None]] * 2
    line = whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], schema))
    assert sorted(r["whitened"][0] for r in line.rows.collect()) == pytest.approx([-1, 1])


def negatives_by_hand(rows):
    ids, labels = np.array([i for i, *_ in rows]), np.array([label for *_, label in rows])
    x = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    for a in np.flatnonzero(ids % 20 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        other = order[labels[order] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = other[(80 * score[p] <= 100 * score[other]) & (score[other] <= score[p])]
            yield from ((ids[a], ids[p], k, ids[i], score[p], score[i]) for k, i in enumerate(near[:5], 1))


def test_hard_negatives(spark, monkeypatch):
    rows, df = table(spark, extra=[*ODD, (906, [0.5] * 6, None)])
    want = sorted(negatives_by_hand(rows))
    anchor = F.col("vec_id") % 20 == 0
    assert len(want) > 100 and sorted(map(tuple, mine_negatives(df, anchor).collect())) == want
    monkeypatch.setattr(hard_negatives, "ANCHOR_ENTRIES", 6 * 7)  # three passes, in many blocks
    monkeypatch.setattr(hard_negatives, "BLOCK_ENTRIES", 6 * 10)
    assert sorted(map(tuple, mine_negatives(df, anchor).collect())) == want
    assert mine_negatives(df.limit(0), anchor).count() == 0


def test_ties_copies_and_scores_below_zero(spark):
    rows = [(20, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (5, [1.0, 0.0], 2), (4, [1.0, 0.0], 2), (40, [-1.0, 0.0], 3), (41, [1.0, 0.0], 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, mine_negatives(df, F.col("vec_id") % 20 == 0).collect()))
    one = [(20, 20, k, i, 65536, 65536) for k, i in enumerate((4, 5, 41), 1)]
    assert got == sorted(one * 2)  # and none for 40, whose only positive lies opposite
