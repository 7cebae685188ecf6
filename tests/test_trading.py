"""Momentum, signals, trades and missing ranges against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_for, rows_of
from tickwise.operators import momentum as M
from tickwise.plans import layers
from tickwise.plans import trading as T
from tickwise.plans.warehouse import Warehouse

CASES = [
    ("momentum_indicators", T.momentum_indicators, T.MOMENTUM_INDICATORS_SQL),
    ("trading_signals", T.trading_signals, T.TRADING_SIGNALS_SQL),
    ("crossover_backtest", T.crossover_backtest, T.CROSSOVER_BACKTEST_SQL),
    ("backfill_plan", T.backfill_plan, T.BACKFILL_PLAN_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, odd_dir, name, job, query):
    for folder in (data_dir, odd_dir):
        assert_same(job(spark, folder), duck_for(folder).sql(query))


def test_averages_follow_the_recursion_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(M, "BLOCK", 200)
    values = [100 + (i * 37 % 23) - 0.01 * i for i in range(900)]
    rows = spark.createDataFrame(list(enumerate(values, 1)), "rn int, x double").selectExpr("'A' AS symbol", "rn AS timestamp", "rn", "x")
    got = [r["e"] for r in M.running_averages(rows, {"e": ("x", 0.2)}).orderBy("rn").collect()]
    want = [values[0]]
    for x in values[1:]:
        want.append(x * 0.2 + want[-1] * 0.8)
    assert got == pytest.approx(want, rel=1e-12)


def test_storing_signals_again_adds_no_rows(spark, small_dir):
    wh = Warehouse.fresh(spark, "signals-twice")
    first = rows_of(T.trading_signals(spark, small_dir, wh).collect())
    T.trading_signals(spark, small_dir, wh)
    assert sorted(map(str, first)) == sorted(map(str, rows_of(wh.mart("trading_signals").read().collect())))


def test_series_are_sorted_in_small_parts(spark, data_dir):
    spark.conf.set(layers.PART_BYTES, "64m")
    layers.close_only(spark, data_dir)
    assert int(spark.conf.get(layers.PART_BYTES)) <= 4 << 20


def test_parts_of_the_series_grow_in_number_with_the_feed(spark, data_dir, monkeypatch):
    monkeypatch.setattr(layers, "PART_ROWS", layers.daily_feed(spark, data_dir).count() // 20)
    assert layers.close_only(spark, data_dir).rdd.getNumPartitions() > 20
