"""Volatility forecasts: outcomes against plain sums, no look ahead, better than the mean, and odd tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from tickwise.operators import forecast as V
from tickwise.plans import layers, trading
from tickwise.plans.warehouse import Warehouse
from tickwise.operators.analytics import daily_returns

SPLIT = dt.date(2024, 1, 1)


def _series(spark, data_dir):
    rows = daily_returns(layers.daily(spark, data_dir)).orderBy("symbol", "date").collect()
    series = {}
    for r in rows:
        series.setdefault(r.symbol, []).append((r.date, r.daily_return))
    return series


def test_rows_outcomes_and_quality(spark, data_dir):
    want, known = {}, []
    for symbol, days in _series(spark, data_dir).items():
        for i, (date, _) in enumerate(days):
            after = [r for _, r in days[i + 1 : i + 21]]
            actual = statistics.stdev(after) * 100 * math.sqrt(252) if len(after) == 20 else None
            if i >= 20 and date >= SPLIT:
                want[symbol, date] = actual
            elif i >= 20 and actual is not None and days[i + 20][0] < SPLIT:
                known.append(actual)
    got = {(r.symbol, r.date): (r.forecast_vol, r.actual_vol) for r in trading.volatility_forecast(spark, data_dir).collect()}
    assert {k: v[1] for k, v in got.items()} == pytest.approx(want)
    assert all(math.isfinite(f) and f >= 0 for f, _ in got.values())
    closer = [abs(f - a) < abs(statistics.mean(known) - a) for f, a in got.values() if a is not None]
    assert sum(closer) > 0.6 * len(closer)


def test_later_bars_change_no_forecast(spark, data_dir):
    returns = daily_returns(layers.daily(spark, data_dir))
    until = dt.date(2024, 6, 28)
    changed = returns.where(F.col("date") <= F.lit(until)).union(
        returns.where((F.col("date") > F.lit(until)) & (F.dayofmonth("date") % 3 > 0)).withColumn("daily_return", F.col("daily_return") * 9)
    )

    def forecasts(rows):
        history = V.volatility_history(rows)
        model = V.train_volatility(history, SPLIT)
        found = history.where(F.col("date").between(SPLIT, until)).select("symbol", "date", model.forecast().alias("f"))
        return {(r.symbol, r.date): r.f for r in found.collect()}

    before = forecasts(returns)
    assert before and forecasts(changed) == pytest.approx(before, rel=1e-9)


def test_stored_model_serves_later_forecasts(spark, small_dir):
    wh = Warehouse.fresh(spark, "forecasts")
    first = trading.volatility_forecast(spark, small_dir, warehouse=wh).collect()
    again = trading.volatility_forecast(spark, small_dir, warehouse=wh, train=False).collect()
    assert sorted(first) == sorted(again) and wh.mart("volatility_model").version() == 1


def test_without_outcomes_or_movement(spark):
    days = [("A", SPLIT + dt.timedelta(days=i), 0.0 if i else None) for i in range(45)]
    history = V.volatility_history(spark.createDataFrame(days, "symbol string, date date, daily_return double"))
    model = V.train_volatility(history, SPLIT)
    rows = history.select("actual_vol", model.forecast().alias("f")).collect()
    assert [r.f for r in rows] == pytest.approx([V.LEAST] * 25)
    assert [r.actual_vol for r in rows].count(0.0) == 5
    assert V.volatility_history(spark.createDataFrame([], "symbol string, date date, daily_return double")).count() == 0
