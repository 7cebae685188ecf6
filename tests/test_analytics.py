"""Analytics jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import assert_same, data_root, duck_for
from tickwise.operators.analytics import return_correlation
from tickwise.plans import analytics as A

CASES = [
    ("daily_returns", A.daily_returns, A.DAILY_RETURNS_SQL),
    ("cumulative_returns", A.cumulative_returns, A.CUMULATIVE_RETURNS_SQL),
    ("rolling_volatility", A.rolling_volatility, A.ROLLING_VOLATILITY_SQL),
    ("volatility", A.volatility, A.VOLATILITY_SQL),
    ("volume_spikes", A.volume_spikes, A.VOLUME_SPIKES_SQL),
    ("recent_volume_spikes", A.recent_volume_spikes, A.RECENT_VOLUME_SPIKES_SQL),
    ("return_correlation", A.return_correlation, A.RETURN_CORRELATION_SQL),
    ("trailing_performance", A.trailing_performance, A.TRAILING_PERFORMANCE_SQL),
    ("period_summary", A.period_summary, A.PERIOD_SUMMARY_SQL),
    ("period_kpis", A.period_kpis, A.PERIOD_KPIS_SQL),
    ("top_performers", A.top_performers, A.TOP_PERFORMERS_SQL),
    ("weekly_volatility", A.weekly_volatility, A.WEEKLY_VOLATILITY_SQL),
    ("monthly_performance", A.monthly_performance, A.MONTHLY_PERFORMANCE_SQL),
    ("trend_detection", A.trend_detection, A.TREND_DETECTION_SQL),
    ("pair_correlation", A.pair_correlation, A.PAIR_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, data_dir, name, job, query):
    assert_same(job(spark, data_dir), duck.sql(query), rel=1e-8, abs_=1e-9)


@pytest.mark.parametrize("job,query,pairs", [(A.return_correlation, A.RETURN_CORRELATION_SQL, 225), (A.pair_correlation, A.PAIR_CORRELATION_SQL, 105)])
def test_correlations_of_an_index_with_members(spark, job, query, pairs):
    """The smaller tables have bars of one member at most."""
    folder = os.path.join(data_root(), "sf0.1")
    found = job(spark, folder)
    assert found.count() == pairs
    assert_same(found, duck_for(folder).sql(query), rel=1e-8, abs_=1e-9)


def test_series_that_hardly_vary_have_a_correlation(spark):
    """Returns made up for the test: one wavers in its ninth digit, one is constant, one only on the dates of the first."""
    days = [dt.date(2024, m, d) for m in (1, 2) for d in range(1, 11)]
    rows = [("near", day, 0.1 + (i % 3) * 1e-10) for i, day in enumerate(days)]
    rows += [("same", day, 0.1) for day in days] + [("wave", day, float(i % 3)) for i, day in enumerate(days)]
    rows += [("part", day, 0.3) for day in days] + [("part", dt.date(2024, 3, 1), 0.9)]
    returns = spark.createDataFrame(rows, "symbol string, date date, daily_return double")
    got = {(r[0], r[1]): r[2] for r in return_correlation(returns, returns.select("symbol")).collect()}
    assert got["near", "wave"] == got["wave", "near"] == got["near", "near"] == 1.0
    assert got["part", "part"] == 1.0
    assert {pair for pair, corr in got.items() if corr is None} == {
        *((a, b) for a in ("same", "part") for b in ("near", "wave", "same", "part")), *((b, a) for a in ("same", "part") for b in ("near", "wave"))
    } - {("part", "part")}


def test_returns_pivot_has_one_column_per_member(spark, data_dir):
    piv = A.returns_pivot(spark, data_dir)
    returns = A.daily_returns(spark, data_dir, A.YEAR_START, A.YEAR_END)
    members = A.members_of(spark, data_dir, "^QNT").distinct()
    assert piv.columns == ["date", *sorted(r.symbol for r in members.collect())]
    assert piv.count() == returns.join(members, "symbol", "left_semi").select("date").distinct().count()
    cells = {(r.date, s): r[s] for r in piv.collect() for s in piv.columns[1:]}
    for r in returns.join(members, "symbol", "left_semi").collect():
        assert cells[(r.date, r.symbol)] == r.daily_return


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, query):
    assert_same(job(spark, odd_dir), duck_for(odd_dir).sql(query), rel=1e-8, abs_=1e-9)
