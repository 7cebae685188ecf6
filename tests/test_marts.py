"""Marts and signals against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from tickwise.plans import signals as S

CASES = [
    ("clean_prices", S.clean_prices, S.CLEAN_PRICES_SQL),
    ("pct_change", S.pct_change, S.PCT_CHANGE_SQL),
    ("daily_prices", S.daily_prices, S.DAILY_PRICES_SQL),
    ("sma", S.sma, S.SMA_SQL),
    ("ema", S.ema, S.EMA_SQL),
    ("technical_indicators", S.technical_indicators, S.TECHNICAL_INDICATORS_SQL),
    ("daily_pct_change", S.daily_pct_change, S.DAILY_PCT_CHANGE_SQL),
    ("crossovers", S.crossovers, S.CROSSOVERS_SQL),
    ("recent_crossovers", S.recent_crossovers, S.RECENT_CROSSOVERS_SQL),
    ("trend_signals", S.trend_signals, S.TREND_SIGNALS_SQL),
    ("ma_signal", S.ma_signal, S.MA_SIGNAL_SQL),
    ("candle_direction", S.candle_direction, S.CANDLE_DIRECTION_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, data_dir, name, job, query):
    assert_same(job(spark, data_dir), duck.sql(query))


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, query):
    from compare import duck_for

    assert_same(job(spark, odd_dir), duck_for(odd_dir).sql(query))
