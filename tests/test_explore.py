"""Browsing jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from tickwise.plans import explore as X

CASES = [
    ("filter_prices", X.filter_prices, X.FILTER_PRICES_SQL, False),
    ("recent_prices", X.recent_prices, X.RECENT_PRICES_SQL, False),
    ("filter_marts", X.filter_marts, X.FILTER_MARTS_SQL, False),
    ("browse_prices", X.browse_prices, X.BROWSE_PRICES_SQL, False),
    ("latest_prices", X.latest_prices, X.LATEST_PRICES_SQL, False),
    ("latest_bar", X.latest_bar, X.LATEST_BAR_SQL, False),
    ("price_table_stats", X.price_table_stats, X.PRICE_TABLE_STATS_SQL, False),
    ("distinct_symbols", X.distinct_symbols, X.DISTINCT_SYMBOLS_SQL, False),
    ("describe_prices", X.describe_prices, X.DESCRIBE_PRICES_SQL, False),
    ("latest_snapshot", X.latest_snapshot, X.LATEST_SNAPSHOT_SQL, False),
    ("price_range_stats", X.price_range_stats, X.PRICE_RANGE_STATS_SQL, False),
]


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, data_dir, name, job, query, ordered):
    assert_same(job(spark, data_dir), duck.sql(query), rel=1e-8, abs_=1e-9, ordered=ordered)


def test_empty_symbol_list_gives_no_rows(spark, data_dir):
    assert X.filter_prices(spark, data_dir, symbols=[]).count() == 0


def test_unknown_symbol_gives_no_rows(spark, data_dir):
    assert X.filter_prices(spark, data_dir, symbols=["NO SUCH"]).count() == 0


def test_distinct_symbols_of_each_source(spark, data_dir):
    from tickwise.plans import layers

    for source, table in (("daily", layers.daily), ("indicators", layers.indicators)):
        got = [r.symbol for r in X.distinct_symbols(spark, data_dir, source).orderBy("rn").collect()]
        assert got == sorted(r.symbol for r in table(spark, data_dir).select("symbol").distinct().collect())
