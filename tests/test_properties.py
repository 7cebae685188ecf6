"""Properties: merges ignore order and repetition, crossovers equal a plain loop, plans stay distributed."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import signals as S
from tickwise.plans import layers, signals

FEED = ("row_seq long, batch_id long, symbol string, timestamp timestamp_ntz, open double, high double, low double, "
        "close double, adj_close double, volume double, dividends double, fetched_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)

deliveries = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.integers(0, 3),                       # bar day
        st.integers(0, 2),                       # fetch day
        st.one_of(st.none(), st.floats(1, 100), st.just(float("nan"))),
        st.one_of(st.none(), st.floats(0, 1e6), st.just(float("nan"))),
    ),
    min_size=1,
    max_size=25,
)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _feed(spark, rows, partitions):
    data = [
        (i, f, s, T0 + dt.timedelta(days=d), c, c, c, c, None, v, 0.0, T0 + dt.timedelta(days=10 + f))
        for i, (s, d, f, c, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, FEED).repartition(partitions)


def _rows(df):
    return sorted(tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in df.collect())


@SLOW
@given(deliveries, st.integers(1, 4), st.randoms())
def test_merge_ignores_order_partitioning_and_repeats(spark, rows, partitions, rnd):
    expected = _rows(B.merged_bars(_feed(spark, rows, 1)))
    shuffled = list(enumerate(rows))
    rnd.shuffle(shuffled)
    # Row sequence numbers travel with their rows, so shuffling only changes file order.
    data = [
        (i, f, s, T0 + dt.timedelta(days=d), c, c, c, c, None, v, 0.0, T0 + dt.timedelta(days=10 + f))
        for i, (s, d, f, c, v) in shuffled
    ]
    feed = spark.createDataFrame(data, FEED).repartition(partitions)
    assert _rows(B.merged_bars(feed)) == expected
    assert _rows(B.merged_bars(feed.unionByName(feed))) == expected
    assert _rows(B.latest_per_key(B.latest_per_key(B.good_deliveries(feed), keep_order=True), keep_order=True)
                 .select(*B.BAR_COLUMNS)) == expected


diffs = st.lists(st.one_of(st.none(), st.sampled_from([-2.0, -1.0, 0.0, 1.0, 2.0])), min_size=1, max_size=30)


@SLOW
@given(diffs, diffs)
def test_crossovers_equal_a_loop(spark, d1, d2):
    n = min(len(d1), len(d2))
    rows = [("T", T0 + dt.timedelta(days=i), 50.0, None if d1[i] is None else 10.0 + d1[i], 10.0,
             None if d2[i] is None else 20.0 + d2[i], 20.0) for i in range(n)]
    ind = spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, close double, sma_20 double, "
                                      "sma_50 double, ema_50 double, ema_200 double")
    got = sorted((r.timestamp, r.type) for r in S.crossovers(ind).collect())
    want = []
    for label, ds in (("SMA 20/50", d1), ("EMA 50/200", d2)):
        for i in range(1, n):
            d, p = ds[i], ds[i - 1]
            if d is None or p is None:
                continue
            if d > 0 and p <= 0:
                want.append((T0 + dt.timedelta(days=i), f"Golden Cross ({label})"))
            elif d < 0 and p >= 0:
                want.append((T0 + dt.timedelta(days=i), f"Death Cross ({label})"))
    assert got == sorted(want)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = layers.daily_feed(spark, data_dir).where(F.col("symbol") == "HOLD").select("symbol", "close")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,HOLD)]" in plan
    assert "ReadSchema: struct<symbol:string,close:double>" in plan


def test_date_ranges_reach_the_scan(spark, data_dir):
    from tickwise.plans import analytics

    plan = _plan(analytics.daily_returns(spark, data_dir))
    assert "GreaterThanOrEqual(timestamp,2024-10-02T00:00)" in plan
    assert "PushedFilters" in plan and "LessTha" in plan


def test_dedupe_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(layers.stored(spark, data_dir))
    exchange = plan.index("Exchange hashpartitioning(symbol")
    assert "partial_max" in plan[exchange:]


def test_ema_collects_only_bounded_frames(spark, data_dir):
    plan = _plan(signals.ema(spark, data_dir))
    collects = [line for line in plan.splitlines() if "collect_list" in line and "windowspecdefinition" in line]
    assert collects and all("unboundedpreceding" not in line.split("collect_list", 1)[1].split(" AS ", 1)[0]
                            for line in collects)
