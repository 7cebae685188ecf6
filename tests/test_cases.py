"""Small hand-built cases with values worked out from the formulas."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickwise.operators import analytics as A
from tickwise.operators import bars as B
from tickwise.operators import explore as E
from tickwise.operators import marts as M
from tickwise.operators import signals as S
from tickwise.operators.store import PriceTable

BAR = "symbol string, timestamp timestamp_ntz, open double, high double, low double, close double, volume bigint"
DAY = dt.datetime(2024, 1, 1)


def bars(spark, closes, symbol="T", opens=None, volumes=None, step=dt.timedelta(days=1)):
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        v = volumes[i] if volumes else 1000
        rows.append((symbol, DAY + i * step, o, c, c, c, v))
    return spark.createDataFrame(rows, BAR)


def daily_of(spark, closes, symbol="T", volumes=None):
    return M.daily_prices(M.clean_prices(bars(spark, closes, symbol, volumes=volumes)))


def column(df, name, order="timestamp"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_four_closes(spark):
    clean = bars(spark, [10.0, 11.0, 9.0, 12.0])
    assert column(M.pct_change(clean), "pct_change") == [None, 10.0, -18.18, 33.33]
    ind = M.technical_indicators(clean)
    assert column(ind, "sma_20") == [10, 10.5, 10, 10.5]
    assert column(ind, "sma_50") == [10, 10.5, 10, 10.5]
    assert column(ind, "ema_50") == [10, 10.0392, 9.9985, 10.077]
    assert column(ind, "ema_200") == [10, 10.01, 9.9999, 10.0198]
    ev = S.crossovers(ind).where(F.col("type").contains("EMA"))
    assert column(ev, "type") == ["Golden Cross (EMA 50/200)", "Death Cross (EMA 50/200)", "Golden Cross (EMA 50/200)"]
    assert column(ev, "desc")[0] == "EMA 50 crossed above EMA 200 at 11.00"
    daily = M.daily_prices(clean)
    cum = A.cumulative_returns(daily)
    assert [round(x, 9) for x in column(cum, "cumulative_return", "date")] == [0, 10, -10, 20]
    vol = A.volatility(A.daily_returns(daily)).first()
    assert (vol.daily_vol, vol.annual_vol) == (25.796, 409.49)


def test_daily_open_is_min_and_close_is_max(spark):
    rows = [("T", DAY, 10.0, 12.0, 9.0, 12.0, 5), ("T", DAY + dt.timedelta(hours=1), 9.0, 11.0, 8.0, 11.0, 7)]
    clean = spark.createDataFrame(rows, BAR)
    d = M.daily_prices(clean).first()
    assert (d.daily_open, d.daily_close, d.daily_volume) == (9.0, 12.0, 12)
    f = M.daily_prices(clean, "first_last").first()
    assert (f.daily_open, f.daily_close) == (10.0, 11.0)


def test_change_from_previous_valid_bar(spark):
    # Closes 10, 0, NULL, NaN, 11 as delivered.
    rows = [(i, 1, "T", DAY + dt.timedelta(days=i), 1.0, 1.0, 1.0, c, None, 5.0, 0.0, DAY) for i, c in
            enumerate([10.0, 0.0, None, float("nan"), 11.0])]
    feed = spark.createDataFrame(
        rows, "row_seq long, batch_id long, symbol string, timestamp timestamp_ntz, open double, high double, low double, "
              "close double, adj_close double, volume double, dividends double, fetched_at timestamp_ntz")
    out = M.pct_change(M.clean_prices(B.stored_bars(feed)))
    assert column(out, "pct_change") == [None, 10.0]


@pytest.mark.parametrize("n,expected", [(20, 0), (21, 1)])
def test_rolling_volatility_needs_full_windows(spark, n, expected):
    daily = daily_of(spark, [10.0 + (i % 3) for i in range(n)])
    assert A.rolling_volatility(A.daily_returns(daily)).count() == expected


def _ind(spark, diffs):
    rows = [("T", DAY + dt.timedelta(days=i), 10.0, None if d is None else 10.0 + d, 10.0, 10.0, 10.0)
            for i, d in enumerate(diffs)]
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, close double, sma_20 double, "
                                       "sma_50 double, ema_50 double, ema_200 double")


def test_leaving_zero_counts_as_a_cross(spark):
    assert column(S.crossovers(_ind(spark, [1, 0, 1])), "type") == ["Golden Cross (SMA 20/50)"]
    assert S.crossovers(_ind(spark, [-1, None, 1])).count() == 0


def test_volume_spike(spark):
    daily = daily_of(spark, [10.0] * 10, volumes=[100] * 9 + [1000])
    spikes = A.volume_spikes(daily).collect()
    assert len(spikes) == 1 and round(spikes[0].ratio, 2) == 5.26
    mean, sd = 190.0, math.sqrt(sum((v - 190.0) ** 2 for v in [100] * 9 + [1000]) / 9)
    assert round(mean + 2 * sd, 2) == 759.21
    assert spikes[0].desc == "Volume spike of 1,000 shares (5.3x the period average of 190)"
    assert A.volume_spikes(daily_of(spark, [10.0] * 9, volumes=[100] * 8 + [1000])).count() == 0


def test_trailing_performance_base(spark):
    def daily(days):
        rows = [("T", dt.date(2024, 5, d), 1.0, 1.0, 1.0, float(d), 1) for d in days]
        return spark.createDataFrame(rows, "symbol string, date date, daily_open double, daily_high double, "
                                           "daily_low double, daily_close double, daily_volume bigint")
    r = A.trailing_performance(daily([1, 5, 11])).first()
    assert (r.base_date, r.label, r.abs_change) == (dt.date(2024, 5, 1), "7-Day Performance", 10.0)
    r = A.trailing_performance(daily([5, 11])).first()
    assert (r.base_date, r.label) == (dt.date(2024, 5, 5), "Period Performance")


def test_constant_series_correlation_is_null(spark):
    flat = daily_of(spark, [10.0 * (1.01 ** i) for i in range(6)], "A")
    moving = daily_of(spark, [10.0, 11.0, 9.0, 12.0, 10.0, 13.0], "B")
    returns = A.daily_returns(flat.unionByName(moving))
    members = spark.createDataFrame([("A",), ("B",)], "symbol string")
    got = {(r.symbol_a, r.symbol_b): r.corr for r in A.return_correlation(returns, members).collect()}
    assert got[("A", "B")] is None and got[("B", "A")] is None and got[("A", "A")] is None
    assert got[("B", "B")] == 1.0


def test_quartiles(spark):
    b = bars(spark, [1.0, 2.0, 4.0, 8.0])
    r = E.describe_prices(b).where("column = 'close'").first()
    assert (r.p25, r.p50, r.p75, r["count"], r.min, r.max) == (1.75, 3.0, 5.0, 4, 1.0, 8.0)
    empty = E.describe_prices(b.withColumn("volume", F.lit(None).cast("bigint"))).where("column = 'volume'").first()
    assert empty["count"] == 0 and empty.mean is None and empty.p50 is None


def test_later_delivery_wins_and_null_key_is_rejected(spark, tmp_path):
    schema = ("row_seq long, batch_id long, symbol string, timestamp timestamp_ntz, open double, high double, "
              "low double, close double, adj_close double, volume double, dividends double, fetched_at timestamp_ntz")
    t0, t1 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)
    first = spark.createDataFrame([(1, 1, "T", DAY, 1.0, 1.0, 1.0, 10.0, None, 5.0, 0.0, t0)], schema)
    second = spark.createDataFrame(
        [(2, 2, "T", DAY, 1.0, 1.0, 1.0, 11.0, None, 6.0, 0.0, t1),
         (3, 2, "T", DAY, 1.0, 1.0, 1.0, 12.0, None, None, 0.0, t1),
         (4, 2, None, DAY, 1.0, 1.0, 1.0, 13.0, None, 6.0, 0.0, t1),
         (5, 2, "T", DAY + dt.timedelta(days=1), 1.0, 1.0, 1.0, 14.0, None, float("nan"), 0.0, t1)], schema)
    table = PriceTable(spark, str(tmp_path / "prices"))
    table.merge(B.good_deliveries(first), B.rejected_deliveries(first), "a")
    report = table.merge(B.good_deliveries(second), B.rejected_deliveries(second), "b")
    rows = table.read().collect()
    assert [(r.close, r.volume) for r in rows] == [(12.0, None)]
    assert report.rejected == 2 and report.processed == 1
    assert table.merge(B.good_deliveries(second), run_key="b").skipped


@pytest.mark.parametrize("block_rows", [None, 16, 1])
def test_ema_equals_the_recursion_and_stays_in_range(spark, block_rows):
    closes = [100.0 * (1 + 0.3 * math.sin(i / 7.0)) + (i % 5) for i in range(700)]
    series = bars(spark, closes).select("symbol", "timestamp", "close")
    ema = M.ema(series, block_rows=block_rows).orderBy("timestamp").collect()
    lo = hi = closes[0]
    e50 = e200 = closes[0]
    for i, (c, r) in enumerate(zip(closes, ema)):
        lo, hi = min(lo, c), max(hi, c)
        if i:
            e50 = c * 0.03921568627 + e50 * (1 - 0.03921568627)
            e200 = c * 0.009950248756 + e200 * (1 - 0.009950248756)
        assert lo <= r.ema_50 <= hi and lo <= r.ema_200 <= hi
        assert math.isclose(r.ema_50, e50, rel_tol=1e-12) and math.isclose(r.ema_200, e200, rel_tol=1e-12)


def test_pair_statistics_tiles_agree_with_brute_force(spark):
    import random
    from collections import defaultdict

    rnd = random.Random(1)
    rows = []
    for s in [f"S{i:02d}" for i in range(23)]:
        for d in range(70):
            if rnd.random() < 0.8:
                rows.append((s, dt.date(2024, 1, 1) + dt.timedelta(days=d), None if rnd.random() < 0.05 else rnd.gauss(0, 1)))
    df = spark.createDataFrame(rows, "symbol string, date date, v double")
    tiled = {(r.symbol_a, r.symbol_b): r for r in A.pair_statistics(df, "v", tile_symbols=5).collect()}
    by = defaultdict(dict)
    for s, d, v in rows:
        by[s][d] = v
    for values in by.values():  # sums are taken from each symbol's mean
        known = [v for v in values.values() if v is not None]
        values.update({d: v - sum(known) / len(known) for d, v in values.items() if v is not None})
    syms = sorted(by)
    expected_pairs = {(a, b) for a in syms for b in syms if a <= b and set(by[a]) & set(by[b])}
    assert set(tiled) == expected_pairs
    for (a, b), r in tiled.items():
        both = [d for d in set(by[a]) & set(by[b]) if by[a][d] is not None and by[b][d] is not None]
        assert (r.common, r.n) == (len(set(by[a]) & set(by[b])), len(both))
        for got, want in ((r.sa, sum(by[a][d] for d in both)), (r.sb, sum(by[b][d] for d in both)),
                          (r.sab, sum(by[a][d] * by[b][d] for d in both)), (r.saa, sum(by[a][d] ** 2 for d in both))):
            assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


def test_scan_fails_on_a_drifted_file(spark, tmp_path):
    from tickwise.sources import feeds
    from tickwise.sources.tables import SchemaMismatch

    good = str(tmp_path / "good")
    spark.createDataFrame([(1, 1, "T", DAY, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, DAY)],
                          "row_seq long, batch_id long, symbol string, timestamp timestamp_ntz, open double, "
                          "high double, low double, close double, adj_close double, volume double, "
                          "dividends double, fetched_at timestamp_ntz").write.parquet(good)
    assert feeds.scan_daily_bars(spark, good, period="max").count() == 1
    drifted = str(tmp_path / "drifted")
    spark.createDataFrame([(1, "T", "x")], "row_seq long, symbol string, close string").write.parquet(drifted)
    with pytest.raises(SchemaMismatch):
        feeds.scan_daily_bars(spark, drifted)


def test_scan_fails_on_one_drifted_file_of_three(spark, tmp_path):
    from tickwise.sources import feeds
    from tickwise.sources.tables import SCHEMAS, SchemaMismatch

    landing = tmp_path / "landing with spaces"
    landing.mkdir()
    whole = spark.createDataFrame([], SCHEMAS["daily_feed"])
    for i, rows in enumerate([whole, whole, whole]):
        rows.coalesce(1).write.mode("append").parquet(str(landing))
    assert feeds.scan_daily_bars(spark, str(landing), period="max").count() == 0
    whole.drop("close").coalesce(1).write.mode("append").parquet(str(landing))
    with pytest.raises(SchemaMismatch, match="missing column close"):
        feeds.scan_daily_bars(spark, str(landing))


def test_unpivot_skips_absent_tickers_and_empty_days(spark):
    from tickwise.sources import feeds

    wide = spark.createDataFrame(
        [(DAY, (1.0, 2.0, 0.5, 1.5, 100.0), None), (DAY + dt.timedelta(days=1), (1.5, 2.5, 1.0, 2.0, 200.0), (9.0, 9.5, 8.5, 9.2, 5.0))],
        "timestamp timestamp_ntz, `AAA` struct<Open:double,High:double,Low:double,Close:double,Volume:double>, "
        "`B.B` struct<Open:double,High:double,Low:double,Close:double,Volume:double>",
    )
    rows = feeds.unpivot_symbols(wide, ["AAA", "B.B", "ABSENT"]).orderBy("symbol", "timestamp").collect()
    assert [(r.symbol, r.timestamp.day, r.close) for r in rows] == [("AAA", 1, 1.5), ("AAA", 2, 2.0), ("B.B", 2, 9.2)]
    assert feeds.unpivot_symbols(wide, ["ABSENT"]).count() == 0


def test_downloads_with_columns_of_their_own(spark):
    """Two wide downloads made up for the test, the second with other tickers and fields."""
    from tickwise.sources import feeds

    one = ",AAA,AAA,NA,NA\n,Close,Volume,Close,Volume\n2024-01-02,1.5,100.0,,\n2024-01-03,0.1,,7.0,5.0\n"
    two = ',"B,B"\n,Open\n2024-01-02 09:30:00,3.25\n'
    rows = [(1, one, None), (2, one, ["NA", "gone"]), (3, two, None), (4, two, []), (5, ",A\n,Close\n", None)]
    got = feeds.unpivot_downloads(spark.createDataFrame(rows, "batch_id long, content string, tickers array<string>")).collect()
    assert sorted((r.batch_id, r.symbol, str(r.timestamp), r.open, r.close, r.volume) for r in got) == [
        (1, "AAA", "2024-01-02 00:00:00", None, 1.5, 100.0), (1, "AAA", "2024-01-03 00:00:00", None, 0.1, None),
        (1, "NA", "2024-01-03 00:00:00", None, 7.0, 5.0), (2, "NA", "2024-01-03 00:00:00", None, 7.0, 5.0),
        (3, "B,B", "2024-01-02 09:30:00", 3.25, None, None),
    ]


@pytest.mark.parametrize("period,start", [("1y", dt.date(2024, 1, 1)), ("1mo", dt.date(2024, 12, 1)),
                                          ("5d", dt.date(2024, 12, 27)), ("ytd", dt.date(2025, 1, 1)),
                                          ("max", None), ("3mo", dt.date(2024, 10, 1))])
def test_period_windows(period, start):
    from tickwise.sources import feeds

    assert feeds.period_window(period, dt.date(2025, 1, 1)) == (start, dt.date(2025, 1, 1))
    assert feeds.period_window(period, dt.date(2025, 1, 1), start="2020-01-01")[0] == dt.date(2020, 1, 1)


def test_jdbc_read_is_split_on_the_partition_column():
    from tickwise.sources.warehouse import scan_warehouse

    class Reader:
        def __init__(self):
            self.options_seen = {}

        def format(self, name):
            self.options_seen["format"] = name
            return self

        def options(self, **kw):
            self.options_seen.update(kw)
            return self

        def load(self):
            return self.options_seen

    class Session:
        def __init__(self):
            self.read = Reader()

    # Made-up connection settings for the test; nothing is contacted.
    got = scan_warehouse(Session(), query="SELECT * FROM prices", jdbc_url="jdbc:postgresql://db/x",
                         properties={"user": "u"}, partition_column="id", lower_bound=0, upper_bound=100,
                         num_partitions=4)
    assert got == {"format": "jdbc", "url": "jdbc:postgresql://db/x", "user": "u", "dbtable": "(SELECT * FROM prices) q",
                   "partitionColumn": "id", "lowerBound": "0", "upperBound": "100", "numPartitions": "4"}
    with pytest.raises(ValueError):
        scan_warehouse(Session(), table="t", jdbc_url="jdbc:x", partition_column="id")
    with pytest.raises(ValueError):
        scan_warehouse(Session(), table="t", query="q")


def test_a_download_becomes_one_batch_of_bars():
    """A download made up for the test: two tickers, one value missing as text."""
    import pyarrow as pa

    from tickwise.sources import feeds

    content = ",AAA,AAA,B.B\n,Open,Close,Close\n2024-01-02,1.5,NA,\n2024-01-03 09:30:00,,2.5,3.5\n"
    downloads = pa.record_batch([pa.array([7]), pa.array([content]), pa.nulls(1, pa.list_(pa.string()))], ["batch_id", "content", "tickers"])
    (bars,) = feeds._long_bars([downloads])
    got = [(r["symbol"], r["timestamp"], r["open"], r["close"]) for r in bars.to_pylist()]
    first, second = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3, 9, 30)
    assert got == [("AAA", first, 1.5, None), ("AAA", second, None, 2.5), ("B.B", second, None, 3.5)]
