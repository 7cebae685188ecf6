"""Alerts on volume: against plain sums, and under late, corrected, replayed and rejected bars."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from tickwise.operators.alerts import volume_alerts
from tickwise.streaming.alerts import VolumeWatch, start_watch
from tickwise.streaming.ingest import run_until_done

FEED = ("row_seq long, batch_id long, symbol string, timestamp timestamp_ntz, open double, high double, low double, "
        "close double, volume double, fetched_at timestamp_ntz")
START = dt.datetime(2024, 11, 4, 14, 30)
WEEK = dt.timedelta(days=7)


def _plain(bars: dict) -> dict:
    """Alerts of {(symbol, time): volume}, worked out bar by bar."""
    found = {}
    for (symbol, at), volume in bars.items():
        base = [v for (s, t), v in bars.items() if s == symbol and v is not None and at - WEEK <= t < at]
        if volume is not None and len(base) >= 10 and volume > statistics.mean(base) + 2 * statistics.stdev(base):
            mean = statistics.mean(base)
            found[symbol, at] = (volume, pytest.approx(mean), pytest.approx(volume / mean) if mean else None)
    return found


def _found(alerts) -> dict:
    return {(r.symbol, r.timestamp): (r.volume, r.avg_volume, r.ratio) for r in alerts.collect()}


def _deliveries(seed: int, n: int = 400) -> list[tuple]:
    """Made-up deliveries of two symbols over three weeks: some bars come twice, some without a volume or with NaN."""
    dice = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(hours=6 * dice.randrange(84))
        volume = dice.choice([None, float("nan"), 9000.0, *[float(dice.randrange(80, 120))] * 12])
        rows.append((i, i // 50, dice.choice("AB"), at, 1.0, 1.0, 1.0, 1.0, volume, START + dt.timedelta(days=dice.randrange(60))))
    return rows


def _stored(rows: list[tuple]) -> dict:
    newest = {}
    for row in sorted(rows, key=lambda r: (r[9], r[0])):
        if row[8] is None or row[8] == row[8]:
            newest[row[2], row[3]] = None if row[8] is None else int(row[8])
    return newest


def test_alerts_of_a_series(spark):
    day, zero, same = START, {}, {}
    for i in range(12):
        zero["Z", day + i * dt.timedelta(minutes=5)] = 0 if i < 11 else 7  # the mean is 0
        same["S", day + i * dt.timedelta(minutes=5)] = 10**14 + (i == 11)  # one share more than always
    edge = {("E", day + i * dt.timedelta(minutes=5)): 100 + i % 3 for i in range(10)}
    edge["E", day + WEEK] = 500  # the first bar of its base is exactly a week old
    edge["E", day + WEEK + dt.timedelta(minutes=1)] = 500  # a week and a minute: the first is too old, the 500 counts
    bars = {**zero, **same, **edge, ("N", day): None}
    table = spark.createDataFrame([(*key, v) for key, v in bars.items()], "symbol string, timestamp timestamp_ntz, volume long")
    found = _found(volume_alerts(table))
    assert found == _plain(bars)
    assert {s for s, _ in found} == {"Z", "S", "E"} and found["Z", day + dt.timedelta(minutes=55)] == (7, 0.0, None)
    assert volume_alerts(table.limit(0)).count() == 0


def test_stream_ends_the_same_in_any_order(spark, tmp_path):
    rows = _deliveries(1)
    want = _plain(_stored(rows))
    assert len(want) > 5
    for order in (1, -1):
        watch, landing = VolumeWatch(spark, str(tmp_path / f"watch{order}")), str(tmp_path / f"landing{order}")
        for number, first in enumerate(range(0, len(rows), 200)[::order]):
            spark.createDataFrame(rows[first : first + 200], FEED).coalesce(1).write.parquet(f"{landing}/{number}")
            run_until_done(start_watch(spark, landing + "/*", watch), 120)  # each start resumes after the files taken
        assert _found(watch.alerts.read()) == want


def test_correction_withdraws_an_alert_and_a_replay_changes_nothing(spark, tmp_path):
    watch = VolumeWatch(spark, str(tmp_path / "watch"))
    times = [START + dt.timedelta(hours=i) for i in range(12)]

    def delivered(seq, at, volume, fetched):
        return (seq, 1, "A", at, 1.0, 1.0, 1.0, 1.0, volume, fetched)

    first = spark.createDataFrame([delivered(i, t, 5000.0 if i == 11 else 100.0 + i % 2, START) for i, t in enumerate(times)], FEED)
    watch.process(first)
    assert set(_found(watch.alerts.read())) == {("A", times[11])}
    fixed = spark.createDataFrame([delivered(99, times[11], 101.0, START + 20 * WEEK)], FEED)
    for batch in (fixed, first, fixed):
        watch.process(batch)
        assert watch.alerts.read().count() == 0
    watch.process(first.limit(0))
    assert watch.bars.read().count() == 12
