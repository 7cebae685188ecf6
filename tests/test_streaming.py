"""The ingestion stream: restart from progress, replayed micro-batches, late corrections."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise.operators import store
from tickwise.plans.warehouse import Warehouse
from tickwise.sources.tables import SCHEMAS
from tickwise.streaming.ingest import process_batch, run_until_done, start_stream

FEED = ("row_seq long, batch_id long, symbol string, timestamp timestamp_ntz, open double, high double, low double, "
        "close double, adj_close double, volume double, dividends double, fetched_at timestamp_ntz")
DAY = dt.datetime(2024, 3, 1)
NOW = dt.datetime(2025, 1, 1, 8)


REQUESTS = SCHEMAS["fetch_requests"]


def _requests(spark, **kinds):
    """One request for each delivery, named like ``b1="manual"`` for batch 1."""
    rows = [(i, int(b[1:]), "1d", "T", kind, None, None, None) for i, (b, kind) in enumerate(kinds.items())]
    return spark.createDataFrame(rows, REQUESTS)


def _delivery(spark, seq0, batch, fetched, closes, volume=100.0):
    rows = [(seq0 + i, batch, "T", DAY + dt.timedelta(days=i), c, c, c, c, c, volume, 0.0, fetched)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, FEED)


def _closes(wh):
    return [r.close for r in wh.prices.read().orderBy("timestamp").collect()]


def test_restart_resumes_and_late_corrections_land(spark, tmp_path):
    landing, asked, wh = str(tmp_path / "landing"), str(tmp_path / "requests"), Warehouse(spark, str(tmp_path / "wh"))
    _requests(spark, b1="scheduled").write.parquet(asked)
    _delivery(spark, 0, 1, DAY + dt.timedelta(days=5), [10.0, 11.0, 12.0]).write.parquet(landing + "/f1")
    run_until_done(start_stream(spark, landing + "/*", asked, wh, now=NOW), 120)
    assert _closes(wh) == [10.0, 11.0, 12.0]
    first_version = wh.prices.versions()
    # A revision months later corrects the first two bars; a stale copy fetched earlier arrives too.
    _delivery(spark, 100, 2, DAY + dt.timedelta(days=90), [20.0, 21.0]).write.parquet(landing + "/f2")
    _delivery(spark, 200, 3, DAY, [1.0, 1.0, 1.0]).write.parquet(landing + "/f3")
    run_until_done(start_stream(spark, landing + "/*", asked, wh, now=NOW), 120)
    assert _closes(wh) == [20.0, 21.0, 12.0]
    assert wh.prices.versions() > first_version
    # Nothing new: a restart processes no file again.
    versions = wh.prices.versions()
    run_until_done(start_stream(spark, landing + "/*", asked, wh, now=NOW), 120)
    assert wh.prices.versions() == versions


def test_replayed_batch_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batch = _delivery(spark, 0, 1, DAY, [10.0, 11.0])
    process_batch(wh, batch, 7, _requests(spark), NOW)
    state = (wh.prices.versions(), wh.log.read().count(), _closes(wh))
    process_batch(wh, batch, 7, _requests(spark), NOW)
    assert (wh.prices.versions(), wh.log.read().count(), _closes(wh)) == state
    log = wh.log.read().collect()
    assert [(r.symbol, r.status, r.rows_ingested) for r in log] == [("T", "success", 2)]


def test_unusable_volume_is_rejected_and_logged_as_failed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    process_batch(wh, _delivery(spark, 0, 1, DAY, [10.0], volume=float("nan")), 0, _requests(spark), NOW)
    assert wh.prices.read().count() == 0
    assert [r.status for r in wh.log.read().collect()] == ["failed"]
    assert spark.read.parquet(str(tmp_path / "wh" / "prices" / "rejects")).first().reason == "volume is NaN"


def test_missing_values_become_zero_in_scheduled_loads_alone(spark, tmp_path):
    wh, nan = Warehouse(spark, str(tmp_path / "wh")), float("nan")
    kinds = {"b1": "scheduled", "b2": "backfill", "b3": "manual", "b4": "revision"}
    requests = _requests(spark, **kinds)
    for number, batch in enumerate([1, 2, 3, 4, 5]):  # no request names the last
        day = DAY + dt.timedelta(days=10 * batch)
        rows = [(10 * batch + i, batch, "T", day + dt.timedelta(days=i), close, 1.0, 1.0, close, 1.0, None, 0.0, day) for i, close in enumerate([None, nan])]
        process_batch(wh, spark.createDataFrame(rows, FEED), number, requests, NOW)
    got = [(r.open, r.close, r.volume) for r in wh.prices.read().orderBy("timestamp").collect()]
    filled, kept = [(0.0, 0.0, 0), (None, None, 0)], [(None, None, None)] * 2
    assert got == filled * 2 + kept * 3


def test_stream_goes_on_after_a_merge_that_died(spark, tmp_path, monkeypatch):
    landing, asked, wh = str(tmp_path / "landing"), str(tmp_path / "requests"), Warehouse(spark, str(tmp_path / "wh"))
    _requests(spark, b1="manual").write.parquet(asked)
    _delivery(spark, 0, 1, DAY, [10.0, 11.0]).write.parquet(landing + "/f1")

    def die(*args):
        raise OSError("out of reach")

    with monkeypatch.context() as broken:
        broken.setattr(store, "publish_text", die)
        with pytest.raises(Exception, match="out of reach"):
            run_until_done(start_stream(spark, landing + "/*", asked, wh, now=NOW), 120)
    run_until_done(start_stream(spark, landing + "/*", asked, wh, now=NOW), 120)
    assert _closes(wh) == [10.0, 11.0] and wh.log.read().count() == 1
