"""Stored tables under merges that die, several writers, corrections and clean-up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickwise.operators import files, store
from tickwise.operators.store import AppendLog, PriceTable, VersionedTable
from tickwise.plans import loads
from tickwise.plans.warehouse import Warehouse

DAY = dt.datetime(2024, 3, 4)
BARS = "symbol string, timestamp timestamp_ntz, open double, high double, low double, close double, volume long, fetched_at timestamp_ntz, row_seq long"


def bars(spark, *symbols, close=1.0, day=DAY, fetched=DAY):
    return spark.createDataFrame([(s, day, close, close, close, close, 1, fetched, 1) for s in symbols], BARS)


def closes(table, **chosen):
    return {r["symbol"]: r["close"] for r in table.read(**chosen).collect()}


def die(*args, **kwargs):
    raise OSError("out of reach")


def test_merge_after_one_that_died(spark, tmp_path, monkeypatch):
    table = PriceTable(spark, str(tmp_path))
    table.merge(bars(spark, "A"))
    for place, step in ((store, "read_text"), (store, "publish_text"), (files, "publish")):  # before and after writing, and while publishing
        with monkeypatch.context() as broken:
            broken.setattr(place, step, die)
            with pytest.raises(OSError):
                table.merge(bars(spark, "B", close=2.0))
        assert closes(table) == {"A": 1.0}
    table.merge(bars(spark, "B", close=2.0))
    assert closes(PriceTable(spark, str(tmp_path))) == {"A": 1.0, "B": 2.0} and table.versions() == 2


def test_log_run_that_died_is_written_again(spark, tmp_path, monkeypatch):
    log = AppendLog(spark, str(tmp_path), bars(spark).schema)
    with monkeypatch.context() as broken:
        broken.setattr(store, "publish", die)
        with pytest.raises(OSError):
            log.append(bars(spark, "A", "B"), "monday")
    assert not log.has_run("monday") and log.read().count() == 0
    assert log.append(bars(spark, "A", "B"), "monday") and not log.append(bars(spark, "A"), "monday")
    assert log.read().count() == 2


def test_scheduled_load_after_one_that_died(spark, small_dir, monkeypatch):
    wh = loads._seeded(spark, small_dir, "died", loads.AS_OF)
    before = wh.log.read().count()
    with monkeypatch.context() as broken:
        broken.setattr(AppendLog, "append", die)
        with pytest.raises(OSError):
            loads.scheduled_daily_load(spark, small_dir, warehouse=wh)
    results = loads.scheduled_daily_load(spark, small_dir, warehouse=wh)
    assert wh.log.read().count() == before + results.count() > before


def test_writers_take_turns(spark, tmp_path):
    one, two = (PriceTable(spark, str(tmp_path)) for _ in range(2))
    for i, table in enumerate([one, two, one, one, two]):
        table.merge(bars(spark, f"S{i}"))
    assert closes(one) == closes(two) == {f"S{i}": 1.0 for i in range(5)}


@pytest.mark.parametrize("other", ["A", "B"])
def test_faster_writer_loses_no_row(spark, tmp_path, monkeypatch, other):
    """While one merge writes, another one ends: in the same bucket as well as in another month."""
    one, two = (PriceTable(spark, str(tmp_path)) for _ in range(2))
    one.merge(bars(spark, "A", "B"))
    write, written = PriceTable._write, []

    def write_slowly(self, *args):
        if self is one and not written:
            two.merge(bars(spark, other, close=3.0, day=DAY if other == "A" else DAY + dt.timedelta(days=90), fetched=DAY + dt.timedelta(days=9)))
        written.append(self)
        return write(self, *args)

    monkeypatch.setattr(PriceTable, "_write", write_slowly)
    one.merge(bars(spark, "A", "C", close=2.0, fetched=DAY + dt.timedelta(days=1)))
    got = sorted((r["symbol"], r["close"]) for r in one.read().collect())
    assert got == ([("A", 3.0), ("B", 1.0), ("C", 2.0)] if other == "A" else [("A", 2.0), ("B", 1.0), ("B", 3.0), ("C", 2.0)])
    assert written.count(one) == (2 if other == "A" else 1)  # merged again only where both wrote


def test_correction_rewrites_one_bucket(spark, tmp_path):
    table = PriceTable(spark, str(tmp_path), rows_per_bucket=10)
    names = [f"S{i}" for i in range(80)]
    table.merge(bars(spark, *names))
    table.merge(bars(spark, *names, day=DAY + dt.timedelta(days=40)))
    before = table.manifest().months
    assert [len(buckets) for buckets in before.values()] == [8, 8]
    table.merge(bars(spark, "S7", close=2.0, fetched=DAY + dt.timedelta(days=1)))
    after = table.manifest().months
    assert sum(a != b for m in before for a, b in zip(before[m], after[m])) == 1
    assert closes(table, months=["2024-03"]) == {n: 2.0 if n == "S7" else 1.0 for n in names}
    assert closes(table, symbols=["S7", "S9", "none"], months=["2024-03"]) == {"S7": 2.0, "S9": 1.0}
    assert len(table.read(symbols=["S7"]).inputFiles()) == 2  # one bucket of each month


def test_pushed_rows_win_whatever_their_age(spark, tmp_path):
    table = PriceTable(spark, str(tmp_path))
    table.merge(bars(spark, "A", close=5.0, fetched=DAY + dt.timedelta(days=9)))
    table.merge(bars(spark, "A", close=1.0))
    assert closes(table) == {"A": 5.0}
    table.merge(bars(spark, "A", close=1.0), incoming_wins=True)
    assert closes(table) == {"A": 1.0}


def test_clean_up_spares_what_a_version_names(spark, tmp_path):
    table, other = (PriceTable(spark, str(tmp_path)) for _ in range(2))
    other.merge(bars(spark, "A"))
    table.merge(bars(spark, "B", day=DAY + dt.timedelta(days=40)))
    for close in (2.0, 3.0):
        table.merge(bars(spark, "A", close=close, fetched=DAY + dt.timedelta(days=close)))
    folders = set(os.listdir(tmp_path / "data"))
    assert table.clean_up() == [] and set(os.listdir(tmp_path / "data")) == folders
    left = table.clean_up(dt.timedelta(seconds=-60))
    assert [os.path.basename(p) for p in left] == list(folders & other._made)  # replaced, but written by another
    assert set(os.listdir(tmp_path / "data")) == table.manifest().folders() | other._made
    assert closes(table) == {"A": 3.0, "B": 1.0}


def test_versions_of_a_mart(spark, tmp_path):
    mart = VersionedTable(spark, str(tmp_path))
    for i in range(3):
        mart.write(spark.range(i))
    mart.clean_up()
    assert mart.version() == 3 and len(list(tmp_path.glob("v=*"))) == 3
    mart.clean_up(dt.timedelta(seconds=-60))
    assert [p.name for p in tmp_path.glob("v=*")] == ["v=00000003"] and mart.read().count() == 2


def test_clean_up_of_a_warehouse(spark):
    wh = Warehouse.fresh(spark, "test")
    wh.mart("names").write(spark.range(1))
    assert wh.clean_up() == [] and wh.mart("names").read().count() == 1
