"""Load jobs: merges, outcomes, the daily load, the log and the registry status."""

from __future__ import annotations

import pytest

from compare import assert_same, rows_of
from tickwise.plans import loads as L
from tickwise.plans.warehouse import Warehouse

CASES = [
    ("normalize_bars", L.normalize_bars, L.NORMALIZE_BARS_SQL),
    ("upsert_prices", L.upsert_prices, L.UPSERT_PRICES_SQL),
    ("upsert_intraday_prices", L.upsert_intraday_prices, L.UPSERT_INTRADAY_PRICES_SQL),
    ("request_outcomes", L.request_outcomes, L.REQUEST_OUTCOMES_SQL),
    ("merge_rejects", L.merge_rejects, L.MERGE_REJECTS_SQL),
    ("ingest_active_symbols", L.ingest_active_symbols, L.INGEST_ACTIVE_SYMBOLS_SQL),
    ("scheduled_daily_load", L.scheduled_daily_load, L.SCHEDULED_DAILY_LOAD_SQL),
    ("append_ingestion_log", L.append_ingestion_log, L.APPEND_INGESTION_LOG_SQL),
    ("apply_ingestion_status", L.apply_ingestion_status, L.APPLY_INGESTION_STATUS_SQL),
    ("validate_load", L.validate_load, L.VALIDATE_LOAD_SQL),
    ("sync_prices", L.sync_prices, L.SYNC_PRICES_SQL),
    ("incremental_refresh", L.incremental_refresh, L.INCREMENTAL_REFRESH_SQL),
    ("recent_ingestions", L.recent_ingestions, L.RECENT_INGESTIONS_SQL),
    ("export_csv", L.export_csv, L.EXPORT_CSV_SQL),
    ("export_prices_csv", L.export_prices_csv, L.EXPORT_PRICES_CSV_SQL),
    ("sync_selection", L.sync_selection, L.SYNC_SELECTION_SQL),
    ("layer_row_counts", L.layer_row_counts, L.LAYER_ROW_COUNTS_SQL),
    ("build_marts", L.build_marts, L.BUILD_MARTS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, data_dir, name, job, query):
    assert_same(job(spark, data_dir), duck.sql(query), rel=1e-8, abs_=1e-9)


def test_merging_again_changes_nothing(spark, data_dir):
    wh = Warehouse.fresh(spark, "merge-twice")
    first = rows_of(L.upsert_prices(spark, data_dir, warehouse=wh).collect())
    version = wh.prices.versions()
    feed = spark.read.parquet(f"{data_dir}/daily_feed.parquet")
    L.merge_feed(wh.prices, feed, "replay-under-new-key")
    again = rows_of(wh.prices.read().collect())
    assert sorted(first, key=str) == sorted(again, key=str)
    assert wh.prices.versions() == version + 1
    report = L.merge_feed(wh.prices, feed, "replay-under-new-key")
    assert report.skipped and wh.prices.versions() == version + 1


def test_scheduled_load_rerun_changes_no_table(spark, data_dir):
    wh = L._seeded(spark, data_dir, "rerun", L.AS_OF)
    first = rows_of(L.scheduled_daily_load(spark, data_dir, warehouse=wh).collect())
    state = (wh.prices.versions(), wh.registry.version(), wh.log.read().count())
    second = rows_of(L.scheduled_daily_load(spark, data_dir, warehouse=wh).collect())
    assert sorted(first, key=str) == sorted(second, key=str)
    assert (wh.prices.versions(), wh.registry.version(), wh.log.read().count()) == state


def test_build_marts_twice_gives_identical_tables(spark, data_dir):
    wh = Warehouse.fresh(spark, "marts-twice")
    L.build_marts(spark, data_dir, warehouse=wh)
    before = rows_of(wh.layer("indicators").collect())
    L.build_marts(spark, data_dir, warehouse=wh)
    after = rows_of(wh.layer("indicators").collect())
    assert sorted(before, key=str) == sorted(after, key=str)


def test_missing_layer_is_flagged(spark):
    wh = Warehouse.fresh(spark, "no-layers")
    counts = {r["layer"]: (r["present"], r["row_count"]) for r in wh.layer_counts().collect()}
    assert counts == {k: (False, None) for k in ("raw", "staging", "daily", "indicators")}


def test_empty_prices_fail_validation(spark, data_dir):
    empty = spark.createDataFrame([], "symbol string, timestamp timestamp_ntz")
    with pytest.raises(L.EmptyPricesError):
        L.validate_load(spark, data_dir, prices=empty)
