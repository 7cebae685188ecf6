"""Registry and data-quality jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from tickwise.operators import registry as R
from tickwise.plans import registry as G

CASES = [
    ("list_instruments", G.list_instruments, G.LIST_INSTRUMENTS_SQL, True),
    ("active_symbols", G.active_symbols, G.ACTIVE_SYMBOLS_SQL, False),
    ("registry_counts", G.registry_counts, G.REGISTRY_COUNTS_SQL, False),
    ("staging_registry_views", G.staging_registry_views, G.STAGING_REGISTRY_VIEWS_SQL, False),
    ("upsert_instruments", G.upsert_instruments, G.UPSERT_INSTRUMENTS_SQL, False),
    ("set_instruments_active", G.set_instruments_active, G.SET_INSTRUMENTS_ACTIVE_SQL, False),
    ("scan_seed_csv", G.scan_seed_csv, G.SCAN_SEED_CSV_SQL, False),
    ("seed_registry", G.seed_registry, G.SEED_REGISTRY_SQL, False),
    ("missing_symbols", G.missing_symbols, G.MISSING_SYMBOLS_SQL, False),
    ("column_checks", G.column_checks, G.COLUMN_CHECKS_SQL, False),
]


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, data_dir, name, job, query, ordered):
    assert_same(job(spark, data_dir), duck.sql(query), ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_registry_edits_on_other_tables(spark, folder):
    import os

    from compare import data_root, duck_for

    d = os.path.join(data_root(), folder)
    con = duck_for(d)
    assert_same(G.upsert_instruments(spark, d), con.sql(G.UPSERT_INSTRUMENTS_SQL))
    assert_same(G.set_instruments_active(spark, d), con.sql(G.SET_INSTRUMENTS_ACTIVE_SQL))
    assert_same(G.seed_registry(spark, d), con.sql(G.SEED_REGISTRY_SQL))


def test_seed_flag_rules(spark):
    rows = [(1, "A", "true"), (2, "B", "TRUE"), (3, "C", " true"), (4, "D", "yes"), (5, "E", "1"), (6, "F", ""), (7, "G", None)]
    seed = spark.createDataFrame(rows, "line_no long, symbol string, is_active string")
    flags = {r["symbol"]: r["is_active"] for r in R.seed_rows(seed).collect()}
    assert flags == {"A": True, "B": True, "C": False, "D": False, "E": False, "F": False, "G": False}
    no_flag = R.seed_rows(seed.drop("is_active"))
    assert all(r["is_active"] for r in no_flag.collect())


def test_later_seed_line_wins_and_blank_is_an_error(spark):
    registry = spark.createDataFrame([], "symbol string, name string, instrument_type string, exchange string, "
                                     "is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz")
    seed = spark.createDataFrame(
        [(1, " abc ", "First", None, "X", "true"), (2, "ABC", "Second", "etf", "Y", "false"), (3, "\t", "Blank", None, None, "true")],
        "line_no long, symbol string, name string, instrument_type string, exchange string, is_active string",
    )
    now = dt.datetime(2025, 1, 1)
    updated, report = R.seed_registry(registry, seed, now)
    got = updated.collect()
    assert [(r.symbol, r.name, r.instrument_type, r.is_active) for r in got] == [("ABC", "Second", "etf", False)]
    assert report.first().asDict() == {"inserted": 2, "errors": 1, "total": 3}


def test_counts_for_one_type_with_no_rows(spark, data_dir):
    row = G.registry_counts(spark, data_dir, "no-such-type").first()
    assert (row.instrument_type, row.total, row.active, row.inactive) == ("no-such-type", 0, 0, 0)


def test_seed_file_fills_an_empty_registry(spark, tmp_path):
    from tickwise.plans.registry import seed_from_file
    from tickwise.plans.warehouse import Warehouse

    # A seed file made up for the test: a line break and quotes in fields, outer spaces, repeats and a blank symbol.
    text = 'symbol,name,instrument_type,exchange\n ab ,"Two\nlines, ""quoted""",,X\nCD,old,etf,\n  ,none,stock,\ncd, new ,stock,Y\n'
    (tmp_path / "seed.csv").write_text(text, encoding="utf-8")
    wh = Warehouse.fresh(spark, "seed-file-test")
    want = [("AB", 'Two\nlines, "quoted"', "", "X", True), ("CD", " new ", "stock", "Y", True)]
    for _ in range(2):
        assert sorted(map(tuple, seed_from_file(spark, str(tmp_path / "seed.csv"), wh).collect())) == want
