"""Comparing stores, lagging symbols, membership over time and sectors: against SQL and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same, duck_for
from tickwise.operators import analytics as A
from tickwise.operators import membership as M
from tickwise.operators.quality import compare_bars
from tickwise.plans import membership, upkeep

JOBS = [(upkeep.reconcile_stores, upkeep.RECONCILE_STORES_SQL), (upkeep.data_freshness, upkeep.DATA_FRESHNESS_SQL)]
BARS = "symbol string, timestamp timestamp_ntz, open double, high double, low double, close double, volume long"


@pytest.mark.parametrize("job,query", JOBS, ids=["reconcile_stores", "data_freshness"])
def test_matches_sql(spark, duck, data_dir, odd_dir, job, query):
    found = job(spark, data_dir)
    assert found.count() > 0
    assert_same(found, duck.sql(query))
    assert_same(job(spark, odd_dir), duck_for(odd_dir).sql(query))


def test_differences_of_two_stores(spark):
    day = dt.datetime(2024, 3, 4)
    one = spark.createDataFrame([("A", day, 1.0, 1.0, 1.0, 1.0, 5), ("B", day, None, 1.0, 1.0, 1.0, None), ("C", day, 1.0, 1.0, 1.0, 1.0, 5)], BARS)
    two = spark.createDataFrame([("A", day, None, 1.0, 1.0, 2.0, 5), ("B", day, None, 1.0, 1.0, 1.0, None), ("D", day, 1.0, 1.0, 1.0, 1.0, 5)], BARS)
    kinds = {(r["symbol"], r["difference"], r["changed_columns"]) for r in compare_bars(one, two).collect()}
    assert kinds == {("A", "changed", "open,close"), ("C", "missing", None), ("D", "extra", None)}
    assert compare_bars(one, one).count() == 0


def test_stays_in_an_index(spark):
    days = [dt.date(2024, 1, d) for d in (1, 8, 15, 22)]
    held = {"A": days, "B": days[:1] + days[2:3], "C": days[1:2] * 2, "D": days[3:]}
    rows = [("^I", s, d) for s, own in held.items() for d in own] + [("^J", "A", days[1])]
    stays = M.membership_stays(spark.createDataFrame(rows, "index_symbol string, stock_symbol string, date date"))
    assert sorted(map(tuple, stays.collect()), key=str) == sorted([
        ("^I", "A", days[0], None), ("^I", "B", days[0], days[1]), ("^I", "B", days[2], days[3]),
        ("^I", "C", days[1], days[2]), ("^I", "D", days[3], None), ("^J", "A", days[1], None),
    ], key=str)


def test_history_of_the_fetched_pages(spark, data_dir):
    """Each member on each fetch date lies in exactly one stay."""
    pages = membership._pages(spark, data_dir).where("fetched_at is not null")
    found = M.members_by_page(pages, membership.parsed_pages(spark, pages)).join(pages.select("page_id", "fetched_at"), "page_id")
    seen = {(r["index_symbol"], r["symbol"], r["fetched_at"].date()) for r in found.collect()}
    fetches = {(i, d) for i, _, d in seen}
    stays = membership.index_membership_history(spark, data_dir).collect()
    covered = [(r[0], r[1], d) for r in stays for i, d in fetches if i == r[0] and r["added_date"] <= d and (r["removed_date"] is None or d < r["removed_date"])]
    assert len(covered) == len(seen) > 0 and set(covered) == seen


def test_returns_of_sectors(spark):
    closes = {"A": {(1, 5): 10.0, (1, 30): 20.0, (2, 1): 30.0, (4, 2): 5.0}, "B": {(1, 31): 10.0, (2, 28): 5.0}, "^X": {(1, 2): 4.0, (2, 2): 5.0, (3, 1): 5.0}}
    rows = [(s, dt.date(2024, *d), c) for s, own in closes.items() for d, c in own.items()]
    monthly = A.monthly_returns(spark.createDataFrame(rows, "symbol string, date date, daily_close double"))
    sectors = spark.createDataFrame([("A", "Energy"), ("B", "Energy"), ("C", "Health")], "symbol string, sector string")
    assert list(map(tuple, A.sector_returns(monthly, sectors, "^X").collect())) == [("Energy", dt.date(2024, 2, 1), 2, 0.0, 25.0)]


def test_sector_job(spark, data_dir):
    rows = membership.sector_performance(spark, data_dir).collect()
    assert rows and all(r["sector"].strip() == r["sector"] != "" and r["stocks"] > 0 and r["month"].day == 1 for r in rows)
