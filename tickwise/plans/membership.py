"""Index membership jobs over the fetched constituent pages."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import analytics as A
from tickwise.operators import membership as M
from tickwise.operators import registry as R
from tickwise.operators.store import VersionedTable
from tickwise.plans import layers
from tickwise.plans.warehouse import Warehouse
from tickwise.session import new_work_dir
from tickwise.sources import html
from tickwise.sources.tables import read_table

NOW = dt.datetime(2025, 1, 1, 8, 0, 0)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages")


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return html.extract_html_tables(_pages(spark, data_dir))


def parsed_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Parse every page's tables once and store the rows, for the rules to share."""
    folder = folder or new_work_dir(spark, "parsed-pages")
    return VersionedTable(spark, os.path.join(folder, "table_rows")).write(html.table_rows(pages))


def _constituents(spark: SparkSession, data_dir: str, rule: M.IndexRule) -> DataFrame:
    pages = _pages(spark, data_dir).where(F.col("index_symbol") == rule.index_symbol)
    return M.constituents(pages, rule, parsed_pages(spark, pages))


def composite_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _constituents(spark, data_dir, M.COMPOSITE)


def tech100_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _constituents(spark, data_dir, M.TECH100)


def fifty_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _constituents(spark, data_dir, M.FIFTY)


def _members(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Members of every index, parsed once and stored in the warehouse's run folder."""
    pages = _pages(spark, data_dir)
    run = os.path.join(wh.root, "runs", "membership")
    found = M.all_members(pages, parsed_pages(spark, pages, run))
    return VersionedTable(spark, os.path.join(run, "members")).write(found)


def _warehouse(spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None) -> Warehouse:
    wh = warehouse or Warehouse.fresh(spark, name)
    wh.ensure_base_tables(layers.registry(spark, data_dir), read_table(spark, data_dir, "ingestion_history"))
    if wh.members.version() == 0:
        wh.members.write(read_table(spark, data_dir, "index_members"))
    return wh


def upsert_index_constituents(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the parsed members into the stored membership; leavers are never removed."""
    wh = _warehouse(spark, data_dir, "upsert-members", warehouse)
    members = _members(spark, data_dir, wh).withColumnRenamed("symbol", "stock_symbol")
    return wh.members.write(M.upsert_index_constituents(wh.members.read(), members))


def resolve_index_membership(spark: SparkSession, data_dir: str, now: dt.datetime = NOW,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Register the indices and their members, store membership, report count and status per index."""
    wh = _warehouse(spark, data_dir, "resolve-members", warehouse)
    registry = wh.registry.read()
    members = _members(spark, data_dir, wh)
    indices = spark.createDataFrame(
        [(r.index_symbol, i) for i, r in enumerate(M.RULES)], "index_symbol string, rule_order int"
    )
    named = indices.join(
        registry.select(F.col("symbol").alias("index_symbol"), "name"), "index_symbol", "left"
    ).withColumn("name", F.coalesce("name", "index_symbol"))
    edits = M.membership_edits(members, named, now)
    wh.registry.write(R.upsert_instruments(registry, edits))
    wh.members.write(M.upsert_index_constituents(wh.members.read(), members.withColumnRenamed("symbol", "stock_symbol")))
    counts = members.groupBy("index_symbol").agg(F.count_distinct("symbol").alias("members"))
    report = indices.join(counts, "index_symbol", "left").select(
        "index_symbol", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")
    )
    return report.withColumn("status", F.when(F.col("members") > 0, "success").otherwise("failed"))


def index_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each stock joined and left each index, worked out from all fetched pages.

    All pages of an index fetched on one day count as one fetch; a day whose
    pages show no member is left out.
    """
    pages = _pages(spark, data_dir).where(F.col("fetched_at").isNotNull())
    members = M.members_by_page(pages, parsed_pages(spark, pages)).join(pages.select("page_id", F.to_date("fetched_at").alias("date")), "page_id")
    return M.membership_stays(members.select("index_symbol", F.col("symbol").alias("stock_symbol"), "date"))


def sector_performance(spark: SparkSession, data_dir: str, benchmark: str = "^QXC") -> DataFrame:
    """Monthly return of each sector of the composite index, the plain mean of its stocks, beside the benchmark's own."""
    pages = _pages(spark, data_dir)
    sectors = M.latest_sectors(pages, parsed_pages(spark, pages.where(F.col("index_symbol") == M.COMPOSITE.index_symbol)))
    return A.sector_returns(A.monthly_returns(layers.daily(spark, data_dir)), sectors, benchmark)
