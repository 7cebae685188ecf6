"""Load jobs: normalise and merge deliveries, scheduled and incremental loads,
the audit log, registry status, syncing, mart builds, validation and export.

Jobs that change tables run against a ``Warehouse`` (created fresh below the
shared folder unless one is passed) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.exprs import date_text, fixed_text, ntz
from tickwise.operators import bars as B
from tickwise.operators import ingest as G
from tickwise.operators import registry as R
from tickwise.operators.explore import filter_prices, recent_prices
from tickwise.operators.analytics import newest
from tickwise.operators.store import PriceTable, VersionedTable, write_table
from tickwise.plans import layers, sql
from tickwise.plans.explore import FILTER_PRICES_SQL, stock_symbols
from tickwise.plans.explore import filter_prices as browsed_prices
from tickwise.plans.warehouse import Warehouse
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table

log = logging.getLogger(__name__)

CUTOFF = dt.datetime(2024, 7, 1)
AS_OF = dt.date(2024, 12, 31)
NOW = dt.datetime(2025, 1, 1, 8, 0, 0)
SPACES_KEPT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class EmptyPricesError(RuntimeError):
    """The prices table holds no rows after a load."""


def _fetched_before(feed: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    before = F.col("fetched_at") < ntz(cutoff)
    return feed.where(before), feed.where(~before)


def merge_feed(table: PriceTable, feed: DataFrame, run_key: str | None = None):
    """Merge one delivery batch (raw feed rows) into ``table``; NaN-volume rows go to rejects.

    Merging the same rows again changes nothing, as the newest delivery of a
    key wins, so a key for the run is needed only where a date stands for it.
    """
    return table.merge(B.good_deliveries(feed), B.rejected_deliveries(feed), run_key=run_key)


# ---------------------------------------------------------------- normalise and merge

def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    kinds = G.batch_load_kinds(read_table(spark, data_dir, "fetch_requests"))
    return G.normalize_bars(layers.daily_feed(spark, data_dir), kinds)


def upsert_prices(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Prices built from deliveries fetched before ``cutoff``, then the rest merged as one batch."""
    wh = warehouse or Warehouse.fresh(spark, "upsert-prices")
    before, after = _fetched_before(layers.daily_feed(spark, data_dir), cutoff)
    merge_feed(wh.prices, before)
    report = merge_feed(wh.prices, after)
    log.info("merged prices version %s: %s rows processed, %s rejected", report.version, report.processed, report.rejected)
    return wh.prices.read()


def upsert_intraday_prices(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark, "upsert-intraday")
    report = merge_feed(wh.prices, read_table(spark, data_dir, "intraday_feed"))
    counts = [(report.version, report.processed, report.rejected)]
    counts = spark.createDataFrame(counts, "version long, rows_processed long, rows_rejected long")
    write_table(counts, os.path.join(wh.root, "runs", f"intraday-{report.version:08d}"))
    return wh.prices.read()


def merge_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered daily rows a price merge refuses, with the reason (a NaN volume or a missing key)."""
    rejected = B.rejected_deliveries(layers.daily_feed(spark, data_dir))
    return rejected.select("row_seq", "batch_id", "symbol", "timestamp", "fetched_at", "reason")


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.request_outcomes(
        read_table(spark, data_dir, "fetch_requests"),
        read_table(spark, data_dir, "daily_feed"),
        read_table(spark, data_dir, "intraday_feed"),
    )


# ---------------------------------------------------------------- scheduled daily load

def _active(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("is_active")).select("symbol")


def ingest_active_symbols(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, now: dt.datetime = NOW,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Reload the last five days for each active symbol; report success, skipped or failed.

    Successful symbols' bars are merged into prices, one log row per symbol is
    appended, and failures update the registry.
    """
    wh = warehouse or _seeded(spark, data_dir, "ingest-active", as_of)
    return _run_daily_load(spark, data_dir, wh, as_of, now)


def _seeded(spark: SparkSession, data_dir: str, name: str, as_of: dt.date) -> Warehouse:
    """A fresh warehouse holding the registry, the past log and the prices stored before the run.

    Prices before the run are the good deliveries fetched before the reload
    window opened.
    """
    wh = Warehouse.fresh(spark, name)
    wh.ensure_base_tables(layers.registry(spark, data_dir), read_table(spark, data_dir, "ingestion_history"))
    window_open = dt.datetime.combine(as_of - dt.timedelta(days=5), dt.time())
    before, _ = _fetched_before(layers.daily_feed(spark, data_dir), window_open)
    merge_feed(wh.prices, before)
    return wh


def _run_daily_load(spark: SparkSession, data_dir: str, wh: Warehouse, as_of: dt.date, now: dt.datetime) -> DataFrame:
    run_key = f"daily-{as_of:%Y%m%d}"
    stored_results = VersionedTable(spark, os.path.join(wh.root, "runs", run_key))
    if wh.log.has_run(run_key):
        return stored_results.read()
    registry = wh.registry.read()
    feed = layers.daily_feed(spark, data_dir)
    window = G.window_bars(B.stored_bars(feed), as_of, 5)
    # A run that died before logging is redone from the start, beside what it left.
    results = stored_results.write(G.ingest_results(_active(registry), window))
    # Upsert the successful symbols' bars (their latest good deliveries in the window).
    ok = results.where(F.col("status") == "success").select("symbol")
    good = G.window_bars(B.good_deliveries(feed), as_of, 5).join(ok, "symbol", "left_semi")
    wh.prices.merge(good, run_key=run_key)
    # Take failures and zero-row successes to the registry, then append the audit rows:
    # they mark the run as finished, so they come last.
    entries = G.log_entries(results, wh.log.read().agg(F.max("id")).scalar(), now)
    entries = VersionedTable(spark, os.path.join(wh.root, "runs", f"{run_key}-log")).write(entries)
    applied = entries.join(results.where(F.col("status") != "skipped").select("symbol"), "symbol", "left_semi")
    wh.registry.write(R.apply_ingestion_status(registry, applied, now))
    wh.log.append(entries, run_key)
    return results


def append_ingestion_log(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, now: dt.datetime = NOW,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Append one audit row per result of the scheduled load; a replayed run appends nothing."""
    wh = warehouse or Warehouse.fresh(spark, "append-log")
    wh.ensure_base_tables(layers.registry(spark, data_dir), read_table(spark, data_dir, "ingestion_history"))
    feed = layers.daily_feed(spark, data_dir)
    results = G.ingest_results(_active(wh.registry.read()), G.window_bars(B.stored_bars(feed), as_of, 5))
    run_key = f"log-{as_of:%Y%m%d}-{now:%Y%m%d%H%M%S}"
    entries = G.log_entries(results, wh.log.read().agg(F.max("id")).scalar(), now)
    wh.log.append(entries, run_key)
    wh.log.append(entries, run_key)  # a replay of the same run is a no-op
    return wh.log.read_run(run_key)


def apply_ingestion_status(spark: SparkSession, data_dir: str, now: dt.datetime = NOW,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Registry flags from each symbol's latest logged ingestion result."""
    wh = warehouse or Warehouse.fresh(spark, "apply-status")
    wh.ensure_base_tables(layers.registry(spark, data_dir), read_table(spark, data_dir, "ingestion_history"))
    return wh.registry.write(R.apply_ingestion_status(wh.registry.read(), wh.log.read(), now))


def validate_load(spark: SparkSession, data_dir: str, prices: DataFrame | None = None,
                  registry: DataFrame | None = None) -> DataFrame:
    """Stored bars per symbol after a load.

    Skipped (no rows) when no registry symbol is active; fails when the prices
    table is empty; active symbols without bars are logged as a warning.
    """
    prices = prices if prices is not None else layers.merged(spark, data_dir)
    registry = registry if registry is not None else layers.registry(spark, data_dir)
    active = _active(registry)
    if active.isEmpty():
        log.warning("no active symbols; validation skipped")
        return spark.createDataFrame([], "symbol string, row_count bigint")
    work = new_work_dir(spark, "validate-load")
    counts = write_table(prices.groupBy("symbol").agg(F.count(F.lit(1)).alias("row_count")), os.path.join(work, "counts"))
    if counts.isEmpty():
        raise EmptyPricesError("prices table is empty after the load")
    listed = os.path.join(work, "missing_symbols")
    count = write_table(active.join(counts, "symbol", "left_anti"), listed).count()
    if count:
        log.warning("%d active symbols without stored bars, listed in %s", count, listed)
    return counts


def build_marts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Create missing base tables, store every delivery as prices, rebuild both marts; count each layer."""
    wh = warehouse or Warehouse.fresh(spark, "build-marts")
    wh.ensure_base_tables(layers.registry(spark, data_dir), read_table(spark, data_dir, "ingestion_history"))
    if wh.prices.versions() == 0:
        merge_feed(wh.prices, layers.daily_feed(spark, data_dir))
    wh.rebuild_marts()
    return wh.layer_counts().select("layer", "row_count")


def scheduled_daily_load(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, now: dt.datetime = NOW,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """The daily job end to end: load, log, update the registry, validate, rebuild marts.

    The run is keyed by its date: a rerun finds its log entry and changes nothing.
    """
    wh = warehouse or _seeded(spark, data_dir, "scheduled-load", as_of)
    results = _run_daily_load(spark, data_dir, wh, as_of, now)
    validate_load(spark, data_dir, wh.prices.read(), wh.registry.read())
    wh.rebuild_marts()
    return results.select("symbol", "status", "rows_ingested")


def incremental_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF,
                        as_of: dt.date = dt.date(2025, 1, 1), warehouse: Warehouse | None = None) -> DataFrame:
    """Load only bars after each registered symbol's latest stored bar (one year for a new symbol).

    Stored days are never revisited.  Symbols outside the registry keep their
    bars and get none new.  Rows loaded per symbol are logged.
    """
    wh = warehouse or Warehouse.fresh(spark, "incremental-refresh")
    feed = layers.daily_feed(spark, data_dir)
    before, after = _fetched_before(feed, cutoff)
    merge_feed(wh.prices, before)
    starts = G.refresh_starts(wh.prices.read(), layers.registry(spark, data_dir), as_of)
    taken = after.join(starts, "symbol").where(F.col("timestamp") >= F.col("_from")).drop("_from")
    taken = write_table(taken, os.path.join(wh.root, "runs", f"refresh-{wh.prices.versions():08d}", "taken"))
    report = merge_feed(wh.prices, taken)
    loaded = B.merged_bars(taken).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_loaded"))
    write_table(loaded, os.path.join(wh.root, "runs", f"refresh-{report.version:08d}", "loaded"))
    log.info("refresh merged %s rows into version %s", report.processed, report.version)
    return wh.prices.read()


def sync_prices(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days_back: int = 30,
                symbols=None, target: PriceTable | None = None) -> DataFrame:
    """Push recent stored bars to a second store through a staging table, merging by key."""
    work = new_work_dir(spark, "sync")
    stored = B.latest_per_key(B.good_deliveries(layers.daily_feed(spark, data_dir)), keep_order=True)
    rows = recent_prices(stored, as_of, days_back, symbols)
    staged = write_table(rows, os.path.join(work, "staging"))
    target = target or PriceTable(spark, os.path.join(work, "target"))
    target.merge(staged)
    return staged.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_synced"))


def sync_selection(spark: SparkSession, data_dir: str, symbols=None, start=dt.date(2024, 10, 2), end=AS_OF,
                   cutoff: dt.datetime = dt.datetime(2024, 12, 1), target: PriceTable | None = None) -> DataFrame:
    """Push browsed bars, by symbols (default: every registered stock) and inclusive dates, into a second store.

    Without a ``target`` the second store holds the deliveries fetched before
    ``cutoff``.  Returns the store afterwards, its pushed rows marked ``synced``.
    """
    wh = Warehouse.fresh(spark, "sync-selection")
    feed = layers.daily_feed(spark, data_dir)
    if target is None:
        target = wh.prices
        merge_feed(target, _fetched_before(feed, cutoff)[0])
    stored = B.latest_per_key(B.typed_bars(feed), keep_order=True)
    chosen = filter_prices(stored, stock_symbols(spark, data_dir) if symbols is None else symbols, start, end)
    staged = write_table(chosen, os.path.join(wh.root, "staging"))
    report = target.merge(staged, incoming_wins=True)
    log.info("pushed %s rows into version %s", report.processed, report.version)
    pushed = staged.select("symbol", "timestamp", F.lit(True).alias("synced"))
    return target.read().join(pushed, ["symbol", "timestamp"], "left").withColumn("synced", F.coalesce("synced", F.lit(False)))


def layer_row_counts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Row counts of the stored raw, staging, daily and indicator tables; a missing one is flagged.

    Without a warehouse all four are built first.
    """
    if warehouse is None:
        warehouse = Warehouse.fresh(spark, "layer-counts")
        build_marts(spark, data_dir, warehouse)
    return warehouse.layer_counts()


def recent_ingestions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    rows = read_table(spark, data_dir, "ingestion_history").where(F.col("id").isNotNull())
    cols = ["id", "symbol", "ingestion_type", "status", "rows_ingested", "started_at", "completed_at"]
    return newest(rows, n, [F.desc("id")], cols).withColumn("rank", F.col("rank").cast("int"))


def export_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the indicator mart as CSV with a header; return the files read back as text."""
    path = path or os.path.join(new_work_dir(spark, "export"), "indicators_csv")
    ind = layers.indicators(spark, data_dir)
    cols = ["close", "sma_20", "sma_50", "ema_50", "ema_200"]
    text = ind.select("symbol", date_text("timestamp").alias("date"), *[fixed_text(c, 4).alias(c) for c in cols])
    text.write.mode("errorifexists").options(header=True, encoding="UTF-8", **SPACES_KEPT).csv(path)
    schema = ", ".join(f"{c} string" for c in ["symbol", "date", *cols])
    return spark.read.schema(schema).options(header=True, encoding="UTF-8", **SPACES_KEPT).csv(path)


def export_prices_csv(spark: SparkSession, data_dir: str, path: str | None = None, symbols=None, start=None, end=None) -> DataFrame:
    """Write browsed bars as CSV with a header, by symbol and newest first; return the files read back.

    Prices keep every digit and times their microseconds; NULL is an empty field.
    """
    path = path or os.path.join(new_work_dir(spark, "export"), "prices_csv")
    rows = browsed_prices(spark, data_dir, symbols, start, end).select(*B.BAR_COLUMNS)
    form = {"header": True, "encoding": "UTF-8", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", **SPACES_KEPT}
    rows.orderBy("symbol", F.desc("timestamp")).write.mode("errorifexists").options(**form).csv(path)
    return spark.read.schema(rows.schema).options(**form).csv(path)


# Reference SQL (DuckDB) for the jobs above with their defaults.
NORMALIZE_BARS_SQL = """WITH kinds AS (SELECT batch_id, max(load_kind) AS load_kind FROM fetch_requests GROUP BY 1),
r AS (SELECT f.*, coalesce(k.load_kind IN ('scheduled', 'backfill'), FALSE) AS z FROM daily_feed f LEFT JOIN kinds k USING (batch_id))
SELECT row_seq, batch_id, symbol, timestamp,
""" + ",\n".join(
    f"  CASE WHEN z AND {c} IS NULL THEN 0.0 ELSE {sql.nan_null(c)} END AS {c}" for c in ("open", "high", "low", "close")
) + f""",
  CASE WHEN z AND volume IS NULL THEN CAST(0 AS BIGINT) ELSE {sql.vol_long('volume')} END AS volume,
  fetched_at, NOT coalesce(isnan(volume), FALSE) AS usable
FROM r"""

UPSERT_PRICES_SQL = sql.with_ctes(sql.merged_cte(), body="SELECT * FROM merged")

MERGE_REJECTS_SQL = """SELECT row_seq, batch_id, symbol, timestamp, fetched_at,
  CASE WHEN symbol IS NULL OR timestamp IS NULL THEN 'null key' ELSE 'volume is NaN' END AS reason
FROM daily_feed WHERE symbol IS NULL OR timestamp IS NULL OR isnan(volume)"""

UPSERT_INTRADAY_PRICES_SQL = sql.with_ctes(sql.merged_cte(feed="intraday_feed"), body="SELECT * FROM merged")

REQUEST_OUTCOMES_SQL = """WITH d AS (
  SELECT '1d' AS feed, batch_id, symbol, count(*) AS n, count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS bad
  FROM daily_feed GROUP BY 2, 3
  UNION ALL
  SELECT '5m', batch_id, symbol, count(*), count(*) FILTER (WHERE volume IS NULL OR isnan(volume))
  FROM intraday_feed GROUP BY 2, 3)
SELECT r.request_id, r.batch_id, r.symbol, coalesce(d.n, 0) AS rows,
  CASE WHEN coalesce(d.n, 0) = 0 THEN 'skipped' WHEN d.bad > 0 THEN 'failed' ELSE 'success' END AS status
FROM fetch_requests r LEFT JOIN d ON d.feed = r.feed AND d.batch_id = r.batch_id AND d.symbol = r.symbol"""

_INGEST_CTE = """results AS (
  SELECT a.symbol, 'daily' AS ingestion_type,
    CASE WHEN w.n IS NULL THEN 'skipped' WHEN w.bad > 0 THEN 'failed' ELSE 'success' END AS status,
    CAST(CASE WHEN w.n IS NOT NULL AND w.bad = 0 THEN w.n ELSE 0 END AS INTEGER) AS rows_ingested
  FROM (SELECT DISTINCT symbol FROM instrument_registry WHERE is_active) a
  LEFT JOIN (SELECT symbol, count(*) AS n, count(*) FILTER (WHERE volume IS NULL) AS bad FROM stored
             WHERE CAST(timestamp AS DATE) BETWEEN DATE '2024-12-26' AND DATE '2024-12-31' GROUP BY 1) w USING (symbol))"""

INGEST_ACTIVE_SYMBOLS_SQL = sql.with_ctes(sql.stored_cte(), _INGEST_CTE, body="SELECT * FROM results")

SCHEDULED_DAILY_LOAD_SQL = sql.with_ctes(
    sql.stored_cte(), _INGEST_CTE, body="SELECT symbol, status, rows_ingested FROM results"
)

APPEND_INGESTION_LOG_SQL = sql.with_ctes(
    sql.stored_cte(), _INGEST_CTE,
    body="""SELECT CAST((SELECT max(id) FROM ingestion_history) + row_number() OVER (ORDER BY symbol) AS BIGINT) AS id,
  symbol, ingestion_type, status, rows_ingested, TIMESTAMP '2025-01-01 08:00:00' AS started_at,
  TIMESTAMP '2025-01-01 08:00:00' AS completed_at FROM results""",
)

APPLY_INGESTION_STATUS_SQL = """WITH latest AS (
  SELECT symbol, status, rows_ingested FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY started_at DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM ingestion_history) WHERE rn = 1),
j AS (
  SELECT r.*, CASE WHEN l.symbol IS NULL THEN r.is_active
                   ELSE NOT coalesce(l.status IN ('skipped', 'failed') OR l.rows_ingested = 0, FALSE) END AS new_flag
  FROM instrument_registry r LEFT JOIN latest l USING (symbol))
SELECT symbol, name, instrument_type, exchange, new_flag AS is_active, created_at,
  CASE WHEN new_flag IS DISTINCT FROM is_active THEN TIMESTAMP '2025-01-01 08:00:00' ELSE updated_at END AS updated_at
FROM j"""

VALIDATE_LOAD_SQL = sql.with_ctes(sql.merged_cte(), body="SELECT symbol, count(*) AS row_count FROM merged GROUP BY 1")

SYNC_PRICES_SQL = sql.with_ctes(
    sql.merged_cte(),
    body="SELECT symbol, count(*) AS rows_synced FROM merged WHERE timestamp >= TIMESTAMP '2024-12-01' GROUP BY 1",
)

INCREMENTAL_REFRESH_SQL = sql.with_ctes(
    sql.merged_cte("stored0", "(SELECT * FROM daily_feed WHERE fetched_at < TIMESTAMP '2024-07-01')"),
    """starts AS (
  SELECT r.symbol, coalesce(CAST(CAST(max(s.timestamp) AS DATE) + 1 AS TIMESTAMP), TIMESTAMP '2024-01-01') AS f
  FROM (SELECT DISTINCT symbol FROM instrument_registry) r LEFT JOIN stored0 s USING (symbol) GROUP BY r.symbol)""",
    sql.merged_cte(
        "taken",
        "(SELECT d.* FROM daily_feed d JOIN starts s USING (symbol) WHERE d.fetched_at >= TIMESTAMP '2024-07-01' AND d.timestamp >= s.f)",
    ),
    body="""SELECT * FROM taken UNION ALL
SELECT * FROM stored0 s WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.symbol = s.symbol AND t.timestamp = s.timestamp)""",
)

RECENT_INGESTIONS_SQL = """SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, id, symbol, ingestion_type,
  status, rows_ingested, started_at, completed_at
FROM ingestion_history WHERE id IS NOT NULL ORDER BY id DESC LIMIT 10"""

EXPORT_CSV_SQL = sql.with_ctes(
    *sql.WITH_INDICATORS,
    body="SELECT symbol, strftime(timestamp, '%Y-%m-%d') AS date, "
    + ", ".join(f"printf('%.4f', {sql.rnd(c, 4)}) AS {c}" for c in ("close", "sma_20", "sma_50", "ema_50", "ema_200"))
    + " FROM indicators",
)

EXPORT_PRICES_CSV_SQL = FILTER_PRICES_SQL

SYNC_SELECTION_SQL = sql.with_ctes(
    sql.stored_cte(),
    sql.merged_cte("second", "(SELECT * FROM daily_feed WHERE fetched_at < TIMESTAMP '2024-12-01')"),
    """pushed AS (SELECT * FROM stored WHERE CAST(timestamp AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  AND symbol IN (SELECT symbol FROM instrument_registry WHERE instrument_type = 'stock'))""",
    body="""SELECT *, TRUE AS synced FROM pushed UNION ALL
SELECT *, FALSE FROM second s WHERE NOT EXISTS (SELECT 1 FROM pushed p WHERE p.symbol = s.symbol AND p.timestamp = s.timestamp)""",
)

BUILD_MARTS_SQL = sql.with_ctes(
    sql.merged_cte("stored"), sql.CLEAN_CTE, sql.DAILY_CTE,
    body="""SELECT 'raw' AS layer, count(*) AS row_count FROM stored
UNION ALL SELECT 'staging', count(*) FROM clean
UNION ALL SELECT 'daily', count(*) FROM daily
UNION ALL SELECT 'indicators', count(*) FROM clean""",
)

LAYER_ROW_COUNTS_SQL = f"SELECT layer, TRUE AS present, row_count FROM ({BUILD_MARTS_SQL})"
