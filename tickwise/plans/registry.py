"""Registry and data-quality jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import quality as Q
from tickwise.operators import registry as R
from tickwise.operators.store import write_table
from tickwise.plans import layers, sql
from tickwise.plans.warehouse import Warehouse
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table

SEED_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_SYMBOLS = ["^QXC"]
SPACES_KEPT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _warehouse(spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None) -> Warehouse:
    wh = warehouse or Warehouse.fresh(spark, name)
    wh.ensure_base_tables(layers.registry(spark, data_dir), read_table(spark, data_dir, "ingestion_history"))
    return wh


def list_instruments(spark: SparkSession, data_dir: str, instrument_type: str | None = None,
                     state: str = "active") -> DataFrame:
    return R.list_instruments(layers.registry(spark, data_dir), instrument_type, state)


def active_symbols(spark: SparkSession, data_dir: str, defaults: list[str] = DEFAULT_SYMBOLS) -> DataFrame:
    fallback = spark.createDataFrame([(s,) for s in defaults], "symbol string")
    return R.active_symbols(layers.registry(spark, data_dir), fallback)


def registry_counts(spark: SparkSession, data_dir: str, instrument_type: str | None = None) -> DataFrame:
    return R.registry_counts(layers.registry(spark, data_dir), instrument_type)


def staging_registry_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the registry and the ingestion log as staging views; returns the instruments view."""
    instruments = layers.registry(spark, data_dir).select(
        "symbol", "name", "instrument_type", "exchange", "is_active", "created_at", "updated_at"
    )
    instruments.createOrReplaceTempView("stg_instruments")
    read_table(spark, data_dir, "ingestion_history").createOrReplaceTempView("stg_ingestion_log")
    return spark.table("stg_instruments")


def upsert_instruments(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, data_dir, "upsert-instruments", warehouse)
    edits = read_table(spark, data_dir, "registry_edits")
    return wh.registry.write(R.upsert_instruments(wh.registry.read(), edits))


def set_instruments_active(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, data_dir, "set-active", warehouse)
    edits = read_table(spark, data_dir, "registry_edits")
    return wh.registry.write(R.set_instruments_active(wh.registry.read(), edits))


def scan_seed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed rows with the typed active flag (from the landed seed table)."""
    return R.seed_rows(read_table(spark, data_dir, "instrument_seed"))


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Records of a UTF-8 CSV seed file with a header, as text, numbered in file order.

    Fields may hold commas, quotes and line breaks and keep outer spaces.  An
    empty field is empty text, never NULL.
    """
    form = {"header": True, "encoding": "UTF-8", "escape": '"', "multiLine": True, **SPACES_KEPT}
    rows = spark.read.options(**form).csv(path)
    return rows.select(F.monotonically_increasing_id().alias("line_no"), *[F.coalesce(c, F.lit("")).alias(c) for c in rows.columns])


def seed_from_file(spark: SparkSession, path: str, warehouse: Warehouse, now: dt.datetime = SEED_TIME) -> DataFrame:
    """Fill the registry from a seed file: later records of a symbol win, blank symbols are errors.

    Returns the updated registry.  The counts of inserted, errors and total are stored with it.
    """
    seed = write_table(read_seed_csv(spark, path), os.path.join(new_work_dir(spark, "seed-file"), "records"))
    updated, report = R.seed_registry(warehouse.registry.read(), seed, now)
    stored = warehouse.registry.write(updated)
    write_table(report, os.path.join(warehouse.root, "runs", f"seed-{warehouse.registry.version():08d}"))
    return stored.select("symbol", "name", "instrument_type", "exchange", "is_active")


def seed_registry(spark: SparkSession, data_dir: str, now: dt.datetime = SEED_TIME,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the seed into the registry; report inserted, errors and total."""
    wh = _warehouse(spark, data_dir, "seed-registry", warehouse)
    updated, report = R.seed_registry(wh.registry.read(), read_table(spark, data_dir, "instrument_seed"), now)
    wh.registry.write(updated)
    return report


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_symbols(layers.registry(spark, data_dir), layers.daily_feed(spark, data_dir))


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per rule; the stored bars are written once and every prices rule reads them."""
    stored = layers.stored(spark, data_dir, ["close"])
    prices = write_table(stored, os.path.join(new_work_dir(spark, "checks"), "prices"))
    return Q.column_checks(
        prices,
        layers.daily_feed(spark, data_dir),
        layers.registry(spark, data_dir),
        read_table(spark, data_dir, "ingestion_history"),
    )


# Reference SQL (DuckDB) for the jobs above with their defaults.
LIST_INSTRUMENTS_SQL = "SELECT * FROM instrument_registry WHERE is_active ORDER BY symbol"

ACTIVE_SYMBOLS_SQL = """WITH a AS (SELECT DISTINCT symbol FROM instrument_registry WHERE is_active AND trim(symbol) <> '')
SELECT symbol FROM a UNION ALL SELECT '^QXC' WHERE (SELECT count(*) FROM a) = 0"""

REGISTRY_COUNTS_SQL = """SELECT instrument_type, count(*) AS total, count(*) FILTER (WHERE is_active) AS active,
  count(*) FILTER (WHERE NOT is_active) AS inactive FROM instrument_registry GROUP BY ROLLUP (instrument_type)"""

STAGING_REGISTRY_VIEWS_SQL = "SELECT * FROM instrument_registry"

_CLEAN_SYMBOL = "upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))"

UPSERT_INSTRUMENTS_SQL = f"""WITH e AS (
  SELECT {_CLEAN_SYMBOL} AS symbol, name, coalesce(instrument_type, 'stock') AS instrument_type, exchange,
         coalesce(is_active, TRUE) AS is_active, edited_at, edit_id
  FROM registry_edits WHERE action = 'add'),
l AS (SELECT *, min(edited_at) OVER (PARTITION BY symbol) AS first_at,
             row_number() OVER (PARTITION BY symbol ORDER BY edited_at DESC, edit_id DESC) AS rn
      FROM e WHERE symbol IS NOT NULL AND symbol <> '')
SELECT coalesce(r.symbol, l.symbol) AS symbol,
  CASE WHEN l.symbol IS NOT NULL THEN l.name ELSE r.name END AS name,
  CASE WHEN l.symbol IS NOT NULL THEN l.instrument_type ELSE r.instrument_type END AS instrument_type,
  CASE WHEN l.symbol IS NOT NULL THEN l.exchange ELSE r.exchange END AS exchange,
  CASE WHEN l.symbol IS NOT NULL THEN l.is_active ELSE r.is_active END AS is_active,
  coalesce(r.created_at, l.first_at) AS created_at,
  CASE WHEN l.symbol IS NOT NULL THEN l.edited_at ELSE r.updated_at END AS updated_at
FROM instrument_registry r FULL OUTER JOIN (SELECT * FROM l WHERE rn = 1) l ON r.symbol = l.symbol"""

SET_INSTRUMENTS_ACTIVE_SQL = """WITH applicable AS (
  SELECT r.symbol, e.edited_at, e.edit_id, CASE WHEN e.action = 'enable_type' THEN TRUE ELSE e.is_active END AS flag
  FROM instrument_registry r JOIN registry_edits e
    ON (e.action = 'set_active' AND e.symbol = r.symbol) OR (e.action = 'enable_type' AND e.instrument_type = r.instrument_type)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY edited_at DESC, edit_id DESC) AS rn
                        FROM applicable) WHERE rn = 1)
SELECT r.symbol, r.name, r.instrument_type, r.exchange, coalesce(CASE WHEN l.symbol IS NOT NULL THEN l.flag END, r.is_active) AS is_active,
  r.created_at, CASE WHEN l.symbol IS NOT NULL THEN l.edited_at ELSE r.updated_at END AS updated_at
FROM instrument_registry r LEFT JOIN last l USING (symbol)"""

SCAN_SEED_CSV_SQL = """SELECT line_no, symbol, name, instrument_type, exchange, coalesce(lower(is_active) = 'true', FALSE) AS is_active
FROM instrument_seed"""

SEED_REGISTRY_SQL = f"""SELECT count(*) - count(*) FILTER (WHERE symbol IS NULL OR {_CLEAN_SYMBOL} = '') AS inserted,
  count(*) FILTER (WHERE symbol IS NULL OR {_CLEAN_SYMBOL} = '') AS errors, count(*) AS total FROM instrument_seed"""

MISSING_SYMBOLS_SQL = """SELECT symbol FROM instrument_registry WHERE is_active
  AND symbol NOT IN (SELECT DISTINCT symbol FROM daily_feed)"""

COLUMN_CHECKS_SQL = sql.with_ctes(
    sql.stored_cte(),
    body="""SELECT 'prices.close not_null' AS rule, count(*) AS violations FROM stored WHERE close IS NULL
UNION ALL SELECT 'prices (symbol, timestamp) unique', count(*) FROM (SELECT symbol, timestamp FROM stored GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'daily_feed (symbol, timestamp) unique', count(*) FROM (SELECT symbol, timestamp FROM daily_feed GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'instrument_registry.instrument_type accepted_values', count(*) FROM instrument_registry
  WHERE instrument_type IS NULL OR instrument_type NOT IN ('stock', 'etf', 'index', 'crypto')
UNION ALL SELECT 'ingestion_history.status accepted_values', count(*) FROM ingestion_history
  WHERE status IS NULL OR status NOT IN ('success', 'skipped', 'failed')
UNION ALL SELECT 'ingestion_history.id not_null', count(*) FROM ingestion_history WHERE id IS NULL
UNION ALL SELECT 'prices.symbol relationships', count(*) FROM stored WHERE symbol NOT IN (SELECT symbol FROM instrument_registry)""",
)
