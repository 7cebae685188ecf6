"""Jobs that watch over the stored data: comparing two price stores, and finding symbols whose bars lag behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import quality as Q
from tickwise.plans import layers, sql
from tickwise.plans.loads import AS_OF, CUTOFF, _fetched_before, merge_feed, sync_prices
from tickwise.plans.warehouse import Warehouse
from tickwise.sources.tables import read_table

BENCHMARK = "^QXC"


def reconcile_stores(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF, first: DataFrame | None = None,
                     second: DataFrame | None = None) -> DataFrame:
    """Bars that the second price store lacks, has beyond the first, or holds with other values.

    By default the first store has every delivery; the second has those fetched
    before ``cutoff`` and the recent bars that a sync has pushed since.
    """
    if second is None:
        store = Warehouse.fresh(spark, "second-store").prices
        merge_feed(store, _fetched_before(layers.daily_feed(spark, data_dir), cutoff)[0])
        sync_prices(spark, data_dir, target=store)
        second = store.read()
    return Q.compare_bars(first if first is not None else layers.merged(spark, data_dir), second)


def data_freshness(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per active symbol: its latest bar, the trading days since, its last successful load and the fruitless runs since."""
    registry = layers.registry(spark, data_dir).where("is_active")
    return Q.data_freshness(registry, layers.clean(spark, data_dir), read_table(spark, data_dir, "ingestion_history"), BENCHMARK, as_of)


# Reference SQL (DuckDB) for the jobs above with their defaults.
_FIELDS = ("open", "high", "low", "close", "volume")
_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _FIELDS)
RECONCILE_STORES_SQL = sql.with_ctes(
    sql.merged_cte("a"),
    sql.merged_cte("early", "(SELECT * FROM daily_feed WHERE fetched_at < TIMESTAMP '2024-07-01')"),
    """b AS (SELECT * FROM a WHERE timestamp >= TIMESTAMP '2024-12-01' UNION ALL
  SELECT * FROM early e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.symbol = e.symbol AND a.timestamp = e.timestamp AND a.timestamp >= TIMESTAMP '2024-12-01'))""",
    body=f"""SELECT * FROM (
  SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.timestamp, b.timestamp) AS timestamp,
    CASE WHEN b.symbol IS NULL THEN 'missing' WHEN a.symbol IS NULL THEN 'extra' ELSE 'changed' END AS difference,
    CASE WHEN a.symbol IS NOT NULL AND b.symbol IS NOT NULL THEN nullif(concat_ws(',', {_CHANGED}), '') END AS changed_columns
  FROM a FULL JOIN b ON a.symbol = b.symbol AND a.timestamp = b.timestamp)
WHERE difference <> 'changed' OR changed_columns IS NOT NULL""",
)

DATA_FRESHNESS_SQL = sql.with_ctes(
    *sql.BASE,
    """last AS (SELECT symbol, max(CAST(timestamp AS DATE)) AS last_date FROM clean WHERE CAST(timestamp AS DATE) <= DATE '2024-12-31' GROUP BY 1)""",
    """traded AS (SELECT DISTINCT CAST(timestamp AS DATE) AS date FROM clean
  WHERE symbol = '^QXC' AND CAST(timestamp AS DATE) <= DATE '2024-12-31')""",
    """loaded AS (SELECT symbol, max(started_at) FILTER (WHERE status = 'success' AND rows_ingested > 0) AS last_success
  FROM ingestion_history GROUP BY 1)""",
    body="""SELECT r.symbol, l.last_date,
  CASE WHEN l.last_date IS NULL THEN NULL WHEN r.instrument_type = 'crypto' THEN date_diff('day', l.last_date, DATE '2024-12-31')
       ELSE (SELECT count(*) FROM traded t WHERE t.date > l.last_date) END AS days_behind,
  s.last_success,
  (SELECT count(DISTINCT h.started_at) FROM ingestion_history h
   WHERE h.symbol = r.symbol AND (s.last_success IS NULL OR h.started_at > s.last_success)) AS runs_since
FROM instrument_registry r LEFT JOIN last l USING (symbol) LEFT JOIN loaded s USING (symbol) WHERE r.is_active""",
)
