"""Jobs that read landed deliveries directly: scans, intraday daily bars, catalog queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import bars as B
from tickwise.operators import marts
from tickwise.plans import sql
from tickwise.sources import feeds
from tickwise.sources.tables import SCHEMAS, read_table, table_path
from tickwise.sources.warehouse import scan_warehouse as read_catalog


def scan_daily_bars(spark: SparkSession, data_dir: str, start=None, end=None, period: str = "1y",
                    as_of: dt.date = dt.date(2025, 1, 1), symbols: list[str] | None = None) -> DataFrame:
    return feeds.scan_daily_bars(spark, table_path(data_dir, "daily_feed"), start, end, period, as_of, symbols)


def scan_intraday_bars(spark: SparkSession, data_dir: str, start=dt.datetime(2024, 11, 1),
                       end=dt.datetime(2025, 1, 1), symbols: list[str] | None = None) -> DataFrame:
    return feeds.scan_intraday_bars(spark, table_path(data_dir, "intraday_feed"), start, end, symbols)


def intraday_daily_prices(spark: SparkSession, data_dir: str, mode: str = "min_max") -> DataFrame:
    """Daily bars from clean 5-minute bars (latest delivery per bar, positive close)."""
    bars = marts.clean_prices(B.stored_bars(read_table(spark, data_dir, "intraday_feed")))
    return marts.daily_prices(bars, mode)


def scan_warehouse(spark: SparkSession, data_dir: str,
                   query: str = "SELECT symbol, count(*) AS deliveries, max(fetched_at) AS last_fetched_at "
                                "FROM daily_feed GROUP BY symbol") -> DataFrame:
    """Run a query against the landed tables registered as catalog views."""
    for name in SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return read_catalog(spark, query=query)


# Reference SQL (DuckDB) for the jobs above with their defaults.
_SCAN = """SELECT symbol, timestamp, {o}, {h}, {l}, {c}, {v} FROM {t}
WHERE timestamp >= TIMESTAMP '{lo}' AND timestamp < TIMESTAMP '{hi}'"""


def _scan_sql(table: str, lo: str, hi: str) -> str:
    return _SCAN.format(
        o=sql.nan_null("open") + " AS open", h=sql.nan_null("high") + " AS high", l=sql.nan_null("low") + " AS low",
        c=sql.nan_null("close") + " AS close", v=sql.nan_null("volume") + " AS volume", t=table, lo=lo, hi=hi,
    )


SCAN_DAILY_BARS_SQL = _scan_sql("daily_feed", "2024-01-01", "2025-01-01")
SCAN_INTRADAY_BARS_SQL = _scan_sql("intraday_feed", "2024-11-01", "2025-01-01")
INTRADAY_DAILY_PRICES_SQL = sql.with_ctes(
    sql.stored_cte(feed="intraday_feed"), sql.CLEAN_CTE, sql.DAILY_CTE, body="SELECT * FROM daily"
)
SCAN_WAREHOUSE_SQL = "SELECT symbol, count(*) AS deliveries, max(fetched_at) AS last_fetched_at FROM daily_feed GROUP BY symbol"
