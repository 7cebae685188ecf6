"""Data-quality rules on the stored tables, counted as violations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import PRICE_FIELDS


def _one(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("rule"), "violations")


def not_null(name: str, table: DataFrame, column: str) -> DataFrame:
    return _one(name, table.where(F.col(column).isNull()))


def unique(name: str, table: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row (counted once each)."""
    return _one(name, table.groupBy(*keys).count().where(F.col("count") > 1))


def accepted_values(name: str, table: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose value is outside ``values``; NULL counts as outside."""
    return _one(name, table.where(~F.coalesce(F.col(column).isin(values), F.lit(False))))


def relationship(name: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key has no parent row."""
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    return _one(name, child.join(parents, key, "left_anti"))


def column_checks(prices: DataFrame, feed: DataFrame, registry: DataFrame, log: DataFrame) -> DataFrame:
    """One row per rule with its violation count."""
    checks = [
        not_null("prices.close not_null", prices, "close"),
        unique("prices (symbol, timestamp) unique", prices, ["symbol", "timestamp"]),
        unique("daily_feed (symbol, timestamp) unique", feed, ["symbol", "timestamp"]),
        accepted_values(
            "instrument_registry.instrument_type accepted_values", registry, "instrument_type",
            ["stock", "etf", "index", "crypto"],
        ),
        accepted_values("ingestion_history.status accepted_values", log, "status", ["success", "skipped", "failed"]),
        not_null("ingestion_history.id not_null", log, "id"),
        relationship("prices.symbol relationships", prices, "symbol", registry, "symbol"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def missing_symbols(registry: DataFrame, bars: DataFrame) -> DataFrame:
    """Active registry symbols with no stored bar (exact, case-sensitive match)."""
    active = registry.where(F.col("is_active")).select("symbol")
    return active.join(bars.select("symbol").distinct(), "symbol", "left_anti")


def missing_ranges(registry: DataFrame, clean: DataFrame, as_of: dt.date, benchmark: str) -> DataFrame:
    """Ranges of trading days before ``as_of`` that active symbols have no clean bar of.

    Crypto trades every day, all else on the benchmark's days.  A symbol's days
    begin with its first bar, or a year before ``as_of`` if it has none.  A range
    ends where the symbol has a bar again, so closed days do not split it.
    """
    has = clean.select("symbol", F.to_date("timestamp").alias("date")).distinct()
    stop = F.lit(as_of).cast("date")
    since = has.groupBy("symbol").agg(F.min("date").alias("since"))
    active = registry.where("is_active").select("symbol", F.coalesce(F.col("instrument_type") == "crypto", F.lit(False)).alias("daily"))
    active = active.join(since, "symbol", "left").withColumn("since", F.coalesce("since", F.add_months(stop, -12)))
    days = active.where(F.col("since") < stop).select("symbol", "daily", F.explode(F.sequence("since", F.date_sub(stop, 1))).alias("date"))
    market = has.where(F.col("symbol") == benchmark).select("date", F.lit(True).alias("open"))  # one row for each day at most
    expected = days.join(F.broadcast(market), "date", "left").where("daily or open")
    found = expected.join(has.withColumn("there", F.lit(True)), ["symbol", "date"], "left")
    run = F.count("there").over(Window.partitionBy("symbol").orderBy("date"))
    return (
        found.withColumn("run", run).where("there is null").groupBy("symbol", "run")
        .agg(F.min("date").alias("start_date"), F.date_add(F.max("date"), 1).alias("end_date"), F.count("*").alias("days"))
        .drop("run")
    )


def compare_bars(first: DataFrame, second: DataFrame) -> DataFrame:
    """Bars that two stores do not hold alike: missing from the second, extra in it, or changed, with the columns that differ.

    Two NULLs are equal; NULL and a value differ.
    """
    fields = [*PRICE_FIELDS, "volume"]
    a, b = (store.select("symbol", "timestamp", F.struct(*fields).alias(side)) for store, side in ((first, "a"), (second, "b")))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    differ = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in fields]))
    found = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").when(F.size(differ) > 0, "changed")
    rows = a.join(b, ["symbol", "timestamp"], "full").select(
        "symbol", "timestamp", found.alias("difference"), F.when(both, F.array_join(differ, ",")).alias("changed_columns")
    )
    return rows.where(F.col("difference").isNotNull())


def _days_after(dates: DataFrame, days: DataFrame, as_of: dt.date) -> DataFrame:
    """For each of ``dates``, how many of ``days`` come after it, up to ``as_of``.

    Both are counted along one calendar, so no date is compared with every other.
    """
    first = dates.agg(F.min("date")).first()[0] or as_of
    calendar = dates.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("date"))
    counted = days.select("date", F.lit(1).alias("_one")).distinct()
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    after = calendar.join(counted, "date", "left").withColumn("_after", F.coalesce(F.count("_one").over(later), F.lit(0)))
    return after.select("date", "_after")


def data_freshness(registry: DataFrame, clean: DataFrame, log: DataFrame, benchmark: str, as_of: dt.date) -> DataFrame:
    """How far the bars of each symbol in ``registry`` lag behind, and what the log says about it.

    days_behind counts every day for crypto, which always trades, and the
    benchmark's trading days for the others.  runs_since counts the runs after
    the last one that brought rows.
    """
    dated = clean.select("symbol", F.to_date("timestamp").alias("date")).where(F.col("date") <= F.lit(as_of))
    last = dated.groupBy("symbol").agg(F.max("date").alias("date"))
    behind = last.join(_days_after(last, dated.where(F.col("symbol") == benchmark), as_of), "date")

    runs = log.where(F.col("started_at").isNotNull()).select("symbol", "started_at", "status", "rows_ingested")
    brought = (F.col("status") == "success") & (F.col("rows_ingested") > 0)
    success = runs.groupBy("symbol").agg(F.max(F.when(brought, F.col("started_at"))).alias("last_success"))
    since = F.col("last_success").isNull() | (F.col("started_at") > F.col("last_success"))
    logged = runs.join(success, "symbol").groupBy("symbol", "last_success").agg(F.count_distinct(F.when(since, F.col("started_at"))).alias("runs_since"))

    days = F.when(F.col("instrument_type") == "crypto", F.date_diff(F.lit(as_of), "date")).otherwise(F.col("_after"))
    return registry.select("symbol", "instrument_type").join(behind, "symbol", "left").join(logged, "symbol", "left").select(
        "symbol",
        F.col("date").alias("last_date"),
        F.when(F.col("date").isNotNull(), days).cast("long").alias("days_behind"),
        "last_success",
        F.coalesce("runs_since", F.lit(0)).cast("long").alias("runs_since"),
    )
