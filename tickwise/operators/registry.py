"""The instrument registry: listing, counting and the merges that keep it current.

The registry is a dimension keyed by symbol.  Edits arrive as event rows; each
merge first reduces the events to the one that wins per key (an aggregation
with a partial step), then applies the winners with one join, so the number of
events never multiplies the registry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.exprs import ntz
from tickwise.sources.tables import REGISTRY_COLUMNS


def clean_symbol(c: Column | str) -> Column:
    """Symbol as typed by a person: surrounding white space (spaces, tabs) removed, upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def list_instruments(registry: DataFrame, instrument_type: str | None = None, state: str = "active") -> DataFrame:
    """Registry rows by type and state (active, inactive or all), ordered by symbol."""
    rows = registry
    if instrument_type is not None:
        rows = rows.where(F.col("instrument_type") == instrument_type)
    if state == "active":
        rows = rows.where(F.col("is_active"))
    elif state == "inactive":
        rows = rows.where(~F.col("is_active"))
    elif state != "all":
        raise ValueError(f"unknown state {state!r}")
    return rows.select(*REGISTRY_COLUMNS).orderBy("symbol")


def active_symbols(registry: DataFrame, defaults: DataFrame) -> DataFrame:
    """Active, non-blank registry symbols as stored; the defaults only if there are none.

    The fallback is decided inside the plan with a scalar subquery, so nothing
    is brought to the driver.
    """
    active = (
        registry.where(F.col("is_active") & (F.trim(F.col("symbol")) != ""))
        .select("symbol")
        .distinct()
    )
    fallback = defaults.select("symbol").distinct().where(active.agg(F.count(F.lit(1))).scalar() == 0)
    return active.unionByName(fallback)


def registry_counts(registry: DataFrame, instrument_type: str | None = None) -> DataFrame:
    """Total, active and inactive counts per type plus an all-types row (type NULL)."""
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_active")).alias("active"),
        F.count_if(~F.col("is_active")).alias("inactive"),
    ]
    if instrument_type is None:
        return registry.rollup("instrument_type").agg(*aggs)
    one = registry.where(F.col("instrument_type") == instrument_type).agg(*aggs)
    return one.select(F.lit(instrument_type).alias("instrument_type"), "total", "active", "inactive")


def _latest(events: DataFrame, key: str, fields: list[str]) -> DataFrame:
    order = F.struct("edited_at", "edit_id")
    return events.groupBy(key).agg(F.max_by(F.struct(*fields), order).alias("e"), F.min("edited_at").alias("first_at"))


def upsert_instruments(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``add`` edits by symbol; the latest edit per symbol wins.

    Symbols are trimmed and upper-cased and blanks dropped; a NULL type becomes
    ``stock`` and a NULL flag ``true``.  A new symbol is created at its first
    edit; an existing one keeps ``created_at``.
    """
    adds = (
        edits.where(F.col("action") == "add")
        .withColumn("symbol", clean_symbol("symbol"))
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
        .select(
            "symbol",
            "name",
            F.coalesce("instrument_type", F.lit("stock")).alias("instrument_type"),
            "exchange",
            F.coalesce("is_active", F.lit(True)).alias("is_active"),
            "edited_at",
            "edit_id",
        )
    )
    latest = _latest(adds, "symbol", ["name", "instrument_type", "exchange", "is_active", "edited_at"])
    merged = registry.alias("r").join(latest.alias("n"), "symbol", "full_outer")
    edited = F.col("n.e").isNotNull()

    def pick(field: str) -> Column:
        return F.when(edited, F.col(f"n.e.{field}")).otherwise(F.col(f"r.{field}"))

    return merged.select(
        "symbol",
        pick("name").alias("name"),
        pick("instrument_type").alias("instrument_type"),
        pick("exchange").alias("exchange"),
        pick("is_active").alias("is_active"),
        F.coalesce(F.col("r.created_at"), F.col("n.first_at")).alias("created_at"),
        F.when(edited, F.col("n.e.edited_at")).otherwise(F.col("r.updated_at")).alias("updated_at"),
    )


def set_instruments_active(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``set_active`` and ``enable_type`` edits in time order.

    Only the last applicable edit of a row decides its flag and update time, so
    the edits are reduced to the latest per symbol and the latest per type, and
    each registry row takes the later of its two candidates.
    """
    per_symbol = _latest(edits.where(F.col("action") == "set_active"), "symbol", ["edited_at", "edit_id", "is_active"])
    per_type = _latest(
        edits.where(F.col("action") == "enable_type"), "instrument_type", ["edited_at", "edit_id"]
    ).withColumn("e", F.struct("e.edited_at", "e.edit_id", F.lit(True).alias("is_active")))
    rows = (
        registry.alias("r")
        .join(per_symbol.select("symbol", F.col("e").alias("s")), "symbol", "left")
        .join(per_type.select("instrument_type", F.col("e").alias("t")), "instrument_type", "left")
    )
    s_key = F.struct(F.col("s.edited_at"), F.col("s.edit_id"))
    t_key = F.struct(F.col("t.edited_at"), F.col("t.edit_id"))
    winner = (
        F.when(F.col("s").isNull(), F.col("t"))
        .when(F.col("t").isNull(), F.col("s"))
        .when(s_key > t_key, F.col("s"))
        .otherwise(F.col("t"))
    )
    rows = rows.withColumn("_w", winner)
    return rows.select(
        "symbol",
        "name",
        "instrument_type",
        "exchange",
        F.when(F.col("_w").isNotNull(), F.col("_w.is_active")).otherwise(F.col("is_active")).alias("is_active"),
        "created_at",
        F.when(F.col("_w").isNotNull(), F.col("_w.edited_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def status_to_active(status: Column, rows: Column) -> Column:
    """Inactive after a skipped or failed load or a load of zero rows; active otherwise."""
    bad = status.isin("skipped", "failed") | (F.coalesce(rows, F.lit(-1)) == 0)
    return ~F.coalesce(bad, F.lit(False))


def apply_ingestion_status(registry: DataFrame, results: DataFrame, now: dt.datetime) -> DataFrame:
    """Set each registered symbol's flag from its latest ingestion result.

    ``results`` has ``symbol, status, rows_ingested`` and an order given by
    ``started_at`` then ``id`` (NULL ids last).  ``updated_at`` moves to ``now``
    only where the flag changes; symbols without results are untouched.
    """
    latest = results.groupBy("symbol").agg(
        F.max_by(F.struct("status", "rows_ingested"), F.struct("started_at", "id")).alias("l")
    )
    rows = registry.join(latest, "symbol", "left")
    new_flag = F.when(F.col("l").isNull(), F.col("is_active")).otherwise(
        status_to_active(F.col("l.status"), F.col("l.rows_ingested"))
    )
    changed = F.coalesce(new_flag != F.col("is_active"), F.lit(False))
    return rows.select(
        "symbol",
        "name",
        "instrument_type",
        "exchange",
        new_flag.alias("is_active"),
        "created_at",
        F.when(changed, ntz(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def seed_rows(seed: DataFrame) -> DataFrame:
    """Seed rows with a typed flag: active only when the text equals ``true`` ignoring case.

    Surrounding spaces make the flag false; an absent flag column means active.
    """
    flag = (
        F.coalesce(F.lower(F.col("is_active")) == "true", F.lit(False))
        if "is_active" in seed.columns
        else F.lit(True)
    )
    keep = [c for c in ("line_no", "symbol", "name", "instrument_type", "exchange") if c in seed.columns]
    return seed.select(*keep, flag.alias("is_active"))


def seed_registry(registry: DataFrame, seed: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Upsert typed seed rows into the registry; returns (new registry, one-row report).

    Rows are applied in ``line_no`` order as manual adds at ``now``; a row whose
    symbol is blank after trimming is an error and is not stored.
    """
    typed = seed_rows(seed)
    as_edits = typed.select(
        ntz(now).alias("edited_at"),
        F.col("line_no").alias("edit_id"),
        F.lit("add").alias("action"),
        "symbol",
        "name",
        "instrument_type",
        "exchange",
        "is_active",
    )
    blank = F.col("symbol").isNull() | (F.regexp_replace("symbol", r"^\s+|\s+$", "") == "")
    report = typed.agg(F.count(F.lit(1)).alias("total"), F.count_if(blank).alias("errors")).select(
        (F.col("total") - F.col("errors")).alias("inserted"), "errors", "total"
    )
    return upsert_instruments(registry, as_edits), report
