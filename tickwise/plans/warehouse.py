"""The stored tables of one deployment, kept under one root folder.

    prices/        keyed bar table by month and bucket of symbols, plus manifests
    registry/      instrument registry, one folder per version
    members/       index membership, one folder per version
    log/           ingestion log, one folder per run (replays are no-ops)
    staging/       clean bars with percent change (rebuilt in full)
    daily/         daily mart (rebuilt in full)
    indicators/    indicator mart (rebuilt in full)

The root is normally a folder below the cluster's shared folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import marts
from tickwise.operators.store import KEPT, AppendLog, PriceTable, VersionedTable
from tickwise.sources.tables import SCHEMAS
from tickwise.session import new_work_dir

MART_LAYERS = ("staging", "daily", "indicators")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.prices = PriceTable(spark, os.path.join(root, "prices"))
        self.registry = VersionedTable(spark, os.path.join(root, "registry"), SCHEMAS["instrument_registry"])
        self.members = VersionedTable(spark, os.path.join(root, "members"), SCHEMAS["index_members"])
        self._marts: dict[str, VersionedTable] = {}
        self.log = AppendLog(spark, os.path.join(root, "log"), SCHEMAS["ingestion_history"])

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse below the shared folder."""
        return cls(spark, new_work_dir(spark, name))

    def path(self, layer: str) -> str:
        return os.path.join(self.root, layer)

    def ensure_base_tables(self, registry: DataFrame | None = None, log: DataFrame | None = None) -> None:
        """Create missing base tables, seeding them when a source is given (empty otherwise)."""
        if self.registry.version() == 0:
            self.registry.write(registry if registry is not None else self.registry.read())
        if not self.log.has_run("base"):
            self.log.append(log if log is not None else self.log.read(), "base")

    def clean_up(self, keep: dt.timedelta = KEPT) -> list[str]:
        """Remove versions that this warehouse object wrote and that were replaced longer than ``keep`` ago.

        Returns price folders of other writers that nothing needs any more.
        """
        for table in (self.registry, self.members, *self._marts.values()):
            table.clean_up(keep)
        return self.prices.clean_up(keep)

    def mart(self, layer: str) -> VersionedTable:
        return self._marts.setdefault(layer, VersionedTable(self.spark, self.path(layer)))

    def has_layer(self, layer: str) -> bool:
        if layer == "raw":
            return self.prices.versions() > 0
        return self.mart(layer).version() > 0

    def layer(self, layer: str) -> DataFrame:
        if layer == "raw":
            return self.prices.read()
        return self.mart(layer).read()

    def rebuild_marts(self) -> dict[str, DataFrame]:
        """Rebuild staging, daily and indicator tables in full from the current prices.

        Each becomes a new version, so readers see the old one until the new one is
        complete; the later layers read the written clean bars, not the prices plan again.
        """
        clean = marts.clean_prices(self.prices.read())
        staging = self.mart("staging").write(marts.pct_change(clean))
        bars = staging.drop("pct_change")
        daily = self.mart("daily").write(marts.daily_prices(bars))
        indicators = self.mart("indicators").write(marts.technical_indicators(bars))
        return {"staging": staging, "daily": daily, "indicators": indicators}

    def layer_counts(self) -> DataFrame:
        """One row per layer: present and row count (NULL when the layer does not exist)."""
        parts = []
        for layer in ("raw", *MART_LAYERS):
            if self.has_layer(layer):
                part = self.layer(layer).agg(F.count(F.lit(1)).alias("row_count"))
                part = part.select(F.lit(layer).alias("layer"), F.lit(True).alias("present"), "row_count")
            else:
                part = self.spark.range(1).select(
                    F.lit(layer).alias("layer"), F.lit(False).alias("present"), F.lit(None).cast("bigint").alias("row_count")
                )
            parts.append(part)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
