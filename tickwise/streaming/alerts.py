"""Alerts on unusual volume, kept up to date while 5-minute bars arrive as files.

A bar changes what later bars are compared with, so late and corrected bars can
add, change or withdraw alerts of the week after them.  Each micro-batch
therefore merges its bars into the stored ones and then works out anew, from
the store, the alerts of its symbols on the dates that it can have changed.  The
alerts always follow from the stored bars alone: file order, batch
boundaries and replays make no difference, and no bar is ever too late.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import bars as B
from tickwise.operators.alerts import ALERT_SCHEMA, volume_alerts
from tickwise.operators.store import DatedTable, PriceTable
from tickwise.sources.tables import SCHEMAS

DAYS = 7


class VolumeWatch:
    """The stored 5-minute bars and the alerts on them, both by date, below ``root``.  One stream at a time writes them."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.bars = PriceTable(spark, os.path.join(root, "bars"), month_format="yyyy-MM-dd")
        self.alerts = DatedTable(spark, os.path.join(root, "alerts"), ALERT_SCHEMA)

    def process(self, batch: DataFrame) -> None:
        """Merge delivered rows and renew the alerts within their reach."""
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        good = B.good_deliveries(batch)
        self.bars.merge(good, B.rejected_deliveries(batch))
        changed = good.select("symbol", F.to_date("timestamp").alias("date")).distinct()
        reach = changed.select("symbol", F.explode(F.sequence("date", F.date_add("date", DAYS))).alias("date")).distinct()
        reach = reach.persist(StorageLevel.MEMORY_AND_DISK)
        looked_at = F.explode(F.sequence(F.date_sub("date", DAYS), "date")).alias("date")
        dates = [str(d) for (d,) in reach.select("date").distinct().collect()]
        needed = [str(d) for (d,) in reach.select("date").distinct().select(looked_at).distinct().collect()]
        if dates:
            bars = self.bars.read(months=needed).join(reach.select("symbol").distinct(), "symbol", "left_semi")
            on_date = [F.to_date("timestamp").alias("date"), "*"]
            renewed = volume_alerts(bars, DAYS).select(*on_date).join(reach, ["symbol", "date"], "left_semi")
            others = self.alerts.read(dates).select(*on_date).join(reach, ["symbol", "date"], "left_anti")
            self.alerts.replace(dates, renewed.unionByName(others))
        reach.unpersist()
        batch.unpersist()

    def clean_up(self) -> None:
        self.bars.clean_up()
        self.alerts.clean_up()


def start_watch(spark: SparkSession, landing_dir: str, watch: VolumeWatch, files_per_batch: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing_dir``; progress lies beside the tables, so a restart resumes.

    With ``available_now`` it takes the files present and stops; otherwise it keeps polling the folder.
    """
    reader = spark.readStream.schema(SCHEMAS["intraday_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        watch.process(batch)
        watch.clean_up()

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(load)
    writer = writer.option("checkpointLocation", os.path.join(watch.root, "_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
