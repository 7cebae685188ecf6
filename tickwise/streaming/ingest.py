"""Recurring "take what is new" ingestion as a Structured Streaming job.

Delivered daily files arriving in a landing folder are read as a file stream
(declared schema, no inference).  Every micro-batch is merged into the keyed
prices table and logged, inside ``foreachBatch``:

* each row is normalised by the load kind of its delivery, which a join with
  the stored fetch requests tells: scheduled loads and backfills get 0 for
  missing values;
* the merge keeps, per ``(symbol, timestamp)``, the delivery with the greatest
  ``(fetched_at, row_seq)``, so late and corrected bars land whenever they
  arrive and file order does not matter; no watermark is used, since a
  correction may arrive months later;
* merging a micro-batch again changes nothing, and its log entry is keyed by
  its number and its rows, so a replay after a failure is not logged twice and
  other streams into the same tables are never mistaken for it;
* progress lives in the checkpoint folder, so a restarted query resumes with
  the files it has not processed yet.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import bars as B
from tickwise.operators import ingest as G
from tickwise.plans.warehouse import Warehouse
from tickwise.sources.tables import SCHEMAS, read_path


def process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int, requests: DataFrame, now: dt.datetime | None = None) -> None:
    """Normalise one micro-batch of delivered rows, merge it into prices and log it per symbol.

    Deliveries that no request names keep their missing values.
    """
    # The micro-batch feeds the merge, the rejects and the log: read its files once.
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    content = F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))
    run_key = f"stream-{batch_id:010d}-{batch.agg(F.concat_ws('-', F.count('*'), content)).first()[0]}"
    if warehouse.log.has_run(run_key):
        batch.unpersist()
        return
    # Of all past requests only those of the deliveries at hand are grouped.
    kinds = G.batch_load_kinds(requests.join(batch.select("batch_id").distinct(), "batch_id", "left_semi"))
    usable = F.col("usable") & F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
    warehouse.prices.merge(G.normalize_bars(batch, kinds).where(usable), B.rejected_deliveries(batch))
    delivered = batch.groupBy("symbol").agg(F.count("*").alias("rows"), F.count_if(F.isnan("volume")).alias("_bad"))
    outcomes = delivered.select(
        "symbol",
        F.lit("stream").alias("ingestion_type"),
        G.outcome_status(F.col("rows"), F.col("_bad")).alias("status"),
        (F.col("rows") - F.col("_bad")).cast("int").alias("rows_ingested"),
    )
    stamp = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = G.log_entries(outcomes, warehouse.log.read().agg(F.max("id")).scalar(), stamp)
    warehouse.log.append(entries, run_key)
    batch.unpersist()


def start_stream(
    spark: SparkSession,
    landing_dir: str,
    requests_path: str,
    warehouse: Warehouse,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    now: dt.datetime | None = None,
) -> StreamingQuery:
    """Start the ingestion stream over ``landing_dir``.

    The requests at ``requests_path`` are read anew for each micro-batch, as new ones arrive with the deliveries.

    With ``available_now`` the query processes every file present, in
    micro-batches of ``files_per_batch`` files, and then stops, which suits a
    scheduled run; otherwise it keeps polling the folder.
    """
    checkpoint_dir = checkpoint_dir or os.path.join(warehouse.root, "_stream_checkpoint")
    reader = spark.readStream.schema(SCHEMAS["daily_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        process_batch(warehouse, batch, batch_id, read_path(batch.sparkSession, requests_path, SCHEMAS["fetch_requests"]), now)
        warehouse.prices.clean_up()

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
