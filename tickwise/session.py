"""Session settings and the shared folder where jobs write their tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution for
# runtime re-planning (partition coalescing, skew splits, broadcast
# conversion measured on real shuffle sizes) and Arrow for Python exchange.
# Series data is hash-partitioned by symbol once; letting a join on
# (symbol, block) reuse that partitioning avoids re-shuffling every bar.
RECOMMENDED_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tickwise", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Jobs write their tables (prices versions, marts, logs, streaming progress)
    below it so that every executor sees them and lineage can be cut by reading
    a written table back.  It must be configured; no machine-local default is
    invented here.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return os.path.join(shared_dir(spark), "tickwise", f"{name}-{uuid.uuid4().hex[:12]}")
