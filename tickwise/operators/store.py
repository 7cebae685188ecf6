"""Writing tables, and the versioned prices table that merges deliveries by key.

Parquet has no in-place MERGE, so a merge never rewrites a path it reads.  The
prices table is laid out by calendar month and, within a month, by buckets of
symbols.  A merge writes new files for the buckets that its batch touches, in a
folder of its own, and then publishes a small manifest that names the folder
holding each bucket.  Only the manifest makes a merge count: one that dies
leaves the table as it was and is in nobody's way.  Several writers may merge
at once; the slower one finds its version taken and merges again on the newest.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.bars import BAR_COLUMNS, PRICE_FIELDS
from tickwise.operators.files import attempt_path, names_in, path_exists, publish, publish_text, read_text, remove_own

STORED_FIELDS = [
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in PRICE_FIELDS],
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("row_seq", T.LongType()),
]
STORED_SCHEMA = T.StructType(STORED_FIELDS)
ROWS_PER_BUCKET = 2_000_000
MOST_BUCKETS = 4096  # in a month
KEPT = dt.timedelta(days=7)  # how long replaced versions stay readable


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written files back cuts the lineage: later steps start from
    the stored table instead of recomputing (and re-shuffling) its plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)


def _numbers(spark: SparkSession, root: str) -> dict[int, float]:
    """Versions published below ``root``, each with the time of its publication."""
    return {int(name[2:]): at for name, at in names_in(spark, root).items() if name.startswith("v=")}


class VersionedTable:
    """A table replaced as a whole: each write is a new ``v=N`` folder, readers take the newest.

    Used for the marts and for dimension tables such as the registry and index
    membership, whose new state is computed from the old one: writing beside
    it, never over it, keeps the source readable while the new version is
    written.  Without a ``schema`` the files' own is read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark, self.root, self.schema = spark, root, schema
        self._made: set[int] = set()

    def _folder(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:08d}")

    def version(self) -> int:
        return max(_numbers(self.spark, self.root), default=0)

    def read(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self._folder(v))

    def write(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.fieldNames()) if self.schema else df
        attempt = attempt_path(self.root)
        df.write.parquet(attempt)
        version = self.version() + 1
        while not publish(self.spark, attempt, self._folder(version)):
            version += 1
        self._made.add(version)
        return self.spark.read.schema(df.schema).parquet(self._folder(version))

    def clean_up(self, keep: dt.timedelta = KEPT) -> None:
        """Remove versions that this object wrote and that were replaced longer than ``keep`` ago."""
        published = _numbers(self.spark, self.root)
        for version in sorted(self._made & published.keys()):
            replaced = min((at for v, at in published.items() if v > version), default=None)
            if replaced is not None and replaced < time.time() - keep.total_seconds():
                remove_own(self.spark, self._folder(version))
                self._made.remove(version)


class DatedTable:
    """A table stored by the date of its ``timestamp``, of which single dates are replaced.

    As with prices, a write counts once a manifest names its folder.  It is meant for one
    writer; a second one at the same time gets an error instead of undoing the first.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema
        self._made: set[str] = set()

    def _manifest(self, version: int) -> str:
        return os.path.join(self.root, "manifest", f"v={version:08d}")

    def _version(self) -> int:
        return max(_numbers(self.spark, os.path.join(self.root, "manifest")), default=0)

    def _folders(self, version: int) -> dict[str, str]:
        """The folder that holds each date with rows."""
        return json.loads(read_text(self.spark, self._manifest(version))) if version else {}

    def read(self, dates: list[str] | None = None) -> DataFrame:
        held = self._folders(self._version())
        paths = [os.path.join(self.root, "data", folder, f"date={date}") for date, folder in sorted(held.items()) if dates is None or date in dates]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, dates: list[str], rows: DataFrame) -> None:
        """Put ``rows``, all of them on ``dates``, in place of what these dates hold."""
        version, folder = self._version(), uuid.uuid4().hex
        columns = self.spark.createDataFrame([], self.schema).columns
        rows = rows.select(*columns, F.date_format("timestamp", "yyyy-MM-dd").alias("date"))
        path = os.path.join(self.root, "data", folder)
        rows.hint("rebalance", "date").write.partitionBy("date").parquet(path)
        self._made.add(folder)
        written = {name[5:]: folder for name in names_in(self.spark, path) if name.startswith("date=")}
        kept = {date: f for date, f in self._folders(version).items() if date not in dates}
        if not publish_text(self.spark, self.root, self._manifest(version + 1), json.dumps(kept | written)):
            raise RuntimeError(f"another writer changed {self.root} meanwhile")

    def clean_up(self, keep: dt.timedelta = KEPT) -> None:
        """Remove data that this object wrote and no version of the last ``keep`` names."""
        limit = time.time() - keep.total_seconds()
        published = _numbers(self.spark, os.path.join(self.root, "manifest"))
        needed = {f for v in published if published.get(v + 1, limit) >= limit for f in self._folders(v).values()}
        data = os.path.join(self.root, "data")
        for folder, at in names_in(self.spark, data).items():
            if folder in self._made and folder not in needed and at < limit:
                remove_own(self.spark, os.path.join(data, folder))
                self._made.remove(folder)


class AppendLog:
    """An append-only table written one run at a time under ``run=<key>``.

    Appending a run key that already exists does nothing, so a replayed run
    cannot duplicate rows.  A run appears with all its rows or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def has_run(self, run_key: str) -> bool:
        return path_exists(self.spark, self._run(run_key))

    def _run(self, run_key: str) -> str:
        return os.path.join(self.root, f"run={run_key}")

    def append(self, df: DataFrame, run_key: str) -> bool:
        if self.has_run(run_key):
            return False
        attempt = attempt_path(self.root)
        df.select(*self.schema.fieldNames()).write.parquet(attempt)
        if publish(self.spark, attempt, self._run(run_key)):
            return True
        remove_own(self.spark, attempt)
        return False

    def read(self) -> DataFrame:
        if not any(name.startswith("run=") for name in names_in(self.spark, self.root)):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root).select(*self.schema.fieldNames())

    def read_run(self, run_key: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._run(run_key))


@dataclass
class MergeReport:
    version: int
    processed: int
    rejected: int
    skipped: bool


@dataclass
class Manifest:
    """One state of the prices table: for each month, the folder of each bucket (None: no rows), and the runs applied."""

    version: int = 0
    months: dict[str, list[str | None]] = field(default_factory=dict)
    runs: list[str] = field(default_factory=list)

    def folders(self) -> set[str]:
        return {folder for buckets in self.months.values() for folder in buckets if folder}


class PriceTable:
    """A keyed ``(symbol, timestamp)`` bar table, stored by month and bucket of symbols under ``root``.

    A month gets its buckets when its first bars arrive, one for each
    ``rows_per_bucket`` rows of that batch, so small tables stay in few files.
    """

    def __init__(self, spark: SparkSession, root: str, month_format: str = "yyyy-MM", rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.root = spark, root
        self.month_format, self.rows_per_bucket = month_format, rows_per_bucket
        self._made: set[str] = set()

    # -- layout
    def _manifest(self, version: int) -> str:
        return os.path.join(self.root, "manifest", f"v={version:08d}")

    def _data(self, folder: str, month: str, bucket: int) -> str:
        return os.path.join(self.root, "data", folder, f"month={month}", f"bucket={bucket}")

    def _load(self, version: int) -> Manifest:
        return Manifest(version, **json.loads(read_text(self.spark, self._manifest(version))))

    def manifest(self) -> Manifest:
        """The newest state of the table."""
        version = self.versions()
        return self._load(version) if version else Manifest()

    def versions(self) -> int:
        return max(_numbers(self.spark, os.path.join(self.root, "manifest")), default=0)

    @staticmethod
    def _slot(symbol: str = "symbol") -> Column:
        """Place of a symbol among ``MOST_BUCKETS``; its bucket is the rest after division by the month's number of buckets."""
        return F.pmod(F.xxhash64(symbol), F.lit(MOST_BUCKETS)).cast("int")

    # -- reading
    def _stored(self, parts: list[tuple[str, str, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(*[self._data(*part) for part in parts])

    def read(self, months: list[str] | None = None, symbols: list[str] | None = None) -> DataFrame:
        """The current bars, of some months and symbols if given; buckets without them are not read."""
        slots = None
        if symbols is not None:
            named = self.spark.createDataFrame([(s,) for s in symbols], "symbol string")
            slots = {r[0] for r in named.select(self._slot()).distinct().collect()}
        parts = [
            (folder, month, bucket)
            for month, buckets in self.manifest().months.items()
            for bucket, folder in enumerate(buckets)
            if folder and (months is None or month in months) and (slots is None or any(s % len(buckets) == bucket for s in slots))
        ]
        bars = self._stored(parts).select(*BAR_COLUMNS)
        return bars if symbols is None else bars.join(F.broadcast(named.distinct()), "symbol", "left_semi")

    # -- writing
    def _touched(self, batch: DataFrame, month: Column) -> dict[str, tuple[int, set[int]]]:
        """Months of a batch, each with its number of rows and the slots of its symbols."""
        touched: dict[str, tuple[int, set[int]]] = {}
        for m, slot, n in batch.groupBy(month.alias("month"), self._slot().alias("slot")).count().collect():
            rows, slots = touched.get(m, (0, set()))
            touched[m] = rows + n, slots | {slot}
        return touched

    def _buckets(self, base: Manifest, month: str, rows: int) -> int:
        if month in base.months:
            return len(base.months[month])
        return min(MOST_BUCKETS, 1 << max(0, -(-rows // self.rows_per_bucket) - 1).bit_length())

    def merge(self, batch: DataFrame, rejects: DataFrame | None = None, run_key: str | None = None, incoming_wins: bool = False) -> MergeReport:
        """Merge a batch of delivered bars into a new version of the table.

        ``batch`` holds bar columns plus ``fetched_at`` and ``row_seq`` (good
        rows only).  For each key the row with the greatest
        ``(fetched_at, row_seq)`` among stored and incoming rows wins, with all
        its values, NULLs included; with ``incoming_wins`` stored rows lose
        whatever their age.  Returns rows processed (the batch's winning rows,
        updates included) and rejects written.  A ``run_key`` that the table
        has seen makes the merge do nothing.

        One small aggregation tells which buckets the batch touches.  Only these
        are read and written again, each by one task; rows are counted while
        they are written.
        """
        month = F.date_format("timestamp", self.month_format)
        incoming = batch.select(*BAR_COLUMNS, "fetched_at", "row_seq", F.lit(True).alias("_new"))
        touched = self._touched(incoming, month)
        refused, merged_from, folder, processed = None, None, None, 0
        while True:
            base = self.manifest()
            if run_key is not None and run_key in base.runs:
                return MergeReport(base.version, 0, 0, True)
            counts = {m: self._buckets(base, m, rows) for m, (rows, _) in touched.items()}
            parts = {(m, slot % counts[m]) for m, (_, slots) in touched.items() for slot in slots}
            sources = {(m, b): base.months[m][b] for m, b in parts if m in base.months}
            if touched and merged_from != (counts, sources):  # or another writer changed other buckets only
                folder, merged_from = uuid.uuid4().hex, (counts, sources)
                processed = self._write(folder, incoming, month, counts, sources, incoming_wins)
                self._made.add(folder)
            if refused is None:
                refused = self._refuse(rejects)
            months = {m: list(base.months.get(m) or [None] * counts[m]) for m in base.months.keys() | touched.keys()}
            for m, b in parts:
                months[m][b] = folder
            content = json.dumps({"months": dict(sorted(months.items())), "runs": base.runs + ([run_key] if run_key else [])})
            if publish_text(self.spark, self.root, self._manifest(base.version + 1), content):
                return MergeReport(base.version + 1, processed, refused, False)

    def _write(self, folder: str, incoming: DataFrame, month: Column, counts: dict, sources: dict, incoming_wins: bool) -> int:
        stored = self._stored([(f, m, b) for (m, b), f in sorted(sources.items()) if f]).withColumn("_new", F.lit(False))
        carried = [*PRICE_FIELDS, "volume"]
        order = ["_new", "fetched_at", "row_seq"] if incoming_wins else ["fetched_at", "row_seq", "_new"]
        merged = (
            stored.unionByName(incoming)
            .groupBy("symbol", "timestamp")
            .agg(F.max(F.struct(*order, *carried)).alias("w"))
            .select("symbol", "timestamp", *[F.col(f"w.{c}").alias(c) for c in (*carried, "fetched_at", "row_seq", "_new")])
        )
        n = F.element_at(F.create_map(*[F.lit(x) for pair in sorted(counts.items()) for x in pair]), F.col("month"))
        written = Observation("merged")
        (
            merged.withColumn("month", month)
            .withColumn("bucket", F.pmod(self._slot(), n))
            .repartition("month", "bucket")
            .observe(written, F.count_if("_new").alias("processed"))
            .drop("_new")
            .sortWithinPartitions("month", "bucket", "symbol", "timestamp")
            .write.partitionBy("month", "bucket")
            .parquet(os.path.join(self.root, "data", folder))
        )
        return int(written.get.get("processed") or 0)

    def _refuse(self, rejects: DataFrame | None) -> int:
        if rejects is None:
            return 0
        refused = Observation("rejected")
        rejects.observe(refused, F.count(F.lit(1)).alias("n")).write.parquet(os.path.join(self.root, "rejects", f"merge={uuid.uuid4().hex}"))
        return int(refused.get.get("n") or 0)

    def clean_up(self, keep: dt.timedelta = KEPT) -> list[str]:
        """Remove data that this object wrote and no version of the last ``keep`` names.

        Returns the folders of other writers that are no longer needed either;
        these are left to whoever looks after the storage.
        """
        limit = time.time() - keep.total_seconds()
        published = _numbers(self.spark, os.path.join(self.root, "manifest"))
        # A version was in use until the next one came.
        used = [v for v in published if published.get(v + 1, limit) >= limit]
        needed = {folder for v in used for folder in self._load(v).folders()}
        data = os.path.join(self.root, "data")
        unneeded = sorted(name for name, at in names_in(self.spark, data).items() if name not in needed and at < limit)
        for folder in self._made.intersection(unneeded):
            remove_own(self.spark, os.path.join(data, folder))
            self._made.remove(folder)
            unneeded.remove(folder)
        return [os.path.join(data, folder) for folder in unneeded]
