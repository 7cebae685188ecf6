"""Declared schemas of the landed tables and a strict Parquet reader.

Every table is read with its declared ``StructType``; nothing is inferred.
Before the scan, the file footers are compared with the declaration (a
metadata-only read), so a file whose schema drifted fails loudly instead of
silently yielding NULL columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

READABLE = ("file", "hdfs", "s3", "gs", "abfs", "abfss")  # file systems whose footers Python workers can read

S, L, D, TS, B, I, DT = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.BooleanType(),
    T.IntegerType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BAR_FIELDS = (("open", D), ("high", D), ("low", D), ("close", D))

SCHEMAS: dict[str, T.StructType] = {
    "daily_feed": _schema(
        ("row_seq", L), ("batch_id", L), ("symbol", S), ("timestamp", TS), *BAR_FIELDS,
        ("adj_close", D), ("volume", D), ("dividends", D), ("fetched_at", TS),
    ),
    "intraday_feed": _schema(
        ("row_seq", L), ("batch_id", L), ("symbol", S), ("timestamp", TS), *BAR_FIELDS,
        ("volume", D), ("fetched_at", TS),
    ),
    "fetch_requests": _schema(
        ("request_id", L), ("batch_id", L), ("feed", S), ("symbol", S), ("load_kind", S),
        ("start_date", DT), ("end_date", DT), ("requested_at", TS),
    ),
    "instrument_registry": _schema(
        ("symbol", S), ("name", S), ("instrument_type", S), ("exchange", S), ("is_active", B),
        ("created_at", TS), ("updated_at", TS),
    ),
    "instrument_seed": _schema(
        ("line_no", L), ("symbol", S), ("name", S), ("instrument_type", S), ("exchange", S),
        ("is_active", S),
    ),
    "registry_edits": _schema(
        ("edit_id", L), ("edited_at", TS), ("action", S), ("symbol", S), ("name", S),
        ("instrument_type", S), ("exchange", S), ("is_active", B),
    ),
    "index_members": _schema(
        ("index_symbol", S), ("stock_symbol", S), ("weight", T.DecimalType(8, 4)),
        ("added_date", DT), ("removed_date", DT),
    ),
    "index_pages": _schema(
        ("page_id", L), ("index_symbol", S), ("url", S), ("fetched_at", TS), ("html", S),
    ),
    "ingestion_history": _schema(
        ("id", L), ("symbol", S), ("ingestion_type", S), ("status", S), ("rows_ingested", I),
        ("started_at", TS), ("completed_at", TS),
    ),
    "chat_turns": _schema(
        ("conv_id", L), ("turn", I), ("role", S), ("text", S), ("sent_at", TS),
    ),
}

# Stored tables written by the jobs.
PRICES = _schema(
    ("symbol", S), ("timestamp", TS), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", L),
)
REGISTRY_COLUMNS = [f.name for f in SCHEMAS["instrument_registry"].fields]


class SchemaMismatch(ValueError):
    """A landed file does not carry the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _problems(found: T.StructType, declared: T.StructType) -> list[str]:
    types = {f.name: f.dataType for f in found.fields}
    missing = [f"missing column {f.name}" for f in declared.fields if f.name not in types]
    return missing + [
        f"{f.name} is {types[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in declared.fields
        if f.name in types and types[f.name] != f.dataType
    ]


def _check_footers(declared: T.StructType):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as source:
                    found = from_arrow_schema(pq.read_schema(source), prefer_timestamp_ntz=True)
                if problems := _problems(found, declared):
                    yield pa.record_batch([pa.array([path]), pa.array(["; ".join(problems)])], ["path", "problems"])

    return check


def check_schema(spark: SparkSession, path: str, declared: T.StructType, every_file: bool = False) -> None:
    """Fail if the files at ``path`` lack a declared column or type it differently.

    By default one footer is compared.  With ``every_file`` a Spark job reads
    the footer of each file, so one drifted file among many is found and named.
    On file systems that only Spark's readers open, all footers are merged
    instead, which shows a changed type but not a column that some files lack.
    """
    reader = spark.read
    if every_file:
        files = spark.read.schema(declared).parquet(path).inputFiles()
        if all(f.split(":", 1)[0] in READABLE for f in files):
            paths = spark.createDataFrame([(f,) for f in files], "path string")
            tasks = min(len(files), 10 * spark.sparkContext.defaultParallelism) or 1
            drifted = paths.repartition(tasks).mapInArrow(_check_footers(declared), "path string, problems string").take(10)
            if drifted:
                raise SchemaMismatch("\n".join(f"{r['path']}: {r['problems']}" for r in drifted))
            return
        reader = spark.read.option("mergeSchema", "true")
    if problems := _problems(reader.parquet(path).schema, declared):
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_path(spark: SparkSession, path: str, schema: T.StructType, check: bool = True,
              every_file: bool = False) -> DataFrame:
    if check:
        check_schema(spark, path, schema, every_file)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return read_path(spark, table_path(data_dir, name), SCHEMAS[name], check)
