"""Landed vendor deliveries: daily and 5-minute bar files, and wide multi-ticker downloads.

Scans read the files with their declared schema (a drifted file fails before
any data is read) and apply the time window and symbol list as plain filters,
which Spark pushes into the Parquet reader so row groups outside the window
are skipped.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.exprs import nan_to_null, ntz
from tickwise.sources.tables import SCHEMAS, read_path

OHLC = ["open", "high", "low", "close"]

# Trailing periods a daily scan accepts: (months, days) to step back from as_of.
PERIODS = {
    "1d": (0, 1), "5d": (0, 5), "1mo": (1, 0), "3mo": (3, 0), "6mo": (6, 0),
    "1y": (12, 0), "2y": (24, 0), "5y": (60, 0), "10y": (120, 0),
}


def _months_before(day: dt.date, months: int) -> dt.date:
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return dt.date(y, m, min(day.day, last))


def period_window(period: str, as_of: dt.date, start=None, end=None) -> tuple[dt.date | None, dt.date]:
    """``[start, end)`` of a daily scan: a given date overrides the period's bound."""
    if period == "max":
        lo = None
    elif period == "ytd":
        lo = dt.date(as_of.year, 1, 1)
    elif period in PERIODS:
        months, days = PERIODS[period]
        lo = _months_before(as_of, months) - dt.timedelta(days=days)
    else:
        raise ValueError(f"unknown period {period!r}")
    lo = _as_date(start) if start is not None else lo
    hi = _as_date(end) if end is not None else as_of
    return lo, hi


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _bars(rows: DataFrame, lo, hi, symbols) -> DataFrame:
    if lo is not None:
        rows = rows.where(F.col("timestamp") >= ntz(lo))
    if hi is not None:
        rows = rows.where(F.col("timestamp") < ntz(hi))
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols))) if symbols else rows.where(F.lit(False))
    return rows.select("symbol", "timestamp", *[nan_to_null(c).alias(c) for c in OHLC], nan_to_null("volume").alias("volume"))


def scan_daily_bars(spark: SparkSession, path: str, start=None, end=None, period: str = "1y",
                    as_of: dt.date = dt.date(2025, 1, 1), symbols: list[str] | None = None) -> DataFrame:
    """Every delivered daily row in ``[start, end)`` (or the trailing ``period`` before ``as_of``)."""
    lo, hi = period_window(period, as_of, start, end)
    return _bars(read_path(spark, path, SCHEMAS["daily_feed"], every_file=True), lo, hi, symbols)


def scan_intraday_bars(spark: SparkSession, path: str, start=dt.datetime(2024, 11, 1), end=dt.datetime(2025, 1, 1),
                       symbols: list[str] | None = None) -> DataFrame:
    """Every delivered 5-minute row whose bar start lies in ``[start, end)``."""
    return _bars(read_path(spark, path, SCHEMAS["intraday_feed"], every_file=True), start, end, symbols)


VENDOR_FIELDS = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}
MISSING = {"", "NA", "N/A", "<NA>", "null", "NULL", "None"}  # texts of downloads that stand for no value, besides NaN


def unpivot_symbols(wide: DataFrame, tickers: list[str], time_col: str = "timestamp") -> DataFrame:
    """Per-symbol bars from a wide download: one struct column per ticker (fields Open … Volume).

    Tickers without a column in the download are skipped, as are dates on
    which a ticker has no value at all.
    """
    present = [t for t in tickers if t in wide.columns]
    if not present:
        return wide.sparkSession.createDataFrame(
            [], f"symbol string, {time_col} timestamp_ntz, open double, high double, low double, close double, volume double"
        )
    bars = F.array(
        *[
            F.struct(F.lit(t).alias("symbol"), *[F.col(f"`{t}`.{v}").cast("double").alias(k) for k, v in VENDOR_FIELDS.items()])
            for t in present
        ]
    )
    long = wide.select(time_col, F.inline(bars))
    has_value = F.greatest(*[F.col(k).isNotNull() for k in VENDOR_FIELDS])
    return long.where(has_value).select("symbol", time_col, *VENDOR_FIELDS)


def _long_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_id, content, asked in zip(*(column.to_pylist() for column in batch.columns)):
            lines = csv.reader(io.StringIO(content))
            tickers, fields = next(lines), next(lines)
            lines = [line for line in lines if line]
            places: dict[str, dict[str, int]] = {}
            for place, (ticker, field) in enumerate(zip(tickers[1:], fields[1:])):
                places.setdefault(ticker, {})[field] = place
            wanted = list(places) if asked is None else sorted(set(asked) & places.keys())
            times = np.array([line[0] for line in lines], "datetime64[us]")
            # A last column without values stands in for fields that a ticker lacks.
            values = np.array([[math.nan if x in MISSING else float(x) for x in (*line[1:], "")] for line in lines]).reshape(len(lines), len(tickers))
            columns = np.array([[places[t].get(v, -1) for v in VENDOR_FIELDS.values()] for t in wanted], int).reshape(-1, len(VENDOR_FIELDS))
            bars = values[:, columns].swapaxes(0, 1).reshape(-1, len(VENDOR_FIELDS))
            known = np.flatnonzero(~np.isnan(bars).all(axis=1))
            ticker, time = np.divmod(known, max(1, len(times)))
            symbols = pa.array(wanted, pa.string()).take(pa.array(ticker))
            own = [pa.array(column, from_pandas=True) for column in bars[known].T]
            ids = pa.array([batch_id], pa.int64()).take(pa.array(np.zeros(len(known), int)))
            yield pa.record_batch([ids, symbols, pa.array(times[time]), *own], ["batch_id", "symbol", "timestamp", *VENDOR_FIELDS])


def unpivot_downloads(downloads: DataFrame) -> DataFrame:
    """Per-symbol bars from wide downloads as the vendor's client saves them, each with columns of its own.

    A row holds one download: batch_id, content (CSV text whose first column is
    the time, under a line of tickers and a line of fields) and tickers (those
    asked for; NULL for all).  Tickers absent from a download are skipped, as
    are times at which a ticker has no value.  Each download is split where it
    lies, so no task needs to know the symbols of the others.
    """
    schema = "batch_id long, symbol string, timestamp timestamp_ntz, open double, high double, low double, close double, volume double"
    return downloads.select("batch_id", "content", "tickers").mapInArrow(_long_bars, schema)
