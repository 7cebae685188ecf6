"""Secrets in texts: known forms by pattern, unknown ones by the entropy of a sliding window."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import documents_of, with_own_names

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Bits per character that a window must reach, by the class of characters it is made of.
# Random text of 20 characters has about 3.3 bits in hex and 4.1 in base 64.
LEAST_BITS = {"hex": 2.9, "base36": 3.6, "base64": 3.8}
# Harmless strings that look random: UUIDs, placeholders, and runs of the alphabet or of digits.
ALLOWED = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|example|placeholder|sample|dummy|changeme|x{6,}|0?123456789"
    rf"|abcdef{'?'.join('ghijklmnopqrstuvwxyz')}?",
    re.IGNORECASE,
)
WEIGHT = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def character_class(text: str) -> str | None:
    """The class whose threshold applies; strings of letters alone or digits alone are words and numbers."""
    digit, lower, upper = (any(a <= c <= b for c in text) for a, b in ("09", "az", "AZ"))
    if not digit or not (lower or upper):
        return None
    if not (lower and upper):
        return "hex" if all(c in "0123456789abcdefABCDEF" for c in text) else "base36"
    return "base64"


def random_runs(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a string whose windows all reach the threshold of their class, as (start, end).

    The class is that of the window's own characters, as a name before a key
    says nothing about the key.  Windows of letters or digits alone, which
    occur within keys, take the class of the string.
    A window's entropy is log2(n) - sum(c * log2(c)) / n over its character
    counts c; moving it by one character changes two counts.
    """
    least = LEAST_BITS.get(character_class(text) or "")
    if least is None or len(text) < WINDOW:
        return
    most = {c: WINDOW * (math.log2(WINDOW) - bits) + 1e-9 for c, bits in LEAST_BITS.items()}
    most[None] = WINDOW * (math.log2(WINDOW) - least) + 1e-9
    counts: dict[str, int] = {}
    total, start, end = 0.0, None, 0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += WEIGHT[n + 1] - WEIGHT[n] if n < WINDOW else 0.0
        if i + 1 < WINDOW:
            continue
        if total <= most["hex"] and total <= most[character_class(text[i + 1 - WINDOW : i + 1])]:
            if start is not None and i + 1 - WINDOW > end:
                yield start, end
                start = None
            start, end = (i + 1 - WINDOW if start is None else start), i + 1
        old = text[i + 1 - WINDOW]
        n = counts[old]
        counts[old] = n - 1
        total += WEIGHT[n - 1] - WEIGHT[n]
    if start is not None:
        yield start, end


def unknown_parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """What the allow-list leaves of a part of a text, as (start, end)."""
    for m in ALLOWED.finditer(text, start, end):
        yield start, m.start()
        start = m.end()
    yield start, end


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points, end exclusive, by start and then kind.

    Patterns give spans of the first three kinds.  The entropy scan adds
    strings that no pattern covers, but for what the allow-list knows in them.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    # Of the known spans in order of start: how far the first so many reach.
    starts = sorted(start for start, *_ in found)
    reach = [0, *accumulate((end for *_, end in sorted(found)), max)]
    for m in CANDIDATE.finditer(text):
        for start, end in unknown_parts(text, *m.span()):
            for a, b in random_runs(text[start:end]):
                a, b = a + start, b + start
                if reach[bisect_left(starts, b)] <= a:
                    found.append((a, 3, b))
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py() or "")] for text in batch.column("text")
        ]
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secret spans of each document: doc_id and spans (kind, start, end).

    One pass without a shuffle.  NULL and empty texts have no spans; other columns are not read.
    """
    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text in batch.column("text").to_pylist():
            if text:
                parts, at = [], 0
                for _, a, b in find_secrets(text):
                    if a >= at:
                        parts += [text[at:a], "[secret]"]
                    at = max(at, b)
                text = "".join([*parts, text[at:]])
            texts.append(text)
        i = batch.schema.get_field_index("text")
        yield batch.set_column(i, "text", pa.array(texts, pa.string()))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by a mark."""
    rows = with_own_names(docs)
    return rows.mapInArrow(_redact, rows.schema).toDF(*docs.columns)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of secrets of known forms, a digest of their spans, and all spans as text."""
    scanned = scan_documents(documents_of(spark, folder))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return scanned.select(
        "doc_id", *(count(k) for k in KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
