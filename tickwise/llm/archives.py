"""Web archives (WARC): writing pages as records, and reading them back whole.

Long records are cut into segments: a first record and continuations that name
it as their origin.  Reading groups the continuations by origin, orders them by
number, checks the total length and undoes the chunked transfer framing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import LAST, ROW, Steps, documents_of

SEGMENT = 64 << 10  # bytes of a record's block before it is cut
CHUNK = 8 << 10  # bytes of a transfer chunk
RECORDS = 2_000  # per file, so a file holds at most 128 MB
SHORTEST_REVISIT = 100  # payloads with fewer bytes are always stored
END = "\r\n\r\n"

RECORD = (
    "record_id string, type string, page_id long, target string, refers_to string, "
    "origin string, segment int, total long, block binary"
)


def _cut(block: bytes, size: int) -> list[bytes]:
    """Parts of at most ``size`` bytes that end between characters."""
    parts, at = [], 0
    while at < len(block):
        end = min(at + size, len(block))
        while end < len(block) and block[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(block[at:end])
        at = end
    return parts or [b""]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Archive records as text, without the blank lines that end each."""
    for batch in batches:
        rows = []
        for row, page, url, html, digest, first in zip(*(batch.column(c).to_pylist() for c in (ROW, "page_id", "url", "html", "digest", "first"))):
            http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
            own, fields = f"<urn:page:{row}>", {"WARC-Payload-Digest": f"sha256:{digest}"}
            if page is not None:
                fields["Page-ID"] = page
            if url is not None:
                fields["WARC-Target-URI"] = "%20".join(url.split())
            if first is None:
                chunks = [b"%x\r\n%b\r\n" % (len(c), c) for c in _cut((html or "").encode(), CHUNK) if c]
                blocks = _cut(http + b"".join(chunks) + b"0\r\n\r\n", SEGMENT)
                fields["WARC-Type"] = "response"
            else:
                blocks = [http]
                fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first}>"}
            for n, block in enumerate(blocks, 1):
                part = {"WARC-Record-ID": own if n == 1 else f"<urn:page:{row}:{n}>"}
                if n > 1:
                    part |= {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": own}
                if len(blocks) > 1:
                    part["WARC-Segment-Number"] = n
                if 1 < n == len(blocks):
                    part["WARC-Segment-Total-Length"] = sum(map(len, blocks))
                head = part | (fields if n == 1 else {}) | {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
                lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
                rows.append(f"WARC/1.1\r\n{lines}\r\n" + block.decode())
        yield pa.record_batch([pa.array(rows, pa.string())], ["value"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write each page as a record of compressed archives under ``path``.

    Of pages with equal payloads of ``SHORTEST_REVISIT`` bytes or more, the one
    with the smallest ``page_id`` is stored; the others become revisit records
    that refer to it.  A NULL page is stored as an empty payload.  Records are
    named by stored row numbers and carry the ``page_id``, which may be NULL or
    occur again: a page delivered twice is stored once and revisited once.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = Steps(pages.sparkSession, "archives").number(pages.select("page_id", "url", "html"))
    rows = rows.withColumns({"digest": F.sha2(payload, 256), "n": F.octet_length(payload)})
    place = F.struct(F.coalesce("page_id", F.lit(LAST)).alias("place"), ROW)
    copies = rows.where(F.col("n") >= SHORTEST_REVISIT).groupBy("digest").agg(F.min(place).alias("least"), F.count("*").alias("times"))
    rows = rows.join(copies.where("times > 1").select("digest", F.col(f"least.{ROW}").alias("first")), "digest", "left")
    records = rows.withColumn("first", F.when(F.col("first") != F.col(ROW), F.col("first"))).mapInArrow(_records, "value string")
    records.write.options(lineSep=END, compression="gzip", maxRecordsPerFile=RECORDS).text(path)


def _unpacked(data: bytes) -> bytes:
    """Plain bytes of a file of one or more gzip members, or of an uncompressed one."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def _parsed(data: bytes) -> Iterator[tuple]:
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        head = {k.lower(): v for k, v in head.items()}
        start = end + 4
        stop = start + int(head["content-length"])
        page, number, total = head.get("page-id"), head.get("warc-segment-number"), head.get("warc-segment-total-length")
        yield (
            head["warc-record-id"], head["warc-type"], page and int(page), head.get("warc-target-uri"), head.get("warc-refers-to"),
            head.get("warc-segment-origin-id"), number and int(number), total and int(total), data[start:stop],
        )
        at = data.find(b"WARC/", stop)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string()] * 2 + [pa.int64()] + [pa.string()] * 3 + [pa.int32(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in RECORD.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for row in _parsed(_unpacked(content.as_py())):
                rows.append(row)
                size += len(row[-1])
                if size > 4 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, segments still apart."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read, RECORD)


def payload_of(blocks: list[bytes], total: int | None) -> bytes | None:
    """The payload of a response from its segments in order; None if bytes are missing or the framing is broken."""
    data = b"".join(blocks)
    head, found, body = data.partition(b"\r\n\r\n")
    if not found or (total is not None and total != len(data)):
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2 : at])
        at += 2


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [payload_of(b, t) for b, t in zip(batch.column("blocks").to_pylist(), batch.column("total").to_pylist())]
        yield batch.select(["record_id", "page_id", "target"]).append_column("payload", pa.array(payloads, pa.binary()))


def read_responses(records: DataFrame) -> DataFrame:
    """Responses made whole: record_id, page_id, target and payload, NULL where segments are missing or damaged.

    Only segmented records are grouped; the others never leave their task.
    """
    first = F.col("type") == "response"
    whole = records.where(first & F.col("segment").isNull()).select("record_id", "page_id", "target", "total", F.array("block").alias("blocks"))
    parts = records.where(F.col("segment").isNotNull()).withColumn("origin", F.coalesce("origin", "record_id"))
    joined = parts.groupBy("origin").agg(
        F.max("page_id").alias("page_id"),
        F.max(F.when(first, F.col("target"))).alias("target"),
        F.coalesce(F.max("total"), F.lit(-1)).alias("total"),  # without a last segment the length can't be right
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    joined = joined.select(F.col("origin").alias("record_id"), "page_id", "target", "total", F.col("parts.block").alias("blocks"))
    return whole.union(joined).mapInArrow(_decode, "record_id string, page_id long, target string, payload binary")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and read them back: size and digest of each payload, and what a revisit refers to."""
    steps = Steps(spark, "archives")
    path = os.path.join(steps.folder, "warc")
    write_archives(documents_of(spark, folder, "pages"), path)
    records = read_records(spark, path)
    digest = F.sha2("payload", 256).alias("payload_digest")
    stored = read_responses(records).select("record_id", "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), digest)
    stored = steps.store(stored, "responses")
    again = records.where("type = 'revisit'").select(F.col("page_id").alias("own"), F.col("refers_to").alias("record_id"))
    responses = stored.select("page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    revisits = again.join(stored, "record_id", "left").select("own", "payload_bytes", "payload_digest", F.lit("revisit"), "page_id")
    return responses.union(revisits)
