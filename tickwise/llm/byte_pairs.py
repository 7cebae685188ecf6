"""Byte-level BPE by tree reduction: halves are encoded on their own and joined at their border.

A sequence of tokens is the encoding of its bytes exactly when every two
neighbours are: when the encoding of their joined bytes is these two tokens.
So two encoded halves join by encoding the bytes around the border anew, in a
window that grows until the tokens on both of its sides fit what stands beside
them; everything further out is then proven final.  The join is associative,
which lets a string of any length be reduced as a tree.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import documents_of

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 300_000  # pieces whose encoding a worker keeps


def _kinds_seen_otherwise() -> dict[int, str]:
    """Characters that tiktoken takes for another kind than the ``regex`` module, each with a stand-in of that kind.

    Both know letters, numbers and white space from Unicode tables, but not of the same version.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    kinds = {r"\p{L}": "a", r"\p{N}": "1", r"\s": " "}
    theirs, ours = {}, {}
    for kind, stand_in in kinds.items():
        encoding = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        theirs |= dict.fromkeys(bytes(encoding.encode_ordinary(everything)).decode(), stand_in)
        ours |= dict.fromkeys(regex.findall(kind, everything), stand_in)
    return {ord(c): theirs.get(c, "#") for c in theirs.keys() | ours.keys() if theirs.get(c) != ours.get(c)}


class Splitter:
    """Cuts texts by the split pattern, as tiktoken does."""

    def __init__(self, stand_ins: dict[int, str] | None = None):
        self.stand_ins = _kinds_seen_otherwise() if stand_ins is None else stand_ins
        # Rare characters beyond the first 65536 all count as odd: a search for thousands of single ones among them is slow.
        near = "".join(re.escape(chr(c)) for c in sorted(self.stand_ins) if c < 0x10000)
        self.odd = re.compile(f"[{near}\U00010000-\U0010ffff]")
        self.pieces = regex.compile(PIECES).findall

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self.odd.search(text):
            return self.pieces(text)
        ends = [0, *accumulate(map(len, self.pieces(text.translate(self.stand_ins))))]
        return [text[a:b] for a, b in zip(ends, ends[1:])]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file: one base-64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes byte strings by a table of ranks, remembering what it has encoded."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.windows: dict[tuple[int, ...], tuple[int, ...]] = {}
        self.halves: dict[bytes, tuple[int, ...]] = {}

    def merge(self, text: bytes) -> tuple[int, ...]:
        """The plain rule, for short strings: join the neighbours of lowest rank, the first of equals, until none join."""
        rank_of, none = self.ranks.get, len(self.ranks)
        parts = [text[i : i + 1] for i in range(len(text))]
        ranks = [rank_of(text[i : i + 2], none) for i in range(len(text) - 1)]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], none)
        return tuple([self.ranks[p] for p in parts])

    def window(self, ids: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of the joined bytes of some tokens."""
        known = self.windows.get(ids)
        if known is None:
            if len(self.windows) > REMEMBERED:
                self.windows.clear()
            known = self.windows[ids] = self.merge(b"".join([self.tokens[t] for t in ids]))
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded strings side by side."""
        i, j = len(left) - 1, 1
        while True:
            ids = left[i:] + right[:j]
            window = self.windows.get(ids) or self.window(ids)
            if window == ids:
                return left + right
            # An outer token that has not changed fits its neighbour as before.
            before = i == 0 or window[0] == left[i] or self.window(pair := (left[i - 1], window[0])) == pair
            after = j == len(right) or window[-1] == right[j - 1] or self.window(pair := (window[-1], right[j])) == pair
            if before and after:
                return left[:i] + window + right[j:]
            i -= not before
            j += not after

    def encode(self, text: bytes) -> tuple[int, ...]:
        """Token ids of a string, by halves; long strings go by levels, without recursion."""
        rank = self.ranks.get(text)
        if rank is not None:
            return (rank,)
        if len(text) > 64:
            level = [self.encode(text[i : i + 32]) for i in range(0, len(text), 32)]
            while len(level) > 1:
                level = [self.join(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
            return level[0]
        known = self.halves.get(text)
        if known is None:
            half = len(text) // 2
            known = self.join(self.encode(text[:half]), self.encode(text[half:])) if half else ()
            if len(self.halves) > REMEMBERED:
                self.halves.clear()
            self.halves[text] = known
        return known


class PieceIds(dict):
    """Ids of split pieces as bytes of 32-bit numbers, encoded when first asked for; the pieces used last are kept."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder
        self.before: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece) or array("i", self.encoder.encode(piece.encode())).tobytes()
        if len(self) > REMEMBERED:
            self.before = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token ids of each text: doc_id and ids (array of int).

    Texts are cut by the split pattern and each match is encoded on its own; there
    are no special tokens.  NULL and empty texts have no ids.  ``rank_file`` is
    read on the driver and defaults to the vocabulary in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))
    stand_ins = _kinds_seen_otherwise()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, split = PieceIds(Encoder(ranks.value)), Splitter(stand_ins)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                encoded = [b"".join(map(ids_of.__getitem__, split(text.as_py() or ""))) for text in part.column("text")]
                offsets = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.record_batch([part.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode(tokens: dict[int, bytes], ids: list[int]) -> bytes:
    """The bytes of some ids: leaves of 64 tokens, concatenated in pairs up the tree."""
    level = [b"".join(map(tokens.__getitem__, ids[i : i + 64])) for i in range(0, len(ids), 64)]
    while len(level) > 1:
        level = [b"".join(level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0] if level else b""


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; a NULL array reads as empty."""
    spark = encoded.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            texts = [decode(tokens, ids.values.to_pylist()) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(decoded, encoded.select("*", F.lit(b"").alias("decoded")).schema)


def ids_digest(ids: str) -> Column:
    """SHA-256 of an id array written as decimal numbers with a space between."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256)


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    coded = decode_documents(encode_documents(documents_of(spark, folder)))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
