"""Vectorised work on the bytes of whole Arrow text columns: blocks of texts, word hashes and rolling hashes.

Texts are handled in blocks of a few megabytes, so memory follows the block
and the longest single text, never the batch or the partition.  Hashes are
64-bit: a polynomial over random byte values, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts: (first row, bytes, offsets of each text and the end).

    A block holds at most ``limit`` bytes, or one longer text.  NULL reads as empty.
    """
    values = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    raw = values.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(values))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


class Hasher:
    """Byte values and powers for polynomial hashes; made once per task."""

    def __init__(self, fold_case: bool = False):
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
        self._grow(BLOCK_BYTES)

    def _grow(self, n: int) -> None:
        ones = np.ones(1, np.uint64)
        self.up = np.concatenate([ones, np.cumprod(np.full(n, MULTIPLIER))])
        self.down = np.concatenate([ones, np.cumprod(np.full(n, self.inverse))])

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Running sums whose differences, shifted by :meth:`span`, hash any slice of ``data``."""
        if len(data) >= len(self.up):
            self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def span(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each slice [start, stop): equal bytes give equal hashes wherever they stand."""
        return mix((sums[stop] - sums[start]) * self.down[start] + (stop - start).astype(np.uint64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of a block: (hash, start, stop) of each, and for each text and the end the index of its first word.

        A word is a run of characters other than space and the controls 9 to 13.
        """
        inside = (data != 32) & ((data < 9) | (data > 13))
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        start[edges] = inside[edges]
        stop = inside.copy()
        stop[:-1] &= ~inside[1:]
        tails = offsets[1:][offsets[1:] > 0] - 1
        stop[tails] = inside[tails]
        starts, stops = np.flatnonzero(start), np.flatnonzero(stop) + 1
        return self.span(self.prefix(data), starts, stops), starts, stops, np.searchsorted(starts, offsets)
