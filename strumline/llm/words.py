"""Vectorised word splitting and hashing over UTF-8 bytes, for the Arrow functions.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z. In UTF-8
every byte of a non-ASCII character is at least 0x80, so bytes can be classed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
IS_WORD = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
#: Bytes that are no ASCII white space.
IS_PRINTED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_KEPT = 1 << 16  # powers kept for texts up to this many bytes


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(_BASE, _KEPT), powers(_INVERSE, _KEPT)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    all_bytes = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    for a, b in zip(ends[:-1], ends[1:]):
        yield all_bytes[a:b]


class Words:
    """The words of one text: lower-cased bytes, the words' bounds, and a hash for each.

    ``word_bytes`` tells for each byte value whether it belongs to a word."""

    def __init__(self, raw: np.ndarray, word_bytes: np.ndarray = IS_WORD):
        self.data = LOWER[raw]
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = word_bytes[raw]
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = self._hash()

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        # A word's polynomial is a difference of prefix sums, shifted back to its start.
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        up, down = (_UP, _DOWN) if n <= _KEPT else (powers(_BASE, n), powers(_INVERSE, n))
        np.cumsum(self.data * up[:n], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def runs(self, length: int) -> np.ndarray:
        """A hash for every run of ``length`` consecutive words, by its first word."""
        n = len(self) - length + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        out = np.zeros(n, dtype=np.uint64)
        for k in range(length):
            out = out * np.uint64(_BASE) + self.hashes[k : k + n]
        return mix(out)

    def phrase(self, first: int, length: int) -> bytes:
        """The run's words, joined by single spaces."""
        bounds = zip(self.starts[first : first + length], self.ends[first : first + length])
        return b" ".join(self.data[a:b].tobytes() for a, b in bounds)
