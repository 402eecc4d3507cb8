"""Words and word hashes of whole Arrow text columns, computed with numpy over the UTF-8 bytes.

Texts are read in chunks of about a megabyte, so memory stays bounded by the chunk or by the longest
single text. A missing text counts as empty. Words end at ASCII separators only, so byte positions
always fall between characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _byte_set(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


#: Bytes between words: space and the control characters from tab to carriage return.
WHITESPACE = _byte_set(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Bytes between words when punctuation separates too: all ASCII except digits and letters.
NOT_ALPHANUMERIC = _byte_set(lambda b: b < 0x80 and not chr(b).isalnum())
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_LETTER_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_FACTOR))[_LOWER]


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2^64, extended as longer chunks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_FACTOR, -1, 1 << 64)
            steps = (np.full(n, factor, dtype=np.uint64) for factor in (_FACTOR, inverse))
            self.up, self.down = (np.cumprod(s, dtype=np.uint64) for s in steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """The words of consecutive rows: byte bounds within ``data`` and the row each belongs to."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_starts)

    @property
    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; words that differ only in the case of A-Z share it."""
        return self._hashes_between(self._sums(), self.starts, self.ends)

    def beginnings(self, sizes: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size in bytes, the words with whole characters up to there, and a hash of that beginning."""
        sums, after = self._sums(), np.append(self.data, np.uint8(0))
        for size in sizes:
            long_enough = np.flatnonzero(self.ends - self.starts >= size)
            ends = self.starts[long_enough] + size
            whole = after[ends] & 0xC0 != 0x80
            yield long_enough[whole], self._hashes_between(sums, ends[whole] - size, ends[whole])

    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_LETTER_CODES[self.data] * _POWERS.upto(len(sums))[0][:-1], out=sums[1:])
        return sums

    def _hashes_between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * _POWERS.upto(len(sums))[1][starts])


def text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows holding about CHUNK_BYTES, or one longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets_buffer, data_buffer = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITESPACE) -> Iterator[Words]:
    """The words of every text, chunk by chunk."""
    for first_row, data, offsets in text_chunks(texts):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        edge = inside[1:] != inside[:-1]
        starts, ends = edge & inside[1:], edge & inside[:-1]
        borders = offsets[1:-1]
        joined = borders[inside[borders] & inside[borders + 1]]
        starts[joined] = ends[joined] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        yield Words(first_row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A hash for each run of ``n`` neighbouring word hashes (one entry per first word)."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    size = len(hashes) - n + 1
    total = np.full(size, n + 1000 * seed, dtype=np.uint64)
    for k in range(n):
        total *= np.uint64(_FACTOR)
        total += hashes[k:k + size]
    return mix(total)
