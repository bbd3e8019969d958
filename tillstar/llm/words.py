"""Vectorised words and rolling hashes over Arrow text columns.

The functions work on chunks of whole documents. A chunk is the concatenated UTF-8 bytes of some rows with
their offsets, so one numpy call handles thousands of documents and memory stays bounded by the chunk size
(or by one document, when a single one is longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2^64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (multiply and shift rounds), keeping distinct values distinct."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_class(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Bytes of words that end at ASCII white space only.
SPACED = _byte_class(b" \t\n\v\f\r")
#: Bytes of words made of ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = _byte_class(bytes(i for i in range(128) if not chr(i).isalnum()))
_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_HASH = _BYTE_HASH.copy()
_LOWER_HASH[65:91] = _BYTE_HASH[97:123]

_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least n of each; kept for the next chunk."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base & (2**64 - 1), dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class Chunk:
    """Words of some whole documents: rows ``first`` to ``stop`` of a batch."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int, is_word: np.ndarray):
        self.first, self.stop, self.data = first, first + len(bounds) - 1, data
        mask = is_word[data]
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[bounds] = True  # a word never runs on into the next document
        opens, closes = mask.copy(), mask.copy()
        opens[1:] &= ~mask[:-1] | begins[1:-1]
        closes[:-1] &= ~mask[1:] | begins[1:-1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        #: Words before each document; document i has the words from offsets[i] to offsets[i + 1].
        self.offsets = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.offsets)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        power, inverse = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER_HASH if lower else _BYTE_HASH)[self.data] * power[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


class Rolling:
    """Hashes of any runs of consecutive words, each from two prefix sums."""

    def __init__(self, hashes: np.ndarray):
        power, self._inverse = _power_tables(len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * power[: len(hashes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hash of the run of ``lengths`` words from each start."""
        run = (self._sums[starts + lengths] - self._sums[starts]) * self._inverse[starts]
        return mix(run + np.uint64(_BASE) * np.asarray(lengths, dtype=np.uint64))


def window_starts(chunk: Chunk, length: int) -> np.ndarray:
    """Word indices at which a window of ``length`` words fits into its document."""
    fits = np.maximum(chunk.counts - length + 1, 0)
    first = np.repeat(chunk.offsets[:-1] - (np.cumsum(fits) - fits), fits)
    return first + np.arange(len(first))


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the index of the least (by its upper 32 bits; the first of equals)."""
    keys = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < width:
        keys = np.minimum(keys[: len(keys) - (width - span)], keys[width - span :])
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def chunks(column: pa.Array, is_word: np.ndarray = SPACED, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text column into chunks of at most ``limit`` bytes, or of one longer document; null reads as empty."""
    for first, bounds, data in byte_chunks(column, limit):
        yield Chunk(data, bounds, first, is_word)


def byte_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, document bounds and bytes of each chunk of a text column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, bounds[row : stop + 1] - bounds[row], data[bounds[row] : bounds[stop]]
        row = stop
