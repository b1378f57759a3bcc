"""Words of Arrow text columns, found and hashed with array operations on the UTF-8 bytes.

Separators are ASCII bytes only, so a word boundary in bytes is a word boundary in characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

#: Bytes that end a word: blank and the control characters from tab to carriage return.
BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])

#: Lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of several texts in one row: word i covers bytes start[i]:end[i]; text t has words first[t]:first[t + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts and ends in it. A null is an empty text."""
    column = pc.fill_null(column.cast(pa.binary()), b"")
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[ends[0] : ends[-1]] if held else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about `size` bytes of text each (or one longer text), with their bytes and offsets."""
    for batch in batches:
        data, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
            yield batch.slice(row, stop - row), data[at[row] : at[stop]], at[row : stop + 1] - at[row]
            row = stop


def find_words(data: np.ndarray, at: np.ndarray, separators: np.ndarray = BLANKS) -> Words:
    """Maximal runs of bytes that are no separators; no word reaches over the end of its text."""
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


@lru_cache(maxsize=4)
def _powers(size: int, radix: int) -> np.ndarray:
    out = np.full(size, radix, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def prefix_hashes(items: np.ndarray) -> np.ndarray:
    """Running polynomial hash (mod 2**64) of bytes or of 64-bit hashes: one entry before each item and one after the last."""
    codes = _BYTE_CODES[items] if items.dtype == np.uint8 else items
    out = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(codes * _powers(max(CHUNK_BYTES, len(items)) + 1, _RADIX)[: len(items)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the items start:end, the same wherever they stand."""
    size = max(CHUNK_BYTES, len(prefix) - 1) + 1
    return mixed((prefix[end] - prefix[start]) * _powers(size, _RADIX_INVERSE)[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
