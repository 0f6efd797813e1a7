"""Vectorized word splitting and hashing over Arrow text columns, shared by the corpus operators.

A word is a run of bytes other than the ASCII blanks (space and 0x09 to 0x0D). All helpers work
on the UTF-8 bytes of a slice of rows at once, so a task works on half a megabyte of text at a time;
only a single text longer than that makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_KEYS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the offset at which each begins (nulls are empty)."""
    column = pc.fill_null(column, "").cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary())
    width = np.int32 if pa.types.is_binary(column.type) else np.int64
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_bytes`` of the column in runs of rows that hold about SLICE_BYTES each."""
    data, offsets = text_bytes(column)
    at, end = 0, len(offsets) - 1
    while at < end:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    size = 1 << max(20, int(len(data)).bit_length())
    powers, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index in ``starts`` at which each text's words begin."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (first | ~before))
    ends = np.flatnonzero(before & (first | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the bounds of each text's runs.

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    n = np.diff(bounds)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    to = np.concatenate(([0], np.cumsum(runs)))
    doc = np.repeat(np.arange(len(n)), runs)
    at = np.arange(to[-1]) - to[doc] + bounds[doc]
    left = np.minimum(n[doc], size)
    h = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for k in range(size):
        h = mix(h * np.uint64(0x94D049BB133111EB) + np.where(k < left, padded[at + k], np.uint64(k + 1)))
    return h, to
