"""Whole columns of text as numpy arrays: words, their hashes and shingles without a loop.

An Arrow string column is one run of UTF-8 bytes with offsets.  The helpers here work on
that run, a few megabytes at a time, so that a task's memory does not depend on how many
rows a batch holds.  A text longer than a part is a part of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


class Part(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def parts(column: pa.Array, limit: int = PART_BYTES, rows: int = 100_000) -> Iterator[Part]:
    """Cut a string or binary column into runs of about ``limit`` bytes and ``rows`` rows at most; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(column))
        yield Part(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finishing steps of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random number for each byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_powers: dict[str, np.ndarray] = {}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base or of its inverse, kept for parts of the usual size."""
    known = _powers.get(kind)
    if known is None or len(known) < n:
        size = max(n, PART_BYTES + 1)
        known = np.full(size, _BASE if kind == "base" else _INVERSE, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 4 * PART_BYTES:
            _powers[kind] = known
    return known[:n]


class Words(NamedTuple):
    """Words of a part in order: first and last byte (exclusive), and each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


@lru_cache(maxsize=1)
def _white() -> np.ndarray:
    white = np.zeros(256, bool)
    white[[9, 10, 11, 12, 13, 32]] = True
    return white


def words(part: Part) -> Words:
    """Runs of bytes other than ASCII white space; a word never spans two rows."""
    inside = ~_white()[part.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = part.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(part.data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def span_hashes(part: Part, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes, alike for spans that differ only in the case of A-Z."""
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum(_byte_values()[part.data] * _power("base", len(part.data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("inverse", len(part.data) + 1)[starts])


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and each row's first one.

    A row with fewer words has its whole sequence as its only shingle; one without words
    has none.
    """
    if not len(hashes):
        return hashes, np.zeros(len(rows), np.int64)
    step, counts = np.uint64(0xD6E8FEB86659FD93), np.diff(rows)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    folded = np.full(len(hashes), size, np.uint64)
    for k in range(size):
        folded = mix(folded * step + padded[k : k + len(hashes)])
    for n in range(1, size):
        if (short := rows[:-1][counts == n]).size:
            one = np.full(len(short), n, np.uint64)
            for k in range(n):
                one = mix(one * step + hashes[short + k])
            folded[short] = one
    places = np.arange(len(hashes)) - np.repeat(rows[:-1], counts)
    keep = places <= np.repeat(np.maximum(counts - size, 0), counts)
    return folded[keep], np.concatenate([[0], np.cumsum(np.where(counts, np.maximum(counts - size + 1, 1), 0))])
