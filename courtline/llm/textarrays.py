"""Whole Arrow columns of text as numpy arrays: words, fingerprints of any
span, and the minimisers that pick the same spots in equal passages.

A word is a run of bytes other than space and the control characters 9-13.
Fingerprints are 64-bit polynomial hashes with random byte values, so the
fingerprint of a span comes from two prefix sums; two different spans share
one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n``."""
    if len(_tables[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            powers = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            powers[0] = 1
            _tables[i] = np.multiply.accumulate(powers)
    return _tables[0], _tables[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the fingerprint of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans ``[start, end)``, whatever their position."""
    return mix((sums[end] - sums[start]) * _powers(len(sums))[1][start])


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[data])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


@dataclass
class Texts:
    """Some rows of a text column: their bytes end to end, and where each
    row starts and ends. A missing text has no bytes."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


@dataclass
class Words:
    """The words of ``Texts``: byte spans, and each row's range of words."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def texts(column: pa.Array | pa.ChunkedArray, limit: int = 1 << 19) -> Iterator[Texts]:
    """The column in pieces of whole rows with about ``limit`` bytes each
    (one longer row is a piece of its own), so that work arrays stay small."""
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_binary())
        if not len(chunk):
            continue
        if chunk.null_count:
            chunk = chunk.fill_null(b"")
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        raw = chunk.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(chunk):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
            yield Texts(first + i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            i = j
        first += len(chunk)


def words(t: Texts) -> Words:
    solid = np.zeros(len(t.data) + 2, np.int8)
    solid[1:-1] = ~_SPACE[t.data]
    step = np.diff(solid)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # a word running over the end of one row into the next is two words
    inner = np.unique(t.bounds[1:-1])
    inner = inner[(inner > 0) & (inner < len(t.data))]
    cut = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]
    if len(cut):
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    return Words(start, end, np.searchsorted(start, t.bounds))


def word_hashes(t: Texts, w: Words, lower: bool = False) -> np.ndarray:
    return span_hash(byte_sums(lower_ascii(t.data) if lower else t.data), w.start, w.end)


def minimisers(scores: np.ndarray, width: int) -> np.ndarray:
    """For each position, that of the least score among the next ``width``
    (the first, if several). Equal stretches pick equal spots."""
    n = len(scores)
    if n < width:
        return np.zeros(0, np.int64)
    half = np.uint64(32)
    low = (scores >> half << half) | np.arange(n, dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Every position from which ``length`` items lie in one row."""
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - sizes), sizes)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a window ``[start, start + length)``."""
    step = np.bincount(starts, minlength=size + 1)[: size + 1].astype(np.int64)
    step[length:] -= np.bincount(starts, minlength=size + 1)[: size + 1 - length] if size + 1 > length else 0
    return np.cumsum(step)[:size] > 0


def member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    at = np.searchsorted(among, values)
    at[at == len(among)] = 0
    return among[at] == values
