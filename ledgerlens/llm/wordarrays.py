"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All of these are single UTF-8
bytes, so words are found on the raw bytes without decoding.  Texts are
handled in slices of about ``SLICE_BYTES`` so that memory stays flat however
many rows a batch has; only a single longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_JOIN = (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES[_LOWER]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, cached for sizes in use."""
    room = 1 << max(21, int(size - 1).bit_length())
    return _powers(base, room)[:size]


class Words(NamedTuple):
    """The words of several texts, in order."""

    data: np.ndarray     #: bytes of all texts, one after the other
    bounds: np.ndarray   #: where each text starts in ``data``, and the end
    start: np.ndarray    #: first byte of each word
    end: np.ndarray      #: byte after each word
    first: np.ndarray    #: index of each text's first word, and the number of words

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's bounds; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of about ``size`` bytes: (from, to, bytes, bounds)."""
    data, bounds = text_bytes(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        upto = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        own = bounds[row : upto + 1]
        yield row, upto, data[own[0] : own[-1]], own - own[0]
        row = upto


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = edges[edges > 0] - 1
    ends[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    return Words(data, bounds, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def word_hashes(words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``lower`` folds A-Z to a-z first."""
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[words.data]
    sums = np.empty(len(codes) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * powers(_BASE_INVERSE, len(codes) + 1)[words.start])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` items, each starting at its index."""
    total = hashes[: max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        step = np.uint64(pow(_JOIN[0], k, 1 << 64))
        total += hashes[k : len(hashes) - size + 1 + k] * step
    return mix(total + np.uint64(size))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every text's ``size``-word runs, sorted within each text.

    A text with fewer words gives its whole word sequence as one shingle, a
    text without words gives none.  Returns the hashes and each text's bounds.
    """
    n = np.diff(first)
    every = runs(hashes, size)
    out, bounds = [], np.zeros(len(n) + 1, np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if b - a >= size:
            own = np.sort(every[a : b - size + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = runs(hashes[a:b], b - a)
        else:
            own = hashes[:0]
        out.append(own)
        bounds[i + 1] = bounds[i] + len(own)
    return (np.concatenate(out) if out else hashes[:0]), bounds
