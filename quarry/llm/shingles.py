"""Vectorised hashing of word shingles, for use inside Arrow map functions.

Words are hashed for a whole slice of texts at once, straight from Arrow's UTF-8 buffer:
a running sum of byte codes times powers of an odd number gives the hash of any word as
a difference of two sums. No Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 64_000  # text hashed at once, so that the arrays fit in a core's cache

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but letters and digits.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

_rng = np.random.default_rng(20240131)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
EXACT_CODES = _BYTE_CODES.copy()  # tell A-Z from a-z
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]  # folds A-Z
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WEIGHTS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class Shingled(NamedTuple):
    """One text: its row in the batch, the hashes of its shingles in text order, and the
    byte range of each word within the text."""

    row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, size), [[_BASE], [_BASE_INVERSE]], dtype=np.uint64)
    steps[:, :1] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base of running sums, and of its inverse."""
    up, down = _powers(1 << n.bit_length())
    return up[:n], down[:n]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted without repeats (several times faster than numpy's unique here)."""
    hashes = np.sort(hashes)
    keep = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
    return hashes[keep]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string or binary array into runs of rows of about ``limit`` bytes (a longer text
    makes a run of its own): first row, UTF-8 bytes, and row offsets. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes, codes: np.ndarray = _BYTE_CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start, end and row bounds of all words in the rows that ``offsets`` cut. A-Z
    count as a-z unless ``codes`` are EXACT_CODES."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | row_start))
    ends = np.flatnonzero(before & (~inside | row_start))
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingled(texts: pa.Array, size: int = 5, separators: bytes = WHITESPACE) -> Iterator[Shingled]:
    """Hash the shingles of ``size`` words of every text. A text of fewer words has one
    shingle, its whole word sequence; a text without words has none."""
    for first, data, offsets in slices(texts):
        hashes, starts, ends, bounds = words(data, offsets, separators)
        rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for j in range(size):
            rolled += hashes[j:j + len(rolled)] * _WEIGHTS[j]
        rolled = mix(rolled)
        for i in range(len(offsets) - 1):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= size:
                found = rolled[a:b - size + 1]
            elif b > a:
                short = (hashes[a:b] * _WEIGHTS[:b - a]).sum(dtype=np.uint64)
                found = mix(np.array([short], np.uint64) + np.uint64(b - a))
            else:
                found = rolled[:0]
            yield Shingled(first + i, found, starts[a:b] - offsets[i], ends[a:b] - offsets[i])
