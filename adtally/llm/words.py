"""Words of whole text columns as 64-bit hashes, computed with numpy on Arrow buffers.

A word is a maximal run of bytes that are not separators, with A-Z read as
a-z.  Its hash is a polynomial over a random value per byte, taken from
running sums over the whole buffer, so the cost is a few vector operations
per byte and no Python work per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Space and the control characters from tab to carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

# Text bytes handled at once; a longer text is handled alone.
GROUP_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class Words(NamedTuple):
    """Words of the rows first..first+rows of a batch, in order."""

    first: int
    rows: int
    hashes: np.ndarray   # uint64, one per word
    bounds: np.ndarray   # row i of the group owns words bounds[i]:bounds[i+1]
    starts: np.ndarray   # byte range of each word in `data`
    ends: np.ndarray
    data: np.ndarray     # uint8
    text_bytes: np.ndarray  # byte offsets of the rows in `data`, rows + 1 of them


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def byte_values(exact: bool = False) -> np.ndarray:
    """A fixed random 64-bit value per byte; upper-case letters share their lower-case value unless `exact`."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if not exact:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        size = max(n, GROUP_BYTES) + 1
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * GROUP_BYTES:
            _powers[int(base)] = table
    return table[:n]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_groups(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about GROUP_BYTES: first row, rows, bytes, row offsets."""
    data, offsets = text_buffer(column)
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last - first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=4)
def _word_bytes(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def word_groups(column: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE, exact: bool = False) -> Iterator[Words]:
    """The words of every row of a text column, in groups of whole rows; with `exact`, case counts."""
    for first, rows, data, offsets in text_groups(column):
        if not len(data):
            none = np.zeros(0, np.int64)
            yield Words(first, rows, none.astype(np.uint64), np.zeros(rows + 1, np.int64), none, none, data, offsets)
            continue
        inside = _word_bytes(separators)[data]
        before = np.empty(len(data) + 1, bool)
        before[0], before[1:] = False, inside
        after = before[1:].copy()
        after[:-1], after[-1] = inside[1:], False
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges] = False           # a word never spans two rows
        after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.empty(len(data) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(byte_values(exact)[data] * _power_table(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts]
        yield Words(first, rows, mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets),
                    starts, ends, data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and their bounds by row.

    A row with fewer words, but at least one, has its whole word sequence as
    its only shingle; a row without words has none.
    """
    counts = np.diff(words.bounds)
    own = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(own)])
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), bounds
    joined = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        joined[:n - i] = mix(joined[:n - i] + words.hashes[i:])
    position = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], own)
    out = joined[position]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, np.uint64)
        for h in words.hashes[words.bounds[row]:words.bounds[row + 1]]:
            value = mix(value + h)
        out[bounds[row]] = value[0] ^ np.uint64(counts[row])
    return out, bounds


def sequence_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per row of its whole word sequence; 0 without words."""
    counts = np.diff(words.bounds)
    if not len(words.hashes):
        return np.zeros(words.rows, np.uint64)
    place = (np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], counts)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + place * _BASE), dtype=np.uint64)])
    out = mix((sums[words.bounds[1:]] - sums[words.bounds[:-1]]) ^ counts.astype(np.uint64))
    return np.where(counts > 0, np.where(out == 0, np.uint64(1), out), np.uint64(0))


def run_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run of words starts[i]:ends[i]."""
    n = len(words.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _power_table(_BASE, n), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))
