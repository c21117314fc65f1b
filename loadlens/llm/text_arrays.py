"""Numpy views of the text in Arrow batches, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAPS = np.zeros(256, bool)
WORD_GAPS[[9, 10, 11, 12, 13, 32]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(column: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a binary column into runs of rows holding about ``limit`` bytes.

    Yields the first row, the byte offsets of the run's rows (one more than rows)
    and the bytes.  A longer text forms a run of its own; it is never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1]
        yield first, own - own[0], data[own[0]:own[-1]]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the row that holds it."""
    word = ~WORD_GAPS[data]
    change = np.zeros(len(data) + 1, bool)  # a word may start or end at each of these bytes
    if len(data):
        change[1:-1] = word[1:] != word[:-1]
        change[0], change[-1] = word[0], word[-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = np.unique(cuts[word[cuts] & word[cuts - 1]]) if len(cuts) else cuts  # words that touch across rows
    edges = np.sort(np.concatenate([np.flatnonzero(change), cuts, cuts]))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value (the finishing steps of splitmix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64


_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, 1 << 20), np.uint64(base))
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


class SpanHashes:
    """Karp-Rabin hashes of any byte spans of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self._unpower = _power(pow(_BASE, -1, 1 << 64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._unpower[starts] + (ends - starts).astype(np.uint64))


def window_minima(values: np.ndarray, width: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of ``width`` values by the position of their smallest value.

    ``ends`` holds for every value the end of its row; windows don't cross rows.
    Returns position, first and last window start of each group.  The positions
    are the nodes of the values' Cartesian tree whose subtrees hold a window.
    Among equal values the leftmost counts, so equal windows agree on the place.
    """
    n = len(values)
    if n < width:
        return (np.zeros(0, np.int64),) * 3
    low = np.uint64(0xFFFFFFFF)
    least, span = (values & ~low) | np.arange(n, dtype=np.uint64), 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n - width + 1], least[width - span:][:n - width + 1])
    starts = np.flatnonzero(ends[:n - width + 1] - np.arange(n - width + 1) >= width)
    at = (least[starts] & low).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return at[first], starts[first], starts[np.append(first[1:], len(at)) - 1] if len(at) else starts
