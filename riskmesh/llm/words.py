"""Words and their hashes for a whole Arrow column of texts at once, as NumPy arrays.

A slice of a column is one array of UTF-8 bytes plus the offsets of its texts. Word borders come
from comparing neighbouring bytes, and hashes from differences of one running sum, so no Python
code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Everything in ASCII but letters and digits.
ASCII_NON_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows, about ``SLICE_BYTES`` each.

    A text is never cut, so a longer one makes a longer slice. Null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of each longest run of bytes that are not in ``breaks``, within one text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (border[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (border[1:] | ~inside[2:])) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def rising(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)
    return rising(_BASE), rising(_BASE_INVERSE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of SplitMix64); distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, wherever the span lies."""
    n = 1 << max(19, int(len(data)).bit_length())
    powers, inverse = _powers(n)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive values, in order."""
    out = hashes[:max(0, len(hashes) - n + 1)].copy()
    for i in range(1, n):
        out = mixed(out * np.uint64(_BASE)) + hashes[i:len(out) + i]
    return mixed(out)


class WordCache:
    """Results of a slow function of single words, kept for the words that come first.

    Words repeat so often that most are looked up. ``compute`` takes a list of strings and returns
    their results. Each Python worker keeps its own cache, of at most ``entries`` words.
    """

    def __init__(self, compute: Callable[[list[str]], list], entries: int = 400_000):
        self.compute, self.entries, self.known = compute, entries, {}

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[list, np.ndarray]:
        """(results of the distinct words, which of them each word has)."""
        distinct, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        results = [self.known.get(key) for key in keys]
        missing = [i for i, result in enumerate(results) if result is None]
        words = [data[start[j]:end[j]].tobytes().decode("utf-8", "replace") for j in first[missing]]
        for i, result in zip(missing, self.compute(words) if words else [], strict=True):
            results[i] = result
            if len(self.known) < self.entries:
                self.known[keys[i]] = result
        return results, which
