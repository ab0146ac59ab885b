"""Numpy views of Arrow string columns, and word hashes computed over all bytes of a batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MIX = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 20  # bytes hashed at once


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the length of each value; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces begins."""
    return (np.cumsum(lengths) - lengths).astype(np.int64)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(max(n, 1), _BASE, np.uint64))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, lengths: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and the number of words of each value.

    ``letters`` maps each byte to what it counts as; 0 separates words.
    """
    data = letters[data]
    inside = data != 0
    first = np.zeros(len(data) + 1, bool)
    first[starts_of(lengths)] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(lengths), np.int64)
    word = np.cumsum(begins) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    place[~inside] = 0
    powers = _powers(int(place.max()) + 1)
    hashes = np.add.reduceat(np.where(inside, _MIX[data] * powers[place], np.uint64(0)), starts)
    before = np.concatenate([[0], np.cumsum(begins)])
    at = starts_of(lengths)
    return scramble(hashes), before[at + lengths] - before[at]


# lower-cased ASCII letters; blanks, tabs and line breaks separate
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[[32, 9, 10, 11, 12, 13]] = 0
PLAIN[0] = 1


def chunks(column: pa.Array, size: int = CHUNK) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes; a longer value is a slice of its own."""
    ends, begin = np.cumsum(column_bytes(column)[1]), 0
    while begin < len(column):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + size, "right")))
        yield column[begin:end]
        begin = end


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word sequences.

    A text of fewer words has one hash for all of them, a text without words none.
    """
    for part in chunks(column):
        words, counts = word_hashes(*column_bytes(part), PLAIN)
        windows = max(len(words) - size + 1, 0)
        powers = _powers(size)
        rolled = np.zeros(windows, np.uint64)
        for k in range(size):
            rolled += words[k : k + windows] * powers[k]
        rolled = scramble(rolled)
        for at, n in zip(starts_of(counts), counts, strict=True):
            if n >= size:
                yield np.unique(rolled[at : at + n - size + 1])
            else:
                yield scramble((words[at : at + n] * powers[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n)) if n else words[:0]
