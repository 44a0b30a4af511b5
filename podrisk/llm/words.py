"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. The functions here run inside Spark tasks on small
slices of an Arrow batch, so their memory is bounded by the slice, or by the
longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 12

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False

# Odd multipliers, so that powers can be divided out again modulo 2^64.
_BYTE_BASE = 0x9E3779B97F4A7C15
WINDOW_BASES = (0xD1342543DE82EF95, 0x2545F4914F6CDD1D)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """``data``: bytes of all texts; word ``i`` is ``data[start[i]:end[i]]``;
    text ``t`` has the words ``first[t]`` up to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Pieces of about ``limit`` bytes and at most ``SLICE_TEXTS`` texts, nulls as empty texts.

    Each comes with the row that it begins at.
    """
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        done = sizes[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        stop = min(stop, begin + SLICE_TEXTS)
        yield begin, texts.slice(begin, stop - begin)
        begin = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and the offsets of its texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    data, offsets = buffers(texts)
    inside = _IS_WORD[data]
    # A text's first byte never continues the word before it.
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2^64 for ``i < n``."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        up = np.full(size, base, dtype=np.uint64)
        down = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        _powers[base] = np.cumprod(up), np.cumprod(down)
    up, down = _powers[base]
    return up[:n], down[:n]


def _range_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each ``values[start:end]``, the same wherever the range lies."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return (total[end] - total[start]) * down[start]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = np.empty(len(words.start), dtype=np.uint64)
    begin = 0
    while begin < len(out):
        low = words.start[begin]
        stop = max(begin + 1, int(np.searchsorted(words.end, low + SLICE_BYTES, side="right")))
        high = words.end[stop - 1]
        values = _BYTE_VALUES[words.data[low:high]]
        start, end = words.start[begin:stop] - low, words.end[begin:stop] - low
        out[begin:stop] = _range_hash(values, start, end, _BYTE_BASE)
        begin = stop
    return mix(out + (words.end - words.start).astype(np.uint64))


def window_starts(words: Words, size: int) -> np.ndarray:
    """The first word of every run of ``size`` words that lies in one text."""
    room = np.diff(words.first) - size + 1
    keep = np.zeros(len(words.start) + 1, dtype=np.int64)
    has = room > 0
    np.add.at(keep, words.first[:-1][has], 1)
    np.add.at(keep, words.first[:-1][has] + room[has], -1)
    return np.flatnonzero(np.cumsum(keep)[:-1] > 0)


def hash_windows(hashes: np.ndarray, starts: np.ndarray, size: int, way: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each start; ``way`` 0 and 1 are independent."""
    return mix(_range_hash(hashes, starts, starts + size, WINDOW_BASES[way]))


def text_of(words: Words, index: np.ndarray) -> np.ndarray:
    """The text that each of the given words belongs to."""
    return np.searchsorted(words.first, index, side="right") - 1
