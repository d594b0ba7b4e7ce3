"""Word shingles of whole Arrow columns of texts, hashed with numpy and without a Python step per word.

Words are runs of non-blank bytes after lower-casing A-Z.  A text's set holds the 64-bit hashes of its distinct
runs of ``width`` words; a text with fewer words has one element, the hash of all its words; one without words
has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes of text hashed at once; the temporary arrays take about forty times as much memory.
CHUNK_BYTES = 1 << 21


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers; each salt gives another one."""
    x = x + np.uint64((salt * 2 + 1) * BASE & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that lie back to back in ``data``, and each text's first word (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = powers(1 << int(len(data)).bit_length())
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = ~blank
    ends = begins.copy()
    begins[1:] &= blank[:-1] | edge[1:-1]
    ends[:-1] &= blank[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[begins]) * down[begins]), np.searchsorted(begins, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted shingle set of each text."""
    words, first = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs ^ words[k: k + len(runs)])
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(runs[a: b - width + 1])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for k in range(a, b):
                whole = mix(whole ^ words[k: k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def text_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted shingle set of each value of a string column without nulls, a few megabytes at a time."""
    wide = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and offsets[-1] else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield from shingle_sets(data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at], width)
        at = to
