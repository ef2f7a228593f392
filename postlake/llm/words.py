"""Words of a whole Arrow batch of texts as 64-bit hashes, computed with numpy over the UTF-8 bytes.

Nothing here loops over documents or words in Python: a batch is one byte array, words are cut at the
changes of a byte-class table, and a word's hash is the difference of two prefix sums.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte classes: 0 separates words; two neighbouring bytes share a word if their classes share a bit.
BLANKS = np.ones(256, np.uint8)
BLANKS[[9, 10, 11, 12, 13, 32]] = 0
#: Runs of letters, digits and non-ASCII characters, apart from runs of other signs.
WORDS_AND_SIGNS = BLANKS * 2
WORDS_AND_SIGNS[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = 1
#: Letters, digits and non-ASCII characters only.
ALPHANUMERIC = np.zeros(256, np.uint8)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of a batch, in order. ``first[d]:first[d + 1]`` are those of document ``d``."""

    hashes: np.ndarray
    start: np.ndarray  # byte positions in `data`
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # byte positions of the documents in `data`


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and where each begins; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8, size, int(offsets[0])), offsets - offsets[0]


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        out[done : 2 * done] = out[: min(done, n - done)] * step
        done *= 2
    return out[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Cuts and hashes words; keeps the tables of powers between batches."""

    def __init__(self, classes: np.ndarray = BLANKS):
        self.classes = classes
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, column: pa.Array | pa.ChunkedArray) -> Words:
        data, offsets = text_bytes(column)
        n = len(data)
        if len(self.up) < n:
            self.up, self.down = powers(_BASE, n + n // 4), powers(_INVERSE, n + n // 4)
        data = _LOWER[data]
        kind = np.zeros(n + 2, np.uint8)
        kind[1:-1] = self.classes[data]
        change = ((kind[1:] & kind[:-1]) == 0) & ((kind[1:] | kind[:-1]) > 0)
        change[offsets] = True  # words never cross documents
        at = np.flatnonzero(change)
        inside = kind[at + 1] > 0
        start = at[inside]
        end = np.append(at[1:], n)[inside]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:n], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * self.down[start]) if len(start) else np.zeros(0, np.uint64)
        return Words(hashes, start, end, np.searchsorted(start, offsets), data, offsets)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words in each document, and where each document's begin.

    A document of fewer words, but not none, has one shingle: its whole sequence.
    """
    count = np.diff(words.first)
    sums = np.zeros(len(words.hashes) + n, np.uint64)
    for i in range(min(n, len(words.hashes))):
        # a run's hash depends on the order of its words; missing words at the end count as nothing
        sums[: len(words.hashes) - i] += mix(words.hashes[i:] + np.uint64(i + 1))
    short = np.flatnonzero((count > 0) & (count < n))
    keep = np.zeros(len(words.hashes), bool)
    ends = np.zeros(len(words.hashes) + 1, np.int64)
    full = np.flatnonzero(count >= n)
    np.add.at(ends, words.first[full], 1)
    np.add.at(ends, words.first[full] + count[full] - n + 1, -1)
    keep = np.cumsum(ends[:-1]) > 0
    keep[words.first[short]] = True
    out = sums[: len(words.hashes)]
    for d in short:
        a, b = words.first[d], words.first[d + 1]
        out[a] = sum((int(mix(words.hashes[i : i + 1] + np.uint64(i - a + 1))[0]) for i in range(a, b)), int(b - a)) & _MASK
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    return mix(out[keep]), np.concatenate([[0], np.cumsum(size)])
