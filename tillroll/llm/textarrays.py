"""Texts of an Arrow batch as flat numpy arrays: bytes, words and word hashes.

The Python steps of the corpus operators work on all bytes of a few hundred
texts at once, so no loop runs per word.  Slices keep the arrays of one step
small: their size follows ``SLICE_BYTES`` or one text, whichever is larger.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# Long strings of few letters can agree modulo 2**64 for every odd multiplier; from here on a digest is taken.
LONG = 256
# An odd multiplier has an inverse modulo 2**64, which makes any substring's hash position-free.
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over all bytes that is true for those in ``ranges`` (both ends included)."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Letters, digits and every byte of a character beyond ASCII; case is folded before the test.
WORD = byte_set((48, 57), (97, 122), (128, 255))
NOT_SPACE = ~byte_set((9, 13), (32, 32))
# Blocks of scripts written without spaces between words: Thai to Myanmar, Khmer, Tai scripts, Balinese,
# kana and Bopomofo, Han, Yi, Javanese, Tai Viet, and the supplements of these.
UNSPACED = [
    (0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3005, 0x3007),
    (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF),
    (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
]
APART, JOINED, ALONE = range(3)


@cache
def character_kinds() -> np.ndarray:
    """For every code point: ``APART`` from words, ``JOINED`` with its neighbours, or a word ``ALONE``."""
    kinds = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)], np.uint8)
    for low, high in UNSPACED:
        kinds[low : high + 1] *= ALONE
    return kinds


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i below n at least, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice in order; those of text i are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @cached_property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@dataclass
class Slice:
    """Rows ``row`` to ``row + len(offsets) - 1`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def substring_hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        for i in np.flatnonzero(ends - starts >= LONG):
            digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8)
            hashes[i] = int.from_bytes(digest.digest(), "little")
        return hashes

    def words(self, table: np.ndarray = WORD, fold: bool = True) -> Words:
        """Runs of the bytes in ``table``, with A-Z lower-cased first where ``fold``."""
        data = LOWER[self.data] if fold else self.data
        return self._runs(data, table[data], self.offsets[1:-1])

    def unicode_words(self) -> Words:
        """Runs of letters, marks and digits of any script, with A-Z lower-cased first.

        Every character of a script written without spaces is a word of its
        own.  The texts must be valid UTF-8.
        """
        data = LOWER[self.data]
        inside, edges = WORD[data], self.offsets[1:-1]
        high = np.flatnonzero(data >= 128)
        if len(high):
            leads = data[high] >= 0xC0
            start = high[leads]
            size = 2 + (data[start] >= 0xE0) + (data[start] >= 0xF0)
            code = data[start].astype(np.int64) & (0x7F >> size)
            for k in range(1, 4):
                longer = size > k
                code[longer] = code[longer] << 6 | data[start[longer] + k] & 0x3F
            kinds = character_kinds()[code]
            inside[high] = (kinds != APART)[np.cumsum(leads) - 1]
            alone = kinds == ALONE
            edges = np.concatenate([edges, start[alone], (start + size)[alone]])
        return self._runs(data, inside, edges)

    def _runs(self, data: np.ndarray, inside: np.ndarray, edges: np.ndarray) -> Words:
        """Runs of ``data`` where ``inside`` holds, cut at all ``edges``."""
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets), self.substring_hashes(data, starts, ends))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``most`` bytes; a null text is an empty one."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield Slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def array_lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """A list column whose row i holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


class HashSet:
    """Positions of known 64-bit hashes, with a bit table that turns most others away."""

    def __init__(self, hashes: np.ndarray):
        self.known, self.order = np.sort(hashes), np.argsort(hashes, kind="stable")
        self.maybe = np.zeros(1 << 18, bool)
        self.maybe[hashes >> np.uint64(46)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``hashes`` of the known ones, and the position of each in the original array."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(46)])
        if not len(self.known):
            return at[:0], at[:0]
        near = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        same = self.known[near] == hashes[at]
        return at[same], self.order[near[same]]


def distinct_per_text(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, value) pairs in order, with their counts; values are below 2**32."""
    pairs, counts = np.unique(text.astype(np.uint64) << np.uint64(32) | values.astype(np.uint64), return_counts=True)
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), counts
