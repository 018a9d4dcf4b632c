"""Hashing words and word shingles of whole Arrow text columns, without a Python string per word.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Lower-cased byte, or 0 for bytes that separate words.
LETTER = np.zeros(256, np.uint8)
for _b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    LETTER[_b] = _b
LETTER[65:91] = LETTER[97:123]
_BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value of each byte."""

    inside: np.ndarray
    values: np.ndarray


LETTERS = Alphabet(LETTER != 0, _BYTE_VALUE[LETTER])
#: Everything but ASCII white space belongs to words.
_LOWER = np.arange(256)
_LOWER[65:91] += 32
UNSPACED = Alphabet(~np.isin(_LOWER, [*range(9, 14), 32]), _BYTE_VALUE[_LOWER])


class TextBlock(NamedTuple):
    """Rows ``first .. first + len(offsets) - 1`` of a column; row i is data[offsets[i]:offsets[i+1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class WordBlock(NamedTuple):
    """Word hashes of a block; row i has the words rows[i]:rows[i+1], which start at byte ``starts``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The UTF-8 bytes of a text column in runs of whole rows of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield TextBlock(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n + 1:
        size = 2 * n + 1
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(block: TextBlock, alphabet: Alphabet = LETTERS) -> WordBlock:
    """A 64-bit hash of each word of each row, by prefix sums of a polynomial over the bytes."""
    n = len(block.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = alphabet.inside[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = ~inside
    ends[0] = False
    ends[1:] &= inside[:-1]
    cuts = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    begins[cuts] = inside[cuts]
    ends[cuts] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = _power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(alphabet.values[block.data] * power[:n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * inverse[starts])
    return WordBlock(hashes, np.searchsorted(starts, block.offsets), starts)


def gram_hashes(words: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, by their first word, and whether each lies within its row.

    The second array is true at word i when words i .. i+size-1 all belong to one row.
    """
    n = len(words.hashes)
    if n < size:
        return np.zeros(n, np.uint64), np.zeros(n, bool)
    total = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        total += words.hashes[k : n - size + 1 + k] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    out, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
    out[: n - size + 1] = mix(total)
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    whole[: n - size + 1] = row[size - 1 :] == row[: n - size + 1]
    return out, whole


class Places:
    """Finds where values stand in an array of different values, by hashing."""

    def __init__(self, values: np.ndarray) -> None:
        self.values, self.levels = np.append(values, -1).astype(np.int64), []
        left = np.arange(len(values))
        while len(left):
            shift = np.uint64(64 - max(4, int(8 * len(left)).bit_length()))
            slots = np.full(1 << 64 - int(shift), len(values), np.int32)
            where = self._slot(values[left], shift)
            slots[where] = left
            self.levels.append((shift, slots))
            left = left[slots[where] != left]

    @staticmethod
    def _slot(values: np.ndarray, shift: np.uint64) -> np.ndarray:
        return ((values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each value; the number of values, if it isn't there."""
        out = np.full(len(wanted), len(self.values) - 1, np.int64)
        rest = None
        for shift, slots in self.levels:
            sought = wanted if rest is None else wanted[rest]
            place = slots[self._slot(sought, shift)]
            hit = self.values[place] == sought
            if rest is None:
                out = np.where(hit, place, out)
                rest = np.flatnonzero(~hit)
            else:
                out[rest[hit]] = place[hit]
                rest = rest[~hit]
        return out
