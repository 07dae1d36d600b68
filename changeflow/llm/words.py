"""Words of many texts at once, as spans of one byte buffer.

A block holds the UTF-8 bytes of several texts and the offsets at which they
start.  Words are maximal runs of bytes outside a set of ASCII separators, so
byte positions are enough and no text is turned into Python strings.  Words
and runs of words get 64-bit hashes that depend only on their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = frozenset({0x20, *range(0x09, 0x0E)})
# All ASCII characters but digits and lower-case letters.
NOT_ALPHANUMERIC = frozenset(range(0x80)) - {*range(0x30, 0x3A), *range(0x61, 0x7B)}


class Block(NamedTuple):
    """Texts ``first_row`` and on: their bytes, and where each starts (with the end)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of words, and the index of each text's first word (with the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The text to which each word belongs."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, INVERSE):
        factors = np.full(length, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``block_bytes``; null texts are empty.

    A text is never cut, so a longer one makes a longer block.
    """
    if len(texts) == 0:
        return
    column = texts.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return LOWER[data]


LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@lru_cache(maxsize=8)
def _word_bytes(separators: frozenset[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, separators: frozenset[int] = WHITE_SPACE) -> Words:
    """Find the words of a block's texts."""
    inside = _word_bytes(separators)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[:1] = False
    np.logical_and(inside[:-1], ~edge[1:-1], out=before[1:])
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = before[1:] & inside[1:]
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    powers, inverses = _powers(-(-len(data) // BLOCK_BYTES) * BLOCK_BYTES)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return scramble((sums[end] - sums[start]) * inverses[start])


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, by the index of its first word.

    Runs that cross from one text into the next are included; see ``whole_runs``.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total *= BASE
        total += hashes[i : i + count]
    return scramble(total)


def whole_runs(words: Words, width: int) -> np.ndarray:
    """The indexes at which a run of ``width`` words lies within one text."""
    count = np.maximum(np.diff(words.first) - width + 1, 0)
    return np.arange(count.sum()) + np.repeat(words.first[:-1] - (np.cumsum(count) - count), count)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... (count[0] values), then start[1], ..."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)
