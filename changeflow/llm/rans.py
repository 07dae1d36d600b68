"""Static range asymmetric numeral system over token ids.

All data shares one frequency table.  Ids are cut into segments that decode on
their own, and each segment interleaves LANES coder states, so one array
operation advances all states of all segments by one id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANES = 256
SEGMENT = 256 * LANES
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
LIMIT = np.uint64(63 - SCALE_BITS)


class Table:
    """Frequencies of ids, scaled to a sum of 2**20; each id keeps at least one part."""

    def __init__(self, counts: np.ndarray):
        total = 1 << SCALE_BITS
        if len(counts) > total // 2:
            raise ValueError(f"{len(counts)} ids do not fit a table of {total} parts")
        counts = np.asarray(counts, dtype=np.float64)
        parts = np.floor(counts / max(counts.sum(), 1) * (total - len(counts))).astype(np.int64) + 1
        parts[np.argmax(parts)] += total - parts.sum()
        self.size = parts.astype(np.uint64)
        self.start = (np.cumsum(parts) - parts).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(parts), dtype=np.int32), parts)
        self.filler = int(np.argmax(parts))


class Segment(NamedTuple):
    """A decodable piece: its number of ids, the lanes' states before the first id, and its words."""

    count: int
    states: np.ndarray
    words: np.ndarray


def cut(ids: np.ndarray) -> list[np.ndarray]:
    return [ids[i : i + SEGMENT] for i in range(0, len(ids), SEGMENT)]


def steps_of(counts: np.ndarray) -> np.ndarray:
    return -(-counts // LANES)


def encode(parts: list[np.ndarray], table: Table) -> list[Segment]:
    """Encode arrays of at most SEGMENT ids each."""
    if not parts:
        return []
    counts = np.array([len(part) for part in parts])
    order = np.argsort(-counts, kind="stable")
    steps = steps_of(counts[order])
    grid = np.full((len(parts), int(steps[0]) * LANES), table.filler, dtype=np.int32)
    for row, i in enumerate(order):
        grid[row, : counts[i]] = parts[i]
    grid = np.ascontiguousarray(grid.reshape(len(parts), -1, LANES).transpose(1, 0, 2))
    states = np.full(len(parts) * LANES, LOW, dtype=np.uint64)
    words, owners = [], []
    for t in range(len(grid) - 1, -1, -1):
        live = int(np.searchsorted(-steps, -t, side="left"))
        ids = grid[t, :live].ravel()
        x, size = states[: live * LANES], table.size[ids]
        full = np.flatnonzero(x >= size << LIMIT)
        words.append(x[full].astype(np.uint32))
        owners.append((full // LANES).astype(np.int32))
        x[full] >>= WORD
        turns = x // size
        x += turns * (np.uint64(1 << SCALE_BITS) - size) + table.start[ids]
    words, owners = np.concatenate(words[::-1]), np.concatenate(owners[::-1])
    words = words[np.argsort(owners, kind="stable")]
    ends = np.cumsum(np.bincount(owners, minlength=len(parts)))
    found: list[Segment | None] = [None] * len(parts)
    for row, i in enumerate(order):
        start = ends[row - 1] if row else 0
        found[i] = Segment(int(counts[i]), states[row * LANES : (row + 1) * LANES], words[start : ends[row]])
    return found


def decode(segments: list[Segment], table: Table) -> list[np.ndarray]:
    """The ids of each segment."""
    if not segments:
        return []
    counts = np.array([segment.count for segment in segments])
    order = np.argsort(-counts, kind="stable")
    steps = steps_of(counts[order])
    states = np.concatenate([segments[i].states for i in order]).astype(np.uint64)
    words = np.concatenate([segments[i].words for i in order]).astype(np.uint64)
    sizes = np.array([len(segments[i].words) for i in order])
    next_word = np.cumsum(sizes) - sizes
    out = np.empty((int(steps[0]), len(segments), LANES), dtype=np.int32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for t in range(len(out)):
        live = int(np.searchsorted(-steps, -t, side="left"))
        x = states[: live * LANES]
        slot = x & mask
        ids = table.symbol[slot]
        out[t, :live] = ids.reshape(live, LANES)
        x >>= SCALE
        x *= table.size[ids]
        x += slot - table.start[ids]
        empty = np.flatnonzero(x < LOW)
        owner = empty // LANES
        taken = np.bincount(owner, minlength=live)
        place = np.arange(len(empty)) + np.repeat(next_word[:live] - (np.cumsum(taken) - taken), taken)
        x[empty] = x[empty] << WORD | words[place]
        next_word[:live] += taken
    found: list[np.ndarray | None] = [None] * len(segments)
    for row, i in enumerate(order):
        found[i] = out[: steps[row], row].ravel()[: counts[i]]
    return found
