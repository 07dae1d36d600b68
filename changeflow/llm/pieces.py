"""Token ids of text pieces, each distinct piece encoded once.

Texts repeat their words, so an encoder only sees the pieces that it has not
met before.  The ids of all pieces are then gathered from one flat array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd

from changeflow.llm.words import hash_spans, ranges

LONG_PIECE = 256


def piece_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit keys of byte spans; long spans get theirs from a cryptographic hash."""
    keys = hash_spans(data, start, end)
    for i in np.flatnonzero(end - start > LONG_PIECE):
        digest = hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest()
        keys[i] = int.from_bytes(digest, "little")
    return keys


class PieceCache:
    """Ids of the pieces met so far, for at most ``most`` pieces; beyond it starts anew.

    ``encode`` gets the bytes of new pieces, one after the other, with their
    lengths, and returns their ids, one after the other, with their counts.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], most: int = 1 << 20):
        self.encode = encode
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)  # in ascending order, each with its slot
        self.slots = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.used = 0
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)

    def __getstate__(self):
        return {"encode": self.encode, "most": self.most}

    def __setstate__(self, state):
        self.__init__(**state)

    def lookup(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and the number of ids of each piece."""
        if not len(start):
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        codes, keys = pd.factorize(piece_keys(data, start, end))
        if len(self.slots) + len(keys) > self.most:
            self.clear()
        near = np.searchsorted(self.keys, keys)
        known = np.flatnonzero(near < len(self.keys))
        known = known[self.keys[near[known]] == keys[known]]
        slots = np.full(len(keys), -1, dtype=np.int64)
        slots[known] = self.slots[near[known]]
        fresh = np.flatnonzero(slots < 0)
        if len(fresh):
            sample = np.empty(len(keys), dtype=np.int64)
            sample[codes[::-1]] = np.arange(len(codes))[::-1]
            at = sample[fresh]
            lengths = end[at] - start[at]
            ids, count = self.encode(data[ranges(start[at], lengths)], lengths)
            slots[fresh] = len(self.slots) + np.arange(len(fresh))
            self.add(keys[fresh], ids, count)
        counts = self.count[slots][codes]
        return self.ids[ranges(self.first[slots][codes], counts)], counts

    def add(self, keys: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        order = np.argsort(keys)
        places = np.searchsorted(self.keys, keys[order])
        self.slots = np.insert(self.slots, places, len(self.slots) + order)
        self.keys = np.insert(self.keys, places, keys[order])
        self.first = np.concatenate([self.first, self.used + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
