"""Restoring words that were disguised by look-alike signs, gaps or repeated letters.

The disguise is seen as a noisy channel: every sign of the text may stand for
one of several letters, for nothing, or for a gap between words.  The most
likely reading under a character language model of the corpus is found with the
Viterbi algorithm.  Only words that could be disguised are decoded; for all
others the reading is certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm import words as w

# Letters for which digits and signs stand in disguised words.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "ah",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "<": "c",
}
JOINERS = " .-_*~"
SYMBOLS = 28  # a gap, a-z, any other letter
ORDER = 4


def table_of(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


IS_LETTER = table_of("abcdefghijklmnopqrstuvwxyz")
IS_LOOK_ALIKE = table_of("".join(LOOK_ALIKES))
IS_JOINER = table_of(JOINERS)
SYMBOL_OF = np.zeros(256, dtype=np.int32)
SYMBOL_OF[0x61:0x7B] = np.arange(1, 27)
SYMBOL_OF[0x80:] = 27


def symbol(character: str) -> int:
    return int(SYMBOL_OF[ord(character)]) if character < "\x80" else 27


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often every run of ORDER characters occurs in the texts, summed in Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**ORDER, dtype=np.int64)
        for batch in batches:
            for block in w.text_blocks(batch.column(0)):
                symbols = SYMBOL_OF[w.lower_ascii(block.data)]
                symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])[: len(symbols)]]
                symbols = np.concatenate([np.zeros(ORDER - 1, dtype=np.int32), symbols])
                code = np.zeros(len(symbols) - ORDER + 1, dtype=np.int32)
                for i in range(ORDER):
                    code = code * SYMBOLS + symbols[i : i + len(code)]
                total += np.bincount(code, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["run", "n"])

    counts = docs.select(text).mapInArrow(run, "run int, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(SYMBOLS**ORDER)  # the result has at most SYMBOLS**ORDER rows
    table[counts["run"].to_numpy(dtype=np.int64)] = counts["n"]
    return table


class Restorer:
    """Decodes disguised words under the character model given by ``counts``."""

    def __init__(self, counts: np.ndarray, most: int = 200_000):
        share = np.full(SYMBOLS, 1 / SYMBOLS)
        for order in range(1, ORDER + 1):  # each order falls back on the one below it
            seen = counts.reshape(-1, SYMBOLS**order).sum(axis=0).reshape(-1, SYMBOLS)
            below = np.tile(share.reshape(-1, SYMBOLS), (len(seen) // max(len(share.reshape(-1, SYMBOLS)), 1), 1))
            share = (seen + 5 * below) / (seen.sum(axis=1, keepdims=True) + 5)
        self.score = np.log(share).astype(np.float32)
        self.most = most
        self.known: dict[str, str] = {}

    def restore(self, text: str) -> str:
        """The most likely reading of one disguised word or run of single letters."""
        if text not in self.known:
            if len(self.known) >= self.most:
                self.known.clear()
            self.known[text] = self.decode(text)
        return self.known[text]

    def decode(self, text: str) -> str:
        paths = {0: (0.0, None)}
        for options in readings(text):
            reached: dict[int, tuple] = {}
            for context, (score, path) in paths.items():
                for letters, weight in options:
                    at, total = context, score + weight
                    for letter in letters:
                        code = symbol(letter)
                        total += float(self.score[at, code])
                        at = (at * SYMBOLS + code) % SYMBOLS ** (ORDER - 1)
                    if at not in reached or total > reached[at][0]:
                        reached[at] = (total, (path, letters))
            paths = reached
        _, path = max(((score + float(self.score[at, 0]), path) for at, (score, path) in paths.items()), key=lambda x: x[0])
        parts = []
        while path:
            path, letters = path
            parts.append(letters)
        return " ".join("".join(reversed(parts)).split())


def readings(text: str) -> Iterator[list[tuple[str, float]]]:
    """For each place of a text the letters it may stand for, with log probabilities."""
    single = all(len(part) == 1 for part in text.split(" "))
    i = 0
    while i < len(text):
        character, last = text[i], i
        while last + 1 < len(text) and text[last + 1] == character:
            last += 1
        alone = last == i
        while last + 2 < len(text) and text[last + 1] in JOINERS and text[last + 2] == character and character not in JOINERS:
            last += 2
        count, i = last - i + 1, last + 1
        if character in JOINERS:
            joined = 0.7 if character != " " or single else 0.01  # the gap between two short words is mostly real
            yield [("", log(joined)), (" ", log(1 - joined))] if count == 1 else [(" ", 0.0)]
        elif character in LOOK_ALIKES:
            letters = LOOK_ALIKES[character]
            options = [(letter, log(0.8 / len(letters))) for letter in letters] + [(" ", log(0.2))]
            yield from [options] * (1 if count > 2 or alone else count)
        elif not character.isalpha():
            yield [(" ", 0.0)]
        elif count > 1:
            once = 0.7 if count > 2 else 0.3 if last == 1 else 0.001  # few words begin with a doubled letter
            yield [(character, log(once)), (character * 2, log(1 - once))]
        else:
            yield [(character * count, 0.0)]


def disguised_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of what may be a disguised word.

    That is a word with a look-alike beside a letter, a doubled letter, or a
    joiner between letters; a run of single letters; and two short words that
    may be parts of one.
    """
    found = w.find_words(data, offsets)
    if not len(found.start):
        return found.start, found.end, found.start
    rows = found.rows()
    padded = np.concatenate([data, np.full(4, 0x20, dtype=np.uint8)])
    letter, alike, joiner = IS_LETTER[padded], IS_LOOK_ALIKE[padded], IS_JOINER[padded]
    n = len(data)
    after, before = letter[1 : n + 1], np.concatenate([[False], letter[: n - 1]])
    begins = np.concatenate([[True], alike[: n - 1] | (padded[: n - 1] <= 0x20)]) | before
    signs = alike[:n] & after & begins
    signs |= IS_INNER[data] & before  # marks such as ! mostly end a sentence there
    doubled = letter[:n] & (padded[:n] == padded[1 : n + 1])
    parted = before & joiner[:n] & after & (data > 0x20)
    places = np.flatnonzero(signs | doubled | parted)
    single = np.unique(np.searchsorted(found.start, places, side="right") - 1)
    size = found.end - found.start
    together = rows[1:] == rows[:-1]
    short = (size == 1) & (letter | alike)[found.start]
    edges = np.diff(np.concatenate([[False], short[1:] & short[:-1] & together, [False]]).astype(np.int8))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    first, last = first[last - first >= 2], last[last - first >= 2]
    part = (size <= FRAGMENT) & letter[found.start] & letter[found.end - 1]
    pair = np.flatnonzero(part[1:] & part[:-1] & together & (size[1:] + size[:-1] > FRAGMENT))
    return (
        np.concatenate([found.start[single], found.start[first], found.start[pair]]),
        np.concatenate([found.end[single], found.end[last], found.end[pair + 1]]),
        np.concatenate([rows[single], rows[first], rows[pair]]),
    )


FRAGMENT = 3
IS_INNER = table_of("0123456789@$")


def restored_words(data: np.ndarray, offsets: np.ndarray, restorer: Restorer) -> pa.Array:
    """For each text the words that read otherwise when restored, separated by spaces."""
    words: list[list[str]] = [[] for _ in range(len(offsets) - 1)]
    start, end, row = disguised_spans(data, offsets)
    codes, keys = pd.factorize(w.hash_spans(data, start, end))
    sample = np.zeros(len(keys), dtype=np.int64)
    sample[codes] = np.arange(len(codes))
    spans = [data[a:b].tobytes().decode("utf-8") for a, b in zip(start[sample].tolist(), end[sample].tolist())]
    restored = [restorer.restore(span) for span in spans]
    changed = np.array([own != span for own, span in zip(restored, spans)], dtype=bool)
    for i in np.flatnonzero(changed[codes]).tolist() if len(codes) else ():
        words[row[i]].append(restored[codes[i]])
    return pa.array([" ".join(x) for x in words], pa.string())
