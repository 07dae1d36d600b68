"""Finding licence texts in documents by patience alignment.

Words that occur once in the text and once in the template anchor the
alignment.  The longest run of anchors in the same order is kept, and the gaps
between them are aligned in the same way.  The share of template words that
find their place is the coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changeflow.llm import words as w
from changeflow.llm.batches import map_texts
from changeflow.llm.license_texts import LICENSES, TELLING
from changeflow.sources.tables import read_table

# Words that, put into a notice, make it the notice of another licence.
CHANGING = (
    "nc nd sa non noncommercial commercial sharealike share alike noderivs noderivatives derivative lesser library affero documentation"
)
FOUND = "licenses array<struct<name:string,coverage:double,first_word:int,n_words:int>>"


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Matched places (in text, in template), in order.

    Words next to an anchor match as far as both sides agree.  The ends of the
    text itself prove nothing, so they only count where there is no anchor.
    """
    matched = []
    gaps = [(-1, len(text), -1, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        anchors = unique_pairs(text[a + 1 : b], template[c + 1 : d])
        after, before = a >= 0 or not anchors, b < len(text) or not anchors
        while after and a + 1 < b and c + 1 < d and text[a + 1] == template[c + 1]:
            a, c = a + 1, c + 1
            matched.append((a, c))
        while before and a + 1 < b and c + 1 < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        anchors = longest_ordered(unique_pairs(text[a + 1 : b], template[c + 1 : d]))
        if anchors:
            edges = [(a, c), *((a + 1 + i, c + 1 + j) for i, j in anchors), (b, d)]
            matched += edges[1:-1]
            gaps += [(i, k, j, n) for (i, j), (k, n) in zip(edges[:-1], edges[1:], strict=True) if i + 1 < k and j + 1 < n]
    return sorted(matched)


def unique_pairs(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Places of the words that occur once on each side, in the order of the text."""
    here, there = Counter(text), Counter(template)
    places = {word: j for j, word in enumerate(template) if there[word] == 1}
    return [(i, places[word]) for i, word in enumerate(text) if here[word] == 1 and word in places]


def longest_ordered(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence in which the template places rise too."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [j]
        at[pile : pile + 1] = [k]
    found, k = [], at[-1] if at else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


class Template(NamedTuple):
    """A template as word numbers: the words that must align, how often each word occurs, and how many must align."""

    name: str
    words: list[int]
    telling: frozenset[int]
    times: np.ndarray
    least: int

    def held(self, text: np.ndarray, size: int) -> np.ndarray:
        """For each place of a text, how many template words the ``size`` words from there on hold in any order."""
        at = np.flatnonzero(self.times[text])
        at = at[np.argsort(text[at], kind="stable")]
        word, index = text[at], np.arange(len(at))
        # A word counts unless the window has as many of its kind before it as the template has in all.
        earlier = index - self.times[word]
        full = (earlier >= 0) & (word[earlier] == word)
        first = np.maximum(np.where(full, at[earlier] + 1, 0), at - size + 1)
        change = np.bincount(np.maximum(first, 0), minlength=len(text) + 1) - np.bincount(at + 1, minlength=len(text) + 1)
        return np.cumsum(change)[:-1]

    def find(self, text: np.ndarray, changing: frozenset[int]) -> Iterator[tuple[int, int, int]]:
        """First word, end and number of aligned words of each place where the template is found."""
        size, after = len(self.words) + len(self.words) // 3 + 2, 0
        held = self.held(text, size)
        likely = np.flatnonzero(held >= self.least)
        while (k := int(np.searchsorted(likely, after))) < len(likely):
            near = likely[k : np.searchsorted(likely, likely[k] + size - self.least, side="right")]
            best = near[held[near] == held[near].max()]
            windows = [(begin, align(text[begin : begin + size].tolist(), self.words)) for begin in {int(best[0]), int(best[-1])}]
            begin, matched = max(windows, key=lambda x: (len(x[1]), -x[0]))
            if len(matched) >= self.least and self.is_meant(text[begin:], matched, changing):
                low, after = begin + matched[0][0], begin + matched[-1][0] + 1
                yield low, after, len(matched)
            else:  # a window has room for a third more words, so small steps miss nothing
                after = int(best[-1]) + 1 + len(self.words) // 16

    def is_meant(self, text: np.ndarray, matched: list[tuple[int, int]], changing: frozenset[int]) -> bool:
        """Whether all telling words align, and no word between them changes which licence is meant."""
        if not self.telling:
            return True
        places = {i for i, _ in matched}
        between = {int(text[i]) for i in range(matched[0][0], matched[-1][0]) if i not in places}
        return self.telling <= {self.words[j] for _, j in matched} and not between & changing


class Templates:
    """Templates over one numbering of their words."""

    def __init__(self, texts: Mapping[str, str], telling: Mapping[str, str], coverage: float):
        numbers: dict[int, int] = {}

        def numbered(text: str) -> list[int]:
            block = next(w.text_blocks(pa.array([text])))
            data = w.lower_ascii(block.data)
            found = w.find_words(data, block.offsets, w.NOT_ALPHANUMERIC)
            return [numbers.setdefault(x, len(numbers)) for x in w.hash_spans(data, found.start, found.end).tolist()]

        self.changing = frozenset(numbered(CHANGING))
        parts = [(name, numbered(text), frozenset(numbered(telling.get(name, "")))) for name, text in texts.items()]
        self.templates = []
        for name, own, needed in parts:
            if own:
                times = np.bincount(own, minlength=len(numbers) + 1)  # the last stands for all other words
                self.templates.append(Template(name, own, needed, times, max(ceil(coverage * len(own) - 1e-9), 1)))
        self.known = np.array(sorted(numbers), dtype=np.uint64)
        self.number = np.array([numbers[x] for x in self.known.tolist()], dtype=np.int64)

    def numbers_of(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.number[at], -1)

    def scan(self, numbers: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, dict]]:
        """Texts and the licences found in them; ``first`` has the first word of each text.

        Where templates overlap, the one with the most aligned words counts.
        """
        order = np.argsort(numbers, kind="stable")
        starts = np.searchsorted(numbers[order], np.arange(len(self.number) + 1))
        row_of = np.repeat(np.arange(len(first) - 1), np.diff(first))[order]
        found: dict[int, list] = {}
        for template in self.templates:
            if template.telling:
                having = [row_of[starts[word] : starts[word + 1]] for word in template.telling]
                having.sort(key=len)
                rows = np.unique(having[0])
                for other in having[1:]:
                    rows = rows[np.isin(rows, other)] if len(rows) else rows
            else:
                total = np.concatenate([[0], np.cumsum(template.times[numbers] > 0)])[first]
                rows = np.flatnonzero(np.diff(total) >= template.least)
            for row in rows.tolist():
                for low, high, aligned in template.find(numbers[first[row] : first[row + 1]], self.changing):
                    found.setdefault(row, []).append((-aligned, -aligned / len(template.words), template.name, low, high))
        for row, places in found.items():
            taken: list[tuple[int, int]] = []
            for aligned, coverage, name, low, high in sorted(places):
                if all(high <= a or b <= low for a, b in taken):
                    taken.append((low, high))
                    yield row, {"name": name, "coverage": -coverage, "first_word": low, "n_words": high - low}


def find_licenses(
    docs: DataFrame,
    licenses: Mapping[str, str] = LICENSES,
    coverage: float = 0.8,
    text: str = "text",
    keep: list[str] | None = None,
    telling: Mapping[str, str] = TELLING,
) -> DataFrame:
    """Add ``licenses``: every place where at least the share ``coverage`` of a template's words aligns.

    Templates named in ``telling`` are only found where all the words given there
    align, so a notice is not taken for that of another licence or version.  Of
    templates that overlap in a text, the one with the most aligned words counts.
    Each has the template's name, its coverage, the place of its first word and
    its length in words; they are sorted by place.  Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z as a-z.  Null and empty texts
    have no licences, and templates without words find nothing.  An existing
    column with the name is replaced.
    """
    templates = docs.sparkSession.sparkContext.broadcast(Templates(licenses, telling, coverage))

    def run(texts: pa.Array) -> list[pa.Array]:
        found: list[list[dict]] = []
        for block in w.text_blocks(texts):
            data = w.lower_ascii(block.data)
            words = w.find_words(data, block.offsets, w.NOT_ALPHANUMERIC)
            rows: list[list[dict]] = [[] for _ in range(len(block.offsets) - 1)]
            numbers = templates.value.numbers_of(w.hash_spans(data, words.start, words.end))
            for row, license_ in templates.value.scan(numbers, words.first):
                rows[row].append(license_)
            found += [sorted(row, key=lambda x: (x["first_word"], x["name"])) for row in rows]
        return [pa.array(found, FOUND_TYPE)]

    return map_texts(docs, text, run, FOUND, keep)


FOUND_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())])
)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence texts and notices of every document."""
    return find_licenses(read_table(spark, root, "documents"), keep=["doc_id"])
