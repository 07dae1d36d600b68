"""Finding and removing benchmark passages in documents.

The normalised word windows of the benchmark are spread to all tasks as a hash
set.  Each task hashes every window of its documents, looks the hashes up, and
compares the words of each match, so a chance collision is never a hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import words as w
from changeflow.llm.batches import keeping_columns, map_texts
from changeflow.sources.tables import read_table

FLAG_BITS = 22
FOUND = "n_words long, spans array<struct<start:int,end:int>>, hit_words long, items array<string>"


class WindowSet:
    """Benchmark windows by width: flags for a first test, and the items of each window's words."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        self.windows: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
        self.flags: dict[int, np.ndarray] = {}
        hashes = defaultdict(list)
        for name, text in items:
            for block in w.text_blocks(pa.array([text], pa.string())):
                data = w.lower_ascii(block.data)
                found = w.find_words(data, block.offsets, w.NOT_ALPHANUMERIC)
                size = min(width, len(found.start))
                if not size:
                    continue
                hashes[size].append(w.hash_runs(w.hash_spans(data, found.start, found.end), size))
                for i in range(len(found.start) - size + 1):
                    owners = self.windows[size].setdefault(words_at(data, found, i, size), [])
                    if name not in owners:
                        owners.append(name)
        for size, parts in hashes.items():
            self.flags[size] = np.zeros(1 << FLAG_BITS, dtype=bool)
            self.flags[size][np.concatenate(parts) >> np.uint64(64 - FLAG_BITS)] = True


def words_at(data: np.ndarray, found: w.Words, index: int, size: int) -> bytes:
    """``size`` words from ``index`` on, separated by spaces."""
    return b" ".join(data[found.start[i] : found.end[i]].tobytes() for i in range(index, index + size))


def scan_texts(texts: pa.Array, windows: WindowSet) -> list[pa.Array]:
    """Word count, hit spans in characters, hit words and items for each text."""
    counts, spans, hit_words, items = [], [], [], []
    for block in w.text_blocks(texts):
        data = w.lower_ascii(block.data)
        found = w.find_words(data, block.offsets, w.NOT_ALPHANUMERIC)
        hashes = w.hash_spans(data, found.start, found.end)
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        owners: dict[int, set[str]] = defaultdict(set)
        rows = found.rows()
        for size, flags in windows.flags.items():
            likely = np.flatnonzero(flags[w.hash_runs(hashes, size) >> np.uint64(64 - FLAG_BITS)])
            for i in likely[rows[likely] == rows[likely + size - 1]].tolist():
                names = windows.windows[size].get(words_at(data, found, i, size))
                if names:
                    hits[rows[i]].append((i, i + size))
                    owners[rows[i]].update(names)
        counts.append(np.diff(found.first))
        for row in range(len(block.offsets) - 1):
            merged = merge_spans(hits[row]) if row in hits else []
            hit_words.append(sum(end - start for start, end in merged))
            items.append(sorted(owners[row]) if row in owners else [])
            spans.append(list(character_spans(block, row, found, merged)))
    return [
        pa.array(np.concatenate(counts) if counts else [], pa.int64()),
        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        pa.array(hit_words, pa.int64()),
        pa.array(items, pa.list_(pa.string())),
    ]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def character_spans(
    block: w.Block, row: int, found: w.Words, spans: list[tuple[int, int]]
) -> Iterator[dict[str, int]]:
    """Spans of words as spans of characters of their text."""
    at, place = int(block.offsets[row]), 0
    for first, last in spans:
        edges = []
        for stop in (int(found.start[first]), int(found.end[last - 1])):
            place += len(block.data[at:stop].tobytes().decode("utf-8"))
            at = stop
            edges.append(place)
        yield {"start": edges[0], "end": edges[1]}


def benchmark_parts(benchmark: DataFrame, item_id: str, text: str, part_bytes: int) -> Iterator[list]:
    """The benchmark's items in lists of about ``part_bytes`` of text, one list in memory at a time."""
    part, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= part_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    part_bytes: int = 1 << 24,
    keep: list[str] | None = None,
) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    A window is ``width`` consecutive words of an item; an item of fewer words
    is one window.  Words are runs of ASCII letters, digits and non-ASCII
    characters, and A-Z count as a-z.  Added columns: ``n_words``; ``spans``
    (hit passages, in characters); ``hit_words``; ``items`` (ids, sorted).

    The benchmark is spread in parts of about ``part_bytes`` of text.  Each
    part is one scan whose hits are added to those of the parts before it, so
    a task holds one part at a time.

    Null and empty texts have no words and no hits.  Items without words never
    match; equal items all count; a null item id is reported as "".  An empty
    benchmark gives no hits.  Existing columns with the added names are replaced.
    """
    spark = docs.sparkSession
    found = None
    for part in benchmark_parts(benchmark, item_id, item_text, part_bytes):
        windows = spark.sparkContext.broadcast(WindowSet([(name or "", body) for name, body in part], width))
        if found is None:
            found = map_texts(docs, text, scanner(windows), FOUND, None if keep is None else [*keep, text])
        else:
            found = join_hits(found, text, scanner(windows))
    if found is None:
        nothing = spark.sparkContext.broadcast(WindowSet([], width))
        found = map_texts(docs, text, scanner(nothing), FOUND, None if keep is None else [*keep, text])
    return found if keep is None or text in keep else found.drop(text)


def scanner(windows) -> Callable[[pa.Array], list[pa.Array]]:
    return lambda texts: scan_texts(texts, windows.value)


def join_hits(found: DataFrame, text: str, scan: Callable) -> DataFrame:
    """Scan for one more part and unite its hits with the earlier ones."""
    names = ["n_words", "spans", "hit_words", "items"]
    earlier = found.withColumnsRenamed({name: f"_{name}" for name in names})
    both = map_texts(earlier, text, scan, FOUND)
    both = both.withColumn("items", F.array_sort(F.array_union("items", "_items")))
    both = both.withColumn("spans", unite(F.concat("spans", "_spans")))
    pieces = F.transform("spans", lambda s: F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"]))
    count = F.aggregate(pieces, F.lit(0).cast("long"), lambda n, piece: n + word_count(piece))
    return both.withColumn("hit_words", count).drop(*[f"_{name}" for name in names])


def word_count(text: Column) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), F.lit(1))).cast("long")


def unite(spans: Column) -> Column:
    """Merge overlapping spans of an array, in order of their start."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))
        return F.when((F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"]), joined).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<start:int,end:int>>)"), add)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", most: float = 0.5, **options) -> DataFrame:
    """Cut benchmark passages out of documents; drop documents that consist mostly of them.

    A document goes when more than the share ``most`` of its words was hit;
    otherwise only the hit passages go.  Documents without hits, null texts
    among them, stay as they are.
    """

    def clean(own: DataFrame) -> DataFrame:
        found = find_passages(own, benchmark, text, **options)
        return found.where(F.col("hit_words") <= most * F.col("n_words")).withColumn(text, without_spans(text))

    return keeping_columns(docs, ["n_words", "spans", "hit_words", "items"], clean)


def without_spans(text: str) -> Column:
    """The text without the passages found in it."""
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length(text)))
    rest = F.zip_with(starts, ends, lambda a, b: F.substring(F.col(text), a + 1, b - a))
    return F.when(F.col("hit_words") > 0, F.array_join(rest, "")).otherwise(F.col(text))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each document: its words, those in benchmark windows, and the items found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.col("hit_words").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("hit_words") > 0).alias("contaminated"),
    )
