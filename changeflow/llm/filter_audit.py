"""What each document filter removes, in every order in which filters can run.

A filter's posting list holds the ascending ids of the documents that fail it.
What a filter removes after others is its list less theirs.  The lists are cut
into ranges of ids; every range is merged on its own, and only sizes are summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.batches import map_texts
from changeflow.llm.words import find_words, hash_spans, scramble, text_blocks
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

RANGE_BITS = 8
GALLOP_BLOCK = 256


def held(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether ``other`` holds each of ``ids``; both ascend.

    The search gallops: from where the last block of ids ended, it doubles its
    step until it has passed the next block, and then looks only in between.
    """
    found = np.zeros(len(ids), dtype=bool)
    low = 0
    for at in range(0, len(ids), GALLOP_BLOCK):
        block = ids[at : at + GALLOP_BLOCK]
        stride, high = GALLOP_BLOCK, low
        while high < len(other) and other[high] <= block[-1]:
            high, stride = high + stride, 2 * stride
        near = other[low:high]
        if len(near):
            places = np.searchsorted(near, block)
            found[at : at + len(block)] = near[np.minimum(places, len(near) - 1)] == block
            low += int(places[-1])
    return found


def differences(lists: Sequence[np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
    """For each filter and set of earlier ones, (set as bits, filter): the ids that only now fail."""
    out = {}
    for own, ids in enumerate(lists):
        out[0, own] = ids
        for earlier in range(1, 1 << len(lists)):
            if not earlier >> own & 1:
                last = earlier.bit_length() - 1
                rest = out[earlier ^ 1 << last, own]
                out[earlier, own] = rest[~held(rest, lists[last])]
    return out


def union_sizes(fresh: dict[tuple[int, int], np.ndarray], count: int) -> list[int]:
    """The size of the union of every set of lists, from the differences."""
    sizes = [0] * (1 << count)
    for chosen in range(1, 1 << count):
        last = chosen.bit_length() - 1
        sizes[chosen] = sizes[chosen ^ 1 << last] + len(fresh[chosen ^ 1 << last, last])
    return sizes


def audit_orders(docs: DataFrame, filters: str, marks: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step of every order of the filters.

    ``docs`` has a unique integer ``doc_id``, a ``part`` (text, never null) and
    ``fails``, whose bit i tells whether the document fails filter i;
    ``filters`` has a letter for each.  ``marks`` names boolean columns whose
    documents are counted as ``<mark>_lost`` when removed.  One row for each
    part, order and step, also where nothing is removed; no documents give no
    rows.  ``shapley`` is the sum of what the step's filter removes over all
    orders, at whatever step.
    """
    lost = [f"{mark}_lost" for mark in marks]
    sizes = ["docs", "removed", "gone", *lost]
    schema = "part string, earlier int, filter int, " + ", ".join(f"{name} long" for name in sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = np.array(batch.column(0).dictionary_encode().indices)
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            ids, fails = np.array(batch.column(1)), np.array(batch.column(2))
            marked = [np.array(column) for column in batch.columns[3:]]
            rows = []
            for start, end in zip(cuts, cuts[1:]):
                own = ids[start:end]
                fresh = differences([own[fails[start:end] >> i & 1 == 1] for i in range(len(filters))])
                union = union_sizes(fresh, len(filters))
                chosen = [own[column[start:end]] for column in marked]
                name = batch.column(0)[start].as_py()
                for (earlier, at), removed in fresh.items():
                    row = [name, earlier, at, len(own), len(removed), union[earlier | 1 << at]]
                    rows.append([*row, *(int(held(removed, group).sum()) for group in chosen)])
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    names = ["part", "earlier", "filter", *sizes]
    kinds = [pa.string(), pa.int32(), pa.int32(), *[pa.int64()] * len(sizes)]
    columns = ["part", F.col("doc_id").cast("long").alias("doc_id"), F.col("fails").cast("int").alias("fails"), *marks]
    ranges = docs.select(*columns).repartition("part", F.shiftright("doc_id", RANGE_BITS))
    totals = ranges.sortWithinPartitions("part", "doc_id").mapInArrow(run, schema).groupBy("part", "earlier", "filter")
    totals = totals.agg(*[F.sum(name).alias(name) for name in sizes])

    # From here on there are a few rows for each part, whatever the number of documents.
    count = len(filters)
    ways = F.array(*[F.lit(factorial(n) * factorial(count - 1 - n)) for n in range(count)])
    own = Window.partitionBy("part", "filter")
    totals = totals.select(
        "*",
        F.max(F.when(F.col("earlier") == 0, F.col("removed"))).over(own).alias("fail"),
        F.max(F.when(F.bit_count("earlier") == count - 1, F.col("removed"))).over(own).alias("unique_fails"),
        F.sum(F.col("removed") * F.get(ways, F.bit_count("earlier"))).over(own).alias("shapley"),
    )
    steps = [
        ("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), at)
        for order in permutations(range(count))
        for step, at in enumerate(order)
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier int, filter int")
    return totals.join(F.broadcast(orders), ["earlier", "filter"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("docs") - F.col("gone")).alias("kept"),
        "removed",
        (F.col("fail") - F.col("removed")).alias("redundant"),
        "unique_fails",
        *lost,
        "shapley",
    )


SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
FIRST_BYTES = np.arange(256) & 0xC0 != 0x80
SHORT, REPETITIVE, SHOUTING, SYMBOL, COPY = (1 << i for i in range(5))


def text_failures(texts: pa.Array) -> list[pa.Array]:
    """The filters that each text fails on its own."""
    out = [np.zeros(0, dtype=np.int32)]
    for block in text_blocks(texts):
        words = find_words(block.data, block.offsets)
        count, rows = np.diff(words.first), words.rows()
        keys = hash_spans(block.data, words.start, words.end) ^ scramble(rows.astype(np.uint64))
        distinct = np.bincount(rows[~pd.Series(keys).duplicated().to_numpy()], minlength=len(count))
        chars, capitals, symbols = (
            np.diff(np.append(0, np.cumsum(table[block.data]))[block.offsets])
            for table in (FIRST_BYTES, CAPITALS, SYMBOLS)
        )
        fails = SHORT * (count < 100) + REPETITIVE * (100 * distinct < 80 * count)
        out.append(fails + SHOUTING * (100 * capitals > 10 * chars) + SYMBOL * (symbols > 0))
    return [pa.array(np.concatenate(out), pa.int32())]


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each document: ``part`` (its language), ``fails``, and whether it is labelled ``good`` or ``toxic``.

    The filters are: under 100 words; under 80 % distinct words; over 10 %
    capitals; a symbol of ``#$%&*|``; a copy of a text with a smaller id.  Null
    texts are empty, and a null language is an empty one.  Rows with one id
    count as one document.  Rows without an id are left out, as no list can
    hold them.
    """
    folder = run_dir(docs.sparkSession, "failed-filters")
    text = F.coalesce("text", F.lit(""))
    rows = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    map_texts(rows, "text", text_failures, "fails int", ["doc_id", "part", "digest"]).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    firsts = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    blank = {"part": F.lit(None), "fails": F.lit(0), "first": F.lit(False), "good": F.lit(False), "toxic": F.lit(False)}

    def known(frame: DataFrame, **columns) -> DataFrame:
        return frame.select("doc_id", *[value.alias(name) for name, value in (blank | columns).items()])

    marks = {"good": F.coalesce(F.col("quality") == 1, F.lit(False)), "toxic": F.coalesce(F.col("toxic") == 1, F.lit(False))}
    facts = known(found, part=F.col("part"), fails=F.col("fails"))
    facts = facts.union(known(firsts, first=F.lit(True))).union(known(labels, **marks))
    whole = facts.groupBy("doc_id").agg(
        F.min("part").alias("part"), F.bit_or("fails").alias("fails"), *[F.max(x).alias(x) for x in ("first", "good", "toxic")]
    )
    fails = F.when(F.col("first"), F.col("fails")).otherwise(F.col("fails") + COPY)
    return whole.where("part IS NOT NULL").select("doc_id", "part", fails.alias("fails"), "good", "toxic")


def document_filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all their orders."""
    docs = failed_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit_orders(docs, "ABCDE", ["good", "toxic"])
