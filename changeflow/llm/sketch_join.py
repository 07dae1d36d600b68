"""Exact similarity join of documents by the Jaccard index of their word shingles.

Every shingle flips one bit of a sketch, so the number of differing bits of two
sketches is at most the number of shingles in which two documents differ.  A
similar pair differs in at most D shingles.  The sketch is cut into more than D
chunks, so that some chunks of a similar pair are equal, and documents meet in
a join on single chunks.  How many chunks are needed depends on the size, hence
the size bands.  Pairs that meet are compared by a short sketch and then by
their shingles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm import words as w
from changeflow.llm.batches import map_texts
from changeflow.llm.components import connected_components
from changeflow.session import prepare, run_dir
from changeflow.sources.tables import read_table

SHORT_BITS = 512
BAND_RATIO = 1.5
SKETCH = "size long, mark1 long, mark2 long, bits array<long>, chunks array<long>"


def most_different(percent: int, sizes):
    """In how many shingles two sets with ``sizes`` shingles in total may differ."""
    return (100 - percent) * sizes // (100 + percent)


def bands(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """Size bands: least size, greatest size, and allowed difference.

    The smaller set of a similar pair is in the first part of one band, and
    the larger set then lies in the same band.  Bands without an allowed
    difference hold only equal sets and are left out.
    """
    found, least = [], 1
    while least <= largest:
        after = max(least + 1, int(least * BAND_RATIO))
        greatest = (after - 1) * 100 // percent
        found.append((least, greatest, most_different(percent, after - 1 + greatest)))
        least = after
    return found


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a block's texts, and the text of each."""
    data = w.lower_ascii(data)
    found = w.find_words(data, offsets)
    hashes = w.hash_spans(data, found.start, found.end)
    count = np.diff(found.first)
    at = w.whole_runs(found, width)
    values, rows = [w.hash_runs(hashes, width)[at]], [found.rows()[at]]
    for size in range(1, width):  # texts of fewer words are one shingle
        short = np.flatnonzero(count == size)
        if len(short):
            values.append(w.hash_runs(hashes, size)[found.first[short]])
            rows.append(short)
    values, rows = np.concatenate(values), np.concatenate(rows)
    if len(rows) > len(at):
        order = np.argsort(rows, kind="stable")
        values, rows = values[order], rows[order]
    fresh = ~pd.Series(w.scramble(values + rows.astype(np.uint64) * w.BASE)).duplicated().to_numpy()
    return values[fresh], rows[fresh]


def sketch_texts(texts: pa.Array, width: int, percent: int) -> list[pa.Array]:
    """Number of shingles, marks of the whole set, short sketch and chunks to join on, for each text."""
    columns: list[list] = [[] for _ in range(5)]
    for block in w.text_blocks(texts):
        values, rows = shingles(block.data, block.offsets, width)
        texts_here = len(block.offsets) - 1
        size = np.bincount(rows, minlength=texts_here)
        first = np.cumsum(size) - size
        full = np.flatnonzero(size)
        columns[0].append(size)
        for column, salt in ((1, 1), (2, 2)):
            marks = np.zeros(texts_here, dtype=np.uint64)
            if len(full):
                marks[full] = np.add.reduceat(w.scramble(values + np.uint64(salt)), first[full])
            columns[column].append(marks.view(np.int64))
        flips = np.bincount(
            rows * SHORT_BITS + (values % np.uint64(SHORT_BITS)).astype(np.int64), minlength=texts_here * SHORT_BITS
        )
        bits = np.packbits((flips & 1).astype(np.uint8).reshape(texts_here, SHORT_BITS), axis=1).view(np.int64)
        columns[3] += list(bits)
        columns[4] += join_chunks(values, rows, size, percent)
    lists = pa.list_(pa.int64())
    numbers = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in columns[:3]]
    return [*numbers, pa.array(columns[3], lists), pa.array(columns[4], lists)]


def join_chunks(values: np.ndarray, rows: np.ndarray, size: np.ndarray, percent: int) -> list[np.ndarray]:
    """The chunks under which each text joins others.

    With D allowed differences and D+1+e chunks, a similar pair has at least
    e+1 equal chunks.  Each text leaves out its e chunks with the fewest
    shingles.  The fullest equal chunk is left out by neither text of a pair,
    and almost empty chunks, which unrelated texts share, are gone.
    """
    chunks = [[np.zeros(0, dtype=np.int64)] for _ in size]
    for number, (least, greatest, allowed) in enumerate(bands(percent, int(size.max(initial=0)))):
        texts = np.flatnonzero((size >= least) & (size <= greatest))
        if not allowed or not len(texts):
            continue
        spare = (allowed + 1) // 2
        total = allowed + 1 + spare
        place = np.full(len(size), -1)
        place[texts] = np.arange(len(texts))
        inside = place[rows] >= 0
        value = values[inside]
        at = place[rows[inside]] * total + ((value >> np.uint64(32)) % np.uint64(total)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        count = np.bincount(at, minlength=len(texts) * total)
        sums = np.zeros(len(count), dtype=np.uint64)
        filled = np.flatnonzero(count)
        sums[filled] = np.bitwise_xor.reduceat(w.scramble(value[order] ^ w.BASE), (np.cumsum(count) - count)[filled])
        chunk = np.tile(np.arange(total), len(texts))
        keys = w.scramble(sums ^ w.scramble((chunk + (number << 40)).astype(np.uint64)))
        heavy = np.argsort((count * total + chunk).reshape(len(texts), total), axis=1)[:, spare:]
        chosen = np.take_along_axis(keys.reshape(len(texts), total), heavy, axis=1).view(np.int64)
        for text, own in zip(texts, chosen, strict=True):
            chunks[text].append(own)
    return [np.concatenate(x) for x in chunks]


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` of documents (node, text)."""

    def run(texts: pa.Array) -> list[pa.Array]:
        sets = []
        for block in w.text_blocks(texts):
            values, rows = shingles(block.data, block.offsets, width)
            count = np.bincount(rows, minlength=len(block.offsets) - 1)
            sets += np.split(values.view(np.int64), np.cumsum(count)[:-1])
        return [pa.array(sets, pa.list_(pa.int64()))]

    return map_texts(docs, "text", run, "shingles array<long>", ["node"])


def differing_bits(one: str, other: str):
    """How many bits of two short sketches differ."""
    words = range(SHORT_BITS // 64)
    return sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in words), F.lit(0))


def similar_links(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar: first by short sketches, then by all shingles."""
    for side in ("a", "b"):
        own = sketches.select(F.col("node").alias(side), F.col("bits").alias(f"bits_{side}"), F.col("size").alias(f"size_{side}"))
        pairs = pairs.join(own, side)
    total = F.col("size_a") + F.col("size_b")
    near = pairs.where(differing_bits("bits_a", "bits_b") * (100 + percent) <= (100 - percent) * total)
    near = near.select("a", "b", total.alias("total"))
    for side in ("a", "b"):
        near = near.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return near.where(100 * common >= percent * (F.col("total") - common)).select("a", "b")


def similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least id that
    links reach.  Words are runs of characters other than ASCII white space,
    with A-Z as a-z.  A text of fewer words than ``width`` is one shingle.  Null and empty texts
    have no shingles and are linked with nothing.  Rows with equal ids count
    as one document when linking.  Ids must be integers; a null id keeps a
    null component unless its text equals that of another row.

    Equal sets are grouped first.  In each chunk the first document then meets
    the others, which joins most of a group of copies with few comparisons.
    Only documents that are still apart meet each other in a second round.
    """
    spark = prepare(docs.sparkSession)
    folder = run_dir(spark, "similar-documents")
    source = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketched = map_texts(source, "text", lambda texts: sketch_texts(texts, width, percent), SKETCH, ["node"])
    sketches = stored(sketched, "sketches")
    marks = ["size", "mark1", "mark2"]
    groups = sketches.where("size > 0").groupBy(*marks).agg(F.min("node").alias("first"))
    members = stored(sketches.select("node", *marks).join(groups, marks, "left").select("node", "size", "first"), "members")
    firsts = groups.select(F.col("first").alias("node"), *marks)
    single = stored(sketches.join(firsts, ["node", *marks]).dropDuplicates(["node", *marks]), "distinct")
    delete(spark, f"{folder}/sketches")  # the two tables above hold all that is still needed

    # The chunks are the largest table here, so the window shuffles them only once.
    chunks = single.select("node", F.explode("chunks").alias("chunk"))
    hub = F.min("node").over(Window.partitionBy("chunk"))
    met = stored(chunks.select("chunk", "node", hub.alias("hub")).where("node > hub"), "met")
    wanted = met.select("node").union(met.select("hub")).distinct()
    sets = stored(shingle_sets(source.join(wanted, "node", "left_semi"), width), "sets")
    pairs = met.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(similar_links(pairs, single, sets, percent), "links")
    joined = connected_components(links)

    labelled = met.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = labelled.groupBy("chunk").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = labelled.join(apart.where("low < high").select("chunk"), "chunk").join(
        single.select("node", "size", "bits"), "node"
    )
    rest = stored(rest, "rest")
    one, other = (rest.select("chunk", *[F.col(c).alias(f"{c}_{s}") for c in REST]) for s in ("a", "b"))
    total = F.col("size_a") + F.col("size_b")
    near = differing_bits("bits_a", "bits_b") * (100 + percent) <= (100 - percent) * total
    met_again = one.join(other, "chunk").where((F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b")) & near)
    pairs = met_again.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    more = similar_links(pairs, single, sets, percent)
    stars = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(stars.union(more)).withColumnRenamed("node", "first")
    for name in ("distinct", "met", "sets", "links", "rest"):  # the components are stored by now
        delete(spark, f"{folder}/{name}")
    return members.join(final, "first", "left").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "first", "node").alias("component_id"),
    )


def delete(spark: SparkSession, folder: str) -> None:
    """Free the space of a table that this run has written and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


REST = ["node", "component", "size", "bits"]


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the least id of every group of similar documents.

    Documents without words are all kept, and so are rows with a null id.
    """
    groups = similar_documents(docs, width, percent, doc_id, text)
    gone = groups.where("doc_id > component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col(doc_id) == F.col("_gone"), "left_anti").select(docs.columns)


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), width=3, percent=90)
