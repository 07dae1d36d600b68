"""Scoring documents for toxicity on their restored text.

Disguised words are first restored (see ``deobfuscate``).  A logistic model
then scores which telling words and word beginnings a text has.  They are
chosen, and the model is fitted, on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import words as w
from changeflow.llm.batches import keeping_columns, map_texts
from changeflow.llm.deobfuscate import Restorer, character_counts, restored_words
from changeflow.session import shared_dir
from changeflow.sources.tables import read_table

NOT_LETTERS = frozenset(range(0x80)) - {*range(0x61, 0x7B)}
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
FLAG_BITS = 22


class Model(NamedTuple):
    """Sorted feature hashes with their weights, and the weight of every text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    restorer: Restorer


def text_features(texts: pa.Array, restorer: Restorer) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block: its number of texts, and the text and hash of each word and word beginning."""
    for block in w.text_blocks(texts):
        data = w.lower_ascii(block.data)
        rows, hashes = [], []
        extra = next(w.text_blocks(restored_words(data, block.offsets, restorer), 1 << 62))
        for content, offsets in ((data, block.offsets), (extra.data, extra.offsets)):
            found = w.find_words(content, offsets, NOT_LETTERS)
            row, length = found.rows(), found.end - found.start
            rows.append(row)
            hashes.append(w.scramble(w.hash_spans(content, found.start, found.end) + w.BASE))
            for size in BEGINNINGS:
                long = length >= size
                start = found.start[long]
                rows.append(row[long])
                hashes.append(w.hash_spans(content, start, start + size))
        yield len(block.offsets) - 1, np.concatenate(rows), np.concatenate(hashes)


class Finder:
    """Finds which of the given features texts have."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self.flags = np.zeros(1 << FLAG_BITS, dtype=bool)
        self.flags[features >> np.uint64(64 - FLAG_BITS)] = True

    def find(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, index of feature) pairs."""
        likely = np.flatnonzero(self.flags[hashes >> np.uint64(64 - FLAG_BITS)])
        if not len(likely) or not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, hashes[likely]), len(self.features) - 1)
        real = self.features[at] == hashes[likely]
        pairs = np.unique(rows[likely][real] * len(self.features) + at[real])
        return pairs // len(self.features), pairs % len(self.features)


def frequent_features(toxic: DataFrame, restorer, least: int, most: int) -> np.ndarray:
    """Features of at least ``least`` toxic texts; the ``most`` most frequent of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, hashes in text_features(batch.column(0), restorer.value):
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                fresh = np.ones(len(rows), dtype=bool)
                fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                found, count = np.unique(hashes[fresh], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], names=["feature", "n"])

    counts = toxic.mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    best = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "feature").limit(most).toPandas()
    return np.sort(best["feature"].to_numpy(dtype=np.int64).view(np.uint64))


def fit(matrix: tuple[np.ndarray, np.ndarray], labels: np.ndarray, size: int, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression on (text, feature) pairs by accelerated gradient descent."""
    rows, columns = matrix
    weights, speed, bias, push = np.zeros(size), np.zeros(size), 0.0, 0.0
    scale = 1 / np.sqrt(np.bincount(columns, minlength=size) + 1)
    for _ in range(rounds):
        reached = bias + np.bincount(rows, (weights * scale)[columns], minlength=len(labels))
        error = labels - 1 / (1 + np.exp(-np.clip(reached, -30, 30)))
        speed = 0.9 * speed + 0.1 * (np.bincount(columns, error[rows], minlength=size) * scale - 0.005 * weights)
        push = 0.9 * push + 0.1 * 4 * error.mean()
        weights, bias = weights + speed, bias + push
    return weights * scale, float(bias)


def train(
    docs: DataFrame, labels: DataFrame, most_texts: int = 40_000, least: int = 3, candidates: int = 100_000, chosen: int = 2_000
) -> Model:
    """Learn a model from labels (doc_id, toxic) of documents (doc_id, text).

    The classifier is fitted on ``most_texts`` labelled documents at most,
    chosen by a hash of their id; their ids and labels go to every task.
    Features are those of at least ``least`` toxic texts; the ``chosen`` most
    telling ones get weights.  The character model covers all documents.
    Labels other than 0 and 1 are ignored.  Without toxic texts every score is low.
    """
    spark = docs.sparkSession
    restorer = spark.sparkContext.broadcast(Restorer(character_counts(docs)))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_texts)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    features = frequent_features(sample.where("toxic = 1").select("text"), restorer, least, candidates)
    finder = spark.sparkContext.broadcast(Finder(features))

    def run(texts: pa.Array) -> list[pa.Array]:
        found = []
        for size, rows, hashes in text_features(texts, restorer.value):
            row, feature = finder.value.find(rows, hashes)
            found += np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, size)))
        return [pa.array(found, pa.list_(pa.int32()))]

    has = map_texts(sample, "text", run, "features array<int>", ["toxic"])
    shared_dir(spark)
    has = has.select("toxic", F.sort_array("features").alias("features")).checkpoint()
    counts = has.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).toPandas()
    bad, other = np.zeros(len(features)), np.zeros(len(features))
    at = counts["feature"].to_numpy(dtype=np.int64)
    bad[at], other[at] = counts["bad"], counts["n"] - counts["bad"]
    totals = {row.toxic: row.n for row in has.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    ratio = np.log((bad + 0.5) / (totals.get(1, 0) + 1)) - np.log((other + 0.5) / (totals.get(0, 0) + 1))
    telling = np.sort(np.argsort(-ratio * np.sqrt(bad), kind="stable")[:chosen])
    telling = telling[ratio[telling] > 0]
    kept = F.array_intersect("features", F.array(*[F.lit(int(i)) for i in telling])) if len(telling) else F.array()
    rows = has.select("toxic", kept.alias("features")).groupBy("toxic", "features").agg(F.count("*").alias("n")).toPandas()
    repeated = rows.loc[rows.index.repeat(rows["n"])]
    lengths = repeated["features"].map(len).to_numpy(dtype=np.int64)
    columns = np.searchsorted(telling, np.concatenate([np.zeros(0, np.int64), *repeated["features"]]).astype(np.int64))
    matrix = (np.repeat(np.arange(len(repeated)), lengths), columns)
    weights, bias = fit(matrix, repeated["toxic"].to_numpy(dtype=float), len(telling)) if len(repeated) else (np.zeros(0), -5.0)
    return Model(features[telling], weights, bias, restorer.value)


def score_documents(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic.

    Null and empty texts get the score of a text without telling words.
    Existing columns with the name are replaced.
    """
    tools = docs.sparkSession.sparkContext.broadcast((Finder(model.features), model))

    def run(texts: pa.Array) -> list[pa.Array]:
        finder, own = tools.value
        scores = [np.zeros(0)]
        for size, rows, hashes in text_features(texts, own.restorer):
            row, feature = finder.find(rows, hashes)
            reached = own.bias + np.bincount(row, own.weights[feature], minlength=size)
            scores.append(1 / (1 + np.exp(-reached)))
        return [pa.array(np.concatenate(scores), pa.float64())]

    return map_texts(docs, text, run, "score double", keep)


def id_remainder(doc_id: str = "doc_id") -> Column:
    """Splits documents into five parts by their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """A model learnt from the labelled documents outside the held-out fifth."""
    return train(docs, labels.where(id_remainder() != 0))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is below one half, with their columns as they are; null and empty texts stay."""
    model = train_on(docs, labels)
    return keeping_columns(docs, ["score"], lambda own: score_documents(own, model).where("score < 0.5"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model learnt on four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, train_on(docs, read_table(spark, root, "labels")), keep=["doc_id"])
    return scored.select(
        "doc_id", (id_remainder() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
