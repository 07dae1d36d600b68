"""Scoring texts with a hidden Markov language model learnt from the collection.

Frequent words are classes of their own; every other word belongs to a class by
its ending.  Latent states, trained with Baum-Welch, tell which classes follow;
within a class, words have the shares that they have in the collection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import hmm
from changeflow.llm import words as w
from changeflow.llm.batches import map_texts
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

END = w.scramble(np.array([1], dtype=np.uint64))[0]  # stands for the end of a text
ENDINGS = 1024
ENDING_BYTES = 3


class Tokens(NamedTuple):
    """Word hashes of several texts with an end behind each text, their endings, and the texts' lengths."""

    hashes: np.ndarray
    endings: np.ndarray
    lengths: np.ndarray


def tokens_of(block: w.Block) -> Tokens:
    data = w.lower_ascii(block.data)
    found = w.find_words(data, block.offsets)
    count = np.diff(found.first)
    place = w.ranges(np.cumsum(count + 1) - count - 1, count)
    hashes = np.full(len(place) + len(count), END, dtype=np.uint64)
    hashes[place] = w.hash_spans(data, found.start, found.end)
    endings = np.zeros(len(hashes), dtype=np.int32)
    last = w.hash_spans(data, np.maximum(found.end - ENDING_BYTES, found.start), found.end)
    endings[place] = last % np.uint64(ENDINGS)
    return Tokens(hashes, endings, count + 1)


class Vocabulary:
    """The most frequent words with their counts, and how to class all words."""

    def __init__(self, common: pd.DataFrame, own_classes: int, endings: pd.DataFrame):
        common = common.sort_values(["n", "word"], ascending=[False, True], kind="stable")
        word = common["word"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(word)
        self.word = word[order]
        self.n = common["n"].to_numpy(dtype=np.int64)[order]
        self.own = min(own_classes, len(common))
        rank = np.arange(len(common))[order]
        self.class_of = np.where(rank < self.own, rank, -1).astype(np.int32)
        own = common.iloc[: self.own]
        tokens, types = np.zeros(ENDINGS), np.zeros(ENDINGS)
        at = endings["ending"].to_numpy(dtype=np.int64)
        tokens[at], types[at] = endings["tokens"], endings["types"]
        np.subtract.at(tokens, own["ending"].to_numpy(dtype=np.int64), own["n"])
        np.subtract.at(types, own["ending"].to_numpy(dtype=np.int64), 1)
        self.spread = np.log10(tokens + 0.5 * (types + 1))  # what counts in a class are divided by
        self.background = np.concatenate([own["n"].to_numpy(dtype=float), tokens]) + 0.5
        self.background /= self.background.sum()
        self.total = int(endings["tokens"].sum())
        self.types = int(endings["types"].sum())

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """For each token its class, and its place among the common words or -1."""
        codes, distinct = pd.factorize(tokens.hashes)
        if not len(self.word):
            return self.own + tokens.endings, np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.word, distinct), len(self.word) - 1)
        at = np.where(self.word[at] == distinct, at, -1)[codes]
        own = np.where(at >= 0, self.class_of[at], -1)
        return np.where(own >= 0, own, self.own + tokens.endings), at


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a hash), ``ending`` and ``n`` of all words and text ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in w.text_blocks(batch.column(0)):
                tokens = tokens_of(block)
                codes, distinct = pd.factorize(tokens.hashes)
                ending = np.empty(len(distinct), dtype=np.int32)
                ending[codes] = tokens.endings
                parts.append(pd.DataFrame({"word": distinct.view(np.int64), "ending": ending, "n": np.bincount(codes)}))
            if parts:
                yield pa.RecordBatch.from_pandas(
                    pd.concat(parts).groupby(["word", "ending"], as_index=False, sort=False)["n"].sum(), preserve_index=False
                )

    found = docs.select(text).mapInArrow(run, "word long, ending int, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def least_common(counts: DataFrame, most: int, levels: int = 10_000) -> int:
    """The least count for which at most ``most`` words have it or more, or ``levels``."""
    sizes = counts.groupBy(F.least("n", F.lit(levels)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    total, least = 0, levels
    for row in sizes.collect():  # one row for each count up to ``levels``
        total += row.words
        if total > most:
            break
        least = row.n
    return least


def train_states(docs: DataFrame, vocabulary, text: str, states: int, rounds: int) -> hmm.Parameters:
    """Baum-Welch over all texts, each round one pass whose counts Spark sums up.

    The texts are turned into word classes once; the rounds read only these.
    """
    spark = docs.sparkSession

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.text_blocks(batch.column(0)):
                tokens = tokens_of(block)
                found = vocabulary.value.find(tokens)[0]
                for own, lengths in hmm.pieces(found, tokens.lengths, PIECE, 1_000_000):
                    ends = (2 * np.append(0, np.cumsum(lengths))).astype(np.int32)
                    buffers = [None, pa.py_buffer(ends), pa.py_buffer(own.astype(np.uint16))]
                    column = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
                    yield pa.RecordBatch.from_arrays([column], names=["classes"])

    folder = run_dir(spark, "word-classes")
    docs.select(text).mapInArrow(classes, "classes binary").write.parquet(folder)
    sequences = spark.read.parquet(folder)
    background = vocabulary.value.background
    model = hmm.first_guess(background, states)
    for _ in range(rounds):
        known = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            total = np.zeros(0)
            for batch in batches:
                lengths = np.array(pc.binary_length(batch.column(0)), dtype=np.int64) // 2
                classes = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint16).astype(np.int64)
                for part in hmm.pieces(classes, lengths, PIECE, 1_000_000):
                    counts = hmm.expected_counts(*part, known.value).flat()
                    total = total + counts if len(total) else counts
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "n"])

        sums = sequences.mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        if not len(sums):
            break
        counts = sums.sort_values("at")["n"].to_numpy()  # as many rows as the model has parameters
        model = hmm.maximise(hmm.Counts.of_flat(counts, states), background)
    return model


PIECE = 512


def score_texts(
    docs: DataFrame,
    training: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    states: int = 8,
    rounds: int = 8,
    own_classes: int = 4096,
    common_words: int = 1 << 20,
) -> DataFrame:
    """Score all texts with a model learnt from the rows for which ``training`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` (log10 probability under
    smoothed word frequencies) and ``score`` (log10 probability under the
    hidden Markov model, exact over the whole text).  Each text ends with an
    end token.  Null and empty texts consist of that alone.

    Word counts come from all training texts, and in each of the ``rounds`` all
    of them train the states, longer texts in pieces of 512 tokens.  Counts of
    the ``common_words`` most frequent words go to every task; the words beyond
    are joined.
    """
    if own_classes + ENDINGS > 1 << 16:
        raise ValueError("word classes are stored in two bytes")
    spark = docs.sparkSession
    known = docs.where(F.coalesce(training, F.lit(True)))
    folder = run_dir(spark, "language-model")
    count_words(known, text).write.parquet(folder)
    counts = spark.read.parquet(folder)
    least = least_common(counts, common_words)
    endings = counts.groupBy("ending").agg(F.sum("n").alias("tokens"), F.count("*").alias("types")).toPandas()
    words = Vocabulary(counts.where(F.col("n") >= least).toArrow().to_pandas(), own_classes, endings)
    vocabulary = spark.sparkContext.broadcast(words)
    model = spark.sparkContext.broadcast(train_states(known, vocabulary, text, states, rounds))
    spread = np.log10(words.total + 0.5 * (words.types + 1))

    def run(texts: pa.Array) -> list[pa.Array]:
        columns: list[list] = [[] for _ in range(5)]
        shared, coded = vocabulary.value, [np.zeros(0, np.int32)]
        for block in w.text_blocks(texts):
            tokens = tokens_of(block)
            classes, at = shared.find(tokens)
            seen = at >= 0
            share = np.where(seen, np.log10(shared.n[at] + 0.5) if len(shared.n) else 0.0, 0.0)
            inside = np.where(classes >= shared.own, share - shared.spread[tokens.endings], 0.0)
            first = np.cumsum(tokens.lengths) - tokens.lengths
            coded.append(classes)
            columns[0].append(tokens.lengths)
            columns[1].append(np.add.reduceat(seen, first, dtype=np.int64))
            columns[2].append(np.add.reduceat(share, first) - spread * tokens.lengths)
            columns[3].append(np.add.reduceat(inside, first))
            rare = np.flatnonzero(~seen)
            cuts = np.searchsorted(rare, first[1:])
            columns[4] += np.split(tokens.hashes[rare].view(np.int64), cuts)
        numbers = [np.concatenate([np.zeros(0), *x]) for x in columns[:4]]
        # All texts of the batch advance together, so that a long one costs few steps of its own.
        numbers[3] += hmm.log_likelihood(np.concatenate(coded), numbers[0].astype(np.int64), model.value) / np.log(10)
        return [*map(pa.array, numbers), pa.array(columns[4], pa.list_(pa.int64()))]

    scored = map_texts(docs.withColumn("_row", F.monotonically_increasing_id()), text, run, SCORED, ["_row", doc_id])
    scored.write.parquet(f"{folder}-scores")
    scored = spark.read.parquet(f"{folder}-scores")
    rare = scored.select("_row", F.explode("rare").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("k"))
    rare = rare.join(counts.where(F.col("n") < least).select("word", "n"), "word", "left")
    share = F.log10(F.coalesce("n", F.lit(0)) + 0.5) * F.col("k")
    sums = rare.groupBy("_row").agg(F.sum(share).alias("share"), F.sum(F.when(F.col("n") > 0, F.col("k"))).alias("seen"))
    share, seen = F.coalesce("share", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return scored.join(sums, "_row", "left").select(
        doc_id,
        F.col("length").cast("long").alias("n_tokens"),
        (F.col("common") + seen).cast("long").alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + share).alias("base_score"),
        (F.col("model") + share).alias("score"),
    )


SCORED = "length double, common double, base double, model double, rare array<long>"


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model learnt from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out: Callable[[], Column] = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(docs, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
