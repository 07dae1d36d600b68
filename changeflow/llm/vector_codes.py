"""Compressing vectors to a byte for each part, with codebooks learned from them.

Vectors become integers, so all results are exact.  The nearest entry of a
codebook is searched in a tree (GNAT): some entries are split points, every
other one belongs to the nearest of these, and each split point knows the
least and greatest distance to every such group.  A vector's distances to the
split points then rule out whole groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.batches import map_texts
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

DEGREE = 8
# Square roots and their sums are rounded; a group goes only if it is farther by more than this share.
SLACK = 1e-12


def squares(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, a row for each vector and a column for each entry."""
    total = np.zeros((len(vectors), len(entries)), dtype=np.int64)
    for i in range(vectors.shape[1]):
        total += (vectors[:, i, None] - entries[None, :, i]) ** 2
    return total


class EntryTree:
    """A tree over the entries of one codebook that finds the nearest entry of many vectors at once."""

    def __init__(self, entries: np.ndarray, chosen: np.ndarray | None = None):
        self.entries = entries
        chosen = np.arange(len(entries)) if chosen is None else chosen
        self.splits = chosen[spread_out(entries[chosen])]
        rest = np.setdiff1d(chosen, self.splits)
        between = squares(entries[rest], entries[self.splits])
        owner = between.argmin(axis=1)
        distance = np.sqrt(between.astype(np.float64))
        self.groups = []
        for i in np.unique(owner):
            own = distance[owner == i]
            low, high = own.min(axis=0) * (1 - SLACK), own.max(axis=0) * (1 + SLACK)
            self.groups.append((EntryTree(entries, rest[owner == i]), low, high))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest entry, of equally near ones the first, and its squared distance."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        self.search(vectors, np.arange(len(vectors)), best)
        return best % len(self.entries), best // len(self.entries)

    def search(self, vectors: np.ndarray, rows: np.ndarray, best: np.ndarray) -> None:
        """Lower ``best`` (squared distance and entry in one number) of the given rows."""
        found = squares(vectors[rows], self.entries[self.splits])
        best[rows] = np.minimum(best[rows], (found * len(self.entries) + self.splits).min(axis=1))
        distance = np.sqrt(found.astype(np.float64))
        for tree, low, high in self.groups:
            radius = np.sqrt((best[rows] // len(self.entries)).astype(np.float64)) * (1 + SLACK)
            # The group is at least this far away; at the same distance it may hold an earlier entry.
            least = np.maximum(distance * (1 - SLACK) - high, low - distance * (1 + SLACK)).max(axis=1)
            near = least <= radius
            if near.any():
                tree.search(vectors, rows[near], best)


def spread_out(entries: np.ndarray) -> np.ndarray:
    """Up to DEGREE places of entries: the first, then always the one farthest from those taken."""
    taken = [0]
    distance = squares(entries, entries[:1])[:, 0]
    while len(taken) < min(DEGREE, len(entries)):
        distance[taken] = -1
        taken.append(int(distance.argmax()))
        distance = np.minimum(distance, squares(entries, entries[taken[-1:]])[:, 0])
    return np.array(taken)


def whole_numbers(column: pa.Array, length: int, parts: int, entries: int, scale: int) -> np.ndarray:
    """The vectors as floor(scale * x), by vector, part and place within the part."""
    lengths = np.array(column.value_lengths())
    if (lengths != length).any():
        raise ValueError(f"all vectors must have {length} components, as the first has")
    scaled = np.floor(np.array(column.flatten(), dtype=np.float64) * scale)
    largest = (2**62 / (4 * max(length, 1) * max(entries, 1))) ** 0.5
    if np.abs(scaled).max(initial=0) > largest:
        raise ValueError(f"components beyond {largest / scale:.0f} are too large for exact distances")
    return scaled.astype(np.int64).reshape(len(column), parts, length // parts)


def usable(vector: str) -> F.Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def compress_vectors(
    vectors: DataFrame,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    keep: list[str] | None = None,
) -> tuple[DataFrame, np.ndarray]:
    """Add ``code`` (an entry's number for each part, a byte each) and ``error``, the squared distance.

    Also returns the codebooks, by part, entry and component.  Components
    count as floor(scale * x).  A codebook starts as the vectors of the least
    ids; each round moves every entry to the mean of its parts, rounded down.
    Null and empty vectors, and those with a null, NaN or infinite component,
    are left out.  Repeated rows count each.  Existing columns with the added
    names are replaced.  All vectors must have one length, which ``parts``
    divides.  An empty table has no codes and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a byte numbers at most 256 entries")
    context = vectors.sparkSession.sparkContext
    good = vectors.where(usable(vector))
    first = [r[0] for r in good.orderBy(vector_id, vector).select(vector).limit(entries).collect()]
    if not first:
        kept = [name for name in keep or vectors.columns if name not in ("code", "error")]
        empty = good.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), dtype=np.int64)
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")

    def numbers(column: pa.Array) -> np.ndarray:
        return whole_numbers(column, length, parts, entries, scale)

    books = numbers(pa.array(first, pa.list_(pa.float64()))).transpose(1, 0, 2)
    for _ in range(rounds):
        trees = context.broadcast([EntryTree(book) for book in books])

        def sums(batches, trees=trees):
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
            for batch in batches:
                for part, own in enumerate(numbers(batch.column(0)).transpose(1, 0, 2)):
                    entry, _ = trees.value[part].nearest(own)
                    np.add.at(total[part], entry, np.column_stack([own, np.ones_like(entry)]))
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], names=["place", "total"])

        found = good.select(vector).mapInArrow(sums, "place long, total long")
        found = found.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        table = np.zeros(books.size // books.shape[2] * (books.shape[2] + 1), dtype=object)
        for row in found.collect():  # at most one row for each component of the codebooks, and each entry's count
            table[row.place] = int(row.total)
        table = table.reshape(*books.shape[:2], -1)
        used = table[..., -1] > 0
        books = books.copy()
        books[used] = (table[used][:, :-1] // table[used][:, -1:]).astype(np.int64)
    trees = context.broadcast([EntryTree(book) for book in books])

    def codes(column: pa.Array) -> list[pa.Array]:
        found = [tree.nearest(own) for tree, own in zip(trees.value, numbers(column).transpose(1, 0, 2), strict=True)]
        chosen = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
        return [pa.array([row.tobytes() for row in chosen], pa.binary()), pa.array(sum(error for _, error in found), pa.int64())]

    return map_texts(good, vector, codes, "code binary, error long", keep), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error summed over each label."""
    coded, books = compress_vectors(read_table(spark, root, "embeddings"), keep=["vec_id", "label"])
    folder = run_dir(spark, "vector-codes")
    coded.write.parquet(folder)
    coded = spark.read.parquet(folder)
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )
