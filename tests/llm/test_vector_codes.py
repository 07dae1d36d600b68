"""Vector codes against a search through all entries in plain Python."""

import hashlib
import math

import numpy as np
import pytest

from changeflow.llm import vector_codes
from changeflow.sources.tables import read_table


def plain_codes(vectors, parts, entries, rounds):
    """``vectors`` is a list of (id, components); returns codes and errors by id, and the codebooks."""
    width = len(vectors[0][1]) // parts
    whole = {i: [math.floor(256 * x) for x in vector] for i, vector in vectors}
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for own in cut.values():
                held[nearest(own[p], book)[1]].append(own[p])
            books[p] = [tuple(sum(x) // len(own) for x in zip(*own)) if own else old for own, old in zip(held, book)]
    found = {i: [nearest(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    return {i: (bytes(at for _, at in x), sum(d for d, _ in x)) for i, x in found.items()}, books


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_equal_a_full_search(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = [r for r in read_table(spark, root, "embeddings").collect() if r.embedding is not None]
    rows = [r for r in rows if all(x is not None and math.isfinite(x) for x in r.embedding)]
    want, books = plain_codes([(r.vec_id, r.embedding) for r in rows], 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = {}
    for r in rows:
        by_label[r.label] = by_label.get(r.label, 0) + want[r.vec_id][1]
    found = vector_codes.compressed_embeddings(spark, root).collect()
    assert len(found) == len(rows)
    labels = {r.vec_id: r.label for r in rows}
    for r in found:
        code, error = want[r.vec_id]
        assert (r.code, r.error, r.label_error) == (code.hex(), error, by_label[labels[r.vec_id]])
        assert r.codebooks_sha256 == digest


def test_tree_equals_a_full_search_with_many_ties():
    rng = np.random.default_rng(8)
    for count, most, width in ((1, 5, 2), (9, 2, 1), (64, 3, 2), (64, 40, 4), (256, 6, 3), (200, 10**6, 4)):
        entries, vectors = rng.integers(-most, most, (count, width)), rng.integers(-most, most, (3000, width))
        entry, distance = vector_codes.EntryTree(entries).nearest(vectors)
        full = vector_codes.squares(vectors, entries)
        assert (entry == full.argmin(axis=1)).all()
        assert (distance == full.min(axis=1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Vectors invented for this test: missing, empty and broken ones, ties, repeated rows and missing ids.
    rows = [(1, [0.5, -0.5], "x"), (2, None, "x"), (3, [], "x"), (4, [nan, 1.0], "x"), (5, [1.0, -inf], "x"), (6, [None, 1.0], "x")]
    rows += [(7, [0.25, 3.0], None), (7, [0.25, 3.0], None), (None, [0.5, -0.5], "y")]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<double>, code string")
    coded, books = vector_codes.compress_vectors(frame, parts=2, entries=2, rounds=1)
    assert coded.columns == ["vec_id", "embedding", "code", "error"]
    far = 32**2 + 448**2  # from the means of all parts, 96 and 320
    found = sorted((r.vec_id or 0, bytes(r.code), r.error) for r in coded.collect())
    assert found == [(0, b"\1\1", 0), (1, b"\1\1", 0), (7, b"\0\0", far), (7, b"\0\0", far)]
    assert books.shape == (2, 2, 1)
    coded, books = vector_codes.compress_vectors(frame.limit(0))
    assert coded.collect() == [] and books.size == 0


def test_vectors_of_two_lengths_are_an_error(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5, 1.0, 1.0])], "vec_id int, embedding array<double>")
    with pytest.raises(Exception, match="all vectors must have 2 components"):
        vector_codes.compress_vectors(frame, parts=2)
