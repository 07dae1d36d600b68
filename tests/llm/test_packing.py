"""Packed sequences against the tokenizer library, and the rules of packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from changeflow.llm import packing
from changeflow.sources.tables import read_table


@pytest.fixture(scope="module")
def library(tokenizer_folder):
    out = Tokenizer.from_file(f"{tokenizer_folder}/byte_bpe_50k.json")
    out.encode_special_tokens = True
    return out


def check_sequences(rows, size):
    """Every sequence is filled without a gap, and is full or as long as a power of two."""
    sequences = defaultdict(list)
    for row in rows:
        assert row.length > 0
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == size or (end < size and end & end - 1 == 0)
    return sequences


def test_words_encode_like_whole_texts(tokenizer_folder, library):
    with open(f"{tokenizer_folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        tokenizer = packing.SpacedTokenizer(file.read(), 0)
    random.seed(4)
    # Letters, marks and all kinds of white space, put together at random for this test.
    signs = [" ", "  ", "\n", "\t", "\x0b", "\x0c", "\r", "\x1c", "\x85", "\xa0", " ", " ", " ", "　"]
    signs += ["a", "The", "é", "字", "я", "'s", "'", "1", "!", "🙂", "﻿", "<|endoftext|>"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 9))) for _ in range(8000)] + ["x" * 5000, " " * 999]
    ids, counts = tokenizer.encode(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_every_id_lies_in_one_piece(spark, small, tokenizer_folder, library):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").collect()}
    rows = packing.packed_documents(spark, small, tokenizer_folder).collect()
    pieces = defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
    assert pieces.keys() == texts.keys()
    for doc_id, own in pieces.items():
        ids = np.array([*library.encode(texts[doc_id], add_special_tokens=False).ids, 0], dtype="<u4")
        end = 0
        for row in sorted(own, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (end, len(ids))
            end += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : end].tobytes())
        assert end == len(ids)
    sequences = check_sequences(rows, 1024)
    assert len(sequences) <= sum(row.length for row in rows) // 1024 + 10


def test_odd_documents_in_small_groups(spark, odd_docs, tokenizer_folder, library):
    path = f"{tokenizer_folder}/byte_bpe_50k.json"
    rows = packing.pack_documents(odd_docs, path, size=24, end_id=7, group_documents=2).collect()
    check_sequences(rows, 24)
    found = sorted((r.doc_id is None, r.doc_id or 0, r.start, bytes(r.token_ids)) for r in rows)
    whole = b"".join(ids for *_, ids in found)
    want = []
    for row in sorted(odd_docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0)):
        want += [*library.encode(row.text or "", add_special_tokens=False).ids, 7]
    assert sorted(np.frombuffer(whole, "<u4").tolist()) == sorted(want)
    assert packing.pack_documents(odd_docs.limit(0), path).collect() == []


def test_first_fit_takes_the_first_sequence_with_room():
    random.seed(6)
    for size in (16, 1000, 1024):
        for count in (1, 2, 3, 50, 700):
            lengths = sorted((random.randint(1, size) for _ in range(count)), reverse=True)
            tree, room = packing.RoomTree(size, count), [size] * count
            for length in lengths:
                first = next(i for i, free in enumerate(room) if free >= length)
                assert tree.place(length) == first
                room[first] -= length
            placed = packing.pack(lengths, size)
            held = defaultdict(int)
            for piece, _, length, _, _ in placed:
                held[piece] += length
            assert [held[i] for i in range(count)] == lengths
