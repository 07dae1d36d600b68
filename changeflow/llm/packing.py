"""Packing documents into token sequences of one length with no padding.

Documents are cut into pieces of a whole sequence, and a rest.  Rests are dealt
into random groups, and each group packs its own: the longest first, each into
the first sequence with room, which a tournament tree over the free room finds.
The sequences that are left least full are then cut up to fill the others.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from changeflow.llm.bpe import vocabulary_path
from changeflow.llm.pieces import PieceCache
from changeflow.llm.words import WHITE_SPACE, ranges, text_blocks
from changeflow.sources.tables import read_table

# White space and then only letters or only digits: a token never begins before it or goes on behind it.
PLAIN_WORD = re.compile("[ \t\n](?:[A-Za-zß-öø-ÿ]+|[0-9]+)")
WHITE = np.isin(np.arange(256), list(WHITE_SPACE))
# ASCII letters, digits and marks never share a token with each other; an apostrophe may begin one with letters.
KINDS = np.array([1 * chr(i).isalpha() or 2 * chr(i).isdigit() or 4 * (chr(i) not in " '") for i in range(0x21, 0x7F)])
KINDS = np.concatenate([np.zeros(0x21, np.uint8), KINDS.astype(np.uint8), np.zeros(256 - 0x7F, np.uint8)])


class SpacedTokenizer:
    """The tokenizers library, asked once for each distinct word or mark with the white space before it.

    Fits byte-level tokenizers, which never join white space to what precedes it.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition = definition
        self.end_id = end_id
        self.words = PieceCache(self.encode_words, 1 << 20)
        self.library = self.sizes = None

    def __getstate__(self):
        return {"definition": self.definition, "end_id": self.end_id}

    def __setstate__(self, state):
        self.__init__(**state)

    def load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(self.definition)
        self.library.encode_special_tokens = True
        self.sizes = np.zeros(self.library.get_vocab_size() + 1, dtype=np.int64)
        for token, number in self.library.get_vocab().items():
            self.sizes[number] = len(token)  # a character for each byte

    def encode_words(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as one text, which is faster, and tell them apart by the bytes of their tokens."""
        if self.library is None:
            self.load()
        ends, stored = np.cumsum(lengths).tolist(), data.tobytes()
        words = [stored[a:b].decode("utf-8") for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        plain = np.array([PLAIN_WORD.fullmatch(word) is not None for word in words])
        easy, hard = np.flatnonzero(plain), np.flatnonzero(~plain)
        joined = ["".join(words[i] for i in easy[at : at + 1000]) for at in range(0, len(easy), 1000)]
        ids, owners = [], []
        for at in range(0, len(joined), 10):
            found = self.library.encode_batch_fast(joined[at : at + 10], add_special_tokens=False)
            ids.extend(np.array(x.ids) for x in found)
        if ids:
            places = np.cumsum(self.sizes[np.concatenate(ids)])
            owners.append(easy[np.searchsorted(np.cumsum(lengths[easy]), places)])
        for at in range(0, len(hard), 10_000):
            own = hard[at : at + 10_000]
            found = [x.ids for x in self.library.encode_batch_fast([words[i] for i in own], add_special_tokens=False)]
            ids.append(np.array(list(chain.from_iterable(found))))
            owners.append(np.repeat(own, [len(x) for x in found]))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(ids)[order].astype(np.int32), np.bincount(owner, minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id behind it, and their numbers."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for block in text_blocks(texts):
            start = word_starts(block.data, block.offsets)
            found, count = self.words.lookup(block.data, start, np.append(start[1:], len(block.data)))
            total = np.diff(np.append(0, np.cumsum(count))[np.searchsorted(start, block.offsets)])
            out = np.full(len(found) + len(total), self.end_id, dtype=np.int32)
            out[ranges(np.cumsum(total + 1) - total - 1, total)] = found
            ids.append(out)
            counts.append(total + 1)
        return np.concatenate(ids), np.concatenate(counts)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, other kinds of ASCII characters, and ASCII white space that follows another character.

    Some white space has two or three bytes.  Only characters whose first byte
    excludes that count as other characters; elsewhere words stay joined.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    before = np.zeros(len(data), dtype=bool)
    before[1:] = (data[:-1] < 0x80) & ~WHITE[data[:-1]]
    before[2:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    before[3:] |= (data[:-3] >= 0xE4) & (data[:-3] < 0xF0)
    start = WHITE[data] & before
    kinds = KINDS[data]
    start[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    start[offsets[offsets < len(data)]] = True
    return np.flatnonzero(start)


class RoomTree:
    """A tournament of sequences: every node knows the most room below it."""

    def __init__(self, size: int, most: int):
        self.leaves = 1 << max(most - 1, 1).bit_length()
        self.room = [size] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first sequence that has as much room, and return its number."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        number = node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return number


def pack(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Pack pieces whose lengths descend, none over ``size``.

    Returns (piece, start in the piece, length, sequence, offset in the
    sequence).  All sequences are full, but for the last ones, whose lengths
    are powers of two.
    """
    tree = RoomTree(size, len(lengths))
    sequences: list[list[tuple[int, int, int]]] = []
    for piece, length in enumerate(lengths):
        number = tree.place(length)
        if number == len(sequences):
            sequences.append([])
        sequences[number].append((piece, 0, length))
    free = [size - sum(length for _, _, length in held) for held in sequences]
    order = sorted(range(len(sequences)), key=free.__getitem__)
    last = len(order) - 1
    for at, number in enumerate(order):
        while free[number] and at < last:
            giver = order[last]
            piece, start, length = sequences[giver].pop()
            moved = min(length, free[number])
            sequences[number].append((piece, start, moved))
            free[number] -= moved
            free[giver] += moved
            if moved < length:
                sequences[giver].append((piece, start + moved, length - moved))
            elif not sequences[giver]:
                last -= 1
    out = []
    full = [held for held in sequences if held and sum(length for _, _, length in held) == size]
    for number, held in enumerate(full):
        offset = 0
        for piece, start, length in held:
            out.append((piece, start, length, number, offset))
            offset += length
    number = len(full)
    for held in sequences:
        left = sum(length for _, _, length in held)
        if left in (0, size):
            continue
        room = offset = 0
        for piece, start, length in held:
            while length:
                if not room:
                    room, offset = 1 << left.bit_length() - 1, 0
                    left -= room
                    number += 1
                taken = min(length, room)
                out.append((piece, start, taken, number - 1, offset))
                start, length, room, offset = start + taken, length - taken, room - taken, offset + taken
    return out


PIECE = "start long, length int, doc_tokens long, ids binary"
PLACE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 1024,
    end_id: int = 0,
    group_documents: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
    ids: bool = True,
) -> DataFrame:
    """Cut the documents' token ids into pieces, and give each its place in a sequence.

    Returns for each piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``; with ``ids`` also ``token_ids``, as little-endian unsigned
    32-bit integers.  Sequences hold ``size`` ids, but for a few in each group,
    whose lengths are smaller powers of two.  Every document ends with
    ``end_id``; a null or empty text has only that.  Repeated rows and rows
    without an id are documents of their own.  Other columns are ignored.  An
    empty table gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tools = docs.sparkSession.sparkContext.broadcast(SpacedTokenizer(file.read(), end_id))
    kind = docs.schema[doc_id].dataType
    name = kind.simpleString()
    arrow = to_arrow_type(kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = tools.value.encode(batch.column(1))
            narrow = "<u2" if found.max(initial=0) <= 0xFFFF else "<u4"
            stored, width = found.astype(narrow).tobytes(), int(narrow[-1])
            pieces = -(-counts // size)
            owner = np.repeat(np.arange(len(counts)), pieces)
            start = size * ranges(np.zeros_like(pieces), pieces)
            length = np.minimum(counts[owner] - start, size)
            first = (np.cumsum(counts) - counts)[owner] + start
            values = [stored[width * a : width * (a + n)] for a, n in zip(first.tolist(), length.tolist(), strict=True)]
            arrays = [batch.column(0).take(pa.array(owner)), pa.array(start), pa.array(length, pa.int32())]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts[owner]), pa.array(values, pa.binary())], names=CUT)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, number, waiting = None, 0, []

        def packed() -> pa.RecordBatch:
            """Places of the pieces that wait, in sequences from ``number`` on."""
            nonlocal number
            rows, highest = [], -1
            values = [np.frombuffer(x[4], dtype="<u2" if len(x[4]) == 2 * x[2] else "<u4").astype("<u4") for x in waiting]
            for piece, start, length, sequence, offset in pack([x[2] for x in waiting], size):
                owner, before, _, total, _ = waiting[piece]
                own = values[piece][start : start + length].tobytes()
                place = (group << 32) + number + sequence
                row = (owner, before + start, length, zlib.crc32(own), total, place, offset)
                rows.append((*row, own) if ids else row)
                highest = max(highest, sequence)
            number += highest + 1
            waiting.clear()
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=PLACED)

        for batch in batches:
            for own, *piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                # A group is packed in parts where equal rows make it very large.
                if waiting and (own != group or len(waiting) >= 4 * group_documents):
                    yield packed()
                if own != group:
                    group, number = own, 0
                waiting.append(piece)
        if waiting:
            yield packed()

    CUT = ["doc_id", "start", "length", "doc_tokens", "ids"]
    kinds = [arrow, *[pa.int64()] * 6] + [pa.binary()] * ids
    PLACED = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["token_ids"] * ids
    groups = -(-docs.count() // group_documents) or 1
    pieces = docs.select(F.col(doc_id), F.col(text)).mapInArrow(cut, f"doc_id {name}, {PIECE}")
    group = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)).alias("group")
    dealt = pieces.select(group, "*").repartition("group")
    dealt = dealt.sortWithinPartitions("group", F.desc("length"), "doc_id", "start", "ids")
    return dealt.mapInArrow(deal, f"doc_id {name}, {PLACE}" + ", token_ids binary" * ids)


def packed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every piece of every document, with its place in sequences of 1,024 ids."""
    docs = read_table(spark, root, "documents")
    return pack_documents(docs, vocabulary_path(folder, "byte_bpe_50k.json"), ids=False)
