"""Token ids of a text collection, stored compressed in document order.

A collection is a folder of Parquet files.  Each row is a block of whole
documents: their ids and lengths, and their token ids as segments of a range
coder.  Every segment has a checkpoint (the coder's states and the place of
its words) and a checksum, so readers may start at any of them.  Parquet's own
commit makes writing safe when executors are lost.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm import rans
from changeflow.llm.bpe import vocabulary_path
from changeflow.llm.pieces import PieceCache
from changeflow.llm.words import find_words, lower_ascii, ranges, text_blocks
from changeflow.session import run_dir
from changeflow.sources.tables import read_table

BLOCK_TOKENS = 4 * rans.SEGMENT
PLAIN_BLOCKS = "part int, block int, doc_ids array<long>, lengths array<int>, ids binary"
CODED_BLOCKS = (
    "part int, block int, doc_ids array<long>, lengths array<int>, "
    "segments array<struct<count:int,words:int,crc:long>>, states binary, words binary"
)


class WordTokenizer:
    """The tokenizers library, asked once for each distinct word.

    Fits tokenizers that split at white space and drop it.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition = definition
        self.end_id = end_id
        self.parts = PieceCache(self.encode_parts, 1 << 20)
        self.words = PieceCache(self.encode_words, 1 << 19)
        self.tokenizer = self.bare = None

    def __getstate__(self):
        return {"definition": self.definition, "end_id": self.end_id}

    def __setstate__(self, state):
        self.__init__(**state)

    def encode_words(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words part by part: ASCII letters never share a token with ASCII marks beside them."""
        kind = KINDS[data]
        start = np.zeros(len(data), dtype=bool)
        start[1:] = kind[1:] + kind[:-1] == LETTER + MARK
        first = np.cumsum(lengths) - lengths
        start[first] = True
        start = np.flatnonzero(start)
        ids, count = self.parts.lookup(data, start, np.append(start[1:], len(data)))
        return ids, np.add.reduceat(count, np.searchsorted(start, first))

    def encode_parts(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.tokenizer is None:
            self.load()
        ends = np.cumsum(lengths).tolist()
        stored = data.tobytes()
        parts = [stored[a:b].decode("utf-8") for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        plain = [SMALL_LETTERS.fullmatch(part) is not None for part in parts]
        easy = iter(self.bare.encode_batch_fast([x for x, own in zip(parts, plain, strict=True) if own], add_special_tokens=False))
        hard = iter(self.tokenizer.encode_batch_fast([x for x, own in zip(parts, plain, strict=True) if not own], add_special_tokens=False))
        found = [next(easy if own else hard).ids for own in plain]
        counts = np.array([len(x) for x in found], dtype=np.int64)
        return np.fromiter((i for x in found for i in x), dtype=np.int32, count=counts.sum()), counts

    def load(self) -> None:
        """Load the tokenizer, and a form of it for single words that need no normalising or splitting."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = True
        self.bare = Tokenizer.from_str(self.definition)
        self.bare.encode_special_tokens = True
        self.bare.normalizer = Sequence([])
        self.bare.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id behind it, and their numbers."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for block in text_blocks(texts):
            data = lower_ascii(block.data)
            words = find_words(data, block.offsets)
            found, count = self.words.lookup(data, words.start, words.end)
            total = np.diff(np.concatenate([[0], np.cumsum(count)])[words.first])
            out = np.full(len(found) + len(total), self.end_id, dtype=np.int32)
            out[ranges(np.cumsum(total + 1) - total - 1, total)] = found
            ids.append(out)
            counts.append(total + 1)
        return np.concatenate(ids), np.concatenate(counts)


SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
LETTER, MARK = 1, 4
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KINDS[[i for i in range(0x21, 0x7F) if not chr(i).isalnum() and chr(i) != "'"]] = MARK


def plain_blocks(docs: DataFrame, tokenizer: WordTokenizer, doc_id: str, text: str) -> DataFrame:
    """Blocks of plain ids: documents in order of their id, parts and blocks numbered in that order."""
    tools = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, names, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(x) for x in parts]
            ids = np.concatenate(parts).astype("<u4" if max(map(np.max, parts)) > 0xFFFF else "<u2").tobytes()
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": number, "doc_ids": names, "lengths": lengths, "ids": ids}], PLAIN_SCHEMA
            )

        for batch in batches:
            ids, counts = tools.value.encode(batch.column(1))
            for name, piece in zip(batch.column(0).to_pylist(), np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                if parts and size + len(piece) > BLOCK_TOKENS:
                    yield block()
                    number, names, parts, size = number + 1, [], [], 0
                names.append(name)
                parts.append(piece)
                size += len(piece)
        if parts:
            yield block()

    ordered = docs.select(F.col(doc_id).cast("long"), F.col(text)).repartitionByRange(F.col(doc_id).cast("long"))
    return ordered.sortWithinPartitions(doc_id).mapInArrow(run, PLAIN_BLOCKS)


LISTS = [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))]
PLAIN_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), *LISTS, ("ids", pa.binary())])


def block_ids(stored: bytes, lengths: list[int]) -> np.ndarray:
    """A block's ids, stored in two or four bytes each."""
    return np.frombuffer(stored, dtype="<u2" if len(stored) == 2 * sum(lengths) else "<u4")


def count_ids(blocks: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs; one partial table per task, summed in Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for stored, lengths in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total += np.bincount(block_ids(stored, lengths), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["id", "n"])

    counts = blocks.select("ids", "lengths").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = np.zeros(vocabulary, dtype=np.int64)
    for row in counts.collect():  # at most one row for each id of the vocabulary
        table[row.id] = row.n
    return table


def encode_blocks(blocks: DataFrame, table: rans.Table) -> DataFrame:
    tools = blocks.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = rans.cut(block_ids(row.pop("ids"), row["lengths"]))
                coded = rans.encode(parts, tools.value)
                row["segments"] = [
                    {"count": x.count, "words": len(x.words), "crc": zlib.crc32(part.astype("<u4").tobytes())}
                    for x, part in zip(coded, parts, strict=True)
                ]
                row["states"] = np.concatenate([x.states for x in coded]).astype("<u8").tobytes()
                row["words"] = np.concatenate([x.words for x in coded]).astype("<u4").tobytes()
                yield pa.RecordBatch.from_pylist([row], CODED_SCHEMA)

    return blocks.mapInArrow(run, CODED_BLOCKS)


CHECKPOINT = pa.struct([("count", pa.int32()), ("words", pa.int32()), ("crc", pa.int64())])
CODED_SCHEMA = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), *LISTS]
    + [("segments", pa.list_(CHECKPOINT)), ("states", pa.binary()), ("words", pa.binary())]
)


def decode_block(row: dict, table: rans.Table) -> np.ndarray:
    """All ids of a stored block; a wrong checksum is an error."""
    states = np.frombuffer(row["states"], dtype="<u8").reshape(-1, rans.LANES)
    words = np.frombuffer(row["words"], dtype="<u4")
    ends = np.cumsum([x["words"] for x in row["segments"]])
    coded = [
        rans.Segment(x["count"], states[i], words[ends[i] - x["words"] : ends[i]]) for i, x in enumerate(row["segments"])
    ]
    parts = rans.decode(coded, table)
    for part, segment in zip(parts, row["segments"], strict=True):
        if zlib.crc32(part.astype("<u4").tobytes()) != segment["crc"]:
            raise ValueError(f"part {row['part']} block {row['block']}: a segment's checksum does not match")
    return np.concatenate(parts)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize documents and store their ids under ``folder`` (which must not exist yet).

    Each document's ids end with ``end_id``; a null or empty text has only
    that.  Documents are stored in ascending order of their id, null ids first
    and equal ids side by side.  Other columns are ignored.  An empty table
    gives a collection without documents.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    parsed = json.loads(definition)
    known = [*parsed["model"]["vocab"].values(), *(token["id"] for token in parsed["added_tokens"]), end_id]
    plain = run_dir(docs.sparkSession, "token-ids")
    tokenizer = WordTokenizer(definition, end_id)
    plain_blocks(docs, tokenizer, doc_id, text).write.option("compression", "zstd").parquet(plain)
    blocks = docs.sparkSession.read.parquet(plain)
    counts = count_ids(blocks, max(known) + 1)
    frequencies = [(i, int(n)) for i, n in enumerate(counts)]
    docs.sparkSession.createDataFrame(frequencies, "id int, n long").coalesce(1).write.parquet(f"{folder}/frequencies")
    encode_blocks(blocks, rans.Table(counts)).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32``.

    With ``ids``, also ``token_ids``: the ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.parquet(f"{folder}/frequencies").orderBy("id").collect()  # one row for each id of the vocabulary
    tools = spark.sparkContext.broadcast(rans.Table(np.array([row.n for row in rows])))
    names = ["part", "block", "doc_id", "before", "n_tokens", "ids_crc32"] + ["token_ids"] * ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored = decode_block(row, tools.value).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                parts = [stored[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)]
                arrays = [pa.array([row[name]] * len(parts), pa.int32()) for name in ("part", "block")]
                arrays += [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64())]
                arrays += [pa.array(row["lengths"], pa.int64()), pa.array(map(zlib.crc32, parts), pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays + [pa.array(parts, pa.binary())] * ids, names=names)

    blocks = spark.read.parquet(f"{folder}/blocks")
    schema = "part int, block int, doc_id long, before long, n_tokens long, ids_crc32 long" + ", token_ids binary" * ids
    documents = blocks.mapInArrow(run, schema)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x).alias("n"))
    # One row for each part: the number of a range partition, of which there are few.
    totals = [(row.part, row.n) for row in sizes.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()]
    bases = np.cumsum([0, *(n for _, n in totals)]).tolist()
    base = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, bases, strict=False)], "part int, base long")
    earlier = Window.partitionBy("part").orderBy("block")
    places = sizes.withColumn("inside", F.sum("n").over(earlier) - F.col("n")).join(F.broadcast(base), "part")
    places = places.select("part", "block", (F.col("base") + F.col("inside")).alias("place"))
    return documents.join(places, ["part", "block"]).select(
        "doc_id", (F.col("place") + F.col("before")).alias("start"), *names[4:]
    )


def stored_token_ids(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents, and return what their files hold of each."""
    files = run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), files, vocabulary_path(folder, "word_bpe_49k.json"))
    return read_token_files(spark, files, ids=False)
