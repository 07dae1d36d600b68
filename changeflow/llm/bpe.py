"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Pre-tokenisation needs no regular expression.  Every character gets a symbol
from a table of code point classes, with the one or two characters after it
taken into account.  Each symbol is a function from the splitter's state to
its next state.  Composing functions is associative and gives only few
different ones, so a scan over small tables finds the state before every
character, and with it where pieces begin.  Distinct pieces are merged once,
many at a time, and cached.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.batches import map_texts
from changeflow.llm.pieces import PieceCache
from changeflow.llm.words import Block, ranges, text_blocks
from changeflow.sources.tables import read_table

# The split pattern of the byte-level vocabularies, which the automaton follows:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
LETTER_OR_NUMBER = r"\p{L}+|\p{N}+|[^\p{L}\p{N}]"

# Code points with the White_Space property.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbols: a letter; a number; white space that more white space or the end
# follows; a space before something else; other white space before something
# else; an apostrophe that begins a contraction of two or three characters;
# anything else.
LETTER, NUMBER, GAP, JOINT, BREAK, SHORT, LONG, OTHER = range(8)
# States: a new piece must begin; within letters, numbers, others, white space;
# after a space that joins what follows; one or two characters of a
# contraction to come.
BEGIN, LETTERS, NUMBERS, OTHERS, GAPS, JOINED, ONE_LEFT, TWO_LEFT = range(8)


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece begins with it."""
    if state in (ONE_LEFT, TWO_LEFT):
        return (BEGIN if state == ONE_LEFT else ONE_LEFT), False
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS, GAP: GAPS}
    if symbol in (JOINT, BREAK):
        return (JOINED if symbol == JOINT else BEGIN), True
    if run[symbol] == state or (state == JOINED and symbol != GAP):
        return run[symbol], False
    return {SHORT: ONE_LEFT, LONG: TWO_LEFT}.get(symbol, run[symbol]), True


class Scanner:
    """States before each symbol, found by an associative scan of state functions."""

    def __init__(self):
        functions = [tuple(step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
        functions += [(f[BEGIN],) * 8 for f in functions]  # the first symbol of a text, whatever came before
        known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
        queue = list(known)
        for f in queue:
            for g in functions:
                both = tuple(g[state] for state in f)
                if both not in known:
                    known[both] = len(known)
                    queue.append(both)
        self.of_symbol = np.array([known[f] for f in functions], dtype=np.uint16)
        self.apply = np.array(queue, dtype=np.uint8)
        self.size = len(queue)
        self.compose = np.array(
            [[known[tuple(g[state] for state in f)] for g in queue] for f in queue], dtype=np.uint16
        ).ravel()
        self.begins = np.array([[step(state, symbol)[1] for symbol in range(8)] for state in range(8)])

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """At each place, the composition of all functions up to it."""
        if len(functions) <= 64:
            out = functions.copy()
            for i in range(1, len(out)):
                out[i] = self.compose[int(out[i - 1]) * self.size + out[i]]
            return out
        width = 64
        rows = -(-len(functions) // width)
        grid = np.full(rows * width, self.of_symbol[OTHER], dtype=np.uint16)
        grid[: len(functions)] = functions
        grid = np.ascontiguousarray(grid.reshape(rows, width).T)
        for i in range(1, width):
            grid[i] = self.compose[grid[i - 1].astype(np.int32) * self.size + grid[i]]
        before = self.scan(grid[-1])[:-1].astype(np.int32) * self.size
        grid[:, 1:] = self.compose[before + grid[:, 1:]]
        return grid.T.ravel()[: len(functions)]

    def begin(self, symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each symbol; ``firsts`` are the places where texts start."""
        functions = self.of_symbol[symbols]
        functions[firsts] = self.of_symbol[symbols[firsts] + 8]
        state = np.zeros(len(symbols), dtype=np.uint8)
        state[1:] = self.apply[self.scan(functions)[:-1], BEGIN]
        state[firsts] = BEGIN
        return self.begins[state, symbols]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, GAP or OTHER for every code point.

    Python's Unicode tables are older than those of the tokenizer library, so
    the library itself tells the class of code points that Python does not know.
    """
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    unknown = []
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))
        if kind[0] == "L":
            table[code] = LETTER
        elif kind[0] == "N":
            table[code] = NUMBER
        elif kind == "Cn" and code < 0x40000:
            unknown.append(code)
    table[SPACES] = GAP
    # A probe character and the first byte of the next one are a token, so they
    # merge exactly where the library leaves both characters in one piece.
    for probe, kind in (("x", LETTER), ("1", NUMBER)):
        ranks = {bytes([i]): i for i in range(256)} | {probe.encode() + bytes([i]): i + 256 for i in range(128, 256)}
        encoding = tiktoken.Encoding("probe", pat_str=LETTER_OR_NUMBER, mergeable_ranks=ranks, special_tokens={})
        ids = np.array(encoding.encode_ordinary("".join(f"\n{probe}{chr(code)}" for code in unknown)))
        table[np.array(unknown)[ids[np.flatnonzero(ids == 10) + 1] >= 256]] = kind
    return table


class Ranks:
    """A vocabulary of byte strings by rank, with the rank of every pair that can merge."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NEVER."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)


NEVER = np.int64(1) << 30
LONG_MERGE = 64


class Encoder:
    """Turns blocks of texts into token ids."""

    def __init__(self, path: str):
        self.ranks = Ranks(path)
        self.scanner = Scanner()
        self.classes = character_classes()
        self.cache = PieceCache(self.merge)

    def pieces(self, block: Block) -> np.ndarray:
        """The byte offsets at which pieces begin."""
        places = np.flatnonzero((block.data & 0xC0) != 0x80)
        codes = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        symbols = self.classes[codes]
        firsts = np.searchsorted(places, np.unique(block.offsets[block.offsets < len(block.data)]))
        last = np.zeros(len(codes) + 1, dtype=bool)
        last[firsts] = True
        last[-1] = True
        last = last[1:]
        white = symbols == GAP
        joint = np.flatnonzero(white[:-1] & ~white[1:] & ~last[:-1])
        symbols[joint] = np.where(codes[joint] == 0x20, JOINT, BREAK)
        for i in np.flatnonzero((codes == 0x27) & ~last):
            if codes[i + 1] in CONTRACTION_ENDS:
                symbols[i] = SHORT
            elif not last[i + 1] and (int(codes[i + 1]), int(codes[i + 2])) in CONTRACTION_PAIRS:
                symbols[i] = LONG
        return places[self.scanner.begin(symbols, firsts)]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and the number of ids of each text."""
        start = self.pieces(block) if len(block.data) else np.zeros(0, dtype=np.int64)
        ids, count = self.cache.lookup(block.data, start, np.append(start[1:], len(block.data)))
        total = np.concatenate([[0], np.cumsum(count)])
        return ids, np.diff(total[np.searchsorted(start, block.offsets)])

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many pieces at once: in each round every piece joins its pair of least rank."""
        long = lengths > LONG_MERGE
        ids = self.ranks.byte_ids[data]
        piece = np.repeat(np.arange(len(lengths)), lengths)
        done_ids, done_pieces = [], []
        if long.any():
            starts = np.cumsum(lengths) - lengths
            for i in np.flatnonzero(long):
                whole = self.merge_long(ids[starts[i] : starts[i] + lengths[i]].tolist())
                done_ids.append(np.array(whole))
                done_pieces.append(np.full(len(whole), i))
            ids, piece = ids[~long[piece]], piece[~long[piece]]
        rank = np.full(len(ids), NEVER)
        rank[:-1] = np.where(piece[:-1] == piece[1:], self.ranks.rank(ids[:-1], ids[1:]), NEVER)
        while len(ids):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), first)
            open_ = best >> 32 < NEVER
            if not open_.all():
                stays = np.repeat(open_, np.diff(np.append(first, len(ids))))
                done_ids.append(ids[~stays])
                done_pieces.append(piece[~stays])
                place = np.cumsum(stays) - 1
                ids, piece, rank = ids[stays], piece[stays], rank[stays]
                best = best[open_]
                if not len(ids):
                    break
                at = place[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            ids[at] = best >> 32
            stays = np.ones(len(ids), dtype=bool)
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            ids, piece, rank = ids[stays], piece[stays], rank[stays]
            self.renew(ids, piece, rank, at)
            self.renew(ids, piece, rank, at[at > 0] - 1)
        ids, piece = np.concatenate(done_ids), np.concatenate(done_pieces)
        return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(lengths))

    def renew(self, ids: np.ndarray, piece: np.ndarray, rank: np.ndarray, at: np.ndarray) -> None:
        """Look up the pairs that begin at ``at`` again."""
        after = np.minimum(at + 1, len(ids) - 1)
        joined = (piece[at] == piece[after]) & (after > at)
        rank[at] = np.where(joined, self.ranks.rank(ids[at], ids[after]), NEVER)

    def merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long piece, with its pairs in a heap by rank and place."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        left = np.array(ids)
        heap = [(rank, i) for i, rank in enumerate(self.ranks.rank(left[:-1], left[1:]).tolist()) if rank < NEVER]
        heapq.heapify(heap)
        known = dict.fromkeys(range(len(ids)))
        known.update({i: rank for rank, i in heap})
        while heap:
            rank, i = heapq.heappop(heap)
            if known[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i], known[gone] = rank, -1, after[gone], None
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (i, before[i]):
                if j < 0:
                    continue
                known[j] = None
                if after[j] < len(ids):
                    found = int(self.ranks.rank(np.array([ids[j]]), np.array([ids[after[j]]]))[0])
                    if found < NEVER:
                        known[j] = found
                        heapq.heappush(heap, (found, j))
        return [i for i in ids if i >= 0]


# The characters after the apostrophe in 's 't 'm 'd and in 're 've 'll.
CONTRACTION_ENDS = frozenset(map(ord, "stmd"))
CONTRACTION_PAIRS = frozenset((ord(a), ord(b)) for a, b in ("re", "ve", "ll"))


class Decoder:
    """Turns token ids back into bytes."""

    def __init__(self, path: str):
        tokens = Ranks(path).tokens
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.length = np.array([len(token) for token in tokens], dtype=np.int64)
        self.start = np.cumsum(self.length) - self.length

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all texts, each text's offset in them (with the end), and each token's end."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return self.data[ranges(self.start[ids], lengths)], offsets, ends


def vocabulary_path(folder: str | None, name: str) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, and ``token_ends``: the byte offset in the text at which each token ends.

    ``path`` is a file of base64 tokens and ranks.  Null and empty texts have
    no tokens.  Existing columns with the added names are replaced.
    """
    tools = docs.sparkSession.sparkContext.broadcast((Encoder(path), Decoder(path)))

    def run(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = tools.value
        ids, ends, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in text_blocks(texts):
            found, count = encoder.encode(block)
            _, offsets, places = decoder.decode(found, count)
            ids.append(found)
            ends.append(places - np.repeat(offsets[:-1], count))
            counts.append(count)
        bounds = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]), pa.int32())
        return [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x), pa.int32())) for x in (ids, ends)]

    return map_texts(docs, text, run, "token_ids array<int>, token_ends array<int>", keep)


def decode_tokens(docs: DataFrame, path: str, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of each row's token ids; null ids give no bytes."""
    tools = docs.sparkSession.sparkContext.broadcast(Decoder(path))

    def run(column: pa.ListArray) -> list[pa.Array]:
        counts = np.array(column.value_lengths().fill_null(0))
        data, offsets, _ = tools.value.decode(np.array(column.flatten(), dtype=np.int64), counts)
        return [pa.array([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())]

    return map_texts(docs, ids, run, "decoded binary", keep)


def token_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded bytes."""
    path = vocabulary_path(folder, "byte_bpe_50k.tiktoken")
    tools = spark.sparkContext.broadcast((Encoder(path), Decoder(path)))

    def run(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = tools.value
        counts, ids_hash, text_hash = [], [], []
        for block in text_blocks(texts):
            ids, count = encoder.encode(block)
            data, offsets, _ = decoder.decode(ids, count)
            counts += count.tolist()
            stored = ids.astype("<u4").tobytes()
            places = (4 * np.concatenate([[0], np.cumsum(count)])).tolist()
            ids_hash += [hashlib.sha256(stored[a:b]).hexdigest() for a, b in zip(places[:-1], places[1:], strict=True)]
            stored = data.tobytes()
            places = offsets.tolist()
            text_hash += [hashlib.sha256(stored[a:b]).hexdigest() for a, b in zip(places[:-1], places[1:], strict=True)]
        return [pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())]

    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return map_texts(docs, "text", run, "n_tokens long, ids_sha256 string, decoded_sha256 string", ["doc_id"])
