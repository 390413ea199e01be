"""Byte-level BPE as matrix rounds.

Texts are cut by the split pattern, and distinct pieces are grouped by length
into padded matrices, one piece a row. In each round every row merges its
leftmost pair of least rank and closes the gap; rows without a mergeable pair
are finished. Pairs are found in a hash table held in numpy arrays.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.session import table_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int64).max
CACHE_CHUNKS = 1_000_000
WIDEST_ROW = 256
SLAB_CHARS = 1 << 20

_codecs: dict[int, ByteBpe] = {}


class PairTable:
    """Open-addressing hash table from pairs of token ids to the rank of their joined bytes."""

    MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys, values = np.array(pairs or [(0, 0)], np.int64).T[:, : len(pairs)]
        self.bits = max(4, int(2 * len(pairs)).bit_length() + 1)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int64)
        slots = self._slots(keys)
        while len(keys):  # each free slot takes one key; the others move on by one
            free = self.keys[slots] == -1
            taken, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[taken], self.values[taken] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * self.MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_RANK`` where it can't merge. Ids below 0 (padding) never merge."""
        keys = left << 32 | right
        slots = self._slots(np.ascontiguousarray(keys))
        stored = self.keys[slots]
        found = np.where(stored == keys, self.values[slots], NO_RANK)
        astray = np.nonzero((stored != keys) & (stored != -1) & (left >= 0) & (right >= 0))
        while len(astray[0]):
            slots[astray] = (slots[astray] + 1) & ((1 << self.bits) - 1)
            stored = self.keys[slots[astray]]
            hit = stored == keys[astray]
            found[astray] = np.where(hit, self.values[slots[astray]], NO_RANK)
            on = ~hit & (stored != -1)
            astray = tuple(axis[on] for axis in astray)
        return np.where((left >= 0) & (right >= 0), found, NO_RANK)


class ByteBpe:
    """Encoder and decoder for a vocabulary of ranked byte strings (base64 token and rank a line)."""

    def __init__(self, rank_lines: bytes, pattern: str = PATTERN):
        self.of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.of.items()}
        self.byte_ids = np.array([self.of[bytes([b])] for b in range(256)], np.int64)
        self.pairs = PairTable(self.of)
        self.split = regex.compile(pattern).findall
        self.spaced: dict[str, bytes] = {}  # ids of chunks that follow a single space

    def _merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of pieces of at most ``WIDEST_ROW`` bytes, as one padded matrix."""
        sizes = np.array([len(p) for p in pieces])
        ids = np.full((len(pieces), sizes.max()), -1, np.int64)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rows, done = np.arange(len(pieces)), [None] * len(pieces)
        while len(rows):
            ranks = self.pairs.ranks(ids[:, :-1], ids[:, 1:]) if ids.shape[1] > 1 else np.full((len(rows), 1), NO_RANK)
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            going = best != NO_RANK
            for row, line in zip(rows[~going], ids[~going]):
                done[row] = line[line >= 0]
            rows, ids, at, best = rows[going], ids[going], at[going], best[going]
            if len(rows):
                ids[np.arange(len(rows)), at] = best
                columns = np.arange(ids.shape[1] - 1)
                ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: the same merges in the same order, by a heap, in near-linear time."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda a, b: self.of.get(self.tokens[ids[a]] + self.tokens[ids[b]])
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(i, i + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = r, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := rank(a, b)) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0])

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each distinct piece, as little-endian unsigned 32-bit integers."""
        coded = {p: np.array([self.of[p]], "<u4").tobytes() for p in pieces if p in self.of}
        rest = sorted({p for p in pieces if p not in coded}, key=len)
        while rest and len(rest[-1]) > WIDEST_ROW:
            piece = rest.pop()
            coded[piece] = self._merge_long(piece).astype("<u4").tobytes()
        at = 0
        while at < len(rest):  # rows of one matrix differ little in length
            end = at
            while end < len(rest) and len(rest[end]) <= len(rest[at]) * 5 // 4 + 1 and end - at < 1 << 14:
                end += 1
            coded |= {p: i.astype("<u4").tobytes() for p, i in zip(rest[at:end], self._merge_rows(rest[at:end]))}
            at = end
        return coded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers.

        The split pattern always begins a new piece at a single space between two
        other characters, so the chunks between such spaces are encoded once each.
        """
        chunks = [chunks_of(text) for text in texts]
        if len(self.spaced) > CACHE_CHUNKS:
            self.spaced.clear()
        first = {c[0] for c in chunks}
        new = {chunk for c in chunks for chunk in c[1:] if chunk not in self.spaced}
        cut = {c: [p.encode() for p in self.split(c)] for c in first | {" " + c for c in new}}
        coded = self.encode_pieces([p for pieces in cut.values() for p in pieces])
        whole = {c: b"".join(map(coded.__getitem__, pieces)) for c, pieces in cut.items()}
        self.spaced |= {c: whole[" " + c] for c in new}
        return [whole[c[0]] + b"".join(map(self.spaced.__getitem__, c[1:])) for c in chunks]

    def decode(self, ids: bytes) -> bytes:
        """Bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_DOUBTFUL_SPACE = re.compile(r"\s (?:\s|\Z)")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def chunks_of(text: str) -> list[str]:
    """The text cut at spaces where the split pattern begins a piece whatever surrounds it."""
    return _SAFE_SPACE.split(text) if _DOUBTFUL_SPACE.search(text) else text.split(" ")


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row: token ids, and the bytes that decoding them gives back.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as
    empty and has no ids. Repeated rows are returned each; other columns are ignored.
    """
    with open(rank_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(content := file.read())
    name = zlib.crc32(content)

    def run(batches):
        codec = _codecs.get(name) or _codecs.setdefault(name, ByteBpe(vocabulary.value))
        for batch in batches:
            start, chars, texts = 0, 0, []
            for at, value in enumerate(batch.column(1)):
                texts.append(value.as_py() or "")
                chars += len(texts[-1])
                if chars >= SLAB_CHARS or at + 1 == len(batch):
                    ids = codec.encode(texts)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(texts)), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())],
                        ["doc_id", "ids", "decoded"],
                    )
                    start, chars, texts = at + 1, 0, []

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encoded_document_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_documents(spark.read.parquet(table_path(source_dir, "documents")), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
