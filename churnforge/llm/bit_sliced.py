"""Exact top-k search over a bit-sliced index.

A block of vectors is stored by bits: one bitmap over the rows for each of the top
bits of each component. A query's weighted sum of components is then an addition of
bitmaps, which gives every row's score, less what the dropped low bits add, as
bitmaps too. Walking these from the most significant down finds the k-th highest
sum. Rows whose dropped bits could lift them to it are few, and they are scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.llm.passes import against_all, matrix, whole_number_vectors
from churnforge.scratch import scratch_table
from churnforge.session import table_path

SCALE = 1024
KEPT_BITS = 5  # bits of a component that the index keeps
QUERY_ROWS = 4096  # queries that a task holds at a time, about

TOP_SCORES_SQL = """
with rows as (
    select vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)::bigint) v from embeddings
    where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scored as (
    select q.vec_id query_id, r.vec_id, list_sum(list_transform(range(1, len(q.v) + 1), lambda i: q.v[i] * r.v[i]))::bigint score
    from rows q join rows r on q.vec_id <> r.vec_id where q.vec_id % 100 = 0
)
select query_id, (row_number() over best)::int "rank", vec_id, score from scored
window best as (partition by query_id order by score desc, vec_id)
qualify row_number() over best <= 10
"""


def add_bitmaps(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Per row, the sum of all bitmaps as binary digits. ``columns[i]`` holds the bitmaps worth 2^i; so does the result."""
    digits, carried, place = [], [], 0
    while place < len(columns) or carried:
        stack = np.concatenate([*columns[place : place + 1], *carried])
        carried = []
        while len(stack) > 2:  # a full adder turns three bitmaps into a sum and a carry
            third = len(stack) // 3
            a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
            either = a ^ b
            carried.append(a & b | either & c)
            stack = np.concatenate((either ^ c, stack[3 * third :]))
        if len(stack) == 2:
            carried.append((stack[0] & stack[1])[None])
            stack = stack[:1] ^ stack[1:]
        digits.append(stack[0] if len(stack) else None)
        place += 1
    return digits


class BitSlicedIndex:
    """Bit slices of a block of whole-number vectors."""

    def __init__(self, values: np.ndarray, bits: int = KEPT_BITS):
        self.values, self.bits = values, bits
        self.least = values.min(axis=0)
        self.dropped = max(int((values.max(axis=0) - self.least).max()).bit_length() - bits, 0)
        digits = ((values - self.least) >> self.dropped).T
        flags = np.zeros((bits, values.shape[1], -(-len(values) // 64) * 64), bool)
        for bit in range(bits):
            flags[bit, :, : len(values)] = digits >> bit & 1
        slices = np.packbits(flags, axis=2).view(np.uint64)
        self.slices = np.concatenate((slices, ~slices), axis=1)  # a negative weight adds the complement
        self.everyone = np.packbits(np.arange(flags.shape[2]) < len(values)).view(np.uint64)

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Binary digits of every row's sum of |weight| * digits, complemented where the weight is negative."""
        sizes, column = np.abs(weights), np.arange(len(weights)) + len(weights) * (weights < 0)
        columns = [[] for _ in range(self.bits + int(sizes.max()).bit_length())]
        for shift in range(int(sizes.max()).bit_length()):
            chosen = column[sizes >> shift & 1 == 1]
            for bit in range(self.bits):
                columns[shift + bit].append(self.slices[bit, chosen])
        empty = np.empty((0, len(self.everyone)), np.uint64)
        digits = add_bitmaps([np.concatenate(c) if c else empty for c in columns])
        return [np.zeros_like(self.everyone) if d is None else d for d in digits]

    def contenders(self, weights: np.ndarray, k: int, floor: int | None, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row numbers, exact scores) of all rows that can be among the ``k`` best and reach ``floor``, ``without`` excepted."""
        rows = self.everyone
        if len(without):
            left = np.unpackbits(rows.view(np.uint8))
            left[without] = 0
            rows = np.packbits(left).view(np.uint64)
        digits = self.weighted_sum(weights)
        tied, above, least = rows, 0, 0  # least: the k-th highest sum, found from its highest digit down
        for place in range(len(digits) - 1, -1, -1):
            ones = tied & digits[place]
            count = int(np.bitwise_count(ones).sum())
            if above + count >= k:
                tied, least = ones, least | 1 << place
            else:
                tied, above = tied & ~digits[place], above + count
        gain, loss = int(weights[weights > 0].sum()), int(-weights[weights < 0].sum())
        base = int(weights @ self.least) - (((1 << self.bits) - 1) * loss << self.dropped)
        rest = (1 << self.dropped) - 1
        needed = base + (least << self.dropped) - rest * loss  # the k-th highest row scores this at least
        needed = needed if floor is None else max(needed, floor)
        found = np.flatnonzero(np.unpackbits(self._reaching(digits, rows, -((base + rest * gain - needed) >> self.dropped)).view(np.uint8)))
        return found, self.values[found] @ weights

    @staticmethod
    def _reaching(digits: list[np.ndarray], rows: np.ndarray, least: int) -> np.ndarray:
        """Bitmap of the rows whose sum is ``least`` or more."""
        if least <= 0:
            return rows
        if least.bit_length() > len(digits):
            return np.zeros_like(rows)
        above, tied = np.zeros_like(rows), rows
        for place in range(len(digits) - 1, -1, -1):
            if least >> place & 1:
                tied = tied & digits[place]
            else:
                above |= tied & digits[place]
                tied = tied & ~digits[place]
        return above | tied


def top_scores(vectors: DataFrame, queries: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every row that ``queries`` selects.

    Components x of ``embedding`` count as ``floor(scale * x)``, and scores are
    64-bit integers. Candidates are all rows with another vec_id, ties go to the
    smaller vec_id, and a query with fewer than ``k`` candidates gets them all. A
    repeated row is a candidate each time. Of queries that share an id only the one
    with the least vector asks. Rows with a null id, and vectors that are null, empty or hold a
    null or non-finite number, take no part. All vectors must have one length. Other columns are ignored.
    """
    rows = scratch_table(whole_number_vectors(vectors, scale).select(F.col("vec_id").cast("long"), "vector"), "whole_vectors")
    asked = rows.where(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def search(asked, batches):
        ids, weights = asked["vec_id"].to_numpy(), matrix(asked["vector"])
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)  # (scores, vec_ids), best first
        for batch in batches:
            index, theirs = BitSlicedIndex(matrix(batch.column("vector"))), batch.column("vec_id").to_numpy()
            for place, query in enumerate(ids):
                scores, names = best[place]
                floor = int(scores[-1]) if len(scores) == k else None
                found, new = index.contenders(weights[place], k, floor, np.flatnonzero(theirs == query))
                if len(found):
                    scores, names = np.concatenate((scores, new)), np.concatenate((names, theirs[found]))
                    order = np.lexsort((names, -scores))[:k]
                    best[place] = scores[order], names[order]
        scores, names = (np.concatenate(c) for c in zip(*best))
        owner = np.repeat(ids, [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(names), pa.array(scores)], ["query_id", "vec_id", "score"])

    found = against_all(asked, rows, search, "query_id long, vec_id long, score long", QUERY_ROWS)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_embedding_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest whole-number inner products of every hundredth embedding with all others."""
    return top_scores(spark.read.parquet(table_path(source_dir, "embeddings")), F.col("vec_id") % 100 == 0)
