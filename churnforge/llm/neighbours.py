"""Nearest vectors by a block matrix join with 8-bit product tiles.

Vectors are cut into blocks and quantised to 8-bit integers with a scale of their
own. A tile multiplies a block of queries by a block of vectors. Rounding changes
each inner product by a known amount at most, so a pair whose upper bound lies
below the k-th best lower bound of its query can't be among the nearest. Pairs that
survive are computed again in double precision, each tile keeps its best k, and
heaps merge the tiles' lists. The result is exact.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.scratch import scratch_table
from churnforge.session import table_path

BLOCK_ROWS = 4096
MERGE_TILES = 64  # tile lists one merge takes at a time


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows that can take part: no null id or vector, all numbers finite, not all zero."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where("vec_id is not null and vector is not null").where(~odd & F.exists("vector", lambda x: x != 0))


def _quantised(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit values, scale of each row, sum of their sizes)."""
    scale = np.abs(rows).max(axis=1) / 127
    scale[scale == 0] = np.finfo(float).tiny
    values = np.rint(rows / scale[:, None]).astype(np.int8)
    return values, scale, np.abs(values.astype(np.int32)).sum(axis=1)


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """(query row, vec_id, score) of each query's k nearest rows of the block, itself left out."""
    (a, a_scale, a_sum), (b, b_scale, b_sum) = _quantised(queries), _quantised(block)
    product = (a.astype(np.float32) @ b.T.astype(np.float32)).astype(float)  # whole numbers below 2^24 for up to 1,040 dimensions
    scales = a_scale[:, None] * b_scale
    error = scales * ((a_sum[:, None] + b_sum) / 2 + queries.shape[1] / 4) * (1 + 1e-6)
    middle = product * scales
    own = query_ids[:, None] == ids
    lower = np.where(own, -np.inf, middle - error)
    least = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(lower), -np.inf)
    rows, columns = np.nonzero((middle + error >= least[:, None]) & ~own)
    scores = np.concatenate([np.einsum("ij,ij->i", queries[rows[at : at + 65536]], block[columns[at : at + 65536]]) for at in range(0, len(rows), 65536)] or [np.empty(0)])
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], ids[columns[place < k]], scores[place < k]


def nearest(vectors: DataFrame, queries: F.Column, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of every row that ``queries`` selects.

    Candidates are all other rows, nearest first, ties to the smaller vec_id; a
    query with fewer than ``k`` candidates gets them all. Vectors that are null,
    zero or hold a null or non-finite number take no part. All vectors must have one length.
    Of equal vectors only the k + 1 smallest ids can be anyone's neighbours, so
    the others are left out of the blocks.
    """
    rows = scratch_table(usable_vectors(vectors), "vectors")
    total = rows.count()
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = rows.withColumn("copy", first).where(F.col("copy") <= k + 1)
    deal = lambda id_column, blocks: F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int")
    asked = rows.where(queries)
    query_blocks, blocks = (max(1, -(-n // block_rows)) for n in (asked.count(), total))
    sides = [
        candidates.select("vec_id", "vector", deal("vec_id", blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block")),
        asked.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), deal("vec_id", query_blocks).alias("query_block"))
        .toDF("query_id", "query", "block", "query_block"),
    ]

    def tile(block: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(block) and len(some):
            matrix, ids, number = np.stack(block["vector"]), block["vec_id"].to_numpy(), int(block["block"].iloc[0])
            for at in range(0, len(some), 256):
                part = some.iloc[at : at + 256]
                row, found, score = best_in_tile(np.stack(part["query"]), part["query_id"].to_numpy(), matrix, ids, k)
                parts.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[row], "merge": number // MERGE_TILES, "vec_id": found, "score": score}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "merge": [], "vec_id": [], "score": []})

    keys = ["block", "query_block"]
    lists = sides[0].groupBy(keys).cogroup(sides[1].groupBy(keys)).applyInPandas(tile, "query_id long, merge int, vec_id long, score double")

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(-found["score"], found["vec_id"]))
        scores, ids = zip(*best)
        return pd.DataFrame({"query_id": found["query_id"].iloc[0], "merge": found["merge"].iloc[0] // MERGE_TILES, "rank": range(1, len(best) + 1), "vec_id": ids, "score": [-s for s in scores]})

    schema = "query_id long, merge int, rank int, vec_id long, score double"
    levels = 1
    while MERGE_TILES**levels < blocks:
        levels += 1
    merged = reduce(lambda found, _: found.groupBy("query_id", "merge").applyInPandas(merge, schema), range(levels), lists)
    return merged.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest(spark.read.parquet(table_path(source_dir, "embeddings")), F.col("vec_id") % 20 == 0)
