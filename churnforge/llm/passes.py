"""A stated set of query vectors against all vectors, without pairing rows in Spark.

Queries are dealt to groups of bounded size and all rows to stripes. A task holds
one group and streams one stripe past it, so its memory doesn't grow with the data,
and each query brings back one short list a stripe instead of one a block.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRIPE_ROWS = 4_000_000  # rows that one task streams at most, about


def whole_number_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` with the column ``vector``: ``floor(scale * x)`` of every component x of ``embedding``.

    Rows whose id or vector is null or empty, or whose vector holds a null or
    non-finite number, are left out.
    """
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0)).where(~odd)
    return rows.withColumn("vector", F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v.cast("double"))))


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long number lists as a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def against_all(queries: DataFrame, rows: DataFrame, work, schema: str, group_rows: int) -> DataFrame:
    """What ``work(queries, batches)`` yields for every group of queries and every stripe of rows.

    Both sides have a ``vec_id``; a column that only one side has is null in the
    other. ``work`` gets a table of at most about ``group_rows`` queries and an
    iterator over record batches of rows, and yields record batches of ``schema``.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    groups = max(1, -(-queries.count() // group_rows))
    stripes = max(-(-2 * cores // groups), -(-rows.count() // STRIPE_ROWS))
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asking = queries.withColumns({"passing": F.lit(False), "asked_by": deal(groups)}).withColumn("stripe", every(stripes))
    streamed = rows.withColumns({"passing": F.lit(True), "stripe": deal(stripes)}).withColumn("asked_by", every(groups))
    both = asking.unionByName(streamed, allowMissingColumns=True)
    dealt = both.repartitionById(groups * stripes, F.col("asked_by") * stripes + F.col("stripe")).drop("asked_by", "stripe")

    def run(batches):
        asked, batches = [], iter(batches)
        for batch in batches:
            cut = len(batch) - (pc.sum(batch.column("passing")).as_py() or 0)
            if cut:
                asked.append(batch.slice(0, cut))
            if cut < len(batch):
                if asked:
                    yield from work(pa.Table.from_batches(asked), chain([batch.slice(cut)], batches))
                return

    return dealt.sortWithinPartitions("passing").mapInArrow(run, schema)
