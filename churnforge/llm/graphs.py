"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.scratch import scratch_table


def _toward_least(edges: DataFrame, keep_below: bool) -> DataFrame:
    """Reattach each node's neighbours to its least neighbour: those above it, or those below it and the node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    if keep_below:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("a", F.col("least").alias("b")))
    above = edges.join(least, "a").where("b > a")
    return above.select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an undirected edge list (a, b); root is the least node reachable.

    Alternates two star contractions until nothing moves, which takes about as
    many rounds as the logarithm of the longest chain. Each round is written to
    a scratch table. Loops (a = b) are ignored, so a node with no other edge
    isn't returned.
    """
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, seen = scratch_table(down, "component_edges"), None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both, keep_below=False)
        small = _toward_least(large, keep_below=True).where("a <> b").distinct()
        down = scratch_table(small, "component_edges")
