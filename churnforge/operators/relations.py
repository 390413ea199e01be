"""How strongly columns move together, by ranks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.ranking import exclusive_prefix_sums, value_buckets
from churnforge.scratch import scratch_table


def rank_correlations(df: DataFrame, columns: Sequence[str], label: str = "is_churn") -> DataFrame:
    """Per label and pair of ``columns``: the rows that have both values, and their rank correlation.

    A value's rank depends on which rows have the other column too, so each value gets
    one rank for each possible partner. All of these come from one count by value and
    one running sum; rows then look their ranks up. Ranks are kept as distances from the
    mean rank, which makes the correlation a ratio of plain sums. Rows without a label
    are left out; NaN is missing.
    """
    cells = F.array(*[F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in columns])
    labelled = df.where(F.col(label).isNotNull())
    rows = scratch_table(labelled.select(F.monotonically_increasing_id().alias("row"), F.col(label).alias("label"), cells.alias("cells")), "relation_rows")
    long = rows.select("row", "label", "cells", F.posexplode("cells").alias("column", "value"))

    key, partners = ["label", "column"], range(len(columns))
    with_partner = [F.count(F.col("cells")[i]).alias(f"w{i}") for i in partners]
    weighted = scratch_table(long.where("value is not null").groupBy(*key, "value").agg(*with_partner), "relation_values")
    summed = exclusive_prefix_sums(value_buckets(weighted, key), key, ["value"], [f"w{i}" for i in partners])
    from_mean = [F.col(f"w{i}_before") + (F.col(f"w{i}") - F.col(f"w{i}_total")) / 2 for i in partners]
    ranks = summed.select(*key, "value", F.array(*from_mean).alias("ranks"))

    found = long.drop("cells").join(ranks, [*key, "value"], "left")
    ranked = found.groupBy("row", "label").agg(*[F.max(F.when(F.col("column") == i, F.col("ranks"))).alias(f"r{i}") for i in partners])
    pairs = [F.struct(F.lit(columns[a]).alias("first_column"), F.lit(columns[b]).alias("second_column"),
                      F.col(f"r{a}")[b].alias("x"), F.col(f"r{b}")[a].alias("y")) for a, b in combinations(partners, 2)]
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    total = lambda product: F.sum(F.when(both, product))
    spread = F.sqrt(total(F.col("x") * F.col("x"))) * F.sqrt(total(F.col("y") * F.col("y")))
    return ranked.select("label", F.inline(F.array(*pairs))).groupBy(F.col("label").alias(label), "first_column", "second_column").agg(
        F.count_if(both).alias("rows"), F.try_divide(total(F.col("x") * F.col("y")), spread).alias("rank_correlation")
    )
