"""How far the model's inputs have moved between two snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.operators.ranking import exclusive_prefix_sums, value_buckets
from churnforge.scratch import scratch_table

BINS = 10
LEAST_SHARE = 0.0001  # of a bin that one of the snapshots lacks


def _cells(df: DataFrame, features: Sequence[str], baseline: int) -> DataFrame:
    """(feature, value, baseline, current): one row a cell; NaN is missing."""
    cells = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in features]
    return df.select(F.inline(F.array(*cells))).select("*", F.lit(baseline).alias("baseline"), F.lit(1 - baseline).alias("current"))


def feature_drift(baseline: DataFrame, current: DataFrame, continuous: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Per feature, its missing values in both snapshots and its population stability index.

    Continuous features are binned by tenths of the baseline, categories by value, and
    missing values have a bin of their own. Cells are counted by value before anything
    is ordered. The number of baseline values below a value decides its bin, so the
    edges themselves are never needed.
    """
    features = [*continuous, *categories]
    cells = _cells(baseline, features, 1).unionAll(_cells(current, features, 0))
    sums = [F.sum(c).alias(c) for c in ("baseline", "current")]
    counts = scratch_table(cells.groupBy("feature", "value").agg(*sums), "drift_counts")

    ordered = F.col("feature").isin(list(continuous)) & F.col("value").isNotNull()
    ranked = exclusive_prefix_sums(value_buckets(counts.where(ordered), ["feature"]), ["feature"], ["value"], ["baseline"])
    edges_below = F.floor(F.try_divide(F.col("baseline_before") * BINS, "baseline_total"))
    tenth = F.least(F.coalesce(edges_below, F.lit(0)), F.lit(BINS - 1)).cast("double")
    placed = ranked.select("feature", tenth.alias("bin"), "baseline", "current").unionAll(counts.where(~ordered))

    bins, feature = placed.groupBy("feature", "bin").agg(*sums), Window.partitionBy("feature")
    shares = bins.select("feature", "bin", *[F.try_divide(c, F.sum(c).over(feature)).alias(c) for c in ("baseline", "current")])
    before, now = (F.greatest(c, F.lit(LEAST_SHARE)) for c in ("baseline", "current"))
    missing = lambda c: (F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col(c))), F.lit(0.0)) * 100).alias(f"{c}_missing_pct")
    return shares.groupBy("feature").agg(missing("baseline"), missing("current"), F.sum((now - before) * F.ln(now / before)).alias("psi"))
