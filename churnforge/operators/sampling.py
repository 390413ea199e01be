"""Exact-size, seeded splits, downsampling and stratified folds.

``randomSplit`` and ``sampleBy`` give approximate sizes and depend on
partitioning. Here every assignment follows a row's seeded rank (see
:mod:`churnforge.operators.ranking`): sizes are exact, the result depends only
on seed, purpose and key, and no global sort is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.ranking import seeded_cuts
from churnforge.sources.tables import KEY

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 10
DOWNSAMPLE_FRACTION = 0.3
DOWNSAMPLE_SEED = 10
FOLDS = 5
FOLD_SEED = 10
THREE_WAY_FRACTIONS = (0.75, 0.15, 0.1)
THREE_WAY_SEED = 30
RESPLIT_FRACTION = 0.15


def holdout_split(
    df: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
    key: str = KEY,
    holdout_name: str = "validation",
    rest_name: str = "train",
    purpose: str = "holdout",
) -> DataFrame:
    """Add ``split``: exactly ``ceil(fraction * n)`` rows get ``holdout_name``, the rest ``rest_name``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"holdout fraction must lie in [0, 1], got {fraction}")
    marked = seeded_cuts(df, key, seed, purpose, lambda n: {"holdout": _ceil_frac(n, fraction)})
    split = F.when(F.col("_pass_holdout"), F.lit(holdout_name)).otherwise(F.lit(rest_name))
    return marked.withColumn("split", split).drop("_pass_holdout")


# Cut points are computed in decimal: in floating point f * n can land a hair
# above an integer and ceil would overshoot by one.
def _ceil_frac(n, fraction: float):
    return F.ceil(n.cast("decimal(38,0)") * F.lit(fraction).cast("decimal(20,10)")).cast("long")


def _floor_frac(n, fraction: float):
    return F.floor(n.cast("decimal(38,0)") * F.lit(fraction).cast("decimal(20,10)")).cast("long")


def check_fractions(fractions: Sequence[float]) -> None:
    """Three positive fractions that sum to one, else ``ValueError``."""
    if len(fractions) != 3 or any(not isinstance(f, (int, float)) or isinstance(f, bool) for f in fractions):
        raise ValueError(f"expected three numeric fractions, got {fractions!r}")
    if any(f <= 0 for f in fractions) or not math.isclose(sum(fractions), 1.0, abs_tol=1e-9):
        raise ValueError(f"fractions must be positive and sum to 1, got {fractions!r}")


def three_way_split(
    df: DataFrame, fractions: Sequence[float] = THREE_WAY_FRACTIONS, seed: int = THREE_WAY_SEED, key: str = KEY
) -> DataFrame:
    """Add ``split``: first ``floor(f0 n)`` ranks 'train', up to ``floor((f0+f1) n)`` 'validation', rest 'test'."""
    check_fractions(fractions)
    f0, f1 = fractions[0], fractions[0] + fractions[1]
    marked = seeded_cuts(df, key, seed, "three_way", lambda n: {"train": _floor_frac(n, f0), "validation": _floor_frac(n, f1)})
    split = (
        F.when(F.col("_pass_train"), F.lit("train"))
        .when(F.col("_pass_validation"), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return marked.withColumn("split", split).drop("_pass_train", "_pass_validation")


def downsample_flag(
    df: DataFrame,
    label: str = "is_churn",
    fraction: float = DOWNSAMPLE_FRACTION,
    seed: int = DOWNSAMPLE_SEED,
    key: str = KEY,
    negative: int = 0,
) -> DataFrame:
    """Add ``kept``: every non-negative row, and exactly ``floor(fraction * n0)`` negatives."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"downsample fraction must lie in [0, 1], got {fraction}")
    negatives = df.where(F.col(label) == negative).select(key)
    marked = seeded_cuts(df, key, seed, "downsample", lambda n: {"keep": _floor_frac(n, fraction)}, ranked=negatives)
    kept = F.when(F.col(label) == negative, F.col("_pass_keep")).otherwise(F.lit(True))
    return marked.withColumn("kept", kept).drop("_pass_keep")


def stratified_folds(
    df: DataFrame, label: str = "is_churn", k: int = FOLDS, seed: int = FOLD_SEED, key: str = KEY
) -> DataFrame:
    """Add ``fold`` in ``0..k-1``: within each label, consecutive seeded-rank blocks of near-equal size.

    Fold ``j`` of a label with ``n`` rows holds ranks ``floor(j n / k) + 1 .. floor((j + 1) n / k)``,
    so fold sizes within a label differ by at most one.
    """
    if k < 2:
        raise ValueError(f"need at least two folds, got {k}")

    def cuts(n):
        return {f"f{j}": F.floor(n * F.lit(j) / F.lit(k)).cast("long") for j in range(1, k)}

    marked = seeded_cuts(df, key, seed, "folds", cuts, [label])
    passes = [F.col(f"_pass_f{j}").cast("int") for j in range(1, k)]
    fold = F.lit(k - 1) - sum(passes[1:], passes[0])
    return marked.withColumn("fold", fold.cast("int")).drop(*[f"_pass_f{j}" for j in range(1, k)])
