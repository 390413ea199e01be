"""Cross-validation and hyperparameter search over the fold-tagged training rows.

Tree learners fit all candidates and folds in one Spark job, in which each task
takes one block of rows under one setting. For logistic regression, MLlib fits of
several candidates and folds run at a time from a thread pool. Either way, the
held-out scores of all folds are one table, scored by grouped aggregation.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators import learners as L
from churnforge.operators import trees
from churnforge.operators.metrics import binary_report, confusion, count_metrics, population_std
from churnforge.scratch import scratch_table

FOLD_METRICS = ("f1",)
COUNT_METRICS = {"f1", "precision", "recall", "accuracy", "hard_label_auc"}
MAX_PARALLEL_FITS = 8

# Search spaces as lists of sub-grids; a candidate is one combination of one sub-grid,
# enumerated with the first key outermost.
SPACES: dict[str, list[dict[str, list]]] = {
    "logistic_regression": [{"penalty": ["l2"], "C": [1, 0.5]}, {"penalty": ["l1"], "C": [1, 0.5]}],
    "decision_tree": [{"criterion": ["gini", "entropy"], "min_samples_split": [2, 5, 10, 25, 50], "min_samples_leaf": [1, 5, 10, 25]}],
    "random_forest": [
        {
            "criterion": ["gini", "entropy"],
            "min_samples_split": [2, 5, 10, 25, 50],
            "min_samples_leaf": [1, 5, 10, 25],
            "n_estimators": [100, 250, 500, 1000],
        }
    ],
    "gradient_boosting": [
        {"learning_rate": [0.1, 0.05, 0.01, 0.001], "n_estimators": [100, 200, 500, 1000], "subsample": [1, 0.8, 0.6, 0.4], "max_depth": [3, 5, 10]}
    ],
    "boosted_onehot": [
        {"n_estimators": [100, 500, 1000], "max_depth": [3, 5, 10], "learning_rate": [0.5, 0.1, 0.01, 0.001], "subsample": [0.6, 0.8, 1]}
    ],
    "boosted_ordinal": [
        {
            "learning_rate": [0.001, 0.01, 0.1],
            "max_depth": [3, 5, 10, 50],
            "n_estimators": [50, 100, 500, 1000],
            "subsample": [1, 0.8],
            "min_samples_leaf": [100, 500, 1000],
            "num_leaves": [6, 24, 500],
        }
    ],
}

REFINED_ORDINAL_GRID = [
    {"learning_rate": [0.08, 0.09, 0.1], "max_depth": [8, 10, 12], "n_estimators": [50, 60], "num_leaves": [400, 500], "subsample": [1], "min_samples_leaf": [100]}
]


def grid_candidates(space: Sequence[dict[str, list]]) -> list[dict]:
    """Every combination of every sub-grid, in declaration order (first key outermost)."""
    out = []
    for sub in space:
        keys = list(sub)
        for combo in itertools.product(*[sub[k] for k in keys]):
            out.append(dict(zip(keys, combo)))
    return out


def random_candidates(space: Sequence[dict[str, list]], n: int, seed: int = L.SEED) -> list[dict]:
    """``n`` distinct candidates drawn without replacement with a fixed seed (all when fewer).

    The drawn candidates are listed in space order, so "lowest candidate id"
    and "first in the space" are the same tie-break.
    """
    every = grid_candidates(space)
    picks = sorted(random.Random(seed).sample(range(len(every)), min(n, len(every))))
    return [every[i] for i in picks]


def search_candidates(space: Sequence[dict[str, list]], search: str, n: int = 10, seed: int = L.SEED) -> list[dict]:
    """Candidates for a 'grid' or 'random' search; any other type is an error."""
    if search == "grid":
        return grid_candidates(space)
    if search == "random":
        return random_candidates(space, n, seed)
    raise ValueError(f"search type must be 'grid' or 'random', got {search!r}")


@dataclass
class FoldResult:
    candidate_id: int
    params: dict
    folds: list[dict]

    def scores(self, metric: str = "f1") -> list[float]:
        return [f[metric] for f in sorted(self.folds, key=lambda r: r["fold"])]

    def mean(self, metric: str = "f1") -> float:
        s = self.scores(metric)
        return sum(s) / len(s)

    def std(self, metric: str = "f1") -> float:
        return population_std(self.scores(metric))


def _held_out_scores(learner: L.Learner, candidates: Sequence[dict], folded: DataFrame, categories: int | None, parallelism: int) -> DataFrame:
    """(candidate, fold, is_churn, probability) of every row and candidate, from the model that hasn't seen the row's fold."""
    if learner.family != "logistic":
        view, levels = L.VIEW_COLUMNS[learner.view], categories if learner.categorical_last else None
        edges = trees.bin_edges(folded, view, levels)
        blocks = trees.packed_blocks(folded, L.KEY, L.LABEL, view, edges, "fold")
        settings = [L.tree_settings(learner, params) for params in candidates]
        return scratch_table(trees.cross_validated_scores(blocks, settings, None if levels is None else len(edges) - 1, L.SEED), "fold_scores")

    # Each fit and each scored fold reports from every partition.
    folded = folded.coalesce(1 + folded.count() // L.FIT_ROWS)

    def run(job):
        candidate, fold = job
        fitted = L.fit(learner, candidates[candidate], folded.where(F.col("fold") != fold), categories)
        scored = L.churn_scores(fitted, folded.where(F.col("fold") == fold), ["fold", L.LABEL])
        return scratch_table(scored.select(F.lit(candidate).alias("candidate"), "fold", L.LABEL, "probability"), "fold_scores")

    folds = sorted(row["fold"] for row in folded.select("fold").distinct().collect())
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, itertools.product(range(len(candidates)), folds)))


def cross_validate_many(
    learner: L.Learner,
    candidates: Sequence[dict],
    folded: DataFrame,
    categories: int | None = None,
    metrics: Sequence[str] = FOLD_METRICS,
    parallelism: int = MAX_PARALLEL_FITS,
) -> list[FoldResult]:
    """Per candidate: fit on all folds but one, score the held-out fold, metrics per fold.

    ``folded`` holds the training rows with both feature views and a ``fold``
    column; persist it before calling. Candidates that mean the same settings to the
    learner are fitted once and share their scores.
    """
    settings = [L.settings_text(learner, params) for params in candidates]
    distinct = sorted({settings.index(s) for s in settings})
    scored = _held_out_scores(learner, [candidates[i] for i in distinct], folded, categories, parallelism)
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    keys = ["candidate", "fold"]
    if set(metrics) <= COUNT_METRICS:  # these need only the confusion counts
        report = count_metrics(confusion(scored, groups=keys)).withColumn("rows", F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
    else:
        report = binary_report(scored, groups=keys)
    found: dict[str, list[dict]] = {}
    for row in report.orderBy(*keys).collect():
        found.setdefault(settings[distinct[row["candidate"]]], []).append({"fold": row["fold"], "rows": row["rows"], **{m: row[m] for m in metrics}})
    return [FoldResult(i, params, found[settings[i]]) for i, params in enumerate(candidates)]


def best_of(results: Sequence[FoldResult], metric: str = "f1") -> FoldResult:
    """Highest mean score; ties go to the lowest candidate id."""
    return sorted(results, key=lambda r: (-r.mean(metric), r.candidate_id))[0]
