"""Churn learners: presets, feature views and hyperparameter translation.

Each learner names the feature view it reads (one-hot or ordinal), whether that
view is centred and scaled first, and whether the last entry (the gender index)
is categorical. :func:`fit` returns a ``PipelineModel`` that scores any row
of the training matrix, and :func:`with_preprocessing` prepends the fitted
imputers and encoders so the saved model scores raw dataset rows.

Hyperparameters are given in the usual library vocabulary (``C``, ``penalty``,
``n_estimators``, ``max_depth``, ``learning_rate``, ``subsample``,
``criterion``, ``min_samples_split``, ``min_samples_leaf``, ``num_leaves``).
Logistic regression is MLlib's, where inverse strength ``C`` becomes
``regParam = 1 / (C * n)`` for a fit on ``n`` rows. Trees come from
:mod:`churnforge.operators.trees`.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.preprocess import ArrayToFeatures, PopulationScaler
from churnforge.operators.tree_model import fit_tree_model
from churnforge.operators.trees import TreeRule
from churnforge.sources.tables import KEY

LABEL = "is_churn"
SEED = 10
FIT_ROWS = 100_000  # rows that one task of a logistic fit takes, about
VIEW_COLUMNS = {"onehot": "features_onehot", "ordinal": "features_ordinal"}


@dataclass(frozen=True)
class Learner:
    """A learner preset: its family, feature view and default hyperparameters."""

    name: str
    family: str  # logistic, tree, forest, boosted
    view: str = "onehot"
    scaled: bool = False
    categorical_last: bool = False
    defaults: dict = field(default_factory=dict)


LEARNERS: dict[str, Learner] = {
    "logistic_regression": Learner("logistic_regression", "logistic", "onehot", scaled=True, defaults={"penalty": "l2", "C": 1.0}),
    "decision_tree": Learner(
        "decision_tree", "tree", "onehot", defaults={"criterion": "gini", "min_samples_split": 2, "min_samples_leaf": 1}
    ),
    "random_forest": Learner(
        "random_forest",
        "forest",
        "onehot",
        defaults={"n_estimators": 100, "criterion": "gini", "min_samples_split": 2, "min_samples_leaf": 1},
    ),
    "gradient_boosting": Learner(
        "gradient_boosting", "boosted", "onehot", defaults={"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3, "subsample": 1.0}
    ),
    "boosted_onehot": Learner(
        "boosted_onehot", "boosted", "onehot", defaults={"n_estimators": 100, "learning_rate": 0.3, "max_depth": 6, "subsample": 1.0}
    ),
    "boosted_ordinal": Learner(
        "boosted_ordinal",
        "boosted",
        "ordinal",
        categorical_last=True,
        defaults={"n_estimators": 100, "learning_rate": 0.1, "num_leaves": 31, "min_samples_leaf": 20, "subsample": 1.0},
    ),
}


def get_learner(name: str) -> Learner:
    try:
        return LEARNERS[name]
    except KeyError:
        raise ValueError(f"unknown learner {name!r}; known: {sorted(LEARNERS)}") from None


def params_text(params: dict) -> str:
    """Stable text form of a parameter dict (sorted keys)."""
    return json.dumps(params, sort_keys=True)


def logistic_regression(params: dict, n_rows: int, features: str = "features") -> LogisticRegression:
    """The MLlib estimator for a fit on ``n_rows`` rows."""
    penalty = params.get("penalty", "l2")
    if penalty not in ("l1", "l2"):
        raise ValueError(f"penalty must be 'l1' or 'l2', got {penalty!r}")
    return LogisticRegression(
        featuresCol=features,
        labelCol=LABEL,
        regParam=1.0 / (float(params.get("C", 1.0)) * max(n_rows, 1)),
        elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False,
        maxIter=int(params.get("max_iter", 100)),
        tol=1e-4,
    )


def tree_settings(learner: Learner, params: dict) -> tuple[TreeRule, int]:
    """How the learner's trees grow and how many there are. Equal for parameters that mean the same."""
    p = {**learner.defaults, **params}
    leaf = int(p.get("min_samples_leaf", 1))
    rule = TreeRule(
        family=learner.family,
        criterion={"gini": "gini", "entropy": "entropy", "log_loss": "entropy"}[p.get("criterion", "gini")],
        max_depth=p.get("max_depth"),
        max_leaves=p.get("num_leaves"),
        least_split=max(int(p.get("min_samples_split", 2)), 2 * leaf),
        least_leaf=leaf,
        rate=float(p.get("learning_rate", 0.1)),
        subsample=float(p.get("subsample", 1.0)),
    )
    return rule, int(p.get("n_estimators", 1))


def settings_text(learner: Learner, params: dict) -> str:
    """Text that is equal for parameter dicts which give the same fit."""
    return params_text({**learner.defaults, **params}) if learner.family == "logistic" else str(tree_settings(learner, params))


def fit(learner: Learner, params: dict, train_rows: DataFrame, categories: int | None = None) -> PipelineModel:
    """Fit ``learner`` on ``train_rows`` (matrix rows with both feature views).

    ``categories`` is the number of levels of the ordinal view's last entry. Each step of
    a logistic fit reports from every partition, so its rows are kept in few ones.
    """
    view = VIEW_COLUMNS[learner.view]
    if learner.family != "logistic":
        if learner.categorical_last and categories is None:
            raise ValueError("a categorical last feature needs its level count")
        rule, trees = tree_settings(learner, params)
        levels = categories if learner.categorical_last else None
        return PipelineModel(stages=[fit_tree_model(train_rows, rule, trees, view, KEY, LABEL, levels, SEED)])
    scaler = [PopulationScaler(inputCol=view, outputCol="_scaled_view")] if learner.scaled else []
    vector = ArrayToFeatures(inputCol="_scaled_view" if scaler else view, outputCol="features")
    number = train_rows.count()
    estimator = logistic_regression({**learner.defaults, **params}, number)
    return Pipeline(stages=[*scaler, vector, estimator]).fit(train_rows.coalesce(1 + number // FIT_ROWS))


def churn_scores(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with ``probability`` of churn (class 1) and ``prediction`` = probability > 0.5."""
    keep = keep if keep is not None else [c for c in rows.columns if not c.startswith("features")]
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def with_preprocessing(feature_views, learner_model: PipelineModel) -> PipelineModel:
    """One model that takes cleaned dataset rows: fitted imputers and encoders, then the learner."""
    return PipelineModel(stages=[feature_views, *learner_model.stages])
