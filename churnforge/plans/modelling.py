"""Model jobs: fit, score, cross-validate, search, save, reload and report.

Training rows are the kept rows of the training matrix (validation fifth held
out, training negatives cut to 30%); validation rows are the held-out fifth at
its natural class ratio. The fold-tagged training rows are persisted for the
duration of a cross-validation or search and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.operators import learners as L
from churnforge.operators import sampling, tuning
from churnforge.operators.metrics import binary_report
from churnforge.plans.common import output_dir, source_tag
from churnforge.plans.training import cleaned_dataset, fitted_feature_views, split_dataset, training_matrix
from churnforge.scratch import scratch_table
from churnforge.session import work_path
from churnforge.sources.store import ModelStore, append_run, path_exists
from churnforge.sources.tables import KEY

SCORE_COLUMNS = [KEY, "is_churn", "probability", "prediction"]
FIXED_RUN_PARAMS = {"n_trees": 1000, "max_depth": 3, "learning_rate": 0.001}
BASELINE_MODELS = ["logistic_regression", "boosted_onehot", "random_forest", "boosted_ordinal"]
REPORT_MODELS = ["logistic_regression", "random_forest"]
SCORING_MODEL = "boosted_ordinal"


def model_store(spark: SparkSession, source_dir: str) -> ModelStore:
    """Models trained on one source folder live together."""
    return ModelStore(spark, work_path(spark, "models", source_tag(spark, source_dir)))


def results_table(spark: SparkSession) -> str:
    return work_path(spark, "run_results")


def gender_levels(spark: SparkSession, source_dir: str) -> int:
    return len(fitted_feature_views(spark, source_dir).getLevels())


def training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return training_matrix(spark, source_dir).where(F.col("kept"))


def validation_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return training_matrix(spark, source_dir).where(F.col("split") == "validation")


def fit_learner(spark: SparkSession, source_dir: str, name: str, params: dict | None = None, save_as: str | None = None) -> PipelineModel:
    """Fit a learner preset on the training rows and save it, with preprocessing, under its name or ``save_as``."""
    learner = L.get_learner(name)
    model = L.fit(learner, params or {}, training_rows(spark, source_dir), gender_levels(spark, source_dir))
    full = L.with_preprocessing(fitted_feature_views(spark, source_dir), model)
    model_store(spark, source_dir).save(save_as or name, full)
    return model


def default_model(spark: SparkSession, source_dir: str) -> str:
    """Train and save the learner used for scoring when no model is named; returns its name."""
    fit_learner(spark, source_dir, SCORING_MODEL)
    return SCORING_MODEL


def _validation_scores(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    model = fit_learner(spark, source_dir, name)
    return L.churn_scores(model, validation_rows(spark, source_dir), [KEY, "is_churn"]).select(*SCORE_COLUMNS)


def logistic_regression_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the scaled one-hot view; validation scores."""
    return _validation_scores(spark, source_dir, "logistic_regression")


def decision_tree_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """One gini tree on the one-hot view; validation scores."""
    return _validation_scores(spark, source_dir, "decision_tree")


def random_forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """100-tree random forest on the one-hot view; validation scores."""
    return _validation_scores(spark, source_dir, "random_forest")


def gradient_boosted_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """100 boosted trees (rate 0.1, depth 3) on the one-hot view; validation scores."""
    return _validation_scores(spark, source_dir, "gradient_boosting")


def boosted_onehot_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """100 boosted trees (rate 0.3, depth 6) on the one-hot view; validation scores."""
    return _validation_scores(spark, source_dir, "boosted_onehot")


def boosted_ordinal_categorical_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """100 boosted trees on the ordinal view, gender declared categorical; validation scores."""
    return _validation_scores(spark, source_dir, "boosted_ordinal")


def named_validation_scores(spark: SparkSession, source_dir: str, name: str, split: str = "validation") -> DataFrame:
    model = model_store(spark, source_dir).load(name)
    rows = split_dataset(spark, source_dir).where(F.col("split") == split)
    return L.churn_scores(model, rows, [KEY, "is_churn"])


def predict_labels(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """0/1 churn predictions of a saved model for the validation rows; an unknown name is an error.

    Without a name, the default learner is trained and saved first.
    """
    return named_validation_scores(spark, source_dir, name or default_model(spark, source_dir)).select(KEY, "prediction")


def predict_probabilities(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Churn probabilities of a saved model for the validation rows; an unknown name is an error.

    Without a name, the default learner is trained and saved first.
    """
    return named_validation_scores(spark, source_dir, name or default_model(spark, source_dir)).select(KEY, "probability")


def folded_training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows with their stratified fold, persisted (memory, then disk)."""
    return sampling.stratified_folds(training_rows(spark, source_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def cross_validated(spark: SparkSession, source_dir: str, name: str, candidates: Sequence[dict], metrics=("f1",)):
    folded = folded_training_rows(spark, source_dir)
    try:
        return tuning.cross_validate_many(
            L.get_learner(name), candidates, folded, categories=gender_levels(spark, source_dir), metrics=metrics
        )
    finally:
        folded.unpersist()


CV_LEARNER = "logistic_regression"


def fold_scores(spark: SparkSession, source_dir: str, name: str = CV_LEARNER) -> DataFrame:
    """Five-fold cross-validated F1 of a learner preset, one row per fold."""
    result = cross_validated(spark, source_dir, name, [{}])[0]
    rows = [(f["fold"], f["rows"], float(f["f1"])) for f in sorted(result.folds, key=lambda r: r["fold"])]
    return spark.createDataFrame(rows, "fold int, rows bigint, f1 double")


def fold_score_summary(spark: SparkSession, source_dir: str, name: str = CV_LEARNER) -> DataFrame:
    """Mean and population std of a learner's five fold F1 scores."""
    scores = fold_scores(spark, source_dir, name)
    return scores.agg(F.avg("f1").alias("mean_cv_f1"), F.stddev_pop("f1").alias("std_cv_f1"))


def _validation_metrics(spark: SparkSession, source_dir: str, model: PipelineModel) -> dict:
    scored = scratch_table(L.churn_scores(model, validation_rows(spark, source_dir), [KEY, "is_churn"]), "validation_scores")
    return binary_report(scored).first().asDict()


def _baseline_row(spark: SparkSession, source_dir: str, name: str) -> tuple[tuple, dict]:
    """CV on the fold-tagged training rows and the full fit run concurrently; then validation metrics."""
    def fit_and_validate() -> dict:
        return _validation_metrics(spark, source_dir, fit_learner(spark, source_dir, name))

    with ThreadPoolExecutor(max_workers=2) as pool:
        cv_future = pool.submit(cross_validated, spark, source_dir, name, [{}])
        fit_future = pool.submit(fit_and_validate)
        cv, v = cv_future.result()[0], fit_future.result()
    record = {"mean_cv_f1_score": cv.mean(), "std_cv_f1_score": cv.std(), "validation_f1_score": v["f1"],
              "validation_auc_roc": v["roc_auc"], "validation_log_loss": v["log_loss"]}
    return (name, cv.mean(), cv.std(), float(v["f1"]), v["roc_auc"], float(v["log_loss"])), record


def baseline_model_comparison(spark: SparkSession, source_dir: str, models: Sequence[str] = tuple(BASELINE_MODELS)) -> DataFrame:
    """Per model: CV F1 mean and spread on training rows, then validation F1, AUC and log loss.

    Models are evaluated concurrently; their records are then appended to the
    results table one after another (concurrent appends to one folder collide).
    """
    training_matrix(spark, source_dir)
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        results = list(pool.map(lambda name: _baseline_row(spark, source_dir, name), models))
    for name, (_, record) in zip(models, results):
        append_run(spark, results_table(spark), f"baseline_{name}", L.get_learner(name).defaults, record)
    return spark.createDataFrame(
        [row for row, _ in results],
        "model string, mean_cv_f1 double, std_cv_f1 double, validation_f1 double, validation_roc_auc double, validation_log_loss double",
    )


def _fixed_run(spark: SparkSession, source_dir: str) -> dict:
    """Fit the fixed-setting boosted model, save it with preprocessing and return its validation metrics."""
    params = {"n_estimators": FIXED_RUN_PARAMS["n_trees"], "max_depth": FIXED_RUN_PARAMS["max_depth"],
              "learning_rate": FIXED_RUN_PARAMS["learning_rate"]}
    model = fit_learner(spark, source_dir, "boosted_onehot", params, save_as="fixed_config_boosted")
    v = _validation_metrics(spark, source_dir, model)
    return {m: v[m] for m in ("precision", "recall", "f1", "roc_auc", "log_loss")}


def fixed_config_training_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """1000 boosted trees (depth 3, rate 0.001): five validation metrics, saved model, appended run."""
    metrics = _fixed_run(spark, source_dir)
    append_run(spark, results_table(spark), "fixed_config_boosted", FIXED_RUN_PARAMS, metrics)
    return spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], "metric string, value double")


def run_results_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the fixed-setting run's parameters and metrics; return the rows this run appended."""
    metrics = _fixed_run(spark, source_dir)
    rows = append_run(spark, results_table(spark), "fixed_config_boosted", FIXED_RUN_PARAMS, metrics)
    return rows.select("run_id", "run_name", "kind", "key", "value")


def _search_table(spark: SparkSession, results: Sequence[tuning.FoldResult]) -> DataFrame:
    ranked = sorted(results, key=lambda r: (-r.mean(), r.candidate_id))
    rank = {r.candidate_id: i + 1 for i, r in enumerate(ranked)}
    rows = [(r.candidate_id, L.params_text(r.params), r.mean(), r.std(), rank[r.candidate_id]) for r in results]
    return spark.createDataFrame(rows, "candidate_id int, params string, mean_cv_f1 double, std_cv_f1 double, rank int")


def _write_fold_scores(spark: SparkSession, source_dir: str, job: str, results: Sequence[tuning.FoldResult], metrics=("f1",)) -> None:
    rows = [
        (r.candidate_id, L.params_text(r.params), f["fold"], m, float(f[m]) if f[m] is not None else None)
        for r in results for f in r.folds for m in metrics
    ]
    df = spark.createDataFrame(rows, "candidate_id int, params string, fold int, metric string, value double")
    df.write.mode("overwrite").parquet(output_dir(spark, source_dir, job, "fold_scores"))


def run_search(spark: SparkSession, source_dir: str, name: str, candidates: Sequence[dict], job: str, metrics=("f1",)):
    """Cross-validate every candidate, write the fold scores, refit and save the best under ``job``."""
    results = cross_validated(spark, source_dir, name, candidates, metrics)
    _write_fold_scores(spark, source_dir, job, results, metrics)
    best = tuning.best_of(results)
    model = fit_learner(spark, source_dir, name, best.params, save_as=job)
    return results, best, model


def grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four logistic-regression candidates (penalty x C) by CV F1; the best is refitted and saved.

    The candidate table is also written, so later steps can pick from the finished search.
    """
    candidates = tuning.search_candidates(tuning.SPACES["logistic_regression"], "grid")
    results, _, _ = run_search(spark, source_dir, "logistic_regression", candidates, "grid_search")
    path = output_dir(spark, source_dir, "grid_search", "candidates")
    _search_table(spark, results).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def finished_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written candidate table of the grid search; the search runs first if it never finished."""
    path = output_dir(spark, source_dir, "grid_search", "candidates")
    return spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else grid_search(spark, source_dir)


def random_search(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    """``n`` seeded random candidates of the forest's 160 by CV F1; the best is refitted and saved as ``random_search``.

    Candidates are numbered in the order of the space.
    """
    candidates = tuning.search_candidates(tuning.SPACES["random_forest"], "random", n)
    results, _, _ = run_search(spark, source_dir, "random_forest", candidates, "random_search")
    return _search_table(spark, results)


def multi_metric_search(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    """``n`` seeded random boosted candidates of 108 by F1, log loss and AUC, one row for each metric.

    The candidate with the best F1 is refitted and saved as ``multi_metric_search``;
    its cross-validated F1 and its validation metrics are appended to the results table.
    """
    candidates = tuning.search_candidates(tuning.SPACES["boosted_onehot"], "random", n)
    metrics = ("f1", "log_loss", "roc_auc")
    results, best, model = run_search(spark, source_dir, "boosted_onehot", candidates, "multi_metric_search", metrics)
    v = _validation_metrics(spark, source_dir, model)
    append_run(spark, results_table(spark), "multi_metric_search", best.params,
               {"mean_cv_f1": best.mean(), **{f"validation_{m}": v[m] for m in metrics}})
    rows = [(r.candidate_id, L.params_text(r.params), m, r.mean(m), r.std(m)) for r in results for m in metrics]
    return spark.createDataFrame(rows, "candidate_id int, params string, metric string, mean_value double, std_value double")


def best_candidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best row of the finished grid search: greatest mean CV F1, ties to the smallest id."""
    table = finished_grid_search(spark, source_dir)
    return (
        table.where(F.col("mean_cv_f1").isNotNull())
        .orderBy(F.col("mean_cv_f1").desc(), F.col("candidate_id").asc())
        .limit(1)
        .select("candidate_id", "params", "mean_cv_f1", "std_cv_f1")
    )


AUTOPILOT_LEARNERS = ("logistic_regression", "decision_tree", "random_forest", "gradient_boosting", "boosted_onehot")
AUTOPILOT_SPACES = {name: tuning.SPACES[name] for name in AUTOPILOT_LEARNERS}
AUTOPILOT_DRAWS = 10  # random candidates for each learner; a smaller space is searched whole


def autopilot(
    spark: SparkSession,
    source_dir: str,
    spaces: dict[str, list[dict]] | None = None,
    search: str = "random",
    n: int = AUTOPILOT_DRAWS,
) -> DataFrame:
    """Search every learner's space by CV F1, refit and save each best, and report a leaderboard.

    The learners are searched concurrently: boosted trees are refitted one after
    another, which leaves most cores to the other searches.
    """
    spaces = spaces if spaces is not None else AUTOPILOT_SPACES
    if search not in ("grid", "random"):
        raise ValueError(f"search type must be 'grid' or 'random', got {search!r}")
    training_matrix(spark, source_dir)

    def searched(name: str) -> tuple:
        candidates = tuning.search_candidates(spaces[name], search, n)
        _, best, model = run_search(spark, source_dir, name, candidates, f"autopilot_{name}")
        v = _validation_metrics(spark, source_dir, model)
        return name, search, len(candidates), L.params_text(best.params), best.mean(), best.std(), float(v["f1"])

    with ThreadPoolExecutor(max_workers=max(1, len(spaces))) as pool:
        rows = list(pool.map(searched, spaces))
    return spark.createDataFrame(
        rows,
        "model string, search string, candidates int, best_params string, best_mean_cv_f1 double, best_std_cv_f1 double, validation_f1 double",
    )


def model_search_autopilot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random search over all five learners, with ``AUTOPILOT_DRAWS`` candidates each."""
    return autopilot(spark, source_dir)


def boosted_search_refinement(spark: SparkSession, source_dir: str, n: int = 300) -> DataFrame:
    """Random search over the wide ordinal boosted space, then the whole narrow grid around its best region.

    Each stage's best candidate is refitted, saved as ``refinement_random`` or
    ``refinement_refined`` and scored by F1 on the validation rows.
    """
    rows = []
    for stage, candidates in (
        ("random", tuning.search_candidates(tuning.SPACES["boosted_ordinal"], "random", n)),
        ("refined", tuning.search_candidates(tuning.REFINED_ORDINAL_GRID, "grid")),
    ):
        _, best, model = run_search(spark, source_dir, "boosted_ordinal", candidates, f"refinement_{stage}")
        v = _validation_metrics(spark, source_dir, model)
        rows.append((stage, len(candidates), L.params_text(best.params), best.mean(), float(v["f1"])))
    return spark.createDataFrame(rows, "stage string, candidates int, best_params string, best_mean_cv_f1 double, validation_f1 double")


def batch_churn_scoring(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Load a saved model with its preprocessing and score every labelled subscriber; write the scores.

    An unknown name is an error. Without a name, the default learner is trained and saved first.
    """
    name = name or default_model(spark, source_dir)
    model = model_store(spark, source_dir).load(name)
    scored = L.churn_scores(model, cleaned_dataset(spark, source_dir), [KEY]).select(KEY, "probability", "prediction")
    path = output_dir(spark, source_dir, "batch_churn_scoring", name)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def holdout_model_report(spark: SparkSession, source_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Metrics of several saved models on training (kept) and validation rows, side by side.

    Without names, the learners of ``REPORT_MODELS`` are trained and saved first.
    """
    if names is None:
        names = REPORT_MODELS
        for name in names:
            fit_learner(spark, source_dir, name)
    rows = split_dataset(spark, source_dir)
    parts = []
    for name in names:
        model = model_store(spark, source_dir).load(name)
        for split, cond in (("train", F.col("kept")), ("validation", F.col("split") == "validation")):
            scored = L.churn_scores(model, rows.where(cond), [KEY, "is_churn"])
            parts.append(scored.withColumn("model", F.lit(name)).withColumn("split", F.lit(split)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    report = binary_report(scratch_table(union, "holdout_scores"), groups=["model", "split"])
    return report.select("model", "split", "rows", "precision", "recall", "f1", "roc_auc", "hard_label_auc", "log_loss")


def model_save_reload_check(spark: SparkSession, source_dir: str, name: str = "logistic_regression") -> DataFrame:
    """Fit, save with preprocessing, reload, and score validation rows with both models."""
    learner_model = L.fit(L.get_learner(name), {}, training_rows(spark, source_dir), gender_levels(spark, source_dir))
    full = L.with_preprocessing(fitted_feature_views(spark, source_dir), learner_model)
    store = model_store(spark, source_dir)
    store.save(f"{name}_reload_check", full)
    reloaded = store.load(f"{name}_reload_check")
    rows = split_dataset(spark, source_dir).where(F.col("split") == "validation")
    a = L.churn_scores(full, rows, [KEY]).select(KEY, "probability")
    b = L.churn_scores(reloaded, rows, [KEY]).select(KEY, F.col("probability").alias("reloaded_probability"))
    return a.join(b, KEY)
