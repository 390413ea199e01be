"""Learners, scoring, cross-validation and search on sf0.01 (sf0.001 has too few churners)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.operators import learners as L
from churnforge.operators import trees, tuning
from churnforge.operators.metrics import binary_report
from churnforge.plans import modelling as M


@pytest.mark.parametrize(
    "fn",
    [M.logistic_regression_model, M.decision_tree_model, M.random_forest_model, M.gradient_boosted_model, M.boosted_onehot_model, M.boosted_ordinal_categorical_model],
)
def test_validation_scores_laws(spark, sf01, fn):
    scores = fn(spark, sf01)
    assert scores.columns == ["msno", "is_churn", "probability", "prediction"]
    rows = scores.collect()
    n = spark.read.parquet(f"{sf01}/train.parquet").count()
    assert len(rows) == -(-n // 5)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in rows)
    assert binary_report(scores).first()["roc_auc"] > 0.6


@pytest.mark.parametrize("fn", [M.logistic_regression_model, M.random_forest_model, M.gradient_boosted_model])
def test_refit_gives_same_scores(spark, sf01, fn):
    a, b = ({r["msno"]: r["probability"] for r in fn(spark, sf01).collect()} for _ in range(2))
    assert a == b


def test_save_reload_identical(spark, sf01):
    rows = M.model_save_reload_check(spark, sf01).collect()
    assert rows and all(r["probability"] == r["reloaded_probability"] for r in rows)


def test_unknown_model_name_fails(spark, sf001):
    for name in ("no_such_model", "gradient_boosting"):  # a learner that was never saved is unknown too
        with pytest.raises(KeyError):
            M.predict_labels(spark, sf001, name=name)


def test_fold_scores_cover_training_rows(spark, sf01):
    folds = M.fold_scores(spark, sf01).collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in folds) == M.training_rows(spark, sf01).count()


def test_fold_score_summary(spark, sf01):
    scores = [r["f1"] for r in M.fold_scores(spark, sf01, "decision_tree").collect()]
    summary = M.fold_score_summary(spark, sf01, "decision_tree").first()
    assert summary["mean_cv_f1"] == pytest.approx(np.mean(scores)) and summary["std_cv_f1"] == pytest.approx(np.std(scores))


def test_logistic_regularisation_translation():
    est = L.logistic_regression({"penalty": "l1", "C": 0.5}, 400)
    assert est.getRegParam() == pytest.approx(1 / 200) and est.getElasticNetParam() == 1.0
    with pytest.raises(ValueError):
        L.logistic_regression({"penalty": "elastic"}, 10)


def test_tree_translation():
    rule, trees = L.tree_settings(L.get_learner("decision_tree"), {"min_samples_split": 25, "min_samples_leaf": 5, "criterion": "log_loss"})
    assert (rule.least_split, rule.least_leaf, rule.criterion, rule.max_depth, trees) == (25, 5, "entropy", None, 1)
    rule, trees = L.tree_settings(L.get_learner("boosted_ordinal"), {"num_leaves": 24, "max_depth": 50, "learning_rate": 0.01})
    assert (rule.max_leaves, rule.max_depth, rule.rate, trees) == (24, 50, 0.01, 100)


def test_equal_settings_are_fitted_once(spark, sf01, monkeypatch):
    fitted = []
    real = trees.cross_validated_scores
    monkeypatch.setattr(trees, "cross_validated_scores", lambda blocks, settings, *rest: fitted.extend(settings) or real(blocks, settings, *rest))
    same = [{"min_samples_split": 2, "min_samples_leaf": 5}, {"min_samples_split": 10, "min_samples_leaf": 5}]
    one, other = M.cross_validated(spark, sf01, "decision_tree", same)
    assert len(fitted) == 1 and one.folds == other.folds
    assert (one.candidate_id, other.candidate_id) == (0, 1) and other.params == same[1]


def test_fold_scores_equal_fits_on_the_other_folds(spark, sf01):
    """One fit a fold on all other folds gives what fitting all folds at once gives."""
    folded = M.folded_training_rows(spark, sf01)
    learner = L.get_learner("decision_tree")
    together = {f["fold"]: f["f1"] for f in M.cross_validated(spark, sf01, "decision_tree", [{"max_depth": 3}])[0].folds}
    for fold in (0, 3):
        model = L.fit(learner, {"max_depth": 3}, folded.where(F.col("fold") != fold))
        alone = binary_report(L.churn_scores(model, folded.where(F.col("fold") == fold), ["is_churn"])).first()["f1"]
        assert alone == pytest.approx(together[fold], abs=0.05)  # bins are fitted on slightly different rows


def test_folds_are_marked_without_a_join(spark, sf01):
    folded = M.folded_training_rows(spark, sf01)
    assert folded.count() == M.training_rows(spark, sf01).count()
    assert "Join" not in folded._jdf.queryExecution().toString()
    folded.unpersist()


def test_logistic_folds_are_scored_in_few_partitions(spark, sf01):
    folded = M.folded_training_rows(spark, sf01).repartition(12).persist()
    scored = tuning._held_out_scores(L.get_learner("logistic_regression"), [{}], folded, None, 2)
    assert scored.count() == folded.count()
    assert len(scored.inputFiles()) == 5  # one for each fold
    folded.unpersist()


def test_changed_sources_change_the_result(spark, sf001, tmp_path):
    from churnforge.plans.training import cleaned_dataset

    for name in ("members", "transactions", "user_logs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    train = spark.read.parquet(f"{sf001}/train.parquet")
    train.limit(40).write.parquet(str(tmp_path / "train.parquet"))
    assert cleaned_dataset(spark, str(tmp_path)).count() == 40
    train.limit(60).write.mode("overwrite").parquet(str(tmp_path / "train.parquet"))
    assert cleaned_dataset(spark, str(tmp_path)).count() == 60


def test_search_candidates():
    grid = tuning.search_candidates(tuning.SPACES["logistic_regression"], "grid")
    assert grid == [{"penalty": "l2", "C": 1}, {"penalty": "l2", "C": 0.5}, {"penalty": "l1", "C": 1}, {"penalty": "l1", "C": 0.5}]
    drawn = tuning.search_candidates(tuning.SPACES["random_forest"], "random", 50)
    assert len(drawn) == 50 and len({L.params_text(c) for c in drawn}) == 50
    assert drawn == tuning.search_candidates(tuning.SPACES["random_forest"], "random", 50)
    assert len(tuning.search_candidates(tuning.SPACES["logistic_regression"], "random", 50)) == 4
    assert len(tuning.search_candidates(tuning.REFINED_ORDINAL_GRID, "grid")) == 36
    with pytest.raises(ValueError):
        tuning.search_candidates(tuning.SPACES["logistic_regression"], "bayes")


def test_best_of_ties_to_lowest_id():
    a = tuning.FoldResult(0, {}, [{"fold": 0, "f1": 0.5}, {"fold": 1, "f1": 0.7}])
    b = tuning.FoldResult(1, {}, [{"fold": 0, "f1": 0.6}, {"fold": 1, "f1": 0.6}])
    assert tuning.best_of([b, a]).candidate_id == 0
    assert a.std() == pytest.approx(0.1)


def test_holdout_report_rows(spark, sf01):
    M.fit_learner(spark, sf01, "logistic_regression")
    report = M.holdout_model_report(spark, sf01, names=["logistic_regression"]).collect()
    by_split = {r["split"]: r for r in report}
    n = spark.read.parquet(f"{sf01}/train.parquet").count()
    assert by_split["validation"]["rows"] == -(-n // 5)
    assert by_split["train"]["rows"] == M.training_rows(spark, sf01).count()


def test_batch_scoring_one_row_per_subscriber(spark, sf01):
    M.fit_learner(spark, sf01, "logistic_regression")
    scores = M.batch_churn_scoring(spark, sf01, name="logistic_regression")
    n = spark.read.parquet(f"{sf01}/train.parquet").count()
    assert scores.count() == n and scores.select("msno").distinct().count() == n
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_standard_scaling_law(spark, sf01):
    from churnforge.plans.training import standard_scaling

    kept = standard_scaling(spark, sf01).where("kept")
    width = len(kept.first()["scaled"])
    stats = kept.agg(
        *[F.avg(F.col("scaled")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col("scaled")[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    for i in range(width):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert abs(stats[f"s{i}"] - 1.0) < 1e-9 or stats[f"s{i}"] == 0.0


def test_results_table_appends_keep_earlier_runs(spark, tmp_path):
    from churnforge.sources.store import append_run

    table = str(tmp_path / "runs")
    first = append_run(spark, table, "first", {"n_trees": 1000, "learning_rate": 0.001}, {"f1": 0.5}).collect()
    second = append_run(spark, table, "second", {"n_trees": 10}, {"f1": 0.25, "recall": 0.75}).collect()
    everything = spark.read.parquet(table)
    assert everything.count() == len(first) + len(second) == 6
    assert {r["value"] for r in first if r["kind"] == "param"} == {"1000", "0.001"}
    assert len({r["run_id"] for r in first}) == 1 and first[0]["run_id"] != second[0]["run_id"]
    kept = sorted(tuple(r) for r in everything.where(F.col("run_id") == first[0]["run_id"]).collect())
    assert kept == sorted(tuple(r) for r in first)


def test_autopilot_rejects_unknown_search(spark, sf01):
    with pytest.raises(ValueError):
        M.autopilot(spark, sf01, search="bayesian")


def test_autopilot_searches_every_learner(spark, sf01, monkeypatch):
    small = {name: [{key: values[:2] for key, values in sub.items()} for sub in space] for name, space in M.AUTOPILOT_SPACES.items()}
    board = {r["model"]: r for r in M.autopilot(spark, sf01, small, "random", 3).collect()}
    assert list(board) == list(M.AUTOPILOT_LEARNERS) and all(r["candidates"] == 3 for r in board.values())
    for name, row in board.items():
        scores = spark.read.parquet(M.output_dir(spark, sf01, f"autopilot_{name}", "fold_scores"))
        means = [r["mean"] for r in scores.groupBy("candidate_id").agg(F.avg("value").alias("mean")).collect()]
        assert len(means) == 3 and row["best_mean_cv_f1"] == pytest.approx(max(means))
        assert M.model_store(spark, sf01).exists(f"autopilot_{name}")


def test_random_search_laws(spark, sf01):
    rows = M.random_search(spark, sf01).orderBy("candidate_id").collect()
    assert [r["candidate_id"] for r in rows] == list(range(50)) and len({r["params"] for r in rows}) == 50
    assert [r["rank"] for r in sorted(rows, key=lambda r: (-r["mean_cv_f1"], r["candidate_id"]))] == list(range(1, 51))
    assert M.model_store(spark, sf01).exists("random_search")


def test_multi_metric_search_laws(spark, sf01):
    runs = lambda: spark.read.parquet(M.results_table(spark)).where("run_name = 'multi_metric_search'")
    rows = M.multi_metric_search(spark, sf01, n=6).collect()
    assert len(rows) == 18 and len({r["params"] for r in rows}) == 6
    best = max((r for r in rows if r["metric"] == "f1"), key=lambda r: (r["mean_value"], -r["candidate_id"]))
    recorded = {r["key"]: r["value"] for r in runs().orderBy("logged_at").collect()}
    assert float(recorded["mean_cv_f1"]) == pytest.approx(best["mean_value"])
    assert {"validation_f1", "validation_roc_auc", "validation_log_loss"} <= set(recorded)


def test_refinement_laws(spark, sf01):
    rows = {r["stage"]: r for r in M.boosted_search_refinement(spark, sf01, n=12).collect()}
    assert {stage: r["candidates"] for stage, r in rows.items()} == {"random": 12, "refined": 36}
    assert M.model_store(spark, sf01).exists("refinement_random")


def test_fixed_run_and_its_record(spark, sf01):
    metrics = {r["metric"]: r["value"] for r in M.fixed_config_training_run(spark, sf01).collect()}
    assert list(metrics) == ["precision", "recall", "f1", "roc_auc", "log_loss"] and metrics["roc_auc"] > 0.6
    precision, recall = metrics["precision"], metrics["recall"]
    assert metrics["f1"] == pytest.approx(2 * precision * recall / (precision + recall))
    rows = M.run_results_append(spark, sf01).collect()
    assert {(r["key"], r["value"]) for r in rows if r["kind"] == "param"} == {("n_trees", "1000"), ("max_depth", "3"), ("learning_rate", "0.001")}
    assert {r["key"]: float(r["value"]) for r in rows if r["kind"] == "metric"} == metrics and len({r["run_id"] for r in rows}) == 1


def test_baseline_comparisons(spark, sf01):
    from churnforge.plans.legacy import LEGACY_LEARNERS, legacy_baseline_comparison

    rows = M.baseline_model_comparison(spark, sf01).collect()
    assert [r["model"] for r in rows] == M.BASELINE_MODELS
    assert all(0 <= r["validation_f1"] <= 1 and r["validation_roc_auc"] > 0.6 and r["std_cv_f1"] >= 0 for r in rows)
    assert [r["model"] for r in legacy_baseline_comparison(spark, sf01).collect()] == LEGACY_LEARNERS


def test_model_path_on_odd_tables(spark, odd_dir):
    scores = M.logistic_regression_model(spark, odd_dir)
    n = spark.read.parquet(f"{odd_dir}/train.parquet").count()
    assert scores.count() == -(-n // 5) and scores.select("msno").distinct().count() == -(-n // 5)
    assert binary_report(scores).first()["roc_auc"] > 0.6
    batch = M.batch_churn_scoring(spark, odd_dir, name="logistic_regression")
    assert batch.count() == n and batch.select("msno").distinct().count() == n


def test_grid_search_laws(spark, sf01):
    M.fit_learner(spark, sf01, "logistic_regression")
    scores = lambda: M.predict_probabilities(spark, sf01, name="logistic_regression").orderBy("msno").collect()
    before = scores()
    table = M.grid_search(spark, sf01).orderBy("candidate_id").collect()
    assert scores() == before  # a search leaves the default model alone
    assert [r["candidate_id"] for r in table] == [0, 1, 2, 3]
    assert sorted(r["rank"] for r in table) == [1, 2, 3, 4]
    assert [r["params"] for r in table][0] == '{"C": 1, "penalty": "l2"}'
    best = M.best_candidate(spark, sf01).first()
    top = sorted(table, key=lambda r: (-r["mean_cv_f1"], r["candidate_id"]))[0]
    assert best["candidate_id"] == top["candidate_id"] == [r for r in table if r["rank"] == 1][0]["candidate_id"]
    assert M.model_store(spark, sf01).exists("grid_search")


def test_a_logistic_fit_keeps_its_rows_in_few_partitions(spark, monkeypatch):
    rows = [(i, i % 2, [float(i % 7), float(i % 3)]) for i in range(300)]
    df = spark.createDataFrame(rows, "msno int, is_churn int, features_onehot array<double>").repartition(40)
    monkeypatch.setattr(L.Pipeline, "fit", lambda self, rows: rows.rdd.getNumPartitions())
    assert L.fit(L.get_learner("logistic_regression"), {}, df) == 1
    monkeypatch.setattr(L, "FIT_ROWS", 100)
    assert L.fit(L.get_learner("logistic_regression"), {}, df) == 4
