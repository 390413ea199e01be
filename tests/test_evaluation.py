"""Campaign gains and feature importance against plain computations."""

import math

import pytest
from pyspark.sql import functions as F

from churnforge.operators.ranking import numbered
from churnforge.plans import evaluation, legacy
from churnforge.sources.tables import read_source


def test_places_follow_the_order(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7).alias("k")).repartition(6)
    rows = numbered(df, F.desc("k"), F.asc("id")).collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["place"])] == sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert sorted(r["place"] for r in rows) == list(range(1000)) and numbered(df.limit(0), F.asc("id")).count() == 0


def test_gains_match_a_plain_computation(spark):
    scores = [(f"m{i:02}", int(i % 3 == 0), round(i * 7 % 23 / 23, 1)) for i in range(37)]
    table = spark.createDataFrame(scores, "msno string, is_churn int, probability double").repartition(4)
    ordered, expected, caught = sorted(scores, key=lambda r: (-r[2], r[0])), [], 0
    for group in range(10):
        own = [r for i, r in enumerate(ordered) if 10 * i // 37 == group]
        churners = sum(r[1] for r in own)
        caught += churners
        expected.append((group + 1, len(own), churners, min(r[2] for r in own), churners / len(own), caught / 13, churners / len(own) / (13 / 37)))
    for got, wanted in zip(sorted(map(tuple, evaluation.campaign_gains(table).collect())), expected, strict=True):
        assert got == pytest.approx(wanted)
    none = evaluation.campaign_gains(table.where("is_churn = 0").limit(3)).collect()
    assert len(none) == 3 and all(r["captured"] is None and r["lift"] is None for r in none)


def test_unknown_model_has_no_gains(spark, sf01):
    with pytest.raises(KeyError):
        evaluation.retention_campaign_gains(spark, sf01, "no_such_model")


def test_importance_laws(spark, sf01):
    rows = evaluation.feature_importance_report(spark, sf01).orderBy("rank").collect()
    assert len({r["feature"] for r in rows}) == 21 and [r["rank"] for r in rows] == list(range(1, 22))
    assert len({r["baseline_auc"] for r in rows}) == 1
    assert rows == sorted(rows, key=lambda r: (-r["importance"], r["feature"])) and rows[0]["importance"] > 0
    model = evaluation.fit_learner(spark, sf01, evaluation.MODEL)
    used = model.stages[0].features_used()
    names = evaluation.MEDIAN_COLUMNS + evaluation.MODE_COLUMNS
    assert all(r["importance"] == 0 for r in rows if r["feature"] in names and names.index(r["feature"]) not in used)
    assert evaluation.feature_importance_report(spark, sf01).orderBy("rank").collect() == rows


def test_calibration_matches_a_plain_computation(spark):
    scores = [(f"m{i:02}", int(i % 3 == 0), i * 7 % 23 / 22) for i in range(37)]
    ordered, expected = sorted(scores, key=lambda r: (-r[2], r[0])), []
    fix = lambda p: 0.3 * p / (0.3 * p + 1 - p)
    loss = lambda y, p: -math.log(max(min(p, 1 - 1e-15), 1e-15) if y else 1 - max(min(p, 1 - 1e-15), 1e-15))
    for group in range(10):
        own = [r for i, r in enumerate(ordered) if 10 * i // 37 == group]
        mean = lambda f: sum(f(y, p) for _, y, p in own) / len(own)
        expected.append((group + 1, len(own), mean(lambda y, p: y), mean(lambda y, p: p), mean(lambda y, p: fix(p)), mean(loss), mean(lambda y, p: loss(y, fix(p)))))
    table = spark.createDataFrame(scores, "msno string, is_churn int, probability double").repartition(4)
    for got, wanted in zip(sorted(map(tuple, evaluation.calibration(table).collect())), expected, strict=True):
        assert got == pytest.approx(wanted)


def test_calibration_of_the_default_model(spark, sf01):
    rows = evaluation.churn_probability_calibration(spark, sf01).orderBy("risk_group").collect()
    assert [r["risk_group"] for r in rows] == list(range(1, 11)) and all(r["mean_corrected"] <= r["mean_probability"] for r in rows)
    for c in ("mean_probability", "mean_corrected"):
        assert [r[c] for r in rows] == sorted((r[c] for r in rows), reverse=True)


def test_test_rows_are_judged_alike_by_every_model(spark, sf01):
    rows = legacy.evaluate_on_test_rows(spark, sf01).collect()
    n = read_source(spark, sf01, "train").count()
    assert sorted(r["model"] for r in rows) == ["boosted_onehot", "random_forest"]
    assert {r["rows"] for r in rows} == {n - n * 9 // 10} and len({r["churners"] for r in rows}) == 1
    assert all(r["roc_auc"] > 0.6 and 0.4 < r["hard_label_auc"] <= 1 and 0 <= r["f1"] <= 1 for r in rows)
    assert legacy.evaluate_on_test_rows(spark, sf01, ["random_forest"]).collect() == [r for r in rows if r["model"] == "random_forest"]
    with pytest.raises(KeyError):
        legacy.evaluate_on_test_rows(spark, sf01, ["no_such_model"])
