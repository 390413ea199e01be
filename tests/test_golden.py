"""Small hand-built cases for the edge semantics: ties, windows, repairs, age, tenure, statistics, metrics."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnforge.operators import dataset as ds
from churnforge.operators import features as feat
from churnforge.operators import metrics, ranking, sampling
from churnforge.operators.preprocess import (
    ExactMedianImputer,
    FillNullsModel,
    ModeImputer,
    PopulationScaler,
    SortedLevelIndexer,
)
from churnforge.sources.tables import MEMBERS_SCHEMA, TRAIN_SCHEMA, TRANSACTIONS_SCHEMA, USER_LOGS_SCHEMA


@pytest.fixture(scope="module")
def small(spark):
    train = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0), ("d", 1)], TRAIN_SCHEMA)
    members = spark.createDataFrame(
        [
            ("a", 1, -30, "male", 7, "20160228"),
            ("b", 5, 1051, None, 9, "20170305"),
            ("b", 5, 1051, None, 9, "20170305"),  # an exact repeat
            ("c", 13, 0, "female", 3, "20150101"),
            ("e", 1, 25, "male", 7, "20170130"),
        ],
        MEMBERS_SCHEMA,
    )
    transactions = spark.createDataFrame(
        [
            ("a", 41, 30, 149, 149, 1, "20170101", "20170131", 0),
            ("a", 41, 30, 149, 129, 1, "20170201", "20170303", 0),
            ("a", 41, 30, 149, 129, 1, "2017-03-05", "20170405", 0),  # unparseable date ranks last
            ("b", 38, 30, 149, 149, 1, "20170210", "20170210", 1),
            ("b", 38, 30, 149, 149, 1, "20170210", "20170312", 0),
            ("c", 40, 30, 0, 149, 0, "20170215", "20170317", 0),
            ("e", 41, 30, 149, 149, 1, "20170220", "20170322", 0),
        ],
        TRANSACTIONS_SCHEMA,
    )
    logs = spark.createDataFrame(
        [
            ("a", "20170129", 100, 0, 0, 0, 0, 100, 900.0),
            ("a", "20170130", 2, 0, 0, 0, 10, 12, 2400.5),
            ("a", "20170228", 4, 2, 0, 0, 20, 22, 4800.5),
            ("a", "20170301", 100, 0, 0, 0, 0, 100, 900.0),
            ("a", "20170231", 100, 0, 0, 0, 0, 100, 900.0),  # impossible date
            ("b", "20170210", None, 1, 1, 1, 5, 8, 1200.0),
            ("e", "20170210", 1, 1, 1, 1, 1, 5, 600.0),
        ],
        USER_LOGS_SCHEMA,
    )
    return train, members, transactions, logs


def test_model_dataset_edges(small):
    train, members, transactions, logs = small
    out = feat.clean_age(feat.engineer_features(ds.model_dataset(train, members, transactions, logs)))
    rows = {r["msno"]: r for r in out.collect()}
    assert set(rows) == {"a", "b", "c", "d"}
    a, b, c, d = rows["a"], rows["b"], rows["c"], rows["d"]
    assert a["membership_expire_date"] == dt.date(2017, 3, 3)
    assert a["avg_num_25"] == 3.0 and a["avg_total_secs"] == 3600.5 and a["number_of_days_used"] == 2
    assert (a["price_discount"], a["is_discount"], a["bd"], a["num_days_as_member"]) == (20, 1, 30, 366)
    assert b["membership_expire_date"] == dt.date(2017, 3, 12)
    assert b["avg_num_25"] is None and b["avg_total_secs"] == 1200.0 and b["number_of_days_used"] == 0
    assert (b["price_discount"], b["is_discount"], b["bd"], b["num_days_as_member"]) == (0, 0, 75, -5)
    assert c["avg_num_25"] is None and c["number_of_days_used"] is None
    assert (c["plan_list_price"], c["price_discount"], c["is_discount"], c["bd"], c["num_days_as_member"]) == (149, 0, 0, 0, 789)
    assert d["membership_expire_date"] is None and d["bd"] is None and d["is_discount"] == 0


def test_usage_totals_all_null_column_is_zero(small):
    _, _, _, logs = small
    totals = {r["msno"]: r for r in ds.usage_totals(logs).collect()}
    assert totals["a"]["num_25"] == 306 and totals["b"]["num_25"] == 0
    assert "c" not in totals


def test_legacy_dataset_sum_semantics(small):
    train, members, transactions, logs = small
    rows = {r["msno"]: r for r in ds.legacy_dataset(train, members, transactions, logs).collect()}
    assert rows["b"]["num_25"] == 0 and rows["c"]["num_25"] is None and rows["d"]["num_25"] is None


def test_exact_quantiles_and_imputers(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]}))
    q = ranking.exact_quantiles(df.withColumnRenamed("x", "value"), [], {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    assert (q["count"], q["q1"], q["q2"], q["q3"]) == (6, 2.25, 3.5, 4.75)
    filled = ExactMedianImputer(inputCols=["x"]).fit(df).transform(df)
    assert filled.where(F.col("x") == 3.5).count() == 1
    codes = spark.createDataFrame(pd.DataFrame({"c": [7.0, 7.0, 3.0, 3.0, 9.0, None]}))
    model = ModeImputer(inputCols=["c"]).fit(codes)
    assert model.getFillValues() == [3.0]


def test_box_stats_whiskers(spark):
    from churnforge.operators.profile import box_stats, describe

    df = spark.createDataFrame(pd.DataFrame({"is_churn": [0] * 7, "v": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]}))
    r = box_stats(df, ["v"]).first()
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 5.0, 1)
    s = describe(df, ["v"]).first()
    assert s["count"] == 6 and abs(s["mean"] - 19.166667) < 1e-6 and abs(s["std"] - 39.625329) < 1e-6


def test_scaler_population_std(spark):
    df = spark.createDataFrame([([v],) for v in [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]], "f array<double>")
    m = PopulationScaler(inputCol="f", outputCol="s").fit(df)
    assert abs(m.getOrDefault(m.means)[0] - 19.166667) < 1e-6
    assert abs(m.getOrDefault(m.stds)[0] - 36.172811) < 1e-6
    const = spark.createDataFrame([([2.0],), ([2.0],)], "f array<double>")
    assert PopulationScaler(inputCol="f", outputCol="s").fit(const).transform(const).first()["s"] == [0.0]


def test_gender_levels_and_unseen(spark):
    train = spark.createDataFrame([("male",), (None,), ("female",)], "gender string")
    model = SortedLevelIndexer(inputCol="gender", outputCol="idx").fit(train)
    assert model.getLevels() == ["female", "male", "not_specified"]
    assert [r["idx"] for r in model.transform(train).collect()] == [1.0, 2.0, 0.0]
    unseen = spark.createDataFrame([("Male",)], "gender string")
    with pytest.raises(Exception):
        model.transform(unseen).collect()


def test_split_sizes(spark):
    keys = spark.createDataFrame([(f"k{i:03d}", 1 if i < 17 else 0) for i in range(142)], "msno string, is_churn int")
    split = sampling.holdout_split(keys)
    assert split.where("split = 'validation'").count() == 29
    three = sampling.three_way_split(keys)
    counts = {r["split"]: r["count"] for r in three.groupBy("split").count().collect()}
    assert counts == {"train": 106, "validation": 21, "test": 15}
    kept = sampling.downsample_flag(keys)
    assert kept.where("kept AND is_churn = 0").count() == 37 and kept.where("kept AND is_churn = 1").count() == 17
    folds = sampling.stratified_folds(keys)
    sizes = folds.groupBy("is_churn", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r["is_churn"] == label]
        assert max(s) - min(s) <= 1


def test_split_independent_of_partitioning(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)], "msno string")
    a = sampling.holdout_split(keys.repartition(1)).where("split='validation'").select("msno")
    b = sampling.holdout_split(keys.repartition(7)).where("split='validation'").select("msno")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    c = sampling.holdout_split(keys, seed=11).where("split='validation'").select("msno")
    assert sorted(r[0] for r in a.collect()) != sorted(r[0] for r in c.collect())


def test_fractions_must_sum_to_one():
    with pytest.raises(ValueError):
        sampling.check_fractions((0.75, 0.15, 0.2))
    with pytest.raises(ValueError):
        sampling.check_fractions(("0.75", 0.15, 0.1))


def test_metrics_golden(spark):
    pos, neg = [0.9, 0.7, 0.5, 0.2], [0.7, 0.5, 0.3, 0.1, 0.1, 0.05]
    df = spark.createDataFrame(pd.DataFrame({"is_churn": [1] * 4 + [0] * 6, "probability": pos + neg}))
    df = df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    r = metrics.binary_report(df).first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (2, 1, 5, 2)
    assert abs(r["precision"] - 0.666667) < 1e-6 and r["recall"] == 0.5 and abs(r["f1"] - 0.571429) < 1e-6
    assert abs(r["roc_auc"] - 0.791667) < 1e-6 and abs(r["hard_label_auc"] - 0.666667) < 1e-6
    assert abs(r["log_loss"] - 0.528043) < 1e-6
    binned = metrics.roc_auc_binned(df).first()
    assert abs(binned["roc_auc"] - 0.791667) < 1e-6
    with pytest.raises(ValueError):
        metrics.named_metrics(df, ["F1"])


def test_auc_null_without_a_class(spark):
    df = spark.createDataFrame(pd.DataFrame({"is_churn": [1, 1], "probability": [0.2, 0.3]}))
    assert metrics.roc_auc(df).first()["roc_auc"] is None


def test_fill_model_roundtrip(tmp_path):
    m = FillNullsModel(inputCols=["a"], outputCols=["a"], fillValues=[1.5])
    m.write().overwrite().save(str(tmp_path / "fill"))
    assert FillNullsModel.load(str(tmp_path / "fill")).getFillValues() == [1.5]
