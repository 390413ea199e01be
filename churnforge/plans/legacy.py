"""The older modelling flow on the older dataset.

Older dataset (whole-history usage sums) with repaired prices and a discount
column; a 75/15/10 split whose train and validation parts are re-split 85/15;
median/mode imputation and gender one-hot fitted on the re-split training rows,
then every feature centred and scaled by the training population moments, and
only then training negatives cut to 30%. Five default learners are compared by
five-fold cross-validated F1, and the selected ones are judged once on the test tenth.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.rules import discount_flag, price_discount, repaired_list_price
from churnforge.operators import dataset as ds
from churnforge.operators import learners as L
from churnforge.operators import sampling, tuning
from churnforge.operators.metrics import binary_report
from churnforge.operators.preprocess import (
    ArrayAssembler,
    ExactMedianImputer,
    IndexToIndicators,
    ModeImputer,
    PopulationScaler,
    SortedLevelIndexer,
)
from churnforge.plans.common import memo_table, output_dir, source_tag, sources, write_and_reload
from churnforge.scratch import scratch_table
from churnforge.session import work_path
from churnforge.sources.csv import read_written_csv, write_csv
from churnforge.sources.store import ModelStore
from churnforge.sources.tables import KEY

LEGACY_MEDIAN_COLUMNS = [
    "plan_list_price", "actual_amount_paid", "bd", "num_25", "num_50", "num_75", "num_985", "num_100", "num_unq",
    "total_secs", "price_discount",
]
LEGACY_MODE_COLUMNS = ["payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel", "city", "registered_via"]
LEGACY_LEARNERS = ["logistic_regression", "decision_tree", "random_forest", "gradient_boosting", "boosted_onehot"]
SELECTED_MODELS = ["random_forest", "boosted_onehot"]


def legacy_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older dataset with repaired list price and price discount."""
    src = sources(spark, source_dir)
    legacy = ds.legacy_dataset(src["train"], src["members"], src["transactions"], src["user_logs"])
    repaired = legacy.withColumn("plan_list_price", repaired_list_price())
    return repaired.withColumns({"price_discount": price_discount(), "is_discount": discount_flag(price_discount())})


def legacy_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older features with their 75/15/10 ``split``, written once."""
    return memo_table(spark, source_dir, "legacy_split", lambda: sampling.three_way_split(legacy_features(spark, source_dir)))


def _preprocessing(rows: DataFrame) -> PipelineModel:
    """Imputers, gender encoding and scaling fitted on ``rows``: from the older features to ``features_onehot``."""
    prep = Pipeline(stages=[
        ExactMedianImputer(inputCols=LEGACY_MEDIAN_COLUMNS, outputCols=[f"{c}__f" for c in LEGACY_MEDIAN_COLUMNS]),
        ModeImputer(inputCols=LEGACY_MODE_COLUMNS, outputCols=[f"{c}__f" for c in LEGACY_MODE_COLUMNS]),
        SortedLevelIndexer(inputCol="gender", outputCol="gender_index"),
    ]).fit(rows)
    base = [f"{c}__f" for c in LEGACY_MEDIAN_COLUMNS + LEGACY_MODE_COLUMNS]
    assembly = PipelineModel(stages=[
        *prep.stages,
        IndexToIndicators(inputCol="gender_index", outputCol="gender_onehot", size=len(prep.stages[2].getLevels())),
        ArrayAssembler(inputCols=base + ["gender_onehot"], outputCol="raw_onehot"),
    ])
    scaler = PopulationScaler(inputCol="raw_onehot", outputCol="features_onehot").fit(assembly.transform(rows))
    return PipelineModel(stages=[*assembly.stages, scaler])


def legacy_training_rows(spark: SparkSession, source_dir: str) -> tuple[DataFrame, PipelineModel]:
    """Scaled one-hot features of the re-split training rows, downsampled (written), and their fitted preprocessing."""
    trval = legacy_split(spark, source_dir).where(F.col("split") != "test").withColumnRenamed("split", "first_split")
    resplit = sampling.holdout_split(
        trval, fraction=sampling.RESPLIT_FRACTION, seed=sampling.THREE_WAY_SEED,
        holdout_name="validation2", rest_name="train2", purpose="resplit",
    )
    resplit = write_and_reload(resplit, output_dir(spark, source_dir, "legacy_baseline_comparison", "resplit"))
    train2 = resplit.where(F.col("split") == "train2")
    prep = _preprocessing(train2)
    rows = sampling.downsample_flag(prep.transform(train2).select(KEY, "is_churn", "features_onehot")).where(F.col("kept")).drop("kept")
    return write_and_reload(rows, output_dir(spark, source_dir, "legacy_baseline_comparison", "training_rows")), prep


def _legacy_learner(name: str) -> L.Learner:
    return dataclasses.replace(L.get_learner(name), view="onehot", scaled=False, categorical_last=False)


def legacy_baseline_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five default learners, each cross-validated on the older scaled one-hot view, concurrently."""
    training, _ = legacy_training_rows(spark, source_dir)
    folds = sampling.stratified_folds(training.select(KEY, "is_churn")).select(KEY, "fold")
    folded = scratch_table(training.join(folds, KEY), "legacy_folds")

    def compared(name: str) -> tuple:
        result = tuning.cross_validate_many(_legacy_learner(name), [{}], folded)[0]
        return name, result.mean(), result.std()

    with ThreadPoolExecutor(max_workers=len(LEGACY_LEARNERS)) as pool:
        rows = list(pool.map(compared, LEGACY_LEARNERS))
    return spark.createDataFrame(rows, "model string, mean_cv_f1 double, std_cv_f1 double")


def legacy_models(spark: SparkSession, source_dir: str) -> ModelStore:
    """Models of the older flow; they take other features than those of the same name elsewhere."""
    return ModelStore(spark, work_path(spark, "legacy_models", source_tag(spark, source_dir)))


def fit_selected_models(spark: SparkSession, source_dir: str) -> list[str]:
    """Fit the selected learners on the older training rows; save each with its preprocessing; return their names."""
    rows, prep = legacy_training_rows(spark, source_dir)
    for name in SELECTED_MODELS:
        legacy_models(spark, source_dir).save(name, L.with_preprocessing(prep, L.fit(_legacy_learner(name), {}, rows)))
    return SELECTED_MODELS


def evaluate_on_test_rows(spark: SparkSession, source_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """F1 and both AUCs of saved models on the tenth of subscribers that no fit and no selection has seen.

    The test rows go through their exported text, as another team would receive them.
    An unknown name is an error. Without names, the selected models are trained first.
    """
    models = {name: legacy_models(spark, source_dir).load(name) for name in names or fit_selected_models(spark, source_dir)}
    test = legacy_split(spark, source_dir).where(F.col("split") == "test").drop("split")
    path = output_dir(spark, source_dir, "test_set_evaluation", "test_csv")
    write_csv(test, path, replace=True)
    rows = read_written_csv(spark, path, test.schema)
    scores = [L.churn_scores(model, rows, ["is_churn"]).withColumn("model", F.lit(name)) for name, model in models.items()]
    report = binary_report(scratch_table(reduce(DataFrame.unionByName, scores), "test_scores"), groups=["model"])
    return report.select("model", "rows", (F.col("tp") + F.col("fn")).alias("churners"), "f1", "roc_auc", "hard_label_auc")
