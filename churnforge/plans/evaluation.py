"""What a fitted model is worth: churners reached by an offer, and the features it relies on."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.operators import learners as L
from churnforge.operators.metrics import LOG_LOSS_EPS, roc_auc
from churnforge.operators.preprocess import MEDIAN_COLUMNS, MODE_COLUMNS
from churnforge.operators.ranking import numbered, seeded_order_key
from churnforge.operators.sampling import DOWNSAMPLE_FRACTION
from churnforge.plans.modelling import fit_learner, named_validation_scores, validation_rows
from churnforge.scratch import scratch_table
from churnforge.sources.tables import KEY

MODEL = "boosted_onehot"
GROUPS = 10


def risk_grouped(scores: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``scores`` with their ``risk_group`` from 1, by falling probability and then msno; sizes differ by one at most."""
    total = scores.count()
    placed = numbered(scores.select(KEY, "is_churn", "probability"), F.desc("probability"), F.asc(KEY))
    group = (F.floor(F.col("place") * groups / F.lit(max(total, 1))) + 1).cast("int")
    return placed.withColumn("risk_group", group)


def campaign_gains(scores: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Per risk group, riskiest first: its churners, and how many an offer to it and all before it reaches.

    ``scores`` has msno, is_churn and probability.
    """
    counts = risk_grouped(scores, groups).groupBy("risk_group").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("is_churn") == 1).alias("churners"), F.min("probability").alias("min_probability")
    )
    every = Window.partitionBy(F.lit(0))  # one row a group
    so_far = F.sum("churners").over(every.orderBy("risk_group"))
    churners, subscribers = (F.sum(c).over(every) for c in ("churners", "subscribers"))
    rate = F.col("churners") / F.col("subscribers")
    return counts.select("risk_group", "subscribers", "churners", "min_probability", rate.alias("churn_rate"),
                         F.try_divide(so_far, churners).alias("captured"), F.try_divide(rate * subscribers, churners).alias("lift"))


def calibration(scores: DataFrame, kept_share: float = DOWNSAMPLE_FRACTION, groups: int = GROUPS) -> DataFrame:
    """Per risk group, mean probabilities and log loss against the churn observed, before and after a correction.

    A model trained on only ``kept_share`` of the subscribers who stayed finds churn
    too likely; weighing the odds by that share puts this right.
    """
    p = F.col("probability")
    rows = risk_grouped(scores, groups).withColumn("corrected", p * kept_share / (p * kept_share + 1 - p))
    clipped = lambda c: F.least(F.greatest(c, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    loss = lambda c: F.avg(-F.ln(F.when(F.col("is_churn") == 1, clipped(c)).otherwise(1 - clipped(c))))
    return rows.groupBy("risk_group").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg((F.col("is_churn") == 1).cast("int")).alias("churn_rate"),
        F.avg("probability").alias("mean_probability"), F.avg("corrected").alias("mean_corrected"),
        loss("probability").alias("log_loss"), loss("corrected").alias("corrected_log_loss"),
    )


def _validation_scores(spark: SparkSession, source_dir: str, name: str | None) -> DataFrame:
    """Written validation scores of a saved model; without a name, the default boosted trees are trained and saved first."""
    if name is None:
        fit_learner(spark, source_dir, name := MODEL)
    return scratch_table(named_validation_scores(spark, source_dir, name), "evaluation_scores")


def retention_campaign_gains(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Gains of an offer to the validation subscribers that a saved model finds riskiest; an unknown name is an error."""
    return campaign_gains(_validation_scores(spark, source_dir, name))


def churn_probability_calibration(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """How well a saved model's probabilities match the churn of the validation subscribers; an unknown name is an error."""
    return calibration(_validation_scores(spark, source_dir, name))


def feature_importance(model, rows: DataFrame, features: dict[str, tuple[int, int]], column: str, seed: int = L.SEED) -> DataFrame:
    """How much ROC AUC the model loses when the values of one feature are dealt to other rows.

    ``features`` gives the position and width of each feature in the array ``column``.
    All rows are put in a seeded random order once; for each feature, every row
    then takes the value of the row a random distance further on, around the end.
    """
    placed = numbered(rows.select(KEY, "is_churn", column), seeded_order_key(KEY, seed, "importance"), F.asc(KEY))
    total, draw = placed.count(), random.Random(seed)
    dealt = [F.struct(F.lit(n).alias("feature"), F.lit(at).alias("at"), F.lit(width).alias("width"), F.lit(draw.randrange(1, max(total, 2))).alias("distance"))
             for n, (at, width) in {"": (0, 0), **features}.items()]
    asked = placed.select("*", F.inline(F.array(*dealt))).withColumn("donor", (F.col("place") + F.col("distance")) % F.lit(max(total, 1)))
    donors = placed.select(F.col("place").alias("donor"), F.col(column).alias("given"))
    own, end = F.col(column), F.col("at") + F.col("width")
    changed = F.concat(F.slice(own, 1, F.col("at")), F.slice("given", F.col("at") + 1, F.col("width")), F.slice(own, end + 1, F.size(own) - end))
    scored = L.churn_scores(model, asked.join(donors, "donor").withColumn(column, changed), ["feature", "is_churn"])
    aucs = scratch_table(roc_auc(scratch_table(scored, "shuffled_scores"), groups=["feature"]), "shuffled_aucs")
    lost = F.col("baseline_auc") - F.col("shuffled_auc")
    baseline = aucs.where("feature = ''").select(F.col("roc_auc").alias("baseline_auc"))
    table = aucs.where("feature <> ''").select("feature", F.lit(baseline.first()[0]).cast("double").alias("baseline_auc"), F.col("roc_auc").alias("shuffled_auc"))
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("importance"), "feature"))  # one row a feature
    return table.withColumn("importance", lost).withColumn("rank", rank)


def feature_importance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the default boosted trees lose on the validation rows without each of their 21 features."""
    rows = validation_rows(spark, source_dir)
    names = MEDIAN_COLUMNS + MODE_COLUMNS
    levels = rows.select(F.size("features_onehot")).first()[0] - len(names)
    places = {name: (i, 1) for i, name in enumerate(names)} | {"gender": (len(names), levels)}
    return feature_importance(fit_learner(spark, source_dir, MODEL), rows, places, "features_onehot")
