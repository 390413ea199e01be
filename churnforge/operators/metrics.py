"""Binary classification metrics as aggregations, optionally per group (fold, model, split).

Everything is computed from counts: the confusion matrix in one pass, exact ROC
AUC from per-score class counts with a distributed running sum, log loss as a
mean. Nothing is collected row by row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.operators.ranking import exclusive_prefix_sums, value_buckets

LOG_LOSS_EPS = 1e-15
METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc", "hard_label_auc", "log_loss"]


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _null_ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def _agg_groups(df: DataFrame, groups: Sequence[str]):
    return df.groupBy(*groups) if groups else df.groupBy()


def confusion(df: DataFrame, label: str = "is_churn", prediction: str = "prediction", groups: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn (class 1 positive) per group, in one aggregation."""
    y, p = F.col(label), F.col(prediction)
    return _agg_groups(df, groups).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )


def count_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall, f1, accuracy and hard-label AUC to a confusion-count table."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    tpr = _null_ratio(tp, tp + fn)
    tnr = _null_ratio(tn, tn + fp)
    return counts.withColumns(
        {
            "precision": _safe_ratio(tp, tp + fp),
            "recall": _safe_ratio(tp, tp + fn),
            "f1": _safe_ratio(2 * tp, 2 * tp + fp + fn),
            "accuracy": _null_ratio(tp + tn, tp + fp + tn + fn),
            "hard_label_auc": (tpr + tnr) / 2,
        }
    )


def roc_auc(df: DataFrame, label: str = "is_churn", score: str = "probability", groups: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties counting half.

    Rows collapse to (score, positives, negatives) map-side; negatives below each
    score come from a bucketed running sum, so no task holds a whole group.
    NULL when a group lacks a class.
    """
    g = list(groups)
    per_score = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*g, F.col(score).cast("double").alias("value"))
        .agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    )
    return _auc_from_scores(per_score, g)


def _auc_from_scores(per_score: DataFrame, groups: list[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    prefixed = exclusive_prefix_sums(value_buckets(per_score, groups, "value"), groups, ["value"], ["_neg"])
    num = F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0))
    auc = _null_ratio(num, F.sum("_pos").cast("double") * F.sum("_neg")).alias("roc_auc")
    return (prefixed.groupBy(*groups) if groups else prefixed.groupBy()).agg(auc, *extra_aggs)


def roc_auc_binned(df: DataFrame, label: str = "is_churn", score: str = "probability", max_thresholds: int = 1000) -> DataFrame:
    """ROC AUC from a curve with at most ``max_thresholds`` score thresholds.

    Scores are grouped into at most ``max_thresholds`` bins at approximate
    quantiles (exactly the distinct scores when there are few); within a bin,
    positive/negative pairs count half. The bin boundaries are one bounded
    literal array and the bin table is tiny, so its running sum is one small window.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_s"), F.col(label).alias("_y")
    )
    probs = [i / max_thresholds for i in range(1, max_thresholds)]
    found = rows.agg(F.array_distinct(F.percentile_approx("_s", probs, 10 * max_thresholds)).alias("b")).first()["b"] or []
    bounds = F.array(*[F.lit(float(b)) for b in found]).cast("array<double>")
    binned = rows.withColumn("_bin", F.size(F.filter(bounds, lambda b: b < F.col("_s"))))
    per_bin = binned.groupBy("_bin").agg(F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") != 1).alias("_neg"))
    before = Window.partitionBy(F.lit(0)).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_bin.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    return cum.agg(
        _null_ratio(F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)), F.sum("_pos").cast("double") * F.sum("_neg")).alias("roc_auc"),
        F.count(F.lit(1)).cast("int").alias("thresholds"),
    )


def log_loss(df: DataFrame, label: str = "is_churn", probability: str = "probability", groups: Sequence[str] = (), eps: float = LOG_LOSS_EPS) -> DataFrame:
    """Mean of -ln p(true class) with p clipped to [eps, 1 - eps], per group."""
    p = F.least(F.greatest(F.col(probability).cast("double"), F.lit(eps)), F.lit(1 - eps))
    loss = F.when(F.col(label) == 1, -F.ln(p)).otherwise(-F.ln(1 - p))
    return _agg_groups(df, groups).agg(F.avg(loss).alias("log_loss"))


def binary_report(
    df: DataFrame,
    label: str = "is_churn",
    probability: str = "probability",
    prediction: str = "prediction",
    groups: Sequence[str] = (),
    eps: float = LOG_LOSS_EPS,
) -> DataFrame:
    """All metrics per group: rows, confusion counts, precision, recall, f1, accuracy, AUCs, log loss.

    The scored rows are read once and reduced to class counts per (group,
    score) with the confusion parts and log-loss sums alongside; one final
    aggregation over the bucketed running sums yields every metric.
    """
    g = list(groups)
    y = F.col(label)
    pred1 = F.col(prediction) == 1
    p = F.least(F.greatest(F.col(probability).cast("double"), F.lit(eps)), F.lit(1 - eps))
    per_score = (
        df.where(y.isNotNull() & F.col(probability).isNotNull())
        .groupBy(*g, F.col(probability).cast("double").alias("value"))
        .agg(
            F.count_if(y == 1).alias("_pos"),
            F.count_if(y != 1).alias("_neg"),
            F.count_if(pred1 & (y == 1)).alias("_tp"),
            F.count_if(pred1 & (y != 1)).alias("_fp"),
            F.count_if(~pred1 & (y != 1)).alias("_tn"),
            F.count_if(~pred1 & (y == 1)).alias("_fn"),
            F.sum(F.when(y == 1, -F.ln(p)).otherwise(-F.ln(1 - p))).alias("_loss"),
        )
    )
    extra = [
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"),
        *[F.sum(f"_{c}").alias(c) for c in ("tp", "fp", "tn", "fn")],
        (F.sum("_loss") / F.sum(F.col("_pos") + F.col("_neg"))).alias("log_loss"),
    ]
    out = count_metrics(_auc_from_scores(per_score, g, extra))
    return out.select(*g, "rows", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "accuracy", "roc_auc", "hard_label_auc", "log_loss")


def classification_report(df: DataFrame, label: str = "is_churn", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, f1 and support, then accuracy, macro and weighted averages."""
    c = confusion(df, label, prediction)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    per = c.select(
        _safe_ratio(tp, tp + fp).alias("p1"), _safe_ratio(tp, tp + fn).alias("r1"), _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1_1"),
        (tp + fn).alias("s1"),
        _safe_ratio(tn, tn + fn).alias("p0"), _safe_ratio(tn, tn + fp).alias("r0"), _safe_ratio(2 * tn, 2 * tn + fn + fp).alias("f1_0"),
        (tn + fp).alias("s0"),
        _null_ratio(tp + tn, total).alias("acc"), total.alias("n"),
    )

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"), r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    s0, s1, n = F.col("s0"), F.col("s1"), F.col("n")

    def weighted(a, b):
        return _null_ratio(F.col(a) * s0 + F.col(b) * s1, n)

    none = F.lit(None).cast("double")
    rows = [
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), s0),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), s1),
        row("accuracy", none, none, F.col("acc"), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f1_0") + F.col("f1_1")) / 2, n),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f1_0", "f1_1"), n),
    ]
    return per.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def named_metrics(
    df: DataFrame,
    names: Sequence[str] = METRIC_NAMES,
    label: str = "is_churn",
    probability: str = "probability",
    prediction: str = "prediction",
) -> DataFrame:
    """One row per requested metric name; a name outside the registry raises ``ValueError``."""
    unknown = [n for n in names if n not in METRIC_NAMES]
    if unknown:
        raise ValueError(f"unknown metric name(s) {unknown}; known: {METRIC_NAMES}")
    report = binary_report(df, label, probability, prediction)
    rows = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]
    return report.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def population_std(values: Sequence[float]) -> float:
    """Population standard deviation of a short list (e.g. five fold scores)."""
    m = sum(values) / len(values)
    return math.sqrt(sum((v - m) ** 2 for v in values) / len(values))
