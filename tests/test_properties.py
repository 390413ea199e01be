"""Properties of the exact ranking operators against brute-force computations on generated inputs."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnforge.operators import metrics, ranking, sampling

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(n=st.integers(min_value=1, max_value=300), fraction=st.sampled_from([0.0, 0.1, 0.15, 0.2, 0.3, 0.5, 1.0]))
def test_holdout_size_is_exact(spark, n, fraction):
    keys = spark.createDataFrame([(f"user-{i}",) for i in range(n)], "msno string")
    out = sampling.holdout_split(keys, fraction=fraction)
    rows = out.collect()
    assert len(rows) == n and len({r["msno"] for r in rows}) == n
    assert sum(r["split"] == "validation" for r in rows) == math.ceil(round(fraction * n, 9))


@SETTINGS
@given(labels=st.lists(st.integers(min_value=0, max_value=1), min_size=5, max_size=200))
def test_downsample_and_folds(spark, labels):
    rows = [(f"u{i}", y) for i, y in enumerate(labels)]
    df = spark.createDataFrame(rows, "msno string, is_churn int")
    kept = sampling.downsample_flag(df, fraction=0.3).collect()
    n0 = labels.count(0)
    assert sum(1 for r in kept if r["kept"] and r["is_churn"] == 0) == math.floor(round(0.3 * n0, 9))
    assert all(r["kept"] for r in kept if r["is_churn"] == 1)
    folds = sampling.stratified_folds(df).collect()
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r["is_churn"] == label and r["fold"] == f) for f in range(5)]
        assert sum(sizes) == labels.count(label) and max(sizes) - min(sizes) <= 1


@SETTINGS
@given(
    values=st.lists(
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5).map(float), st.floats(min_value=-1e6, max_value=1e6)),
        min_size=1,
        max_size=120,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    pdf = pd.DataFrame({"g": ["a"] * len(values), "value": values})
    df = spark.createDataFrame(pdf, "g string, value double")
    probs = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q90": 0.9}
    got = ranking.exact_quantiles(df, ["g"], probs).collect()
    present = np.array([v for v in values if v is not None], dtype=float)
    if present.size == 0:
        assert got == []
        return
    row = got[0]
    assert row["count"] == present.size
    for name, p in probs.items():
        assert math.isclose(row[name], float(np.quantile(present, p)), rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(
    pairs=st.lists(
        st.tuples(st.integers(min_value=0, max_value=1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])),
        min_size=2,
        max_size=150,
    )
)
def test_exact_auc_matches_pair_count(spark, pairs):
    df = spark.createDataFrame(pairs, "is_churn int, probability double").withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )
    got = metrics.binary_report(df).first()
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        assert got["roc_auc"] is None
        return
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert math.isclose(got["roc_auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)
    clipped = [min(max(s, 1e-15), 1 - 1e-15) for _, s in pairs]
    loss = -sum(math.log(p) if y == 1 else math.log(1 - p) for (y, _), p in zip(pairs, clipped)) / len(pairs)
    assert math.isclose(got["log_loss"], loss, rel_tol=1e-9)
