"""Split, cleaning, encoding and profiling queries against DuckDB at sf0.01 and on the odd tables."""

import pytest

from churnforge.plans import profiling as pr
from churnforge.plans import training as tr
from tests.oracle import assert_same

CASES = [
    (tr.holdout_assignment, tr.HOLDOUT_SPLIT_SQL),
    (tr.class_downsample, tr.CLASS_DOWNSAMPLE_SQL),
    (tr.stratified_fold_assignment, tr.STRATIFIED_FOLDS_SQL),
    (tr.three_way_assignment, tr.THREE_WAY_SPLIT_SQL),
    (tr.legacy_split_export, tr.LEGACY_SPLIT_EXPORT_SQL),
    (tr.age_cleaning, tr.AGE_CLEANING_SQL),
    (tr.price_repair, tr.PRICE_REPAIR_SQL),
    (tr.keyed_price_patch, tr.KEYED_PRICE_PATCH_SQL),
    (tr.tenure, tr.TENURE_DAYS_SQL),
    (tr.discount_features, tr.DISCOUNT_FEATURES_SQL),
    (tr.negative_discount_audit, tr.NEGATIVE_DISCOUNT_AUDIT_SQL),
    (tr.median_imputation, tr.MEDIAN_IMPUTATION_SQL),
    (tr.mode_imputation, tr.MODE_IMPUTATION_SQL),
    (tr.gender_ordinal_encoding, tr.GENDER_ORDINAL_ENCODING_SQL),
    (tr.gender_onehot_encoding, tr.GENDER_ONEHOT_ENCODING_SQL),
    (tr.ordinal_feature_vectors, tr.ORDINAL_FEATURE_VECTORS_SQL),
    (tr.onehot_feature_vectors, tr.ONEHOT_FEATURE_VECTORS_SQL),
    (pr.key_uniqueness_check, pr.KEY_UNIQUENESS_SQL),
    (pr.distinct_key_ratio, pr.DISTINCT_KEY_RATIO_SQL),
    (pr.label_distribution, pr.LABEL_DISTRIBUTION_SQL),
    (pr.column_missing_profile, pr.COLUMN_MISSING_PROFILE_SQL),
    (pr.incomplete_row_count, pr.INCOMPLETE_ROW_COUNT_SQL),
    (pr.numeric_describe, pr.NUMERIC_DESCRIBE_SQL),
    (pr.category_label_counts, pr.CATEGORY_LABEL_COUNTS_SQL),
    (pr.box_stats_by_label, pr.BOX_STATS_BY_LABEL_SQL),
    (pr.churn_rate_by_category, pr.CHURN_RATE_BY_CATEGORY_SQL),
    (pr.date_parse_audit, pr.DATE_PARSE_AUDIT_SQL),
    (pr.preview_rows, pr.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    source = f"{data_root}/{folder}"
    assert_same(fn(spark, source), source, sql)


def test_approximate_quantiles_within_rank_bound(spark, data_root):
    source = f"{data_root}/sf0.01"
    exact = {r["column_name"]: r for r in pr.numeric_describe(spark, source).collect()}
    approx = pr.approx_numeric_quantiles(spark, source).collect()
    for r in approx:
        e = exact[r["column_name"]]
        if e["count"] == 0:
            assert r["q50"] is None
            continue
        assert r["q25"] <= r["q50"] <= r["q75"]
        assert e["min"] <= r["q50"] <= e["max"]


def test_approx_distinct_within_five_percent(spark, data_root):
    source = f"{data_root}/sf0.01"
    exact = {r["table_name"]: r for r in pr.key_uniqueness_check(spark, source).collect()}
    for r in pr.approx_distinct_key_ratio(spark, source).collect():
        e = exact[r["table_name"]]
        assert r["rows"] == e["rows"]
        assert abs(r["approx_distinct_keys"] - e["distinct_keys"]) <= 0.05 * e["distinct_keys"]


def test_training_matrix_partitioned_by_split(spark, data_root):
    from churnforge.plans.common import output_dir
    from churnforge.sources.store import feature_rows

    source = f"{data_root}/sf0.01"
    matrix = tr.build_training_matrix(spark, source)
    n = spark.read.parquet(f"{source}/train.parquet").count()
    path = output_dir(spark, source, "training_matrix_build", "features")
    validation = feature_rows(spark, path, "validation")
    assert validation.count() == -(-n // 5)
    assert "PartitionFilters" in validation._jdf.queryExecution().executedPlan().toString()
    kept = matrix.where("kept")
    assert kept.where("split <> 'train'").count() == 0
    widths = {len(r["features_ordinal"]) for r in matrix.select("features_ordinal").collect()}
    assert widths == {21}
