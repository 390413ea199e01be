"""Dataset assembly against DuckDB on the shared tables, including the odd copy with nulls and repeats."""

import pytest

from churnforge.plans import build
from tests.oracle import assert_same

CASES = [
    (build.model_dataset, build.MODEL_DATASET_SQL),
    (build.as_of_model_dataset, build.AS_OF_MODEL_DATASET_SQL),
    (build.engineered_dataset, build.ENGINEERED_DATASET_SQL),
    (build.latest_transaction_per_user, build.LATEST_TRANSACTION_PER_USER_SQL),
    (build.usage_window_means, build.USAGE_WINDOW_MEANS_SQL),
    (build.usage_totals_per_user, build.USAGE_TOTALS_PER_USER_SQL),
    (build.usage_days_audit, build.USAGE_DAYS_AUDIT_SQL),
    (build.cohort_row_counts, build.COHORT_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder, fn, sql):
    source = f"{data_root}/{folder}"
    assert_same(fn(spark, source), source, sql)


def test_model_dataset_written_side_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    out = build.build_model_dataset(spark, source)
    first = sorted(map(tuple, out.collect()), key=str)
    assert len(first) == spark.read.parquet(f"{source}/train.parquet").count()
    assert len(out.columns) == 23
    # A rerun replaces the output and gives the same rows.
    again = build.build_model_dataset(spark, source)
    assert first == sorted(map(tuple, again.collect()), key=str)


def test_as_of_has_no_late_transaction(spark, data_root):
    df = build.as_of_model_dataset(spark, f"{data_root}/odd")
    assert df.where("transaction_date > date'2017-02-28'").count() == 0
