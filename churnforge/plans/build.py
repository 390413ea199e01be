"""Dataset jobs: the model dataset, its leak-free and older variants, and its side tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnforge.functions.rules import CUTOFF_DATE
from churnforge.operators import dataset as ds
from churnforge.operators.features import engineer_features
from churnforge.plans.common import memo_table, output_dir, sources, write_and_reload
from churnforge.plans.sql_common import with_sources
from churnforge.scratch import scratch_table
from churnforge.sources.csv import write_csv


def build_model_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three cohort side tables, then the model dataset assembled from them.

    The side tables are written first and the dataset is joined from what was
    written, so no source is scanned twice and a rerun after a stop starts from
    storage. Every write replaces earlier output.
    """
    src = sources(spark, source_dir)
    train = src["train"]
    out = output_dir(spark, source_dir, "model_dataset_build")
    members = write_and_reload(ds.cohort_members(train, src["members"]), f"{out}/members_processed")
    latest = write_and_reload(ds.cohort_latest_transactions(train, src["transactions"]), f"{out}/transactions_processed")
    usage = write_and_reload(ds.cohort_usage_means(train, src["user_logs"]), f"{out}/user_logs_processed")
    return write_and_reload(ds.assemble_model_dataset(train, members, latest, usage), f"{out}/model_dataset")


def model_dataset(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The model dataset as a lazy plan (nothing written)."""
    src = sources(spark, source_dir)
    return ds.model_dataset(src["train"], src["members"], src["transactions"], src["user_logs"], as_of=as_of)


def as_of_model_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model dataset with only transactions on or before the cutoff eligible as latest."""
    return model_dataset(spark, source_dir, as_of=CUTOFF_DATE)


def engineered_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model dataset with repaired prices and the four derived features (lazy)."""
    return engineer_features(model_dataset(spark, source_dir))


def written_model_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model dataset, materialized once per run for jobs that scan it repeatedly."""
    return memo_table(spark, source_dir, "model_dataset", lambda: model_dataset(spark, source_dir))


def written_engineered_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The engineered dataset, materialized once per run (from the written model dataset)."""
    return memo_table(
        spark, source_dir, "engineered_dataset", lambda: engineer_features(written_model_dataset(spark, source_dir))
    )


def build_engineered_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the engineered dataset, replacing earlier output."""
    out = output_dir(spark, source_dir, "engineered_dataset_build", "engineered_dataset")
    return write_and_reload(engineered_dataset(spark, source_dir), out)


def build_legacy_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the older dataset as one folder of comma-separated text with a header."""
    src = sources(spark, source_dir)
    legacy = scratch_table(ds.legacy_dataset(src["train"], src["members"], src["transactions"], src["user_logs"]), "legacy_dataset")
    path = output_dir(spark, source_dir, "legacy_model_dataset_build", "dataset_csv")
    write_csv(legacy, path, replace=True)
    return legacy


def latest_transaction_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled subscribers' latest transactions, dates parsed."""
    src = sources(spark, source_dir, "train", "transactions")
    return ds.cohort_latest_transactions(src["train"], src["transactions"])


def usage_window_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled subscribers' usage means over the 30 days ending 2017-02-28."""
    src = sources(spark, source_dir, "train", "user_logs")
    return ds.cohort_usage_means(src["train"], src["user_logs"])


def usage_days_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Window usage rows against distinct days for every labelled subscriber with window rows."""
    src = sources(spark, source_dir, "train", "user_logs")
    return ds.usage_days_audit(src["user_logs"], src["train"])


def usage_totals_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-history usage sums for every subscriber in the usage table."""
    return ds.usage_totals(sources(spark, source_dir, "user_logs")["user_logs"])


def cohort_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows kept per source by the restriction to labelled subscribers."""
    src = sources(spark, source_dir)
    return ds.cohort_row_counts(src["train"], {n: src[n] for n in ("members", "transactions", "user_logs")})


MODEL_DATASET_SQL = with_sources("SELECT * FROM model")

ENGINEERED_DATASET_SQL = with_sources("SELECT * FROM features")

AS_OF_MODEL_DATASET_SQL = with_sources("""
SELECT t.msno, t.is_churn, m.city, m.bd, m.gender, m.registered_via, m.registration_init_time,
       l.payment_method_id, l.payment_plan_days, l.plan_list_price, l.actual_amount_paid, l.is_auto_renew,
       l.transaction_date, l.membership_expire_date, l.is_cancel,
       u.avg_num_25, u.avg_num_50, u.avg_num_75, u.avg_num_985, u.avg_num_100, u.avg_num_unq, u.avg_total_secs,
       u.number_of_days_used
FROM train t LEFT JOIN mem m USING (msno) LEFT JOIN latest_as_of l USING (msno) LEFT JOIN usage u USING (msno)
""")

LATEST_TRANSACTION_PER_USER_SQL = with_sources(
    "SELECT l.* FROM latest l WHERE l.msno IN (SELECT msno FROM train)"
)

USAGE_WINDOW_MEANS_SQL = with_sources(
    "SELECT u.* FROM usage u WHERE u.msno IN (SELECT msno FROM train)"
)

USAGE_DAYS_AUDIT_SQL = with_sources("""
SELECT msno, count(*) AS usage_rows, count(DISTINCT d) AS distinct_days, count(*) - count(DISTINCT d) AS extra_rows
FROM logs WHERE d BETWEEN DATE '2017-01-30' AND DATE '2017-02-28' AND msno IN (SELECT msno FROM train)
GROUP BY msno
""")

USAGE_TOTALS_PER_USER_SQL = """
SELECT msno,
       coalesce(sum(num_25), 0)::BIGINT AS num_25, coalesce(sum(num_50), 0)::BIGINT AS num_50,
       coalesce(sum(num_75), 0)::BIGINT AS num_75, coalesce(sum(num_985), 0)::BIGINT AS num_985,
       coalesce(sum(num_100), 0)::BIGINT AS num_100, coalesce(sum(num_unq), 0)::BIGINT AS num_unq,
       coalesce(sum(total_secs), 0)::DOUBLE AS total_secs
FROM user_logs GROUP BY msno
"""

LEGACY_DATASET_SQL = with_sources("""
SELECT t.msno, t.is_churn, l.payment_method_id, l.payment_plan_days, l.plan_list_price, l.actual_amount_paid,
       l.is_auto_renew, l.transaction_date, l.membership_expire_date, l.is_cancel,
       m.city, m.bd, m.gender, m.registered_via, m.registration_init_time,
       s.num_25, s.num_50, s.num_75, s.num_985, s.num_100, s.num_unq, s.total_secs
FROM train t LEFT JOIN latest l USING (msno) LEFT JOIN mem m USING (msno)
LEFT JOIN (SELECT msno,
       coalesce(sum(num_25), 0)::BIGINT AS num_25, coalesce(sum(num_50), 0)::BIGINT AS num_50,
       coalesce(sum(num_75), 0)::BIGINT AS num_75, coalesce(sum(num_985), 0)::BIGINT AS num_985,
       coalesce(sum(num_100), 0)::BIGINT AS num_100, coalesce(sum(num_unq), 0)::BIGINT AS num_unq,
       coalesce(sum(total_secs), 0)::DOUBLE AS total_secs
  FROM user_logs GROUP BY msno) s USING (msno)
""")

COHORT_ROW_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT msno FROM train)
SELECT 'members' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE msno IN (SELECT msno FROM k)) AS kept_rows,
       count(DISTINCT msno) FILTER (WHERE msno IN (SELECT msno FROM k)) AS kept_subscribers
FROM members
UNION ALL
SELECT 'transactions', count(*), count(*) FILTER (WHERE msno IN (SELECT msno FROM k)),
       count(DISTINCT msno) FILTER (WHERE msno IN (SELECT msno FROM k)) FROM transactions
UNION ALL
SELECT 'user_logs', count(*), count(*) FILTER (WHERE msno IN (SELECT msno FROM k)),
       count(DISTINCT msno) FILTER (WHERE msno IN (SELECT msno FROM k)) FROM user_logs
"""
