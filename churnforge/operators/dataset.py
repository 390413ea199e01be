"""Build the per-subscriber model dataset from the raw sources.

Every per-subscriber reduction is an aggregation on ``msno`` so Spark combines
rows map-side before the shuffle: a shared account holding a large share of all
rows is reduced inside each input task instead of landing whole in one reducer.
The cohort restriction (a left semi join against the labelled keys) runs after
those reductions, on one row per subscriber, and all later joins share the same
key so their shuffles line up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.dates import compact_text, parse_compact_date
from churnforge.functions.rules import CUTOFF_DATE
from churnforge.sources.tables import (
    KEY,
    MEMBER_COLUMNS,
    TRANSACTION_COLUMNS,
    USAGE_COLUMNS,
    parse_dates,
)

WINDOW_DAYS = 30

# Order that decides a subscriber's latest transaction: each column descending,
# NULLs last. Together these are every non-key column, so two rows that tie on
# all of them are identical.
LATEST_TRANSACTION_ORDER = [
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
]

USAGE_MEAN_COLUMNS = [f"avg_{c}" for c in USAGE_COLUMNS]
MODEL_DATASET_COLUMNS = (
    [KEY, "is_churn"] + MEMBER_COLUMNS + TRANSACTION_COLUMNS + USAGE_MEAN_COLUMNS + ["number_of_days_used"]
)
LEGACY_DATASET_COLUMNS = [KEY, "is_churn"] + TRANSACTION_COLUMNS + MEMBER_COLUMNS + USAGE_COLUMNS


def labelled_keys(train: DataFrame) -> DataFrame:
    """The labelled subscriber keys (repeats possible; fine for semi joins)."""
    return train.select(KEY).where(F.col(KEY).isNotNull())


def restrict_to_cohort(df: DataFrame, train: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is labelled. A semi join never multiplies rows, so no de-duplication is needed."""
    return df.join(labelled_keys(train), KEY, "left_semi")


def distinct_members(members: DataFrame) -> DataFrame:
    """One members row per subscriber; repeated rows of a key are copies."""
    return parse_dates(members.select(KEY, *MEMBER_COLUMNS), "members").dropDuplicates([KEY])


def latest_transactions(transactions: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Each subscriber's latest transaction, dates parsed.

    ``max`` over a struct compares field by field with NULL lowest, which is
    exactly "descending, NULLs last" on every ranking column. Being an
    aggregate, it is combined map-side and does not depend on arrival order.
    With ``as_of``, only transactions dated on or before it are candidates.
    """
    tx = transactions.select(KEY, *TRANSACTION_COLUMNS)
    if as_of is not None:
        # Valid yyyyMMdd text sorts like its date, so this text bound is implied by
        # the real one below and can be pushed into the Parquet scan.
        tx = tx.where(F.col("transaction_date") <= F.lit(compact_text(as_of)))
    tx = parse_dates(tx, "transactions")
    if as_of is not None:
        tx = tx.where(F.col("transaction_date") <= F.lit(as_of))
    best = tx.groupBy(KEY).agg(F.max(F.struct(*LATEST_TRANSACTION_ORDER)).alias("_latest"))
    return best.select(KEY, *[F.col(f"_latest.{c}").alias(c) for c in TRANSACTION_COLUMNS])


def window_bounds(end: dt.date = CUTOFF_DATE, days: int = WINDOW_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of a ``days``-long window ending on ``end``, both included."""
    if days < 1:
        raise ValueError(f"window length must be at least one day, got {days}")
    return end - dt.timedelta(days=days - 1), end


def usage_in_window(user_logs: DataFrame, end: dt.date = CUTOFF_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    """Usage rows whose parsed date lies in the window; repeats are kept."""
    start, stop = window_bounds(end, days)
    # The text range is implied by the date range for valid dates and reaches the scan.
    raw = user_logs.where(F.col("date").between(F.lit(compact_text(start)), F.lit(compact_text(stop))))
    parsed = raw.withColumn("date", parse_compact_date("date"))
    return parsed.where(F.col("date").between(F.lit(start), F.lit(stop)))


def usage_window_means(user_logs: DataFrame, end: dt.date = CUTOFF_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    """Per subscriber: means of the usage columns over the window and the count of rows with ``num_25``."""
    rows = usage_in_window(user_logs, end, days)
    aggs = [F.avg(c).alias(f"avg_{c}") for c in USAGE_COLUMNS]
    aggs.append(F.count("num_25").alias("number_of_days_used"))
    return rows.groupBy(KEY).agg(*aggs)


def usage_days_audit(user_logs: DataFrame, train: DataFrame, end: dt.date = CUTOFF_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    """Per labelled subscriber with window rows: rows, distinct days and rows beyond one per day.

    ``number_of_days_used`` counts rows, so repeated rows and accounts shared by
    several listeners inflate it; this audit shows by how much. Rows are first
    reduced per (subscriber, day), then per subscriber — both combined map-side —
    and only then restricted, so a shared account's rows never meet in one task.
    """
    per_day = usage_in_window(user_logs, end, days).groupBy(KEY, "date").agg(F.count(F.lit(1)).alias("_n"))
    per_subscriber = per_day.groupBy(KEY).agg(
        F.sum("_n").cast("bigint").alias("usage_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_days")
    )
    return restrict_to_cohort(per_subscriber, train).withColumn("extra_rows", F.col("usage_rows") - F.col("distinct_days"))


def usage_totals(user_logs: DataFrame) -> DataFrame:
    """Per subscriber: sums of the usage columns over all rows; an all-NULL column sums to 0."""
    aggs = [F.coalesce(F.sum(c), F.lit(0).cast("double" if c == "total_secs" else "bigint")).alias(c) for c in USAGE_COLUMNS]
    return user_logs.groupBy(KEY).agg(*aggs)


def cohort_members(train: DataFrame, members: DataFrame) -> DataFrame:
    """Labelled subscribers' members rows, one per subscriber."""
    return restrict_to_cohort(distinct_members(members), train)


def cohort_latest_transactions(train: DataFrame, transactions: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Labelled subscribers' latest transactions."""
    return restrict_to_cohort(latest_transactions(transactions, as_of), train)


def cohort_usage_means(train: DataFrame, user_logs: DataFrame, end: dt.date = CUTOFF_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    """Labelled subscribers' window usage means."""
    return restrict_to_cohort(usage_window_means(user_logs, end, days), train)


def assemble_model_dataset(train: DataFrame, members: DataFrame, latest: DataFrame, usage: DataFrame) -> DataFrame:
    """Left-join profile, latest transaction and usage onto every labelled subscriber.

    The sides are one row per key, so the left joins keep exactly one row per
    ``train`` row.
    """
    out = (
        train.select(KEY, "is_churn")
        .join(members, KEY, "left")
        .join(latest, KEY, "left")
        .join(usage, KEY, "left")
    )
    return out.select(*MODEL_DATASET_COLUMNS)


def model_dataset(
    train: DataFrame,
    members: DataFrame,
    transactions: DataFrame,
    user_logs: DataFrame,
    end: dt.date = CUTOFF_DATE,
    days: int = WINDOW_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The 23-column model dataset: one row per labelled subscriber.

    ``as_of`` bounds the latest transaction to dates on or before it, which
    removes the label leak of payments after the cutoff.
    """
    return assemble_model_dataset(
        train,
        distinct_members(members),
        latest_transactions(transactions, as_of),
        usage_window_means(user_logs, end, days),
    )


def legacy_dataset(train: DataFrame, members: DataFrame, transactions: DataFrame, user_logs: DataFrame) -> DataFrame:
    """The older 22-column dataset: latest transaction, profile and whole-history usage sums."""
    out = (
        train.select(KEY, "is_churn")
        .join(latest_transactions(transactions), KEY, "left")
        .join(distinct_members(members), KEY, "left")
        .join(usage_totals(user_logs), KEY, "left")
    )
    return out.select(*LEGACY_DATASET_COLUMNS)


def cohort_row_counts(train: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows kept by the cohort restriction, and distinct kept subscribers.

    Each table is first reduced to one row per key with its row count (combined
    map-side), then flagged against the labelled keys; no row-level join happens.
    """
    flagged_keys = labelled_keys(train).distinct().withColumn("_labelled", F.lit(True))
    parts = []
    for name, df in tables.items():
        per_key = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"))
        marked = per_key.join(flagged_keys, KEY, "left")
        labelled = F.coalesce(F.col("_labelled"), F.lit(False))
        parts.append(
            marked.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(labelled, F.col("_rows"))), F.lit(0)).cast("bigint").alias("kept_rows"),
                F.count_if(labelled).cast("bigint").alias("kept_subscribers"),
            ).select(F.lit(name).alias("table_name"), "rows", "kept_rows", "kept_subscribers")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
