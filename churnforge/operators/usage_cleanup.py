"""Daily usage that can be trusted: one row per subscriber and day, and the rows that can't be true set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.dates import parse_compact_date
from churnforge.sources.tables import KEY, USAGE_COLUMNS

SECONDS_A_DAY = 86_400


def fault() -> Column:
    """Why a raw usage row can't be true: 'date', 'seconds' or NULL. Missing seconds are no fault."""
    seconds = F.col("total_secs")
    impossible = F.isnan(seconds) | (seconds < 0) | (seconds > SECONDS_A_DAY)
    return F.when(parse_compact_date("date").isNull(), "date").when(impossible, "seconds")


def clean_days(user_logs: DataFrame) -> DataFrame:
    """Per subscriber and day with a sound row: the number of distinct sound rows and the sums of their counters.

    Rows that were sent again, equal in every column, count once. A sum is NULL when
    all its values are. Rows are dealt by subscriber and day once, for both steps.
    """
    sound = user_logs.where(fault().isNull()).withColumn("day", parse_compact_date("date")).repartition(KEY, "day").distinct()
    sums = [F.sum(c).cast("double" if c == "total_secs" else "bigint").alias(c) for c in USAGE_COLUMNS]
    return sound.groupBy(KEY, F.col("day").alias("date")).agg(F.count(F.lit(1)).alias("usage_rows"), *sums)


def quarantine(user_logs: DataFrame) -> DataFrame:
    """Rows that can't be true, unchanged, with their ``reason``."""
    return user_logs.withColumn("reason", fault()).where("reason is not null")
