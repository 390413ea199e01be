"""Per-subscriber usage means over a fixed window, maintained as usage rows stream in.

The stream keeps only rows whose parsed date lies in the window (however late
they arrive) and aggregates them per subscriber. Each batch's changed means are
restricted to labelled subscribers as they are written, so raw rows of a shared
account never meet in one task. The state is one running sum and count per column
and subscriber, kept in the checkpoint, so a restart resumes without losing or
double-counting rows and the result equals the batch computation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnforge.functions.rules import CUTOFF_DATE
from churnforge.operators.dataset import WINDOW_DAYS, labelled_keys, usage_in_window
from churnforge.sources.tables import KEY, USAGE_COLUMNS, USER_LOGS_SCHEMA
from churnforge.streaming.keyed_table import arriving_rows, epoch_writer, read_current

MEAN_COLUMNS = [f"avg_{c}" for c in USAGE_COLUMNS] + ["number_of_days_used"]


def usage_means_stream(
    spark: SparkSession,
    logs_dir: str,
    train: DataFrame,
    table_path: str,
    checkpoint_path: str,
    end: dt.date = CUTOFF_DATE,
    days: int = WINDOW_DAYS,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files arriving in ``logs_dir``; returns the running query."""
    stream = arriving_rows(spark, USER_LOGS_SCHEMA, logs_dir, files_per_batch)
    aggs = [F.avg(c).alias(f"avg_{c}") for c in USAGE_COLUMNS] + [F.count("num_25").alias("number_of_days_used")]
    means = usage_in_window(stream, end, days).groupBy(KEY).agg(*aggs)
    write = epoch_writer(table_path)
    writer = (
        means.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda changed, epoch: write(changed.join(labelled_keys(train), KEY, "left_semi"), epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_usage_means(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's current means, one row per subscriber."""
    return read_current(spark, table_path, KEY, MEAN_COLUMNS)
