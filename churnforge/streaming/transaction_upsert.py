"""Keep each subscriber's latest transaction current as transaction rows stream in.

The state per subscriber is the highest-ranking row seen so far (``max`` over
the ranking struct, NULLs lowest), so a new row replaces the stored one only if
it ranks higher: the result does not depend on arrival order, and exact repeats
change nothing. Progress and state live in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnforge.operators.dataset import LATEST_TRANSACTION_ORDER
from churnforge.sources.tables import KEY, TRANSACTION_COLUMNS, TRANSACTIONS_SCHEMA, parse_dates
from churnforge.streaming.keyed_table import arriving_rows, epoch_writer, read_current


def transaction_upsert_stream(
    spark: SparkSession,
    transactions_dir: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream over Parquet files arriving in ``transactions_dir``."""
    stream = arriving_rows(spark, TRANSACTIONS_SCHEMA, transactions_dir, files_per_batch)
    typed = parse_dates(stream.select(KEY, *TRANSACTION_COLUMNS), "transactions")
    best = typed.groupBy(KEY).agg(F.max(F.struct(*LATEST_TRANSACTION_ORDER)).alias("_latest"))
    latest = best.select(KEY, *[F.col(f"_latest.{c}").alias(c) for c in TRANSACTION_COLUMNS])
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(epoch_writer(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_latest_transactions(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's current latest transaction per subscriber."""
    return read_current(spark, table_path, KEY, TRANSACTION_COLUMNS)
