"""A keyed table maintained by a streaming aggregation.

The aggregation runs in ``update`` mode, so each micro-batch emits only the keys
whose aggregate changed. ``foreachBatch`` writes those rows to the table folder
``epoch=<batch id>``, replacing that folder: a batch replayed after a failure
rewrites the same rows, so output is exactly-once. The current value of a key
is its row from the highest epoch; :func:`compact` folds the epochs into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def arriving_rows(spark: SparkSession, schema: StructType, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``.

    A micro-batch takes all files that have arrived, unless ``files_per_batch`` limits it.
    Each one updates most keys of the state, so many small ones cost far more than their rows.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def epoch_writer(table_path: str):
    """A ``foreachBatch`` function that writes a batch's changed rows as one epoch folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/epoch={epoch_id}")

    return write


def read_current(spark: SparkSession, table_path: str, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the row written in the highest epoch."""
    log = spark.read.parquet(table_path)
    latest = log.groupBy(key).agg(F.max(F.struct(F.col("epoch"), *[F.col(c) for c in columns])).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in columns])


def compact(spark: SparkSession, table_path: str, key: str, columns: Sequence[str], out_path: str) -> DataFrame:
    """Write the current rows of a keyed table to ``out_path`` (one row per key) and return them."""
    current = read_current(spark, table_path, key, columns)
    current.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
