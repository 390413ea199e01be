"""Scratch tables: intermediate results written to the cluster's shared folder.

A written table cuts the lineage, so a lost executor never costs the work before
it, and later passes read a compact table instead of the sources. Every table
gets a new path of its own and is removed when the application ends.
"""

from __future__ import annotations

import atexit
import contextlib

from pyspark.sql import DataFrame, SparkSession

from churnforge.session import fresh_work_path

_MADE: list[tuple[SparkSession, str]] = []


def scratch_path(spark: SparkSession, job: str) -> str:
    """A new path named after ``job``, removed when the application ends."""
    path = fresh_work_path(spark, "scratch", job)
    _MADE.append((spark, path))
    return path


def scratch_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new scratch table named after ``job`` and return the written rows."""
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def drop_scratch_tables() -> None:
    """Remove the scratch tables this process has written; their readers must be done."""
    while _MADE:
        spark, path = _MADE.pop()
        with contextlib.suppress(Exception):  # the session may have ended already
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
