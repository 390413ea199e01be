"""Shared plumbing for jobs: loading sources and naming output folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnforge.scratch import scratch_path
from churnforge.session import table_path, work_path
from churnforge.sources.tables import read_source

SOURCE_TABLES = ("train", "members", "transactions", "user_logs", "price_fixes")


def sources(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    """Raw source tables by name (dates still text)."""
    names = names or ("train", "members", "transactions", "user_logs")
    return {n: read_source(spark, source_dir, n) for n in names}


def source_tag(spark: SparkSession, source_dir: str) -> str:
    """A short tag of a source folder and the state of its tables.

    It changes with the tables' sizes, file counts and times, so nothing derived
    from older data is taken for current.
    """
    parts = [source_dir.rstrip("/")]
    for name in SOURCE_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            held = files.getContentSummary(path)
            parts.append(f"{name}:{held.getLength()}:{held.getFileCount()}:{files.getFileStatus(path).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, source_dir: str, job: str, *parts: str) -> str:
    """Stable output folder of a job run on ``source_dir``, inside the shared working folder."""
    return work_path(spark, "outputs", source_tag(spark, source_dir), job, *parts)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` (a folder under this library's working folder) with ``df``; return the written table.

    Reading the written table back cuts the lineage: later stages, retries after a
    lost executor and reruns all start from storage, not from the raw sources.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


_WRITTEN: dict[tuple[str, str, str], str] = {}


def memo_table(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    """Write ``build()`` once per application and state of the sources; later calls read the written table.

    Jobs that scan a derived dataset several times (profiles, quantiles, fits)
    then read a compact table instead of re-joining the sources each time.
    """
    key = (spark.sparkContext.applicationId, source_tag(spark, source_dir), name)
    if key not in _WRITTEN:
        path = scratch_path(spark, name)
        build().write.parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key])
