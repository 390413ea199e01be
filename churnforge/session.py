"""Session helpers: sensible defaults and a shared working folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a laptop
or a test) do we create a private folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "churnforge", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster defaults we rely on."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_PRIVATE_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a session with a ``local`` master (a laptop or a test) may go without
    one: a private folder is then created, once per application. On a cluster
    each executor would write to its own disk, so a missing setting is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    app = sc.applicationId
    if app not in _PRIVATE_ROOTS:
        _PRIVATE_ROOTS[app] = tempfile.mkdtemp(prefix="churnforge-")
        sc.setCheckpointDir(_PRIVATE_ROOTS[app])
    return _PRIVATE_ROOTS[app]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared working folder, e.g. ``work_path(spark, "outputs", "model_dataset")``."""
    return "/".join([checkpoint_root(spark), "churnforge", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used path inside the working folder (for one run's scratch tables)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table inside a folder of Parquet files."""
    return os.path.join(source_dir, f"{name}.parquet")
