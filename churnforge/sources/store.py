"""Model storage by name and the long run-results table.

Models are saved as ``PipelineModel``s with their preprocessing stages, so a
loaded model scores raw cleaned rows. Run records are appended to one Parquet
table in long form ``(run_id, run_name, kind, key, value)``; appends never
rewrite earlier runs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESULTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that ``path`` names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found))


class ModelStore:
    """Save and load fitted models by name under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        if not name or "/" in name:
            raise ValueError(f"invalid model name {name!r}")
        return f"{self.root}/{name}"

    def save(self, name: str, model: PipelineModel) -> str:
        """Save (overwriting) and return the path; raise ``OSError`` with the cause when impossible."""
        path = self.path(name)
        try:
            model.write().overwrite().save(path)
        except Exception as exc:
            raise OSError(f"could not save model {name!r} to {path}: {exc}") from exc
        return path

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def load(self, name: str) -> PipelineModel:
        """Load a saved model; an unknown name raises ``KeyError``."""
        if not self.exists(name):
            raise KeyError(f"no saved model named {name!r} under {self.root}")
        return PipelineModel.load(self.path(name))


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_rows(spark: SparkSession, run_id: str, run_name: str, params: dict, metrics: dict) -> DataFrame:
    """A run's parameters and metrics as long rows with text values."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, run_name, "param", k, str(v), now) for k, v in params.items()]
    rows += [(run_id, run_name, "metric", k, repr(float(v)) if v is not None else None, now) for k, v in metrics.items()]
    return spark.createDataFrame(rows, RESULTS_SCHEMA)


def append_run(spark: SparkSession, table_path: str, run_name: str, params: dict, metrics: dict) -> DataFrame:
    """Append one run to the results table and return the rows it appended."""
    run_id = new_run_id()
    rows = run_rows(spark, run_id, run_name, params, metrics)
    rows.write.mode("append").parquet(table_path)
    return spark.read.schema(RESULTS_SCHEMA).parquet(table_path).where(f"run_id = '{run_id}'")


def feature_rows(spark: SparkSession, path: str, splits: str | list[str] | None = None) -> DataFrame:
    """Rows of a feature table written partitioned by ``split``; only the named splits' folders are read."""
    df = spark.read.parquet(path)
    if splits is None:
        return df
    wanted = [splits] if isinstance(splits, str) else list(splits)
    return df.where(df["split"].isin(wanted))
