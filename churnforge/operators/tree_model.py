"""A fitted tree ensemble as a ``pyspark.ml`` model that saves and loads with its pipeline."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators import trees

PAIRS = 500_000  # pairs of a row and a tree that are scored at a time


class TreeModel(Model, HasInputCol, MLWritable, MLReadable):
    """Adds ``probability`` (a vector for the classes 0 and 1) to rows with an array of features."""

    edges = Param(Params._dummy(), "edges", "bin edges of each feature, as JSON", typeConverter=TypeConverters.toString)
    logistic = Param(Params._dummy(), "logistic", "whether sums are log odds", typeConverter=TypeConverters.toBoolean)

    def __init__(self, nodes: pa.Table | None = None, **params):
        super().__init__()
        self.nodes = nodes
        self._set(**params)

    def features_used(self) -> set[int]:
        """Positions of the features that some tree splits on."""
        feature, child = (self.nodes[c].to_numpy() for c in ("feature", "child"))
        return set(feature[child >= 0].tolist())

    def _transform(self, df: DataFrame) -> DataFrame:
        nodes = self.nodes.sort_by([("block", "ascending"), ("node", "ascending")])
        block, depth, feature, left, child, value, start = (nodes[c].to_numpy() for c in ("block", "depth", "feature", "left", "child", "value", "start"))
        first = np.searchsorted(block, block)  # node numbers count from each block's first node
        child = np.where(child < 0, -1, child + first)
        model = (np.flatnonzero(depth == 0), feature, left, child, value, float(start[np.unique(first)].sum()))
        spread = df.sparkSession.sparkContext.broadcast(model)
        edges, logistic = json.loads(self.getOrDefault(self.edges)), self.getOrDefault(self.logistic)

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            roots, feature, left, child, value, start = spread.value
            bins = trees.binned(trees.feature_matrix(features), edges)
            sums, step = np.full(len(bins), start), max(1, PAIRS // len(roots))
            for at in range(0, len(bins), step):
                row = np.repeat(np.arange(at, min(at + step, len(bins))), len(roots))
                node = np.tile(roots, len(row) // len(roots))
                inner = np.flatnonzero(child[node] >= 0)
                while len(inner):
                    here = node[inner]
                    node[inner] = child[here] + 1 - (left[here] >> bins[row[inner], feature[here]] & 1)
                    inner = inner[child[node[inner]] >= 0]
                sums[at : at + step] += value[node].reshape(-1, len(roots)).sum(axis=1)
            return pa.array(1 / (1 + np.exp(-sums)) if logistic else np.clip(sums, 0, 1))

        churn = F.col("_churn")
        scored = df.withColumn("_churn", score(F.col(self.getInputCol())))
        return scored.withColumn("probability", array_to_vector(F.array(1 - churn, churn))).drop("_churn")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: TreeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.sparkSession.createDataFrame(self.model.nodes).write.parquet(f"{path}/nodes")


class _Reader(MLReader):
    def load(self, path: str) -> TreeModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = TreeModel(self.sparkSession.read.parquet(f"{path}/nodes").toArrow())
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def fit_tree_model(
    rows: DataFrame, rule: trees.TreeRule, number: int, features: str, key: str, label: str, levels: int | None = None, seed: int = 0
) -> TreeModel:
    """Fit ``number`` trees on all rows. ``levels`` is the size of a categorical last feature, if there is one."""
    edges = trees.bin_edges(rows, features, levels)
    blocks = trees.packed_blocks(rows, key, label, features, edges)
    categorical = None if levels is None else len(edges) - 1
    nodes = trees.fitted_nodes(blocks, rule, number, categorical, seed).toArrow()
    return TreeModel(nodes, inputCol=features, edges=json.dumps(edges), logistic=rule.family == "boosted")
