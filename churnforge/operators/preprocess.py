"""Fitted preprocessing stages as ``pyspark.ml`` Estimators and Models.

Each stage learns a few numbers (medians, modes, level lists, means and standard
deviations) with one distributed aggregation, keeps them in plain ``Param``s and
applies them as column expressions. The stages save and load with the standard
ML persistence, so a fitted chain can be stored beside a model and re-applied to
any split or to new subscribers.

Defaults that differ from MLlib's built-ins on purpose:

* medians are exact (MLlib's ``Imputer`` is approximate); middle pairs average;
* modes break ties toward the smallest value;
* levels are sorted in binary text order and an unseen level is an error;
* scaling centres and divides by the *population* standard deviation, and a
  constant feature becomes 0 (MLlib's ``StandardScaler`` uses the sample one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.ranking import exact_quantiles

MEDIAN_COLUMNS = [
    "plan_list_price",
    "actual_amount_paid",
    "bd",
    "avg_num_25",
    "avg_num_50",
    "avg_num_75",
    "avg_num_985",
    "avg_num_100",
    "avg_num_unq",
    "avg_total_secs",
    "number_of_days_used",
    "price_discount",
    "num_days_as_member",
]
MODE_COLUMNS = ["payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel", "city", "registered_via", "is_discount"]
GENDER_FILL = "not_specified"
MAX_LEVELS = 10_000


def _long_doubles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot([], list(cols), "column_name", "value")


class _HasFillValues(Params):
    fillValues = Param(Params._dummy(), "fillValues", "replacement per input column", typeConverter=TypeConverters.toListFloat)

    def getFillValues(self) -> list[float]:
        return self.getOrDefault(self.fillValues)


class FillNullsModel(Model, HasInputCols, HasOutputCols, _HasFillValues, DefaultParamsReadable, DefaultParamsWritable):
    """Replace NULLs of each input column (as double) with its learned value."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, fillValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = dict(zip(self.getInputCols(), self.getFillValues()))
        return df.withColumns(
            {out: F.coalesce(F.col(c).cast("double"), F.lit(fills[c])) for c, out in zip(self.getInputCols(), self.getOutputCols())}
        )


class _ColumnsEstimator(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _outputs(self) -> list[str]:
        return self.getOutputCols() if self.isSet(self.outputCols) else self.getInputCols()

    def _model(self, values: dict[str, float]) -> FillNullsModel:
        cols = self.getInputCols()
        missing = [c for c in cols if values.get(c) is None]
        if missing:
            raise ValueError(f"no non-null training values to learn a fill value for {missing}")
        return FillNullsModel(inputCols=cols, outputCols=self._outputs(), fillValues=[float(values[c]) for c in cols])


class ExactMedianImputer(_ColumnsEstimator):
    """Median imputation with exact medians (middle pair averaged), computed distributed."""

    def _fit(self, df: DataFrame) -> FillNullsModel:
        q = exact_quantiles(_long_doubles(df, self.getInputCols()), ["column_name"], {"median": 0.5})
        return self._model({r["column_name"]: r["median"] for r in q.collect()})


class ApproxMedianImputer(_ColumnsEstimator):
    """Median imputation from mergeable quantile sketches: one pass, rank error at most count / 10,000."""

    def _fit(self, df: DataFrame) -> FillNullsModel:
        cols = self.getInputCols()
        row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, 10_000).alias(c) for c in cols]).first()
        return self._model({c: row[c] for c in cols})


class ModeImputer(_ColumnsEstimator):
    """Most-frequent-value imputation; ties go to the smallest value."""

    def _fit(self, df: DataFrame) -> FillNullsModel:
        long = _long_doubles(df, self.getInputCols()).where(F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("column_name").agg(F.max(F.struct(F.col("n"), (-F.col("value")).alias("neg"))).alias("b"))
        return self._model({r["column_name"]: -r["b"]["neg"] for r in best.collect()})


class _HasLevels(Params):
    levels = Param(Params._dummy(), "levels", "sorted category levels", typeConverter=TypeConverters.toListString)
    fillValue = Param(Params._dummy(), "fillValue", "level that stands for a missing value", typeConverter=TypeConverters.toString)

    def getLevels(self) -> list[str]:
        return self.getOrDefault(self.levels)

    def getFillValue(self) -> str:
        return self.getOrDefault(self.fillValue)


class SortedLevelIndexerModel(Model, HasInputCol, HasOutputCol, _HasLevels, DefaultParamsReadable, DefaultParamsWritable):
    """Index a text column by its position among the learned levels; an unseen level fails the job."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, levels=None, fillValue=GENDER_FILL):
        super().__init__()
        self._setDefault(fillValue=GENDER_FILL)
        self._set(**self._input_kwargs)

    def filled(self):
        return F.coalesce(F.col(self.getInputCol()), F.lit(self.getFillValue()))

    def _transform(self, df: DataFrame) -> DataFrame:
        levels = F.array(*[F.lit(v) for v in self.getLevels()])
        pos = F.array_position(levels, self.filled())
        index = F.when(pos > 0, (pos - 1).cast("double")).otherwise(
            F.raise_error(F.concat(F.lit(f"unseen level in {self.getInputCol()}: "), self.filled())).cast("double")
        )
        return df.withColumn(self.getOutputCol(), index)


class SortedLevelIndexer(Estimator, HasInputCol, HasOutputCol, _HasLevels, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the distinct levels (after filling NULL with ``fillValue``) in binary text order."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, fillValue=GENDER_FILL):
        super().__init__()
        self._setDefault(fillValue=GENDER_FILL)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> SortedLevelIndexerModel:
        filled = F.coalesce(F.col(self.getInputCol()), F.lit(self.getFillValue()))
        distinct = df.select(filled.alias("level")).distinct()
        rows = distinct.limit(MAX_LEVELS + 1).collect()
        if len(rows) > MAX_LEVELS:
            raise ValueError(f"{self.getInputCol()} has more than {MAX_LEVELS} levels; not a categorical column")
        levels = sorted((r["level"] for r in rows), key=lambda s: s.encode("utf-8"))
        return SortedLevelIndexerModel(
            inputCol=self.getInputCol(), outputCol=self.getOutputCol(), levels=levels, fillValue=self.getFillValue()
        )


class _HasSize(Params):
    size = Param(Params._dummy(), "size", "number of indicator entries", typeConverter=TypeConverters.toInt)


class IndexToIndicators(Transformer, HasInputCol, HasOutputCol, _HasSize, DefaultParamsReadable, DefaultParamsWritable):
    """A 0-based index to an array of ``size`` 0/1 doubles with a 1 at the index (no level dropped)."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, size=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        idx = F.col(self.getInputCol())
        n = self.getOrDefault(self.size)
        return df.withColumn(self.getOutputCol(), F.array(*[F.when(idx == i, 1.0).otherwise(0.0) for i in range(n)]))


class ArrayAssembler(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenate numeric and array columns, in order, into one ``array<double>``."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        parts = []
        types = dict(df.dtypes)
        for c in self.getInputCols():
            if types[c].startswith("array"):
                parts.append(F.col(c).cast("array<double>"))
            else:
                parts.append(F.array(F.col(c).cast("double")))
        return df.withColumn(self.getOutputCol(), F.concat(*parts))


class _HasMoments(Params):
    means = Param(Params._dummy(), "means", "per-position means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "per-position population standard deviations", typeConverter=TypeConverters.toListFloat)


class PopulationScalerModel(Model, HasInputCol, HasOutputCol, _HasMoments, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / std per array position; 0 where std is 0."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        stds = self.getOrDefault(self.stds)
        x = F.col(self.getInputCol())
        scaled = [
            F.lit(0.0) if s == 0 else (x[i] - F.lit(m)) / F.lit(s)
            for i, (m, s) in enumerate(zip(means, stds))
        ]
        return df.withColumn(self.getOutputCol(), F.array(*scaled))


class PopulationScaler(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learn mean and population std of every position of an ``array<double>`` column."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        x = F.col(self.getInputCol())
        width = df.select(F.max(F.size(x)).alias("w")).first()["w"] or 0
        row = df.agg(
            *[F.avg(x[i]).alias(f"m{i}") for i in range(width)],
            *[F.stddev_pop(x[i]).alias(f"s{i}") for i in range(width)],
        ).first()
        return PopulationScalerModel(
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
            means=[float(row[f"m{i}"]) for i in range(width)],
            stds=[float(row[f"s{i}"]) for i in range(width)],
        )


class _HasCategorical(Params):
    categoricalSizes = Param(
        Params._dummy(), "categoricalSizes", "level count per categorical position, -1 for numeric", typeConverter=TypeConverters.toListInt
    )


class ArrayToFeatures(Transformer, HasInputCol, HasOutputCol, _HasCategorical, DefaultParamsReadable, DefaultParamsWritable):
    """``array<double>`` to an ML vector, marking categorical positions in the column metadata.

    Tree learners read that metadata and split a categorical feature by grouping
    its levels instead of ordering them.
    """

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, categoricalSizes=None):
        super().__init__()
        self._setDefault(categoricalSizes=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        sizes = self.getOrDefault(self.categoricalSizes)
        vec = array_to_vector(F.col(self.getInputCol()))
        if not sizes or all(s < 0 for s in sizes):
            return df.withColumn(self.getOutputCol(), vec)
        numeric = [{"idx": i, "name": f"f{i}"} for i, s in enumerate(sizes) if s < 0]
        nominal = [{"idx": i, "name": f"f{i}", "vals": [str(v) for v in range(s)]} for i, s in enumerate(sizes) if s >= 0]
        meta = {"ml_attr": {"attrs": {"numeric": numeric, "nominal": nominal}, "num_attrs": len(sizes)}}
        return df.withColumn(self.getOutputCol(), vec.alias(self.getOutputCol(), metadata=meta))


class _HasFeatureParams(Params):
    medianCols = Param(Params._dummy(), "medianCols", "median-filled columns", typeConverter=TypeConverters.toListString)
    medianFills = Param(Params._dummy(), "medianFills", "their medians", typeConverter=TypeConverters.toListFloat)
    modeCols = Param(Params._dummy(), "modeCols", "mode-filled columns", typeConverter=TypeConverters.toListString)
    modeFills = Param(Params._dummy(), "modeFills", "their modes", typeConverter=TypeConverters.toListFloat)
    genderCol = Param(Params._dummy(), "genderCol", "category column encoded last", typeConverter=TypeConverters.toString)
    levels = Param(Params._dummy(), "levels", "sorted levels of the category column", typeConverter=TypeConverters.toListString)


class ChurnFeaturesModel(Model, _HasFeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Both feature views from fitted medians, modes and levels, in one projection.

    ``features_ordinal``: median-filled columns, mode-filled codes, category index.
    ``features_onehot``: the same filled columns, then one indicator per level.
    One stage instead of a chain keeps saved models small and quick to write.
    """

    @keyword_only
    def __init__(self, medianCols=None, medianFills=None, modeCols=None, modeFills=None, genderCol="gender", levels=None):
        super().__init__()
        self._setDefault(genderCol="gender")
        self._set(**self._input_kwargs)

    def getLevels(self) -> list[str]:
        return self.getOrDefault(self.levels)

    def _transform(self, df: DataFrame) -> DataFrame:
        filled = []
        for cols, fills in ((self.getOrDefault(self.medianCols), self.getOrDefault(self.medianFills)),
                            (self.getOrDefault(self.modeCols), self.getOrDefault(self.modeFills))):
            filled += [F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in zip(cols, fills)]
        indexer = SortedLevelIndexerModel(inputCol=self.getOrDefault(self.genderCol), outputCol="gender_index", levels=self.getLevels())
        with_index = indexer.transform(df)
        idx = F.col("gender_index")
        onehot = [F.when(idx == i, 1.0).otherwise(0.0) for i in range(len(self.getLevels()))]
        return with_index.withColumns(
            {"features_ordinal": F.array(*filled, idx), "features_onehot": F.array(*filled, *onehot)}
        ).drop("gender_index")


def fit_feature_views(train_rows: DataFrame, gender_col: str = "gender") -> ChurnFeaturesModel:
    """Fit medians, modes and sorted levels on training rows only; returns the one-stage model."""
    medians = ExactMedianImputer(inputCols=MEDIAN_COLUMNS).fit(train_rows)
    modes = ModeImputer(inputCols=MODE_COLUMNS).fit(train_rows)
    levels = SortedLevelIndexer(inputCol=gender_col, outputCol="gender_index").fit(train_rows)
    return ChurnFeaturesModel(
        medianCols=MEDIAN_COLUMNS,
        medianFills=medians.getFillValues(),
        modeCols=MODE_COLUMNS,
        modeFills=modes.getFillValues(),
        genderCol=gender_col,
        levels=levels.getLevels(),
    )
