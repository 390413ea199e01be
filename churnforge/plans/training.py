"""From the engineered dataset to training matrices: clean, split, downsample, fold, impute, encode.

The cleaned and split dataset is written once per run and read back, so the
fitting passes (medians, modes, levels, moments) and later learners scan a
compact table instead of re-joining the four sources each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.rules import CUTOFF_DATE, tenure_days
from churnforge.operators import dataset as ds
from churnforge.operators import features as feat
from churnforge.operators import sampling
from churnforge.operators.preprocess import (
    MEDIAN_COLUMNS,
    MODE_COLUMNS,
    ApproxMedianImputer,
    ChurnFeaturesModel,
    ExactMedianImputer,
    ModeImputer,
    PopulationScaler,
    SortedLevelIndexer,
    fit_feature_views,
)
from churnforge.plans.build import written_engineered_dataset, written_model_dataset
from churnforge.plans.common import memo_table, output_dir, source_tag, sources, write_and_reload
from churnforge.plans.sql_common import with_sources
from churnforge.sources.csv import write_csv
from churnforge.sources.tables import KEY, read_source

_WRITTEN: dict[tuple[str, str, str], str] = {}


def cleaned_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engineered dataset with ``bd`` made non-negative and capped, written once per run.

    Splitting ranks the rows several times (counts per bucket, then thresholds);
    reading a written table keeps those passes from re-joining the four sources.
    """
    return memo_table(spark, source_dir, "cleaned_dataset", lambda: feat.clean_age(written_engineered_dataset(spark, source_dir)))


def split_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned dataset with ``split`` (validation fifth) and ``kept`` (downsampled training rows), written once."""

    def build():
        split = sampling.holdout_split(cleaned_dataset(spark, source_dir))
        training = sampling.downsample_flag(split.where(F.col("split") == "train"))
        held_out = split.where(F.col("split") != "train").withColumn("kept", F.lit(False))
        return training.unionByName(held_out)

    return memo_table(spark, source_dir, "split_dataset", build)


def fitted_feature_views(spark: SparkSession, source_dir: str) -> ChurnFeaturesModel:
    """Imputers and encoder fitted on the training rows, saved beside the matrix."""
    key = (spark.sparkContext.applicationId, source_tag(spark, source_dir), "feature_views")
    path = _WRITTEN.get(key)
    if path is None:
        train_rows = split_dataset(spark, source_dir).where(F.col("split") == "train")
        model = fit_feature_views(train_rows)
        path = output_dir(spark, source_dir, "training_matrix_build", "feature_pipeline")
        model.write().overwrite().save(path)
        _WRITTEN[key] = path
    return ChurnFeaturesModel.load(path)


MATRIX_COLUMNS = [KEY, "is_churn", "split", "kept", "features_ordinal", "features_onehot"]


def training_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both feature views for every labelled subscriber, written partitioned by split."""

    def build():
        views = fitted_feature_views(spark, source_dir)
        return views.transform(split_dataset(spark, source_dir)).select(*MATRIX_COLUMNS)

    key = (spark.sparkContext.applicationId, source_tag(spark, source_dir), "training_matrix")
    path = _WRITTEN.get(key)
    if path is None:
        path = output_dir(spark, source_dir, "training_matrix_build", "features")
        write_and_reload(build(), path, partition_by=["split"])
        _WRITTEN[key] = path
    return spark.read.parquet(path).select(*MATRIX_COLUMNS)


def build_training_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, split, fit on training rows, downsample and write both feature views."""
    return training_matrix(spark, source_dir)


# ---- splits -----------------------------------------------------------------


def holdout_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """msno, is_churn, split: exactly ceil(0.2 n) validation rows, seed 10."""
    return sampling.holdout_split(cleaned_dataset(spark, source_dir)).select(KEY, "is_churn", "split")


def class_downsample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows kept after cutting negatives to 30%."""
    return split_dataset(spark, source_dir).where(F.col("kept")).select(KEY, "is_churn")


def stratified_fold_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downsampled training rows with a fold in 0..4, stratified by label."""
    kept = split_dataset(spark, source_dir).where(F.col("kept")).select(KEY, "is_churn")
    return sampling.stratified_folds(kept).select(KEY, "is_churn", "fold")


def three_way_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older dataset split 75/15/10 by seeded rank, seed 30."""
    src = sources(spark, source_dir)
    legacy = ds.legacy_dataset(src["train"], src["members"], src["transactions"], src["user_logs"])
    return sampling.three_way_split(legacy.select(KEY)).select(KEY, "split")


def legacy_split_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split 75/15/10, write train+validation and test as CSV, then re-split train+validation 85/15."""
    src = sources(spark, source_dir)
    legacy = ds.legacy_dataset(src["train"], src["members"], src["transactions"], src["user_logs"])
    split = sampling.three_way_split(legacy)
    out = output_dir(spark, source_dir, "legacy_split_export")
    split = write_and_reload(split, f"{out}/split_dataset")
    write_csv(split.where(F.col("split") != "test").drop("split"), f"{out}/train_val_csv", replace=True)
    write_csv(split.where(F.col("split") == "test").drop("split"), f"{out}/test_csv", replace=True)
    first = split.where(F.col("split") != "test").select(KEY, F.col("split").alias("_first"))
    resplit = sampling.holdout_split(
        first,
        fraction=sampling.RESPLIT_FRACTION,
        seed=sampling.THREE_WAY_SEED,
        holdout_name="validation2",
        rest_name="train2",
        purpose="resplit",
    )
    trval = resplit.select(KEY, F.col("_first").alias("split"), F.col("split").alias("resplit"))
    test = split.where(F.col("split") == "test").select(KEY, "split", F.lit(None).cast("string").alias("resplit"))
    return trval.unionByName(test)


# ---- cleaning and features --------------------------------------------------


def age_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """bd_raw as built, bd made non-negative and capped at 75."""
    return feat.clean_age(written_model_dataset(spark, source_dir).select(KEY, F.col("bd").alias("bd_raw"), "bd")).select(
        KEY, "bd_raw", "bd"
    )


def price_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """List prices below the amount paid raised to it; discount recomputed."""
    return feat.price_repair(written_model_dataset(spark, source_dir))


def keyed_price_patch(spark: SparkSession, source_dir: str) -> DataFrame:
    """List prices overwritten from the manual corrections table."""
    fixes = read_source(spark, source_dir, "price_fixes")
    return feat.patch_list_prices(written_model_dataset(spark, source_dir), fixes)


def tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from registration to the cutoff for every labelled subscriber."""
    src = sources(spark, source_dir, "train", "members")
    joined = src["train"].select(KEY).join(ds.distinct_members(src["members"]), KEY, "left")
    return joined.select(
        KEY,
        "registration_init_time",
        F.lit(CUTOFF_DATE).alias("cut_off_date"),
        tenure_days("registration_init_time", CUTOFF_DATE).alias("num_days_as_member"),
    )


def discount_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrepaired discount and flag from every labelled subscriber's latest transaction."""
    src = sources(spark, source_dir, "train", "transactions")
    latest = src["train"].select(KEY).join(ds.latest_transactions(src["transactions"]), KEY, "left")
    return feat.discount_features(latest)


def negative_discount_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled subscribers whose latest list price lies below the amount paid."""
    return feat.negative_discounts(written_model_dataset(spark, source_dir))


# ---- fitted transforms ------------------------------------------------------


def _train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def median_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 13 continuous columns with NULLs replaced by exact training medians."""
    split = split_dataset(spark, source_dir)
    model = ExactMedianImputer(inputCols=MEDIAN_COLUMNS).fit(_train_rows(split))
    return model.transform(split).select(KEY, "split", *MEDIAN_COLUMNS)


def approx_median_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per continuous column: the approximate training median and how many NULLs it fills."""
    split = split_dataset(spark, source_dir)
    model = ApproxMedianImputer(inputCols=MEDIAN_COLUMNS).fit(_train_rows(split))
    fills = dict(zip(model.getInputCols(), model.getFillValues()))
    nulls = split.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MEDIAN_COLUMNS])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(fills[c]).alias("fill_value"), F.col(c).alias("nulls_filled")) for c in MEDIAN_COLUMNS]
    return nulls.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def mode_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 7 code columns with NULLs replaced by the training mode (smallest on ties), as doubles."""
    split = split_dataset(spark, source_dir)
    model = ModeImputer(inputCols=MODE_COLUMNS).fit(_train_rows(split))
    return model.transform(split).select(KEY, "split", *MODE_COLUMNS)


def gender_ordinal_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender (NULL as 'not_specified') and its index among sorted training levels."""
    split = split_dataset(spark, source_dir)
    model = SortedLevelIndexer(inputCol="gender", outputCol="gender_index").fit(_train_rows(split))
    return model.transform(split).select(KEY, "split", model.filled().alias("gender"), "gender_index")


def gender_onehot_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """One 0/1 entry per sorted training gender level, and the level names."""
    split = split_dataset(spark, source_dir)
    model = SortedLevelIndexer(inputCol="gender", outputCol="gender_index").fit(_train_rows(split))
    levels = model.getLevels()
    idx = F.col("gender_index")
    onehot = F.array(*[F.when(idx == i, 1.0).otherwise(0.0) for i in range(len(levels))])
    return model.transform(split).select(
        KEY, "split", F.array(*[F.lit(v) for v in levels]).alias("levels"), onehot.alias("gender_onehot")
    )


def ordinal_feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 21-entry ordinal view per subscriber."""
    return training_matrix(spark, source_dir).select(KEY, "is_churn", "split", F.col("features_ordinal").alias("features"))


def onehot_feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The (20 + levels)-entry one-hot view per subscriber."""
    return training_matrix(spark, source_dir).select(KEY, "is_churn", "split", F.col("features_onehot").alias("features"))


def standard_scaling(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot view centred and scaled by the population moments of the kept training rows."""
    matrix = training_matrix(spark, source_dir)
    scaler = PopulationScaler(inputCol="features_onehot", outputCol="scaled").fit(matrix.where(F.col("kept")))
    return scaler.transform(matrix).select(KEY, "split", "kept", "scaled")


HOLDOUT_SPLIT_SQL = with_sources("SELECT msno, is_churn, split FROM split_rows")

CLASS_DOWNSAMPLE_SQL = with_sources("SELECT msno, is_churn FROM kept_rows WHERE kept")

STRATIFIED_FOLDS_SQL = with_sources("""
SELECT msno, is_churn, CAST(ceil(5.0 * rn / n) AS INTEGER) - 1 AS fold FROM (
  SELECT msno, is_churn,
         row_number() OVER (PARTITION BY is_churn ORDER BY md5('10:folds:' || msno), msno) AS rn,
         count(*) OVER (PARTITION BY is_churn) AS n
  FROM kept_rows WHERE kept)
""")

THREE_WAY_SPLIT_SQL = """
SELECT msno, CASE WHEN rn <= floor(0.75 * n) THEN 'train' WHEN rn <= floor(0.9 * n) THEN 'validation' ELSE 'test' END AS split
FROM (SELECT msno, row_number() OVER (ORDER BY md5('30:three_way:' || msno), msno) AS rn, count(*) OVER () AS n FROM train)
"""

LEGACY_SPLIT_EXPORT_SQL = """
WITH s AS (""" + THREE_WAY_SPLIT_SQL + """),
r AS (SELECT msno, split, row_number() OVER (ORDER BY md5('30:resplit:' || msno), msno) AS rn, count(*) OVER () AS m
      FROM s WHERE split <> 'test')
SELECT msno, split, CASE WHEN rn <= ceil(0.15 * m) THEN 'validation2' ELSE 'train2' END AS resplit FROM r
UNION ALL SELECT msno, split, NULL AS resplit FROM s WHERE split = 'test'
"""

AGE_CLEANING_SQL = with_sources(
    "SELECT msno, bd AS bd_raw, CASE WHEN abs(bd) > 75 THEN 75 ELSE abs(bd) END AS bd FROM model"
)

PRICE_REPAIR_SQL = with_sources("""
SELECT msno, CASE WHEN actual_amount_paid > plan_list_price THEN actual_amount_paid ELSE plan_list_price END AS plan_list_price,
       actual_amount_paid,
       CASE WHEN actual_amount_paid > plan_list_price THEN actual_amount_paid ELSE plan_list_price END - actual_amount_paid AS price_discount,
       coalesce(actual_amount_paid > plan_list_price, false) AS repaired
FROM model
""")

KEYED_PRICE_PATCH_SQL = with_sources("""
SELECT m.msno, CASE WHEN f.msno IS NOT NULL THEN f.plan_list_price ELSE m.plan_list_price END AS plan_list_price,
       m.actual_amount_paid,
       CASE WHEN f.msno IS NOT NULL THEN f.plan_list_price ELSE m.plan_list_price END - m.actual_amount_paid AS price_discount,
       f.msno IS NOT NULL AS patched
FROM model m LEFT JOIN price_fixes f USING (msno)
""")

TENURE_DAYS_SQL = with_sources("""
SELECT t.msno, m.registration_init_time, DATE '2017-02-28' AS cut_off_date,
       CAST(DATE '2017-02-28' - m.registration_init_time AS INTEGER) AS num_days_as_member
FROM train t LEFT JOIN mem m USING (msno)
""")

DISCOUNT_FEATURES_SQL = with_sources("""
SELECT t.msno, l.plan_list_price - l.actual_amount_paid AS price_discount,
       CASE WHEN l.plan_list_price - l.actual_amount_paid > 0 THEN 1 ELSE 0 END AS is_discount
FROM train t LEFT JOIN latest l USING (msno)
""")

NEGATIVE_DISCOUNT_AUDIT_SQL = with_sources("""
SELECT msno, plan_list_price, actual_amount_paid, plan_list_price - actual_amount_paid AS price_discount
FROM model WHERE plan_list_price - actual_amount_paid < 0
""")

_MEDIAN_FILL = {c: f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}::DOUBLE, 0.5) FROM split_rows WHERE split = 'train'))" for c in MEDIAN_COLUMNS}
_MODE_FILL = {
    c: f"coalesce({c}::DOUBLE, (SELECT v FROM (SELECT {c}::DOUBLE AS v, count(*) AS n FROM split_rows "
    f"WHERE split = 'train' AND {c} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1))"
    for c in MODE_COLUMNS
}
_GENDER_LEVELS = "(SELECT list(DISTINCT coalesce(gender, 'not_specified') ORDER BY coalesce(gender, 'not_specified')) FROM split_rows WHERE split = 'train')"
_GENDER_INDEX = f"(list_position({_GENDER_LEVELS}, coalesce(gender, 'not_specified')) - 1)::DOUBLE"
_GENDER_ONEHOT = f"list_transform({_GENDER_LEVELS}, lambda x: CASE WHEN x = coalesce(gender, 'not_specified') THEN 1.0 ELSE 0.0 END)::DOUBLE[]"

MEDIAN_IMPUTATION_SQL = with_sources(
    "SELECT msno, split, " + ", ".join(f"{e} AS {c}" for c, e in _MEDIAN_FILL.items()) + " FROM split_rows"
)

MODE_IMPUTATION_SQL = with_sources(
    "SELECT msno, split, " + ", ".join(f"{e} AS {c}" for c, e in _MODE_FILL.items()) + " FROM split_rows"
)

GENDER_ORDINAL_ENCODING_SQL = with_sources(
    f"SELECT msno, split, coalesce(gender, 'not_specified') AS gender, {_GENDER_INDEX} AS gender_index FROM split_rows"
)

GENDER_ONEHOT_ENCODING_SQL = with_sources(
    f"SELECT msno, split, {_GENDER_LEVELS} AS levels, {_GENDER_ONEHOT} AS gender_onehot FROM split_rows"
)

_FILLED = ", ".join(list(_MEDIAN_FILL.values()) + list(_MODE_FILL.values()))

ORDINAL_FEATURE_VECTORS_SQL = with_sources(
    f"SELECT msno, is_churn, split, [{_FILLED}, {_GENDER_INDEX}]::DOUBLE[] AS features FROM split_rows"
)

ONEHOT_FEATURE_VECTORS_SQL = with_sources(
    f"SELECT msno, is_churn, split, list_concat([{_FILLED}]::DOUBLE[], {_GENDER_ONEHOT}) AS features FROM split_rows"
)
