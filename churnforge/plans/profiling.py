"""Profiling jobs over the sources, the model dataset and the engineered dataset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnforge.functions.rules import CUTOFF_DATE
from churnforge.operators import dataset as ds
from churnforge.operators import profile
from churnforge.operators.drift import feature_drift
from churnforge.operators.relations import rank_correlations
from churnforge.plans.build import written_engineered_dataset, written_model_dataset
from churnforge.plans.common import output_dir, sources, write_and_reload
from churnforge.plans.sql_common import with_sources
from churnforge.sources.tables import DATE_COLUMNS, KEY

SCORING_DATE = dt.date(2017, 3, 31)
DRIFT_CATEGORIES = ["payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel"]
DRIFT_CONTINUOUS = ["plan_list_price", "actual_amount_paid", *ds.USAGE_MEAN_COLUMNS, "number_of_days_used"]


def key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: rows, distinct keys, and whether the key is unique."""
    return profile.key_uniqueness(sources(spark, source_dir))


def distinct_key_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: distinct keys per row in percent, 2 decimals."""
    return profile.distinct_key_ratio(sources(spark, source_dir))


def approx_distinct_key_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: exact rows and an approximate distinct-key count and share."""
    return profile.approx_distinct_key_ratio(sources(spark, source_dir))


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of labelled subscribers per churn label."""
    return profile.label_distribution(sources(spark, source_dir, "train")["train"]).select("is_churn", "subscribers", "pct")


def column_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and missing percentage of every model-dataset column."""
    return profile.column_missing_profile(written_model_dataset(spark, source_dir))


def incomplete_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-dataset rows with at least one missing value."""
    return profile.incomplete_rows(written_model_dataset(spark, source_dir))


def numeric_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact summary statistics per numeric column of the engineered dataset."""
    return profile.describe(written_engineered_dataset(spark, source_dir))


def approx_numeric_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles per numeric column of the engineered dataset."""
    return profile.approx_quantiles(written_engineered_dataset(spark, source_dir))


def category_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per categorical value and churn label."""
    return profile.category_label_counts(written_model_dataset(spark, source_dir))


def churn_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per value of each categorical column of the model dataset."""
    return profile.churn_rate_by_category(written_model_dataset(spark, source_dir))


def box_stats_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics per continuous column and churn label."""
    return profile.box_stats(written_model_dataset(spark, source_dir))


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unparseable values per source date column."""
    return profile.date_parse_audit(sources(spark, source_dir, "members", "transactions", "user_logs"), DATE_COLUMNS)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five model-dataset rows with the smallest keys."""
    return profile.preview(written_model_dataset(spark, source_dir))


def dataset_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every profile of the model dataset as its own table; return an index of them.

    The dataset is written once and every profile reads that copy.
    """
    out = output_dir(spark, source_dir, "dataset_profile_report")
    data = written_model_dataset(spark, source_dir)
    sections = {
        "label_distribution": profile.label_distribution(data),
        "column_missing_profile": profile.column_missing_profile(data),
        "incomplete_rows": profile.incomplete_rows(data),
        "describe": profile.describe(data),
        "category_label_counts": profile.category_label_counts(data),
        "box_stats_by_label": profile.box_stats(data),
    }
    written = []
    for name, df in sections.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "section string, path string, rows long")


def dataset_profile_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full profile of the model dataset as one long table, written in place of the earlier one."""
    sections = profile.profile_sections(written_model_dataset(spark, source_dir))
    return write_and_reload(sections, output_dir(spark, source_dir, "dataset_profile_sections"))


def pairwise_feature_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank correlation of each two continuous columns of the model dataset, per churn label."""
    return rank_correlations(written_model_dataset(spark, source_dir), profile.BOX_COLUMNS)


def feature_drift_report(spark: SparkSession, source_dir: str, baseline: dt.date = CUTOFF_DATE, current: dt.date = SCORING_DATE) -> DataFrame:
    """Shift of each model input between two dates, both seen with only what was known by then."""
    src = sources(spark, source_dir, "train", "transactions", "user_logs")

    def snapshot(date: dt.date) -> DataFrame:
        latest = ds.latest_transactions(src["transactions"], date)
        return src["train"].select(KEY).join(latest, KEY, "left").join(ds.usage_window_means(src["user_logs"], date), KEY, "left")

    return feature_drift(snapshot(baseline), snapshot(current), DRIFT_CONTINUOUS, DRIFT_CATEGORIES)


KEY_UNIQUENESS_SQL = """
SELECT table_name, rows, distinct_keys, distinct_keys = rows AS is_unique FROM (
  SELECT 'train' AS table_name, count(*) AS rows, count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) AS distinct_keys FROM train
  UNION ALL SELECT 'members', count(*), count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) FROM members
  UNION ALL SELECT 'transactions', count(*), count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) FROM transactions
  UNION ALL SELECT 'user_logs', count(*), count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) FROM user_logs)
"""

DISTINCT_KEY_RATIO_SQL = """
SELECT table_name, round_even(distinct_keys * 100.0 / rows, 2)::DOUBLE AS key_pct FROM (
  SELECT 'train' AS table_name, count(*) AS rows, count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) AS distinct_keys FROM train
  UNION ALL SELECT 'members', count(*), count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) FROM members
  UNION ALL SELECT 'transactions', count(*), count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) FROM transactions
  UNION ALL SELECT 'user_logs', count(*), count(DISTINCT msno) + max(CASE WHEN msno IS NULL THEN 1 ELSE 0 END) FROM user_logs)
"""

LABEL_DISTRIBUTION_SQL = """
SELECT is_churn, count(*) AS subscribers, (count(*) * 100.0 / (SELECT count(*) FROM train))::DOUBLE AS pct
FROM train WHERE is_churn IS NOT NULL GROUP BY is_churn
"""

_MODEL_COLUMNS = [
    ("msno", "string"), ("is_churn", "int"), ("city", "int"), ("bd", "int"), ("gender", "string"),
    ("registered_via", "int"), ("registration_init_time", "date"), ("payment_method_id", "int"),
    ("payment_plan_days", "int"), ("plan_list_price", "int"), ("actual_amount_paid", "int"), ("is_auto_renew", "int"),
    ("transaction_date", "date"), ("membership_expire_date", "date"), ("is_cancel", "int"), ("avg_num_25", "double"),
    ("avg_num_50", "double"), ("avg_num_75", "double"), ("avg_num_985", "double"), ("avg_num_100", "double"),
    ("avg_num_unq", "double"), ("avg_total_secs", "double"), ("number_of_days_used", "bigint"),
]

COLUMN_MISSING_PROFILE_SQL = with_sources(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, (count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*))::DOUBLE AS missing_pct FROM model"
        for c, t in _MODEL_COLUMNS
    )
)

INCOMPLETE_ROW_COUNT_SQL = with_sources(
    "SELECT count(*) AS rows, count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NULL" for c, _ in _MODEL_COLUMNS)
    + ") AS incomplete_rows, count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NULL" for c, _ in _MODEL_COLUMNS)
    + ") * 100.0 / count(*)::DOUBLE AS incomplete_pct FROM model"
)

_ENGINEERED_NUMERIC = [c for c, t in _MODEL_COLUMNS if t in ("int", "bigint", "double")] + [
    "price_discount", "is_discount", "num_days_as_member",
]



def _describe_sql(table: str, columns: list[str]) -> str:
    return with_sources(
        " UNION ALL ".join(
            f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
            f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
            f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM {table}"
            for c in columns
        )
    )


NUMERIC_DESCRIBE_SQL = _describe_sql("features", _ENGINEERED_NUMERIC)

_CATEGORIES = ["payment_method_id", "payment_plan_days", "gender", "is_auto_renew", "is_cancel", "city", "registered_via"]

CATEGORY_LABEL_COUNTS_SQL = with_sources(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, is_churn, count(*) AS rows FROM model WHERE {c} IS NOT NULL GROUP BY ALL"
        for c in _CATEGORIES
    )
)

CHURN_RATE_BY_CATEGORY_SQL = with_sources(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS subscribers, "
        f"count(*) FILTER (WHERE is_churn = 1) AS churners, (count(*) FILTER (WHERE is_churn = 1) / count(*))::DOUBLE AS churn_rate "
        f"FROM model WHERE {c} IS NOT NULL GROUP BY ALL"
        for c in _CATEGORIES
    )
)

_BOX = [
    "plan_list_price", "actual_amount_paid", "bd", "avg_num_25", "avg_num_50", "avg_num_75", "avg_num_985",
    "avg_num_100", "avg_num_unq", "avg_total_secs", "number_of_days_used",
]

BOX_STATS_BY_LABEL_SQL = with_sources(
    "SELECT b.column_name, b.is_churn, b.q1, b.median, b.q3, "
    "min(v.value) FILTER (WHERE v.value >= b.q1 - 1.5 * (b.q3 - b.q1) AND v.value <= b.q3 + 1.5 * (b.q3 - b.q1)) AS lower_whisker, "
    "max(v.value) FILTER (WHERE v.value >= b.q1 - 1.5 * (b.q3 - b.q1) AND v.value <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker, "
    "count(*) FILTER (WHERE v.value < b.q1 - 1.5 * (b.q3 - b.q1) OR v.value > b.q3 + 1.5 * (b.q3 - b.q1)) AS outliers "
    "FROM (SELECT column_name, is_churn, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, "
    "quantile_cont(value, 0.75) AS q3 FROM (UNPIVOT (SELECT is_churn, "
    + ", ".join(f"{c}::DOUBLE AS {c}" for c in _BOX)
    + " FROM model) ON "
    + ", ".join(_BOX)
    + " INTO NAME column_name VALUE value) GROUP BY ALL) b "
    "JOIN (UNPIVOT (SELECT is_churn, "
    + ", ".join(f"{c}::DOUBLE AS {c}" for c in _BOX)
    + " FROM model) ON "
    + ", ".join(_BOX)
    + " INTO NAME column_name VALUE value) v USING (column_name, is_churn) GROUP BY ALL"
)

_DATE_PARSE = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"

DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_DATE_PARSE.format(c=c)} IS NULL) AS bad_values, "
    f"min({_DATE_PARSE.format(c=c)}) AS min_date, max({_DATE_PARSE.format(c=c)}) AS max_date FROM {t}"
    for t, c in [("members", "registration_init_time"), ("transactions", "transaction_date"),
                 ("transactions", "membership_expire_date"), ("user_logs", "date")]
)

PREVIEW_ROWS_SQL = with_sources("SELECT * FROM model ORDER BY msno LIMIT 5")


def _unpivoted(section: str, statement: str, names: dict[str, str]) -> str:
    """Rows of the long profile from a statement with one column per statistic."""
    return " UNION ALL ".join(
        f"SELECT '{section}' AS section, column_name, value, is_churn, '{shown}' AS statistic, {c}::DOUBLE AS number FROM ({statement}) WHERE {c} IS NOT NULL"
        for c, shown in names.items()
    )


DATASET_PROFILE_SECTIONS_SQL = " UNION ALL ".join([
    _unpivoted("label", f"SELECT NULL AS column_name, NULL AS value, * FROM ({LABEL_DISTRIBUTION_SQL})", {"subscribers": "rows", "pct": "pct"}),
    _unpivoted("missing", f"SELECT *, NULL AS value, NULL::INT AS is_churn FROM ({COLUMN_MISSING_PROFILE_SQL})", {"missing_pct": "missing_pct"}),
    _unpivoted("missing", f"SELECT *, NULL AS column_name, NULL AS value, NULL::INT AS is_churn FROM ({INCOMPLETE_ROW_COUNT_SQL})", {"incomplete_rows": "incomplete_rows"}),
    _unpivoted("summary", f"SELECT *, NULL AS value, NULL::INT AS is_churn FROM ({_describe_sql('model', _ENGINEERED_NUMERIC[:-3])})",
               {c: c for c in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")}),
    _unpivoted("category", CATEGORY_LABEL_COUNTS_SQL, {"rows": "rows"}),
    _unpivoted("box", f"SELECT *, NULL AS value FROM ({BOX_STATS_BY_LABEL_SQL})", {c: c for c in ("q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")}),
])

PAIRWISE_RELATIONS_SQL = with_sources(" UNION ALL ".join(
    f"SELECT l.is_churn, '{a}' AS first_column, '{b}' AS second_column, count(x) AS rows, "
    "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation "
    "FROM (SELECT DISTINCT is_churn FROM train WHERE is_churn IS NOT NULL) l LEFT JOIN (SELECT is_churn, "
    f"rank() OVER (PARTITION BY is_churn ORDER BY {a}) + count(*) OVER (PARTITION BY is_churn, {a}) / 2 AS x, "
    f"rank() OVER (PARTITION BY is_churn ORDER BY {b}) + count(*) OVER (PARTITION BY is_churn, {b}) / 2 AS y "
    f"FROM model WHERE {a} IS NOT NULL AND {b} IS NOT NULL) r USING (is_churn) GROUP BY l.is_churn"
    for i, a in enumerate(_BOX) for b in _BOX[i + 1 :]
))


def _snapshot_sql(name: str, date: str) -> str:
    """The transactions and usage of all labelled subscribers as known on ``date``."""
    means = ", ".join(f"avg({c[4:]}) AS {c}" for c in ds.USAGE_MEAN_COLUMNS)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ds.LATEST_TRANSACTION_ORDER)
    return f"""{name} AS (SELECT '{name}' AS snapshot, * FROM train
  LEFT JOIN (SELECT * FROM tx WHERE transaction_date <= DATE '{date}' QUALIFY row_number() OVER (PARTITION BY msno ORDER BY {order}) = 1) USING (msno)
  LEFT JOIN (SELECT msno, {means}, count(num_25) AS number_of_days_used FROM logs
             WHERE d BETWEEN DATE '{date}' - 29 AND DATE '{date}' GROUP BY msno) USING (msno))"""


_DRIFT_CELLS = " UNION ALL ".join(
    f"SELECT snapshot, '{c}' AS feature, {c in DRIFT_CATEGORIES} AS by_value, {c}::DOUBLE AS value FROM {s}"
    for c in DRIFT_CONTINUOUS + DRIFT_CATEGORIES for s in ("before", "now")
)

FEATURE_DRIFT_SQL = with_sources(f"""
, {_snapshot_sql("before", "2017-02-28")}, {_snapshot_sql("now", "2017-03-31")}, cells AS ({_DRIFT_CELLS}),
ordered AS (SELECT feature, list(value ORDER BY value) AS v FROM cells WHERE snapshot = 'before' AND value IS NOT NULL GROUP BY feature),
edges AS (SELECT feature, list_transform(range(1, 10), lambda k: v[(k * len(v) + 9) // 10]) AS edge FROM ordered),
bins AS (SELECT feature, CASE WHEN by_value OR value IS NULL THEN value ELSE coalesce(len(list_filter(edge, lambda e: e < value)), 0) END AS bin,
  count(*) FILTER (WHERE snapshot = 'before') / (SELECT count(*) FROM train) AS b, count(*) FILTER (WHERE snapshot = 'now') / (SELECT count(*) FROM train) AS c
  FROM cells LEFT JOIN edges USING (feature) GROUP BY ALL)
SELECT feature, coalesce(sum(b) FILTER (WHERE bin IS NULL), 0) * 100 AS baseline_missing_pct, coalesce(sum(c) FILTER (WHERE bin IS NULL), 0) * 100 AS current_missing_pct,
  sum((greatest(c, 0.0001) - greatest(b, 0.0001)) * ln(greatest(c, 0.0001) / greatest(b, 0.0001))) AS psi FROM bins GROUP BY feature
""")
