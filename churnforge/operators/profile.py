"""Data profiles: key checks, label shares, missing values, summaries, counts and box statistics.

Wide statistics are computed in one aggregation pass and then stacked into one
row per column; only quantiles need the long (column, value) form, and those go
through the distributed exact quantile operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge.functions.dates import is_bad_compact_date, parse_compact_date
from churnforge.operators.ranking import distinct_weighted, exact_quantiles
from churnforge.sources.tables import KEY

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)

CATEGORY_COLUMNS = ["payment_method_id", "payment_plan_days", "gender", "is_auto_renew", "is_cancel", "city", "registered_via"]
BOX_COLUMNS = [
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
]
APPROX_ACCURACY = 10_000  # rank error at most count / 10_000


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(wide: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """One-row ``wide`` with columns ``<name>__<field>`` to one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col), *[F.col(f"`{n}__{f}`").alias(f) for f in fields]) for n in names]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def key_counts(tables: dict[str, DataFrame], key: str = KEY) -> DataFrame:
    """Per table: all rows and distinct keys (a NULL key counts as one more value).

    Rows are first reduced to one per key (combined map-side), so a hot key costs
    no more than any other.
    """
    parts = []
    for name, df in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_keys"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_keys")
        )
    return _union_all(parts)


def key_uniqueness(tables: dict[str, DataFrame], key: str = KEY) -> DataFrame:
    """Per table: rows, distinct keys and whether each key occurs once."""
    return key_counts(tables, key).withColumn("is_unique", F.col("distinct_keys") == F.col("rows"))


def distinct_key_ratio(tables: dict[str, DataFrame], key: str = KEY) -> DataFrame:
    """Per table: distinct keys per row as a percentage, rounded half-to-even to 2 decimals."""
    pct = F.bround(F.try_divide(F.col("distinct_keys").cast("double"), F.col("rows")) * 100, 2)
    return key_counts(tables, key).select("table_name", pct.alias("key_pct"))


def approx_distinct_key_ratio(tables: dict[str, DataFrame], key: str = KEY, rsd: float = 0.01) -> DataFrame:
    """Per table: exact rows and a HyperLogLog++ estimate of distinct keys (NULL counted once)."""
    parts = []
    for name, df in tables.items():
        est = F.approx_count_distinct(key, rsd) + F.max(F.col(key).isNull().cast("int"))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), est.cast("bigint").alias("approx_distinct_keys")).select(
                F.lit(name).alias("table_name"),
                "rows",
                "approx_distinct_keys",
                (F.try_divide(F.col("approx_distinct_keys").cast("double"), F.col("rows")) * 100).alias("approx_key_pct"),
            )
        )
    return _union_all(parts)


def label_distribution(df: DataFrame, label: str = "is_churn") -> DataFrame:
    """Rows per label value and their share of all rows in percent (NULL labels count in the total only)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("subscribers"))
    total = F.sum("subscribers").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("pct", F.col("subscribers") / total * 100).where(F.col(label).isNotNull())


def column_missing_profile(df: DataFrame) -> DataFrame:
    """Per column: its type name and the percentage of rows where it is NULL (NaN counts too)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"{f.name}__missing"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.try_divide(F.col(f"`{f.name}__missing`").cast("double"), F.col("_rows")) * 100).alias("missing_pct"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one missing value, their count and share in percent."""
    any_missing = F.lit(False)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        any_missing = any_missing | miss
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_missing).alias("incomplete_rows")
    ).withColumn("incomplete_pct", F.try_divide(F.col("incomplete_rows").cast("double"), F.col("rows")) * 100)


def _long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Numeric ``columns`` unpivoted to (keep..., column_name, value double); NaN becomes NULL."""
    casted = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    long = casted.unpivot(list(keep), list(columns), "column_name", "value")
    return long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    basic = _stack(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])
    quarts = exact_quantiles(_long(df, columns), ["column_name"], {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("count")
    return basic.join(quarts, "column_name", "left").select(
        "column_name", F.col("count").cast("bigint").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles per numeric column in one pass of mergeable sketches."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.percentile_approx(F.when(~F.isnan(v), v), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}__q`")[0].alias("q25"),
            F.col(f"`{c}__q`")[1].alias("q50"),
            F.col(f"`{c}__q`")[2].alias("q75"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def category_label_counts(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, label: str = "is_churn") -> DataFrame:
    """Rows per (column, value as text, label); NULL values are left out."""
    texts = df.select(label, *[F.col(c).cast("string").alias(c) for c in columns])
    long = texts.unpivot([label], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value", label).agg(F.count(F.lit(1)).alias("rows"))


def churn_rate_by_category(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, label: str = "is_churn") -> DataFrame:
    """Per (column, value as text): subscribers, churners and the churn rate; NULL values left out."""
    texts = df.select(label, *[F.col(c).cast("string").alias(c) for c in columns])
    long = texts.unpivot([label], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col(label) == 1).alias("churners"),
    ).withColumn("churn_rate", F.col("churners") / F.col("subscribers"))


def box_stats(df: DataFrame, columns: Sequence[str] = BOX_COLUMNS, label: str = "is_churn") -> DataFrame:
    """Per column and label: exact quartiles, whiskers at the last values inside 1.5 IQR, outlier count."""
    groups = ["column_name", label]
    long = _long(df, columns, [label])
    q = exact_quantiles(long, groups, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select(
        *groups, "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    weighted = distinct_weighted(long, groups)
    # fences: one row per (column, label), so the broadcast is bounded by the column list.
    judged = weighted.join(F.broadcast(fences), groups)
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    stats = judged.groupBy(*groups).agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_w"))), F.lit(0)).cast("bigint").alias("outliers"),
    )
    return fences.drop("_lo", "_hi").join(stats, groups).select(
        "column_name", label, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def date_parse_audit(tables: dict[str, DataFrame], date_columns: dict[str, list[str]]) -> DataFrame:
    """Per date column: rows, NULLs, non-NULL texts that are not valid yyyyMMdd, and the valid range."""
    parts = []
    for name, cols in date_columns.items():
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            parsed = parse_compact_date(c)
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                F.count_if(is_bad_compact_date(c)).alias(f"{c}__bad"),
                F.min(parsed).alias(f"{c}__min"),
                F.max(parsed).alias(f"{c}__max"),
            ]
        wide = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"{c}__nulls").alias("null_values"),
                F.col(f"{c}__bad").alias("bad_values"),
                F.col(f"{c}__min").alias("min_date"),
                F.col(f"{c}__max").alias("max_date"),
            )
            for c in cols
        ]
        parts.append(wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*"))
    return _union_all(parts)


def preview(df: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """The ``n`` rows with the smallest keys (binary order); a top-k, not a global sort."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def _statistics(df: DataFrame, section: str, names: dict[str, str]) -> DataFrame:
    """One row per statistic that is defined: section, column_name, value, is_churn, statistic, number."""
    kinds = {"column_name": "string", "value": "string", "is_churn": "int"}
    keys = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in kinds.items()]
    numbers = [F.struct(F.lit(shown).alias("statistic"), F.col(c).cast("double").alias("number")) for c, shown in names.items()]
    return df.select(F.lit(section).alias("section"), *keys, F.inline(F.array(*numbers))).where("number is not null")


def profile_sections(df: DataFrame) -> DataFrame:
    """Every profile of a labelled dataset as one long table, a row per statistic.

    Sections: 'label' (rows and their share per label), 'missing' (per column, and
    incomplete rows once), 'summary' (numeric columns), 'category' (rows per value
    and label) and 'box' (continuous columns per label).
    """
    same = lambda *names: {name: name for name in names}
    return _union_all([
        _statistics(label_distribution(df), "label", {"subscribers": "rows", "pct": "pct"}),
        _statistics(column_missing_profile(df), "missing", same("missing_pct")),
        _statistics(incomplete_rows(df), "missing", same("incomplete_rows")),
        _statistics(describe(df), "summary", same("count", "mean", "std", "min", "q25", "q50", "q75", "max")),
        _statistics(category_label_counts(df), "category", same("rows")),
        _statistics(box_stats(df), "box", same("q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")),
    ])
