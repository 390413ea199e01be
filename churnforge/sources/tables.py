"""The four subscriber sources (plus manual price corrections), read with declared types.

Raw exports keep dates as ``yyyyMMdd`` text. ``read_*`` returns the table as
exported (declared schema, never inferred); ``typed_*`` parses the dates with
:func:`parse_compact_date`, so malformed text becomes NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnforge.functions.dates import parse_compact_date
from churnforge.session import table_path

KEY = "msno"

TRAIN_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
])

MEMBERS_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("bd", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.IntegerType()),
    T.StructField("registration_init_time", T.StringType()),
])

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("payment_method_id", T.IntegerType()),
    T.StructField("payment_plan_days", T.IntegerType()),
    T.StructField("plan_list_price", T.IntegerType()),
    T.StructField("actual_amount_paid", T.IntegerType()),
    T.StructField("is_auto_renew", T.IntegerType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("membership_expire_date", T.StringType()),
    T.StructField("is_cancel", T.IntegerType()),
])

USER_LOGS_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("num_25", T.IntegerType()),
    T.StructField("num_50", T.IntegerType()),
    T.StructField("num_75", T.IntegerType()),
    T.StructField("num_985", T.IntegerType()),
    T.StructField("num_100", T.IntegerType()),
    T.StructField("num_unq", T.IntegerType()),
    T.StructField("total_secs", T.DoubleType()),
])

PRICE_FIXES_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("plan_list_price", T.IntegerType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "train": TRAIN_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "transactions": TRANSACTIONS_SCHEMA,
    "user_logs": USER_LOGS_SCHEMA,
    "price_fixes": PRICE_FIXES_SCHEMA,
}

# Date columns of each source, stored as yyyyMMdd text in the exports.
DATE_COLUMNS = {
    "members": ["registration_init_time"],
    "transactions": ["transaction_date", "membership_expire_date"],
    "user_logs": ["date"],
}

USAGE_COLUMNS = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]
MEMBER_COLUMNS = ["city", "bd", "gender", "registered_via", "registration_init_time"]
TRANSACTION_COLUMNS = [
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_auto_renew",
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
]


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw source table from a folder of Parquet files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def parse_dates(df: DataFrame, name: str) -> DataFrame:
    """Replace the text date columns of source ``name`` with parsed dates, in place."""
    cols = DATE_COLUMNS.get(name, [])
    return df.withColumns({c: parse_compact_date(c) for c in cols}) if cols else df


def read_typed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table with its dates parsed."""
    return parse_dates(read_source(spark, source_dir, name), name)


def typed_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """``train``, ``members``, ``transactions`` and ``user_logs`` as raw DataFrames (dates still text).

    The usage window filter needs the raw text to push a range predicate into the
    scan, so date parsing is left to the operators.
    """
    return {name: read_source(spark, source_dir, name) for name in ("train", "members", "transactions", "user_logs")}
