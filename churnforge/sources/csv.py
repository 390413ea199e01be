"""Comma-separated text in and out.

Reading takes a declared all-text schema (never inferred) and converts each
column with ``try_cast``/date parsing, so a malformed value becomes NULL and
never fails the job or drops its row. Writing goes straight from the executors
to a folder of part files; no rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge.functions.dates import parse_compact_date, parse_iso_date
from churnforge.sources.tables import DATE_COLUMNS, SCHEMAS


# Text comes back exactly: outer spaces stay, quotes are doubled, and a quoted line
# break stays inside its value. Such files don't split, so exports should be many small ones.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}

# Nothing at all between two commas is null, and a pair of quotes is empty text. With the
# default marker, which is itself empty, both would be null.
NULL_MARKER = "\0"


def text_schema(typed: T.StructType) -> T.StructType:
    """The same column names, every column read as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in typed.fields])


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header as text columns named by ``schema``; no inference, no row dropped."""
    return (
        spark.read.schema(text_schema(schema))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .options(**EXACT_TEXT)
        .csv(path)
    )


def typed_from_text(
    df: DataFrame, schema: T.StructType, date_columns: list[str], parse_date: Callable[[Column], Column] = parse_compact_date
) -> DataFrame:
    """Convert text columns to ``schema``'s types; dates parse as ``yyyyMMdd`` by default; bad values become NULL."""
    exprs = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in date_columns:
            exprs.append(parse_date(c).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            exprs.append(c.alias(f.name))
        else:
            exprs.append(F.trim(c).try_cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def read_source_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A source table exported as CSV (e.g. ``user_logs``), typed, dates parsed."""
    schema = SCHEMAS[name]
    return typed_from_text(read_text_csv(spark, path, schema), schema, DATE_COLUMNS.get(name, []))


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of ``schema`` as :func:`write_csv` wrote them, with dates as ``yyyy-MM-dd``."""
    dates = [f.name for f in schema.fields if isinstance(f.dataType, T.DateType)]
    return typed_from_text(read_text_csv(spark, path, schema), schema, dates, parse_iso_date)


def malformed_counts(text_df: DataFrame, typed_df_columns: dict[str, object]) -> DataFrame:
    """Per column: non-empty text values whose typed value came out NULL.

    ``typed_df_columns`` maps column name to the typed expression built from the
    text column (as in :func:`typed_from_text`). One aggregation pass.
    """
    aggs = []
    for name, typed in typed_df_columns.items():
        text = F.col(name)
        bad = text.isNotNull() & (F.trim(text) != "") & typed.isNull()
        aggs.append(F.count_if(bad).alias(name))
    wide = text_df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in typed_df_columns)
    return wide.selectExpr(f"stack({len(typed_df_columns)}, {stack}) AS (column_name, malformed_values)")


def source_malformed_counts(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Malformed-value counts per column of a CSV export of source ``name``."""
    schema = SCHEMAS[name]
    text = read_text_csv(spark, path, schema)
    dates = DATE_COLUMNS.get(name, [])
    typed = {}
    for f in schema.fields:
        if f.name in dates:
            typed[f.name] = parse_compact_date(f.name)
        elif not isinstance(f.dataType, T.StringType):
            typed[f.name] = F.trim(F.col(f.name)).try_cast(f.dataType)
    return malformed_counts(text, typed)


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as a folder of CSV part files with a header.

    An existing folder is an error unless ``replace`` is set; jobs set it only
    for their own output folders.
    """
    df.write.mode("overwrite" if replace else "errorifexists").option("header", True).options(**EXACT_TEXT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header: with ``schema`` declared (preferred), else with types inferred.

    Inference scans the data an extra time and may pick different types per
    delivery, so the known sources always go through :func:`read_source_csv`.
    """
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)
