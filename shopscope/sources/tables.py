"""Declared schemas of the raw tables and typed readers for them.

Every job reads its inputs through :func:`read_table`, which checks the stored
schema against the declared one and fails on any difference, instead of
letting a silently changed export flow into reports.  Column pruning and
filters still reach the Parquet scan, because the check only inspects the
file footer schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Feature columns of a web session, in export order (shared by web_sessions and
# score_requests).
SESSION_FEATURES = [
    T.StructField("Administrative", T.LongType()),
    T.StructField("Administrative_Duration", T.DoubleType()),
    T.StructField("Informational", T.LongType()),
    T.StructField("Informational_Duration", T.DoubleType()),
    T.StructField("ProductRelated", T.LongType()),
    T.StructField("ProductRelated_Duration", T.DoubleType()),
    T.StructField("BounceRates", T.DoubleType()),
    T.StructField("ExitRates", T.DoubleType()),
    T.StructField("PageValues", T.DoubleType()),
    T.StructField("SpecialDay", T.DoubleType()),
]

WEB_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("visitor_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("exported_at", T.TimestampType()),
        *SESSION_FEATURES,
        T.StructField("Month", T.StringType()),
        T.StructField("OperatingSystems", T.LongType()),
        T.StructField("Browser", T.LongType()),
        T.StructField("Region", T.LongType()),
        T.StructField("TrafficType", T.LongType()),
        T.StructField("VisitorType", T.StringType()),
        T.StructField("Weekend", T.BooleanType()),
        T.StructField("Revenue", T.BooleanType()),
    ]
)

SESSION_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("actual", T.LongType()),
        T.StructField("predicted", T.LongType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("visitor_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *SESSION_FEATURES,
        T.StructField("Month", T.StringType()),
        T.StructField("VisitorType", T.StringType()),
        T.StructField("Weekend", T.BooleanType()),
    ]
)

SALARY_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("work_year", T.LongType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("experience_level", T.StringType()),
        T.StructField("expertise_level", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("salary_currency", T.StringType()),
        T.StructField("salary_in_usd", T.LongType()),
        T.StructField("employee_residence", T.StringType()),
        T.StructField("company_location", T.StringType()),
        T.StructField("company_size", T.StringType()),
    ]
)

PRODUCT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("retailer_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

RETAILERS = T.StructType(
    [
        T.StructField("retailer_id", T.LongType()),
        T.StructField("retailer_name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "web_sessions": WEB_SESSIONS,
    "session_scores": SESSION_SCORES,
    "score_requests": SCORE_REQUESTS,
    "salary_reports": SALARY_REPORTS,
    "product_pages": PRODUCT_PAGES,
    "retailers": RETAILERS,
}


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types."""
    got, want = _shape(df.schema), _shape(declared)
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")
    return df


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` and check it against the declared schema."""
    df = spark.read.parquet(table_path(base, name))
    return check_schema(df, SCHEMAS[name], name)


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table folder or file as a stream of new Parquet files.

    Streams take the declared schema up front, as file streams cannot infer one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(base)
