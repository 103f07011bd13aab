"""CSV exports that read back unchanged.

Spark's CSV writer trims values and escapes quotes with a backslash by
default.  These options quote fields that need it, double embedded quotes, keep
leading and trailing spaces, write NULL as an empty unquoted field and an
empty string as ``""``, so text with commas, quotes, newlines, tabs and
non-ASCII characters survives a round trip, and NULL stays distinct from ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker the reader substitutes for an unquoted empty field; it maps back to NULL.
NULL_MARK = "\u0000\u0001null\u0001\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": '""',
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL; a quoted empty field ("") is empty text.
    "lineSep": "\n",
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_text_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a declared schema; a row that does not parse fails the job."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
