"""Loading raw exports into clean tables.

``load_sessions`` turns the raw session exports (repeated deliveries, NaN
durations) into the session table every report can read directly;
``load_salary_csv`` ingests a CSV export of salary reports with a declared
schema and no type inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators.sessions import clean_sessions
from shopscope.session import shared_dir
from shopscope.sources.csv_files import read_text_csv, write_text_csv
from shopscope.sources.tables import SALARY_REPORTS, WEB_SESSIONS, check_schema, read_table


def write_session_table(raw: DataFrame, path: str) -> None:
    """Deduplicate on session_id, turn NaN into NULL and replace the table at ``path``."""
    check_schema(raw, WEB_SESSIONS, "web_sessions")
    clean_sessions(raw).write.mode("overwrite").parquet(path)


def load_sessions(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Clean session table: one row per session_id, NaN as NULL, written and read back."""
    path = out_path or os.path.join(shared_dir(spark, "sessions"), "web_sessions_clean.parquet")
    write_session_table(read_table(spark, base, "web_sessions"), path)
    return check_schema(spark.read.parquet(path), WEB_SESSIONS, "session table")


def load_salary_csv(spark: SparkSession, base: str, csv_dir: str | None = None) -> DataFrame:
    """Salary reports exported as CSV and ingested back with the declared schema.

    Unparseable rows fail the read; NULLs, empty text, trailing spaces and
    non-ASCII text survive unchanged.
    """
    path = csv_dir or os.path.join(shared_dir(spark, "salary-csv"), "salary_reports")
    write_text_csv(read_table(spark, base, "salary_reports"), path)
    return read_text_csv(spark, path, SALARY_REPORTS)
