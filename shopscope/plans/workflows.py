"""End-to-end reports that run a family of jobs and store every table.

Each workflow writes its tables as new Parquet folders under one output folder
(by default a fresh folder under the shared checkpoint directory) and returns
an index: one row per table with its name, row count and location.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopscope.plans import salary, session_profiles, session_reports
from shopscope.plans.session_reports import sessions
from shopscope.session import shared_dir

Job = Callable[[SparkSession, str | DataFrame], DataFrame]


def run_tables(spark: SparkSession, base: str | DataFrame, jobs: dict[str, Job], out_dir: str) -> list[tuple[str, int, str]]:
    """Store the result of each job; gives its name, number of rows and folder."""
    rows = []
    for name, job in jobs.items():
        path = os.path.join(out_dir, name)
        job(spark, base).write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return rows


def index_of(spark: SparkSession, tables: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(tables, "table_name string, rows bigint, path string")


SESSION_REPORT: dict[str, Job] = {
    "schema_profile": session_profiles.session_schema_profile,
    "missing_counts": session_profiles.session_missing_counts,
    "describe": session_profiles.session_describe,
    "skew_kurtosis": session_profiles.session_skew_kurtosis,
    "purchase_shares": session_reports.purchase_shares,
    "visitor_type_counts": session_reports.visitor_type_counts,
    "traffic_type_counts": session_reports.traffic_type_counts,
    "page_type_totals": session_reports.page_type_totals,
    "page_means_by_purchase": session_reports.page_means_by_purchase,
    "correlation_matrix": session_profiles.session_correlation_matrix,
    "histograms": session_profiles.session_histograms,
    "conversion_by_visitor_type": session_reports.conversion_by_visitor_type,
    "visitor_type_by_purchase": session_reports.visitor_type_by_purchase,
    "conversion_by_weekend": session_reports.conversion_by_weekend,
    "weekend_by_purchase": session_reports.weekend_by_purchase,
    "page_visits_by_purchase": session_reports.page_visits_by_purchase,
    "conversion_by_month": session_reports.conversion_by_month,
    "month_by_purchase": session_reports.month_by_purchase,
    "monthly_summary": session_reports.monthly_summary,
    "page_count_exit_points": session_profiles.page_count_exit_points,
    "page_value_boxes": session_profiles.page_value_boxes,
    "weekend_share_of_purchases": session_reports.weekend_share_of_purchases,
}

# Jobs on all salary reports; those below start from the stored kept reports.
ALL_SALARIES: dict[str, Job] = {
    "missing_counts": salary.salary_missing_counts,
    "quartiles": salary.salary_quartiles,
    "kept_reports": salary.salary_outlier_filter,
    "level_values": salary.salary_level_values,
    "usd_stats": salary.salary_usd_stats,
    "describe": salary.salary_describe,
}

KEPT_SALARIES: dict[str, Job] = {
    "shape_after_outliers": salary.salary_shape_after_outliers,
    "level_codes": salary.salary_level_codes,
    "usd_standardized": salary.salary_usd_standardized,
    "histogram_auto": salary.salary_histogram_auto,
    "density": salary.salary_density,
    "box_by_experience": salary.salary_box_by_experience,
    "correlation_matrix": salary.salary_correlation_matrix,
    "growth": salary.salary_growth,
    "high_salary_flag": salary.high_salary_flag,
    "train_test_split": salary.salary_train_test_split,
    "high_salary_logistic": salary.high_salary_logistic,
    "high_salary_roc_curve": salary.high_salary_roc_curve,
    "linear_fit": salary.salary_linear_fit,
    "linear_predictions": salary.salary_linear_predictions,
    "regression_metrics": salary.salary_regression_metrics,
    "residual_trend": salary.salary_residual_trend,
    "folds": salary.salary_folds,
    "cross_validation": salary.salary_cross_validation,
    "predictions_ranked": salary.salary_predictions_ranked,
}


def session_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Descriptive session report: profiles, shares, conversion tables, pivots,
    correlations, histograms and box statistics, all stored; returns the index.

    Repeated deliveries are collapsed once, and all tables start from the stored result."""
    out = out_dir or shared_dir(spark, "session-report")
    tables = run_tables(spark, base, {"sessions": sessions}, out)
    return index_of(spark, tables + run_tables(spark, spark.read.parquet(tables[0][2]), SESSION_REPORT, out))


def salary_analysis(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Salary study: outliers, codes, scaling, distributions, correlations, models,
    residual trend and cross-validation, all stored; returns the index."""
    out = out_dir or shared_dir(spark, "salary-analysis")
    tables = run_tables(spark, base, ALL_SALARIES, out)
    kept = spark.read.parquet(os.path.join(out, "kept_reports"))
    return index_of(spark, tables + run_tables(spark, kept, KEPT_SALARIES, out))
