"""Profiles of the session table: schema, missing values, summary statistics,
moments, correlations, histograms, approximate quantiles and scatter counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.columns import PAGE_TYPES, SESSION_NUMERIC
from shopscope.operators import distribution, profile
from shopscope.operators.quantiles import approx_quantiles
from shopscope.plans.session_reports import sessions

# Numeric columns plus the two flags as 0/1, for moments and correlations.
WITH_FLAGS = SESSION_NUMERIC + ["Weekend", "Revenue"]


def session_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the session table: position, type and non-missing count."""
    return profile.schema_profile(sessions(spark, base))


def session_missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the session table: sessions where it is NULL or NaN."""
    return profile.missing_counts(sessions(spark, base))


def session_describe(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of every numeric session column."""
    return profile.describe(sessions(spark, base, SESSION_NUMERIC), SESSION_NUMERIC)


def session_skew_kurtosis(spark: SparkSession, base: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis, flags included as 0/1."""
    return profile.skew_kurtosis(sessions(spark, base, WITH_FLAGS), WITH_FLAGS)


def session_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of all numeric columns and flags."""
    return profile.correlation_matrix(sessions(spark, base, WITH_FLAGS), WITH_FLAGS)


def page_count_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation among the three page counts."""
    return profile.correlation_matrix(sessions(spark, base, PAGE_TYPES), PAGE_TYPES)


def _numeric_long(s: DataFrame) -> DataFrame:
    vals = s.select(*[F.col(c).cast("double").alias(c) for c in SESSION_NUMERIC])
    long = vals.unpivot([], SESSION_NUMERIC, "column_name", "v")
    return long.where(F.col("v").isNotNull() & ~F.isnan("v"))


def session_histograms(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins per numeric column, empty bins listed."""
    long = _numeric_long(sessions(spark, base, SESSION_NUMERIC))
    return distribution.histogram(long, "column_name", "v", bins)


def approx_session_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of every numeric column from a fixed-size sketch (rank error n/accuracy)."""
    s = sessions(spark, base, SESSION_NUMERIC).select(*[F.col(c).cast("double").alias(c) for c in SESSION_NUMERIC])
    s = s.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in SESSION_NUMERIC])
    one = approx_quantiles(s, SESSION_NUMERIC, [0.25, 0.5, 0.75], accuracy)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("q25"), F.col(c)[1].alias("q50"), F.col(c)[2].alias("q75")) for c in SESSION_NUMERIC]
    return one.select(F.inline(F.array(*rows)))


def page_count_exit_points(spark: SparkSession, base: str) -> DataFrame:
    """Sessions at each (page count, exit rate) point, per page type."""
    s = sessions(spark, base, ["ExitRates"] + PAGE_TYPES).where(F.col("ExitRates").isNotNull())
    long = s.select("ExitRates", *PAGE_TYPES).unpivot(["ExitRates"], PAGE_TYPES, "page_type", "pages")
    return (
        long.groupBy("page_type", "pages", F.col("ExitRates").alias("exit_rate"))
        .agg(F.count(F.lit(1)).alias("sessions"))
        .select("page_type", "pages", "exit_rate", "sessions")
    )


def page_value_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of page value for purchasing and other sessions; whiskers never end inside the box."""
    s = sessions(spark, base, ["Revenue", "PageValues"]).where(~F.isnan("PageValues"))
    boxes = distribution.box_stats(s, "Revenue", "PageValues")
    return boxes.select(
        F.col("Revenue").alias("purchase"),
        F.col("rows").alias("sessions"),
        "q1",
        "median",
        "q3",
        F.least("lower_whisker", "q1").alias("lower_whisker"),
        F.greatest("upper_whisker", "q3").alias("upper_whisker"),
        "outliers",
    )
