"""Descriptive session reports: conversion, counts, shares and cross tables.

Each job reads ``web_sessions`` from a table folder, collapses repeated
deliveries (:func:`shopscope.operators.sessions.clean_sessions`) and returns a
small result.  In place of the folder each job also takes an already clean session
DataFrame, so a team that keeps the deduplicated session table (see
:mod:`shopscope.plans.loading`) can run the reports on it directly and skip the
deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.columns import MONTH_LABELS, PAGE_TYPES, VISITOR_TYPES, month_rank
from shopscope.operators import aggregate as agg
from shopscope.operators.sessions import clean_sessions, with_efficiency, with_time_shares
from shopscope.sources.tables import read_table


def sessions(spark: SparkSession, base: str | DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The clean session table derived from the raw exports under ``base``
    (only ``session_id`` and ``columns`` when given).

    ``base`` may also be the clean table itself, so several jobs can share one.
    """
    if isinstance(base, DataFrame):
        return base if columns is None else base.select("session_id", *[c for c in columns if c != "session_id"])
    return clean_sessions(read_table(spark, base, "web_sessions"), columns)


MONTH_COLUMNS = ["Month", "Revenue", "ExitRates"]


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("Revenue").isNotNull())


def _day_type(prefix: str = "") -> F.Column:
    return F.when(F.col("Weekend"), F.lit(f"Weekend{prefix}")).otherwise(F.lit(f"Weekday{prefix}"))


# ---------------------------------------------------------------- conversion


def conversion_by_visitor_type_of(s: DataFrame) -> DataFrame:
    return agg.conversion_rate(s, "VisitorType").select("VisitorType", "sessions", "purchases", "rate")


def conversion_by_visitor_type(spark: SparkSession, base: str) -> DataFrame:
    """Purchase conversion rate (percent) per visitor type, exact text, NULLs left out."""
    return conversion_by_visitor_type_of(sessions(spark, base, ["VisitorType", "Revenue"]))


def conversion_by_weekend_of(s: DataFrame) -> DataFrame:
    return agg.conversion_rate(s.where(F.col("Weekend").isNotNull()), _day_type(), by_name="day_type").select(
        "day_type", "sessions", "purchases", "rate"
    )


def conversion_by_weekend(spark: SparkSession, base: str) -> DataFrame:
    """Purchase conversion rate (percent) on weekdays and weekends."""
    return conversion_by_weekend_of(sessions(spark, base, ["Weekend", "Revenue"]))


def _month_domain(spark: SparkSession) -> DataFrame:
    return agg.domain(spark, "Month", MONTH_LABELS, rank_name="month_rank")


def _by_month(s: DataFrame) -> DataFrame:
    """Labelled sessions of the twelve calendar labels only (exact text)."""
    return _labelled(s).where(F.col("Month").isin(MONTH_LABELS))


def monthly_summary_of(s: DataFrame) -> DataFrame:
    spark = s.sparkSession
    per_month = _by_month(s).groupBy("Month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("Revenue")).alias("purchases"),
        (F.lit(100.0) * F.avg("ExitRates")).alias("exit_rate_pct"),
    )
    out = agg.reindex(per_month, _month_domain(spark), "Month", fill={"sessions": 0, "purchases": 0})
    return out.select("Month", "month_rank", "sessions", "purchases", "exit_rate_pct")


def monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, purchases and mean exit rate (percent) for each of the twelve months."""
    return monthly_summary_of(sessions(spark, base, MONTH_COLUMNS))


def conversion_by_month_of(s: DataFrame) -> DataFrame:
    m = monthly_summary_of(s)
    return m.select(
        "Month",
        "month_rank",
        "sessions",
        "purchases",
        F.try_divide(F.lit(100.0) * F.col("purchases"), F.col("sessions")).alias("rate"),
    )


def conversion_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Conversion rate per calendar month, empty months listed with a NULL rate."""
    return conversion_by_month_of(sessions(spark, base, MONTH_COLUMNS))


def purchases_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Purchasing sessions per calendar month, all twelve months listed."""
    return monthly_summary_of(sessions(spark, base, MONTH_COLUMNS)).select("Month", "month_rank", "purchases")


# ---------------------------------------------------------------- counts and shares


def visitor_type_counts_of(s: DataFrame) -> DataFrame:
    counts = agg.value_counts(s, "VisitorType")
    out = agg.with_rank(agg.with_share(counts, "sessions"), "sessions", "VisitorType")
    return out.select("VisitorType", "sessions", "share_pct", "rank")


def visitor_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and share per visitor type, most frequent first."""
    return visitor_type_counts_of(sessions(spark, base, ["VisitorType"]))


def traffic_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per traffic source code, most frequent first."""
    counts = agg.value_counts(sessions(spark, base, ["TrafficType"]), "TrafficType")
    return agg.with_rank(counts, "sessions", "TrafficType").select("TrafficType", "sessions", "rank")


def purchase_shares_of(s: DataFrame) -> DataFrame:
    label = F.when(F.col("Revenue"), F.lit("Purchase")).otherwise(F.lit("No Purchase"))
    counts = _labelled(s).groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("sessions"))
    return agg.with_share(counts, "sessions").select("label", "sessions", "share_pct")


def purchase_shares(spark: SparkSession, base: str) -> DataFrame:
    """Counts and percentage shares of purchasing and non-purchasing sessions."""
    return purchase_shares_of(sessions(spark, base, ["Revenue"]))


def weekend_share_of_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Among purchasing sessions, the share made on weekdays and on weekends."""
    s = sessions(spark, base, ["Weekend", "Revenue"]).where(F.col("Revenue") & F.col("Weekend").isNotNull())
    counts = s.groupBy(_day_type(" Purchases").alias("day_type")).agg(F.count(F.lit(1)).alias("purchases"))
    return agg.with_share(counts, "purchases").select("day_type", "purchases", "share_pct")


def page_type_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total page visits of each page type over all sessions."""
    totals = sessions(spark, base, PAGE_TYPES).agg(*[F.sum(c).alias(c) for c in PAGE_TYPES])
    return agg.unpivot_totals(totals, PAGE_TYPES, "page_type", "total_visits")


def page_means_by_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Mean page counts of each type for purchasing and non-purchasing sessions."""
    s = _labelled(sessions(spark, base, PAGE_TYPES + ["Revenue"]))
    return s.groupBy(F.col("Revenue").alias("purchase")).agg(
        F.avg("Administrative").alias("administrative_mean"),
        F.avg("Informational").alias("informational_mean"),
        F.avg("ProductRelated").alias("product_related_mean"),
    )


def page_visits_by_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Total page visits per page type, split by purchase."""
    s = _labelled(sessions(spark, base, PAGE_TYPES + ["Revenue"]))
    cells = []
    for c in PAGE_TYPES:
        cells.append(F.coalesce(F.sum(F.when(~F.col("Revenue"), F.col(c))), F.lit(0)).alias(f"{c}__no"))
        cells.append(F.coalesce(F.sum(F.when(F.col("Revenue"), F.col(c))), F.lit(0)).alias(f"{c}__yes"))
    wide = s.agg(*cells)
    stacked = F.expr(
        "stack(3, "
        + ", ".join(f"'{c}', `{c}__no`, `{c}__yes`" for c in PAGE_TYPES)
        + ") as (page_type, no_purchase_visits, purchase_visits)"
    )
    return wide.select(stacked)


# ---------------------------------------------------------------- cross tables


def visitor_type_by_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by visitor type and purchase, in the fixed visitor order; empty cells NULL."""
    s = _labelled(sessions(spark, base, ["VisitorType", "Revenue"])).where(F.col("VisitorType").isin(VISITOR_TYPES))
    cross = agg.crosstab(s, "VisitorType", "Revenue", [False, True], ["no_purchase", "purchase"])
    dom = agg.domain(spark, "VisitorType", VISITOR_TYPES, rank_name="visitor_rank")
    return agg.reindex(cross, dom, "VisitorType").select("VisitorType", "visitor_rank", "no_purchase", "purchase")


def month_by_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by calendar month and purchase, twelve months, empty cells 0."""
    s = _by_month(sessions(spark, base, ["Month", "Revenue"]))
    cross = agg.crosstab(s, "Month", "Revenue", [False, True], ["no_purchase", "purchase"])
    out = agg.reindex(cross, _month_domain(spark), "Month", fill={"no_purchase": 0, "purchase": 0})
    return out.select("Month", "month_rank", "no_purchase", "purchase")


def weekend_by_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by weekday or weekend and purchase; empty cells NULL."""
    s = _labelled(sessions(spark, base, ["Weekend", "Revenue"])).where(F.col("Weekend").isNotNull())
    return agg.crosstab(s, _day_type(), "Revenue", [False, True], ["no_purchase", "purchase"], row_name="day_type")


# ---------------------------------------------------------------- efficiency categories


def efficiency_of(s: DataFrame) -> DataFrame:
    return with_efficiency(with_time_shares(s))


def session_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sessions in each efficiency-and-purchase category 0, 1 and 2."""
    e = efficiency_of(sessions(spark, base, ["Administrative_Duration", "Informational_Duration", "ProductRelated_Duration", "Revenue"]))
    counts = e.groupBy(F.col("Session_Category").alias("category")).agg(F.count(F.lit(1)).alias("sessions"))
    dom = agg.domain(spark, "category", [0, 1, 2], dtype="int")
    return agg.reindex(counts, dom, "category", fill={"sessions": 0}).select("category", "sessions")


def category_by_visitor_type(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by efficiency category and visitor type; empty cells NULL."""
    e = efficiency_of(sessions(spark, base, ["Administrative_Duration", "Informational_Duration", "ProductRelated_Duration", "Revenue"] + ["VisitorType"]))
    return agg.crosstab(
        e, "Session_Category", "VisitorType", VISITOR_TYPES, ["returning_visitor", "new_visitor", "other"], row_name="category"
    )


def session_month_order(spark: SparkSession, base: str) -> DataFrame:
    """Each session's month text with its calendar position (unknown spellings NULL)."""
    return sessions(spark, base, ["Month"]).select("session_id", "Month", month_rank("Month").alias("month_rank"))


def session_time_shares(spark: SparkSession, base: str) -> DataFrame:
    """Total time per session and the share spent on each page type."""
    return with_time_shares(sessions(spark, base, ["Administrative_Duration", "Informational_Duration", "ProductRelated_Duration", "Revenue"])).select("session_id", "Total_Duration", "Prop_Admin", "Prop_Info", "Prop_Product")


def session_efficiency_category(spark: SparkSession, base: str) -> DataFrame:
    """Per session: efficiency flag (product share above half) and category 0/1/2."""
    return efficiency_of(sessions(spark, base, ["Administrative_Duration", "Informational_Duration", "ProductRelated_Duration", "Revenue"])).select("session_id", "Efficiency", "Session_Category")
