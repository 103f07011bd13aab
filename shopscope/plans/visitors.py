"""How visitors come to buy, and how new requests differ from the sessions that the purchase model knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.distribution import distribution_distance
from shopscope.operators.joins import join_dealt
from shopscope.plans.purchase_features import CATEGORICAL, NUMERIC_FEATURES
from shopscope.plans.session_reports import sessions
from shopscope.sources.tables import read_table


def visits_to_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Per buying visitor: visits and product pages up to the first purchase, and when it and the first visit were."""
    visits = sessions(spark, base, ["visitor_id", "session_start", "Revenue", "ProductRelated"])
    visits = visits.select("visitor_id", "ProductRelated", "Revenue", F.struct("session_start", "session_id").alias("at"))
    bought = visits.where("Revenue").groupBy("visitor_id").agg(F.min("at").alias("first"))
    # One visitor may hold a large share of all sessions.
    until = join_dealt(visits, bought, ["visitor_id"], F.xxhash64("at")).where(F.col("at") <= F.col("first"))
    return until.groupBy("visitor_id").agg(
        F.count("*").alias("visits"),
        F.coalesce(F.sum("ProductRelated"), F.lit(0)).alias("product_views"),
        F.min("at.session_start").alias("first_visit"),
        F.min("first.session_id").alias("purchase_session_id"),
        F.min("first.session_start").alias("purchased_at"),
    )


def request_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per model feature: how far the values of score requests lie from those of labelled sessions, and what is missing.

    ``distance`` runs from 0 (alike) to 1: the largest gap between the cumulative shares of a
    numeric feature, or half the summed differences between the shares of each text or flag.
    """
    levels = [*CATEGORICAL, "Weekend"]
    known = sessions(spark, base, [*NUMERIC_FEATURES, *levels, "Revenue"]).where(F.col("Revenue").isNotNull())
    found = distribution_distance(known, read_table(spark, base, "score_requests"), NUMERIC_FEATURES, levels)
    return found.select(F.col("column").alias("feature"), "distance", F.col("left_missing_pct").alias("session_missing_pct"), F.col("right_missing_pct").alias("request_missing_pct"))
