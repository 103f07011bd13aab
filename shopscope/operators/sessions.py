"""Session preparation: the clean session table every session job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.columns import DURATIONS, flag_above, nan_to_null, nan_to_null_all, safe_div


def clean_sessions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per session_id with NaN turned into NULL, keeping ``session_id`` and ``columns``.

    A session exported twice arrives as two identical rows, so the distinct
    rows of the needed columns are exactly one row per session.  That is a
    hash aggregate keyed on those columns (partial on the map side, then one
    shuffle), and the scan reads only those columns.  Skewed visitors do not
    matter here: a copy adds at most one row to a key.
    """
    src = raw if columns is None else raw.select("session_id", *[c for c in columns if c != "session_id"])
    return nan_to_null_all(src).distinct()


def total_duration(prefix: str = "") -> F.Column:
    """Sum of the three durations; NULL when any is NULL (NaN already NULL); -1 added as is."""
    a, i, p = (F.col(prefix + c) for c in DURATIONS)
    return a + i + p


def with_time_shares(df: DataFrame) -> DataFrame:
    """Add Total_Duration and the three shares; a share is NULL when the total is 0 or NULL."""
    total = F.col("Total_Duration")
    return (
        df.withColumn("Total_Duration", total_duration())
        .withColumn("Prop_Admin", safe_div(nan_to_null("Administrative_Duration"), total))
        .withColumn("Prop_Info", safe_div(nan_to_null("Informational_Duration"), total))
        .withColumn("Prop_Product", safe_div(nan_to_null("ProductRelated_Duration"), total))
    )


def with_efficiency(df: DataFrame, share: str = "Prop_Product", threshold: float = 0.5) -> DataFrame:
    """Efficiency 1 when the product share is strictly above 0.5; category 2/1/0 with purchase."""
    eff = flag_above(share, threshold)
    rev = F.col("Revenue")
    cat = F.when((eff == 1) & (rev == F.lit(True)), F.lit(2)).when((eff == 1) & (rev == F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn("Efficiency", eff).withColumn("Session_Category", cat)
