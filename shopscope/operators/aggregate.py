"""Grouped counts, rates, shares and cross tables.

All operators aggregate with one ``groupBy`` (partial aggregation on the map
side, then a shuffle of one row per key and partition).  Fixed domains such as
the twelve months are tiny literal tables joined to the aggregate, so the
result always lists every level, in a known order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def domain(spark: SparkSession, name: str, levels: Sequence, rank_name: str | None = None, dtype: str = "string") -> DataFrame:
    """A literal table of levels (and their 1-based rank), for reindexing aggregates."""
    rows = [(v, i + 1) for i, v in enumerate(levels)]
    rank = rank_name or f"_{name}_rank"
    return spark.createDataFrame(rows, f"`{name}` {dtype}, `{rank}` int")


def reindex(agg: DataFrame, dom: DataFrame, key: str, fill: dict | None = None) -> DataFrame:
    """Exactly the domain's keys, in domain order; absent keys get NULL or ``fill``."""
    out = dom.join(agg, on=key, how="left")
    if fill:
        out = out.na.fill(fill)
    return out


def count_and_flag(flag: str | Column, count_name: str = "sessions", flag_name: str = "purchases") -> list[Column]:
    flag_col = F.col(flag) if isinstance(flag, str) else flag
    return [F.count(F.lit(1)).alias(count_name), F.count_if(flag_col).alias(flag_name)]


def conversion_rate(df: DataFrame, by: str | Column, flag: str = "Revenue", by_name: str | None = None) -> DataFrame:
    """Per group: rows, rows with the flag true, and 100 * share flagged.

    Rows with a NULL flag or a NULL group key are left out.
    """
    key = F.col(by) if isinstance(by, str) else by
    name = by_name or (by if isinstance(by, str) else "group")
    return (
        df.where(F.col(flag).isNotNull() & key.isNotNull())
        .groupBy(key.alias(name))
        .agg(*count_and_flag(flag))
        .withColumn("rate", F.lit(100.0) * F.col("purchases") / F.col("sessions"))
    )


def value_counts(df: DataFrame, key: str, count_name: str = "sessions", where: Column | None = None) -> DataFrame:
    """Count of rows per non-NULL key value."""
    src = df if where is None else df.where(where)
    return src.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def with_share(agg: DataFrame, count_col: str, share_name: str = "share_pct") -> DataFrame:
    """Add 100 * count / total over the aggregate (a small table: one row per key)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return agg.withColumn(share_name, F.lit(100.0) * F.col(count_col) / total)


def with_rank(agg: DataFrame, count_col: str, tie_col: str, rank_name: str = "rank") -> DataFrame:
    """1-based rank by count descending, ties by the key ascending (on a small aggregate)."""
    w = Window.orderBy(F.col(count_col).desc(), F.col(tie_col).asc())
    return agg.withColumn(rank_name, F.row_number().over(w))


def crosstab(df: DataFrame, row: str | Column, col: str, values: Sequence, names: Sequence[str], row_name: str | None = None) -> DataFrame:
    """Counts of rows by ``row`` and the listed values of ``col``; empty cells NULL.

    The column values are explicit (a pivot written as conditional sums in one
    aggregate), which avoids a discovery job and fixes the output schema.
    """
    key = F.col(row) if isinstance(row, str) else row
    name = row_name or (row if isinstance(row, str) else "row")
    cells = [F.sum(F.when(F.col(col) == F.lit(v), F.lit(1))).alias(n) for v, n in zip(values, names)]
    return df.groupBy(key.alias(name)).agg(*cells)


def unpivot_totals(df: DataFrame, cols: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """One row of totals turned into (name, value) rows."""
    return df.unpivot([], list(cols), name_col, value_col)
