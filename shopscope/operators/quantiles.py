"""Exact and approximate quantiles of very large columns.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, which does not survive a column of billions of distinct doubles.  Here
a sketch of each group gives cuts just below and above every quantile.  The
rows between two cuts are counted, which tells exactly which stretches hold
the wanted ranks, and only the values of those stretches are sorted, one row per
distinct value.  A poor cut makes a stretch longer, never a result wrong.  No
task holds a group, and the groups stay in a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.operators.joins import BROADCAST_ROWS
from shopscope.operators.ordering import cumulative
from shopscope.session import ensure_checkpoint_dir

#: A cut of the sketch misses its rank by at most one in so many rows; cuts lie twice as far from their quantile.
ACCURACY = 1000


def wanted_values(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float], count_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The groups with ``n``, ``min`` and ``max``, and the values of the stretches that hold the quantiles' ranks.

    A value ``_v`` comes once per group with its rows ``_c`` and the rows ``_before`` its stretch ``_cell``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(group_cols)
    rows = df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).cast("double").alias("_v"), (F.col(count_col) if count_col else F.lit(1)).alias("_c"))
    near = sorted({min(max(p + side * 2 / ACCURACY, 0.0), 1.0) for p in probs for side in (-1, 1)})
    cuts = F.percentile_approx("_v", near, ACCURACY).alias("_cuts")
    groups = rows.groupBy(*keys).agg(F.sum("_c").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"), cuts).checkpoint()
    # The groups are counted once for all joins with them and with their few stretches.
    small = groups.limit(BROADCAST_ROWS + 1).count() * 2 * len(probs) <= BROADCAST_ROWS
    groups = groups.hint("broadcast") if small else groups
    # A cut is a stretch of its own, so a value that many rows share is never sorted with others.
    cell = sum(((F.col("_v") > F.col("_cuts")[i]).cast("int") + (F.col("_v") >= F.col("_cuts")[i]).cast("int") for i in range(len(near))), F.lit(0))
    placed = rows.join(groups.select(*keys, "_cuts"), keys).select(*keys, "_v", "_c", cell.alias("_cell"))
    cells = placed.groupBy(*keys, "_cell").agg(F.sum("_c").alias("_in")).join(groups.select(*keys, "n"), keys)
    upto = F.sum("_in").over(Window.partitionBy(*keys).orderBy("_cell"))
    cells = cells.withColumn("_before", upto - F.col("_in"))
    holds = [(F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_in")) for p in probs for rank in _ranks(p)]
    wanted = cells.where(F.greatest(*holds, F.lit(False))).select(*keys, "_cell", "_before").checkpoint()
    values = placed.join(wanted.hint("broadcast") if small else wanted, [*keys, "_cell"]).groupBy(*keys, "_cell", "_before", "_v").agg(F.sum("_c").alias("_c"))
    return groups.drop("_cuts"), values


def _ranks(p: float) -> tuple[Column, Column]:
    """The 0-based ranks on both sides of position p*(n-1)."""
    low = F.floor(F.lit(float(p)) * (F.col("n") - 1))
    return low, F.least(low + 1, F.col("n") - 1)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float], count_col: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles (position p*(n-1)) of non-NULL values per group.

    One row per group with all its group columns set: these, ``n``, ``min``, ``max`` and a
    column for each name in ``probs``.  No values give no rows.  With ``count_col`` a row stands
    for that many equal ones, at least one.
    """
    keys = list(group_cols) or ["_all"]
    groups, values = wanted_values(df if group_cols else df.withColumn("_all", F.lit(0)), keys, value_col, list(probs.values()), count_col)
    run = cumulative(values, [*keys, "_cell"], ["_v"], sums={"_upto": F.col("_c")}).join(groups, keys)
    end = F.col("_before") + F.col("_upto")

    def value_at(rank: Column) -> Column:
        return F.max(F.when((end - F.col("_c") <= rank) & (rank < end), F.col("_v")))

    ranks = [value_at(rank).alias(f"_{side}_{name}") for name, p in probs.items() for side, rank in zip(("low", "high"), _ranks(p), strict=True)]
    found = run.groupBy(*keys, "n", "min", "max").agg(*ranks)

    def between(name: str, p: float) -> Column:
        low, high, at = F.col(f"_low_{name}"), F.col(f"_high_{name}"), F.lit(float(p)) * (F.col("n") - 1)
        part = at - F.floor(at)
        return F.when(part == 0, low).otherwise(low + (high - low) * part).alias(name)

    return found.select(*group_cols, "n", "min", "max", *[between(name, p) for name, p in probs.items()])


def exact_quantile(df: DataFrame, value_col: str, probs: Sequence[float]) -> dict:
    """Quantiles of a whole column: ``{"n": n, "min": .., "max": .., p: value, ...}``; no values give ``{"n": 0}``."""
    names = {f"q{i}": p for i, p in enumerate(probs)}
    row = exact_quantiles(df, [], value_col, names).first()
    if row is None:
        return {"n": 0}
    return {"n": row["n"], "min": row["min"], "max": row["max"]} | {p: row[name] for name, p in names.items()}


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per column: approximate quantiles from a mergeable sketch.

    ``percentile_approx`` returns values of the column whose rank error is at
    most ``n / accuracy``; the sketch has fixed size, so it scales to any table.
    """
    aggs = [F.percentile_approx(F.col(c), list(probs), accuracy).alias(c) for c in cols]
    return df.agg(*aggs)
