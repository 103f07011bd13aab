"""Feature preparation: level codes, one-hot columns, scaling, log transform,
alignment of new records to a training feature list.

Fitting a step collects only its parameters (category levels, means,
deviations) on the driver; applying it is a projection with literals, which
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.operators.joins import join_lookup
from shopscope.operators.ordering import rank_rows


def label_encode(df: DataFrame, col: str, out: str, fit_on: DataFrame | None = None) -> DataFrame:
    """0-based codes of ``col`` in alphabetical (binary) order of the levels seen in ``fit_on``.

    The distinct levels are ranked and joined, however many there are; other values get NULL.
    """
    levels = (df if fit_on is None else fit_on).where(F.col(col).isNotNull()).select(col).distinct()
    codes = rank_rows(levels, [F.col(col)], rank_name=out).withColumn(out, F.col(out).cast("int"))
    return join_lookup(df, codes, col, "left").select(*df.columns, out)


def standard_scaling(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (deviation 0 replaced by 1)."""
    row = df.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        m, s = row[c]["m"], row[c]["s"]
        out[c] = (m if m is not None else 0.0, s if s not in (None, 0.0) else 1.0)
    return out


def apply_scaling(df: DataFrame, scaling: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """(x - mean) / deviation with fitted parameters, as literals."""
    for c, (m, s) in scaling.items():
        df = df.withColumn(c + suffix, (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return df


def log1p_or_null(c: str | Column) -> Column:
    """ln(1 + x); NULL, NaN and x <= -1 give NULL."""
    x = F.col(c) if isinstance(c, str) else c
    x = x.cast("double")
    return F.when((~F.isnan(x)) & (x > -1), F.log1p(x))


def one_hot_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Distinct non-NULL levels per column, sorted; each becomes a column of its own."""
    return {c: sorted(r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect()) for c in cols}


def one_hot(df: DataFrame | None, col: str, levels: Sequence) -> list[Column]:
    """Int indicator columns ``<col>_<level>`` (1 where equal, else 0; NULL sets none)."""
    return [F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{col}_{v}") for v in levels]
