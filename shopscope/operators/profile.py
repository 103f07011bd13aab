"""Table profiles: schema, missing values, summary statistics, moments, correlations.

Every profile is one pass over all columns (never a job per column), and the
one-row result is turned into long form, so the output has a fixed schema
whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.functions.columns import is_missing
from shopscope.operators.quantiles import exact_quantiles
from shopscope.session import ensure_checkpoint_dir


def _long(one_row: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one aggregate row into several rows given per-row expressions."""
    structs = [F.struct(*[e.alias(n) for e, n in zip(r, names)]) for r in rows]
    return one_row.select(F.inline(F.array(*structs)))


def numeric_value(c: str, dtype: T.DataType) -> Column:
    """A numeric column as double, booleans as 0/1, NaN as NULL."""
    x = F.col(c)
    if isinstance(dtype, T.BooleanType):
        x = x.cast("int")
    x = x.cast("double")
    return F.when(~F.isnan(x), x)


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, type name and count of non-missing values."""
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        [F.lit(f.name), F.lit(i + 1), F.lit(f.dataType.simpleString()), F.col(f"c{i}")]
        for i, f in enumerate(fields)
    ]
    return _long(counts, rows, ["column_name", "position", "data_type", "non_null"])


def missing_counts(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """Per column: number of rows where it is NULL (or NaN when ``nan_is_missing``)."""
    fields = df.schema.fields

    def miss(f):
        return is_missing(f.name, f.dataType) if nan_is_missing else F.col(f.name).isNull()

    counts = df.agg(*[F.count_if(miss(f)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [[F.lit(f.name), F.col(f"c{i}")] for i, f in enumerate(fields)]
    return _long(counts, rows, ["column_name", "missing"])


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, linear quartiles and max of each column.

    Moments come from one aggregate; the quartiles from
    :mod:`shopscope.operators.quantiles`, for all columns at once over the
    unpivoted values.  The values are stored first, as they are read several times.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.select(*[numeric_value(c, types[c]).alias(c) for c in cols]).checkpoint()
    long = vals.unpivot([], list(cols), "column_name", "v").where(F.col("v").isNotNull())
    quartiles = exact_quantiles(long, ["column_name"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n", "min", "max")
    moments = vals.agg(
        *[
            F.struct(
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).alias(c)
            for c in cols
        ]
    )
    mrows = [[F.lit(c), F.col(f"`{c}`.count"), F.col(f"`{c}`.mean"), F.col(f"`{c}`.std"), F.col(f"`{c}`.min"), F.col(f"`{c}`.max")] for c in cols]
    mlong = _long(moments, mrows, ["column_name", "count", "mean", "std", "min", "max"])
    out = mlong.join(quartiles, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def skew_kurtosis(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per column (as pandas computes them).

    Spark's ``skewness`` and ``kurtosis`` are the uncorrected g1 and g2; the
    sample corrections are applied to them.  A constant column gives 0 for both;
    skewness needs 3 values and kurtosis 4.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    vals = df.select(*[numeric_value(c, types[c]).alias(c) for c in cols])
    one = vals.agg(
        *[
            F.struct(
                F.count(c).cast("double").alias("n"),
                F.var_pop(c).alias("m2"),
                F.skewness(c).alias("g1"),
                F.kurtosis(c).alias("g2"),
            ).alias(c)
            for c in cols
        ]
    )
    rows = []
    for c in cols:
        n, m2, g1, g2 = (F.col(f"`{c}`.{k}") for k in ("n", "m2", "g1", "g2"))
        skew = F.when(n < 3, F.lit(None)).when(m2 == 0, F.lit(0.0)).otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
        kurt = (
            F.when(n < 4, F.lit(None))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
        )
        rows.append([F.lit(c), skew.cast("double"), kurt.cast("double")])
    return _long(one, rows, ["column_name", "skewness", "kurtosis"])


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, np.ndarray]:
    """Pairwise-complete sums for every column pair, from one pass over the rows.

    Values are centred on their column means first (one small aggregate), which
    keeps the sums well conditioned.  Each task reduces its Arrow batches with
    NumPy matrix products to 4 * p * p numbers; a grouped sum (partial on the
    map side) adds the tasks up.  Returns p x p matrices: ``n`` (rows where both
    are present), ``s`` (sum of a where b is present), ``ss`` (sum of a^2 where
    b is present) and ``sp`` (sum of a * b).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = [f"x{i}" for i in range(len(cols))]
    vals = df.select(*[numeric_value(c, types[c]).alias(n) for c, n in zip(cols, names)])
    row = vals.agg(*[F.avg(n).alias(n) for n in names]).first()
    means = np.array([row[n] if row[n] is not None else 0.0 for n in names])
    p = len(cols)

    def partial(batches):
        acc = np.zeros((4, p, p))
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            xc = np.where(present, x - means, 0.0)
            m = present.astype(float)
            acc[0] += m.T @ m
            acc[1] += xc.T @ m
            acc[2] += (xc * xc).T @ m
            acc[3] += xc.T @ xc
        yield pd.DataFrame({"idx": np.arange(4 * p * p, dtype=np.int32), "v": acc.ravel()})

    sums = vals.mapInPandas(partial, "idx int, v double").groupBy("idx").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros(4 * p * p)
    for r in sums:
        flat[r["idx"]] = r["v"]
    acc = flat.reshape(4, p, p)
    return {"n": acc[0], "s": acc[1], "ss": acc[2], "sp": acc[3]}


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, in long form.

    Each pair uses the rows where both are present; r is NULL with fewer than
    two such rows or a column that is constant there.  Booleans count as 0/1
    and NaN as missing.
    """
    mom = pairwise_moments(df, cols)
    n, s, ss, sp = mom["n"], mom["s"], mom["ss"], mom["sp"]
    rows = []
    p = len(cols)
    for i in range(p):
        for j in range(p):
            k = n[i, j]
            r = None
            if k >= 2:
                sa, sb = s[i, j], s[j, i]
                va = ss[i, j] - sa * sa / k
                vb = ss[j, i] - sb * sb / k
                tol_a = 1e-12 * (ss[i, j] + sa * sa / k)
                tol_b = 1e-12 * (ss[j, i] + sb * sb / k)
                if va > tol_a and vb > tol_b:
                    r = float((sp[i, j] - sa * sb / k) / np.sqrt(va * vb))
            rows.append((cols[i], cols[j], r))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, correlation double")
