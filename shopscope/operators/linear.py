"""Least squares and evaluation of numeric predictions.

Ordinary least squares with intercept is solved from the normal equations:
one aggregate gives X'X and X'y (p+1 square sums and p+1 cross sums,
partial on the map side), and the small system is solved on the driver.
Cross-validation reuses per-fold sums, so all k fits cost one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _design(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(c).cast("double") for c in features]


def normal_sums(df: DataFrame, features: Sequence[str], y: str, by: str | None = None) -> list:
    """Sums of x_i*x_j and x_i*y (x_0 = 1), optionally per group."""
    xs = _design(features)
    yy = F.col(y).cast("double")
    p = len(xs)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * yy).alias(f"xy_{i}"))
    src = df.where(yy.isNotNull())
    for c in features:
        src = src.where(F.col(c).isNotNull())
    if by is None:
        return [src.agg(*aggs).first()]
    return src.groupBy(by).agg(*aggs).collect()


def _system(row, p: int):
    a = np.zeros((p, p))
    b = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            a[i, j] = a[j, i] = row[f"xx_{i}_{j}"] or 0.0
        b[i] = row[f"xy_{i}"] or 0.0
    return a, b


def solve_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the normal equations (exact when X has full rank)."""
    return np.linalg.lstsq(a, b, rcond=None)[0]


def fit_least_squares(df: DataFrame, features: Sequence[str], y: str) -> list[float]:
    """Coefficients [intercept, b_1, ..., b_p] of y on the features."""
    p = len(features) + 1
    a, b = _system(normal_sums(df, features, y)[0], p)
    return [float(v) for v in solve_least_squares(a, b)]


def predict_linear(coef: Sequence[float], features: Sequence[str]) -> Column:
    expr = F.lit(float(coef[0]))
    for c, w in zip(features, coef[1:]):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr


def cross_validated_fits(df: DataFrame, features: Sequence[str], y: str, fold: str) -> dict:
    """Per fold f: coefficients fitted on all other folds, from one grouped pass."""
    p = len(features) + 1
    per_fold = {r[fold]: _system(r, p) for r in normal_sums(df, features, y, by=fold)}
    total_a = sum(a for a, _ in per_fold.values())
    total_b = sum(b for _, b in per_fold.values())
    return {f: [float(v) for v in solve_least_squares(total_a - a, total_b - b)] for f, (a, b) in per_fold.items()}


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """mse, mae and r2 = 1 - mse / population variance of the actual values (NULL if 0)."""
    e = F.col(actual) - F.col(predicted)
    one = df.agg(
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(actual).alias("_var"),
    )
    return one.select("mse", "mae", F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"))
