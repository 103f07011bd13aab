"""Robust locally weighted regression (LOWESS) of y on x.

At each distinct x0 the fit uses the r = max(2, floor(frac * n)) rows nearest
in x, with tricube weights (1 - (d/h)^3)^3 where h is the r-th smallest
distance, times robustness weights, and fits a weighted straight line.  After
each fit the robustness weights become bisquare weights of the residuals
scaled by six times their median absolute value.

The tricube weight depends on x alone, so every local fit needs only two sums
per distinct x (sum of robustness weights and of weight * y).  Those sums are
one grouped aggregate per iteration, sent to all tasks; each task fits the lines
of some x, and the fits are joined back on x.  The median of the absolute
residuals is the distributed exact quantile.  Since every task holds the sums,
more than ``MAX_DISTINCT_X`` distinct x are refused: round x first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.operators.joins import join_lookup
from shopscope.operators.quantiles import exact_quantile
from shopscope.session import ensure_checkpoint_dir

#: Four numbers of each distinct x are sent to every task: 32 MB at most.
MAX_DISTINCT_X = 1_000_000


def _local_fits(targets: np.ndarray, xs: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray, r: int) -> np.ndarray:
    """Weighted line fits at the targets from the weight sums a and weighted-y sums b of each distinct x.

    ``counts`` holds the rows per distinct x; h is the r-th smallest distance over rows.
    """
    fits = np.empty(len(targets))
    for i, x0 in enumerate(targets):
        d = np.abs(xs - x0)
        order = np.argsort(d, kind="stable")
        cum = np.cumsum(counts[order])
        h = d[order][np.searchsorted(cum, r)]
        if h > 0:
            t = np.clip(d / h, 0.0, 1.0)
            tri = (1.0 - t**3) ** 3
        else:
            tri = (d == 0).astype(float)
        w = tri * a
        wy = tri * b
        s0, s1, s2 = w.sum(), (w * xs).sum(), (w * xs * xs).sum()
        sy, sxy = wy.sum(), (wy * xs).sum()
        if s0 <= 0:
            fits[i] = np.nan
            continue
        den = s0 * s2 - s1 * s1
        if abs(den) <= 1e-12 * max(1.0, s0 * s2):
            fits[i] = sy / s0
        else:
            slope = (s0 * sxy - s1 * sy) / den
            fits[i] = (sy - slope * s1) / s0 + slope * x0
    return fits


def _fitted(points: DataFrame, frac: float) -> DataFrame:
    """The local fit at each distinct ``x`` of ``points`` (``x``, ``y`` and robustness weight ``w``)."""
    spark = points.sparkSession
    sums = points.groupBy("x").agg(F.count("*").cast("double").alias("c"), F.sum("w").alias("a"), F.sum(F.col("w") * F.col("y")).alias("b"))
    table = sums.limit(MAX_DISTINCT_X + 1).toPandas().sort_values("x")
    if len(table) > MAX_DISTINCT_X:
        raise ValueError(f"more than {MAX_DISTINCT_X} distinct x values")
    n = int(table["c"].sum())
    nearest = min(n, max(2, int(np.floor(frac * n))))
    shared = spark.sparkContext.broadcast(tuple(table[name].to_numpy(float) for name in ("x", "c", "a", "b")))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            xs = shared.value[0][rows["id"].to_numpy()]
            yield pd.DataFrame({"x": xs, "fitted": _local_fits(xs, *shared.value, nearest)})

    return spark.range(len(table)).mapInPandas(fit, "x double, fitted double")


def lowess_trend(df: DataFrame, x: str, y: str, frac: float = 2.0 / 3.0, iterations: int = 3) -> DataFrame:
    """Fitted LOWESS value at each distinct x: columns x, fitted.  Rows with a NULL x or y are left out."""
    ensure_checkpoint_dir(df.sparkSession)
    points = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    points = points.checkpoint(eager=True)
    weighted = points.withColumn("w", F.lit(1.0))
    for _ in range(iterations):
        fits = _fitted(weighted, frac).checkpoint(eager=True)
        residuals = join_lookup(points, fits, "x").select("x", "y", (F.col("y") - F.col("fitted")).alias("e"))
        middle = exact_quantile(residuals.select(F.abs("e").alias("e")), "e", [0.5]).get(0.5)
        if not middle:
            return fits.select("x", F.nanvl("fitted", F.lit(None)).alias("fitted"))
        scaled = F.col("e") / F.lit(6.0 * middle)
        weighted = residuals.withColumn("w", F.when(F.abs(scaled) < 1.0, F.pow(1.0 - scaled * scaled, 2)).otherwise(0.0))
    return _fitted(weighted, frac).select("x", F.nanvl("fitted", F.lit(None)).alias("fitted"))
