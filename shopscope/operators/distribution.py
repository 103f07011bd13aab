"""Distribution tables: histograms, kernel densities, box statistics, scatter counts
and a robust local-regression trend.  These are the data behind charts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.operators.joins import join_lookup
from shopscope.operators.ordering import cumulative
from shopscope.operators.quantiles import exact_quantile, exact_quantiles
from shopscope.session import ensure_checkpoint_dir

#: Bandwidths from a value at which its Gaussian kernel is 0 in double precision.
KERNEL_REACH = 39
#: Cells per bandwidth in which values are summed up before their kernels are, and the terms of each cell's series:
#: what is left out is below the rounding of doubles, even at the kernel's reach.
KERNEL_CELLS, KERNEL_TERMS = 32, 16


def _bin_index(x: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Bin of x among k equal-width bins from lo to hi, edges lo + i*step, last bin closed.

    A first guess from the scaled offset is moved by one where floating point
    puts x on the wrong side of an edge, so membership follows the edges
    exactly (the same rule NumPy's histogram uses).
    """
    step = (hi - lo) / k
    b0 = F.least(F.floor((x - lo) * (k / (hi - lo))).cast("int"), (k - 1).cast("int"))

    def edge(i: Column) -> Column:
        return F.when(i >= k, hi).otherwise(lo + i * step)

    b1 = F.when(x < edge(b0), b0 - 1).otherwise(b0)
    return F.when((x >= edge(b1 + 1)) & (b1 != k - 1), b1 + 1).otherwise(b1)


def histogram(long: DataFrame, key: str, value: str, bins: int | dict) -> DataFrame:
    """Equal-width histogram of ``value`` per ``key``, empty bins included.

    ``long`` holds (key, value) rows with NULL/NaN already removed.  ``bins`` is
    a number or a per-key mapping.  Bins run from min to max; a constant column
    uses min - 0.5 .. min + 0.5.  Output: key, bin, lower, upper, count.

    The per-key ranges are an aggregate inside the same plan (one row per key,
    broadcast to the counting join), so no statistics travel through the driver.
    """
    x = F.col(value).cast("double")
    stats = long.groupBy(key).agg(F.min(x).alias("_min"), F.max(x).alias("_max"))
    same = F.col("_min") == F.col("_max")
    if isinstance(bins, dict):
        items = []
        for k_, v_ in bins.items():
            items += [F.lit(k_), F.lit(int(v_))]
        k_expr = F.element_at(F.create_map(*items), F.col(key))
    else:
        k_expr = F.lit(int(bins))
    ranges = stats.select(
        key,
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
        k_expr.cast("int").alias("k"),
    )
    counted = (
        long.join(F.broadcast(ranges), key)
        .select(key, _bin_index(x, F.col("lo"), F.col("hi"), F.col("k")).alias("bin"))
        .groupBy(key, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    step = (F.col("hi") - F.col("lo")) / F.col("k")
    grid = ranges.select(key, "lo", "hi", "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin")).select(
        key,
        "bin",
        (F.col("lo") + F.col("bin") * step).alias("lower"),
        F.when(F.col("bin") + 1 == F.col("k"), F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * step).alias("upper"),
    )
    return grid.join(counted, [key, "bin"], "left").na.fill({"count": 0}).select(key, "bin", "lower", "upper", "count")


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bin count of NumPy's 'auto' rule: width min(Sturges, max(Freedman-Diaconis, half square-root))."""
    r = hi - lo
    if n == 0 or r == 0:
        return 1
    sturges = r / (math.log2(n) + 1.0)
    fd = 2.0 * (q3 - q1) / n ** (1.0 / 3.0)
    sqrt_rule = r / (2.0 * math.sqrt(n))
    w = min(sturges, max(fd, sqrt_rule))
    return max(1, int(math.ceil(r / w)))


def histogram_auto(df: DataFrame, col: str) -> DataFrame:
    """Histogram with the automatically chosen number of equal-width bins."""
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double"))).select(F.lit("v").alias("_k"), F.col(col).cast("double").alias("v"))
    q = exact_quantile(vals, "v", [0.25, 0.75])
    if q["n"] == 0:
        return vals.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    k = auto_bin_count(q["n"], q["min"], q["max"], q[0.25], q[0.75])
    return histogram(vals, "_k", "v", k).drop("_k")


def kde(df: DataFrame, col: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of one column, as :func:`kde_by` gives it per group."""
    return kde_by(df.select(F.lit("v").alias("_k"), F.col(col).alias("_v")), "_k", "_v", points, cut).drop("_k")


def box_stats(df: DataFrame, by: str, col: str, whis: float = 1.5) -> DataFrame:
    """Per group: rows, linear quartiles, whiskers at the furthest values within
    whis * IQR of the box, and the number of values outside the whiskers.
    """
    vals = df.where(F.col(col).isNotNull() & F.col(by).isNotNull()).select(by, col)
    quartiles = exact_quantiles(vals, [by], col, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n", "min", "max")
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - whis * iqr, F.col("q3") + whis * iqr
    v = F.col(col)
    out = (
        join_lookup(vals, quartiles, by)
        .groupBy(by, "q1", "median", "q3")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(F.when(v >= lo_f, v)).alias("lower_whisker"),
            F.max(F.when(v <= hi_f, v)).alias("upper_whisker"),
            # Values beyond the fences are exactly the values beyond the whiskers.
            F.count_if((v < lo_f) | (v > hi_f)).alias("outliers"),
        )
    )
    return out.select(by, "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def point_cells(long: DataFrame, key: str, x: str, y: str, bins: int = 30) -> DataFrame:
    """Scatter data of bounded size: rows per cell of a grid with ``bins`` equal-width bins on each axis.

    Axes run from the smallest to the largest value of each ``key``, as in ``histogram``.  Only cells
    with rows are listed: key, x_bin, y_bin, their lower edges, rows.
    """
    ranges = long.groupBy(key).agg(*(f(c).alias(f"_{name}_{c}") for c in (x, y) for name, f in (("lo", F.min), ("hi", F.max))))

    def axis(c: str) -> tuple[Column, Column]:
        same = F.when(F.col(f"_lo_{c}") == F.col(f"_hi_{c}"), 0.5).otherwise(0.0)
        return F.col(f"_lo_{c}") - same, F.col(f"_hi_{c}") + same

    cells = join_lookup(long, ranges, key)
    edges = []
    for c, name in ((x, "x"), (y, "y")):
        lo, hi = axis(c)
        cells = cells.withColumn(f"{name}_bin", _bin_index(F.col(c), lo, hi, F.lit(bins)).cast("int"))
        edges.append((lo + F.col(f"{name}_bin") * (hi - lo) / bins).alias(f"{name}_lower"))
    counted = cells.select(key, "x_bin", "y_bin", *edges).groupBy(key, "x_bin", "y_bin").agg(F.min("x_lower").alias("x_lower"), F.min("y_lower").alias("y_lower"), F.count("*").alias("rows"))
    return counted


def distribution_distance(left: DataFrame, right: DataFrame, numeric: Sequence[str], levels: Sequence[str]) -> DataFrame:
    """How far the values of each column lie apart in two tables: ``column``, ``distance``, and the percentage missing on each side.

    Numeric columns: the largest difference between the shares of values up to any x.  ``levels``: half
    the summed differences between the shares of each value.  NULL and NaN are missing.  The
    distance is NULL where a side has no value, a percentage where it has no row.
    """
    spark = left.sparkSession

    def long(df: DataFrame, side: str) -> DataFrame:
        columns = [(c, F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(None)) for c in numeric] + [(c, F.lit(None), F.col(c)) for c in levels]
        values = [F.struct(F.lit(c).alias("column"), v.cast("double").alias("value"), t.cast("string").alias("level")) for c, v, t in columns]
        counted = df.select(F.inline(F.array(*values))).groupBy("column", "value", "level").agg(F.count("*").alias(side))
        return counted.withColumn("right" if side == "left" else "left", F.lit(0).cast("long"))

    counts = long(left, "left").unionByName(long(right, "right")).groupBy("column", "value", "level").agg(F.sum("left").alias("left"), F.sum("right").alias("right"))
    some = F.col("value").isNotNull() | F.col("level").isNotNull()
    sides = ("left", "right")
    totals = counts.groupBy("column").agg(*(F.sum(s).alias(f"{s}_rows") for s in sides), *(F.sum(F.when(some, F.col(s)).otherwise(0)).alias(f"{s}_values") for s in sides))
    run = cumulative(counts.where(F.col("value").isNotNull()), ["column"], ["value"], sums={f"{s}_upto": F.col(s) for s in sides})
    gaps = run.select("column", "left_upto", "right_upto").join(F.broadcast(totals), "column")  # one row per column of a table
    gaps = gaps.groupBy("column").agg(F.max(F.abs(F.try_divide("left_upto", "left_values") - F.try_divide("right_upto", "right_values"))).alias("distance"))
    shares = counts.where(F.col("level").isNotNull()).join(F.broadcast(totals), "column")
    shares = shares.groupBy("column").agg((F.sum(F.abs(F.try_divide("left", "left_values") - F.try_divide("right", "right_values"))) / 2).alias("distance"))
    names = spark.createDataFrame([(c,) for c in (*numeric, *levels)], "column string")
    missing = [(100 * F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows"))).alias(f"{s}_missing_pct") for s in sides]
    return names.join(totals, "column", "left").join(gaps.union(shares), "column", "left").select("column", "distance", *missing)


def kde_by(long: DataFrame, key: str, value: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group of a (key, value) table on an even grid.

    The bandwidth is s * n^(-1/5) (Scott's factor), and the grid reaches ``cut`` bandwidths beyond
    the values.  Values are summed up in narrow cells first (:func:`kernel_cells`), and each cell adds to
    the grid points near it: a kernel 39 bandwidths away is 0 in double precision.  Groups without
    spread have no density.
    """
    x = F.col(value).cast("double")
    vals = long.where(x.isNotNull() & ~F.isnan(x)).select(key, x.alias("v"))
    stats = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    stats = stats.where((F.col("n") > 1) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("a", F.col("lo") - F.lit(cut) * F.col("h")).withColumn(
        "step", (F.col("hi") + F.lit(cut) * F.col("h") - F.col("a")) / F.lit(points - 1)
    )
    ensure_checkpoint_dir(long.sparkSession)
    params = stats.select(key, "n", "h", "a", "step").checkpoint()
    reach, center = KERNEL_REACH * F.col("h"), F.col("a") + F.col("cell") * F.col("h") / KERNEL_CELLS
    low = F.greatest(F.lit(0), F.floor((center - reach - F.col("a")) / F.col("step")))
    high = F.least(F.lit(points - 1), F.ceil((center + reach - F.col("a")) / F.col("step")))
    grid = params.select(key, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "a", "step")
    grid_x = F.col("a") + F.col("point") * F.col("step")
    # Bandwidths from the cell's centre to the grid point.
    away = F.col("point") * F.col("step") / F.col("h") - F.col("cell") / KERNEL_CELLS
    terms = [f"m{i}" for i in range(KERNEL_TERMS)]
    series = reduce(lambda total, term: total * F.col("t") + F.col(term), reversed(terms), F.lit(0.0))
    contrib = (
        kernel_cells(vals, params, key)
        .join(F.broadcast(params), key)
        .select(key, "n", "h", "step", "cell", *terms, F.explode(F.sequence(low, high)).alias("point"))
        .select(key, "point", "n", "h", *terms, away.alias("t"))
        .select(key, "point", (F.exp(-0.5 * F.col("t") * F.col("t")) * series / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("c"))
    )
    dens = contrib.groupBy(key, "point").agg(F.sum("c").alias("density"))
    # Grid points far from every value have density 0.
    density = F.coalesce("density", F.lit(0.0)).alias("density")
    return grid.join(dens, [key, "point"], "left").select(key, F.col("point").cast("int").alias("point"), grid_x.alias("x"), density)


def kernel_cells(vals: DataFrame, params: DataFrame, key: str) -> DataFrame:
    """The values ``v`` of each group as one row per ``cell``, a stretch of 1 / ``KERNEL_CELLS`` bandwidths.

    With d a value's distance from its cell's centre in bandwidths, a kernel t bandwidths from the centre is
    exp(-t^2 / 2) * exp(-d^2 / 2) * exp(t * d).  The columns ``m0``, ``m1``, ... are the sums of exp(-d^2 / 2) * d^i / i!,
    so they give the sum of the kernels at any t (a fast Gauss transform).
    """
    at = (F.col("v") - F.col("a")) / F.col("h")
    placed = vals.join(F.broadcast(params), key).select(key, at.alias("at"), F.round(at * KERNEL_CELLS).cast("long").alias("cell"))
    moved = placed.select(key, "cell", (F.col("at") - F.col("cell") / KERNEL_CELLS).alias("d"))
    weighted = moved.select(key, "cell", "d", F.exp(-0.5 * F.col("d") * F.col("d")).alias("e"))
    sums = [F.sum(reduce(lambda x, _: x * F.col("d"), range(i), F.col("e"))) / math.factorial(i) for i in range(KERNEL_TERMS)]
    return weighted.groupBy(key, "cell").agg(*(total.alias(f"m{i}") for i, total in enumerate(sums)))
