"""Global order without a single-task window.

A window ordered over a whole table (or partitioned only by a binary label)
sorts everything in one task.  Here rows are cut into ranges of the full sort
key (which ends in a unique id, so even a value held by a third of the rows
is split across ranges), numbered inside each range with an ordinary window,
and shifted by the sizes of the preceding ranges, a table with one row per group
and range.

The range of each row is stored with it in the shared checkpoint folder before
anything else uses it, so every branch of the plan, and every retried task,
agrees on it.  Ranks, running sums, contiguous folds and hash-ordered splits
are built on this.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.operators.joins import join_lookup
from shopscope.session import ensure_checkpoint_dir

_B = "_range"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _spec(order_cols) -> list[tuple[Column, bool]]:
    """Order keys as (expression, ascending); a bare column or name is ascending."""
    out = []
    for c in order_cols:
        if isinstance(c, tuple):
            out.append((_col(c[0]), bool(c[1])))
        else:
            out.append((_col(c), True))
    return out


def cumulative(
    df: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence,
    sums: dict[str, Column] | None = None,
    rank_name: str = "_rank",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 0-based rank within ``part_cols`` by ``order_cols`` and inclusive running sums.

    ``order_cols`` are columns (ascending) or (column, ascending) pairs; they
    must make the order total (end with a unique key), so the result does not
    depend on partitioning.  ``sums`` maps output names to expressions summed
    in that order.
    """
    spark = df.sparkSession
    sums = dict(sums or {})
    order = [k.asc() if asc else k.desc() for k, asc in _spec(order_cols)]
    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    ensure_checkpoint_dir(spark)
    count = [ranges] if ranges else []
    ranged = staged.repartitionByRange(*count, *[F.col(c) for c in part_cols], *order)
    staged = ranged.withColumn(_B, F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy(*[F.col(c) for c in part_cols], F.col(_B)).orderBy(*order)
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_rn", F.row_number().over(w))
    for name in sums:
        local = local.withColumn(f"_c_{name}", F.sum(f"_v_{name}").over(wr))
    totals = staged.groupBy(*part_cols, _B).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    )
    before = Window.partitionBy(*[F.col(c) for c in part_cols]).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part_cols,
        _B,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    out = local.join(offsets, [*part_cols, _B])
    out = out.withColumn(rank_name, F.col("_o_n") + F.col("_rn") - 1)
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_c_{name}"))
    drop = [_B, "_rn", "_o_n"] + [f"_{p}_{name}" for name in sums for p in ("v", "c", "o")]
    return out.drop(*drop)


def rank_rows(df: DataFrame, order_cols: Sequence[Column | str], part_cols: Sequence[str] = (), rank_name: str = "rank") -> DataFrame:
    """0-based position of each row in the given total order (within ``part_cols``)."""
    return cumulative(df, part_cols, order_cols, rank_name=rank_name)


def contiguous_folds(df: DataFrame, order_cols: Sequence[Column | str], k: int, part_cols: Sequence[str] = (), fold_name: str = "fold") -> DataFrame:
    """Unshuffled folds: the first n mod k folds get floor(n/k) + 1 rows, in order.

    With ``part_cols`` the folds are made within each group (stratified folds).
    """
    ranked = rank_rows(df, order_cols, part_cols, rank_name="_pos")
    if part_cols:
        counts = df.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("_gn"))
        ranked = join_lookup(ranked, counts, list(part_cols))
    else:
        ranked = ranked.withColumn("_gn", F.lit(df.count()))
    q = F.floor(F.col("_gn") / k)
    r = F.col("_gn") - q * k
    big = r * (q + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1))).otherwise(r + F.floor((F.col("_pos") - big) / q))
    return ranked.withColumn(fold_name, fold.cast("int")).drop("_pos", "_gn")


def seeded_key(seed: int, id_col: str) -> Column:
    """A reproducible pseudo-random sort key that depends only on the seed and the id."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def holdout_rows(n: int, test_share: float) -> int:
    """Rows in the test part: ceil(test_share * n), computed exactly (no float rounding)."""
    return int(math.ceil(Fraction(str(test_share)) * n))


def stratified_quotas(class_counts: dict, test_share: float) -> dict:
    """Test rows per class: floor shares, then the remaining rows to the largest fractions.

    Ties between equal fractions go to the class that sorts first (false before true).
    """
    n = sum(class_counts.values())
    t = Fraction(str(test_share)) * n
    total = holdout_rows(n, test_share)
    base = {c: int(math.floor(t * m / n)) for c, m in class_counts.items()}
    rest = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(t * class_counts[c] / n - base[c]), (c is None, c)))
    for c in order[:rest]:
        base[c] += 1
    return base


def hash_split(df: DataFrame, id_col: str, test_share: float, seed: int = 42, label: str | None = None, part_name: str = "part") -> DataFrame:
    """Reproducible train/test split: ``ceil(test_share * n)`` test rows (per class when
    ``label`` is given, by the largest-remainder quota), chosen as the smallest seeded
    hash keys.  Membership depends only on the id and the seed.
    """
    key = seeded_key(seed, id_col)
    if label is None:
        n = df.count()
        t = holdout_rows(n, test_share)
        ranked = rank_rows(df, [key, F.col(id_col)], rank_name="_pos")
        return ranked.withColumn(part_name, F.when(F.col("_pos") < t, "test").otherwise("train")).drop("_pos")
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = stratified_quotas(counts, test_share)
    spark = df.sparkSession
    ltype = df.schema[label].dataType.simpleString()
    qdf = spark.createDataFrame(list(quotas.items()), f"`{label}` {ltype}, _quota long")
    ranked = rank_rows(df, [key, F.col(id_col)], part_cols=[label], rank_name="_pos")
    ranked = ranked.join(F.broadcast(qdf), label)
    return ranked.withColumn(part_name, F.when(F.col("_pos") < F.col("_quota"), "test").otherwise("train")).drop("_pos", "_quota")
