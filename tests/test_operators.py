"""Small operators on rows built here: lookup joins, ranks, folds, splits, strip."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shopscope.functions.columns import month_rank, strip_text
from shopscope.operators import distribution, ordering
from shopscope.operators.joins import join_lookup
from shopscope.operators.quantiles import exact_quantiles, wanted_values


def test_lookup_join_same_with_and_without_broadcast(spark):
    big = spark.createDataFrame([(i, i % 3) for i in range(50)], "id long, k long")
    small = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, name string")
    a = join_lookup(big, small, "k", max_rows=10)
    b = join_lookup(big, small, "k", max_rows=1)
    assert a.exceptAll(b).count() == 0 and a.count() == 50


def test_ranks_are_global_and_stable(spark):
    # A hot value: a third of the rows share one score.
    rows = [(i, 7.0 if i % 3 == 0 else float(i % 17)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, score double")
    got = {r.id: r.rank for r in ordering.rank_rows(df, [(F.col("score"), False), F.col("id")]).collect()}
    want = {i: p for p, (i, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_ranks_over_more_ranges_than_rows(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(700)], "id long, g long")
    got = ordering.cumulative(df, ["g"], [(F.col("id"), False)], sums={"total": F.col("id")}, ranges=2000).collect()
    for g in range(5):
        total = 0
        for position, row in enumerate(sorted((r for r in got if r.g == g), key=lambda r: -r.id)):
            total += row.id
            assert (row["_rank"], row.total) == (position, total)


def test_quantiles_of_many_groups_and_a_hot_value(spark):
    # 12,000 groups of five values, and one group in which a single value holds most rows.
    many = spark.range(60_000).select((F.col("id") % 12_000).alias("g"), (F.col("id") * 7 % 1009).cast("double").alias("x"))
    hot = spark.range(5_000).select(F.lit(-1).cast("long").alias("g"), F.when(F.col("id") < 4_000, 3.0).otherwise(F.col("id")).alias("x"))
    df = many.union(hot).union(spark.createDataFrame([(-2, None)], "g long, x double"))
    got = {r.g: (r.n, r.min, r.low, r.mid, r.max) for r in exact_quantiles(df, ["g"], "x", {"low": 0.1, "mid": 0.5}).collect()}
    values = df.where("x is not null").toPandas().groupby("g")["x"]
    want = values.quantile([0.1, 0.5]).unstack()
    assert set(got) == set(want.index)
    for g, group in values:
        assert got[g][:2] == (len(group), group.min()) and got[g][4] == group.max()
        assert math.isclose(got[g][2], want.loc[g, 0.1]) and math.isclose(got[g][3], want.loc[g, 0.5])


def test_folds_and_split_sizes(spark):
    df = spark.createDataFrame([(i, i % 4 == 0) for i in range(103)], "id long, y boolean")
    folds = ordering.contiguous_folds(df, [F.col("id")], 5).groupBy("fold").count().collect()
    assert sorted(r["count"] for r in folds) == [20, 20, 21, 21, 21]
    split = ordering.hash_split(df, "id", 0.2, seed=42, label="y")
    test = {r.y: r["count"] for r in split.where("part = 'test'").groupBy("y").count().collect()}
    assert sum(test.values()) == math.ceil(0.2 * 103)
    assert ordering.stratified_quotas({False: 77, True: 26}, 0.2) == test


def test_strip_and_month_rank(spark):
    # Made-up text with tabs, newlines and no-break spaces around it.
    df = spark.createDataFrame([("\t\n Rose  ",), ("June",), ("Jun",), ("nov",), (None,)], "t string")
    rows = df.select(strip_text("t").alias("s"), month_rank("t").alias("m")).collect()
    assert [r.s for r in rows] == ["Rose", "June", "Jun", "nov", None]
    assert [r.m for r in rows] == [None, 6, None, None, None]


def test_quantiles_sort_only_the_values_around_them(spark):
    # Distinct values, and a value that a third of the rows share; rows stand for one to three equal ones.
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, 0.25).otherwise(F.xxhash64("id") / 2.0**63).alias("x"), (F.col("id") % 3 + 1).alias("times")
    )
    probs = {"q25": 0.25, "q50": 0.5, "q99": 0.99}
    table = rows.toPandas()
    _, sorted_values = wanted_values(rows.withColumn("g", F.lit(1)), ["g"], "x", list(probs.values()))
    assert sorted_values.count() < 0.02 * len(table)
    for values, count_col in ((table.x, None), (table.x.repeat(table.times), "times")):
        got = exact_quantiles(rows, [], "x", probs, count_col).first()
        assert got.n == len(values)
        assert all(math.isclose(got[name], values.quantile(p), rel_tol=1e-12) for name, p in probs.items())


def test_density_sums_values_up_before_their_kernels(spark):
    # Distinct values in two groups, one with a value far from all others.
    x = np.random.default_rng(3).normal(size=20_000)
    groups = {"a": x, "b": np.r_[np.exp(x[:5_000]), 1e4]}
    long = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values], "k string, v double").cache()
    h = {k: values.std(ddof=1) * len(values) ** -0.2 for k, values in groups.items()}
    params = spark.createDataFrame([(k, float(values.min()), float(h[k])) for k, values in groups.items()], "k string, a double, h double")
    assert distribution.kernel_cells(long, params, "k").count() < 5_000
    found = distribution.kde_by(long, "k", "v").toPandas()
    assert len(found) == 400
    for k, rows in found.groupby("k"):
        kernels = np.exp(-0.5 * ((rows["x"].to_numpy()[:, None] - groups[k]) / h[k]) ** 2)
        assert np.allclose(rows["density"], kernels.sum(1) / (len(groups[k]) * h[k] * math.sqrt(2 * math.pi)), rtol=1e-9, atol=1e-300)
