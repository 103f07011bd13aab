"""Salary jobs: plain-SQL statements where one exists, brute-force NumPy checks otherwise."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopscope.operators.lowess import lowess_trend
from shopscope.plans import reference_sql
from shopscope.plans import salary as sal
from tests.oracle import assert_same, duck

SQL_JOBS = [
    "salary_outlier_filter",
    "salary_shape_after_outliers",
    "salary_quartiles",
    "salary_missing_counts",
    "salary_describe",
    "salary_usd_stats",
    "salary_level_values",
    "salary_level_codes",
    "salary_usd_standardized",
    "high_salary_flag",
    "salary_correlation_matrix",
    "salary_box_by_experience",
    "salary_folds",
    "salary_density",
    "salary_growth",
]


def _model_rows(base):
    cols, rows = duck(base, reference_sql("salary_level_codes").replace(
        "SELECT report_id, experience_level, experience_code, expertise_level, expertise_code FROM coded",
        "SELECT report_id, experience_code, expertise_code, salary_in_usd FROM coded ORDER BY report_id"))
    a = np.array(rows, dtype=float)
    y = (a[:, 3] - a[:, 3].mean()) / (a[:, 3].std() or 1.0)
    return a[:, 0], a[:, 1], a[:, 2], y


def _lowess_brute(x, y, frac=2 / 3, it=3):
    n = len(x)
    r = max(2, int(math.floor(frac * n)))
    rw = np.ones(n)
    ux = np.unique(x)

    def fit_at(x0):
        d = np.abs(x - x0)
        h = np.sort(d)[r - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) * rw
        W = w.sum()
        mx, my = (w * x).sum() / W, (w * y).sum() / W
        vx = (w * (x - mx) ** 2).sum()
        b = (w * (x - mx) * (y - my)).sum() / vx if vx > 1e-12 * W else 0.0
        return my + b * (x0 - mx)

    for _ in range(it):
        f = dict((u, fit_at(u)) for u in ux)
        e = y - np.array([f[v] for v in x])
        m = np.median(np.abs(e))
        u = e / (6 * m)
        rw = np.where(np.abs(u) < 1, (1 - u**2) ** 2, 0.0)
    return {u: fit_at(u) for u in ux}


def test_residual_trend_matches_brute_force(spark, odd):
    pred = sal.salary_linear_predictions(spark, odd).toPandas()
    want = _lowess_brute(pred.predicted.to_numpy(), pred.residual.to_numpy())
    got = {r.x: r.fitted for r in sal.salary_residual_trend(spark, odd).collect()}
    assert len(got) == len(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-9)


def test_trend_of_many_distinct_x_and_of_none(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    y = np.sin(x) + 0.1 * rng.normal(size=300)
    rows = spark.createDataFrame(zip(x.tolist(), y.tolist()), "x double, y double")
    want = _lowess_brute(x, y)
    got = {r.x: r.fitted for r in lowess_trend(rows, "x", "y").collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], v, abs_tol=1e-9) for k, v in want.items())
    assert lowess_trend(rows.limit(0), "x", "y").collect() == []


def test_roc_auc_matches_pair_count(spark, odd):
    rows = sal.high_salary_roc_curve(spark, odd).orderBy("point").collect()
    assert rows[0].point == 0 and rows[0].fpr == 0 and rows[0].tpr == 0
    assert rows[-1].fpr == 1 and rows[-1].tpr == 1
    fpr = [r.fpr for r in rows]
    tpr = [r.tpr for r in rows]
    area = sum((fpr[i + 1] - fpr[i]) * (tpr[i + 1] + tpr[i]) / 2 for i in range(len(rows) - 1))
    assert math.isclose(rows[0].auc, area, abs_tol=1e-9)


def test_split_sizes_and_stability(spark, odd):
    a = sal.salary_train_test_split(spark, odd)
    n = a.count()
    assert a.where("part = 'test'").count() == math.ceil(0.3 * n - 1e-9)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.report_id: r.part for r in sal.salary_train_test_split(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {r.report_id: r.part for r in a.collect()} == b


def test_ranked_predictions_are_in_order(spark, odd):
    rows = sal.salary_predictions_ranked(spark, odd).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    keys = [(r.actual, r.report_id) for r in rows]
    assert keys == sorted(keys)


def test_histogram_auto_counts(spark, odd):
    h = sal.salary_histogram_auto(spark, odd).collect()
    n = sal.kept_reports(spark, odd).count()
    assert sum(r["count"] for r in h) == n
    assert [r.bin for r in sorted(h, key=lambda r: r.bin)] == list(range(len(h)))


def test_approx_filter_close_to_exact(spark, odd):
    approx = sal.approx_salary_outlier_filter(spark, odd).count()
    exact = sal.salary_outlier_filter(spark, odd).count()
    assert abs(approx - exact) <= max(3, 0.01 * exact)


def test_level_codes_follow_binary_order(spark):
    from shopscope.operators.features import label_encode

    # Made-up levels, including case and accent variants and a NULL.
    df = spark.createDataFrame([("b",), ("a",), ("B",), (None,), ("a",), ("é",)], "x string")
    found = sorted((tuple(r) for r in label_encode(df, "x", "c").collect()), key=str)
    assert found == [("B", 0), ("a", 1), ("a", 1), ("b", 2), ("é", 3), (None, None)]


def test_histogram_auto_matches_numpy(spark, odd):
    vals = np.array([r[0] for r in sal.kept_reports(spark, odd).select("salary_in_usd").collect()], dtype=float)
    counts, edges = np.histogram(vals, bins="auto")
    got = sorted(sal.salary_histogram_auto(spark, odd).collect(), key=lambda r: r.bin)
    assert [r["count"] for r in got] == counts.tolist()
    assert np.allclose([r.lower for r in got], edges[:-1]) and np.allclose([r.upper for r in got], edges[1:])


def test_density_matches_numpy(spark, odd):
    vals = np.array([r[0] for r in sal.kept_reports(spark, odd).select("salary_in_usd").collect()], dtype=float)
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    xs = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((xs[:, None] - vals[None, :]) / h) ** 2).sum(1) / (len(vals) * h * np.sqrt(2 * np.pi))
    got = sorted(sal.salary_density(spark, odd).collect(), key=lambda r: r.point)
    assert np.allclose([r.x for r in got], xs) and np.allclose([r.density for r in got], want, rtol=1e-9, atol=0)
