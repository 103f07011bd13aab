"""Held-out salary evaluation and scatter cells against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from shopscope.operators.distribution import point_cells
from shopscope.plans import salary, salary_holdout


def test_models_are_fitted_on_the_other_reports(spark, odd, tmp_path):
    found = salary_holdout.salary_holdout_evaluation(spark, odd, str(tmp_path)).toPandas().set_index("report_id")
    table = salary.high_salary_of(salary.model_table(spark, odd)).toPandas().set_index("report_id")
    parts = salary.salary_train_test_split(spark, odd).toPandas().set_index("report_id").part
    assert set(found.index) == set(parts.index[parts == "test"])
    train, test = table.loc[parts.index[parts == "train"]], table.loc[found.index]
    x = np.column_stack([np.ones(len(train)), train.experience_code, train.expertise_code]).astype(float)
    coef = np.linalg.lstsq(x, train.salary_in_usd_z, rcond=None)[0]
    predicted = coef[0] + coef[1] * test.experience_code + coef[2] * test.expertise_code
    assert np.allclose(found.predicted, predicted) and np.allclose(found.residual, test.salary_in_usd_z - predicted)
    b, code, y = np.zeros(2), train.expertise_code.to_numpy(float), train.High_Salary.to_numpy(float)
    for _ in range(30):
        p = 1 / (1 + np.exp(-b[0] - b[1] * code))
        slope = np.array([(p - y).sum(), ((p - y) * code).sum() + b[1]])
        w = p * (1 - p)
        b -= np.linalg.solve([[w.sum(), (w * code).sum()], [(w * code).sum(), (w * code * code).sum() + 1]], slope)
    assert np.allclose(found.probability, 1 / (1 + np.exp(-b[0] - b[1] * test.expertise_code)), atol=1e-4)
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.mse == pytest.approx((found.residual**2).mean()) and errors.mae == pytest.approx(found.residual.abs().mean())
    high, low = (found.probability[found.High_Salary == flag].to_numpy() for flag in (1, 0))
    area = ((high[:, None] > low) + 0.5 * (high[:, None] == low)).mean()
    assert spark.read.parquet(f"{tmp_path}/roc_curve").first().auc == pytest.approx(area)


def test_scatter_cells_hold_all_reports(spark, odd):
    cells = salary_holdout.salary_scatter_cells(spark, odd).toPandas()
    kept = salary.kept_reports(spark, odd).count()
    assert cells.groupby("chart").reports.sum().to_dict() == {"expertise": kept, "prediction": -(-3 * kept // 10)}
    assert cells[["x_bin", "y_bin"]].min().min() == 0 and cells[["x_bin", "y_bin"]].max().max() == 29


def test_points_fall_between_their_edges(spark):
    rows = [("a", float(i), float(i * i)) for i in range(10)] + [("b", 1.0, 2.0)] * 3
    found = {tuple(r)[:3]: tuple(r)[3:] for r in point_cells(spark.createDataFrame(rows, "k string, x double, y double"), "k", "x", "y", 3).collect()}
    assert found == {("a", 0, 0): (0.0, 0.0, 3), ("a", 1, 0): (3.0, 0.0, 3), ("a", 2, 1): (6.0, 27.0, 2), ("a", 2, 2): (6.0, 54.0, 2), ("b", 1, 1): (pytest.approx(5 / 6), pytest.approx(11 / 6), 3)}
