"""Ways to a purchase against plain SQL, drift of requests against sorted values in NumPy."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from shopscope.operators.distribution import distribution_distance
from shopscope.plans import reference_sql, visitors
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_visits_to_purchase_matches_sql(spark, tables, request):
    base = request.getfixturevalue(tables)
    assert_same(visitors.visits_to_purchase(spark, base), base, reference_sql("visits_to_purchase"))


def test_request_drift_matches_plain_shares(spark, odd):
    columns = [*visitors.NUMERIC_FEATURES, "Month", "VisitorType", "Weekend"]
    left = duckdb.sql(f"SELECT {', '.join(columns)} FROM (SELECT DISTINCT ON (session_id) * FROM '{odd}/web_sessions.parquet') WHERE Revenue IS NOT NULL").df()
    right = duckdb.sql(f"SELECT {', '.join(columns)} FROM '{odd}/score_requests.parquet'").df()
    found = {r.feature: r for r in visitors.request_drift(spark, odd).collect()}
    assert list(found) and set(found) == set(columns)
    for c in columns:
        a, b = left[c].dropna(), right[c].dropna()
        if c in visitors.NUMERIC_FEATURES:
            x = np.union1d(a, b).astype(float)
            want = np.abs(np.searchsorted(np.sort(a), x, "right") / len(a) - np.searchsorted(np.sort(b), x, "right") / len(b)).max()
        else:
            want = sum(abs((a == v).mean() - (b == v).mean()) for v in {*a, *b}) / 2
        assert found[c].distance == pytest.approx(want, abs=1e-12)
        assert found[c].session_missing_pct == pytest.approx(100 * left[c].isna().mean())
        assert found[c].request_missing_pct == pytest.approx(100 * right[c].isna().mean())


def test_distance_without_values(spark):
    some = spark.createDataFrame([(1.0, "a"), (float("nan"), None)], "x double, t string")
    found = {r["column"]: tuple(r)[1:] for r in distribution_distance(some, some.limit(0), ["x"], ["t"]).collect()}
    assert found == {"x": (None, 50.0, None), "t": (None, 50.0, None)}
