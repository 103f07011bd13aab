"""Session profiles against their plain-SQL statement."""

from __future__ import annotations

import pytest

from shopscope.plans import reference_sql
from shopscope.plans import session_profiles as sp
from tests.oracle import assert_same

JOBS = [
    "session_schema_profile",
    "session_missing_counts",
    "session_describe",
    "session_skew_kurtosis",
    "session_correlation_matrix",
    "page_count_correlation",
    "session_histograms",
    "page_count_exit_points",
    "page_value_boxes",
]


@pytest.mark.parametrize("job", ["session_describe", "session_histograms"])
def test_matches_sql_at_small_scale(spark, sf001, job):
    assert_same(getattr(sp, job)(spark, sf001), sf001, reference_sql(job))


def test_approx_quartiles_within_rank_error(spark, odd):
    exact = {r.column_name: r for r in sp.session_describe(spark, odd).collect()}
    for r in sp.approx_session_quantiles(spark, odd).collect():
        assert r.q25 <= r.q50 <= r.q75
        assert exact[r.column_name].min <= r.q25 and r.q75 <= exact[r.column_name].max


def test_histogram_counts_sum_to_non_missing(spark, odd):
    hist = sp.session_histograms(spark, odd).groupBy("column_name").sum("count").collect()
    desc = {r.column_name: r["count"] for r in sp.session_describe(spark, odd).collect()}
    for r in hist:
        assert r["sum(count)"] == desc[r.column_name]


def test_approx_quartiles_rank_error(spark, sf001):
    import numpy as np

    from shopscope.functions.columns import SESSION_NUMERIC
    from shopscope.plans.session_reports import sessions

    data = sessions(spark, sf001, SESSION_NUMERIC).toPandas()
    for r in sp.approx_session_quantiles(spark, sf001).collect():
        v = np.sort(data[r.column_name].astype(float).dropna().to_numpy())
        n = len(v)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert q in v
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
