"""Workflows store every table they list."""

from __future__ import annotations

from shopscope.plans import workflows


def test_session_report_writes_all_tables(spark, sf0001, tmp_path):
    idx = {r.table_name: r for r in workflows.session_report(spark, sf0001, str(tmp_path / "sr")).collect()}
    assert set(idx) == {"sessions", *workflows.SESSION_REPORT}
    assert idx["monthly_summary"].rows == 12 and idx["histograms"].rows == 14 * 30


def test_salary_analysis_writes_all_tables(spark, sf0001, tmp_path):
    idx = {r.table_name: r for r in workflows.salary_analysis(spark, sf0001, str(tmp_path / "sa")).collect()}
    assert set(idx) == {*workflows.ALL_SALARIES, *workflows.KEPT_SALARIES}
    assert idx["cross_validation"].rows == 6 and idx["linear_fit"].rows == 3
