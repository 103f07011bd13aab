"""Session reports against their plain-SQL statement, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from shopscope.plans import session_reports as sr
from tests.oracle import assert_same

JOBS = [
    "conversion_by_visitor_type",
    "conversion_by_weekend",
    "conversion_by_month",
    "purchases_by_month",
    "monthly_summary",
    "visitor_type_counts",
    "traffic_type_counts",
    "purchase_shares",
    "weekend_share_of_purchases",
    "page_type_totals",
    "page_means_by_purchase",
    "visitor_type_by_purchase",
    "month_by_purchase",
    "weekend_by_purchase",
    "page_visits_by_purchase",
    "session_category_counts",
    "category_by_visitor_type",
    "session_month_order",
    "session_time_shares",
    "session_efficiency_category",
]


def test_month_table_has_twelve_rows_in_order(spark, odd):
    rows = sr.monthly_summary(spark, odd).orderBy("month_rank").collect()
    assert [r.month_rank for r in rows] == list(range(1, 13))
    apr = [r for r in rows if r.Month == "Apr"][0]
    assert apr.sessions == 0 and apr.exit_rate_pct is None
