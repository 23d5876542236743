"""Physical plans: no Python in the hot path, no Cartesian products, filters and columns pushed to scans."""

from __future__ import annotations

import pytest

from isp_analytics.operators.reports import REPORTS
from isp_analytics.plans import jobs

LOOKUPS = ("customer_profile", "plan_statistics", "overdue_payments", "employee_statistics", "available_equipment")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(REPORTS) + list(LOOKUPS))
def test_reports_stay_in_the_jvm_and_shuffle_by_key(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert forbidden not in text, forbidden
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only one-row partial aggregates (a grand total) may be gathered into one task.
            assert "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1], line


def test_range_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.series_range_scan(spark, sf0001))
    assert "PushedFilters: [IsNotNull(x), GreaterThan(x,10.0)]" in text


def test_scans_read_only_the_columns_used(spark, sf0001):
    text = plan_text(jobs.plan_active_revenue(spark, sf0001))
    assert "description" not in text  # the plan table's long text column is never read
    assert "payment_id" not in text  # payments play no part


def test_fanned_out_reports_aggregate_payments_before_joining(spark, sf0001):
    text = plan_text(jobs.monthly_finance(spark, sf0001))
    # Payments reach the join as partial aggregates per application and month, not as rows.
    assert "HashAggregate(keys=[application_id" in text.replace("#", " ").replace("  ", " ")
