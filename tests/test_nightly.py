"""The nightly refresh reads the payments once and writes the same reports as single runs."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import normalise
from isp_analytics.operators import reports
from isp_analytics.plans import nightly
from isp_analytics.sources.tables import load_tables


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_reports_from_stored_facts_equal_those_from_the_tables(spark, sf0001, odd_dir, scratch, which):
    db = load_tables(spark, sf0001 if which == "sf0.001" else odd_dir)
    # Without the payment table, a report that still read it would fail.
    stored = nightly.with_stored_facts(spark, db, f"{scratch}/facts").with_tables(payment=None)
    for name, report in reports.REPORTS.items():
        expected, found = report(db), report(stored)
        assert found.dtypes == expected.dtypes, name
        assert normalise(tuple(r) for r in found.collect()) == normalise(tuple(r) for r in expected.collect()), name


def test_long_tables_are_read_for_few_reports(spark, sf0001, scratch):
    stored = nightly.with_stored_facts(spark, load_tables(spark, sf0001), f"{scratch}/facts")
    # Only the latest months and the monthly totals need single days of payment.
    for name in reports.REPORTS.keys() - {"recent_customer_payments", "monthly_finance"}:
        reports.REPORTS[name](stored.with_tables(payment_days=None, payment=None))
    # Staff reports add up the stored measures of employees.
    for name in ("employee_performance", "position_workload", "employee_ranking", "employee_monthly_trend"):
        reports.REPORTS[name](stored.with_tables(application=None, service_connection=None, application_facts=None))


def test_latest_payment_of_an_unknown_application_ends_the_recent_months(spark, sf0001, scratch):
    db = load_tables(spark, sf0001)
    # Payments made up for the test.
    late = spark.createDataFrame([(-1, -1, dt.date(2030, 1, 1), None, None, None), (-2, None, dt.date(2031, 1, 1), None, None, None)], db.payment.schema)
    db = db.with_tables(payment=db.payment.unionByName(late))
    stored = nightly.with_stored_facts(spark, db, f"{scratch}/facts")
    assert reports.recent_customer_payments(db).count() == reports.recent_customer_payments(stored).count() == 0
