"""On the hand-built fixture, every query with plain-join SQL matches DuckDB running it."""

from __future__ import annotations

import pytest

from compare import diff, duck
from fixture import write_fixture
from isp_analytics.operators import reference_sql as operator_sql
from isp_analytics.plans import jobs
from isp_analytics.streaming import reference_sql as streaming_sql

import datetime as dt
from decimal import Decimal as D

NAMES = operator_sql.available() + streaming_sql.available()


def _sql(name: str) -> str:
    if name in operator_sql.available():
        return operator_sql.reference_sql(name)
    return streaming_sql.reference_sql(name)


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_fixture(spark, fixture_dir, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, fixture_dir).collect()]
    expected = duck(fixture_dir).execute(_sql(name)).fetchall()
    assert not diff(rows, expected), diff(rows, expected)


def test_recent_window_clamps_to_month_end(spark, tmp_path):
    """With the latest payment on 31 May, 28 Feb is inside the window and 27 Feb is not."""
    payments = [
        (1, 1, dt.date(2023, 5, 31), D("10.00"), "card", dt.datetime(2023, 5, 31, 9)),
        (2, 1, dt.date(2023, 2, 28), D("20.00"), "card", dt.datetime(2023, 2, 28, 9)),
        (3, 1, dt.date(2023, 2, 27), D("40.00"), "card", dt.datetime(2023, 2, 27, 9)),
    ]
    folder = write_fixture(spark, str(tmp_path), {"payment": payments})
    row = jobs.recent_customer_payments(spark, folder).collect()[0]
    assert (row.payment_count, row.total_paid) == (2, D("30.00"))


def test_half_cents_round_away_from_zero(spark, fixture_dir):
    """December has payments of 1.00 and 1.01 on one application and -1.00 and -1.01 on another."""
    rows = {r.month: r for r in jobs.monthly_finance(spark, fixture_dir).collect()}
    december = rows[dt.date(2023, 12, 1)]
    assert december.payments_count == 5
    # Application 1 has three connections, so its two payments count three times each.
    assert december.total_revenue == D("1.00") * 3 + D("1.01") * 3 + D("800.00") * 4 + D("-2.01") * 2


def test_overdue_bounds_are_strict(spark, fixture_dir):
    """Payments 15, 16, 30, 31, 60 and 61 days old: only strictly larger ages pass each filter."""
    aging = {(r.customer_id, r.plan_name): r.days_overdue for r in jobs.payment_aging(spark, fixture_dir).collect()}
    assert (1, "Basic") not in aging  # last paid 15 days before
    assert aging[(2, "Basic ")] == 16
    overdue = {r.customer_id for r in jobs.overdue_customers(spark, fixture_dir).collect()}
    # Customer 6 last paid exactly 30 days before (a 31-day-old payment does not count,
    # the last one does); customer 7 last paid 60 days before.
    assert overdue == {7}


def test_quarantine_counts_on_fixture(spark, fixture_dir):
    from isp_analytics.plans import loading

    con = duck(fixture_dir)
    rows = [tuple(r) for r in jobs.key_violation_quarantine(spark, fixture_dir).collect()]
    assert not diff(rows, con.execute(loading.quarantine_reference_sql()).fetchall())
