"""Every query with plain-join SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from isp_analytics.operators import reference_sql as operator_sql
from isp_analytics.plans import jobs
from isp_analytics.streaming import reference_sql as streaming_sql

NAMES = operator_sql.available() + streaming_sql.available()


def _sql(name: str) -> str:
    if name in operator_sql.available():
        return operator_sql.reference_sql(name)
    return streaming_sql.reference_sql(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_sf001(spark, sf001, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    expected = duck(sf001).execute(_sql(name)).fetchall()
    assert not diff(rows, expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    rows = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    expected = duck(odd_dir).execute(_sql(name)).fetchall()
    assert not diff(rows, expected)


def test_replayed_stream_matches_the_sql_of_the_batch_replay(spark, sf001):
    rows = [tuple(r) for r in jobs.service_call_stream_replay(spark, sf001).collect()]
    assert not diff(rows, duck(sf001).execute(_sql("service_call_replay")).fetchall())


def test_nightly_refresh_counts_every_report(spark, sf001):
    from isp_analytics.operators import reports

    counts = {r.report_name: r.row_count for r in jobs.nightly_report_refresh(spark, sf001).collect()}
    assert counts == {name: getattr(jobs, name)(spark, sf001).count() for name in reports.REPORTS}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_summary_matches_sql(spark, sf001, odd_dir, scale):
    from isp_analytics.plans import loading

    folder = sf001 if scale == "sf0.01" else odd_dir
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    rows = [tuple(r) for r in jobs.key_violation_quarantine(spark, folder).collect()]
    assert not diff(rows, duck(folder).execute(loading.quarantine_reference_sql()).fetchall())
