"""The streamed finance report equals the batch report on whole tables, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import normalise
from isp_analytics.operators import reports
from isp_analytics.plans import jobs
from isp_analytics.sources.tables import load_tables
from isp_analytics.streaming.payments import monthly_finance_stream, payment_stream
from isp_analytics.streaming.sinks import BatchStore


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_streamed_finance_equals_the_report(spark, sf001, odd_dir, which):
    folder = sf001 if which == "sf0.01" else odd_dir
    streamed, report = jobs.payment_stream_monthly_finance(spark, folder), jobs.monthly_finance(spark, folder)
    assert streamed.dtypes == report.dtypes
    assert normalise(tuple(r) for r in streamed.collect()) == normalise(tuple(r) for r in report.collect())


def test_a_month_that_later_batches_touch_again_equals_the_report(spark, sf0001, scratch, monkeypatch):
    db = load_tables(spark, sf0001)
    ids = [row[0] for row in db.application.select("application_id").orderBy("application_id").limit(3).collect()]
    # Payments made up for the test.
    rows = [
        (1, ids[0], None, Decimal("5.00")), (2, ids[1], dt.date(2023, 5, 1), Decimal("7.00")),
        (1, ids[0], None, Decimal("5.00")), (3, ids[2], dt.date(2023, 5, 9), None), (4, -1, dt.date(2023, 5, 9), Decimal("1.00")), (5, None, None, Decimal("1.00")),
    ]
    payments = spark.createDataFrame([(*row, None, None) for row in rows], db.payment.schema)
    for n, part in enumerate((rows[:2], rows[2:4], rows[4:])):
        spark.createDataFrame([(*row, None, None) for row in part], db.payment.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{n}")
    stored, write = [], BatchStore.write

    def watch(self, batch_id, tables):
        # The totals count the merged ids, which must not be merged once more for that.
        stored.append(tables["ids"].storageLevel.useMemory)
        write(self, batch_id, tables)

    monkeypatch.setattr(BatchStore, "write", watch)
    for n in range(3):
        # Each part arrives before a run of its own.
        stream = payment_stream(spark, f"{scratch}/in/[0-{n}]", 1)
        found = monthly_finance_stream(stream, db, f"{scratch}/store", f"{scratch}/checkpoint")
    report = reports.monthly_finance(db.with_tables(payment=payments))
    assert normalise(tuple(r) for r in found.collect()) == normalise(tuple(r) for r in report.collect())
    assert len(stored) >= 3 and all(stored)
