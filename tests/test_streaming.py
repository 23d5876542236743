"""Streams consumed in several batches, stopped and restarted, end where a single batch run ends."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalise
from isp_analytics.operators import quality, reports, writes
from isp_analytics.sources.tables import load_tables, read_table
from isp_analytics.streaming import calls as calls_stream
from isp_analytics.streaming import incremental
from isp_analytics.streaming import payments as payments_stream

PARTS = 6
_clock = int(time.time())


def _split(df, order_col: str, folder: str, parts: int = PARTS) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order_col`` order; return their folders in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for part in range(1, parts + 1):
        path = os.path.join(folder, f"part-{part:03d}")
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], inbox: str) -> None:
    """Copy the parquet files of each part into the watched inbox folder, as new arrivals."""
    os.makedirs(inbox, exist_ok=True)
    for path in paths:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{os.path.basename(path)}-{name}")
                shutil.copy(os.path.join(path, name), target)
                # A file stream takes files in modification order; space them a second apart.
                global _clock
                _clock += 1
                os.utime(target, (_clock, _clock))


@pytest.fixture()
def staged_payments(spark, sf0001, scratch):
    payments = read_table(spark, sf0001, "payment")
    return payments, _split(payments, "recorded_at", os.path.join(scratch, "parts")), scratch


def test_dedup_stream_with_restart_equals_batch(spark, staged_payments):
    payments, parts, run = staged_payments
    inbox = os.path.join(run, "inbox")
    _arrive(parts[:3], inbox)
    payments_stream.dedup_stream(payments_stream.payment_stream(spark, inbox, 1), f"{run}/sink", f"{run}/ck")
    _arrive(parts[3:], inbox)
    out = payments_stream.dedup_stream(payments_stream.payment_stream(spark, inbox, 1), f"{run}/sink", f"{run}/ck")
    assert normalise(tuple(r) for r in out.collect()) == normalise(tuple(r) for r in quality.payment_dedup(payments).collect())


def _on_time_days(payments):
    cutoff = F.date_add("payment_date", 8).cast("timestamp_ntz")
    return (
        payments.where(F.col("payment_date").isNotNull() & (F.col("recorded_at") < cutoff))
        .dropDuplicates(["payment_id"])
        .groupBy(F.col("payment_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    )


def test_daily_revenue_stream_publishes_a_day_once_it_is_final(spark, staged_payments):
    payments, parts, run = staged_payments
    inbox = os.path.join(run, "inbox")
    expected = normalise(tuple(r) for r in _on_time_days(payments).collect())
    _arrive(parts[:2], inbox)
    first = payments_stream.daily_revenue_stream(
        payments_stream.payment_stream(spark, inbox, 1), f"{run}/store", f"{run}/ck", input_ended=False
    ).collect()
    clock = spark.read.parquet(*parts[:2]).agg(F.max("recorded_at")).first()[0].date()
    # Every day whose eight days are over, none of the others, and none that changes later.
    due = {row for row in expected if row[0] is not None and dt.date.fromisoformat(row[0]) + dt.timedelta(days=8) <= clock}
    assert set(normalise(tuple(r) for r in first)) == due and len(first) == len(due) > 0
    _arrive(parts[2:], inbox)
    out = payments_stream.daily_revenue_stream(payments_stream.payment_stream(spark, inbox, 1), f"{run}/store", f"{run}/ck")
    assert normalise(tuple(r) for r in out.collect()) == expected


def test_monthly_finance_stream_with_restart_equals_report(spark, sf0001, staged_payments):
    _, parts, run = staged_payments
    inbox = os.path.join(run, "inbox")
    db = load_tables(spark, sf0001)
    _arrive(parts[:4], inbox)
    payments_stream.monthly_finance_stream(payments_stream.payment_stream(spark, inbox, 2), db, f"{run}/store", f"{run}/ck")
    _arrive(parts[4:], inbox)
    out = payments_stream.monthly_finance_stream(payments_stream.payment_stream(spark, inbox, 2), db, f"{run}/store", f"{run}/ck")
    assert normalise(tuple(r) for r in out.collect()) == normalise(tuple(r) for r in reports.monthly_finance(db).collect())


def test_hourly_counts_stream_equals_whole_log(spark, sf0001, scratch):
    calls = read_table(spark, sf0001, "service_call")
    parts = _split(calls, "call_id", os.path.join(scratch, "parts"))
    inbox = os.path.join(scratch, "inbox")
    _arrive(parts[:3], inbox)
    calls_stream.hourly_counts_stream(calls_stream.call_stream(spark, inbox, 1), f"{scratch}/store", f"{scratch}/ck")
    _arrive(parts[3:], inbox)
    out = calls_stream.hourly_counts_stream(calls_stream.call_stream(spark, inbox, 1), f"{scratch}/store", f"{scratch}/ck")
    expected = calls_stream.hourly_counts(calls)
    assert normalise(tuple(r) for r in out.collect()) == normalise(tuple(r) for r in expected.collect())


def test_replay_stream_with_restart_equals_batch_replay(spark, sf0001, scratch):
    db = load_tables(spark, sf0001)
    parts = _split(db.service_call, "call_id", os.path.join(scratch, "parts"), parts=4)
    inbox = os.path.join(scratch, "inbox")
    _arrive(parts[:2], inbox)
    calls_stream.replay_stream(calls_stream.call_stream(spark, inbox, 1), db, f"{scratch}/store", f"{scratch}/ck")
    _arrive(parts[2:], inbox)
    out = calls_stream.replay_stream(calls_stream.call_stream(spark, inbox, 1), db, f"{scratch}/store", f"{scratch}/ck")
    batch = writes.apply_calls(db, db.service_call)
    for name in ("outcomes", "application", "service_connection", "connection_equipment", "payment"):
        got = normalise(tuple(r) for r in out[name].collect())
        want = normalise(tuple(r) for r in getattr(batch, name).collect())
        assert got == want, name


def test_incremental_totals_after_every_day_and_after_reruns(spark, sf0001, scratch):
    payments = read_table(spark, sf0001, "payment")
    totals = incremental.MonthlyPaymentTotals(spark, f"{scratch}/totals")
    start = F.lit("2023-07-01").cast("timestamp_ntz")
    totals.merge(payments.where(F.col("recorded_at") < start), F.lit("initial load"))
    later, day = payments.where(F.col("recorded_at") >= start), F.to_date("recorded_at")
    days = sorted({r.d for r in later.select(day.alias("d")).distinct().collect()})

    def rows(df):
        return normalise(tuple(r) for r in df.collect())

    totals.merge(later.where(day <= F.lit(days[30])), day)
    so_far = rows(totals.totals())
    assert rows(totals.merge(later.where(day == F.lit(days[7])), day)) == so_far
    assert rows(totals.merge(later, day)) == rows(incremental.monthly_totals(payments))
    for n in (0, 17, 30, 31, len(days) - 2):
        known = payments.where(day <= F.lit(days[n]))
        assert rows(totals.totals(after=str(days[n]))) == rows(incremental.monthly_totals(known)), days[n]


def test_late_side_output_lists_the_late_payments(spark, staged_payments):
    payments, parts, run = staged_payments
    inbox = os.path.join(run, "inbox")
    _arrive(parts, inbox)
    payments_stream.daily_revenue_stream(payments_stream.payment_stream(spark, inbox, 2), f"{run}/store", f"{run}/ck")
    side = payments_stream.late_side_output(spark, f"{run}/store").dropDuplicates(["payment_id"])
    expected = [
        (r.payment_id, r.payment_date, r.recorded_at, (r.recorded_at.date() - r.payment_date).days)
        for r in payments.distinct().collect()
        if r.payment_date is not None and r.recorded_at.date() >= r.payment_date + dt.timedelta(days=8)
    ]
    assert normalise(tuple(r) for r in side.collect()) == normalise(expected)
