"""Key, reference and limit checks, the checked load and the quarantine split."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixture import (
    APPLICATION, CONNECTION_EQUIPMENT, EMPLOYEE, EQUIPMENT, JOB_POSITION, PAYMENT, SERVICE_CONNECTION, SUBSCRIBER,
    TARIFF_PLAN, write_fixture,
)
from isp_analytics.operators import quality, reports
from isp_analytics.plans import loading
from isp_analytics.sources import storage
from isp_analytics.sources.tables import KEYS, PROVIDER_TABLES, SCHEMAS, load_tables


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("quality")))


def test_primary_key_finds_null_and_repeated_keys(spark):
    # Made-up staff rows: a repeated id and two NULL ids.
    rows = EMPLOYEE + [EMPLOYEE[0], (None, "A", "B", 1, None, None), (None, "C", "D", 1, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["employee"])
    got = {(r.key_value, r.row_count, r.violation) for r in quality.check_primary_key(df, "employee_id", "employee").collect()}
    assert got == {("1", 2, "duplicate"), (None, 2, "null")}


def test_foreign_keys_list_orphans_not_nulls(spark, fixture_dir):
    got = {(r.table_name, r.column_name, r.value) for r in quality.check_foreign_keys(load_tables(spark, fixture_dir)).collect()}
    assert ("application", "customer_id", 99) in got and ("application", "plan_id", 99) in got
    assert ("application", "application_status_id", 7) in got and ("employee", "position_id", 9) in got
    assert ("connection_equipment", "connection_id", 42) in got
    assert not any(value is None for _, _, value in got)


def test_load_publishes_only_clean_tables(spark, fixture_dir, sf0001, scratch):
    dirty = loading.load_provider_tables(spark, fixture_dir, f"{scratch}/dirty")
    assert not dirty.published and dirty.violations.count() > 0
    assert not os.path.exists(f"{scratch}/dirty")
    with pytest.raises(loading.LoadRejected):
        loading.load_provider_tables(spark, fixture_dir, f"{scratch}/dirty", strict=True)
    # A made-up, fully consistent set of one row per table loads and is published.
    tiny = {
        "subscriber": [SUBSCRIBER[0]], "tariff_plan": [TARIFF_PLAN[0]], "job_position": [JOB_POSITION[0]],
        "employee": [EMPLOYEE[0]], "equipment": [EQUIPMENT[0]], "application": [APPLICATION[0]],
        "service_connection": [SERVICE_CONNECTION[0]], "payment": [PAYMENT[0]], "connection_equipment": [CONNECTION_EQUIPMENT[0]],
    }
    clean_dir = write_fixture(spark, f"{scratch}/tiny", tiny)
    loaded = loading.load_provider_tables(spark, clean_dir, f"{scratch}/published")
    assert loaded.published and loaded.violations.count() == 0
    assert storage.is_published(spark, f"{scratch}/published")
    assert loaded.tables["payment"].count() == 1


@pytest.mark.parametrize("name", PROVIDER_TABLES)
def test_quarantine_accounts_for_every_row(spark, fixture_dir, odd_dir, name):
    for folder in (fixture_dir, odd_dir):
        if not os.path.exists(folder):
            continue
        db = load_tables(spark, folder)
        clean, bad = quality.quarantine(db, name)
        # Each quarantined copy is counted once, whatever the number of rules it breaks.
        per_row_rules = bad.groupBy("row").agg(F.count_distinct("rule").alias("rules"), F.count(F.lit(1)).alias("n"))
        copies = per_row_rules.select(F.sum(F.col("n") / F.col("rules"))).first()[0] or 0
        assert clean.count() + round(copies) == db.table(name).count()
        key = KEYS[name]
        assert clean.groupBy(key).count().where("count > 1").count() == 0
        assert clean.where(F.col(key).isNull()).count() == 0


def scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_checks_scan_each_table_once(spark, sf0001):
    db = load_tables(spark, sf0001)
    assert scans(quality.load_violations(db)) == len(PROVIDER_TABLES)
    assert scans(quality.check_foreign_keys(db)) <= len(PROVIDER_TABLES)


def test_reports_on_bucketed_tables_do_not_shuffle_by_application(spark, sf0001, scratch):
    db = load_tables(spark, sf0001)
    database = "load_" + os.path.basename(scratch).replace("-", "_").lower()
    loading.publish_to_catalog(spark, db, database, f"{scratch}/catalog", buckets=8)
    loaded = loading.catalog_tables(spark, database)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for tables, expected in ((db, True), (loaded, False)):
            plan = reports.monthly_finance(tables)._jdf.queryExecution().executedPlan().toString()
            shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(application_id" in line]
            assert bool(shuffles) == expected, plan
        assert sorted(map(str, reports.monthly_finance(loaded).collect())) == sorted(map(str, reports.monthly_finance(db).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    spark.sql(f"CREATE DATABASE {database}_open LOCATION '{scratch}/open'")
    with pytest.raises(FileNotFoundError):
        loading.catalog_tables(spark, f"{database}_open")


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_rows_are_looked_up_among_the_broken_values_only(spark, sf0001, scratch, broadcast):
    db = load_tables(spark, sf0001)
    known = db.application.select("application_id").first()[0]
    day, other = dt.date(2023, 5, 1), dt.date(2023, 5, 2)
    # Payments made up for the test: without a key, twice without an application, differing under one key, and three equal ones.
    rows = [(None, known, day), (None, known, day), (1, -5, day), (1, -5, day), (2, known, day), (2, known, other), (3, known, day), (3, known, day), (3, known, day), (4, None, None)]
    db = db.with_tables(payment=spark.createDataFrame([(*row, None, None, None) for row in rows], db.payment.schema))
    broken = storage.publish(spark, f"{scratch}/rules", {"broken": quality.broken_keys(db)})["broken"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        # Neither the applications nor a shuffle of the payments is needed while the list of broken values is short.
        flagged = quality.flag_rows(db.with_tables(application=None), "payment", broken)
        assert ("Exchange hashpartitioning" in flagged._jdf.queryExecution().executedPlan().toString()) == (broadcast == "-1")
        clean, bad = quality.quarantine(db.with_tables(application=None), "payment", broken)
        assert sorted(row.payment_id for row in clean.collect()) == [3, 4]
        counts = {(row.row_key, row.rule): row.row_count for row in quality.quarantine_summary(bad).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert counts == {(None, "null_key"): 2, ("1", "orphan"): 2, ("1", "duplicate_key"): 1, ("2", "duplicate_key"): 2, ("3", "duplicate_key"): 2}
