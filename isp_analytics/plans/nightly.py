"""The nightly refresh: every back-office report for one ``as_of`` date, each written as its own table."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isp_analytics.operators import reports
from isp_analytics.operators.facts import application_facts, payment_totals, staff_application_stats
from isp_analytics.sources import storage
from isp_analytics.sources.tables import ProviderTables

#: Reports whose result depends on the reporting date.
DATED = ("overdue_customers", "payment_aging")

#: How many reports are submitted to the cluster at once.  Each report is its
#: own set of Spark jobs; running a few side by side keeps executors busy
#: while small reports finish.
CONCURRENT_REPORTS = 4


def with_stored_facts(spark: SparkSession, db: ProviderTables, folder: str) -> ProviderTables:
    """``db`` with the aggregates that many reports share, written once.

    The payment table, by far the largest, is read only here.  Its totals per application and day are nearly as long, so they are
    added up per application once as well; then come the facts per application and, from these, the measures of employees.
    """
    days = payment_totals(db, "application_id", "payment_date").drop("last_date")
    db = db.with_tables(**storage.publish(spark, f"{folder}/payments", {"payment_days": days}))
    totals = payment_totals(db, "application_id")
    db = db.with_tables(**storage.publish(spark, f"{folder}/application-payments", {"application_payments": totals}))
    facts = application_facts(db, with_payments=True)
    db = db.with_tables(**storage.publish(spark, f"{folder}/applications", {"application_facts": facts}))
    # After grouping, so that a customer with very many applications is one row by then.
    staff = staff_application_stats(db, group_by_month=True).join(db.employee.select("employee_id"), "employee_id", "left_semi")
    return db.with_tables(**storage.publish(spark, f"{folder}/staff", {"staff_months": staff}))


def refresh_reports(
    spark: SparkSession, db: ProviderTables, target_dir: str, as_of: dt.date | str = reports.DEFAULT_AS_OF
) -> DataFrame:
    """Write every report to ``<target_dir>/<report_name>``; return each report's row count.

    Aggregates that several reports need are computed and stored first, under ``<target_dir>/facts``.
    The folder is marked as published once all reports are written, so a refresh that stopped half way shows.
    """
    db = with_stored_facts(spark, db, f"{target_dir}/facts")

    def write(name: str) -> str:
        fn = reports.REPORTS[name]
        result = fn(db, as_of=as_of) if name in DATED else fn(db)
        path = f"{target_dir}/{name}"
        result.write.mode("overwrite").parquet(path)
        return path

    names = list(reports.REPORTS)
    with ThreadPoolExecutor(max_workers=CONCURRENT_REPORTS) as pool:
        paths = list(pool.map(write, names))
    storage.touch(spark, f"{target_dir}/{storage.MARKER}")
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count"
        )
        for name, path in zip(names, paths)
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)
