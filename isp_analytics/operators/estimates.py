"""Approximate aggregates: distinct customers per city and plan, quantiles of days to connect.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which are built per partition and merged, so a group's
state stays a few kilobytes however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import APP_APPROVED, days_between
from isp_analytics.sources.tables import ProviderTables

#: Relative standard deviation of the distinct-count sketch: 1%, so that even a
#: five-sigma error stays within 5% of the exact count.
DISTINCT_RSD = 0.01

#: Accuracy of the quantile summary: ranks are off by at most 1/10,000 of a group's rows.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_by_city_plan(db: ProviderTables) -> DataFrame:
    """Per city and plan name: exact applications and an estimate of distinct customers."""
    rows = (
        db.application.select("customer_id", "plan_id")
        .join(db.tariff_plan.select("plan_id", "plan_name"), "plan_id")
        .join(db.subscriber.select("customer_id", "city"), "customer_id")
    )
    return rows.groupBy("city", "plan_name").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("unique_customers_approx"),
    )


def days_to_connect_quantiles(db: ProviderTables) -> DataFrame:
    """Per plan: the number of values and approximate median and 90th percentile of days to connect.

    Values are days from an approved application to each of its connections,
    where both dates are known; reconnections count.  Quantiles are observed values.
    """
    approved = db.application.where(F.col("application_status_id") == APP_APPROVED).select(
        "application_id", "plan_id", "application_date"
    )
    values = (
        db.service_connection.select("application_id", "connection_date")
        .join(approved, "application_id")
        .join(db.tariff_plan.select("plan_id"), "plan_id")
        .select("plan_id", days_between(F.col("connection_date"), F.col("application_date")).alias("days"))
        .where(F.col("days").isNotNull())
    )
    quantiles = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return values.groupBy("plan_id").agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("q")).select(
        "plan_id", "rows", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )
