"""What customers really paid, payments that stand out, and the demand that a city's network must carry.

Payments are added up per application before they are joined or ordered, so an account that holds a large share
of all payments is a few rows by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import CONN_ACTIVE, MONEY
from isp_analytics.operators.reports import DEFAULT_AS_OF, _date
from isp_analytics.sources.tables import ProviderTables

#: A payment stands out if it lies more than so many times the usual distance from the usual amount.
OUTLIER_SPREADS = 5

#: Payments that an application needs for its usual amount to mean something.
OUTLIER_PAYMENTS = 5


def revenue_breakdown(db: ProviderTables) -> DataFrame:
    """Payments, customers and revenue per month, city and plan, with every subtotal up to the grand total.

    Each payment counts once, however many connections its application has.  A column that is totalled is null and
    marked by its ``all_`` flag; without the flag, null stands for an unknown month, city or plan.
    """
    per_application = (
        db.payment.dropDuplicates(["payment_id"])
        .groupBy("application_id", F.trunc("payment_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    )
    per_customer = (
        per_application.join(db.application.select("application_id", "customer_id", "plan_id"), "application_id", "left")
        .groupBy("month", "plan_id", "customer_id")
        .agg(F.sum("payments").alias("payments"), F.sum("revenue").cast(MONEY).alias("revenue"))
        .join(db.subscriber.select("customer_id", "city"), "customer_id", "left")
    )
    return (
        per_customer.cube("month", "city", "plan_id")
        .agg(
            *((F.grouping(column) == 1).alias(flag) for column, flag in (("month", "all_months"), ("city", "all_cities"), ("plan_id", "all_plans"))),
            F.sum("payments").alias("payments"),
            F.countDistinct("customer_id").alias("paying_customers"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
    )


def _lower_medians(counted: DataFrame, value: str) -> DataFrame:
    """The middle ``value`` of each application, the lower one of two, and how many ``rows`` it has.

    ``counted`` has one row per application and value, with the number of ``rows`` that have it.
    """
    ascending = Window.partitionBy("application_id").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counted.groupBy("application_id").agg(F.sum("rows").alias("total"))
    return (
        counted.withColumn("upto", F.sum("rows").over(ascending))
        .join(totals, "application_id")
        .where(F.col("upto") * 2 >= F.col("total"))
        .groupBy("application_id")
        .agg(F.min(value).alias("middle"), F.first("total").alias("total"))
    )


def payment_amount_outliers(db: ProviderTables, spreads: int = OUTLIER_SPREADS, least_payments: int = OUTLIER_PAYMENTS) -> DataFrame:
    """Payments far from what the same application usually pays, to find mistyped sums and reversals.

    ``usual`` is the median amount and ``spread`` the median distance from it.  Where most payments are equal, the
    spread is zero and every other amount is listed.
    """
    payments = (
        db.payment.where(F.col("application_id").isNotNull() & F.col("amount").isNotNull())
        .dropDuplicates(["payment_id"])
        .select("payment_id", "application_id", "payment_date", "amount")
    )
    amounts = payments.groupBy("application_id", "amount").agg(F.count(F.lit(1)).alias("rows"))
    usual = _lower_medians(amounts, "amount").where(F.col("total") >= least_payments).select("application_id", F.col("middle").alias("usual"))
    distance = F.abs(F.col("amount") - F.col("usual")).cast("decimal(12,2)")
    distances = amounts.join(usual, "application_id").groupBy("application_id", distance.alias("distance")).agg(F.sum("rows").alias("rows"))
    spread = _lower_medians(distances, "distance").select("application_id", F.col("middle").alias("spread"))
    return (
        payments.join(usual.join(spread, "application_id"), "application_id")
        .where(distance > F.col("spread") * spreads)
        .select(
            "payment_id", "application_id", "payment_date", "amount", "usual", "spread",
            (F.col("amount") - F.col("usual")).cast("decimal(12,2)").alias("difference"),
        )
    )


def city_peak_demand(db: ProviderTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per city and month, the day before ``as_of`` on which the connections in service had the highest total speed.

    A connection serves from its first through its last day; without a last day it serves on if it is active.  Its
    speed is that of its plan, 0 if unknown.  Connections without a known city form a city of their own.
    """
    today = _date(as_of)
    gone = F.when(F.col("disconnection_date").isNotNull(), F.date_add("disconnection_date", 1)).when(
        F.col("connection_status_id") == CONN_ACTIVE, today
    )
    served = db.service_connection.select("application_id", "connection_date", F.least(gone, today).alias("gone"), gone.alias("_end")).where(
        F.col("_end").isNotNull() & (F.col("connection_date") < F.col("gone"))
    )
    speeds = db.application.join(db.tariff_plan.select("plan_id", "speed"), "plan_id", "left")
    # Changes are added up per application and day first, then per city and day; a city has no more rows than days.
    changes = (
        served.join(speeds.select("application_id", "customer_id", "speed"), "application_id", "left")
        .join(db.subscriber.select("customer_id", "city"), "customer_id", "left")
        .select("city", F.coalesce("speed", F.lit(0)).cast("long").alias("speed"), "connection_date", "gone")
        .select(
            "city",
            F.inline(F.array(
                F.struct(F.col("connection_date").alias("day"), F.col("speed").alias("speed"), F.lit(1).alias("joined")),
                F.struct(F.col("gone").alias("day"), (-F.col("speed")).alias("speed"), F.lit(-1).alias("joined")),
            )),
        )
        .groupBy("city", "day")
        .agg(F.sum("speed").alias("speed"), F.sum("joined").alias("joined"))
    )
    by_day = Window.partitionBy("city").orderBy("day")
    levels = changes.select(
        "city", "day",
        F.sum("speed").over(by_day).alias("speed"),
        F.sum("joined").over(by_day).alias("connections"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
    ).where("connections > 0")
    months = F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    return (
        levels.withColumn("month", F.explode(months))
        .withColumn("day", F.greatest("day", "month"))
        .groupBy("city", "month")
        .agg(F.max(F.struct("speed", (-F.unix_date("day")).alias("early"), "connections", "day")).alias("peak"))
        .select("city", "month", F.col("peak.speed").alias("peak_speed"), F.col("peak.day").alias("peak_day"), "peak.connections")
    )
