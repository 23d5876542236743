"""Parameterised lookups: the back office's table functions, answered for many ids at once.

Each lookup takes a DataFrame of requested ids (or ``None`` for every id) and
answers all of them in one job, with the id as the first output column.  Ids
are semi-joined into the plan, so Catalyst reads only the rows they need and a
single-id call costs no more than a filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import (
    CONN_ACTIVE,
    LABEL_AVAILABLE,
    LABEL_NEEDS_CHECK,
    connection_status_name,
    days_between,
    mean_of,
    pct,
)
from isp_analytics.operators.facts import application_facts, staff_application_stats
from isp_analytics.operators.reports import DEFAULT_AS_OF, _date
from isp_analytics.sources.tables import ProviderTables


def _ids(ids: DataFrame | None, default: DataFrame, column: str) -> DataFrame:
    """The distinct requested ids as a one-column frame named ``column``."""
    source = default if ids is None else ids
    return source.select(F.col(source.columns[0]).cast("bigint").alias(column)).where(F.col(column).isNotNull()).distinct()


def customer_profile(db: ProviderTables, ids: DataFrame | None = None, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per requested customer, plan name and connection status, with the last payment.

    A customer without applications gives one row of NULLs; an id with no
    subscriber gives no row.  The last payment is taken over the applications
    in the row's group.
    """
    subscribers, applications = db.subscriber.where(F.col("customer_id").isNotNull()), db.application
    if ids is not None:
        wanted = _ids(ids, db.subscriber, "customer_id")
        subscribers = subscribers.join(wanted, "customer_id", "left_semi")
        applications = applications.join(wanted, "customer_id", "left_semi")
    customers = subscribers.select("customer_id", "full_name", "email", "phone_number")
    statuses = (
        db.service_connection.where(F.col("application_id").isNotNull())
        .select("application_id", connection_status_name(F.col("connection_status_id")).alias("connection_status"))
        .distinct()
    )
    last = (
        db.payment.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(F.max("payment_date").alias("last_date"))
    )
    apps = (
        applications.select("application_id", "customer_id", "plan_id")
        .join(db.tariff_plan.select("plan_id", F.col("plan_name").alias("current_plan")), "plan_id", "left")
        .join(statuses, "application_id", "left")
        .join(last, "application_id", "left")
    )
    rows = customers.join(apps, "customer_id", "left")
    return rows.groupBy("customer_id", "full_name", "email", "phone_number", "current_plan", "connection_status").agg(
        F.max("last_date").alias("last_payment_date")
    ).select(
        "customer_id", "full_name", "email", "phone_number", "current_plan", "connection_status", "last_payment_date",
        days_between(_date(as_of), F.col("last_payment_date")).alias("days_overdue"),
    )


def plan_statistics(db: ProviderTables, ids: DataFrame | None = None) -> DataFrame:
    """Per requested plan id: customers, active connections, mean payment and revenue.

    Payment measures run over the fanned-out join, where each payment row
    counts once per connection of its application.  An unknown id still gets a
    row of 0, 0, NULL, NULL.
    """
    wanted = _ids(ids, db.tariff_plan, "plan_id")
    plans = db.tariff_plan.join(wanted, "plan_id", "left_semi").select("plan_id")
    facts = application_facts(db, with_payments=True).join(plans, "plan_id", "left_semi")
    per_plan = facts.groupBy("plan_id").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("act").alias("active_connections"),
        F.sum(F.col("paid") * F.col("wc")).alias("revenue"),
        F.sum(F.col("k") * F.col("wc")).alias("amounts"),
    )
    return wanted.join(per_plan, "plan_id", "left").select(
        "plan_id",
        F.coalesce("total_customers", F.lit(0)).alias("total_customers"),
        F.coalesce("active_connections", F.lit(0)).alias("active_connections"),
        mean_of(F.col("revenue"), F.col("amounts")).alias("average_payment"),
        F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
    )


def overdue_payments(db: ProviderTables, days_threshold: int = 30, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Customers with an active connection whose last payment, per customer and price, is overdue.

    Plans of equal price merge.  The amount due is one list price.  Customers
    who never paid are absent.
    """
    facts = application_facts(db, with_payments=True).where(F.col("act") > 0)
    per_group = (
        facts.join(db.tariff_plan.select("plan_id", "price"), "plan_id")
        .groupBy("customer_id", "price")
        .agg(F.max("last_date").alias("last_payment_date"))
        .withColumn("days_overdue", days_between(_date(as_of), F.col("last_payment_date")))
        .where(F.col("days_overdue") > days_threshold)
    )
    return (
        per_group.join(db.subscriber.select("customer_id", "full_name", "phone_number", "email"), "customer_id")
        .select(
            "customer_id", "full_name", "phone_number", "email", "days_overdue", "last_payment_date",
            F.col("price").alias("amount_due"),
        )
        .orderBy(F.desc("days_overdue"))
    )


def employee_statistics(db: ProviderTables, ids: DataFrame | None = None) -> DataFrame:
    """Per requested employee id: applications, approvals, active connections, rate, mean days.

    Applications are matched through their customer id, as in the back office;
    there is no position join.  Unknown ids get 0, 0, 0, NULL, NULL.
    """
    wanted = _ids(ids, db.employee, "employee_id")
    known = db.employee.join(wanted, "employee_id", "left_semi").select("employee_id")
    stats = staff_application_stats(db).join(known, "employee_id", "left_semi")
    return wanted.join(stats, "employee_id", "left").select(
        "employee_id",
        F.coalesce("apps", F.lit(0)).alias("total_applications"),
        F.coalesce("approved", F.lit(0)).alias("approved_applications"),
        F.coalesce("act", F.lit(0)).alias("active_connections"),
        pct(F.col("approved"), F.col("apps")).alias("approval_rate"),
        mean_of(F.col("days_sum"), F.col("days_n")).alias("average_connection_time"),
    )


def available_equipment(db: ProviderTables) -> DataFrame:
    """Items never linked, as available, and every link to a non-active connection, as needing a check.

    A link whose connection id is NULL also reads as available; a link to a
    missing connection, or to one with no status, gives no row.  An item that
    is active elsewhere still gets a row per non-active link, as in the back office.
    """
    links = db.connection_equipment.where(F.col("equipment_id").isNotNull()).select("equipment_id", "connection_id")
    statuses = db.service_connection.select("connection_id", "connection_status_id")
    per_link = (
        links.join(statuses, "connection_id", "left")
        .where(
            F.col("connection_id").isNull()
            | (F.col("connection_status_id").isNotNull() & (F.col("connection_status_id") != CONN_ACTIVE))
        )
        .select(
            "equipment_id",
            F.when(F.col("connection_id").isNull(), F.lit(LABEL_AVAILABLE)).otherwise(F.lit(LABEL_NEEDS_CHECK)).alias("status"),
        )
    )
    unlinked = db.equipment.select("equipment_id").join(links, "equipment_id", "left_anti").select(
        "equipment_id", F.lit(LABEL_AVAILABLE).alias("status")
    )
    return (
        per_link.unionByName(unlinked)
        .join(db.equipment.select("equipment_id", "equipment_name", "model", "location"), "equipment_id")
        .select("equipment_id", "equipment_name", "model", "location", "status")
        .orderBy(F.asc_nulls_last("equipment_name"))
    )
