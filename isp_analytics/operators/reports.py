"""The twenty-one back-office reports.

Each report is a function from :class:`ProviderTables` to a lazy DataFrame with
the report's columns in order.  Sorting is applied last so that a caller who
writes the result can drop it; nothing is collected.

The reports keep the back office's own definitions even where they are odd:
counts and sums are taken over fanned-out joins, employees are matched to
applications through the *customer* id, and repeated rows are kept.  The
docstrings point such cases out.  :mod:`isp_analytics.operators.facts`
explains how fan-out is computed without building it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import (
    APP_APPROVED,
    APP_REJECTED,
    CONN_ACTIVE,
    LABEL_AVAILABLE,
    LABEL_IN_USE,
    LABEL_NEVER_USED,
    MONEY,
    URGENCY_CRITICAL,
    URGENCY_HIGH,
    URGENCY_MEDIUM,
    connection_status_name,
    count_if,
    day_label,
    days_between,
    mean_of,
    month_label,
    names,
    pct,
    person_name,
    quarter_label,
    ratio,
)
from isp_analytics.operators.facts import (
    application_facts,
    payment_totals,
    staff_application_stats,
)
from isp_analytics.sources.tables import ProviderTables

DEFAULT_AS_OF = dt.date(2024, 1, 1)


def _date(value: dt.date | str) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _staff(db: ProviderTables) -> DataFrame:
    """Employees with a known position, with display names."""
    return db.employee.join(db.job_position, "position_id").select(
        "employee_id",
        person_name(F.col("first_name"), F.col("last_name")).alias("employee_name"),
        "position_name",
        "email",
        "phone_number",
    )


def plan_active_revenue(db: ProviderTables) -> DataFrame:
    """Per plan, active connections and the list price summed once per active connection.

    Payments play no part.  Plans sharing a name stay separate.
    """
    active = (
        db.service_connection.where(F.col("connection_status_id") == CONN_ACTIVE)
        .groupBy("application_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_plan = (
        active.join(db.application.select("application_id", "plan_id"), "application_id")
        .groupBy("plan_id")
        .agg(F.sum("n").alias("active_connections"))
    )
    return (
        per_plan.join(db.tariff_plan, "plan_id")
        .select(
            "plan_id",
            "plan_name",
            "active_connections",
            "price",
            "speed",
            (F.col("price") * F.col("active_connections")).cast(MONEY).alias("total_revenue"),
        )
        .orderBy(F.desc("active_connections"))
    )


def recent_customer_payments(db: ProviderTables, months: int = 3) -> DataFrame:
    """Per customer and plan name, payments of the last ``months`` months.

    The window ends at the latest payment date in the whole table and starts
    ``months`` calendar months earlier (a missing day clamps to month end).
    Plans sharing a name merge; repeated payment rows count again.
    """
    payments = db.payment if db.payment_days is None else db.payment_days
    if db.application_payments is None:
        anchor = payments.select(F.max("payment_date")).scalar()
    else:
        anchor = db.application_payments.select(F.max("last_date")).scalar()
    in_window = F.col("application_id").isNotNull() & (F.col("payment_date") >= F.add_months(anchor, -months))
    name = "payment" if db.payment_days is None else "payment_days"
    recent = payment_totals(db.with_tables(**{name: payments.where(in_window)}), "application_id")
    per_app = recent.select("application_id", F.col("n_rows").alias("n"), F.col("paid").alias("total"), "k")
    rows = (
        per_app.join(db.application.select("application_id", "customer_id", "plan_id"), "application_id")
        .join(db.subscriber.select("customer_id", "full_name"), "customer_id")
        .join(db.tariff_plan.select("plan_id", "plan_name"), "plan_id")
    )
    return (
        rows.groupBy("customer_id", "plan_name")
        .agg(
            F.first("full_name").alias("full_name"),
            F.sum("n").alias("payment_count"),
            F.sum("total").alias("total"),
            F.sum("k").alias("k"),
        )
        .select(
            "customer_id",
            "full_name",
            "plan_name",
            "payment_count",
            F.col("total").cast(MONEY).alias("total_paid"),
            mean_of(F.col("total"), F.col("k")).alias("avg_payment"),
        )
        .orderBy(F.desc_nulls_first("total_paid"))
    )


def last_payment_by_customer(db: ProviderTables) -> DataFrame:
    """Latest payment date per customer over all their applications."""
    return (
        application_facts(db, with_payments=True)
        .where(F.col("last_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("last_date").alias("last_payment_date"))
    )


def overdue_customers(db: ProviderTables, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Active connections of customers whose last payment is more than ``days`` days old.

    One row per active connection of each application with a plan, so identical
    rows repeat.  Customers who never paid are absent.
    """
    overdue = last_payment_by_customer(db).withColumn(
        "days_since_last_payment", days_between(_date(as_of), F.col("last_payment_date"))
    ).where(F.col("days_since_last_payment") > days)
    active = db.service_connection.where(F.col("connection_status_id") == CONN_ACTIVE).select("application_id")
    rows = (
        db.application.select("application_id", "customer_id", "plan_id")
        .join(overdue, "customer_id")
        .join(active, "application_id")
        .join(db.tariff_plan.select("plan_id", "plan_name", "price"), "plan_id")
        .join(db.subscriber.select("customer_id", "full_name", "phone_number", "email"), "customer_id")
    )
    return rows.select(
        "customer_id", "full_name", "phone_number", "email", "plan_name", "price",
        "last_payment_date", "days_since_last_payment",
    ).orderBy(F.desc_nulls_first("days_since_last_payment"))


def employee_performance(db: ProviderTables) -> DataFrame:
    """Per employee with a position: applications, approvals, active connections, approval rate.

    Applications are matched where ``application.customer_id`` equals the
    employee id, as the back office does.
    """
    stats = staff_application_stats(db)
    return (
        _staff(db)
        .join(stats, "employee_id", "left")
        .select(
            "employee_id",
            "employee_name",
            "position_name",
            F.coalesce("apps", F.lit(0)).alias("total_applications"),
            F.coalesce("approved", F.lit(0)).alias("approved_applications"),
            F.coalesce("act", F.lit(0)).alias("active_connections"),
            pct(F.col("approved"), F.col("apps")).alias("approval_rate"),
        )
        .orderBy(F.desc("total_applications"))
    )


def plan_popularity_by_city(db: ProviderTables) -> DataFrame:
    """Per city and plan name: applications, distinct customers, mean list price, top speed."""
    per_customer = (
        db.application.select("customer_id", "plan_id")
        .join(db.tariff_plan.select("plan_id", "plan_name", "price", "speed"), "plan_id")
        .groupBy("customer_id", "plan_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("price_sum"),
            F.count("price").alias("price_n"),
            F.max("speed").alias("speed_max"),
        )
    )
    return (
        per_customer.join(db.subscriber.select("customer_id", "city"), "customer_id")
        .groupBy("city", "plan_name")
        .agg(
            F.sum("n").alias("total_applications"),
            F.count(F.lit(1)).alias("unique_customers"),
            mean_of(F.sum("price_sum"), F.sum("price_n")).alias("avg_plan_price"),
            F.max("speed_max").alias("max_speed"),
        )
        .orderBy(F.asc_nulls_last("city"), F.desc("total_applications"))
    )


def equipment_usage(db: ProviderTables) -> DataFrame:
    """Per item: link rows, distinct connections found, and their status names.

    Every status counts, although the back office titles the report as active
    equipment.  Unused items get 0, 0 and NULL.
    """
    per_link = (
        db.connection_equipment.where(F.col("equipment_id").isNotNull())
        .groupBy("equipment_id", "connection_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    conns = db.service_connection.select(
        F.col("connection_id").alias("found_id"), "connection_id", "connection_status_id"
    )
    per_item = (
        per_link.join(conns, "connection_id", "left")
        .groupBy("equipment_id")
        .agg(
            F.sum("links").alias("total_uses"),
            F.count("found_id").alias("unique_connections"),
            names(connection_status_name(F.col("connection_status_id"))).alias("connection_statuses"),
        )
    )
    return (
        db.equipment.join(per_item, "equipment_id", "left")
        .select(
            "equipment_id",
            "equipment_name",
            "model",
            F.coalesce("total_uses", F.lit(0)).alias("total_uses"),
            F.coalesce("unique_connections", F.lit(0)).alias("unique_connections"),
            "location",
            "connection_statuses",
        )
        .orderBy(F.desc("total_uses"))
    )


def monthly_conversion(db: ProviderTables) -> DataFrame:
    """Per application month: applications, approvals, active connections, rejections, rates.

    ``total_applications`` counts rows of the left join with connections, so an
    application counts once per connection (at least once), as in the back office.
    """
    facts = application_facts(db)
    return (
        facts.groupBy(F.trunc("application_date", "month").alias("month"))
        .agg(
            F.sum("wc").alias("total_applications"),
            count_if(F.col("application_status_id") == APP_APPROVED).alias("approved_applications"),
            F.sum("act").alias("active_connections"),
            count_if(F.col("application_status_id") == APP_REJECTED).alias("rejected_applications"),
        )
        .select(
            "month",
            month_label(F.col("month")).alias("month_year"),
            "total_applications",
            "approved_applications",
            "active_connections",
            "rejected_applications",
            pct(F.col("approved_applications"), F.col("total_applications")).alias("approval_pct"),
            pct(F.col("active_connections"), F.col("total_applications")).alias("conversion_pct"),
        )
        .orderBy(F.desc_nulls_first("month"))
    )


def time_to_connect(db: ProviderTables) -> DataFrame:
    """Per plan: rows and mean, fewest and most days from approved application to connection.

    Every connection of an approved application counts, reconnections included.
    """
    approved = db.application.where(F.col("application_status_id") == APP_APPROVED).select(
        "application_id", "plan_id", "application_date"
    )
    rows = db.service_connection.select("application_id", "connection_date").join(approved, "application_id")
    days = days_between(F.col("connection_date"), F.col("application_date"))
    per_plan = rows.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.sum(days).alias("days_sum"),
        F.count(days).alias("days_n"),
        F.min(days).alias("min_days_to_connect"),
        F.max(days).alias("max_days_to_connect"),
    )
    return (
        per_plan.join(db.tariff_plan.select("plan_id", "plan_name"), "plan_id")
        .select(
            "plan_id",
            "plan_name",
            "total_applications",
            mean_of(F.col("days_sum"), F.col("days_n")).alias("avg_days_to_connect"),
            "min_days_to_connect",
            "max_days_to_connect",
        )
        .orderBy(F.asc_nulls_last("avg_days_to_connect"))
    )


def rejections_by_city_plan(db: ProviderTables) -> DataFrame:
    """Per city, plan name, price and speed: rejections, share of all rejections, customers, dates.

    The share's denominator counts every rejected application before any join.
    """
    rejected = db.application.where(F.col("application_status_id") == APP_REJECTED)
    total = rejected.select(F.count(F.lit(1))).scalar()
    per_customer = (
        rejected.select("customer_id", "plan_id", "application_date")
        .join(db.tariff_plan.select("plan_id", "plan_name", "price", "speed"), "plan_id")
        .groupBy("customer_id", "plan_name", "price", "speed")
        .agg(F.count(F.lit(1)).alias("n"), F.min("application_date").alias("d0"), F.max("application_date").alias("d1"))
    )
    return (
        per_customer.join(db.subscriber.select("customer_id", "city"), "customer_id")
        .groupBy("city", "plan_name", "price", "speed")
        .agg(
            F.sum("n").alias("rejections"),
            F.count(F.lit(1)).alias("unique_customers"),
            F.min("d0").alias("first"),
            F.max("d1").alias("last"),
        )
        .select(
            "city",
            "plan_name",
            "price",
            "speed",
            "rejections",
            pct(F.col("rejections"), total).alias("rejection_share_pct"),
            "unique_customers",
            day_label(F.col("first")).alias("first_rejection"),
            day_label(F.col("last")).alias("last_rejection"),
        )
        .orderBy(F.desc("rejections"), F.asc_nulls_last("city"))
    )


def repeat_connections(db: ProviderTables) -> DataFrame:
    """Customers with more than one connection, with the plan of their latest-dated application.

    The latest application is taken over all the customer's applications, of
    any status; applications tied on that date give a row each.
    """
    # The latest date per customer is a grouped maximum, combined map-side, then
    # joined back; a window per customer would sort a very busy customer's rows in one task.
    per_customer = (
        application_facts(db)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("n_conn").alias("total_connections"),
            F.sum("ended").alias("disconnections"),
            F.max("last_connected").alias("last_connection_date"),
            F.max("application_date").alias("application_date"),
        )
        .where(F.col("total_connections") > 1)
    )
    plans = db.tariff_plan.select("plan_id", F.col("plan_name").alias("current_plan"), F.col("price").alias("current_price"))
    return (
        db.application.select("customer_id", "plan_id", "application_date")
        .join(per_customer, ["customer_id", "application_date"])
        .join(plans, "plan_id")
        .join(db.subscriber.select("customer_id", "full_name"), "customer_id")
        .select(
            "customer_id", "full_name", "total_connections", "disconnections", "last_connection_date",
            "current_plan", "current_price",
        )
        .orderBy(F.desc("total_connections"))
    )


def position_workload(db: ProviderTables) -> DataFrame:
    """Per job position: staff rows, applications, applications per employee, active, contact share.

    ``employee_count`` counts rows of the fanned-out join (an employee counts
    once per joined application and connection row), and the contact share is
    taken over all joined rows, as in the back office.
    """
    stats = staff_application_stats(db)
    per_employee = db.employee.where(F.col("position_id").isNotNull()).join(stats, "employee_id", "left").select(
        "position_id",
        F.greatest(F.coalesce("rows", F.lit(0)), F.lit(1)).alias("rows"),
        F.coalesce("apps", F.lit(0)).alias("apps"),
        F.coalesce("act", F.lit(0)).alias("act"),
        (F.col("phone_number").isNotNull() & F.col("email").isNotNull()).alias("complete"),
    )
    per_position = per_employee.groupBy("position_id").agg(
        F.sum("rows").alias("employee_count"),
        F.sum("apps").alias("total_applications"),
        F.sum("act").alias("active_connections"),
        F.sum(F.when(F.col("complete"), F.col("rows")).otherwise(F.lit(0))).alias("complete_rows"),
    )
    return (
        db.job_position.join(per_position, "position_id", "left")
        .select(
            "position_id",
            "position_name",
            F.coalesce("employee_count", F.lit(0)).alias("employee_count"),
            F.coalesce("total_applications", F.lit(0)).alias("total_applications"),
            ratio(F.col("total_applications"), F.col("employee_count")).alias("applications_per_employee"),
            F.coalesce("active_connections", F.lit(0)).alias("active_connections"),
            # A position without staff still gives one joined row, with no contacts.
            pct(F.coalesce("complete_rows", F.lit(0)), F.coalesce("employee_count", F.lit(1))).alias(
                "contact_complete_pct"
            ),
        )
        .orderBy(F.desc("employee_count"))
    )


def employee_ranking(db: ProviderTables) -> DataFrame:
    """Employees with applications, sorted by approval percentage and volume.

    Adds the mean days from application to each of its connections.  There is
    no rank column; the order is the ranking.
    """
    stats = staff_application_stats(db).where(F.col("apps") > 0)
    return (
        _staff(db)
        .join(stats, "employee_id")
        .select(
            "employee_id",
            "employee_name",
            "position_name",
            F.col("apps").alias("total_applications"),
            F.col("approved").alias("approved_applications"),
            pct(F.col("approved"), F.col("apps")).alias("approval_pct"),
            mean_of(F.col("days_sum"), F.col("days_n")).alias("avg_days_to_connect"),
            F.col("act").alias("active_connections"),
        )
        .orderBy(F.desc_nulls_first("approval_pct"), F.desc("total_applications"))
    )


def employee_monthly_trend(db: ProviderTables) -> DataFrame:
    """Per application month and employee: applications, approvals, their share, active connections.

    Months without applications are neither listed nor filled.
    """
    stats = staff_application_stats(db, group_by_month=True).where(F.col("month").isNotNull())
    return (
        _staff(db)
        .join(stats, "employee_id")
        .select(
            "month",
            month_label(F.col("month")).alias("month_year"),
            "employee_id",
            "employee_name",
            "position_name",
            F.col("apps").alias("total_applications"),
            F.col("approved").alias("approved_applications"),
            pct(F.col("approved"), F.col("apps")).alias("approval_pct"),
            F.col("act").alias("active_connections"),
        )
        .orderBy(F.desc("month"), F.desc("approved_applications"))
    )


def _connections_by_customer(db: ProviderTables) -> DataFrame:
    return db.service_connection.select("connection_id", "application_id").join(
        db.application.where(F.col("customer_id").isNotNull()).select("application_id", "customer_id"),
        "application_id",
    )


def employee_equipment(db: ProviderTables) -> DataFrame:
    """Per employee with connections: distinct items, their names, connections, items per connection."""
    conns = _connections_by_customer(db)
    total = (
        application_facts(db)
        .where(F.col("n_conn") > 0)
        .groupBy(F.col("customer_id").alias("employee_id"))
        .agg(F.sum("n_conn").alias("total_connections"))
    )
    items = (
        db.connection_equipment.where(F.col("equipment_id").isNotNull())
        .select("connection_id", "equipment_id")
        .join(conns, "connection_id")
        .select(F.col("customer_id").alias("employee_id"), "equipment_id")
        .distinct()
        .join(db.equipment.select("equipment_id", "equipment_name"), "equipment_id", "left")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("equipment_count"), names(F.col("equipment_name")).alias("equipment_names"))
    )
    return (
        _staff(db)
        .join(total, "employee_id")
        .join(items, "employee_id", "left")
        .select(
            "employee_id",
            "employee_name",
            "position_name",
            F.coalesce("equipment_count", F.lit(0)).alias("equipment_count"),
            "equipment_names",
            "total_connections",
            ratio(F.coalesce("equipment_count", F.lit(0)), F.col("total_connections")).alias(
                "equipment_per_connection"
            ),
        )
        .orderBy(F.desc("equipment_count"))
    )


def employee_rejections(db: ProviderTables) -> DataFrame:
    """Rejections per employee, shared against every distinct per-employee rejection total.

    The back office cross-joins each employee's row with the rejection count of
    every employee, where a grand total was evidently meant; the result has one
    row per employee and per distinct total (``rejection_base``), 0 included.
    Only the distinct totals are joined: there are at most ``sqrt(2 * R) + 2``
    of them for ``R`` rejected applications, since distinct counts
    ``0 < t1 < t2 < ...`` must sum to at most ``R``, so broadcasting them is bounded.
    """
    rejected = db.application.where(F.col("application_status_id") == APP_REJECTED).select(
        F.col("customer_id").alias("employee_id"), "application_id", "plan_id"
    )
    counts = rejected.groupBy("employee_id").agg(F.count(F.lit(1)).alias("t"))
    bases = (
        db.employee.select("employee_id")
        .join(counts, "employee_id", "left")
        .select(F.coalesce("t", F.lit(0)).alias("rejection_base"))
        .distinct()
    )
    per_employee = (
        rejected.join(db.tariff_plan.select("plan_id", "plan_name"), "plan_id", "left")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("rejections"), names(F.col("plan_name")).alias("rejected_plans"))
    )
    return (
        _staff(db)
        .join(per_employee, "employee_id")
        .crossJoin(F.broadcast(bases))
        .select(
            "employee_id",
            "rejection_base",
            "employee_name",
            "position_name",
            "rejections",
            pct(F.col("rejections"), F.col("rejections")).alias("rejection_pct"),
            pct(F.col("rejections"), F.col("rejection_base")).alias("rejection_share_pct"),
            "rejected_plans",
        )
        .orderBy(F.desc("rejections"))
    )


def monthly_finance(db: ProviderTables) -> DataFrame:
    """Per payment month: payments, revenue with the connection fan-out, customers, averages.

    Each payment row counts once per connection of its application (at least
    once) in ``total_revenue``, and repeated rows count again, as in the back office.
    """
    per_app_month = payment_totals(db, "application_id", F.trunc("payment_date", "month").alias("month"))
    per_app_month = per_app_month.where(F.col("application_id").isNotNull())
    return finance_by_month(db, per_app_month.select("application_id", "month", "n_ids", F.col("paid").alias("amount")))


def finance_by_month(db: ProviderTables, per_app_month: DataFrame) -> DataFrame:
    """Finish :func:`monthly_finance` from per application and month payment totals.

    ``per_app_month`` has one row per (application_id, month) with ``n_ids``
    distinct payments and ``amount`` summed over all their rows.
    """
    apps = application_facts(db).select("application_id", "customer_id", "wc", "act")
    rows = per_app_month.join(apps, "application_id").select(
        "month", "customer_id", "n_ids", (F.col("amount") * F.col("wc")).alias("revenue"), "act"
    )
    totals = rows.groupBy("month").agg(
        F.sum("n_ids").alias("payments_count"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.count_distinct("customer_id").alias("paying_customers"),
        F.sum("act").alias("active_connections"),
    )
    return finance_rows(totals).orderBy(F.desc_nulls_first("month"))


def finance_rows(totals: DataFrame) -> DataFrame:
    """The columns of :func:`monthly_finance` from each month's counts and revenue."""
    return totals.select(
        "month",
        month_label(F.col("month")).alias("month_year"),
        "payments_count",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("payments_count")).alias("avg_payment"),
        "paying_customers",
        "active_connections",
        ratio(F.col("total_revenue"), F.col("active_connections")).alias("revenue_per_connection"),
    )


def plan_effectiveness(db: ProviderTables) -> DataFrame:
    """Per plan, unused ones included: applications, approvals, active, revenue per active, cities.

    Revenue sums every payment row once per connection of its application.
    """
    facts = application_facts(db, with_payments=True).join(
        db.subscriber.select("customer_id", "city"), "customer_id", "left"
    )
    per_plan = facts.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("total_applications"),
        count_if(F.col("application_status_id") == APP_APPROVED).alias("approved_applications"),
        F.sum("act").alias("active_connections"),
        F.sum(F.col("paid") * F.col("wc")).alias("revenue"),
        names(F.col("city")).alias("cities"),
    )
    return (
        db.tariff_plan.join(per_plan, "plan_id", "left")
        .select(
            "plan_id",
            "plan_name",
            "price",
            "speed",
            F.coalesce("total_applications", F.lit(0)).alias("total_applications"),
            F.coalesce("approved_applications", F.lit(0)).alias("approved_applications"),
            F.coalesce("active_connections", F.lit(0)).alias("active_connections"),
            ratio(F.col("revenue"), F.col("active_connections")).alias("revenue_per_connection"),
            "cities",
        )
        .orderBy(F.desc("active_connections"))
    )


def quarterly_connections(db: ProviderTables) -> DataFrame:
    """Per quarter of connection date: new, ended, active connections, items and revenue.

    Revenue is that of the connection's application, counted once per link of
    the connection (at least once) and in the connection's quarter whenever paid.
    """
    links = db.connection_equipment.where(F.col("connection_id").isNotNull()).groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("n_links")
    )
    paid = application_facts(db, with_payments=True).where(F.col("n_rows") > 0).select("application_id", "paid")
    conns = (
        db.service_connection.select(
            "connection_id", "application_id", "connection_status_id", "disconnection_date",
            F.trunc("connection_date", "quarter").alias("quarter_start"),
        )
        .join(links, "connection_id", "left")
        .join(paid, "application_id", "left")
    )
    per_quarter = conns.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("new_connections"),
        count_if(F.col("disconnection_date").isNotNull()).alias("disconnections"),
        count_if(F.col("connection_status_id") == CONN_ACTIVE).alias("active_connections"),
        F.sum(F.col("paid") * F.greatest(F.coalesce("n_links", F.lit(0)), F.lit(1))).cast(MONEY).alias("total_revenue"),
    )
    items = (
        db.connection_equipment.where(F.col("equipment_id").isNotNull())
        .select("connection_id", "equipment_id")
        .join(
            db.service_connection.select("connection_id", F.trunc("connection_date", "quarter").alias("quarter_start")),
            "connection_id",
        )
        .groupBy("quarter_start")
        .agg(F.count_distinct("equipment_id").alias("equipment_used"))
    )
    return (
        per_quarter.join(items, per_quarter["quarter_start"].eqNullSafe(items["quarter_start"]), "left")
        .select(
            per_quarter["quarter_start"],
            quarter_label(per_quarter["quarter_start"]).alias("quarter"),
            "new_connections",
            "disconnections",
            "active_connections",
            F.coalesce("equipment_used", F.lit(0)).alias("equipment_used"),
            "total_revenue",
            ratio(F.col("total_revenue"), F.col("active_connections")).alias("revenue_per_connection"),
        )
        .orderBy(F.desc_nulls_first("quarter_start"))
    )


def city_distribution(db: ProviderTables) -> DataFrame:
    """Per city: customers, active connections, mean price and speed, plans, revenue, plan names.

    The means and the revenue run over the fanned-out join of connections and
    payments: an application weighs ``max(c,1) * max(p,1)`` in the means and
    its paid amount counts ``max(c,1)`` times.
    """
    apps = application_facts(db, with_payments=True).join(
        db.tariff_plan.select("plan_id", F.col("plan_id").alias("found_plan"), "plan_name", "price", "speed"),
        "plan_id",
        "left",
    )
    w = F.col("wc") * F.col("wp")
    per_customer = apps.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("act").alias("act"),
        F.sum(F.col("price") * w).alias("price_sum"),
        F.sum(F.when(F.col("price").isNotNull(), w)).alias("price_n"),
        F.sum(F.col("speed").cast("decimal(20,0)") * w).alias("speed_sum"),
        F.sum(F.when(F.col("speed").isNotNull(), w)).alias("speed_n"),
        F.sum(F.col("paid") * F.col("wc")).alias("revenue"),
    )
    customers = db.subscriber.select("customer_id", "city").join(per_customer, "customer_id", "left")
    per_city = customers.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("act"), F.lit(0)).alias("active_connections"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.sum("revenue").alias("revenue"),
    )
    plans = (
        db.application.where(F.col("customer_id").isNotNull())
        .select("customer_id", "plan_id")
        .join(db.tariff_plan.select(F.col("plan_id"), F.col("plan_id").alias("found_plan"), "plan_name"), "plan_id")
        .select("customer_id", "found_plan", "plan_name")
        .distinct()
        .join(db.subscriber.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(F.count_distinct("found_plan").alias("plans_used"), names(F.col("plan_name")).alias("plan_names"))
    )
    return (
        per_city.join(plans, per_city["city"].eqNullSafe(plans["city"]), "left")
        .select(
            per_city["city"],
            "total_customers",
            "active_connections",
            mean_of(F.col("price_sum"), F.col("price_n")).alias("avg_price"),
            mean_of(F.col("speed_sum"), F.col("speed_n")).alias("avg_speed"),
            F.coalesce("plans_used", F.lit(0)).alias("plans_used"),
            F.col("revenue").cast(MONEY).alias("total_revenue"),
            "plan_names",
        )
        .orderBy(F.desc("total_customers"))
    )


def equipment_summary(db: ProviderTables) -> DataFrame:
    """Per item: linked, active and ended connections, first and last use, and a usage label."""
    links = (
        db.connection_equipment.where(F.col("equipment_id").isNotNull() & F.col("connection_id").isNotNull())
        .select("equipment_id", "connection_id")
        .distinct()
    )
    conns = db.service_connection.select(
        "connection_id", F.lit(True).alias("found"), "connection_status_id", "disconnection_date", "connection_date"
    )
    per_item = (
        links.join(conns, "connection_id", "left")
        .groupBy("equipment_id")
        .agg(
            F.count(F.lit(1)).alias("total_connections"),
            count_if(F.col("connection_status_id") == CONN_ACTIVE).alias("active_connections"),
            count_if(F.col("found") & F.col("disconnection_date").isNotNull()).alias("completed_connections"),
            F.min("connection_date").alias("first"),
            F.max("connection_date").alias("last"),
        )
    )
    total = F.coalesce(F.col("total_connections"), F.lit(0))
    active = F.coalesce(F.col("active_connections"), F.lit(0))
    return (
        db.equipment.join(per_item, "equipment_id", "left")
        .select(
            "equipment_id",
            "equipment_name",
            "model",
            "location",
            total.alias("total_connections"),
            active.alias("active_connections"),
            F.coalesce("completed_connections", F.lit(0)).alias("completed_connections"),
            day_label(F.col("first")).alias("first_use"),
            day_label(F.col("last")).alias("last_use"),
            F.when(active > 0, F.lit(LABEL_IN_USE))
            .when(total == 0, F.lit(LABEL_NEVER_USED))
            .otherwise(F.lit(LABEL_AVAILABLE))
            .alias("status"),
        )
        .orderBy(F.desc("total_connections"))
    )


def payment_aging(db: ProviderTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer, plan name and price with an active connection: payment age and urgency.

    Keeps groups whose last payment is more than 15 days old.  ``total_paid``
    counts each payment row once per active connection of its application.
    Urgency is critical above 60 days, high above 30 and medium otherwise (a
    "low" tier can never occur after the 15-day filter).
    """
    facts = application_facts(db, with_payments=True).where(F.col("act") > 0)
    rows = facts.join(db.tariff_plan.select("plan_id", "plan_name", "price"), "plan_id")
    per_group = rows.groupBy("customer_id", "plan_name", "price").agg(
        F.max("last_date").alias("last"),
        F.sum("n_ids").alias("total_payments"),
        F.sum(F.col("paid") * F.col("act")).alias("total_paid"),
    )
    days = days_between(_date(as_of), F.col("last"))
    return (
        per_group.withColumn("days_overdue", days)
        .where(F.col("days_overdue") > 15)
        .join(db.subscriber.select("customer_id", "full_name", "phone_number", "email"), "customer_id")
        .select(
            "customer_id",
            "full_name",
            "phone_number",
            "email",
            "plan_name",
            "price",
            day_label(F.col("last")).alias("last_payment"),
            "days_overdue",
            "total_payments",
            F.col("total_paid").cast(MONEY).alias("total_paid"),
            F.when(F.col("days_overdue") > 60, F.lit(URGENCY_CRITICAL))
            .when(F.col("days_overdue") > 30, F.lit(URGENCY_HIGH))
            .otherwise(F.lit(URGENCY_MEDIUM))
            .alias("urgency"),
        )
        .orderBy(F.desc("days_overdue"))
    )


#: Every report by name, with its default parameters.
REPORTS = {
    "plan_active_revenue": plan_active_revenue,
    "recent_customer_payments": recent_customer_payments,
    "overdue_customers": overdue_customers,
    "employee_performance": employee_performance,
    "plan_popularity_by_city": plan_popularity_by_city,
    "equipment_usage": equipment_usage,
    "monthly_conversion": monthly_conversion,
    "time_to_connect": time_to_connect,
    "rejections_by_city_plan": rejections_by_city_plan,
    "repeat_connections": repeat_connections,
    "position_workload": position_workload,
    "employee_ranking": employee_ranking,
    "employee_monthly_trend": employee_monthly_trend,
    "employee_equipment": employee_equipment,
    "employee_rejections": employee_rejections,
    "monthly_finance": monthly_finance,
    "plan_effectiveness": plan_effectiveness,
    "quarterly_connections": quarterly_connections,
    "city_distribution": city_distribution,
    "equipment_summary": equipment_summary,
    "payment_aging": payment_aging,
}
