"""Per-application and per-customer aggregates shared by the reports.

Connections and payments are both children of an application, so a report
that joins both multiplies rows: an application with ``c`` connections and
``p`` payment rows yields ``c * p`` joined rows, and its counts and sums are
taken over those rows.  Rather than materialising that product, the reports
aggregate each child table to one row per application first and multiply by
the other side's row count (the *weight*).  The results equal the plain joins
because every key except ``payment_id`` is unique and payment copies are exact.

Aggregating before the join also defuses skew: one application may hold a large
share of all payments, but ``groupBy(application_id)`` combines rows map-side,
so the hot key reaches the shuffle as one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import APP_APPROVED, APP_REJECTED, CONN_ACTIVE, count_if, days_between
from isp_analytics.sources.tables import ProviderTables


def connection_facts(connections: DataFrame) -> DataFrame:
    """One row per application with connections.

    ``n_conn`` counts connection rows, ``act`` active ones (status 1) and
    ``ended`` those with an end date; ``last_connected`` is the latest connection date.
    """
    return (
        connections.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(
            F.count(F.lit(1)).alias("n_conn"),
            count_if(F.col("connection_status_id") == CONN_ACTIVE).alias("act"),
            count_if(F.col("disconnection_date").isNotNull()).alias("ended"),
            F.max("connection_date").alias("last_connected"),
        )
    )


def payment_totals(db: ProviderTables, *by: str | F.Column) -> DataFrame:
    """Payments grouped ``by`` columns made from ``application_id`` and ``payment_date``.

    ``paid`` sums every row's amount (copies included; NULL if all are NULL),
    ``k`` counts non-null amounts, ``n_rows`` counts rows, ``n_ids`` counts
    distinct payment ids and ``last_date`` is the latest payment date.  Where the tables come with stored
    totals per application and day, these are added up instead: copies of a payment are exact, so no id is in two groups.
    """
    if db.payment_days is None:
        return db.payment.groupBy(*by).agg(
            F.sum("amount").alias("paid"),
            F.count("amount").alias("k"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("payment_id").alias("n_ids"),
            F.max("payment_date").alias("last_date"),
        )
    return db.payment_days.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("paid", "k", "n_rows", "n_ids")), F.max("payment_date").alias("last_date")
    )


def payment_facts(db: ProviderTables) -> DataFrame:
    """One row per application with payment rows: the columns of :func:`payment_totals`, stored ones where the tables come with them."""
    totals = payment_totals(db, "application_id") if db.application_payments is None else db.application_payments
    return totals.where(F.col("application_id").isNotNull())


def application_facts(db: ProviderTables, with_payments: bool = False) -> DataFrame:
    """Every application with its connection facts (and optionally payment facts).

    Adds ``wc = max(n_conn, 1)``, the number of rows the application
    contributes to a left join with its connections, and, with payments,
    ``wp = max(n_rows, 1)``.  Where the tables come with stored facts, these are returned.
    """
    if db.application_facts is not None:
        return db.application_facts
    apps = db.application.select(
        "application_id", "customer_id", "plan_id", "application_date", "application_status_id"
    )
    out = apps.join(connection_facts(db.service_connection), "application_id", "left").select(
        *apps.columns,
        F.coalesce("n_conn", F.lit(0)).alias("n_conn"),
        F.coalesce("act", F.lit(0)).alias("act"),
        F.coalesce("ended", F.lit(0)).alias("ended"),
        "last_connected",
        F.greatest(F.coalesce("n_conn", F.lit(0)), F.lit(1)).alias("wc"),
    )
    if with_payments:
        out = out.join(payment_facts(db), "application_id", "left").select(
            *out.columns,
            "paid",
            F.coalesce("k", F.lit(0)).alias("k"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce("n_ids", F.lit(0)).alias("n_ids"),
            "last_date",
            F.greatest(F.coalesce("n_rows", F.lit(0)), F.lit(1)).alias("wp"),
        )
    return out


def connect_days_by_application(db: ProviderTables) -> DataFrame:
    """Per application, the sum and count of days from application to each connection.

    Only connections where both dates are known count.
    """
    conns = db.service_connection.where(
        F.col("application_id").isNotNull() & F.col("connection_date").isNotNull()
    ).select("application_id", "connection_date")
    apps = db.application.where(F.col("application_date").isNotNull()).select("application_id", "application_date")
    return (
        conns.join(apps, "application_id")
        .groupBy("application_id")
        .agg(
            F.sum(days_between(F.col("connection_date"), F.col("application_date"))).alias("days_sum"),
            F.count(F.lit(1)).alias("days_n"),
        )
    )


def staff_application_stats(db: ProviderTables, group_by_month: bool = False) -> DataFrame:
    """Application measures per customer id, which the staff reports match to employee ids.

    The back office ties employees to applications by comparing the employee id
    with the application's *customer* id.  This frame holds, per customer id
    (and per application month when asked): ``apps`` distinct applications,
    ``approved`` (status 3), ``rejected`` (status 4), ``act`` active
    connections, ``rows`` the rows those applications give in a left join with
    their connections, and ``days_sum``/``days_n`` for the mean days to connect.
    Where the tables come with stored measures per employee and month, these are
    added up instead; they hold the ids of employees only.
    """
    if db.staff_months is not None:
        measures = ("apps", "approved", "rejected", "act", "rows", "days_sum", "days_n")
        by = ("employee_id", "month") if group_by_month else ("employee_id",)
        return db.staff_months.groupBy(*by).agg(*(F.sum(name).alias(name) for name in measures))
    facts = application_facts(db).join(connect_days_by_application(db), "application_id", "left")
    keys = [F.col("customer_id").alias("employee_id")]
    if group_by_month:
        keys.append(F.trunc("application_date", "month").alias("month"))
    return (
        facts.where(F.col("customer_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("apps"),
            count_if(F.col("application_status_id") == APP_APPROVED).alias("approved"),
            count_if(F.col("application_status_id") == APP_REJECTED).alias("rejected"),
            F.sum("act").alias("act"),
            F.sum("wc").alias("rows"),
            F.sum("days_sum").alias("days_sum"),
            F.sum(F.coalesce("days_n", F.lit(0))).alias("days_n"),
        )
    )
