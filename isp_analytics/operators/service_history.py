"""Reports that follow customers, connections and equipment over time.

Periods of service are turned into changes on a date before anything is
ordered, and the changes of one customer, application or item are first added up per
day or month.  The window over a very busy one then sees no more rows than its
history has days, however many connections or payments it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import CONN_ACTIVE, MONEY, mean_of
from isp_analytics.operators.reports import DEFAULT_AS_OF, _date
from isp_analytics.operators.writes import DISCONNECT_SERVICE
from isp_analytics.sources.tables import ProviderTables

#: End of a period that is still running.
OPEN_END = dt.date(9999, 12, 31)


def plan_switches(db: ProviderTables) -> DataFrame:
    """Customers whose latest application names another plan than the one before it.

    Applications are ordered by date, then id; those without a date are left out.  A
    customer has no row if either of the two names no known plan.  ``price_change``
    is positive for an upgrade.
    """
    newest_first = Window.partitionBy("customer_id").orderBy(F.desc("application_date"), F.desc("application_id"))
    last_two = (
        db.application.where(F.col("application_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", "plan_id", "application_date", F.row_number().over(newest_first).alias("place"))
        .where(F.col("place") <= 2)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("place") == 1, F.col("application_date"))).alias("switch_date"),
            F.max(F.when(F.col("place") == 1, F.col("plan_id"))).alias("new_id"),
            F.max(F.when(F.col("place") == 2, F.col("plan_id"))).alias("old_id"),
        )
        .where(F.col("new_id") != F.col("old_id"))
    )
    old = db.tariff_plan.select(F.col("plan_id").alias("old_id"), F.col("plan_name").alias("old_plan"), F.col("price").alias("old_price"))
    new = db.tariff_plan.select(F.col("plan_id").alias("new_id"), F.col("plan_name").alias("new_plan"), F.col("price").alias("new_price"))
    return (
        last_two.join(old, "old_id").join(new, "new_id").join(db.subscriber.select("customer_id", "full_name"), "customer_id")
        .select(
            "customer_id", "full_name", "switch_date", "old_plan", "new_plan", "old_price", "new_price",
            (F.col("new_price") - F.col("old_price")).cast("decimal(11,2)").alias("price_change"),
        )
    )


def equipment_idle_time(db: ProviderTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Periods in which an item that was in use before is linked to no running connection.

    A connection without an end date keeps its items for good.  The period after the
    last use lasts to ``as_of`` and has no ``idle_until``.
    """
    uses = db.service_connection.where(
        F.col("connection_date").isNotNull()
        & (F.col("disconnection_date").isNull() | (F.col("disconnection_date") >= F.col("connection_date")))
    ).select("connection_id", "connection_date", F.coalesce("disconnection_date", F.lit(OPEN_END)).alias("end"))
    per_start = (
        db.connection_equipment.where(F.col("equipment_id").isNotNull())
        .join(uses, "connection_id")
        .groupBy("equipment_id", "connection_date")
        .agg(F.max("end").alias("end"))
    )
    in_order = Window.partitionBy("equipment_id").orderBy("connection_date")
    periods = per_start.select(
        "equipment_id",
        F.max("end").over(in_order).alias("idle_from"),
        F.lead("connection_date").over(in_order).alias("idle_until"),
    ).withColumn("_until", F.coalesce("idle_until", _date(as_of)))
    return (
        periods.where(F.col("_until") > F.col("idle_from"))
        .join(db.equipment.select("equipment_id", "equipment_name", "model", "location"), "equipment_id")
        .select(
            "equipment_id", "equipment_name", "model", "location", "idle_from", "idle_until",
            F.datediff("_until", "idle_from").alias("idle_days"),
        )
    )


def disconnection_reasons(db: ProviderTables) -> DataFrame:
    """Connections that customers asked to end, per stated reason, with service time and list price.

    Only the last request for a connection counts.  Case and outer spaces of a reason
    do not matter; missing and empty reasons are one group.
    """
    last = (
        db.service_call.where((F.col("call_type") == DISCONNECT_SERVICE) & F.col("connection_id").isNotNull())
        .groupBy("connection_id")
        .agg(F.max_by(F.struct("reason", "called_at"), "call_id").alias("request"))
    )
    reason = F.lower(F.trim("request.reason"))
    days = F.datediff(F.to_date("request.called_at"), F.col("connection_date"))
    return (
        last.join(db.service_connection.select("connection_id", "application_id", "connection_date"), "connection_id")
        .join(db.application.select("application_id", "plan_id"), "application_id", "left")
        .join(db.tariff_plan.select("plan_id", "price"), "plan_id", "left")
        .groupBy(F.when(reason != "", reason).alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("connections"),
            F.sum(F.coalesce("price", F.lit(0))).cast(MONEY).alias("lost_price"),
            mean_of(F.sum(days), F.count(days)).alias("avg_days_served"),
        )
    )


def _priced_applications(db: ProviderTables) -> DataFrame:
    plans = db.tariff_plan.where(F.col("price") > 0).select("plan_id", "price")
    return db.application.join(plans, "plan_id").select("application_id", "customer_id", "price")


def recurring_revenue_movement(db: ProviderTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Change of the revenue at each month's end by new, returning, growing, shrinking and lost customers.

    A customer's revenue is the sum of the plan prices of the connections that serve on
    the last day of the month.  There is a row for every month from the first with
    revenue to the last that ended before ``as_of``.
    """
    end = F.coalesce("disconnection_date", F.when(F.col("connection_status_id") == CONN_ACTIVE, F.lit(OPEN_END)))
    this_month = F.trunc(_date(as_of), "month")
    # A connection adds its price in its first month and takes it back in the first one whose last day it misses.
    served = db.service_connection.select(
        "application_id",
        F.trunc("connection_date", "month").alias("joined"),
        F.when(end == F.lit(OPEN_END), end).otherwise(F.trunc(F.date_add(end, 1), "month")).alias("gone"),
    ).where(F.col("joined") < F.col("gone"))
    changes = (
        served.join(_priced_applications(db).where(F.col("customer_id").isNotNull()), "application_id")
        .select(
            "customer_id",
            F.inline(F.array(
                F.struct(F.col("joined").alias("month"), F.col("price").cast(MONEY).alias("change")),
                F.struct(F.col("gone").alias("month"), (-F.col("price")).cast(MONEY).alias("change")),
            )),
        )
        .where(F.col("month") < this_month)
        .groupBy("customer_id", "month")
        .agg(F.sum("change").cast(MONEY).alias("change"))
    )
    history = Window.partitionBy("customer_id").orderBy("month")
    now, before = F.col("now"), F.col("before")
    movements = (
        changes.withColumn("now", F.sum("change").over(history))
        .withColumn("before", F.col("now") - F.col("change"))
        .withColumn("known", F.coalesce(F.max("now").over(history.rowsBetween(Window.unboundedPreceding, -1)) > 0, F.lit(False)))
        .groupBy("month")
        .agg(
            F.sum((now > 0).cast("int") - (before > 0).cast("int")).alias("joined"),
            F.sum(F.when((before == 0) & ~F.col("known"), now)).alias("new"),
            F.sum(F.when((before == 0) & F.col("known"), now)).alias("returned"),
            F.sum(F.when((before > 0) & (now > before), now - before)).alias("grown"),
            F.sum(F.when((now > 0) & (now < before), before - now)).alias("shrunk"),
            F.sum(F.when(now == 0, before)).alias("lost"),
        )
    )
    months = movements.agg(F.min("month").alias("first")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", F.add_months(this_month, -1), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    # One row per calendar month, so this window may run in a single task.
    so_far = Window.orderBy("month")
    kinds = ["new", "returned", "grown", "shrunk", "lost"]
    monthly = months.join(movements, "month", "left").fillna(0, ["joined", *kinds])
    net = F.col("new") + F.col("returned") + F.col("grown") - F.col("shrunk") - F.col("lost")
    return monthly.withColumns({"net": net, "closing": F.sum(net).over(so_far), "customers": F.sum("joined").over(so_far)}).select(
        "month",
        "customers",
        (F.col("closing") - F.col("net")).cast(MONEY).alias("opening"),
        *(F.col(kind).cast(MONEY).alias(kind) for kind in kinds),
        F.col("closing").cast(MONEY).alias("closing"),
    )


def account_settlement(db: ProviderTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly charges of each application, settled from its payments, the oldest month first.

    Every connection owes the full plan price for each calendar month in which it served
    a day.  ``paid_on`` is the day from which the payments cover the month and all before it
    up to ``as_of``; a later refund that uncovers the month moves it on.
    """
    today = _date(as_of)
    end = F.coalesce("disconnection_date", F.when(F.col("connection_status_id") == CONN_ACTIVE, today))
    served = (
        db.service_connection.where(F.col("application_id").isNotNull() & end.isNotNull())
        .select("application_id", "connection_date", F.least(end, today).alias("end"))
        .where(F.col("connection_date") <= F.col("end"))
    )
    per_month = (
        served.select(
            "application_id",
            F.explode(F.sequence(F.trunc("connection_date", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        )
        .groupBy("application_id", "month")
        .agg(F.count(F.lit(1)).alias("connections"))
    )
    by_month = Window.partitionBy("application_id").orderBy("month")
    charges = (
        per_month.join(_priced_applications(db), "application_id")
        .withColumn("charged", (F.col("connections") * F.col("price")).cast(MONEY))
        .select(
            "application_id", "month", "connections", "charged",
            F.sum("charged").over(by_month).cast(MONEY).alias("level"), F.lit(None).cast("date").alias("day"),
        )
    )
    per_day = (
        db.payment.dropDuplicates(["payment_id"])
        .select("application_id", F.coalesce("payment_date", F.to_date("recorded_at")).alias("day"), "amount")
        .where(F.col("application_id").isNotNull() & (F.col("day") <= today))
        .groupBy("application_id", "day")
        .agg(F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    )
    by_day = Window.partitionBy("application_id").orderBy("day")
    # The level of a day is what the payments cover from then on without ever falling below it.
    payments = per_day.withColumn("total", F.sum("amount").over(by_day)).select(
        "application_id", "day",
        F.min("total").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)).cast(MONEY).alias("level"),
    )
    account = Window.partitionBy("application_id")
    covering = account.orderBy(F.desc("level"), F.asc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paid = F.coalesce(F.max(F.when(F.col("day").isNotNull(), F.col("level"))).over(account), F.lit(0))
    settled = F.greatest(F.lit(0), F.least(F.col("charged"), F.col("paid") - F.col("level") + F.col("charged"))).cast(MONEY)
    return (
        charges.unionByName(payments, allowMissingColumns=True)
        .withColumns({"paid": paid, "paid_on": F.min("day").over(covering)})
        .where(F.col("month").isNotNull())
        .withColumn("settled", settled)
        .select(
            "application_id", "month", "connections", "charged", "settled",
            (F.col("charged") - F.col("settled")).cast(MONEY).alias("outstanding"), "paid_on",
        )
    )
