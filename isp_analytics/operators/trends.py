"""Trend reports beyond the back office's own set: how customers pay, and how cohorts churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import MONEY, count_if, pct
from isp_analytics.operators.reports import DEFAULT_AS_OF, _date
from isp_analytics.sources.tables import ProviderTables

#: Payment method spellings folded together: Russian names to the English codes.
METHOD_SYNONYMS = {"карта": "card", "наличные": "cash"}

#: Days after the start of a connection at which churn is measured.
CHURN_HORIZONS = (30, 90, 180)


def normalised_method(method: F.Column) -> F.Column:
    """A payment method trimmed, lower-cased and with Russian names mapped to the codes."""
    folded = F.lower(F.trim(method))
    out = folded
    for name, code in METHOD_SYNONYMS.items():
        out = F.when(folded == name, F.lit(code)).otherwise(out)
    return out


def payment_method_mix(db: ProviderTables) -> DataFrame:
    """Per payment month and normalised method: distinct payments, their amount and share of the month.

    Copies of a payment count once.  The share is 100 times the method's amount
    over the month's, rounded half away from zero; NULL methods form a group.
    """
    payments = db.payment.dropDuplicates(["payment_id"]).select(
        F.trunc("payment_date", "month").alias("month"), normalised_method(F.col("payment_method")).alias("payment_method"), "amount"
    )
    per_method = payments.groupBy("month", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount")
    )
    # One row per method within a month, so this window holds a handful of rows per month.
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return per_method.select("month", "payment_method", "payments", "amount", month_total.alias("_total")).select(
        "month", "payment_method", "payments", "amount",
        F.round(F.try_divide(F.col("amount").cast("decimal(20,2)") * F.lit(100), F.col("_total").cast("decimal(20,2)")), 2)
        .cast(MONEY).alias("amount_share_pct"),
    )


def connection_cohort_churn(db: ProviderTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per month of connection start: connections, and how many ended within 30, 90 and 180 days.

    A connection has ended when its end date is set; the days are counted from
    its start date.  ``ended_90_pct`` is the share ended within 90 days.  A figure is
    NULL until that many days have passed by ``as_of`` for every connection of the month.
    """
    conns = db.service_connection.where(F.col("connection_date").isNotNull()).select(
        F.trunc("connection_date", "month").alias("cohort_month"),
        F.datediff("disconnection_date", "connection_date").alias("days"),
    )
    ended = {n: count_if(F.col("days").isNotNull() & (F.col("days") <= n)) for n in CHURN_HORIZONS}
    cohorts = conns.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("connections"), *(count.alias(f"ended_{n}") for n, count in ended.items())
    )
    age = F.datediff(_date(as_of), F.last_day("cohort_month"))
    return cohorts.withColumns({f"ended_{n}": F.when(age > n, F.col(f"ended_{n}")) for n in CHURN_HORIZONS}).withColumn(
        "ended_90_pct", pct(F.col("ended_90"), F.col("connections"))
    )
