"""Scoring connections by their chance of being disconnected.

A gradient-boosted tree model (Spark ML) learns from past connections whether
they ended, using only what is known when a connection is opened: the plan's
price and speed, the connection and application dates, and how many
connections and payments the application has.  Training and scoring run as
distributed Spark jobs; the features are built with DataFrame joins on
per-application aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.operators.facts import connection_facts
from isp_analytics.sources.tables import ProviderTables

FEATURES = (
    "price", "speed", "connection_day", "application_day", "days_to_connect", "n_connections", "n_payments",
    "connection_month", "price_known", "speed_known",
)


def connection_examples(db: ProviderTables) -> DataFrame:
    """Connections with a start date whose application exists, with features and the ``ended`` label."""
    payments = (
        db.payment.where(F.col("application_id").isNotNull())
        .groupBy("application_id").agg(F.count(F.lit(1)).alias("n_payments"))
    )
    apps = (
        db.application.select("application_id", "plan_id", "application_date")
        .join(connection_facts(db.service_connection).select("application_id", "n_conn"), "application_id", "left")
        .join(payments, "application_id", "left")
        .join(db.tariff_plan.select("plan_id", "price", "speed"), "plan_id", "left")
    )
    conns = db.service_connection.where(F.col("connection_date").isNotNull()).select(
        "connection_id", "application_id", "connection_date", "disconnection_date"
    )
    rows = conns.join(apps, "application_id")
    return rows.select(
        "connection_id",
        F.col("disconnection_date").isNotNull().cast("double").alias("label"),
        F.coalesce(F.col("price").cast("double"), F.lit(-1.0)).alias("price"),
        F.coalesce(F.col("speed").cast("double"), F.lit(-1.0)).alias("speed"),
        F.unix_date("connection_date").cast("double").alias("connection_day"),
        F.coalesce(F.unix_date("application_date").cast("double"), F.lit(-1.0)).alias("application_day"),
        F.coalesce(F.datediff("connection_date", "application_date").cast("double"), F.lit(-9999.0)).alias("days_to_connect"),
        F.coalesce(F.col("n_conn"), F.lit(0)).cast("double").alias("n_connections"),
        F.coalesce(F.col("n_payments"), F.lit(0)).cast("double").alias("n_payments"),
        F.month("connection_date").cast("double").alias("connection_month"),
        F.col("price").isNotNull().cast("double").alias("price_known"),
        F.col("speed").isNotNull().cast("double").alias("speed_known"),
    )


def held_out(connection_id: F.Column) -> F.Column:
    """Examples reserved for scoring: connection ids divisible by 5."""
    return connection_id % 5 == 0


def disconnection_risk(db: ProviderTables, seed: int = 7) -> DataFrame:
    """Train on the other examples and score every held-out connection with P(ended)."""
    examples = connection_examples(db).checkpoint()
    train = examples.where(~held_out(F.col("connection_id")))
    score = examples.where(held_out(F.col("connection_id")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=25, maxDepth=5, seed=seed),
    ]).fit(train)
    return model.transform(score).select(
        "connection_id", vector_to_array("probability")[1].alias("score")
    )
