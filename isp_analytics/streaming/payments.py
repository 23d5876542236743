"""Payment intake as Structured Streaming jobs.

The payment extract is read as a file stream (new files in the folder are new
arrivals).  Each job keeps its progress in a checkpoint folder, so a stopped
job resumes where it left off and neither loses nor repeats rows.

* :func:`dedup_stream` passes each payment on once: ``dropDuplicates`` keyed
  by ``payment_id`` keeps the ids seen so far in the state store, so a copy is
  dropped however late it arrives; the parquet file sink commits each batch
  exactly once.
* :func:`daily_revenue_stream` counts payments in daily windows of their
  payment date with seven days of allowed lateness and publishes a day when these have passed.  The lateness rule is
  judged per row (``recorded_at`` against the payment date), so the result does
  not depend on how rows fall into micro-batches.
* :func:`monthly_finance_stream` keeps the monthly finance report current.  Its
  distinct counts are not additive across batches, so the ids counted in each month are kept as exact bitmaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isp_analytics.functions.expressions import CONN_ACTIVE, MONEY
from isp_analytics.operators.reports import finance_rows
from isp_analytics.sources import storage
from isp_analytics.sources.tables import SCHEMAS, ProviderTables
from isp_analytics.streaming.sinks import BatchStore

LATENESS_DAYS = 7


def payment_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The payment files under ``source`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["payment"])
    if storage.is_file(spark, source):
        # A file stream watches a folder; a single extract file is named by a glob
        # that matches only itself, so its folder is watched for that one name.
        source = source[:-1] + "[" + source[-1] + "]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def late_payments(payments: DataFrame) -> DataFrame:
    """Payments recorded on or after midnight starting the eighth day after their payment date.

    Rows with no payment date are not judged.  Works on a batch or a streaming frame.
    """
    cutoff = F.date_add(F.col("payment_date"), LATENESS_DAYS + 1).cast("timestamp_ntz")
    return payments.where(F.col("payment_date").isNotNull() & (F.col("recorded_at") >= cutoff)).select(
        "payment_id", "payment_date", "recorded_at",
        F.datediff(F.to_date("recorded_at"), F.col("payment_date")).cast("int").alias("delay_days"),
    )


def late_arrivals(payments: DataFrame) -> DataFrame:
    """One row per late payment id (copies are exact and listed once)."""
    return late_payments(payments).dropDuplicates(["payment_id"])


def dedup_stream(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Write each streamed payment to ``sink`` once, however late its copies arrive; return the sink."""
    query = (
        stream.dropDuplicates(["payment_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    _run(query)
    return stream.sparkSession.read.schema(SCHEMAS["payment"]).parquet(sink)


DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("payments", T.LongType()),
    T.StructField("revenue", T.DecimalType(20, 2)),
])


#: On-time payments of days that still wait for others, once each.
OPEN_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("payment_id", T.LongType()), T.StructField("amount", T.DecimalType(10, 2))])
CLOCK_SCHEMA = T.StructType([T.StructField("latest", T.TimestampNTZType())])


def _days(payments: DataFrame) -> DataFrame:
    return payments.groupBy("day").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))


def daily_revenue_stream(stream: DataFrame, store: str, checkpoint: str, input_ended: bool = True) -> DataFrame:
    """Daily payment windows by payment date, with seven days of lateness; return one row per day.

    A payment counts only if recorded before ``payment_date + 8 days`` at
    00:00, and copies of a payment count once.  Payments arrive in the order in which they were recorded, so the latest ``recorded_at`` is
    the clock: once it reaches that time, a day's row is published, and it never changes again.  Until then its payments wait in
    the state, which holds about eight days of them.  If the ``input_ended``, the days still waiting are returned as well, but not
    published: a restart goes on with them.

    Every batch stores its published days, its late rows, the open payments and the clock together under ``store``.
    """
    spark = stream.sparkSession
    state = BatchStore(spark, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = state.newest("clock", CLOCK_SCHEMA, batch_id)
        clock = before.union(batch.select(F.col("recorded_at").alias("latest"))).agg(F.max("latest").alias("latest"))
        cutoff = F.date_add(F.col("payment_date"), LATENESS_DAYS + 1).cast("timestamp_ntz")
        # Rows of a day that was published already would come out of order; they are too late as well.
        on_time = batch.where(
            (F.col("recorded_at") < cutoff) & (cutoff > F.coalesce(before.agg(F.max("latest")).scalar(), F.lit("0001-01-01").cast("timestamp_ntz")))
        )
        waiting = state.newest("open", OPEN_SCHEMA, batch_id).unionByName(
            on_time.select(F.col("payment_date").alias("day"), "payment_id", "amount")
        ).dropDuplicates(["payment_id", "day"])
        final = F.date_add("day", LATENESS_DAYS + 1).cast("timestamp_ntz") <= F.coalesce(
            clock.select("latest").scalar(), F.lit("0001-01-01").cast("timestamp_ntz")
        )
        state.write(batch_id, {
            "days": _days(waiting.where(final)), "open": waiting.where(~final), "late": late_payments(batch), "clock": clock,
        })

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    published = state.all("days", DAILY_SCHEMA)
    return published.unionByName(_days(state.newest("open", OPEN_SCHEMA))) if input_ended else published


def late_side_output(spark: SparkSession, store: str) -> DataFrame:
    """The late payments that :func:`daily_revenue_stream` set aside under ``store``, copies included."""
    return BatchStore(spark, store).all("late", late_payments(spark.createDataFrame([], SCHEMAS["payment"])).schema)


#: Totals of a month after a batch that touched it, and the ids counted in them.  A bitmap marks ids of one ``kind`` in a range of 32,768.
MONTH_TOTALS = "month date, batch bigint, payments_count bigint, total_revenue decimal(30,2), paying_customers bigint, active_connections bigint"
MONTH_IDS = "month date, kind string, bucket bigint, ids binary"


def _marked(rows: DataFrame, kind: str, column: str) -> DataFrame:
    """Bitmaps of the non-null ids in ``column`` of each month."""
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy("month", F.lit(kind).alias("kind"), F.bitmap_bucket_number(column).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("ids"))
    )


def _in_months(months: list[dt.date | None]) -> F.Column:
    """Whether ``month`` is one of ``months``; NULL is a month of its own."""
    return F.coalesce(F.col("month").isin([month for month in months if month is not None]), F.lit(None in months))


def monthly_finance_stream(stream: DataFrame, db: ProviderTables, store: str, checkpoint: str) -> DataFrame:
    """Keep the monthly finance report current as payments stream in; return the report.

    Revenue adds up over batches.  Distinct payments, customers and active connections don't, so their ids are kept as exact
    bitmaps for each month.  A batch merges its own into those of the months that it touches, and counts the bits; it reads no earlier payments.
    Its sums per application and month and its merged bitmaps are kept while it runs, since both stored tables come from them.
    Application and connection tables are joined as they stand when the job starts.  Every batch publishes its totals
    and bitmaps together under its id, so a replayed batch counts once.
    """
    state = BatchStore(stream.sparkSession, store)
    connections = db.service_connection.where(F.col("application_id").isNotNull())
    weights = connections.groupBy("application_id").agg(F.count(F.lit(1)).alias("n_conn"))
    # Once for all batches of the run.
    applications = db.application.select("application_id", "customer_id").join(weights, "application_id", "left").checkpoint()
    active = connections.where(F.col("connection_status_id") == CONN_ACTIVE).select("application_id", "connection_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc("payment_date", "month").alias("month")
        rows = batch.where(F.col("application_id").isNotNull()).select("application_id", "payment_id", "amount", month).persist()
        # One row per application and month first, so that a busy application is no burden for the joins.
        paid = rows.groupBy("application_id", "month").agg(F.sum("amount").alias("amount")).join(applications, "application_id").persist()
        kept = [rows, paid]
        try:
            known = rows.join(applications.select("application_id"), "application_id", "left_semi")
            marks = _marked(known, "payment", "payment_id").unionByName(_marked(paid, "customer", "customer_id"))
            marks = marks.unionByName(_marked(paid.join(active, "application_id"), "connection", "connection_id"))

            # Calendar months, a short list.
            months = [row.month for row in paid.select("month").distinct().collect()]
            newest = F.max_by(F.struct("batch", "total_revenue"), "batch")
            earlier = state.all("totals", MONTH_TOTALS, batch_id).groupBy("month").agg(newest.alias("_last"))
            before = earlier.where(_in_months(months)).collect()
            for last in sorted({row["_last"].batch for row in before}):
                here = [row.month for row in before if row["_last"].batch == last]
                marks = marks.unionByName(state.newest("ids", MONTH_IDS, last + 1).where(_in_months(here)))
            ids = marks.groupBy("month", "kind", "bucket").agg(F.bitmap_or_agg("ids").alias("ids")).persist()
            kept.append(ids)

            revenue = paid.select("month", (F.col("amount") * F.greatest(F.coalesce("n_conn", F.lit(0)), F.lit(1))).alias("revenue"))
            old = earlier.select("month", F.col("_last.total_revenue").alias("revenue"))
            revenue = revenue.unionByName(old).groupBy("month").agg(F.sum("revenue").cast("decimal(30,2)").alias("total_revenue"))
            counts = ids.groupBy("month").agg(*(
                F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("ids"))), F.lit(0)).alias(name)
                for kind, name in (("payment", "payments_count"), ("customer", "paying_customers"), ("connection", "active_connections"))
            )).withColumnRenamed("month", "_month")
            totals = revenue.join(counts, F.col("month").eqNullSafe(F.col("_month"))).withColumn("batch", F.lit(batch_id).cast("bigint"))
            state.write(batch_id, {"totals": totals.select(*(part.split()[0] for part in MONTH_TOTALS.split(", "))), "ids": ids})
        finally:
            for frame in kept:
                frame.unpersist()

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    columns = ("payments_count", "total_revenue", "paying_customers", "active_connections")
    last = state.all("totals", MONTH_TOTALS).groupBy("month").agg(F.max_by(F.struct(*columns), "batch").alias("_row")).select("month", "_row.*")
    return finance_rows(last.withColumn("total_revenue", F.col("total_revenue").cast(MONEY)))
