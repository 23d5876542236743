"""The write-request log as a stream: hourly counts and an incremental replay.

Calls arrive in ``call_id`` order.  A call is *late* when its ``called_at`` is
more than an hour before the latest ``called_at`` of the calls that came
before it.  That rule depends on the running maximum in call order, which
:func:`isp_analytics.operators.sequence.running_max_before` computes per
quantile bucket, so the same code serves a whole log and each micro-batch
(seeded with the maximum of earlier batches, kept as one number of state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isp_analytics.functions.expressions import start_of_hour
from isp_analytics.operators import writes
from isp_analytics.operators.sequence import running_max_before
from isp_analytics.sources import storage
from isp_analytics.sources.tables import SCHEMAS, ProviderTables
from isp_analytics.streaming.sinks import BatchVersionedTable

#: A call more than this far behind the latest earlier call is late.
ALLOWED_DELAY = "INTERVAL 1 HOUR"

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("calls", T.LongType()),
])


def call_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The call files under ``source`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["service_call"])
    if storage.is_file(spark, source):
        # A file stream watches a folder; a single extract file is named by a glob
        # that matches only itself, so its folder is watched for that one name.
        source = source[:-1] + "[" + source[-1] + "]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def on_time_calls(calls: DataFrame, latest_before: F.Column | None = None) -> DataFrame:
    """Calls that are not late; ``latest_before`` is the latest ``called_at`` of earlier batches."""
    marked = running_max_before(calls, "call_id", "called_at", "_latest_before", latest_before)
    late = F.col("called_at") < F.col("_latest_before") - F.expr(ALLOWED_DELAY)
    return marked.where(~F.coalesce(late, F.lit(False))).drop("_latest_before")


def hourly_counts(calls: DataFrame, latest_before: F.Column | None = None) -> DataFrame:
    """Calls per hour window and call type, late calls dropped."""
    return (
        on_time_calls(calls, latest_before)
        .groupBy(start_of_hour(F.col("called_at")).alias("hour_start"), "call_type")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def hourly_counts_stream(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Maintain hourly call counts over the call stream; return the stored counts.

    Each batch adds its counts to the stored windows it touches; the latest
    ``called_at`` seen so far is kept beside the counts, so late calls are
    judged against every earlier batch.  Versions are keyed by batch id, so a
    replayed batch is not counted twice.
    """
    spark = stream.sparkSession
    counts = BatchVersionedTable(spark, f"{store}/counts", HOURLY_SCHEMA)
    latest = BatchVersionedTable(spark, f"{store}/latest", T.StructType([T.StructField("latest", T.TimestampNTZType())]))

    def write(batch: DataFrame, batch_id: int) -> None:
        if counts.is_applied(batch_id):
            return
        seen = latest.read_before(batch_id).select(F.max("latest")).scalar()
        fresh = hourly_counts(batch, seen)

        def add(current: DataFrame) -> DataFrame:
            merged = current.unionByName(fresh).groupBy("hour_start", "call_type").agg(F.sum("calls").alias("calls"))
            return merged.select("hour_start", "call_type", F.col("calls").cast("bigint"))

        latest.apply(batch_id, lambda previous: previous.unionByName(batch.select(F.col("called_at").alias("latest")))
                     .agg(F.max("latest").alias("latest")))
        counts.apply(batch_id, add)

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return counts.read()


# ---------------------------------------------------------------------------
# Replaying the log as a stream.

def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in cols])


#: The kinds of change a replayed batch records, with their columns.
CHANGE_SCHEMAS = {
    "new_applications": SCHEMAS["application"],
    "new_connections": SCHEMAS["service_connection"],
    "new_links": SCHEMAS["connection_equipment"],
    "new_payments": SCHEMAS["payment"],
    "status_changes": _fields(("call_id", T.LongType()), ("application_id", T.LongType()), ("new_status_id", T.IntegerType())),
    "disconnections": _fields(("call_id", T.LongType()), ("connection_id", T.LongType()), ("call_date", T.DateType())),
    "outcomes": _fields(("call_id", T.LongType()), ("call_type", T.StringType()), ("new_id", T.LongType()),
                        ("found", T.BooleanType()), ("failed", T.BooleanType())),
}


def _committed(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name) for name in storage.list_files(spark, f"{root}/_commits") if name.isdigit())


def replay_stream(stream: DataFrame, db: ProviderTables, store: str, checkpoint: str) -> dict[str, DataFrame]:
    """Apply the call stream batch by batch; return the final tables and the outcome rows.

    A batch is applied to the tables as left by the batches before it, with
    :func:`isp_analytics.operators.writes.apply_calls`.  Each kind of change
    (created rows, status changes, disconnections, outcomes) is one dataset
    partitioned by batch id; a batch writes its partitions with dynamic
    overwrite and then a commit marker.  A committed batch is skipped and a
    replayed one overwrites exactly its own partitions, so a restarted job
    resumes after the last committed batch and never applies a call twice.
    Only each batch's changes are written; the full tables are assembled from
    the originals and all committed changes, read with one scan per kind.
    """
    spark = stream.sparkSession
    changes = f"{store}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _committed(spark, changes):
            return
        result = writes.apply_calls(current_tables(spark, db, changes, batch_id - 1), batch)
        frames = {
            "new_applications": result.new_applications,
            "new_connections": result.new_connections.select(
                "connection_id", "application_id", "connection_date",
                F.lit(None).cast("date").alias("disconnection_date"), "connection_status_id",
            ),
            "new_links": result.new_links,
            "new_payments": result.new_payments.drop("call_id"),
            "status_changes": result.status_changes,
            "disconnections": result.disconnections,
            "outcomes": result.outcomes,
        }
        for kind, df in frames.items():
            typed = df.select([F.col(f.name).cast(f.dataType) for f in CHANGE_SCHEMAS[kind].fields])
            (
                typed.withColumn("batch", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch").parquet(f"{changes}/{kind}")
            )
        storage.touch(spark, f"{changes}/_commits/{batch_id:012d}")

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    committed = _committed(spark, changes)
    upto = committed[-1] if committed else -1
    final = current_tables(spark, db, changes, upto)
    return {
        "application": final.application,
        "service_connection": final.service_connection,
        "connection_equipment": final.connection_equipment,
        "payment": final.payment,
        "outcomes": _changes(spark, changes, "outcomes", upto),
    }


def _changes(spark: SparkSession, root: str, kind: str, upto: int) -> DataFrame:
    """The changes of one kind recorded by batches up to ``upto`` (empty if none)."""
    schema = CHANGE_SCHEMAS[kind]
    path = f"{root}/{kind}"
    if upto < 0 or not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(path)
    return stored.where(F.col("batch") <= upto).drop("batch")


def current_tables(spark: SparkSession, db: ProviderTables, root: str, upto: int) -> ProviderTables:
    """The provider tables with the changes of batches up to ``upto`` under ``root`` applied."""
    if upto < 0:
        return db
    apps = db.application.select(*SCHEMAS["application"].fieldNames()).unionByName(
        _changes(spark, root, "new_applications", upto)
    )
    status = _changes(spark, root, "status_changes", upto).groupBy("application_id").agg(
        F.max(F.struct("call_id", "new_status_id")).alias("_last")
    )
    apps = apps.join(status, "application_id", "left").withColumn(
        "application_status_id",
        F.when(F.col("_last").isNotNull(), F.col("_last.new_status_id")).otherwise(F.col("application_status_id")).cast("int"),
    ).select(*SCHEMAS["application"].fieldNames())
    conns = db.service_connection.select(*SCHEMAS["service_connection"].fieldNames()).unionByName(
        _changes(spark, root, "new_connections", upto)
    )
    ends = _changes(spark, root, "disconnections", upto).groupBy("connection_id").agg(
        F.max(F.struct("call_id", "call_date")).alias("_last")
    )
    conns = conns.join(ends, "connection_id", "left").withColumns({
        "disconnection_date": F.when(F.col("_last").isNotNull(), F.col("_last.call_date")).otherwise(F.col("disconnection_date")),
        "connection_status_id": F.when(F.col("_last").isNotNull(), F.lit(2)).otherwise(F.col("connection_status_id")).cast("int"),
    }).select(*SCHEMAS["service_connection"].fieldNames())
    links = db.connection_equipment.select(*SCHEMAS["connection_equipment"].fieldNames()).unionByName(
        _changes(spark, root, "new_links", upto)
    )
    pays = db.payment.select(*SCHEMAS["payment"].fieldNames()).unionByName(_changes(spark, root, "new_payments", upto))
    return db.with_tables(application=apps, service_connection=conns, connection_equipment=links, payment=pays)
