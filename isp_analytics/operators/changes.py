"""Row-level changes of the written tables: what a batch of calls adds or alters, day by day.

A batch touches few rows of large tables.  Instead of new copies of the tables, only these
rows are kept, each as it was at the end of a day: ``insert`` for a row that is new, ``update`` for one that differs from its state
after the day before.  A table as of any day is then the base table overlaid with the newest version of every changed row.

Reading the base costs one scan of the tables that calls can alter; what is shuffled and written grows with the calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import CONN_DISCONNECTED
from isp_analytics.operators.sequence import running_max_before
from isp_analytics.operators.writes import WriteResult
from isp_analytics.sources.tables import KEYS, SCHEMAS, ProviderTables

#: The tables that calls write, and of these the ones whose rows can change later.
WRITTEN_TABLES = ("application", "service_connection", "connection_equipment", "payment")
ALTERED_TABLES = ("application", "service_connection")

#: Columns that a stored change has besides those of its table.
CHANGE_COLUMNS = "batch_day date, change string"


def with_batch_day(calls: DataFrame, latest_before: F.Column | None = None) -> DataFrame:
    """Add ``batch_day``: the latest date of ``called_at`` among a call and all calls with smaller ids.

    ``latest_before`` is the latest ``called_at`` of calls that are not in the table because they were applied earlier.
    """
    marked = running_max_before(calls, "call_id", "called_at", "_before", latest_before)
    return marked.withColumn("batch_day", F.to_date(F.greatest("_before", "called_at"))).drop("_before")


def _altered(name: str, base: DataFrame, created: DataFrame, events: DataFrame) -> DataFrame:
    """Changes of a table whose rows are created and altered later.

    ``created`` has whole rows and ``events`` the key and the columns that calls alter; both have ``call_id`` and ``batch_day``.
    """
    key, columns = KEYS[name], SCHEMAS[name].fieldNames()
    altered = [column for column in columns if column in events.columns and column != key]
    events = events.withColumn("_value", F.struct(*altered))
    # The rows that events name, as they were before: no more than there are events.
    touched = base.join(events.select(key).distinct(), key, "left_semi").select(
        key, F.struct(*columns).alias("_row"), F.struct(*altered).alias("_value"), F.lit("base").alias("_kind"),
        F.lit(None).cast("date").alias("batch_day"), F.lit(None).cast("bigint").alias("call_id"),
    )
    new = created.select(
        key, F.struct(*columns).alias("_row"), F.struct(*altered).alias("_value"), F.lit("insert").alias("_kind"), "batch_day", "call_id"
    )
    later = events.select(
        key, F.lit(None).cast(touched.schema["_row"].dataType).alias("_row"), "_value", F.lit("update").alias("_kind"), "batch_day", "call_id"
    )
    # One state per row and day first, so that a row altered by very many calls is no burden for the window.
    days = touched.union(new).union(later).groupBy(key, "batch_day", (F.col("_kind") == "base").alias("_base")).agg(
        F.max("_row").alias("_row"), F.max_by("_value", F.struct("call_id", "_value")).alias("_value"), F.min("_kind").alias("_kind")
    )
    order = Window.partitionBy(key).orderBy(F.desc("_base"), "batch_day")
    rows = days.select(
        "*", F.lag("_value").over(order).alias("_previous"), F.first("_row", ignorenulls=True).over(order).alias("_whole")
    ).where(~F.col("_base") & ((F.col("_kind") == "insert") | ~F.col("_value").eqNullSafe(F.col("_previous"))))
    values = [F.col(f"_value.{column}" if column in altered else f"_whole.{column}").alias(column) for column in columns]
    return rows.select(*values, "batch_day", F.col("_kind").alias("change"))


def table_changes(db: ProviderTables, result: WriteResult, day_of_call: DataFrame | None = None) -> dict[str, DataFrame]:
    """For each written table its new and altered rows, with ``batch_day`` and ``change``.

    ``result`` comes from applying calls to ``db``.  ``day_of_call`` (``call_id``, ``batch_day``) tells the day of every call; without it all
    calls make one batch without a day.
    """

    def dated(rows: DataFrame) -> DataFrame:
        if day_of_call is None:
            return rows.withColumn("batch_day", F.lit(None).cast("date"))
        return rows.join(day_of_call, "call_id")

    ends = result.disconnections.select(
        "call_id", "connection_id", F.col("call_date").alias("disconnection_date"), F.lit(CONN_DISCONNECTED).alias("connection_status_id")
    )
    statuses = result.status_changes.withColumnRenamed("new_status_id", "application_status_id")
    opened = result.new_connections.withColumn("disconnection_date", F.lit(None).cast("date"))

    def added(name: str, rows: DataFrame) -> DataFrame:
        return dated(rows).select(*SCHEMAS[name].fieldNames(), "batch_day", F.lit("insert").alias("change"))

    return {
        "application": _altered("application", db.application, dated(result.new_applications), dated(statuses)),
        "service_connection": _altered("service_connection", db.service_connection, dated(opened), dated(ends)),
        "connection_equipment": added("connection_equipment", result.new_links),
        "payment": added("payment", result.new_payments),
    }


def overlay(name: str, base: DataFrame, changes: DataFrame) -> DataFrame:
    """The table ``name`` after ``changes``: newest versions of changed rows, and the rows of ``base`` that did not change."""
    key, columns = KEYS[name], SCHEMAS[name].fieldNames()
    if name not in ALTERED_TABLES:
        return base.select(columns).unionByName(changes.select(columns))
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), F.coalesce("batch_day", F.lit("1970-01-01").cast("date"))).alias("_row"))
    altered = changes.where("change = 'update'").select(key).distinct()
    return base.select(columns).join(altered, key, "left_anti").unionByName(newest.select("_row.*"))
