"""The provider tables kept as unchanged base tables plus what each day changed.

A run applies the calls of all days that are not finished yet and stores the new and changed rows of these
days, for all four written tables together: they lie in one folder that counts only once its marker is written.  A
run that stops before that leaves nothing that readers see, and the next one under the same folder starts where
the last finished one ended.  Any past day can be rebuilt from the base tables and the changes up to it.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isp_analytics.operators import changes, writes
from isp_analytics.plans.replay import assert_unique_new_keys
from isp_analytics.sources import storage
from isp_analytics.sources.tables import KEYS, SCHEMAS, ProviderTables

#: How far the log has been applied: last day, last call and the latest time of any call.
STATE = "batch_day date, call_id bigint, called_at timestamp_ntz"


class DailyChanges:
    """Changes of the tables ``db`` by day, stored under ``folder``."""

    def __init__(self, spark: SparkSession, db: ProviderTables, folder: str):
        self.spark, self.db, self.folder = spark, db, folder

    def _runs(self) -> list[str]:
        names = storage.list_dirs(self.spark, self.folder)
        return [f"{self.folder}/{name}" for name in names if storage.is_published(self.spark, f"{self.folder}/{name}")]

    def progress(self) -> Row | None:
        """The last day and call applied, and the latest time of a call; None before the first run."""
        runs = self._runs()
        return self.spark.read.schema(STATE).parquet(f"{runs[-1]}/state").first() if runs else None

    def changes(self, name: str, until: datetime.date | str | None = None) -> DataFrame:
        """Stored changes of table ``name``, up to the day ``until`` if it is given."""
        schema = T.StructType(SCHEMAS[name].fields + T.StructType.fromDDL(changes.CHANGE_COLUMNS).fields)
        runs = self._runs()
        if not runs:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).parquet(*(f"{run}/{name}" for run in runs))
        return stored if until is None else stored.where(F.col("batch_day") <= F.lit(until).cast("date"))

    def tables_as_of(self, day: datetime.date | str | None = None) -> ProviderTables:
        """All tables as they were at the end of ``day``, or after the last stored day."""
        if not self._runs():
            return self.db
        return self.db.with_tables(
            **{name: changes.overlay(name, self.db.table(name), self.changes(name, day)) for name in changes.WRITTEN_TABLES}
        )

    def apply(self, calls: DataFrame, through: datetime.date | str | None = None) -> None:
        """Apply the calls of all days that are not finished, up to ``through`` if it is given, and store what they change.

        A day must be over when it is applied: a later call that belongs to a finished day is an error.
        """
        done = self.progress()
        if done is not None:
            calls = calls.where(F.col("call_id") > done.call_id)
        latest = F.lit(done.called_at if done else None).cast("timestamp_ntz")
        days = changes.with_batch_day(calls.select("call_id", "called_at"), latest).select("call_id", "called_at", "batch_day").checkpoint()
        if through is not None:
            days = days.where(F.col("batch_day") <= F.lit(through).cast("date"))
        span = days.agg(
            F.min("batch_day").alias("first_day"), F.max("batch_day").alias("batch_day"), F.max("call_id").alias("call_id"),
            F.greatest(F.max("called_at"), latest).alias("called_at"),
        ).first()
        if span.call_id is None:
            return
        if done is not None and span.first_day <= done.batch_day:
            raise ValueError(f"calls after {done.call_id} belong to {span.first_day}, which is finished")
        before = self.tables_as_of()
        result = writes.apply_calls(before, calls.where(F.col("call_id") <= span.call_id))
        assert_unique_new_keys(result)
        stored = changes.table_changes(before, result, days.select("call_id", "batch_day"))
        state = self.spark.createDataFrame([(span.batch_day, span.call_id, span.called_at)], STATE)
        # A name of its own for every attempt: what a stopped one left is neither read nor overwritten.
        run = f"{self.folder}/{span.batch_day:%Y%m%d}-{uuid.uuid4().hex[:8]}"
        storage.publish(self.spark, run, {**stored, "state": state})

    def changed_rows(self) -> DataFrame:
        """One row per stored row: ``batch_day, table_name, row_id, change``."""
        parts = [
            self.changes(name).select("batch_day", F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id"), "change")
            for name in changes.WRITTEN_TABLES
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
