"""Publishing batches of write requests.

A batch is applied with :func:`isp_analytics.operators.writes.apply_calls`.  What it adds and alters, and its
outcome rows, are published together in one folder; the tables after the batch are the ones before it overlaid with these rows, so
a small batch writes little however large the tables are.  A folder
that is already published is read back instead of being applied again, so
rerunning a finished or interrupted job never applies a call twice.  Before
publishing, the new keys are checked to be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isp_analytics.operators import changes, writes
from isp_analytics.sources import storage
from isp_analytics.sources.tables import ProviderTables


def assert_unique_new_keys(result: writes.WriteResult) -> None:
    """Fail when a created id repeats (it cannot by construction; this guards the publish)."""
    created = {
        "application": (result.new_applications, "application_id"),
        "service_connection": (result.new_connections, "connection_id"),
        "connection_equipment": (result.new_links, "connection_equipment_id"),
        "payment": (result.new_payments, "payment_id"),
    }
    ids = [rows.select(F.lit(name).alias("name"), F.col(key).alias("id")) for name, (rows, key) in created.items()]
    all_ids = ids[0].union(ids[1]).union(ids[2]).union(ids[3])
    repeated = all_ids.groupBy("name", "id").count().where("count > 1").first()
    if repeated is not None:
        raise ValueError(f"new {repeated.name} ids repeat; nothing was published")


def publish_batch(
    spark: SparkSession, folder: str, db: ProviderTables, apply, tables=changes.WRITTEN_TABLES, extra: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """Publish what ``apply(db, db.service_call)`` changes in the chosen tables, its outcomes and the frames named in ``extra``.

    Returns the chosen tables after the batch, the outcomes and the extra frames.  If the folder
    is published already, nothing is applied.
    """
    names = [*tables, "outcomes", *extra]
    if storage.is_published(spark, folder):
        stored = {name: storage.read_published(spark, folder, name) for name in names}
    else:
        result = apply(db, db.service_call)
        assert_unique_new_keys(result)
        changed = changes.table_changes(db, result)
        frames = {name: changed[name] if name in tables else getattr(result, name) for name in names}
        stored = storage.publish(spark, folder, frames)
    return {name: changes.overlay(name, db.table(name), rows) if name in tables else rows for name, rows in stored.items()}


def replay_log(spark: SparkSession, db: ProviderTables, calls: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Apply the whole call log in call order; return the four tables after it and one outcome row per call."""
    return publish_batch(spark, folder, db.with_tables(service_call=calls), writes.apply_calls)
