"""Table maintenance: computed updates, writes through filter views, snapshots, stored results.

Parquet tables have no ``UPDATE`` or ``DELETE``, so an edit is a function from
the old table to the new one; the caller stores the result in a new location.
Writes through a view combine the view's predicate with the statement's own,
with SQL's three-valued logic: a row whose predicate is unknown is neither
updated nor deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isp_analytics.operators.quality import check_primary_key
from isp_analytics.sources import storage


def table_update(df: DataFrame, assignments: dict[str, Column]) -> DataFrame:
    """Recompute columns on every row from the row's old values (``UPDATE t SET ...``)."""
    return df.withColumns(assignments)


def view_update(df: DataFrame, view_predicate: Column, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """Update the base rows that are in the view and match ``where``; other rows are unchanged."""
    hit = F.coalesce(view_predicate & where, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()})


def view_delete(df: DataFrame, view_predicate: Column, where: Column) -> DataFrame:
    """Delete the base rows that are in the view and match ``where``; unknown predicates keep the row."""
    return df.where(~F.coalesce(view_predicate & where, F.lit(False)))


def view_insert(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows through a view: omitted columns are NULL and no check option applies."""
    return df.unionByName(rows, allowMissingColumns=True).select(df.columns)


def table_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` unless a snapshot is already there; return the snapshot's rows.

    An existing snapshot is never replaced, so later edits of the table do not reach it.
    """
    if not storage.is_published(spark, path):
        storage.publish(spark, path, {"rows": df})
    return storage.read_published(spark, path, "rows")


def table_restore(spark: SparkSession, snapshot_path: str, target_path: str) -> DataFrame:
    """Replace every row of the table stored at ``target_path`` with the snapshot's rows.

    The new rows are written as a fresh version of the target and published, so
    readers see either the old table or the restored one, never a mix.
    """
    rows = storage.read_published(spark, snapshot_path, "rows")
    return write_table_version(spark, target_path, rows)


def write_table_version(spark: SparkSession, table_path: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``table_path`` and read it back.

    Versions are named by their write time, so the newest published one sorts last.
    """
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    storage.publish(spark, f"{table_path}/{version}", {"rows": df})
    return storage.read_published(spark, f"{table_path}/{version}", "rows")


def read_table_version(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest published version of a table written by :func:`write_table_version`."""
    versions = [name for name in storage.list_dirs(spark, table_path)
                if name.startswith("v-") and storage.is_published(spark, f"{table_path}/{name}")]
    if not versions:
        raise FileNotFoundError(f"{table_path} holds no table")
    return storage.read_published(spark, f"{table_path}/{versions[-1]}", "rows")


class StoredResult:
    """A named, stored query result that changes only when refreshed.

    It is created empty and unreadable: reading before the first refresh
    fails.  Each refresh runs the query over the current source, writes the rows
    as a new version and then points readers at it, so a reader that already
    holds the previous version keeps seeing it.  With ``unique_key`` the refresh
    fails if the key repeats or is NULL, before anything is published.
    """

    def __init__(self, spark: SparkSession, path: str, query, unique_key: str | None = None):
        self.spark, self.path, self.query, self.unique_key = spark, path, query, unique_key

    def refresh(self) -> DataFrame:
        rows = self.query()
        if self.unique_key is not None:
            bad = check_primary_key(rows, self.unique_key, "stored_result").limit(1).count()
            if bad:
                raise ValueError(f"{self.unique_key} is not a unique key of the stored result")
        return write_table_version(self.spark, self.path, rows)

    def read(self) -> DataFrame:
        try:
            return read_table_version(self.spark, self.path)
        except FileNotFoundError as missing:
            raise RuntimeError(f"stored result at {self.path} has not been refreshed yet") from missing


def reconcile_counts(labelled: dict[str, DataFrame]) -> DataFrame:
    """The distinct ``(row_count, source)`` pairs of several labelled tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select("row_count", F.lit(label).alias("source"))
             for label, df in labelled.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
