"""Exactly-once sinks for ``foreachBatch``: tables versioned by micro-batch id.

Structured Streaming replays a micro-batch after a failure with the same batch
id.  A :class:`BatchVersionedTable` stores one published version per batch id,
computed from the newest version of an *earlier* batch, so replaying batch
``k`` recomputes exactly the same version ``k`` and a batch that was already
published is skipped.  Readers take the newest published version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from isp_analytics.sources import storage

_PREFIX = "b-"


class BatchVersionedTable:
    """A table whose versions are named by the streaming batch that produced them."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _versions(self) -> list[int]:
        return sorted(
            int(name[len(_PREFIX):])
            for name in storage.list_dirs(self.spark, self.path)
            if name.startswith(_PREFIX) and storage.is_published(self.spark, f"{self.path}/{name}")
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id:012d}"

    def read_before(self, batch_id: int) -> DataFrame:
        """The newest version written by a batch earlier than ``batch_id`` (empty if none)."""
        earlier = [v for v in self._versions() if v < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return storage.read_published(self.spark, self._folder(earlier[-1]), "rows")

    def read(self) -> DataFrame:
        """The newest published version (empty if none)."""
        return self.read_before(1 << 62)

    def is_applied(self, batch_id: int) -> bool:
        return storage.is_published(self.spark, self._folder(batch_id))

    def apply(self, batch_id: int, change: Callable[[DataFrame], DataFrame]) -> None:
        """Publish ``change(previous version)`` as the version of ``batch_id``, once."""
        if self.is_applied(batch_id):
            return
        storage.publish(self.spark, self._folder(batch_id), {"rows": change(self.read_before(batch_id))})


class BatchStore:
    """Several tables that every batch adds to, published together under the batch's id.

    A batch that is replayed after a failure and was published already is skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folders(self, before: int) -> list[str]:
        names = [name for name in storage.list_dirs(self.spark, self.path) if name.startswith(_PREFIX) and int(name[len(_PREFIX):]) < before]
        return [f"{self.path}/{name}" for name in names if storage.is_published(self.spark, f"{self.path}/{name}")]

    def _read(self, name: str, schema: T.StructType | str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{folder}/{name}" for folder in folders))

    def newest(self, name: str, schema: T.StructType | str, before: int = 1 << 62) -> DataFrame:
        """What the last batch earlier than ``before`` wrote as ``name`` (empty if none)."""
        return self._read(name, schema, self._folders(before)[-1:])

    def all(self, name: str, schema: T.StructType | str, before: int = 1 << 62) -> DataFrame:
        """What all batches earlier than ``before`` wrote as ``name``."""
        return self._read(name, schema, self._folders(before))

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        storage.publish(self.spark, f"{self.path}/{_PREFIX}{batch_id:012d}", tables)


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``updates``, plus ``updates``; NULL keys match NULL."""
    cond = None
    for k in keys:
        part = current[k].eqNullSafe(updates[k])
        cond = part if cond is None else cond & part
    kept = current.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(current.columns))
