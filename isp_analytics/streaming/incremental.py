"""Incremental monthly payment totals, merged from batches of newly recorded payments.

The table holds, per month of payment date, the number of distinct
payments and the sum of their amounts.  New payments arrive in batches (one per calendar day of ``recorded_at``), and late ones
update old months.  Every batch leaves a new version of the months that it touches and of no others; the table after a batch is the newest version of
each month up to it.  A merge:

1. drops batches already merged (their keys are in the merge log),
2. counts each payment in the first batch that has it, unless an earlier merge had it,
3. adds up, batch by batch in the order of their keys, the months that each one touches,
4. publishes the versions, the newly seen ids and the merged keys together.

Rerunning a merged batch therefore changes nothing, and a merge that stops
half way leaves the previous state in place.  Many pending batches take one job, not one each.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isp_analytics.sources import storage

TOTALS_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("payments_count", T.LongType()),
    T.StructField("total_amount", T.DecimalType(20, 2)),
])
SEEN_SCHEMA = T.StructType([T.StructField("payment_id", T.LongType())])
VERSION_SCHEMA = T.StructType([T.StructField("merge", T.StringType()), T.StructField("batch_key", T.StringType())] + TOTALS_SCHEMA.fields)
KEYS_SCHEMA = T.StructType([T.StructField("batch_key", T.StringType())])


class MonthlyPaymentTotals:
    """The stored monthly totals under ``folder``, with their merge log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _merges(self) -> list[str]:
        return [name for name in storage.list_dirs(self.spark, self.folder)
                if name.startswith("m-") and storage.is_published(self.spark, f"{self.folder}/{name}")]

    def _all(self, name: str, schema: T.StructType) -> DataFrame:
        frames = [storage.read_published(self.spark, f"{self.folder}/{m}", name) for m in self._merges()]
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def totals(self, after: str | None = None) -> DataFrame:
        """The table after the last batch, or after the batch with the key ``after`` (empty before the first)."""
        versions = self._all("versions", VERSION_SCHEMA)
        place = F.struct("merge", "batch_key")
        if after is not None:
            batch = self._all("keys", VERSION_SCHEMA).where(F.col("batch_key") == after).agg(F.max("merge")).scalar()
            versions = versions.where((F.col("merge") < batch) | ((F.col("merge") == batch) & (F.col("batch_key") <= after)))
        newest = versions.groupBy("month").agg(F.max_by(F.struct("payments_count", "total_amount"), place).alias("_row"))
        return newest.select("month", "_row.payments_count", "_row.total_amount")

    def merged_keys(self) -> DataFrame:
        return self._all("keys", KEYS_SCHEMA).select("batch_key")

    def merge(self, payments: DataFrame, batch_key: F.Column) -> DataFrame:
        """Merge the batches of ``payments`` (``batch_key`` names each row's batch); return the totals."""
        rows = payments.withColumn("batch_key", batch_key.cast("string"))
        pending = rows.join(self.merged_keys(), "batch_key", "left_anti")
        keys = pending.select("batch_key").distinct()
        if keys.limit(1).count() == 0:
            return self.totals()
        first_rows = (
            pending.groupBy("payment_id")
            .agg(F.min_by(F.struct("payment_date", "amount"), F.col("batch_key")).alias("_row"), F.min("batch_key").alias("batch_key"))
            .select("payment_id", "batch_key", F.trunc("_row.payment_date", "month").alias("month"), F.col("_row.amount").alias("amount"))
        )
        new_ids = first_rows.join(self._all("seen", SEEN_SCHEMA), "payment_id", "left_anti")
        name = f"m-{time.time_ns():020d}"
        added = new_ids.groupBy("month", "batch_key").agg(F.count(F.lit(1)).alias("payments_count"), F.sum("amount").alias("total_amount"))
        # The months as they stand come first; there is one row for each month and batch, so the window is small.
        rows = added.unionByName(self.totals().withColumn("batch_key", F.lit("")))
        so_far = Window.partitionBy("month").orderBy("batch_key")
        versions = rows.select(
            F.lit(name).alias("merge"), "batch_key", "month",
            F.sum("payments_count").over(so_far).cast("bigint").alias("payments_count"),
            F.sum("total_amount").over(so_far).cast("decimal(20,2)").alias("total_amount"),
        ).where("batch_key != ''")
        storage.publish(self.spark, f"{self.folder}/{name}", {
            "versions": versions,
            "seen": new_ids.select("payment_id"),
            "keys": keys.withColumn("merge", F.lit(name)),
        })
        return self.totals()


def monthly_totals(payments: DataFrame) -> DataFrame:
    """The same table computed in one pass over all distinct payments, for comparison."""
    distinct = payments.dropDuplicates(["payment_id"])
    return distinct.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments_count"), F.sum("amount").cast("decimal(20,2)").alias("total_amount")
    )
