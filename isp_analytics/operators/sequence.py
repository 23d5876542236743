"""Numbering rows in a global order without funnelling them through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into a
single partition.  Instead, rows are cut into buckets at approximate quantiles
of the order column, each bucket is numbered in its own task, and a bucket's
offset is the row count (or weight) of all earlier buckets.  Only the bucket
bounds (one number for every two million rows) reach the driver, and only the per-bucket
totals are broadcast.  Quantile bounds keep buckets balanced however the
order values are spread.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


#: Rows that one bucket should hold at most; their sort fits one task.
BUCKET_ROWS = 2_000_000


def _bucket_count(df: DataFrame) -> int:
    return max(2, 4 * df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // BUCKET_ROWS))


def with_buckets(df: DataFrame, order_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``, a non-decreasing function of ``order_col`` cut at its quantiles."""
    n = buckets or _bucket_count(df)
    probs = [i / n for i in range(1, n)]
    bounds = df.approxQuantile(order_col, probs, 1.0 / (4 * n)) if n > 1 else []
    splits = sorted(set(float(b) for b in bounds))
    if not splits:
        return df.withColumn(_BUCKET, F.lit(0.0))
    splits = [float("-inf")] + splits + [float("inf")]
    staged = df.withColumn("_order_value", F.col(order_col).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_order_value", outputCol=_BUCKET, handleInvalid="keep")
    return bucketizer.transform(staged).drop("_order_value")


def number_rows(
    df: DataFrame,
    order_col: str,
    out_col: str = "position",
    start: int | F.Column = 0,
    weight: str | None = None,
    before_col: str = "weight_before",
    weight_start: int | F.Column = 0,
) -> DataFrame:
    """Add ``out_col`` = ``start`` + the row's 1-based rank in ``order_col`` order.

    ``order_col`` must be non-null and unique.  With ``weight``, also add
    ``before_col``, the sum of ``weight`` over all rows that come earlier
    (exclusive prefix sum), plus ``weight_start``.
    """
    bucketed = with_buckets(df, order_col)
    totals = bucketed.groupBy(_BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.sum(weight) if weight else F.lit(0)).alias("_w"),
    )
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: a handful of rows, so an unpartitioned window is cheap here.
    offsets = totals.select(
        _BUCKET,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_w_before"),
    )
    in_bucket = Window.partitionBy(_BUCKET).orderBy(order_col)
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    out = bucketed.join(F.broadcast(offsets), _BUCKET).withColumn(
        out_col, start_col + F.col("_n_before") + F.row_number().over(in_bucket)
    )
    if weight:
        before_in_bucket = F.coalesce(
            F.sum(weight).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        weight_start_col = weight_start if isinstance(weight_start, F.Column) else F.lit(weight_start)
        out = out.withColumn(before_col, weight_start_col + F.col("_w_before") + before_in_bucket)
    return out.drop(_BUCKET, "_n_before", "_w_before")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, initial: F.Column | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over all rows earlier in ``order_col`` order.

    ``initial`` (for example the largest value of earlier batches) is folded
    in; without it the first row gets NULL.  Computed per quantile bucket, with
    the maxima of earlier buckets broadcast from a one-row-per-bucket table.
    """
    bucketed = with_buckets(df, order_col)
    maxima = bucketed.groupBy(_BUCKET).agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, so this unpartitioned window stays small.
    offsets = maxima.select(_BUCKET, F.max("_bucket_max").over(earlier).alias("_max_before"))
    in_bucket = Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.col("_max_before"), F.max(value_col).over(in_bucket))
    if initial is not None:
        before = F.greatest(before, initial)
    return bucketed.join(F.broadcast(offsets), _BUCKET).withColumn(out_col, before).drop(_BUCKET, "_max_before")
