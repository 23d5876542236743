"""Queries over a sampled numeric series ``(x, y)``, such as samples of ``y = sin x``.

``x`` is the key of the series (unique and never NULL); ``y`` may be NULL
while it has not been computed yet.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isp_analytics.operators.sequence import number_rows


def series_range_scan(df: DataFrame, lower: float = 10.0) -> DataFrame:
    """Samples with ``x`` strictly above ``lower``; the filter reaches the parquet scan."""
    return df.where(F.col("x") > F.lit(float(lower))).select("x", "y")


def series_positive(df: DataFrame) -> DataFrame:
    """The view of samples with positive ``y`` (NULL and zero excluded)."""
    return df.where(F.col("y") > 0).select("x", "y")


def positive_view_predicate() -> F.Column:
    """The predicate of :func:`series_positive`, for writes through that view."""
    return F.col("y") > 0


def series_roots(df: DataFrame, eps: float = 0.0013, scale: int = 2) -> DataFrame:
    """Samples with ``abs(y) < eps``, x as a decimal rounded to ``scale`` places, sorted.

    ``x`` is first written with 15 significant digits, as a float-to-numeric
    conversion does, then rounded half away from zero.  Equal rounded values
    repeat.  This is a filter, not a solver: it can miss a root between samples.
    """
    fifteen_digits = F.format_string("%.14e", F.col("x")).cast("decimal(38,18)")
    return (
        df.where(F.abs(F.col("y")) < F.lit(float(eps)))
        .select(F.round(fifteen_digits, scale).cast(f"decimal(20,{scale})").alias("x"))
        .orderBy("x")
    )


def series_ordered(df: DataFrame) -> DataFrame:
    """The whole series in ascending ``x`` with its 1-based ``position``."""
    return number_rows(df.select("x", "y"), "x").select("position", "x", "y").orderBy("position")


def series_top_k(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` samples with the smallest ``x``, numbered 1 to ``k``.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    each, so only ``k`` rows per partition ever move.
    """
    top = df.select("x", "y").orderBy("x").limit(k)
    return top.select(F.row_number().over(Window.orderBy("x")).cast("bigint").alias("position"), "x", "y")


def series_plot_bins(df: DataFrame, width: float = 0.05) -> DataFrame:
    """Drawable bins of fixed ``x`` width: rows, lowest and highest non-null ``y``."""
    return (
        df.groupBy(F.floor(F.col("x") / F.lit(float(width))).cast("bigint").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("y").alias("y_min"), F.max("y").alias("y_max"))
        .orderBy("bin")
    )


def series_sign_change_roots(df: DataFrame) -> DataFrame:
    """Roots estimated where ``y`` changes sign between neighbouring samples in ``x`` order.

    Samples with NULL ``y`` are left out.  A neighbour pair with ``y1 * y2 < 0``
    gives the linear interpolation ``x1 - y1 * (x2 - x1) / (y2 - y1)``; a sample
    with ``y = 0`` is a root itself.  Neighbours are found by numbering the
    samples in ``x`` order and joining each to the next number, which is a
    balanced shuffle join on a unique key rather than a single-task window.
    """
    numbered = number_rows(df.where(F.col("y").isNotNull()).select("x", "y"), "x", out_col="n")
    left = numbered.select(F.col("n"), F.col("x").alias("x1"), F.col("y").alias("y1"))
    right = numbered.select((F.col("n") - 1).alias("n"), F.col("x").alias("x2"), F.col("y").alias("y2"))
    crossings = (
        left.join(right, "n")
        .where(F.col("y1") * F.col("y2") < 0)
        .select(
            F.col("x1").alias("x_left"),
            F.col("x2").alias("x_right"),
            (F.col("x1") - F.col("y1") * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))).alias("root"),
        )
    )
    zeros = df.where(F.col("y") == 0).select(
        F.col("x").alias("x_left"), F.col("x").alias("x_right"), F.col("x").alias("root")
    )
    return crossings.unionByName(zeros)


def series_generate(
    spark: SparkSession,
    n: int,
    lo: float,
    hi: float,
    seed: int,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """``n`` new samples with ``x`` uniform in ``[lo, hi)``, distinct, and ``y`` NULL.

    ``x`` is derived from the row number and ``seed`` by a 64-bit hash, so the
    same seed gives the same rows whatever the partitioning (``rand`` would
    not).  Values that collide with each other or with ``exclude`` are replaced
    by drawing further numbers, so exactly ``n`` distinct new values result.
    """
    span = float(hi) - float(lo)
    mantissa = (1 << 53) - 1

    def draw(first: int, count: int) -> DataFrame:
        unit = F.xxhash64(F.col("id"), F.lit(int(seed))).bitwiseAND(F.lit(mantissa)).cast("double") / float(1 << 53)
        x = F.least(F.lit(float(lo)) + unit * F.lit(span), F.lit(math.nextafter(float(hi), float(lo))))
        return spark.range(first, first + count).select("id", x.alias("x"))

    taken = exclude.select("x") if exclude is not None else None
    drawn = draw(0, n)
    next_id = n
    for _ in range(64):
        unique = drawn.groupBy("x").agg(F.min("id").alias("id"))
        if taken is not None:
            unique = unique.join(taken, "x", "left_anti")
        missing = n - unique.count()
        if missing <= 0:
            break
        drawn = unique.select("id", "x").unionByName(draw(next_id, missing))
        next_id += missing
    else:
        raise RuntimeError("could not draw enough distinct samples")
    return unique.select("x", F.lit(None).cast("double").alias("y"))
