"""Headerless CSV exchange of a series: ordered export, typed scan, line-numbered read-back.

The export is a parallel write: the rows are range-partitioned on the sort key,
each task writes one sorted part, and part files follow each other in key
order, so the folder read in part order is the whole series in order.  Fields
are separated by a comma and a space, NULL is an empty field, and doubles are
written in their shortest round-trip form, so a typed read returns exactly the
values written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = ", "
SERIES_SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def csv_export(df: DataFrame, path: str, order_by: str = "x") -> None:
    """Write ``df`` to ``path`` as headerless CSV lines in ``order_by`` order, replacing earlier output."""
    df.orderBy(order_by).write.mode("overwrite").csv(path, sep=SEPARATOR, header=False, nullValue="", emptyValue="")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = SERIES_SCHEMA, predicate: Column | None = None) -> DataFrame:
    """Read headerless CSV under a fixed schema, failing on any malformed line.

    Leading spaces before a field are ignored, so ``'x, y'`` and ``'x,y'`` both read.
    """
    df = spark.read.schema(schema).csv(
        path, sep=",", header=False, mode="FAILFAST", ignoreLeadingWhiteSpace=True, nullValue="", enforceSchema=True
    )
    return df if predicate is None else df.where(predicate)


def csv_lines(spark: SparkSession, path: str, schema: T.StructType = SERIES_SCHEMA) -> DataFrame:
    """The exported folder read back line by line, with ``position``, the 1-based line number.

    Lines are numbered in file order: part files in the order they were
    written, then lines within a part.  Each part is numbered in its own task
    and offset by the line counts of earlier parts; only one row per part is
    broadcast.
    """
    raw = csv_scan(spark, path, schema).select(
        "*",
        F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("bigint").alias("_part"),
        F.monotonically_increasing_id().alias("_read_order"),
    )
    # The part number orders the files; within a file the read order is the line order.
    totals = raw.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line = F.row_number().over(Window.partitionBy("_part").orderBy("_read_order"))
    return (
        raw.join(offsets, "_part")
        .select((F.col("_before") + line).alias("position"), *[f.name for f in schema.fields])
    )
