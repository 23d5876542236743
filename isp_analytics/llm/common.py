"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isp_analytics.sources.storage import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Rows that Spark hands to Python at once where a row may hold a whole long text or a large array.
WIDE_ROWS = 500

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the steps before the written table.  ``batch_rows`` holds for the Python steps of
    this write and is put back afterwards.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    before = spark.conf.get(_BATCH_ROWS)
    try:
        if batch_rows:
            spark.conf.set(_BATCH_ROWS, str(batch_rows))
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, before)
    return spark.read.parquet(path)
