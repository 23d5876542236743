"""The series exercises as jobs: an editing session and an export session.

Each statement of a session is committed as a new version of the stored table
(see :func:`isp_analytics.operators.maintenance.write_table_version`), so a
session that stops half way can be inspected or resumed from the last version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isp_analytics.operators import maintenance, series
from isp_analytics.sources import csv


def lab_session(spark: SparkSession, samples: DataFrame, run_dir: str, n_new: int = 10_000, seed: int = 0) -> DataFrame:
    """Snapshot, edit through the positive view, restore, append new samples and recompute.

    In order: store a snapshot; through the view ``y > 0`` negate ``y`` where
    ``y < 0.5``; set ``y = sin(x)``; through the view delete rows with
    ``2 < x < 8``; restore the snapshot; append ``n_new`` samples with ``x`` in
    [10, 20) and ``y`` NULL; set ``y = sin(x)`` everywhere.  Returns the final table.
    """
    table = f"{run_dir}/sine_sample"
    snapshot = f"{run_dir}/sine_sample_snapshot"
    view = series.positive_view_predicate()
    current = maintenance.write_table_version(spark, table, samples)
    maintenance.table_snapshot(spark, current, snapshot)
    current = maintenance.write_table_version(
        spark, table, maintenance.view_update(current, view, F.col("y") < 0.5, {"y": -F.col("y")})
    )
    current = maintenance.write_table_version(spark, table, maintenance.table_update(current, {"y": F.sin("x")}))
    current = maintenance.write_table_version(
        spark, table, maintenance.view_delete(current, view, (F.col("x") > 2) & (F.col("x") < 8))
    )
    current = maintenance.table_restore(spark, snapshot, table)
    new_rows = series.series_generate(spark, n_new, 10.0, 20.0, seed, exclude=current)
    current = maintenance.write_table_version(spark, table, maintenance.view_insert(current, new_rows))
    return maintenance.write_table_version(spark, table, maintenance.table_update(current, {"y": F.sin("x")}))


def export_session(spark: SparkSession, samples: DataFrame, run_dir: str, lower: float = 10.0) -> DataFrame:
    """Export in x order to CSV, read it back under the fixed schema, store rows with ``x > lower``.

    Returns the stored result, which keeps its rows until it is refreshed again.
    """
    path = f"{run_dir}/series_csv"
    csv.csv_export(samples, path)
    stored = maintenance.StoredResult(
        spark, f"{run_dir}/series_above", lambda: csv.csv_scan(spark, path, predicate=F.col("x") > lower), unique_key="x"
    )
    stored.refresh()
    return stored.read()
