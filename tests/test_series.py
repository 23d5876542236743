"""Laws of the series operators: edits through views, snapshots, stored results and CSV exchange."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fixture import write_fixture
from isp_analytics.operators import maintenance, series
from isp_analytics.plans import series_sessions
from isp_analytics.sources import csv
from isp_analytics.sources.tables import read_table


@pytest.fixture(scope="module")
def samples(spark, tmp_path_factory):
    folder = write_fixture(spark, str(tmp_path_factory.mktemp("series")))
    return read_table(spark, folder, "sine_sample")


def _pairs(df):
    return {r.x: r.y for r in df.collect()}


def test_view_update_touches_only_rows_in_view_and_condition(samples):
    before = _pairs(samples)
    after = _pairs(maintenance.view_update(samples, series.positive_view_predicate(), F.col("y") < 0.5, {"y": -F.col("y")}))
    for x, y in before.items():
        expected = -y if y is not None and 0 < y < 0.5 else y
        assert after[x] == expected
    assert after[2.5] == 0.5 and after[0.0] == 0.0 and after[1.0] is None


def test_view_delete_keeps_unknown_and_outside_rows(samples):
    kept = _pairs(maintenance.view_delete(samples, series.positive_view_predicate(), (F.col("x") > 2) & (F.col("x") < 8)))
    assert 3.0 not in kept and 4.0 not in kept and 6.5 not in kept
    assert {2.0, 3.5, 6.0, 7.9, 8.0, 1.0, 10.5} <= set(kept)


def test_generated_samples_are_new_distinct_and_repeatable(spark, samples):
    first = series.series_generate(spark, 500, 10.0, 20.0, seed=3, exclude=samples).collect()
    again = series.series_generate(spark, 500, 10.0, 20.0, seed=3, exclude=samples).collect()
    xs = [r.x for r in first]
    assert len(xs) == 500 == len(set(xs))
    assert all(10.0 <= x < 20.0 for x in xs) and all(r.y is None for r in first)
    assert not set(xs) & set(_pairs(samples))
    assert sorted(xs) == sorted(r.x for r in again)


def test_snapshot_ignores_later_edits(spark, samples, scratch):
    snap = maintenance.table_snapshot(spark, samples, f"{scratch}/snap")
    edited = maintenance.table_update(samples, {"y": F.lit(1.0)})
    again = maintenance.table_snapshot(spark, edited, f"{scratch}/snap")
    assert _pairs(snap) == _pairs(again) == _pairs(samples)


def test_restore_returns_the_snapshot(spark, samples, scratch):
    maintenance.table_snapshot(spark, samples, f"{scratch}/snap")
    table = f"{scratch}/table"
    maintenance.write_table_version(spark, table, maintenance.view_delete(samples, F.lit(True), F.col("x") > 3))
    restored = maintenance.table_restore(spark, f"{scratch}/snap", table)
    assert _pairs(restored) == _pairs(samples) == _pairs(maintenance.read_table_version(spark, table))


def test_stored_result_fails_before_refresh_and_stays_stale(spark, samples, scratch):
    source = {"df": samples}
    stored = maintenance.StoredResult(spark, f"{scratch}/stored", lambda: series.series_range_scan(source["df"]))
    with pytest.raises(RuntimeError):
        stored.read()
    stored.refresh()
    held = stored.read()
    source["df"] = samples.where(F.col("x") < 12)
    assert set(_pairs(stored.read())) == {15.0, 19.5, 10.5}
    stored.refresh()
    assert set(_pairs(stored.read())) == {10.5}
    assert set(_pairs(held)) == {15.0, 19.5, 10.5}  # a reader of the old version keeps it


def test_keyed_refresh_rejects_repeated_keys(spark, samples, scratch):
    doubled = samples.unionByName(samples)
    stored = maintenance.StoredResult(spark, f"{scratch}/keyed", lambda: doubled, unique_key="x")
    with pytest.raises(ValueError):
        stored.refresh()


def test_csv_round_trip_keeps_order_values_and_nulls(spark, samples, scratch):
    path = f"{scratch}/csv"
    csv.csv_export(samples.repartition(4), path)
    lines = csv.csv_lines(spark, path).orderBy("position").collect()
    assert [r.position for r in lines] == list(range(1, samples.count() + 1))
    assert [r.x for r in lines] == sorted(_pairs(samples))
    assert {r.x: r.y for r in lines} == _pairs(samples)


def test_csv_scan_fails_on_a_malformed_line(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("1.0, 2.0\nnot a number, 3\n")
    with pytest.raises(Exception):
        csv.csv_scan(spark, path).collect()


def test_lab_session_laws(spark, samples, scratch):
    final = _pairs(series_sessions.lab_session(spark, samples, scratch, n_new=300, seed=11))
    original = _pairs(samples)
    assert set(original) <= set(final)
    new = set(final) - set(original)
    assert len(new) == 300 and all(10.0 <= x < 20.0 for x in new)
    assert all(math.isclose(y, math.sin(x), rel_tol=1e-12, abs_tol=1e-15) for x, y in final.items())


def test_sign_change_roots_match_a_scan_in_order(spark, samples):
    pts = sorted((x, y) for x, y in _pairs(samples).items() if y is not None)
    expected = set()
    for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
        if y1 * y2 < 0:
            expected.add((x1, x2, round(x1 - y1 * (x2 - x1) / (y2 - y1), 12)))
    expected |= {(x, x, x) for x, y in pts if y == 0}
    got = {(r.x_left, r.x_right, round(r.root, 12)) for r in series.series_sign_change_roots(samples).collect()}
    assert got == expected


def test_numbering_does_not_depend_on_partitioning(spark, samples):
    a = series.series_ordered(samples.repartition(1)).collect()
    b = series.series_ordered(samples.repartition(7)).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_csv_lines_stay_in_file_order_when_files_are_split(spark, sf001, scratch):
    samples = series.series_ordered(read_table(spark, sf001, "sine_sample")).select("x", "y")
    path = f"{scratch}/one_file"
    csv.csv_export(samples.coalesce(1), path)
    parts = [name for name in os.listdir(path) if name.startswith("part-")]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        splits = csv.csv_scan(spark, path).rdd.getNumPartitions()
        xs = [r.x for r in csv.csv_lines(spark, path).orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert xs == sorted(xs) and len(xs) == samples.count()
    assert len(parts) == 1 and splits > 1  # the one file was read in several splits


def test_plot_bins_cover_every_row_and_top_k_handles_short_tables(spark, samples):
    bins = series.series_plot_bins(samples, 0.5).collect()
    assert sum(r.n for r in bins) == samples.count()
    assert all(r.y_min is None or r.y_min <= r.y_max for r in bins)
    top = series.series_top_k(samples, 100).collect()
    assert [r.position for r in top] == list(range(1, samples.count() + 1))
    assert [r.x for r in top] == sorted(_pairs(samples))
