"""Checked loads: publish the provider tables only when every rule holds; quarantine bad rows.

A load reads each table under its declared schema (a file whose columns do not
fit fails the read), lists every length, key and reference violation, and
writes the nine typed tables only when that list is empty.  Nothing is written
otherwise, so downstream jobs never see a half-checked load.

A clean load can go to the catalog instead of a folder.  Tables that refer to applications are bucketed by application there, so
that reports join and aggregate them without shuffling them first.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isp_analytics.operators import quality
from isp_analytics.sources import storage
from isp_analytics.sources.tables import PROVIDER_TABLES, SCHEMAS, ProviderTables

#: Buckets of a catalog table, and the rows that one application may have in a bucketed one.
BUCKETS, BUCKET_ROWS = 64, 20_000_000

#: The database property that marks a complete load.
LOADED = "isp_analytics.loaded"


class LoadRejected(RuntimeError):
    """Raised by a strict load that found violations; ``violations`` lists them."""

    def __init__(self, violations: DataFrame):
        super().__init__("the provider tables break the load rules; nothing was written")
        self.violations = violations


@dataclass(frozen=True)
class LoadResult:
    violations: DataFrame
    published: bool
    tables: dict[str, DataFrame] | None


def read_declared(spark: SparkSession, source_dir: str) -> ProviderTables:
    """Scan the nine provider tables under their declared schemas."""
    return ProviderTables(**{
        name: spark.read.schema(SCHEMAS[name]).parquet(os.path.join(source_dir, f"{name}.parquet"))
        for name in PROVIDER_TABLES
    })


def load_provider_tables(
    spark: SparkSession, source_dir: str, target_dir: str, strict: bool = False, database: str | None = None
) -> LoadResult:
    """Check the provider tables of ``source_dir`` and publish them to ``target_dir`` when clean.

    With ``strict``, a violation raises :class:`LoadRejected` instead of
    returning an unpublished result.  With ``database``, the tables are also registered in that new database of the catalog,
    bucketed by application.
    """
    db = read_declared(spark, source_dir)
    violations = quality.load_violations(db)
    if violations.limit(1).count() > 0:
        if strict:
            raise LoadRejected(violations)
        return LoadResult(violations, False, None)
    if database is None:
        tables = storage.publish(spark, target_dir, {name: db.table(name) for name in PROVIDER_TABLES})
    else:
        publish_to_catalog(spark, db, database, target_dir)
        loaded = catalog_tables(spark, database)
        tables = {name: loaded.table(name) for name in PROVIDER_TABLES}
    return LoadResult(violations, True, tables)


def publish_to_catalog(spark: SparkSession, db: ProviderTables, database: str, folder: str, buckets: int = BUCKETS) -> None:
    """Register the provider tables in the new ``database``, with their files under ``folder``.

    Tables with an ``application_id`` are bucketed and sorted by it.  One task reads a whole bucket, so a table in which one application has more than
    ``BUCKET_ROWS`` rows is left as it is; its reports aggregate it before they shuffle.  The database counts as loaded only
    once all tables are there.
    """
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    for name in PROVIDER_TABLES:
        rows = db.table(name)
        if "application_id" in rows.columns:
            busiest = rows.where("application_id is not null").groupBy("application_id").count().agg(F.max("count")).first()[0]
            # Rows without an application need no bucket of their own, but they share one.
            missing = rows.where("application_id is null").count()
            if max(busiest or 0, missing) <= BUCKET_ROWS:
                dealt = rows.repartition(buckets, "application_id")
                dealt.write.bucketBy(buckets, "application_id").sortBy("application_id").saveAsTable(f"{database}.{name}")
                continue
        rows.write.saveAsTable(f"{database}.{name}")
    spark.sql(f"ALTER DATABASE {database} SET DBPROPERTIES ('{LOADED}' = 'yes')")


def catalog_tables(spark: SparkSession, database: str) -> ProviderTables:
    """The provider tables of a ``database`` that :func:`publish_to_catalog` has finished."""
    described = spark.sql(f"DESCRIBE DATABASE EXTENDED {database}").collect()
    if not any(LOADED in str(row.info_value) for row in described):
        raise FileNotFoundError(f"the tables of {database} were not loaded completely")
    return ProviderTables(**{name: spark.table(f"{database}.{name}") for name in PROVIDER_TABLES})


def quarantine_tables(spark: SparkSession, db: ProviderTables, target_dir: str) -> DataFrame:
    """Write the clean rows of every provider table and the quarantined rows; return the summary.

    Clean tables go to ``<target_dir>/clean/<table>``, quarantined rows (with
    table, key, rule and the row as JSON) to ``<target_dir>/quarantine``.  The repeated keys and missing
    references that decide it are stored first, under ``<target_dir>/rules``.
    """
    broken = storage.publish(spark, f"{target_dir}/rules", {"broken": quality.broken_keys(db)})["broken"]
    outputs = {}
    quarantined = []
    # Each table's split starts with its own checkpoint job; run a few side by side.
    with ThreadPoolExecutor(max_workers=storage.CONCURRENT_WRITES) as pool:
        splits = list(pool.map(lambda name: quality.quarantine(db, name, broken), PROVIDER_TABLES))
    for name, (clean, bad) in zip(PROVIDER_TABLES, splits):
        outputs[f"clean/{name}"] = clean
        quarantined.append(bad)
    all_bad = quarantined[0]
    for part in quarantined[1:]:
        all_bad = all_bad.unionByName(part)
    outputs["quarantine"] = all_bad
    written = storage.publish(spark, target_dir, outputs)
    return quality.quarantine_summary(written["quarantine"])


def quarantine_reference_sql() -> str:
    """Plain SQL for the quarantine summary, stored beside this module."""
    return resources.files(__package__).joinpath("key_violation_quarantine.sql").read_text(encoding="utf-8")
