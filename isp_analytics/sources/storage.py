"""Where jobs keep the tables they write, and how a set of tables is published.

Jobs write under the shared folder named by the session's
``spark.checkpoint.dir`` setting, so that every executor of a cluster sees the
same files and a lost executor's work can be recomputed from them.  A job never
falls back to a machine-local folder.

A *published* set of tables is a folder holding one parquet folder per table
and a ``_PUBLISHED`` marker written last.  Readers only trust folders with the
marker, so a job that stops half way leaves nothing visible and a rerun simply
writes again.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"

#: How many tables of one published folder are written at the same time.
CONCURRENT_WRITES = 4


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/isp_analytics/{label}-{uuid.uuid4().hex[:12]}"


def named_dir(spark: SparkSession, label: str, name: str) -> str:
    """The folder of the job run called ``name``, the same in every session that shares the root."""
    return f"{shared_root(spark)}/isp_analytics/{label}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (used for commit markers)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())


def is_published(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{MARKER}")


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write every table under ``folder``, then the marker; return the tables read back.

    If the folder is already published it is left as it is and read back, so
    rerunning a finished job changes nothing.
    """
    if not is_published(spark, folder):
        # The tables are independent jobs; submitting a few at once keeps the
        # cluster busy while small ones finish.  The marker waits for all of them.
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            for done in [pool.submit(df.write.mode("overwrite").parquet, f"{folder}/{name}") for name, df in tables.items()]:
                done.result()
        touch(spark, f"{folder}/{MARKER}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a published folder; fails if the folder was never published."""
    if not is_published(spark, folder):
        raise FileNotFoundError(f"{folder} holds no published tables")
    return spark.read.parquet(f"{folder}/{name}")



def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (rather than a folder)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of every entry directly under ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))
