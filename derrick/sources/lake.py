"""Writing the lake.

Lake datasets are Parquet folders. Fact tables are laid out one folder per
calendar day (``date=YYYY-MM-DD``), and a rewrite replaces only the days it
carries. Datasets that readers find by name are published by
:mod:`derrick.sources.releases`.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there, so any executor can read them
    back after another is lost. A local session without a setting gets a fresh
    temporary folder; a cluster session without one is an error, since a
    machine-local folder is not visible to the other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="derrick-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read files that every executor can reach, and of these only the columns they need, instead of
    recomputing ``df``.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_by_date(
    df: DataFrame,
    time_col: str,
    path: str,
    day_col: str = "date",
    extra_partitions: tuple[str, ...] = (),
) -> None:
    """Write ``df`` as one folder per calendar day of ``time_col``.

    The time column stays in the files; the derived day lives only in the folder
    name. Days present in ``df`` replace the same days at ``path``; other days
    are left alone. Rows whose time is NULL go to the default (NULL) day folder.
    A rebalance on the day lets adaptive execution split large days and merge
    small ones, so file sizes stay even however skewed the calendar is.
    """
    out = df.withColumn(day_col, F.to_date(F.col(time_col)))
    out = out.hint("rebalance", day_col)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col, *extra_partitions)
        .parquet(path)
    )


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def completed_versions(spark: SparkSession, path: str) -> list[str]:
    """Completed version folders under ``path``, oldest first."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(name)
    return sorted(done)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``."""
    fs, hpath = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def new_version() -> str:
    """The folder name of a version that is newer than all before it."""
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
