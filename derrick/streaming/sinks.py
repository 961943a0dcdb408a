"""Upsert sinks for ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.sources.lake import completed_versions, list_folders, new_version
from derrick.sources.releases import publish_mart, read_mart


def _same_key(a: DataFrame, b: DataFrame, keys: Sequence[str]):
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def upsert_small_mart(updates: DataFrame, root: str, name: str, keys: Sequence[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates`` and publish the mart as a new version.

    For marts with one row per calendar day or so: the whole mart is
    rewritten, which keeps each version complete and immutable. NULL keys
    match each other.
    """
    spark = updates.sparkSession
    try:
        current = read_mart(spark, root, name)
        merged = current.join(updates.select(*keys), _same_key(current, updates, keys), "left_anti").unionByName(updates)
    except FileNotFoundError:
        merged = updates
    publish_mart(merged, root, name)


def write_days(rows: DataFrame, path: str, day_col: str = "date") -> None:
    """Write whole days of a table as a new version; older versions of those days are left as they are.

    A version counts only once Spark has committed it, so a stop at any point leaves the days as they were before.
    """
    rows.write.partitionBy(day_col).parquet(f"{path}/{new_version()}")


def read_days(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of every day of a table written by :func:`write_days`; None before the first one."""
    newest = {}
    for version in completed_versions(spark, path):
        for day in list_folders(spark, f"{path}/{version}"):
            newest[day] = f"{path}/{version}/{day}"
    if not newest:
        return None
    return spark.read.option("basePath", path).parquet(*newest.values()).drop("version")


def upsert_by_day(updates: DataFrame, path: str, keys: Sequence[str], day_col: str = "date") -> None:
    """Merge ``updates`` into a table kept by :func:`write_days`, writing only the days they touch.

    The old rows of the touched days that ``updates`` does not replace are written again beside the new ones.
    """
    old = read_days(updates.sparkSession, path)
    if old is not None:
        same_day = old[day_col].eqNullSafe(F.col("_day"))
        days = F.broadcast(updates.select(F.col(day_col).alias("_day")).distinct())
        old = old.join(days, same_day, "left_semi")
        updates = old.join(updates.select(*keys), _same_key(old, updates, keys), "left_anti").unionByName(
            updates.select(*old.columns)
        )
    write_days(updates, path, day_col)
