"""What changed between two snapshots of a table, and bringing the older copy up to date with it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.sources.releases import Release
from derrick.sources.schemas import PRIMARY_KEYS


def changes_between(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The rows that differ between two snapshots with the same columns: all columns as ``new`` has them, and ``change``.

    ``change`` is inserted, updated or deleted; of a deleted row only the key is left. Rows are matched by ``key``, which
    is never NULL nor repeated. NULLs are equal to each other, texts differ by any character.
    """
    before, after = (df.select(F.col(key).alias(f"_{side}"), F.struct(*new.columns).alias(side)) for df, side in ((old, "old"), (new, "new")))
    both = before.join(after, F.col("_old") == F.col("_new"), "full")
    change = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_new").isNull(), "deleted")
        .when(~F.col("old").eqNullSafe(F.col("new")), "updated")
    )
    values = [(F.coalesce("_new", "_old") if c == key else F.col("new")[c]).alias(c) for c in new.columns]
    return both.select(*values, change.alias("change")).filter("change IS NOT NULL")


def with_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``old`` brought up to date with the result of :func:`changes_between`. Doing it again changes nothing more."""
    kept = old.join(changes.select(key), key, "left_anti").select(old.columns)
    return kept.unionByName(changes.filter("change <> 'deleted'").select(old.columns))


def update_snapshots(spark: SparkSession, snapshots: Mapping[str, tuple[DataFrame, DataFrame]], lake_root: str) -> DataFrame:
    """Bring the stored snapshots of source tables up to date, as one release.

    ``snapshots`` has the old and the new snapshot of each table. Publishes changes_<table>, with the new values, and
    snapshot_<table>, the old one with the changes applied. Returns one row per change: table_name, id and change.
    """
    release, parts = Release(spark, lake_root), []
    for table, (old, new) in snapshots.items():
        key = PRIMARY_KEYS[table]
        changes = release.write(changes_between(old, new, key), f"changes_{table}")
        release.write(with_changes(old, changes, key), f"snapshot_{table}")
        parts.append(changes.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "change"))
    release.finish()
    return reduce(DataFrame.unionByName, parts)
