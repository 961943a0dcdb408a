"""The curated layer of the lake: one current row per entity and time, unusable rows set aside with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.sources.lake import materialised, new_run_dir
from derrick.sources.releases import publish_mart
from derrick.sources.tables import read_table

#: The columns that name one observation in each fact table.
GRAINS = {
    "production": ("well_id", "prod_date"),
    "telemetry": ("well_id", "ts"),
    "well_targets": ("well_id", "target_date"),
    "pump_sensors": ("pump_id", "ts"),
    "pump_failures": ("pump_id", "fail_ts"),
}


def judged(facts: DataFrame, grain: tuple[str, ...], wells: DataFrame) -> DataFrame:
    """``facts`` with ``reason`` (NULL for current rows) and ``current_id``, the row that replaces a superseded one.

    A row without a full grain is unusable (missing_key), and so is one of a well that is not in ``wells``
    (unknown_well). Of the others with the same grain, the one with the highest id is current.

    The grains that have several ids are written first. As long as they are few, ``facts`` meet them without being shuffled.
    """
    reason = F.when(F.expr(" OR ".join(f"{c} IS NULL" for c in grain)), "missing_key")
    rows = facts
    if "well_id" in grain:
        known = wells.select("well_id").dropna().distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, "well_id", "left")
        reason = reason.when(F.col("_known").isNull(), "unknown_well")
    rows = rows.select(*facts.columns, reason.alias("reason"))
    ids = rows.filter("reason IS NULL").groupBy(*grain).agg(F.min("id").alias("_earliest"), F.max("id").alias("_latest"))
    latest = materialised(ids.filter("_earliest < _latest").drop("_earliest"), "latest")
    replaced = F.col("reason").isNull() & (F.col("id") < F.col("_latest"))
    return rows.join(latest, list(grain), "left").select(
        *facts.columns,
        F.when(replaced, "superseded").otherwise(F.col("reason")).alias("reason"),
        F.when(replaced, F.col("_latest")).alias("current_id"),
    )


def curate_facts(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish the current rows of every fact table and a quarantine of the unusable ones under ``lake_root``.

    Datasets are curated_<table> and quarantine_<table>; readers take the newest complete version, so a second run on
    the same tables leaves the same datasets. Returns one row per source row that is not current: table_name, id,
    reason and current_id.
    """
    lake_root = lake_root or new_run_dir(spark, "curated")
    wells = read_table(spark, root, "wells")
    others = []
    for table, grain in GRAINS.items():
        path = new_run_dir(spark, "judged")
        judged(read_table(spark, root, table), grain, wells).write.parquet(path)
        rows = spark.read.parquet(path)
        publish_mart(rows.filter("reason IS NULL").drop("reason", "current_id"), lake_root, f"curated_{table}", count=False)
        not_current = materialised(rows.filter("reason IS NOT NULL"), "not-current")
        unusable = not_current.filter("reason IN ('missing_key', 'unknown_well')").drop("current_id")
        publish_mart(unusable, lake_root, f"quarantine_{table}", count=False)
        others.append(not_current.select(F.lit(table).alias("table_name"), "id", "reason", "current_id"))
    return reduce(DataFrame.unionByName, others)


def _superseded_sql(table: str, entity: str, time: str) -> str:
    known = "well_id IN (SELECT well_id FROM wells)" if entity == "well_id" else "true"
    return f"""
SELECT '{table}' AS table_name, id,
       CASE WHEN {entity} IS NULL OR {time} IS NULL THEN 'missing_key'
            WHEN NOT usable THEN 'unknown_well' ELSE 'superseded' END AS reason,
       CASE WHEN usable AND {entity} IS NOT NULL AND {time} IS NOT NULL THEN latest END AS current_id
FROM (SELECT id, {entity}, {time}, usable, max(id) OVER (PARTITION BY {entity}, {time}) AS latest
      FROM (SELECT *, {known} AS usable FROM {table}))
WHERE {entity} IS NULL OR {time} IS NULL OR NOT usable OR id < latest
"""


CURATE_FACTS_SQL = "UNION ALL".join(_superseded_sql(table, *grain) for table, grain in GRAINS.items())
