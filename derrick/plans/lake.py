"""The lake: raw snapshots, incremental landing, mart upserts.

Layout under a lake root:

* ``raw/<table>/date=YYYY-MM-DD/`` raw copies, one folder per calendar day of
  the table's time column (``wells`` unpartitioned, NULL times in the
  default-partition folder);
* ``_progress/<job>/<table>/`` small progress records of incremental jobs.

Marts are published as releases (see :mod:`derrick.sources.releases`), so a
reader never sees half a run. :mod:`derrick.plans.runs` holds the jobs that
rebuild many datasets at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.plans.production import daily_production
from derrick.sources.lake import new_run_dir, write_by_date, write_snapshot
from derrick.sources.releases import publish_mart, read_mart
from derrick.sources.schemas import PRIMARY_KEYS, SOURCE_TABLES, TIME_COLUMNS
from derrick.sources.tables import path_exists, read_table

_COUNT_SCHEMA = "table_name string, date date, rows bigint"


def land_table(df: DataFrame, table: str, lake_root: str) -> str:
    """Write one table's snapshot to the raw zone; returns its path."""
    path = f"{lake_root.rstrip('/')}/raw/{table}"
    if table in TIME_COLUMNS:
        write_by_date(df, TIME_COLUMNS[table], path)
    else:
        write_snapshot(df, path)
    return path


def landed_counts(spark: SparkSession, lake_root: str, tables=SOURCE_TABLES) -> DataFrame:
    """Rows per table and day folder of the raw zone, read back from the lake."""
    parts = []
    for t in tables:
        path = f"{lake_root.rstrip('/')}/raw/{t}"
        if not path_exists(spark, path):
            continue
        df = spark.read.parquet(path)
        if t in TIME_COLUMNS:
            parts.append(df.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "date", "rows"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), F.lit(None).cast("date").alias("date"), "rows"))
    if not parts:
        return spark.createDataFrame([], _COUNT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_tables(spark: SparkSession, source, lake_root: str, tables=SOURCE_TABLES) -> DataFrame:
    """Full snapshot of ``tables`` from ``source`` into the raw zone; returns rows per table and day."""
    for t in tables:
        land_table(read_table(spark, source, t), t, lake_root)
    return landed_counts(spark, lake_root, tables)


def raw_snapshot(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Land all seven tables in a lake (a fresh one in the shared work folder by default)."""
    lake_root = lake_root or new_run_dir(spark, "lake")
    return ingest_tables(spark, root, lake_root)


# ----------------------------------------------------------------------------
# Incremental landing


def _progress_path(lake_root: str, job: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/_progress/{job}/{table}"


def read_progress(spark: SparkSession, lake_root: str, job: str, table: str) -> int | None:
    """The highest id a job has durably finished for ``table`` (None before its first run)."""
    path = _progress_path(lake_root, job, table)
    if not path_exists(spark, path):
        return None
    row = spark.read.parquet(path).agg(F.max("last_id")).first()
    return row[0] if row is not None else None


def write_progress(spark: SparkSession, lake_root: str, job: str, table: str, last_id: int) -> None:
    """Append a progress record; the highest record wins."""
    spark.createDataFrame([(int(last_id),)], "last_id bigint").write.mode("append").parquet(
        _progress_path(lake_root, job, table)
    )


def land_new_rows(spark: SparkSession, source, lake_root: str, table: str, job: str = "ingest") -> int:
    """Append the source rows of ``table`` whose id is above the last finished run; returns rows landed.

    A run that stopped after committing part of its files left no progress
    record, so the next run starts from the same id. It skips the ids already
    present in the lake above that point (an anti-join reading only those
    ids, which the id filter prunes), so every id lands exactly once.
    """
    key = PRIMARY_KEYS[table]
    done = read_progress(spark, lake_root, job, table)
    src = read_table(spark, source, table)
    new = src if done is None else src.filter(F.col(key) > F.lit(done))
    path = f"{lake_root.rstrip('/')}/raw/{table}"
    if path_exists(spark, path):
        landed = spark.read.parquet(path).select(key)
        if done is not None:
            landed = landed.filter(F.col(key) > F.lit(done))
        new = new.join(landed, key, "left_anti")
    stats = new.agg(F.count(F.lit(1)).alias("n"), F.max(key).alias("hi")).first()
    if stats["n"] == 0:
        return 0
    hi = stats["hi"]
    batch = new.filter(F.col(key) <= F.lit(hi))
    out = batch.withColumn("date", F.to_date(F.col(TIME_COLUMNS[table]))).hint("rebalance", "date")
    out.write.mode("append").partitionBy("date").parquet(path)
    write_progress(spark, lake_root, job, table, max(hi, done if done is not None else hi))
    return int(stats["n"])


def incremental_ingest_into(spark: SparkSession, source, lake_root: str, tables=tuple(TIME_COLUMNS)) -> DataFrame:
    """One incremental run over the fact tables; returns the lake's rows per table and day."""
    for t in tables:
        land_new_rows(spark, source, lake_root, t)
    return landed_counts(spark, lake_root, tables)


def incremental_ingest(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Incremental landing of the six fact tables into a lake (fresh by default)."""
    lake_root = lake_root or new_run_dir(spark, "lake")
    return incremental_ingest_into(spark, root, lake_root)


# ----------------------------------------------------------------------------
# Upsert of the daily production mart


def upsert_daily_production(spark: SparkSession, source, marts_root: str, state_root: str | None = None) -> int:
    """Recompute the days touched by production rows newer than the last run and merge them.

    Touched days are collected (one value per calendar day, the NULL day
    included) and pushed to the source as a filter, so only those days are
    read again. The merged mart is published as a new version; the progress
    record is written after it, and a rerun of the same rows is idempotent.
    Returns the number of days recomputed.
    """
    state_root = state_root or marts_root
    done = read_progress(spark, state_root, "daily_production_upsert", "production")
    prod = read_table(spark, source, "production")
    new = prod if done is None else prod.filter(F.col("id") > F.lit(done))
    stats = new.agg(F.max("id").alias("hi")).first()
    if stats["hi"] is None:
        return 0
    hi = stats["hi"]
    new = new.filter(F.col("id") <= F.lit(hi))
    days = [r[0] for r in new.select("prod_date").distinct().collect()]
    dated = [d for d in days if d is not None]
    cond = F.col("prod_date").isin(dated) if dated else F.lit(False)
    if len(dated) < len(days):
        cond = cond | F.col("prod_date").isNull()
    fresh = daily_production(prod.filter(cond & (F.col("id") <= F.lit(hi))))
    try:
        current = read_mart(spark, marts_root, "mart_daily_production")
        kept = current.join(fresh.select("prod_date"), current["prod_date"].eqNullSafe(fresh["prod_date"]), "left_anti")
        merged = kept.unionByName(fresh)
    except FileNotFoundError:
        merged = fresh
    publish_mart(merged, marts_root, "mart_daily_production")
    write_progress(spark, state_root, "daily_production_upsert", "production", hi)
    return len(days)


def daily_production_upsert(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Bring mart_daily_production up to date by day-level upserts; returns the mart."""
    marts_root = marts_root or new_run_dir(spark, "marts")
    upsert_daily_production(spark, root, marts_root)
    return read_mart(spark, marts_root, "mart_daily_production")
