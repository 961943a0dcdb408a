"""Streaming daily aggregates: field production per day, telemetry per well and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.sources.lake import file_system, new_run_dir
from derrick.sources.releases import read_mart
from derrick.sources.schemas import SCHEMAS
from derrick.sources.tables import _table_path
from derrick.streaming.sinks import read_days, upsert_by_day, upsert_small_mart


def stream_table(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """``table`` of ``root`` read as a file stream with its declared schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    path = _table_path(spark, root, table)
    fs, hpath = file_system(spark, path)
    if path.endswith(".parquet") and not fs.getFileStatus(hpath).isDirectory():
        # A table stored as one file beside others: stream the folder, this file only.
        return r.option("pathGlobFilter", f"{table}.parquet").parquet(root.rstrip("/"))
    return r.parquet(path)


def _run(query_builder, checkpoint: str, batch_fn, available_now: bool = True, timeout: float | None = None):
    w = query_builder.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    q.awaitTermination(timeout)
    return q


def daily_production_updates(stream: DataFrame) -> DataFrame:
    """Running per-day sums and counts of a production stream (state: one row per day)."""
    return stream.groupBy("prod_date").agg(
        F.sum("oil_volume").alias("_oil"),
        F.sum("gas_volume").alias("_gas"),
        F.sum("water_cut").alias("_wc_sum"),
        F.count("water_cut").alias("_wc_n"),
    )


def _daily_production_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        "prod_date",
        F.col("_oil").cast("double").alias("total_oil"),
        F.col("_gas").cast("double").alias("total_gas"),
        F.try_divide(F.col("_wc_sum").cast("double"), F.col("_wc_n").cast("double")).alias("avg_water_cut"),
    )


def run_daily_production_stream(
    spark: SparkSession, root: str, marts_root: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Process every production row that has arrived, upserting changed days into mart_daily_production."""

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_small_mart(_daily_production_rows(batch), marts_root, "mart_daily_production", ["prod_date"])

    _run(daily_production_updates(stream_table(spark, root, "production", max_files)), checkpoint, upsert)


def daily_production_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Daily field totals maintained from production read as a stream; returns the mart."""
    work_dir = work_dir or new_run_dir(spark, "daily-production-stream")
    run_daily_production_stream(spark, root, f"{work_dir}/marts", f"{work_dir}/checkpoint")
    return read_mart(spark, f"{work_dir}/marts", "mart_daily_production")


def telemetry_daily_updates(stream: DataFrame) -> DataFrame:
    """Running per well-day aggregates of a telemetry stream (state: one row per well-day)."""
    keyed = stream.filter(F.col("well_id").isNotNull() & F.col("ts").isNotNull())
    return keyed.groupBy("well_id", F.to_date("ts").alias("date")).agg(
        *[F.sum(c).alias(f"_s_{c}") for c in ("pressure", "temperature", "power")],
        *[F.count(c).alias(f"_n_{c}") for c in ("pressure", "temperature", "power")],
        F.sum("pump_runtime").alias("_runtime"),
        F.sum("downtime").alias("_downtime"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def _telemetry_rows(batch: DataFrame) -> DataFrame:
    means = [
        F.try_divide(F.col(f"_s_{c}").cast("double"), F.col(f"_n_{c}").cast("double")).alias(f"avg_{c}")
        for c in ("pressure", "temperature", "power")
    ]
    return batch.select(
        "well_id",
        "date",
        *means,
        F.coalesce(F.col("_runtime").cast("double"), F.lit(0.0)).alias("total_runtime"),
        F.coalesce(F.col("_downtime").cast("double"), F.lit(0.0)).alias("total_downtime"),
        F.col("n_readings").cast("long"),
    )


def run_telemetry_daily_stream(
    spark: SparkSession, root: str, sink: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Process every telemetry reading that has arrived, upserting changed well-days into ``sink``."""

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_by_day(_telemetry_rows(batch), sink, ["well_id", "date"])

    _run(telemetry_daily_updates(stream_table(spark, root, "telemetry", max_files)), checkpoint, upsert)


TELEMETRY_STREAM_COLUMNS = (
    "well_id",
    "date",
    "avg_pressure",
    "avg_temperature",
    "avg_power",
    "total_runtime",
    "total_downtime",
    "n_readings",
)


def telemetry_daily_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per well-day telemetry aggregates maintained from a stream; returns the sink's rows."""
    work_dir = work_dir or new_run_dir(spark, "telemetry-daily-stream")
    run_telemetry_daily_stream(spark, root, f"{work_dir}/sink", f"{work_dir}/checkpoint")
    return read_days(spark, f"{work_dir}/sink").select(*TELEMETRY_STREAM_COLUMNS)


# The batch result the telemetry stream converges to, in SQL.
TELEMETRY_DAILY_STREAM_SQL = """
SELECT well_id, CAST(ts AS DATE) AS date,
       sum(pressure)::DOUBLE / count(pressure) AS avg_pressure,
       sum(temperature)::DOUBLE / count(temperature) AS avg_temperature,
       sum(power)::DOUBLE / count(power) AS avg_power,
       coalesce(sum(pump_runtime)::DOUBLE, 0) AS total_runtime,
       coalesce(sum(downtime)::DOUBLE, 0) AS total_downtime,
       count(*)::BIGINT AS n_readings
FROM telemetry WHERE well_id IS NOT NULL AND ts IS NOT NULL
GROUP BY well_id, CAST(ts AS DATE)
"""
