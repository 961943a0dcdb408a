"""Telemetry cleaning and daily aggregation, shared by the lake and analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from derrick.functions import exact_mean, safe_ratio, sum_or_zero
from derrick.operators.cleaning import TrimStep, drop_missing, quantile_trim

SENSORS = ("pressure", "temperature", "power")


def clean_for_lake(telemetry: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> tuple[DataFrame, list[TrimStep]]:
    """Lake cleaning: drop readings missing pressure or temperature, then trim the three sensors in turn.

    Readings with NULL power still shape the pressure and temperature bounds;
    the power trim then removes them.
    """
    base = drop_missing(telemetry, ["pressure", "temperature"])
    return quantile_trim(base, SENSORS, approximate=approximate, accuracy=accuracy)


def clean_for_analysis(telemetry: DataFrame, count_rows: bool = False) -> tuple[DataFrame, list[TrimStep]]:
    """Analysts' cleaning: drop readings missing any of the three sensors, then trim them in turn."""
    base = drop_missing(telemetry, SENSORS)
    return quantile_trim(base, SENSORS, count_rows=count_rows)


def daily_aggregates(telemetry: DataFrame, with_ratio: bool = False, with_count: bool = False) -> DataFrame:
    """Per well and calendar day: mean pressure, temperature and power; summed runtime and downtime.

    Rows with a NULL well or time are in no group. Means ignore NULLs; sums
    are exact over the stored decimals and 0 when every value is NULL. With
    ``with_ratio``, downtime_ratio = downtime / (runtime + downtime + 1e-6).
    """
    keyed = telemetry.filter(F.col("well_id").isNotNull() & F.col("ts").isNotNull())
    aggs = [
        exact_mean("pressure").alias("avg_pressure"),
        exact_mean("temperature").alias("avg_temperature"),
        exact_mean("power").alias("avg_power"),
        sum_or_zero("pump_runtime").alias("total_runtime"),
        sum_or_zero("downtime").alias("total_downtime"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_readings"))
    out = keyed.groupBy("well_id", F.to_date("ts").alias("date")).agg(*aggs)
    if with_ratio:
        out = out.withColumn(
            "downtime_ratio",
            F.col("total_downtime") / (F.col("total_runtime") + F.col("total_downtime") + F.lit(1e-6)),
        )
    return out


def downtime_pct(runtime: str = "total_runtime", downtime: str = "total_downtime"):
    """100 x downtime / (runtime + downtime); NULL when the denominator is 0 or NULL."""
    return safe_ratio(F.col(downtime) * F.lit(100.0), F.col(runtime) + F.col(downtime))
