"""What announces a pump failure: sensors that drift before it, and how well the z-score alarms warn of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.functions import trimmed
from derrick.operators.ordering import exact_quantiles
from derrick.operators.stats import group_zscore
from derrick.operators.temporal import label_within_horizon, readings_before_events
from derrick.sources.tables import read_table

SENSORS = ("vibration", "temperature", "current_a")
ALARMS = (*SENSORS, "any")


def precursors_of(readings: DataFrame, failures: DataFrame, horizon_hours: int = 48) -> DataFrame:
    """Per failure type: how far each sensor stands from the pump's normal level in the hours before a failure.

    Normal are the readings with no failure ahead within the horizon. A failure's z is the mean over its readings, and
    every failure of a type weighs the same. Types compare without case and outer white space.
    """
    failed = failures.select("pump_id", "fail_ts", F.lower(trimmed("fail_type")).alias("fail_type")).dropna().distinct()
    labelled = label_within_horizon(readings, failures, horizon_hours=horizon_hours)
    scored = group_zscore(labelled, "pump_id", SENSORS, among=F.col("pre_failure") == 0)
    scored = scored.select("pump_id", "ts", *[f"z_{c}" for c in SENSORS])
    seen = readings_before_events(scored, failed, horizon_hours=horizon_hours)
    per_failure = seen.groupBy("pump_id", "fail_ts", "fail_type").agg(*[F.avg(f"z_{c}").alias(f"z_{c}") for c in SENSORS])
    observed = per_failure.groupBy("fail_type").agg(
        F.count(F.lit(1)).alias("n_observed"), *[F.avg(f"z_{c}").alias(f"z_{c}") for c in SENSORS]
    )
    return (
        failed.groupBy("fail_type")
        .agg(F.count(F.lit(1)).alias("n_failures"))
        .join(observed, "fail_type", "left")
        .withColumn("n_observed", F.coalesce("n_observed", F.lit(0)))
    )


def failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Which sensor warns of which type of failure."""
    return precursors_of(read_table(spark, root, "pump_sensors"), read_table(spark, root, "pump_failures"))


FAILURE_PRECURSORS_SQL = r"""
WITH failed AS (
    SELECT DISTINCT pump_id, fail_ts, lower(regexp_replace(fail_type, '^\s+|\s+$', '', 'g')) AS fail_type
    FROM pump_failures WHERE pump_id IS NOT NULL AND fail_ts IS NOT NULL AND fail_type IS NOT NULL
), normal AS (
    SELECT pump_id,
           avg(vibration) AS mv, stddev_pop(vibration) AS dv,
           avg(temperature) AS mt, stddev_pop(temperature) AS dt,
           avg(current_a) AS mc, stddev_pop(current_a) AS dc
    FROM pump_sensors s
    WHERE NOT EXISTS (SELECT 1 FROM pump_failures f
                      WHERE f.pump_id = s.pump_id AND s.ts BETWEEN f.fail_ts - INTERVAL 48 HOUR AND f.fail_ts)
    GROUP BY pump_id
), per_failure AS (
    SELECT f.pump_id, f.fail_ts, f.fail_type,
           avg((s.vibration - mv) / nullif(dv, 0)) AS zv,
           avg((s.temperature - mt) / nullif(dt, 0)) AS zt,
           avg((s.current_a - mc) / nullif(dc, 0)) AS zc
    FROM failed f
    JOIN pump_sensors s ON s.pump_id = f.pump_id AND s.ts BETWEEN f.fail_ts - INTERVAL 48 HOUR AND f.fail_ts
    LEFT JOIN normal n ON n.pump_id = s.pump_id
    GROUP BY f.pump_id, f.fail_ts, f.fail_type
)
SELECT f.fail_type, count(*) AS n_failures, count(p.pump_id) AS n_observed,
       avg(zv) AS z_vibration, avg(zt) AS z_temperature, avg(zc) AS z_current_a
FROM failed f LEFT JOIN per_failure p USING (pump_id, fail_ts, fail_type)
GROUP BY f.fail_type
"""


def alarm_review_of(readings: DataFrame, failures: DataFrame, threshold: float = 3.0, horizon_hours: int = 48) -> DataFrame:
    """Per alarm: the failures it warned of, the median warning time and the alarms that no failure followed.

    A sensor's alarm goes off when its z-score exceeds ``threshold`` in magnitude, the alarm "any" with each of them.
    Failures without a reading in the hours before them are left out.
    """
    z = group_zscore(readings, "pump_id", SENSORS)
    flags = {c: F.coalesce(F.abs(f"z_{c}") > threshold, F.lit(False)) for c in SENSORS}
    alarmed = z.select("pump_id", "ts", *[on.alias(c) for c, on in flags.items()])
    alarmed = alarmed.withColumn("any", F.greatest(*SENSORS))

    failed = failures.select("pump_id", "fail_ts").dropna().distinct()
    seen = readings_before_events(alarmed, failed, horizon_hours=horizon_hours)
    lead = (F.col("fail_ts") - F.col("ts")).cast("interval second").cast("decimal(20,6)").cast("double") / 3600
    leads = seen.groupBy("pump_id", "fail_ts").agg(*[F.max(F.when(F.col(a), lead)).alias(a) for a in ALARMS])
    medians = exact_quantiles(leads, ALARMS, [0.5], names=["median_lead_hours"], column_name="alarm")
    observed = leads.agg(F.count(F.lit(1)).alias("n_failures"))

    labelled = label_within_horizon(alarmed, failures, horizon_hours=horizon_hours)
    totals = labelled.agg(
        *[F.count_if(a).alias(f"n_{a}") for a in ALARMS],
        *[F.count_if(F.col(a) & (F.col("pre_failure") == 0)).alias(f"false_{a}") for a in ALARMS],
    )
    rows = [F.struct(F.lit(a).alias("alarm"), F.col(f"n_{a}").alias("n_alarms"), F.col(f"false_{a}").alias("n_false")) for a in ALARMS]
    return (
        totals.select(F.inline(F.array(*rows)))
        .join(medians, "alarm", "left")
        .crossJoin(observed)
        .select(
            "alarm",
            "n_failures",
            F.coalesce("n_values", F.lit(0)).alias("n_warned"),
            "median_lead_hours",
            "n_alarms",
            "n_false",
        )
    )


def pump_alarm_review(spark: SparkSession, root: str) -> DataFrame:
    """How well the z-score alarms foretell failures."""
    return alarm_review_of(read_table(spark, root, "pump_sensors"), read_table(spark, root, "pump_failures"))


PUMP_ALARM_REVIEW_SQL = """
WITH z AS (
    SELECT pump_id, ts,
           abs((vibration - avg(vibration) OVER w) / nullif(stddev_pop(vibration) OVER w, 0)) > 3 AS v,
           abs((temperature - avg(temperature) OVER w) / nullif(stddev_pop(temperature) OVER w, 0)) > 3 AS t,
           abs((current_a - avg(current_a) OVER w) / nullif(stddev_pop(current_a) OVER w, 0)) > 3 AS c
    FROM pump_sensors WHERE pump_id IS NOT NULL
    WINDOW w AS (PARTITION BY pump_id)
), alarms AS (
    SELECT pump_id, ts, unnest(['vibration', 'temperature', 'current_a', 'any']) AS alarm,
           unnest([coalesce(v, false), coalesce(t, false), coalesce(c, false),
                   coalesce(v, false) OR coalesce(t, false) OR coalesce(c, false)]) AS raised
    FROM z
), failed AS (
    SELECT DISTINCT pump_id, fail_ts FROM pump_failures WHERE pump_id IS NOT NULL AND fail_ts IS NOT NULL
), per_failure AS (
    SELECT alarm, f.pump_id, f.fail_ts, epoch(f.fail_ts - min(CASE WHEN raised THEN ts END)) / 3600 AS lead
    FROM failed f JOIN alarms a ON a.pump_id = f.pump_id AND a.ts BETWEEN f.fail_ts - INTERVAL 48 HOUR AND f.fail_ts
    GROUP BY alarm, f.pump_id, f.fail_ts
), warned AS (
    SELECT alarm, count(*) AS n_failures, count(lead) AS n_warned, median(lead) AS median_lead_hours
    FROM per_failure GROUP BY alarm
), raised AS (
    SELECT alarm, count(*) FILTER (WHERE raised) AS n_alarms,
           count(*) FILTER (WHERE raised AND NOT EXISTS (
               SELECT 1 FROM failed f WHERE f.pump_id = a.pump_id
               AND a.ts BETWEEN f.fail_ts - INTERVAL 48 HOUR AND f.fail_ts)) AS n_false
    FROM alarms a GROUP BY alarm
)
SELECT alarm, coalesce(n_failures, 0) AS n_failures, coalesce(n_warned, 0) AS n_warned, median_lead_hours, n_alarms, n_false
FROM raised LEFT JOIN warned USING (alarm)
"""
