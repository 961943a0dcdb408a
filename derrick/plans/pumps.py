"""Pump health: z-scores, isolation forest, pre-failure labels, failure model and risk.

Every step adds columns to the readings without regrouping them: per-pump
statistics are small aggregates joined back on the pump key, the labels are a
bucketed existence join against the failure log, the isolation forest scores
in a vectorised UDF and the failure forest grows on counts. No step gathers a
pump's whole history in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.functions import exact_mean, round_half_even
from derrick.operators.forest import fit_forest
from derrick.operators.isolation import isolation_forest, isolation_marker
from derrick.operators.ml import (
    balanced_weights,
    stratified_marker,
    stratified_split as stratified_split_of,
)
from derrick.operators.ordering import ordered_position
from derrick.operators.stats import box_stats, classification_report, group_zscore, zscore_flag
from derrick.operators.temporal import label_within_horizon
from derrick.sources.lake import materialised, shared_work_dir
from derrick.sources.releases import replace_mart
from derrick.sources.tables import read_table

SENSORS = ("vibration", "temperature", "current_a", "rpm")
FLAG_SENSORS = ("vibration", "temperature", "current_a")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "pump_sensors"), read_table(spark, root, "pump_failures")


def with_zscores(readings: DataFrame) -> DataFrame:
    """Add z_<sensor> against each pump's whole history (population deviation)."""
    return group_zscore(readings, "pump_id", SENSORS)


def with_zscore_flag(readings: DataFrame) -> DataFrame:
    """Add anomaly_z from the vibration, temperature and current z-scores; rpm plays no part."""
    z = with_zscores(readings)
    return z.withColumn("anomaly_z", zscore_flag([f"z_{c}" for c in FLAG_SENSORS])).drop(*[f"z_{c}" for c in SENSORS])


def with_labels(readings: DataFrame, failures: DataFrame, horizon_hours: int = 48) -> DataFrame:
    """Add pre_failure: 1 when the same pump fails within the next ``horizon_hours``, both ends included."""
    return label_within_horizon(readings, failures, horizon_hours=horizon_hours)


def _complete():
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in SENSORS))


def pump_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Per-reading z-scores of the four sensors."""
    readings, _ = _inputs(spark, root)
    return with_zscores(readings).select("id", "pump_id", "ts", *[f"z_{c}" for c in SENSORS])


def zscore_flags(spark: SparkSession, root: str) -> DataFrame:
    """The z-score anomaly flag of every reading."""
    readings, _ = _inputs(spark, root)
    return with_zscore_flag(readings).select("id", "pump_id", "ts", "anomaly_z")


def pre_failure_labels(spark: SparkSession, root: str) -> DataFrame:
    """The 48-hour pre-failure label of every reading."""
    readings, failures = _inputs(spark, root)
    return with_labels(readings.select("id", "pump_id", "ts"), failures)


def pre_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean sensors of normal and of pre-failure readings, rounded to 2 places."""
    readings, failures = _inputs(spark, root)
    lab = with_labels(readings, failures)
    return lab.groupBy("pre_failure").agg(
        F.count(F.lit(1)).alias("n_rows"), *[round_half_even(exact_mean(c), 2).alias(c) for c in SENSORS]
    )


def flag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Readings in total, with the z flag, with the label, and with both."""
    readings, failures = _inputs(spark, root)
    d = with_labels(with_zscore_flag(readings), failures)
    return d.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("anomaly_z") == 1).alias("n_anomaly_z"),
        F.count_if(F.col("pre_failure") == 1).alias("n_pre_failure"),
        F.count_if((F.col("anomaly_z") == 1) & (F.col("pre_failure") == 1)).alias("n_both"),
    )


def sensor_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of each sensor for normal and pre-failure readings."""
    readings, failures = _inputs(spark, root)
    return box_stats(with_labels(readings, failures), ["pre_failure"], SENSORS, column_name="sensor")


def distinct_pumps(spark: SparkSession, root: str) -> DataFrame:
    """Pumps that send readings, with reading counts and first and last times."""
    readings, _ = _inputs(spark, root)
    return (
        readings.filter(F.col("pump_id").isNotNull())
        .groupBy("pump_id")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def labelled_complete(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Readings with all four sensors, with their labels."""
    return with_labels(readings.filter(_complete()), failures)


def stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Stratified 75/25 split of the labelled complete readings."""
    readings, failures = _inputs(spark, root)
    d = labelled_complete(readings, failures).select("id", "pre_failure")
    return stratified_split_of(d, "id", "pre_failure", 0.25, seed).select("id", "pre_failure", "is_test")


def _standin_proba():
    return ((F.pmod(F.col("id") * F.lit(7919), F.lit(600)) + F.lit(300) * F.col("pre_failure")) / F.lit(1000.0)).cast(
        "double"
    )


def risk_table(scored: DataFrame, iso: str = "iso_anomaly", proba: str = "failure_proba", weights=(0.6, 0.4)) -> DataFrame:
    """Per pump: sensor summary, anomaly count, mean failure probability and the risk score.

    risk_score = w1 x mean probability + w2 x anomalies / (largest anomaly
    count of any pump), rounded to 3 places, then every double rounded to 2.
    The largest count is a one-row aggregate, broadcast to the pumps.
    """
    per_pump = (
        scored.filter(F.col("pump_id").isNotNull())
        .groupBy("pump_id")
        .agg(
            exact_mean("vibration").alias("avg_vibration"),
            F.max("vibration").cast("double").alias("max_vibration"),
            exact_mean("temperature").alias("avg_temp"),
            F.coalesce(F.sum(iso), F.lit(0)).cast("long").alias("n_anomalies"),
            F.avg(F.col(proba).cast("double")).alias("avg_failure_proba"),
        )
    )
    top = per_pump.agg(F.max("n_anomalies").alias("_max_anom"))
    d = per_pump.crossJoin(F.broadcast(top))
    risk = F.lit(weights[0]) * F.col("avg_failure_proba") + F.lit(weights[1]) * F.try_divide(
        F.col("n_anomalies").cast("double"), F.col("_max_anom").cast("double")
    )
    d = d.withColumn("risk_score", round_half_even(F.when(F.col("_max_anom") > 0, risk), 3))
    doubles = ["avg_vibration", "max_vibration", "avg_temp", "avg_failure_proba", "risk_score"]
    return d.select(
        "pump_id",
        *[round_half_even(c, 2).alias(c) for c in doubles[:3]],
        "n_anomalies",
        *[round_half_even(c, 2).alias(c) for c in doubles[3:]],
    ).orderBy(F.col("risk_score").desc_nulls_last(), "pump_id")


def pump_risk_standin(spark: SparkSession, root: str) -> DataFrame:
    """Risk scores from fixed stand-in flags and probabilities."""
    readings, failures = _inputs(spark, root)
    d = with_labels(readings, failures).withColumns(
        {"iso": F.coalesce((F.col("vibration") > F.lit(8)).cast("int"), F.lit(0)), "proba": _standin_proba()}
    )
    return risk_table(d, "iso", "proba")


def classification_report_standin(spark: SparkSession, root: str) -> DataFrame:
    """Classification report and AUC of a fixed stand-in failure score."""
    readings, failures = _inputs(spark, root)
    d = with_labels(readings.select("id", "pump_id", "ts"), failures)
    d = d.withColumn("score", _standin_proba()).withColumn("predicted", (F.col("score") > 0.5).cast("int"))
    return classification_report(d, "pre_failure", "predicted", "score")


def with_isolation(readings: DataFrame, seed: int = 42, trees: int = 100) -> DataFrame:
    """Add iso_score and iso_anomaly: one forest over all pumps on the four raw sensors."""
    return isolation_forest(readings, SENSORS, key="id", trees=trees, seed=seed)


def isolation_forest_pumps(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest score and flag of every reading."""
    readings, _ = _inputs(spark, root)
    return with_isolation(readings).select("id", "pump_id", "ts", "iso_score", "iso_anomaly")


def with_failure_probability(
    labelled: DataFrame, seed: int = 42, trees: int = 200, max_depth: int = 8, min_positives: int = 6
) -> DataFrame:
    """Add failure_proba and is_test to labelled readings that carry iso_anomaly.

    With at least ``min_positives`` complete pre-failure readings: a
    stratified 75/25 split, a class-balanced forest fitted on the training
    part, and P(label 1) for every complete reading (training rows included).
    Otherwise the isolation flag stands in and no row is test. Incomplete
    readings get NULL.
    """
    # The forest needs many passes over few columns, and the labels and scores behind them are costly.
    labelled = materialised(labelled, "labelled")
    known = labelled.filter(_complete()).select("id", *SENSORS, "pre_failure")
    if known.filter(F.col("pre_failure") == 1).count() < min_positives:
        return labelled.withColumns(
            {
                "failure_proba": F.when(_complete(), F.col("iso_anomaly").cast("double")),
                "is_test": F.lit(False),
            }
        )
    marked = stratified_marker(known, "id", "pre_failure", 0.25, seed)
    train = balanced_weights(marked(known, "is_test").filter(~F.col("is_test")), "pre_failure", "weight")
    tried = math.isqrt(len(SENSORS))
    model = fit_forest(train, "pre_failure", SENSORS, weight="weight", trees=trees, max_depth=max_depth, seed=seed, tried=tried)
    scored = model.transform(marked(labelled, "is_test"), "failure_proba")
    return scored.select(
        *labelled.columns,
        F.when(_complete(), F.col("failure_proba")).alias("failure_proba"),
        (_complete() & F.col("is_test")).alias("is_test"),
    )


def score_readings(readings: DataFrame, failures: DataFrame, seed: int = 42) -> DataFrame:
    """Every reading with anomaly_z, iso_score, iso_anomaly, pre_failure, failure_proba and is_test."""
    with_scores = isolation_marker(readings, SENSORS, seed=seed)  # reads the sensors alone, without the joins below
    d = with_labels(with_zscore_flag(readings), failures)
    return with_failure_probability(with_scores(d), seed)


def failure_probability(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of every reading from the class-balanced forest."""
    readings, failures = _inputs(spark, root)
    d = with_failure_probability(with_labels(with_isolation(readings), failures))
    return d.select("id", "pump_id", "ts", "pre_failure", "failure_proba", "is_test")


ANOMALY_COLUMNS = (
    "pump_id",
    "ts",
    "vibration",
    "temperature",
    "current_a",
    "rpm",
    "anomaly_z",
    "iso_anomaly",
    "pre_failure",
    "failure_proba",
)


def pump_anomalies(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """The anomaly mart: every reading with both flags, its label and its failure probability."""
    readings, failures = _inputs(spark, root)
    return replace_mart(score_readings(readings, failures).select(*ANOMALY_COLUMNS), "mart_anomalies", marts_root)


def pump_risk(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """The risk mart over the anomaly mart."""
    readings, failures = _inputs(spark, root)
    return replace_mart(risk_table(score_readings(readings, failures)), "mart_pump_risk", marts_root)


def failure_report_of(scored: DataFrame) -> DataFrame:
    """Classification report and AUC of the failure model on its test rows."""
    test = scored.filter(F.col("is_test") & F.col("failure_proba").isNotNull()).select(
        "pre_failure", (F.col("failure_proba") > 0.5).cast("int").alias("predicted"), "failure_proba"
    )
    # The report makes several passes (counts, the AUC's order statistics);
    # writing the three columns once keeps the forest from scoring each time.
    shared_work_dir(scored.sparkSession)
    test = test.checkpoint(eager=True)
    return classification_report(test, "pre_failure", "predicted", "failure_proba")


def failure_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Test-set report of the failure model."""
    readings, failures = _inputs(spark, root)
    d = with_failure_probability(with_labels(with_isolation(readings), failures))
    return failure_report_of(d)


def anomaly_timeline_of(anomalies: DataFrame) -> DataFrame:
    """Daily mean and peak vibration, readings and isolation anomalies per pump."""
    return (
        anomalies.filter(F.col("pump_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("pump_id", F.to_date("ts").alias("day"))
        .agg(
            exact_mean("vibration").alias("avg_vibration"),
            F.max("vibration").cast("double").alias("max_vibration"),
            F.count(F.lit(1)).alias("n_readings"),
            F.coalesce(F.sum("iso_anomaly"), F.lit(0)).cast("long").alias("n_anomalies"),
        )
    )


def anomaly_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Chart data of vibration and anomalies per pump and day."""
    readings, _ = _inputs(spark, root)
    return anomaly_timeline_of(with_isolation(readings))


def pump_vibration_trace(spark: SparkSession, root: str, pump: int = 1) -> DataFrame:
    """One pump's readings in time order with vibration and the isolation flag."""
    readings, _ = _inputs(spark, root)
    d = with_isolation(readings).filter(F.col("pump_id") == F.lit(pump))
    d = ordered_position(d.select("ts", "vibration", "iso_anomaly"), "ts")
    return d.select(F.col("position").cast("long").alias("seq"), "ts", "vibration", "iso_anomaly")


_LABELS_CTE = """
WITH lab AS (
  SELECT r.*, CASE WHEN EXISTS (
      SELECT 1 FROM pump_failures f
      WHERE f.pump_id = r.pump_id AND f.fail_ts IS NOT NULL
        AND f.fail_ts - INTERVAL 48 HOUR <= r.ts AND r.ts <= f.fail_ts) THEN 1 ELSE 0 END::INTEGER AS pre_failure
  FROM pump_sensors r)
"""

PRE_FAILURE_LABELS_SQL = _LABELS_CTE + "SELECT id, pump_id, ts, pre_failure FROM lab"

PRE_FAILURE_PROFILE_SQL = (
    _LABELS_CTE
    + """
SELECT pre_failure, count(*)::BIGINT AS n_rows,
       round_even(sum(vibration)::DOUBLE / count(vibration) * 100, 0) / 100 AS vibration,
       round_even(sum(temperature)::DOUBLE / count(temperature) * 100, 0) / 100 AS temperature,
       round_even(sum(current_a)::DOUBLE / count(current_a) * 100, 0) / 100 AS current_a,
       round_even(sum(rpm)::DOUBLE / count(rpm) * 100, 0) / 100 AS rpm
FROM lab GROUP BY pre_failure
"""
)

_Z_CTE = """
z AS (
  SELECT s.id, s.pump_id, s.ts,
         CASE WHEN sv > 0 THEN (vibration::DOUBLE - mv) / sv END AS z_vibration,
         CASE WHEN st > 0 THEN (temperature::DOUBLE - mt) / st END AS z_temperature,
         CASE WHEN sc > 0 THEN (current_a::DOUBLE - mc) / sc END AS z_current_a,
         CASE WHEN sr > 0 THEN (rpm::DOUBLE - mr) / sr END AS z_rpm
  FROM pump_sensors s LEFT JOIN (
    SELECT pump_id,
           avg(vibration::DOUBLE) AS mv, stddev_pop(vibration::DOUBLE) AS sv,
           avg(temperature::DOUBLE) AS mt, stddev_pop(temperature::DOUBLE) AS st,
           avg(current_a::DOUBLE) AS mc, stddev_pop(current_a::DOUBLE) AS sc,
           avg(rpm::DOUBLE) AS mr, stddev_pop(rpm::DOUBLE) AS sr
    FROM pump_sensors WHERE pump_id IS NOT NULL GROUP BY pump_id) g ON s.pump_id = g.pump_id)
"""

PUMP_ZSCORES_SQL = "WITH " + _Z_CTE + "SELECT * FROM z"

_FLAG_EXPR = (
    "(coalesce(abs(z_vibration) > 3, false) OR coalesce(abs(z_temperature) > 3, false) "
    "OR coalesce(abs(z_current_a) > 3, false))::INTEGER"
)

ZSCORE_FLAGS_SQL = "WITH " + _Z_CTE + f"SELECT id, pump_id, ts, {_FLAG_EXPR} AS anomaly_z FROM z"

FLAG_TOTALS_SQL = (
    _LABELS_CTE
    + ", "
    + _Z_CTE
    + f"""
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {_FLAG_EXPR} = 1)::BIGINT AS n_anomaly_z,
       count(*) FILTER (WHERE lab.pre_failure = 1)::BIGINT AS n_pre_failure,
       count(*) FILTER (WHERE {_FLAG_EXPR} = 1 AND lab.pre_failure = 1)::BIGINT AS n_both
FROM z JOIN lab ON z.id = lab.id
"""
)

SENSOR_BOX_STATS_SQL = (
    _LABELS_CTE
    + """,
v AS (
  SELECT pre_failure, 'vibration' AS sensor, vibration::DOUBLE AS x FROM lab WHERE vibration IS NOT NULL
  UNION ALL SELECT pre_failure, 'temperature', temperature::DOUBLE FROM lab WHERE temperature IS NOT NULL
  UNION ALL SELECT pre_failure, 'current_a', current_a::DOUBLE FROM lab WHERE current_a IS NOT NULL
  UNION ALL SELECT pre_failure, 'rpm', rpm::DOUBLE FROM lab WHERE rpm IS NOT NULL),
q AS (SELECT pre_failure, sensor, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY pre_failure, sensor),
w AS (SELECT q.pre_failure, q.sensor, q.n, q.q1, q.median, q.q3,
             min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM q JOIN v ON q.pre_failure = v.pre_failure AND q.sensor = v.sensor
      GROUP BY q.pre_failure, q.sensor, q.n, q.q1, q.median, q.q3)
SELECT w.pre_failure, w.sensor, w.n::BIGINT AS n, w.q1, w.median, w.q3, w.whisker_lo, w.whisker_hi,
       count(*) FILTER (WHERE x < whisker_lo OR x > whisker_hi)::BIGINT AS n_outliers
FROM w JOIN v ON w.pre_failure = v.pre_failure AND w.sensor = v.sensor
GROUP BY w.pre_failure, w.sensor, w.n, w.q1, w.median, w.q3, w.whisker_lo, w.whisker_hi
"""
)

DISTINCT_PUMPS_SQL = """
SELECT pump_id, count(*)::BIGINT AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM pump_sensors WHERE pump_id IS NOT NULL GROUP BY pump_id
"""

_STANDIN_PROBA = "((id * 7919) % 600 + 300 * pre_failure) / 1000.0"

PUMP_RISK_STANDIN_SQL = (
    _LABELS_CTE
    + f""",
pp AS (
  SELECT pump_id, sum(vibration)::DOUBLE / count(vibration) AS avg_vibration, max(vibration)::DOUBLE AS max_vibration,
         sum(temperature)::DOUBLE / count(temperature) AS avg_temp,
         sum(CASE WHEN vibration > 8 THEN 1 ELSE 0 END)::BIGINT AS n_anomalies,
         avg({_STANDIN_PROBA}) AS avg_failure_proba
  FROM lab WHERE pump_id IS NOT NULL GROUP BY pump_id),
m AS (SELECT max(n_anomalies) AS mx FROM pp),
r AS (SELECT pp.*, CASE WHEN mx > 0 THEN round_even((0.6 * avg_failure_proba + 0.4 * n_anomalies::DOUBLE / mx) * 1000, 0) / 1000 END AS risk
      FROM pp, m)
SELECT pump_id, round_even(avg_vibration * 100, 0) / 100 AS avg_vibration,
       round_even(max_vibration * 100, 0) / 100 AS max_vibration,
       round_even(avg_temp * 100, 0) / 100 AS avg_temp, n_anomalies,
       round_even(avg_failure_proba * 100, 0) / 100 AS avg_failure_proba,
       round_even(risk * 100, 0) / 100 AS risk_score
FROM r
"""
)

CLASSIFICATION_REPORT_STANDIN_SQL = (
    _LABELS_CTE
    + f""",
s AS (SELECT pre_failure AS y, {_STANDIN_PROBA} AS score, ({_STANDIN_PROBA} > 0.5)::INTEGER AS p FROM lab),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y = 0 AND p = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 0 AND p = 0)::DOUBLE AS tn FROM s),
m AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1 FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m),
a AS (SELECT (SELECT count(*) FILTER (WHERE y = 1) FROM s) AS n1, (SELECT count(*) FILTER (WHERE y = 0) FROM s) AS n0,
             (SELECT sum(CASE WHEN y = 1 THEN rk ELSE 0 END) FROM (SELECT y, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS rk FROM s)) AS rs),
auc AS (SELECT CASE WHEN n1 > 0 AND n0 > 0 THEN (rs - n1 * (n1 + 1) / 2.0) / (n1 * n0) END AS v FROM a)
SELECT * FROM (VALUES ('precision_0', (SELECT p0 FROM f)), ('recall_0', (SELECT r0 FROM f)), ('f1_0', (SELECT f0 FROM f)),
  ('support_0', (SELECT tn + fp FROM f)), ('precision_1', (SELECT p1 FROM f)), ('recall_1', (SELECT r1 FROM f)),
  ('f1_1', (SELECT f1 FROM f)), ('support_1', (SELECT tp + fn FROM f)),
  ('accuracy', (SELECT (tp + tn) / nullif(tp + tn + fp + fn, 0) FROM f)),
  ('macro_f1', (SELECT (f0 + f1) / 2 FROM f)),
  ('weighted_f1', (SELECT (f0 * (tn + fp) + f1 * (tp + fn)) / nullif(tp + tn + fp + fn, 0) FROM f)),
  ('auc', (SELECT v FROM auc))) AS t(metric, value)
"""
)
