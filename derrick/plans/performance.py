"""Operating performance: plan attainment, production decline, downtime and time between failures.

The operational tables hold repeated reports: production and targets carry
re-sends and corrections of the same well-day, the failure log repeats an
entry when a failure is logged twice. These reports resolve them first (the
latest report with a value is the word on a well-day; log entries close
together are one failure), then aggregate. Every step is a partial
aggregation or a join on keys, so a busy well or pump is combined map-side
and never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derrick.functions import canonical_label, safe_ratio
from derrick.operators.ordering import exact_quantiles, join_on_keys
from derrick.operators.temporal import with_previous_time
from derrick.sources.lake import shared_work_dir
from derrick.sources.tables import read_table

# The four failure categories of the pump failure log.
FAILURE_TYPES = ("overheat", "vibration", "mechanical", "electrical")


def latest_by_id(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], id_col: str = "id") -> DataFrame:
    """One row per key with, for each value column, the value of the latest report that has one.

    The latest report is the one with the highest id. A report missing a
    value does not erase an earlier one: each column takes its value from the
    highest-id row where it is not NULL, and is NULL only when no row of the
    key has it. Rows with a NULL key are dropped.
    """
    keys = list(keys)
    keyed = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(id_col))).alias(c) for c in value_cols]
    return keyed.groupBy(*keys).agg(*latest)


def target_attainment_of(production: DataFrame, targets: DataFrame) -> DataFrame:
    """Per well and month: produced oil against the planned volume on the days that have both.

    A day counts when it has both a target and a reported volume (the latest
    of each that carries one); target days without a report are counted
    apart and left out of the ratio, so a missing report does not read as
    lost output.
    """
    plan = latest_by_id(targets, ["well_id", "target_date"], ["target_volume"]).filter(
        F.col("target_volume").isNotNull()
    )
    actual = latest_by_id(production, ["well_id", "prod_date"], ["oil_volume"]).withColumnRenamed(
        "prod_date", "target_date"
    )
    days = plan.join(actual, ["well_id", "target_date"], "left")
    reported = F.col("oil_volume").isNotNull()
    out = days.groupBy("well_id", F.trunc("target_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("target_days"),
        F.count("oil_volume").alias("reported_days"),
        F.sum(F.when(reported, F.col("target_volume"))).cast("double").alias("planned_oil"),
        F.sum("oil_volume").cast("double").alias("produced_oil"),
        F.count(F.when(F.col("oil_volume") < F.col("target_volume"), 1)).alias("days_below_plan"),
    )
    return out.select(
        "well_id",
        "month",
        "target_days",
        "reported_days",
        "planned_oil",
        "produced_oil",
        safe_ratio("produced_oil", "planned_oil").alias("attainment"),
        "days_below_plan",
    )


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly plan attainment of every well with targets."""
    return target_attainment_of(read_table(spark, root, "production"), read_table(spark, root, "well_targets"))


TARGET_ATTAINMENT_SQL = """
WITH plan AS (
    SELECT well_id, target_date, arg_max(target_volume, id) AS target_volume
    FROM well_targets WHERE well_id IS NOT NULL AND target_date IS NOT NULL
    GROUP BY well_id, target_date
), actual AS (
    SELECT well_id, prod_date, arg_max(oil_volume, id) AS oil_volume
    FROM production WHERE well_id IS NOT NULL AND prod_date IS NOT NULL
    GROUP BY well_id, prod_date
), days AS (
    SELECT p.well_id, p.target_date, p.target_volume, a.oil_volume
    FROM plan p LEFT JOIN actual a ON a.well_id = p.well_id AND a.prod_date = p.target_date
    WHERE p.target_volume IS NOT NULL
)
SELECT well_id,
       date_trunc('month', target_date)::DATE AS month,
       count(*) AS target_days,
       count(oil_volume) AS reported_days,
       sum(CASE WHEN oil_volume IS NOT NULL THEN target_volume END)::DOUBLE AS planned_oil,
       sum(oil_volume)::DOUBLE AS produced_oil,
       sum(oil_volume)::DOUBLE / nullif(sum(CASE WHEN oil_volume IS NOT NULL THEN target_volume END)::DOUBLE, 0)
           AS attainment,
       count(*) FILTER (WHERE oil_volume < target_volume) AS days_below_plan
FROM days
GROUP BY well_id, date_trunc('month', target_date)
"""


def decline_of(production: DataFrame) -> DataFrame:
    """Per well: exponential decline fitted by least squares to log oil over producing days.

    ln(oil) = a + b * day over each day's latest reported oil, days above 0 only;
    decline_per_day is -b, annual_decline is 1 - exp(365 b) (the share of
    output lost in a year at that rate), initial_rate is the fitted rate on
    the first producing day and r2 the fit's coefficient of determination.
    Wells with fewer than two producing days have NULL fit values.
    """
    daily = latest_by_id(production, ["well_id", "prod_date"], ["oil_volume"]).filter(F.col("oil_volume") > 0)
    y = F.ln(F.col("oil_volume").cast("double"))
    x = F.unix_date("prod_date").cast("double")
    fit = daily.groupBy("well_id").agg(
        F.count(F.lit(1)).alias("producing_days"),
        F.min("prod_date").alias("first_day"),
        F.max("prod_date").alias("last_day"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    slope = F.col("_slope")
    return fit.select(
        "well_id",
        "producing_days",
        "first_day",
        "last_day",
        (-slope).alias("decline_per_day"),
        (F.lit(1.0) - F.exp(slope * F.lit(365.0))).alias("annual_decline"),
        F.exp(F.col("_intercept") + slope * F.unix_date("first_day").cast("double")).alias("initial_rate"),
        "r2",
    )


def well_decline_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fitted exponential decline of every producing well."""
    return decline_of(read_table(spark, root, "production"))


WELL_DECLINE_RATE_SQL = """
WITH daily AS (
    SELECT well_id, prod_date, arg_max(oil_volume, id) AS oil_volume
    FROM production WHERE well_id IS NOT NULL AND prod_date IS NOT NULL
    GROUP BY well_id, prod_date
), fit AS (
    SELECT well_id,
           count(*) AS producing_days,
           min(prod_date) AS first_day,
           max(prod_date) AS last_day,
           regr_slope(ln(oil_volume::DOUBLE), (prod_date - DATE '1970-01-01')::DOUBLE) AS slope,
           regr_intercept(ln(oil_volume::DOUBLE), (prod_date - DATE '1970-01-01')::DOUBLE) AS intercept,
           regr_r2(ln(oil_volume::DOUBLE), (prod_date - DATE '1970-01-01')::DOUBLE) AS r2
    FROM daily WHERE oil_volume > 0
    GROUP BY well_id
)
SELECT well_id, producing_days, first_day, last_day,
       -slope AS decline_per_day,
       1 - exp(slope * 365.0) AS annual_decline,
       exp(intercept + slope * (first_day - DATE '1970-01-01')::DOUBLE) AS initial_rate,
       r2
FROM fit
"""


def downtime_daily_of(telemetry: DataFrame, wells: DataFrame) -> DataFrame:
    """Per field and day: hours reported by the field's wells and the share lost to downtime.

    Only readings that report both runtime and downtime count. Telemetry is
    reduced per well and day before it meets the well register, so the join
    sees one row per well-day; fields are matched case- and space-blind
    (``canonical_label``). Wells missing from the register, or with no field,
    fall in the NULL field.
    """
    complete = telemetry.filter(
        F.col("well_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("pump_runtime").isNotNull()
        & F.col("downtime").isNotNull()
    )
    per_well = complete.groupBy("well_id", F.to_date("ts").alias("date")).agg(
        F.sum("pump_runtime").alias("_run"), F.sum("downtime").alias("_down"), F.count(F.lit(1)).alias("_n")
    )
    register = wells.select("well_id", canonical_label("field").alias("field"))
    out = (
        per_well.join(register, "well_id", "left")
        .groupBy("field", "date")
        .agg(
            F.count(F.lit(1)).alias("wells_reporting"),
            F.sum("_n").alias("readings"),
            F.sum("_run").cast("double").alias("runtime_hours"),
            F.sum("_down").cast("double").alias("downtime_hours"),
        )
    )
    return out.withColumn(
        "downtime_share", safe_ratio("downtime_hours", F.col("runtime_hours") + F.col("downtime_hours"))
    )


def telemetry_downtime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily downtime share of every field, from raw telemetry."""
    return downtime_daily_of(read_table(spark, root, "telemetry"), read_table(spark, root, "wells"))


TELEMETRY_DOWNTIME_DAILY_SQL = """
WITH per_well AS (
    SELECT well_id, ts::DATE AS date, sum(pump_runtime) AS run, sum(downtime) AS down, count(*) AS n
    FROM telemetry
    WHERE well_id IS NOT NULL AND ts IS NOT NULL AND pump_runtime IS NOT NULL AND downtime IS NOT NULL
    GROUP BY well_id, ts::DATE
), register AS (
    SELECT well_id,
           nullif(lower(regexp_replace(regexp_replace(field, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '')
               AS field
    FROM wells
)
SELECT r.field, p.date,
       count(*) AS wells_reporting,
       sum(p.n) AS readings,
       sum(p.run)::DOUBLE AS runtime_hours,
       sum(p.down)::DOUBLE AS downtime_hours,
       sum(p.down)::DOUBLE / nullif(sum(p.run)::DOUBLE + sum(p.down)::DOUBLE, 0) AS downtime_share
FROM per_well p LEFT JOIN register r ON r.well_id = p.well_id
GROUP BY r.field, p.date
"""


def failure_category(c: str = "fail_type"):
    """The failure type as one of FAILURE_TYPES, 'other' for free text, 'unspecified' when missing."""
    t = canonical_label(c)
    return (
        F.when(t.isNull(), F.lit("unspecified")).when(t.isin(*FAILURE_TYPES), t).otherwise(F.lit("other"))
    )


def failure_episodes(failures: DataFrame, repeat_minutes: int = 30) -> DataFrame:
    """One row per failure: log entries of the same pump and type that follow the previous
    entry within ``repeat_minutes`` continue that failure rather than start a new one.

    Columns: pump_id, fail_type (categorised), fail_ts (the failure's first
    entry) and log_entries. Entries without a pump or a time are left out.

    An entry's failure number is the running count of failure starts up to
    it. Like the previous entry's time, it is computed per calendar day (a
    window over one pump-type-day plus the starts of earlier days, from a
    table of one row per pump, type and day), so no pump's log meets in one
    task.
    """
    keys = ["pump_id", "fail_type"]
    log = failures.filter(F.col("pump_id").isNotNull() & F.col("fail_ts").isNotNull()).select(
        "id", "pump_id", failure_category().alias("fail_type"), "fail_ts"
    )
    gap = F.timestamp_diff("SECOND", F.col("prev_time"), F.col("fail_ts"))
    marked = with_previous_time(log, keys, "fail_ts", tiebreak=["id"]).select(
        *keys,
        "id",
        "fail_ts",
        F.to_date("fail_ts").alias("_day"),
        (F.col("prev_time").isNull() | (gap > F.lit(repeat_minutes * 60))).cast("int").alias("_new"),
    )
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        marked.groupBy(*keys, "_day")
        .agg(F.sum("_new").alias("_starts"))
        .select(*keys, "_day", F.coalesce(F.sum("_starts").over(earlier_days), F.lit(0)).alias("_before"))
    )
    so_far = Window.partitionBy(*keys, "_day").orderBy("fail_ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = join_on_keys(marked, offsets, [*keys, "_day"]).withColumn(
        "_episode", F.col("_before") + F.sum("_new").over(so_far)
    )
    return (
        numbered.groupBy(*keys, "_episode")
        .agg(F.min("fail_ts").alias("fail_ts"), F.count(F.lit(1)).alias("log_entries"))
        .drop("_episode")
    )


def mtbf_of(failures: DataFrame, repeat_minutes: int = 30) -> DataFrame:
    """Per pump and failure type: failures, log entries, first and last failure, and the mean
    and median hours between consecutive failures (NULL with a single failure).

    The mean is (last - first) / (failures - 1), exact without summing gaps;
    the median is exact (:func:`exact_quantiles`).
    """
    keys = ["pump_id", "fail_type"]
    # The episodes feed both the summary and the gaps; writing them once to
    # the shared checkpoint folder runs their windows and joins a single time.
    shared_work_dir(failures.sparkSession)
    episodes = failure_episodes(failures, repeat_minutes).checkpoint(eager=True)
    gaps = with_previous_time(episodes, keys, "fail_ts").withColumn(
        "hours_between", F.timestamp_diff("SECOND", F.col("prev_time"), F.col("fail_ts")) / F.lit(3600.0)
    )
    summary = episodes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum("log_entries").alias("log_entries"),
        F.min("fail_ts").alias("first_failure"),
        F.max("fail_ts").alias("last_failure"),
    )
    span = F.timestamp_diff("SECOND", F.col("first_failure"), F.col("last_failure")) / F.lit(3600.0)
    summary = summary.withColumn(
        "mean_hours_between", F.when(F.col("failures") > 1, span / (F.col("failures") - F.lit(1)))
    )
    median = exact_quantiles(gaps, ["hours_between"], [0.5], by=keys, names=["median_hours_between"]).select(
        *keys, "median_hours_between"
    )
    return join_on_keys(summary, median, keys, "left")


def pump_mtbf(spark: SparkSession, root: str) -> DataFrame:
    """Time between failures of every pump in the failure log, per failure type."""
    return mtbf_of(read_table(spark, root, "pump_failures"))


PUMP_MTBF_SQL = """
WITH log AS (
    SELECT id, pump_id, fail_ts,
           CASE WHEN t IS NULL THEN 'unspecified'
                WHEN t IN ('overheat', 'vibration', 'mechanical', 'electrical') THEN t
                ELSE 'other' END AS fail_type
    FROM (SELECT id, pump_id, fail_ts,
                 nullif(lower(regexp_replace(regexp_replace(fail_type, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '')
                     AS t
          FROM pump_failures WHERE pump_id IS NOT NULL AND fail_ts IS NOT NULL)
), marked AS (
    SELECT *, CASE WHEN lag(fail_ts) OVER w IS NULL
                     OR date_diff('second', lag(fail_ts) OVER w, fail_ts) > 1800 THEN 1 ELSE 0 END AS new
    FROM log WINDOW w AS (PARTITION BY pump_id, fail_type ORDER BY fail_ts, id)
), numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY pump_id, fail_type ORDER BY fail_ts, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM marked
), episodes AS (
    SELECT pump_id, fail_type, min(fail_ts) AS fail_ts, count(*) AS log_entries
    FROM numbered GROUP BY pump_id, fail_type, episode
), gaps AS (
    SELECT *, date_diff('second', lag(fail_ts) OVER (PARTITION BY pump_id, fail_type ORDER BY fail_ts), fail_ts)
              / 3600.0 AS hours_between
    FROM episodes
)
SELECT pump_id, fail_type,
       count(*) AS failures,
       sum(log_entries)::BIGINT AS log_entries,
       min(fail_ts) AS first_failure,
       max(fail_ts) AS last_failure,
       CASE WHEN count(*) > 1
            THEN date_diff('second', min(fail_ts), max(fail_ts)) / 3600.0 / (count(*) - 1) END AS mean_hours_between,
       quantile_cont(hours_between, 0.5) AS median_hours_between
FROM gaps
GROUP BY pump_id, fail_type
"""
