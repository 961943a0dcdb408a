"""Reports per well: the daily report with its gaps, oil lost to downtime, and the forecast of the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derrick.functions import exact_mean, exact_sum, sum_or_zero
from derrick.operators.ordering import running_totals
from derrick.operators.stats import regression_metrics
from derrick.operators.temporal import time_grid
from derrick.plans.performance import latest_by_id
from derrick.sources.lake import new_run_dir
from derrick.sources.releases import publish_mart, replace_mart
from derrick.sources.tables import read_table


def daily_oil(production: DataFrame) -> DataFrame:
    """The oil of each well and day, from the latest report that has it."""
    return latest_by_id(production, ["well_id", "prod_date"], ["oil_volume"]).filter("oil_volume IS NOT NULL")


def daily_report_of(wells: DataFrame, production: DataFrame, telemetry: DataFrame, targets: DataFrame) -> DataFrame:
    """Every well on every day of the production calendar since its start, whether it reported or not.

    Oil and target are those of the latest report with a value; ``days_silent`` counts the days since the last report.
    """
    calendar = production.agg(F.min("prod_date").alias("first"), F.max("prod_date").alias("last"))
    days = wells.select("well_id", "start_date").crossJoin(calendar)
    days = time_grid(days, F.col("first"), F.col("last"), time_name="date").drop("first", "last")
    reports = latest_by_id(production, ["well_id", "prod_date"], ["oil_volume"]).withColumn("reported", F.lit(True))
    planned = latest_by_id(targets, ["well_id", "target_date"], ["target_volume"])
    measured = telemetry.groupBy("well_id", F.to_date("ts").alias("date")).agg(
        exact_mean("pressure").alias("avg_pressure"), exact_sum("downtime").alias("total_downtime")
    )
    keys = ["well_id", "date"]
    joined = (
        days.join(reports.withColumnRenamed("prod_date", "date"), keys, "left")
        .join(planned.withColumnRenamed("target_date", "date"), keys, "left")
        .join(measured, keys, "left")
    )
    running = F.coalesce(F.col("date") >= F.col("start_date"), F.lit(True))
    so_far = Window.partitionBy("well_id").orderBy("date")
    this_month = Window.partitionBy("well_id", F.trunc("date", "month")).orderBy("date")
    last_report = F.max(F.when(F.col("reported"), F.col("date"))).over(so_far)
    return joined.select(
        "well_id",
        "date",
        F.coalesce("reported", F.lit(False)).alias("reported"),
        "oil_volume",
        F.coalesce(F.sum(F.when(running, F.col("oil_volume"))).over(this_month).cast("double"), F.lit(0.0)).alias("mtd_oil"),
        "target_volume",
        "avg_pressure",
        "total_downtime",
        F.date_diff("date", last_report).alias("days_silent"),
        running.alias("_running"),
    ).filter("_running").drop("_running")


def daily_well_report(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Publish the daily report of all wells."""
    tables = [read_table(spark, root, t) for t in ("wells", "production", "telemetry", "well_targets")]
    return replace_mart(daily_report_of(*tables), "mart_daily_well_report", marts_root)


DAILY_WELL_REPORT_SQL = """
WITH days AS (
    SELECT w.well_id, w.start_date, unnest(generate_series(c.a, c.b, INTERVAL 1 DAY))::DATE AS date
    FROM wells w, (SELECT min(prod_date) AS a, max(prod_date) AS b FROM production) c
), oil AS (
    SELECT well_id, prod_date AS date, true AS reported, arg_max(oil_volume, id) AS oil_volume FROM production GROUP BY ALL
), plan AS (
    SELECT well_id, target_date AS date, arg_max(target_volume, id) AS target_volume FROM well_targets GROUP BY ALL
), measured AS (
    SELECT well_id, ts::DATE AS date, sum(pressure)::DOUBLE / nullif(count(pressure), 0) AS avg_pressure,
           sum(downtime)::DOUBLE AS total_downtime
    FROM telemetry GROUP BY ALL
), silent AS (
    SELECT d.*, coalesce(reported, false) AS reported, oil_volume,
           date_diff('day', max(CASE WHEN reported THEN date END) OVER (PARTITION BY well_id ORDER BY date), date) AS days_silent
    FROM days d LEFT JOIN oil USING (well_id, date)
)
SELECT well_id, date, reported, oil_volume,
       coalesce(sum(oil_volume) OVER (PARTITION BY well_id, date_trunc('month', date) ORDER BY date), 0)::DOUBLE AS mtd_oil,
       target_volume, avg_pressure, total_downtime, days_silent
FROM silent LEFT JOIN plan USING (well_id, date) LEFT JOIN measured USING (well_id, date)
WHERE start_date IS NULL OR date >= start_date
"""


def oil_loss_of(production: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Wells ranked by the oil they lost to downtime, at the rate they produced while running.

    Only days with both oil and telemetry count. Wells with equal losses share a rank and a running share.
    """
    hours = telemetry.filter("well_id IS NOT NULL AND ts IS NOT NULL")
    hours = hours.groupBy("well_id", F.to_date("ts").alias("prod_date")).agg(
        F.sum("pump_runtime").alias("runtime"), F.sum("downtime").alias("downtime")
    )
    wells = daily_oil(production).join(hours, ["well_id", "prod_date"]).groupBy("well_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        exact_sum("oil_volume").alias("total_oil"),
        sum_or_zero("runtime").alias("total_runtime"),
        sum_or_zero("downtime").alias("total_downtime"),
    )
    wells = wells.withColumn("lost_oil", F.try_divide("total_oil", "total_runtime") * F.col("total_downtime"))
    losses = wells.filter("lost_oil IS NOT NULL").groupBy("lost_oil").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lost_oil").alias("lost"), F.negative("lost_oil").alias("_order")
    )
    ranked = running_totals(losses, "_order", ["n", "lost"]).select(
        "lost_oil",
        (F.col("n_before") + 1).alias("loss_rank"),
        F.try_divide(F.col("lost_before") + F.col("lost"), F.col("lost_total")).alias("cum_share"),
    )
    return wells.join(ranked, "lost_oil", "left").select(*wells.columns, "loss_rank", "cum_share")


def downtime_oil_loss(spark: SparkSession, root: str) -> DataFrame:
    """Which wells lose most oil to downtime."""
    return oil_loss_of(read_table(spark, root, "production"), read_table(spark, root, "telemetry"))


DOWNTIME_OIL_LOSS_SQL = """
WITH oil AS (
    SELECT well_id, prod_date, arg_max(oil_volume, id) AS oil FROM production
    WHERE well_id IS NOT NULL AND prod_date IS NOT NULL AND oil_volume IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT well_id, ts::DATE AS prod_date, sum(pump_runtime) AS runtime, sum(downtime) AS downtime
    FROM telemetry WHERE well_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), wells_lost AS (
    SELECT well_id, count(*) AS n_days, sum(oil)::DOUBLE AS total_oil, coalesce(sum(runtime), 0)::DOUBLE AS total_runtime,
           coalesce(sum(downtime), 0)::DOUBLE AS total_downtime
    FROM oil JOIN hours USING (well_id, prod_date) GROUP BY well_id
), lost AS (
    SELECT *, total_oil / nullif(total_runtime, 0) * total_downtime AS lost_oil FROM wells_lost
)
SELECT *, CASE WHEN lost_oil IS NOT NULL THEN rank() OVER (ORDER BY lost_oil DESC NULLS LAST) END AS loss_rank,
       CASE WHEN lost_oil IS NOT NULL THEN
           sum(lost_oil) OVER (ORDER BY lost_oil DESC NULLS LAST) / nullif(sum(lost_oil) OVER (), 0) END AS cum_share
FROM lost
"""


def oil_forecast_of(production: DataFrame, horizon_days: int = 7, recent_days: int = 14) -> DataFrame:
    """Each well's daily oil for the coming ``horizon_days``, and for the last known ones as a backtest.

    The forecast is the well's mean oil over the ``recent_days`` before the forecast period, or over its whole past when
    it has none there. The backtest uses nothing of the days it predicts. Wells without oil before them are left out.
    """
    last = production.agg(F.max("prod_date")).first()[0]
    past = daily_oil(production)
    if last is None:
        return past.select(
            "well_id",
            F.col("prod_date").alias("date"),
            F.lit("").alias("part"),
            F.col("oil_volume").cast("double").alias("actual"),
            F.col("oil_volume").cast("double").alias("predicted"),
        )
    tested = last - timedelta(days=horizon_days - 1)

    def level(before: date) -> Column:
        known = F.when(F.col("prod_date") < F.lit(before), F.col("oil_volume"))
        recent = F.when(F.col("prod_date") >= F.lit(before - timedelta(days=recent_days)), known)
        return F.coalesce(exact_mean(recent), exact_mean(known))

    levels = past.groupBy("well_id").agg(
        level(tested).alias("backtest"), level(last + timedelta(days=1)).alias("forecast")
    )
    ahead = F.sequence(F.lit(tested), F.lit(last + timedelta(days=horizon_days)))
    days = levels.filter("backtest IS NOT NULL").select("*", F.explode(ahead).alias("date"))
    known = past.select("well_id", F.col("prod_date").alias("date"), F.col("oil_volume").cast("double").alias("actual"))
    is_test = F.col("date") <= F.lit(last)
    predicted = F.when(is_test, F.col("backtest")).otherwise(F.col("forecast"))
    return days.join(known.filter(F.col("date") >= F.lit(tested)), ["well_id", "date"], "left").select(
        "well_id",
        "date",
        F.when(is_test, "backtest").otherwise("forecast").alias("part"),
        "actual",
        F.greatest(predicted, F.lit(0.0)).alias("predicted"),
    )


def oil_rate_forecast(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Publish the oil forecast and the errors of its backtest, and return the forecast."""
    marts_root = marts_root or new_run_dir(spark, "marts")
    mart = replace_mart(oil_forecast_of(read_table(spark, root, "production")), "mart_oil_forecast", marts_root)
    tested = mart.filter("part = 'backtest' AND actual IS NOT NULL")
    publish_mart(regression_metrics(tested, "actual", {"recent mean": "predicted"}), marts_root, "mart_oil_forecast_metrics")
    return mart
