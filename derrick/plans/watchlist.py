"""The pump watchlist: which pumps will probably fail in the next two days, learned from the past only.

Readings are added up per pump and six hours. Everything else works on these sums, so it costs what the fleet and its
calendar cost, not what the reading rate does. A pump's state at a moment is how far its newest readings stand from all
its readings up to then; a logistic regression turns it into a probability.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derrick.operators.ml import assemble, positive_probability, spread_rows
from derrick.operators.stats import roc_auc
from derrick.sources.lake import new_run_dir, shared_work_dir
from derrick.sources.releases import Release
from derrick.sources.tables import read_table

SENSORS = ("vibration", "temperature", "current_a", "rpm")
STEP_HOURS = 6
HORIZON = 48 // STEP_HOURS
DAY = 24 // STEP_HOURS
#: The newest readings are averaged over so many steps.
RECENT = (1, DAY, HORIZON)
FEATURES = tuple(f"{c}_{n}" for c in SENSORS for n in RECENT)
TESTED_DAYS = range(2, 8)


def _steps_before(latest: Column, time: Column) -> Column:
    """Whole steps from ``time`` to ``latest``, rounded down: a reading at the moment of a cut belongs to the cut's own step."""
    seconds = (latest - time.cast("timestamp_ntz")).cast("interval second").cast("decimal(20,6)")
    return F.floor(seconds / (3600 * STEP_HOURS)).cast("int")


def pump_states(readings: DataFrame, latest: datetime) -> DataFrame:
    """The state of every pump at every cut, ``age`` steps before ``latest``: pump_id, age and :data:`FEATURES`.

    A pump has a state where it sent a reading in the 48 hours up to the cut. Each feature is the distance of the newest
    readings' mean from the mean up to the cut, in deviations up to the cut; 0 where a sensor has no value or never changed.
    """
    end = F.lit(str(latest)).cast("timestamp_ntz")
    timed = readings.filter(F.col("pump_id").isNotNull() & (F.col("ts") <= end))
    sums = {}
    for c in SENSORS:
        value = F.col(c).cast("decimal(18,4)")
        sums |= {f"{c}_n": F.count(c), f"{c}_s": F.sum(value), f"{c}_q": F.sum((value * value).cast("decimal(28,8)"))}
    steps = timed.groupBy("pump_id", _steps_before(end, F.col("ts")).alias("step")).agg(*[v.alias(k) for k, v in sums.items()])

    # A step's readings are among the newest of its own cut and the seven after it. Cuts whose own step has no readings get a
    # row from the last step before them, so each cut has one row and the sums follow in the order of time.
    next_step = F.lag("step", 1, -1).over(Window.partitionBy("pump_id").orderBy("step"))
    first = F.greatest(F.col("step") - HORIZON + 1, next_step + 1, F.lit(0))
    cuts = steps.withColumn("first", first).withColumn("age", F.explode(F.sequence("first", "step")))
    cuts = cuts.select("pump_id", "age", *[F.when(F.col("age") == F.col("step"), F.col(k)).alias(f"{k}_own") for k in sums])

    by_time = Window.partitionBy("pump_id").orderBy(F.col("age").desc())
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    newest = {n: by_time.rangeBetween(1 - n, 0) for n in RECENT}
    states = cuts.withColumns(
        {f"{c}_{kind}_{n}": F.sum(f"{c}_{kind}_own").over(newest[n]) for c in SENSORS for n in RECENT for kind in "ns"}
        | {k: F.sum(f"{k}_own").over(so_far).cast("double") for k in sums}
    )

    def feature(c: str, n: int) -> Column:
        mean = F.try_divide(F.col(f"{c}_s"), F.col(f"{c}_n"))
        deviation = F.sqrt(F.greatest(F.try_divide(F.col(f"{c}_q"), F.col(f"{c}_n")) - mean * mean, F.lit(0.0)))
        recent = F.try_divide(F.col(f"{c}_s_{n}").cast("double"), F.col(f"{c}_n_{n}").cast("double"))
        return F.coalesce(F.when(deviation > 1e-6, (recent - mean) / deviation), F.lit(0.0))

    return states.select("pump_id", "age", *[feature(c, n).alias(f"{c}_{n}") for c in SENSORS for n in RECENT])


def failing_cuts(failures: DataFrame, latest: datetime) -> DataFrame:
    """The cuts that a failure follows within 48 hours, each once: pump_id, age, failed (always 1)."""
    before = _steps_before(F.lit(str(latest)).cast("timestamp_ntz"), F.col("fail_ts"))
    known = failures.filter("pump_id IS NOT NULL AND fail_ts IS NOT NULL")
    return known.select("pump_id", F.explode(F.sequence(before + 1, before + HORIZON)).alias("age")).distinct().withColumn("failed", F.lit(1))


def _scored(states: DataFrame, known_from: int, scored: DataFrame) -> DataFrame:
    """Add failure_proba to ``scored``, learned from the cuts whose next 48 hours ended ``known_from`` steps ago or earlier.

    Without cuts of both kinds, every pump gets the share of failing cuts.
    """
    past = states.filter(F.col("age") >= known_from + HORIZON)
    n, failing = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("failed"), F.lit(0))).first()
    if failing in (0, n):
        return scored.withColumn("failure_proba", F.lit(failing / n if n else 0.0))
    train = spread_rows(assemble(past, FEATURES).select("features", "failed")).persist()
    model = LogisticRegression(labelCol="failed", regParam=1e-3, tol=1e-9).fit(train)
    train.unpersist()
    rated = positive_probability(model.transform(assemble(scored, FEATURES)), "failure_proba")
    return rated.select(*scored.columns, F.round("failure_proba", 6).alias("failure_proba"))


def watchlist_of(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Every pump's probability of failing within 48 hours of each cut: cut, pump_id, part, failed, failure_proba, watch_rank.

    The cuts are the latest reading (part ``forecast``, ``failed`` unknown) and the same hour two to seven days earlier
    (``backtest``). The backtest's model knows no failure of the last seven days. Pumps without a reading in the 48 hours up
    to a cut aren't listed there; without any reading the list is empty. Probabilities have 6 places, and pumps with the
    same one share a rank.
    """
    shared_work_dir(readings.sparkSession)
    latest = readings.agg(F.max("ts").cast("timestamp_ntz")).first()[0] or datetime(1970, 1, 1)
    states = pump_states(readings, latest).join(failing_cuts(failures, latest), ["pump_id", "age"], "left")
    states = states.withColumn("failed", F.coalesce("failed", F.lit(0))).checkpoint()

    tested = states.filter(F.col("age").isin([DAY * d for d in TESTED_DAYS]))
    backtest = _scored(states, DAY * max(TESTED_DAYS), tested).withColumn("part", F.lit("backtest"))
    forecast = _scored(states, 0, states.filter("age = 0")).withColumns({"part": F.lit("forecast"), "failed": F.lit(None).cast("int")})
    pumps = backtest.unionByName(forecast).select("age", "pump_id", "part", "failed", "failure_proba")

    # Ranks come from the number of pumps at each probability, at most a million a cut however many pumps there are.
    higher = Window.partitionBy("age").orderBy(F.col("failure_proba").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = pumps.groupBy("age", "failure_proba").agg(F.count(F.lit(1)).alias("n"))
    ranks = ranks.select("age", "failure_proba", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("watch_rank"))
    cut = F.lit(str(latest)).cast("timestamp_ntz") - F.make_dt_interval(hours=F.col("age") * STEP_HOURS)
    return pumps.join(ranks, ["age", "failure_proba"]).select(
        cut.alias("cut"), "pump_id", "part", "failed", "failure_proba", "watch_rank"
    )


def pump_failure_watchlist(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Publish the watchlist together with the ROC AUC of its backtest, and return the watchlist."""
    release = Release(spark, marts_root or new_run_dir(spark, "marts"))
    watchlist = watchlist_of(read_table(spark, root, "pump_sensors"), read_table(spark, root, "pump_failures"))
    mart = release.write(watchlist, "mart_pump_watchlist")
    release.write(roc_auc(mart.filter("part = 'backtest'"), "failed", "failure_proba"), "mart_pump_watchlist_auc")
    release.finish()
    return mart
