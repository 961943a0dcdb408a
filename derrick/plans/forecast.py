"""Production-target regression: daily telemetry features against the same day's target.

The models explain each well-day's planned volume from its telemetry; the
split is random, so this is regression, not a forecast of future days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.functions import equal_width_bin
from derrick.operators.forest import Forest, fit_forest
from derrick.operators.ml import LinearFit, least_squares, random_split
from derrick.operators.stats import regression_metrics
from derrick.plans.telemetry import daily_aggregates
from derrick.sources.lake import materialised, new_run_dir
from derrick.sources.releases import publish_mart, replace_mart
from derrick.sources.tables import read_table

FEATURES = ("avg_pressure", "avg_temperature", "avg_power", "total_runtime", "total_downtime")
LABEL = "target_volume"


def target_dataset_of(telemetry: DataFrame, targets: DataFrame) -> DataFrame:
    """Untrimmed daily telemetry joined to the same day's target rows; complete rows only."""
    daily = daily_aggregates(telemetry)
    t = targets.select(
        F.col("id").alias("target_id"),
        F.col("well_id").alias("_t_well"),
        "target_date",
        F.col("target_volume").cast("double").alias(LABEL),
    )
    cond = (daily["well_id"] == t["_t_well"]) & (daily["date"] == t["target_date"])
    j = daily.join(t, cond, "inner").select("target_id", "well_id", "date", *FEATURES, LABEL)
    return j.na.drop()


def target_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The forecast input rows."""
    return target_dataset_of(read_table(spark, root, "telemetry"), read_table(spark, root, "well_targets"))


def split_of(dataset: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded exact split of the input rows by target_id.

    The split reads its rows several times, so they are written once to the shared work folder; telemetry is aggregated once.
    """
    return random_split(materialised(dataset, "split"), "target_id", test_share, seed)


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Which forecast input rows are test."""
    return split_of(target_dataset(spark, root), seed).select("target_id", "well_id", "date", "is_test")


def _coefficient_rows(spark: SparkSession, fit: LinearFit) -> DataFrame:
    rows = [("intercept", fit.intercept, fit.n_rows)] + [
        (f, b, fit.n_rows) for f, b in zip(fit.features, fit.coefficients)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows bigint")


def linear_target_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients over all forecast input rows."""
    return _coefficient_rows(spark, least_squares(target_dataset(spark, root), FEATURES, LABEL))


@dataclass
class ForecastModels:
    """The split input, both fitted models and the scored test rows."""

    split: DataFrame
    linear: LinearFit
    forest: Forest
    test: DataFrame
    train_mean: float | None


def fit_forecast(dataset: DataFrame, seed: int = 42, trees: int = 200, max_depth: int = 8) -> ForecastModels:
    """Split, fit least squares and the forest on the training rows, and score the test rows.

    Both models and every consumer of the test rows read the rows that the
    split has written, without recomputing the daily aggregates.
    """
    split = split_of(dataset, seed)
    train = split.filter(~F.col("is_test"))
    linear = least_squares(train, FEATURES, LABEL)
    forest = fit_forest(train, LABEL, FEATURES, trees=trees, max_depth=max_depth, seed=seed)
    train_mean = train.agg(F.avg(LABEL)).first()[0]
    test = forest.transform(split.filter(F.col("is_test")), "predicted_rf")
    test = test.withColumn("predicted_lr", linear.predict())
    return ForecastModels(split, linear, forest, test, train_mean)


def forecast_mart(models: ForecastModels) -> DataFrame:
    """The forecast mart rows: features, actual, both predictions, forest error and its magnitude."""
    t = models.test.withColumn("actual", F.col(LABEL))
    err = F.col("actual") - F.col("predicted_rf")
    return t.select(
        *FEATURES,
        "actual",
        "predicted_rf",
        "predicted_lr",
        err.alias("error"),
        F.abs(err).alias("abs_error"),
        "well_id",
        "date",
    )


def forest_target_model(spark: SparkSession, root: str) -> DataFrame:
    """Forest predictions on the test rows."""
    m = fit_forecast(target_dataset(spark, root))
    return m.test.select("target_id", "well_id", "date", F.col(LABEL).alias("actual"), F.col("predicted_rf").alias("predicted"))


def target_forecast(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Publish the forecast mart and its metrics, and return the forecast."""
    marts_root = marts_root or new_run_dir(spark, "marts")
    mart = replace_mart(forecast_mart(fit_forecast(target_dataset(spark, root))), "mart_ml_forecast", marts_root)
    publish_mart(metrics_of(mart), marts_root, "mart_ml_metrics")
    return mart


def metrics_of(mart: DataFrame) -> DataFrame:
    """MAE, RMSE and R2 of both models over the forecast mart."""
    return regression_metrics(mart, "actual", {"LinearRegression": "predicted_lr", "RandomForest": "predicted_rf"}).drop(
        "n_rows"
    )


def forecast_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test-set metrics of both target models."""
    return metrics_of(target_forecast(spark, root))


def importance_of(models: ForecastModels) -> DataFrame:
    """Impurity importance of the five features in the forest."""
    spark = models.split.sparkSession
    return spark.createDataFrame(list(models.forest.importances.items()), "feature string, importance double")


def target_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of the target forest."""
    return importance_of(fit_forecast(target_dataset(spark, root)))


def error_by_date_of(mart: DataFrame) -> DataFrame:
    """Mean absolute forest error per date."""
    return mart.groupBy("date").agg(F.avg("abs_error").alias("mean_abs_error"), F.count(F.lit(1)).alias("n_rows"))


def forecast_error_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Forest error over time."""
    return error_by_date_of(target_forecast(spark, root))


def actual_vs_predicted_of(mart: DataFrame, bins: int = 20) -> DataFrame:
    """Cells of actual against predicted per model, on bounds shared by both axes and models."""
    long = mart.select(
        "actual",
        F.inline(
            F.array(
                F.struct(F.lit("RandomForest").alias("model"), F.col("predicted_rf").alias("predicted")),
                F.struct(F.lit("LinearRegression").alias("model"), F.col("predicted_lr").alias("predicted")),
            )
        ),
    )
    bounds = mart.agg(
        F.least(F.min("actual"), F.min("predicted_rf"), F.min("predicted_lr")).alias("lo"),
        F.greatest(F.max("actual"), F.max("predicted_rf"), F.max("predicted_lr")).alias("hi"),
    )
    # One row: broadcasting it is always safe.
    d = long.crossJoin(F.broadcast(bounds))
    d = d.withColumns(
        {
            "actual_bin": equal_width_bin(F.col("actual"), F.col("lo"), F.col("hi"), bins),
            "predicted_bin": equal_width_bin(F.col("predicted"), F.col("lo"), F.col("hi"), bins),
        }
    )
    return d.groupBy("model", "actual_bin", "predicted_bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("lo").alias("lo"), F.first("hi").alias("hi")
    )


def actual_vs_predicted_grid(spark: SparkSession, root: str) -> DataFrame:
    """Chart data of actual against predicted targets."""
    return actual_vs_predicted_of(target_forecast(spark, root))


def regression_metrics_standin(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of two fixed stand-in predictors, checking the metrics job apart from any model."""
    t = read_table(spark, root, "well_targets").filter(F.col(LABEL).isNotNull())
    cents = F.col(LABEL) * F.lit(100)
    d = t.select(
        F.col(LABEL).cast("double").alias("actual"),
        ((cents + F.pmod(F.col("id") * F.lit(613), F.lit(2001)) - F.lit(1000)) / F.lit(100)).cast("double").alias("rf"),
        ((cents + F.pmod(F.col("id") * F.lit(271), F.lit(4001)) - F.lit(2000)) / F.lit(100)).cast("double").alias("lr"),
    )
    return regression_metrics(d, "actual", {"RandomForest": "rf", "LinearRegression": "lr"})


_DAILY_CTE = """
WITH daily AS (
  SELECT well_id, CAST(ts AS DATE) AS date,
         sum(pressure)::DOUBLE / count(pressure) AS avg_pressure,
         sum(temperature)::DOUBLE / count(temperature) AS avg_temperature,
         sum(power)::DOUBLE / count(power) AS avg_power,
         coalesce(sum(pump_runtime)::DOUBLE, 0) AS total_runtime,
         coalesce(sum(downtime)::DOUBLE, 0) AS total_downtime
  FROM telemetry WHERE well_id IS NOT NULL AND ts IS NOT NULL GROUP BY well_id, CAST(ts AS DATE)),
ds AS (
  SELECT t.id AS target_id, d.well_id, d.date, d.avg_pressure, d.avg_temperature, d.avg_power,
         d.total_runtime, d.total_downtime, t.target_volume::DOUBLE AS target_volume
  FROM daily d JOIN well_targets t ON d.well_id = t.well_id AND d.date = t.target_date
  WHERE d.avg_pressure IS NOT NULL AND d.avg_temperature IS NOT NULL AND d.avg_power IS NOT NULL
    AND t.target_volume IS NOT NULL AND t.id IS NOT NULL)
"""

TARGET_DATASET_SQL = _DAILY_CTE + "SELECT * FROM ds"

REGRESSION_METRICS_STANDIN_SQL = """
WITH t AS (
  SELECT target_volume::DOUBLE AS actual,
         (target_volume * 100 + (id * 613) % 2001 - 1000)::DOUBLE / 100 AS rf,
         (target_volume * 100 + (id * 271) % 4001 - 2000)::DOUBLE / 100 AS lr
  FROM well_targets WHERE target_volume IS NOT NULL),
s AS (SELECT 'RandomForest' AS name, actual, rf AS p FROM t UNION ALL SELECT 'LinearRegression', actual, lr FROM t)
SELECT name, count(*)::BIGINT AS n_rows, avg(abs(actual - p)) AS MAE, sqrt(avg((actual - p) * (actual - p))) AS RMSE,
       CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - p) * (actual - p)) / var_pop(actual)
            WHEN max(abs(actual - p)) = 0 THEN 1.0 ELSE 0.0 END AS R2
FROM s GROUP BY name
"""
