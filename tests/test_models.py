"""Model jobs: exact least squares, split properties, forest and isolation-forest laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from derrick.operators import isolation
from derrick.operators.isolation import isolation_forest
from derrick.operators.ml import indicator_rows, least_squares, random_split, spread_rows, stratified_split
from derrick.operators.stats import classification_report, regression_metrics
from derrick.plans import forecast, pumps


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    fit = least_squares(df, ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(300), x])
    ref = np.linalg.lstsq(design, y, rcond=None)[0]
    assert fit.intercept == pytest.approx(ref[0], abs=1e-9)
    assert fit.coefficients == pytest.approx(list(ref[1:]), abs=1e-9)


def test_least_squares_min_norm_when_collinear(spark):
    rows = [(float(i), float(2 * i), float(3 * i + 1)) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    fit = least_squares(df, ["a", "b"], "y")
    # y = 1 + 3a with b = 2a: the least-norm solution spreads 3 as (0.6, 1.2).
    assert fit.coefficients == pytest.approx([0.6, 1.2], abs=1e-9)
    assert fit.intercept == pytest.approx(1.0, abs=1e-9)


def test_random_split_exact_and_stable(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "k")
    a = random_split(df, "k", 0.2, 42)
    b = random_split(df.repartition(5).orderBy(F.rand(1)), "k", 0.2, 42)
    ta = {r["k"] for r in a.filter("is_test").collect()}
    tb = {r["k"] for r in b.filter("is_test").collect()}
    assert len(ta) == math.ceil(0.2 * 1001) and ta == tb
    assert ta != {r["k"] for r in random_split(df, "k", 0.2, 7).filter("is_test").collect()}


def test_stratified_split_keeps_shares(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 13 == 0).cast("int").alias("y"))
    s = stratified_split(df, "id", "y", 0.25, 42)
    counts = {r["y"]: r["n"] for r in s.filter("is_test").groupBy("y").agg(F.count("*").alias("n")).collect()}
    sizes = {r["y"]: r["n"] for r in df.groupBy("y").agg(F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == math.ceil(0.25 * 1000)
    assert all(abs(counts[c] - 0.25 * sizes[c]) < 1 for c in sizes)


def test_indicator_rows_drop_first_level(spark):
    # Made-up deliveries with an empty weather string, case variants and NULLs.
    df = spark.createDataFrame(
        [(1, "rain", "B"), (2, "", "A"), (3, "Rain", None), (4, None, "A"), (5, "rain", "B")], "id long, weather string, driver string"
    )
    got = sorted(tuple(r) for r in indicator_rows(df, "id", ["weather", "driver"]).collect())
    assert got == [(1, "driver_B"), (1, "weather_rain"), (3, "weather_Rain"), (5, "driver_B"), (5, "weather_rain")]


def test_spread_rows_uses_every_core_and_keeps_rows(spark):
    one_part = spark.range(1000).coalesce(1)
    spread = spread_rows(one_part)
    sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= spark.sparkContext.defaultParallelism
    assert sorted(r[0] for r in spread.collect()) == list(range(1000))


def test_regression_metrics_constant_target(spark):
    df = spark.createDataFrame([(2.0, 2.0, 3.0), (2.0, 2.0, 1.0)], "y double, exact double, off double")
    rows = {r["name"]: r for r in regression_metrics(df, "y", {"exact": "exact", "off": "off"}).collect()}
    assert rows["exact"]["R2"] == 1.0 and rows["off"]["R2"] == 0.0
    assert rows["off"]["MAE"] == 1.0 and rows["off"]["RMSE"] == 1.0


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "y int, p int")
    m = {r["metric"]: r["value"] for r in classification_report(df, "y", "p").collect()}
    assert m["precision_1"] == 0.0 and m["recall_1"] == 0.0 and m["f1_1"] == 0.0
    assert m["support_0"] == 2 and m["support_1"] == 1 and m["accuracy"] == pytest.approx(2 / 3)


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(3000, 4))
    base[:30] += 8.0
    rows = [(i, *map(float, r)) for i, r in enumerate(base)] + [(3000, None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    out = isolation_forest(df, ["a", "b", "c", "d"], key="id", trees=50, seed=3)
    flagged = {r["id"] for r in out.filter("iso_anomaly = 1").collect()}
    assert len(flagged) <= 0.05 * 3000 + 1
    assert len(flagged & set(range(30))) >= 28
    missing = out.filter("id = 3000").first()
    assert missing["iso_score"] is None and missing["iso_anomaly"] == 0


def test_isolation_forest_of_many_rows_scores_a_wider_table(spark):
    # So many rows that each is dealt to one of the trees or to none; the first 20 are made-up outliers.
    rows = spark.range(20_000).select("id", (F.rand(3) + F.when(F.col("id") < 20, 9).otherwise(0)).alias("a"), F.rand(4).alias("b"))
    rows = rows.checkpoint()
    out = isolation.isolation_marker(rows, ["a", "b"], trees=20, sample_size=64)(rows.withColumn("name", F.lit("x")))
    assert out.columns == ["id", "a", "b", "name", "iso_score", "iso_anomaly"]
    assert out.filter("id < 20 AND iso_anomaly = 1").count() == 20 and 900 < out.filter("iso_anomaly = 1").count() <= 1000


def _counted(df):
    """The same rows, and an accumulator that counts each of them whenever it is computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), seen


def test_forecast_rows_are_computed_once_for_the_split(spark):
    rows, seen = _counted(spark.range(1000).withColumnRenamed("id", "target_id"))
    split = forecast.split_of(rows)
    assert split.filter("is_test").count() == 200 and split.count() == 1000
    assert seen.value == 1000


def test_labelled_readings_are_computed_once_for_the_failure_model(spark):
    sensors = [F.lit(1.0).alias(c) for c in pumps.SENSORS]
    rows, seen = _counted(spark.range(500).select("id", *sensors, F.lit(0).alias("pre_failure"), F.lit(1).alias("iso_anomaly")))
    assert pumps.with_failure_probability(rows).agg(F.sum("failure_proba")).first()[0] == 500
    assert seen.value == 500


def test_forecast_laws(spark, sf01):
    models = forecast.fit_forecast(forecast.target_dataset(spark, sf01), trees=30)
    mart = forecast.forecast_mart(models)
    n = forecast.target_dataset(spark, sf01).count()
    assert mart.count() == math.ceil(0.2 * n)
    train = models.split.filter(~F.col("is_test")).agg(F.min("target_volume"), F.max("target_volume")).first()
    p = mart.agg(F.min("predicted_rf"), F.max("predicted_rf")).first()
    assert train[0] <= p[0] and p[1] <= train[1]
    mae_rf = mart.agg(F.avg("abs_error")).first()[0]
    mae_mean = mart.agg(F.avg(F.abs(F.col("actual") - F.lit(models.train_mean)))).first()[0]
    assert mae_rf < mae_mean
    metrics = {r["name"]: r for r in forecast.metrics_of(mart).collect()}
    for r in metrics.values():
        assert r["RMSE"] >= r["MAE"] >= 0 and r["R2"] <= 1
    imp = {r["feature"]: r["importance"] for r in forecast.importance_of(models).collect()}
    assert sum(imp.values()) == pytest.approx(1.0) and max(imp, key=imp.get) == "avg_pressure"
    lin = models.linear
    check = mart.select((F.col("predicted_lr") - lin.predict()).alias("d")).agg(F.max(F.abs("d"))).first()[0]
    assert check < 1e-9


def test_failure_model_laws(spark, sf01):
    readings, failures = pumps._inputs(spark, sf01)
    d = pumps.with_failure_probability(pumps.with_isolation(pumps.with_labels(readings, failures)), trees=40)
    stats = d.agg(F.min("failure_proba"), F.max("failure_proba")).first()
    assert 0.0 <= stats[0] and stats[1] <= 1.0
    assert d.count() == readings.count()
    report = {r["metric"]: r["value"] for r in pumps.failure_report_of(d).collect()}
    assert report["auc"] > 0.5


def test_isolation_scores_follow_the_trees():
    rng = np.random.default_rng(2)
    grow = isolation._grower(["a", "b"], 5, 7)
    rows = pd.DataFrame(rng.normal(size=(32, 2)).round(1), columns=["a", "b"])
    nodes = pd.concat([grow(rows.assign(tree=t)) for t in range(3)])
    scores = isolation._scorer(nodes, 3, 32)(rows["a"], rows["b"])
    by_node = {(n.tree, n.node): n for n in nodes.itertuples()}

    def length(m):
        return 0.0 if m < 2 else 1.0 if m == 2 else 2 * (np.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m

    for row, score in zip(rows.to_numpy(), scores):
        paths = []
        for tree in range(3):
            n = by_node[tree, 0]
            while n.feature >= 0:
                n = by_node[tree, n.left if row[n.feature] < n.threshold else n.right]
            paths.append(n.depth + length(n.size))
        assert score == pytest.approx(2 ** (-np.mean(paths) / length(32)))
