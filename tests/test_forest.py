"""Forests grown by counting: rare levels, repeated rows and missing measures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from derrick.operators.forest import _END, _walk, fit_forest, frequent_levels


def test_finds_the_slow_drivers_among_thousands(spark):
    # Made-up trips: 3,000 drivers with 6 trips each, driver 7 in every hundred of the first 300 is late by an hour.
    k = F.col("id") % 3000
    trips = spark.range(18_000).select(
        F.concat(F.lit("d"), k.cast("string")).alias("driver"),
        F.pmod(F.xxhash64("id"), F.lit(100)).alias("km"),
        F.when(k.isin(7, 107, 207), 60).otherwise(0).alias("delay"),
    )
    levels = {"driver": frequent_levels(trips, "driver")}
    assert len(levels["driver"]) == 2999
    forest = fit_forest(trips, "delay", ["km"], levels, trees=10, max_depth=4)
    top = sorted(forest.importances, key=forest.importances.get, reverse=True)[:3]
    assert set(top) == {"driver_d7", "driver_d107", "driver_d207"}
    assert sum(forest.importances.values()) == pytest.approx(1)
    late = forest.transform(trips).groupBy("delay").agg(F.min("prediction"), F.max("prediction"), F.count("*")).collect()
    found = {r[0]: r[1:] for r in late}
    assert found[0][1] < 1 and found[60][0] > 50 and found[60][2] == 18


def test_counts_repeated_rows_and_leaves_missing_measures_out(spark):
    rows = [(1.0, 0)] * 300 + [(2.0, 1)] * 100 + [(2.0, 0)] * 100
    train = spark.createDataFrame(rows, "x double, y int")
    forest = fit_forest(train, "y", ["x"], trees=50, max_depth=2)
    got = forest.transform(spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double")).collect()
    assert got[0]["prediction"] == 0 and got[1]["prediction"] == pytest.approx(0.5, abs=0.05) and got[2]["prediction"] is None


def test_predictions_looked_up_are_those_of_the_trees(spark):
    train = spark.range(4000).select((F.col("id") % 50).alias("a"), (F.col("id") % 7).alias("b"), F.lit("x").alias("c"))
    train = train.withColumn("c", F.when(F.col("a") % 3 == 0, "y").otherwise("x")).withColumn("t", F.col("a") * F.col("b"))
    forest = fit_forest(train, "t", ["a", "b"], {"c": ["y"]}, trees=5, max_depth=4)
    assert forest.n_rows == 4000  # more than 32 x 7 x 2 rows of codes
    rows = train.select("a", "b", "c").distinct().union(spark.createDataFrame([(None, 1, "x"), (99, -1, None)], "a long, b long, c string"))
    found = {tuple(r)[:3]: r["prediction"] for r in forest.transform(rows).collect()}
    forest.n_rows = 0
    assert found == {tuple(r)[:3]: r["prediction"] for r in forest.transform(rows).collect()}
    assert found[None, 1, "x"] is None and len(set(found.values())) > 10


def test_rows_reach_the_node_that_the_rules_name():
    rng = np.random.default_rng(5)
    depth, n = 8, 3000
    # Two measures and a text with many levels, where -1 and 200 stand for no indicator.
    x = np.array([rng.integers(0, 32, n), rng.integers(0, 5, n), rng.integers(-1, 201, n)])
    rules = []
    for level in range(depth):
        column = rng.integers(0, 3, 1 << level)
        low = np.where(column == 2, rng.integers(-1, 199, 1 << level), rng.integers(0, 4, 1 << level))
        high = np.where(column == 2, low + 1, _END)
        unsplit = rng.random(1 << level) < 0.1
        rules.append(np.array([np.where(unsplit, 0, column), np.where(unsplit, _END, low), high]))
    for levels in range(depth + 1):
        expected = []
        for row in x.T:
            at = 0
            for column, low, high in rules[:levels]:
                at = 2 * at + int(low[at] < row[column[at]] <= high[at])
            expected.append(at)
        assert _walk(x, rules[:levels]).tolist() == expected
    assert _walk(x[:, :0], rules).tolist() == []
