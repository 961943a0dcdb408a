"""The pump watchlist: its rows and outcomes by plain comparison, and that it learns from the past only."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from derrick.plans.watchlist import pump_failure_watchlist, pump_states, watchlist_of
from derrick.sources.releases import read_mart

LAST = datetime(2024, 3, 31)


@pytest.fixture(scope="module")
def fleet(spark):
    """Made up: 40 pumps read every three hours for 30 days. One fails every day, and vibrates more in the two days before."""
    failures = [(d, d % 40 + 1, LAST - timedelta(days=30 - d, hours=-5)) for d in range(30)]
    failures += [(90, 7, LAST - timedelta(days=5)), (91, 8, LAST - timedelta(days=3)), (92, None, LAST), (93, 9, None)]
    failing = {}
    for _, pump, at in failures:
        failing.setdefault(pump, []).append(at)
    rows = []
    for pump in range(1, 41):
        for i in range(240):
            ts = LAST - timedelta(hours=3 * i)
            near = any(at and timedelta() <= at - ts <= timedelta(hours=48) for at in failing.get(pump, ()))
            rows.append((len(rows), pump, ts, pump + i * 7 % 5 / 10 + 2 * near, 50.0 + i % 3, None if pump == 3 else 9.0, 1500.0))
    rows += [(-1, 50, LAST - timedelta(days=4), None, None, None, None), (-2, 51, None, 1.0, 1.0, 1.0, 1.0), (-3, None, LAST, 1.0, 1.0, 1.0, 1.0)]
    readings = spark.createDataFrame(
        rows, "id long, pump_id long, ts timestamp_ntz, vibration double, temperature double, current_a double, rpm double"
    )
    return readings, spark.createDataFrame(failures, "id long, pump_id long, fail_ts timestamp_ntz"), rows, failures


def test_rows_outcomes_and_ranks(fleet):
    readings, failures, rows, failed = fleet
    got = watchlist_of(readings, failures).collect()
    two_days = timedelta(hours=48)
    expected = {}
    for day in (0, 2, 3, 4, 5, 6, 7):
        cut = LAST - timedelta(days=day)
        for pump in {r[1] for r in rows if r[1] and r[2] and cut - two_days < r[2] <= cut}:
            outcome = int(any(p == pump and at and cut < at <= cut + two_days for _, p, at in failed))
            expected[cut, pump] = ("backtest", outcome) if day else ("forecast", None)
    assert {(r["cut"], r["pump_id"]): (r["part"], r["failed"]) for r in got} == expected and len(got) == len(expected)
    for r in got:
        assert 0 <= r["failure_proba"] <= 1
        assert r["watch_rank"] == 1 + sum(o["cut"] == r["cut"] and o["failure_proba"] > r["failure_proba"] for o in got)
    mean = {f: [r["failure_proba"] for r in got if r["failed"] == f] for f in (0, 1)}
    assert sum(mean[1]) / len(mean[1]) > 5 * sum(mean[0]) / len(mean[0])


def test_states_need_no_repeated_steps(fleet):
    readings, _, _, _ = fleet
    states = pump_states(readings.filter(F.col("pump_id") != 4), LAST)
    # Steps are added up, then each pump's steps meet once.
    assert states._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    # Pump 50 sent one reading 16 steps before the end: it has a state then and in the seven steps after.
    assert sorted(r["age"] for r in states.filter("pump_id = 50").collect()) == list(range(9, 17))


@pytest.mark.parametrize("days", [7, 4])
def test_the_future_changes_nothing(fleet, days):
    readings, failures, _, _ = fleet
    cut = F.lit(str(LAST - timedelta(days=days))).cast("timestamp_ntz")
    week = F.lit(str(LAST - timedelta(days=7))).cast("timestamp_ntz")
    other = readings.withColumn("vibration", F.when(F.col("ts") > cut, F.col("id") % 11).otherwise(F.col("vibration")))
    later = failures.withColumn("pump_id", F.when(F.col("fail_ts") > week, F.col("pump_id") + 3).otherwise(F.col("pump_id")))

    def tested(*tables):
        found = watchlist_of(*tables).filter((F.col("part") == "backtest") & (F.col("cut") <= cut))
        return {(r["cut"], r["pump_id"]): r["failure_proba"] for r in found.collect()}

    before = tested(readings, failures)
    assert before and tested(other, later) == before


def test_without_failures_or_readings(fleet):
    readings, failures, _, _ = fleet
    assert {r[0] for r in watchlist_of(readings, failures.limit(0)).select("failure_proba").collect()} == {0.0}
    assert watchlist_of(readings.limit(0), failures).count() == 0


def test_published_with_the_quality_of_its_backtest(spark, sf01, tmp_path):
    mart = pump_failure_watchlist(spark, sf01, str(tmp_path))
    assert read_mart(spark, str(tmp_path), "mart_pump_watchlist").count() == mart.count() > 0
    assert read_mart(spark, str(tmp_path), "mart_pump_watchlist_auc").columns == ["auc"]
