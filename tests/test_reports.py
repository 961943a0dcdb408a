"""Reports on small made-up rows with known answers."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from derrick.plans.alarms import alarm_review_of, precursors_of
from derrick.plans.wells import oil_forecast_of


def test_forecast_sees_nothing_of_the_days_it_is_tested_on(spark):
    first = date(2024, 1, 1)
    rows = [(w * 100 + d, w, first + timedelta(days=d), Decimal(w * 10 + d % 3)) for w in (1, 5) for d in range(30)]
    rows += [(900, 7, first + timedelta(days=29), Decimal(4)), (901, None, first, Decimal(1)), (902, 1, None, Decimal(1))]
    df = spark.createDataFrame(rows, "id long, well_id long, prod_date date, oil_volume decimal(10,2)")
    got = oil_forecast_of(df)
    assert got.groupBy("well_id", "part").count().orderBy("well_id", "part").collect() == [
        (1, "backtest", 7), (1, "forecast", 7), (5, "backtest", 7), (5, "forecast", 7)
    ]
    assert got.filter("predicted IS NULL OR predicted < 0 OR abs(predicted - (well_id * 10 + 1)) > 0.2").count() == 0
    changed = df.withColumn("oil_volume", F.when(F.col("prod_date") < date(2024, 1, 24), F.col("oil_volume")).otherwise(99))
    tested = ["well_id", "date", "predicted"]
    again = oil_forecast_of(changed).filter("part = 'backtest'").select(*tested)
    assert again.exceptAll(got.select(*tested)).count() == 0
    assert oil_forecast_of(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pump_rows(spark):
    # Made up: vibration 1 and 3 in turn, then 8 in the ten hours before the one failure.
    start = datetime(2024, 3, 1)
    rows = [(i, 1, start + timedelta(hours=i), 8.0 if i > 90 else 1.0 + 2 * (i % 2), 5.0, None) for i in range(101)]
    readings = spark.createDataFrame(rows, "id long, pump_id long, ts timestamp_ntz, vibration double, temperature double, current_a double")
    readings = readings.withColumns({c: F.col(c).cast("decimal(8,3)") for c in ("vibration", "temperature", "current_a")})
    failed = start + timedelta(hours=100)
    log = [(1, 1, failed, " Vibration"), (2, 1, failed, "vibration\n"), (3, 2, failed, "vibration"), (4, 1, None, "x")]
    return readings, spark.createDataFrame(log, "id long, pump_id long, fail_ts timestamp_ntz, fail_type string")


def test_the_sensor_that_drifts_before_a_failure(pump_rows):
    (row,) = precursors_of(*pump_rows).collect()
    window = [8.0 if i > 90 else 1.0 + 2 * (i % 2) for i in range(52, 101)]
    assert (row["fail_type"], row["n_failures"], row["n_observed"]) == ("vibration", 2, 1)
    assert row["z_vibration"] == pytest.approx(sum(v - 2 for v in window) / len(window), abs=1e-9)
    assert row["z_temperature"] is None and row["z_current_a"] is None


def test_alarms_against_failures(pump_rows):
    rows = {r["alarm"]: r for r in alarm_review_of(*pump_rows, threshold=2.0).collect()}
    assert tuple(rows["vibration"])[1:] == (1, 1, 9.0, 10, 0) == tuple(rows["any"])[1:]
    assert tuple(rows["temperature"])[1:] == (1, 0, None, 0, 0)
