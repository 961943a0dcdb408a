"""Streams over tables that Spark wrote as a folder of part files."""

from __future__ import annotations

import pytest

from derrick.plans.production import mart_daily_production
from derrick.plans.pumps import pre_failure_labels
from derrick.sources.lake import new_run_dir
from derrick.sources.tables import read_table
from derrick.streaming.aggregates import daily_production_stream, telemetry_daily_stream
from derrick.streaming.labels import pre_failure_labels_stream


@pytest.fixture(scope="module")
def in_parts(spark, odd) -> str:
    path = new_run_dir(spark, "source")
    for table in ("production", "telemetry", "pump_sensors", "pump_failures"):
        read_table(spark, odd, table).repartition(3).write.parquet(f"{path}/{table}.parquet")
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_production(spark, in_parts):
    assert _rows(daily_production_stream(spark, in_parts)) == _rows(mart_daily_production(spark, in_parts))


def test_pre_failure_labels(spark, in_parts):
    assert _rows(pre_failure_labels_stream(spark, in_parts)) == _rows(pre_failure_labels(spark, in_parts))


def test_telemetry_daily(spark, odd, in_parts):
    assert _rows(telemetry_daily_stream(spark, in_parts)) == _rows(telemetry_daily_stream(spark, odd))
