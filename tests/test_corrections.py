"""Behaviour on awkward inputs: late events, busy pumps, daylight saving, single levels, interrupted writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from derrick.operators.quality import QualityGateError
from derrick.operators.stats import group_zscore
from derrick.operators.temporal import hourly_coverage, label_within_horizon, time_grid
from derrick.plans import production, quality
from derrick.plans.lake import land_table
from derrick.sources.lake import new_run_dir
from derrick.sources.schemas import SCHEMAS
from derrick.sources.tables import read_table
from derrick.streaming.labels import read_labels, run_label_stream
from derrick.streaming.sinks import read_days, upsert_by_day, write_days

T0 = dt.datetime(2024, 3, 10)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_label_stream_equals_batch_after_late_rows_and_a_restart(spark):
    root, sink = new_run_dir(spark, "in"), new_run_dir(spark, "sink")
    hours = [dt.timedelta(hours=h) for h in range(0, 240, 6)]
    readings = [(i, 1 + i % 2, T0 + h, None, None, None, None) for i, h in enumerate(hours)]
    failures = [(1, 1, T0 + dt.timedelta(hours=60), "x"), (2, 2, T0 + dt.timedelta(hours=200), "x")]
    batches = [(readings[10:], failures[:1]), (readings[:10], []), ([], failures[1:])]
    for late, failed in batches:
        for table, rows in (("pump_sensors", late), ("pump_failures", failed)):
            spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(f"{root}/{table}")
        run_label_stream(spark, root, sink, f"{sink}-checkpoint")
    expected = label_within_horizon(
        spark.createDataFrame(readings, SCHEMAS["pump_sensors"]), spark.createDataFrame(failures, SCHEMAS["pump_failures"])
    ).select("id", "pump_id", "ts", "pre_failure")
    assert _rows(read_labels(spark, sink)) == _rows(expected)
    assert 0 < expected.where("pre_failure = 1").count() < len(readings)


def test_label_accepts_a_union(spark):
    r = spark.createDataFrame([(1, 1, T0)], "id int, pump_id int, ts timestamp_ntz")
    f = spark.createDataFrame([(1, T0 + dt.timedelta(hours=48))], "pump_id int, fail_ts timestamp_ntz")
    assert [x["pre_failure"] for x in label_within_horizon(r.unionAll(r), f).collect()] == [1, 1]


def test_zscores_of_a_pump_with_over_a_million_readings(spark):
    df = spark.range(1_200_000).select(F.lit(1).alias("pump_id"), (F.lit(3000) + F.col("id") % 2).cast("int").alias("rpm"))
    low, high = group_zscore(df, "pump_id", ["rpm"]).agg(F.min("z_rpm"), F.max("z_rpm")).first()
    assert (low, high) == pytest.approx((-1, 1))


def test_landed_table_reads_back_with_its_declared_columns(spark, sf01):
    lake = new_run_dir(spark, "lake")
    land_table(read_table(spark, sf01, "production"), "production", lake)
    assert read_table(spark, f"{lake}/raw", "production").columns == SCHEMAS["production"].fieldNames()
    shapes = {r["table_name"]: r for r in quality.table_shapes(spark, sf01).collect()}
    assert shapes["production"]["n_columns"] == 6


def test_no_false_gap_when_clocks_change(spark):
    start = dt.datetime(2026, 3, 8)
    rows = [(1, start + dt.timedelta(hours=h)) for h in (0, 1, 2, 3, 4, 5)] + [(2, start), (2, start + dt.timedelta(hours=5))]
    df = spark.createDataFrame(rows, "well_id int, ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r["well_id"]: r for r in hourly_coverage(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (got[1]["missing_hours"], got[1]["first_hour"]) == (0, start)
    assert (got[2]["expected_hours"], got[2]["missing_hours"], got[2]["longest_gap"]) == (6, 4, 4)


def test_time_grid(spark):
    got = time_grid(spark.range(2), T0, T0 + dt.timedelta(days=2))
    assert got.count() == 6 and got.agg(F.max("ts")).first()[0] == T0 + dt.timedelta(days=2)


def test_failed_gate_raises(spark, sf01, monkeypatch):
    monkeypatch.setattr(quality, "read_table", lambda s, r, t: read_table(s, r, t).withColumn("id", F.lit(None).cast("long")))
    with pytest.raises(QualityGateError):
        quality.quality_gate(spark, sf01)


def test_a_stopped_day_merge_loses_nothing(spark):
    path, schema = new_run_dir(spark, "days"), "k int, date date, v int"
    days = [dt.date(2024, 1, d) for d in (1, 2)]
    write_days(spark.createDataFrame([(1, days[0], 1), (2, days[0], 1), (3, days[1], 1)], schema), path)
    # What a write that was stopped leaves behind: rows, but no mark that they are complete.
    half = spark.createDataFrame([(1, days[0], 9)], schema)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("date").parquet(f"{path}/version=9")
    upsert_by_day(spark.createDataFrame([(1, days[0], 2)], schema), path, ["k", "date"])
    assert _rows(read_days(spark, path).select("k", "v")) == [(1, 2), (2, 1), (3, 1)]
