"""Percentiles of each well's sensors, counted one sensor at a time."""

from __future__ import annotations

import re
from datetime import datetime

import numpy as np
import pytest

from derrick.plans.quality import telemetry_quantiles_by_well
from derrick.sources.lake import new_run_dir
from derrick.sources.schemas import SCHEMAS

SENSORS = ("pressure", "temperature", "power")


def test_each_task_counts_one_sensor(spark, capsys):
    # Made-up readings of two wells and of no well; the second well never sends power.
    readings = [(i, (1, 2, None)[i % 3], 80 + i % 7, 40 + i % 5, None if i % 3 == 1 else 300 + i) for i in range(40)]
    root = new_run_dir(spark, "source")
    rows = spark.createDataFrame(
        [(i, w, datetime(2024, 3, 1, i % 24), p, t, e) for i, w, p, t, e in readings],
        "id long, well_id long, ts timestamp_ntz, pressure int, temperature int, power int",
    )
    typed = [rows[f.name].cast(f.dataType) for f in SCHEMAS["telemetry"] if f.name in rows.columns]
    rows.select(typed).write.parquet(f"{root}/telemetry.parquet")

    found = telemetry_quantiles_by_well(spark, root)
    got = {(r["well_id"], r["sensor"]): r for r in found.collect()}
    assert set(got) == {(w, s) for w in (1, 2) for s in SENSORS}
    for (well, sensor), row in got.items():
        values = [r[2 + SENSORS.index(sensor)] for r in readings if r[1] == well]
        values = [v for v in values if v is not None]
        assert row["n_values"] == len(values)
        assert row["p95"] == (pytest.approx(float(np.percentile(values, 95))) if values else None)

    capsys.readouterr()
    found.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    scans = re.findall(r"ReadSchema: (.*)", final)
    assert len(scans) == len(SENSORS)  # each sensor is read and counted once
    assert all(sum(s in scan for s in SENSORS) == 1 for scan in scans)
