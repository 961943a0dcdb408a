"""Datasets found by name: one switch for a whole run, and the last finished run after a stop."""

from __future__ import annotations

import datetime as dt
import threading
from datetime import timedelta

import pytest
from derrick.sources.lake import new_run_dir
from derrick.sources.releases import Release, current_path, publish_mart, read_mart, superseded_versions


def _numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n long")


def _named(spark, name):
    return sorted(r["n"] for r in spark.table(name).collect())


def test_datasets_change_together(spark):
    root = new_run_dir(spark, "releases")
    first = Release(spark, root)
    first.write(_numbers(spark, 1, 2), "together_a")
    first.write(_numbers(spark, 3), "together_b")
    assert not spark.catalog.tableExists("together_a")
    assert {tuple(r) for r in first.finish().collect()} == {("together_a", 2), ("together_b", 1)}
    held = spark.table("together_a")  # a reader that looked the name up before the next run

    second = Release(spark, root)
    second.write(_numbers(spark, 7), "together_a")
    second.write(_numbers(spark, 8, 9), "together_b")
    assert (_named(spark, "together_a"), _named(spark, "together_b")) == ([1, 2], [3])
    second.finish()
    assert (_named(spark, "together_a"), _named(spark, "together_b")) == ([7], [8, 9])
    assert sorted(r["n"] for r in held.collect()) == [1, 2]

    stopped = Release(spark, root)
    stopped.write(_numbers(spark, 100), "together_a")
    assert _named(spark, "together_a") == [r["n"] for r in read_mart(spark, root, "together_a").collect()] == [7]

    old = superseded_versions(spark, root, timedelta(0))
    assert sorted(path.split("/")[-2] for path in old) == ["together_a", "together_a", "together_b"]
    assert current_path(spark, root, "together_a") not in old
    assert superseded_versions(spark, root, timedelta(days=1)) == []


def test_a_name_may_move_to_another_root(spark):
    for value in (1, 2):
        root = new_run_dir(spark, "releases")
        publish_mart(_numbers(spark, value), root, "moving")
        assert _named(spark, "moving") == [value]
    with pytest.raises(ValueError, match="view"):
        publish_mart(_numbers(spark, 1), root, "no name")


def test_days_that_the_source_lost_stay(spark):
    root = new_run_dir(spark, "releases")
    day = dt.date(2024, 1, 1)
    for rows in ([(1, day), (2, day + timedelta(1)), (3, None)], [(4, day + timedelta(1))], []):
        release = Release(spark, root)
        back = release.write(spark.createDataFrame(rows, "n long, at date"), "by_day", "at")
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
        assert release.finish().first()["rows"] == len(rows)
    assert spark.table("by_day").columns == ["n", "at"]
    assert _named(spark, "by_day") == [1, 3, 4]


def test_an_empty_table_by_day_can_be_read(spark):
    release = Release(spark, new_run_dir(spark, "releases"))
    release.write(spark.createDataFrame([], "n long, at date"), "empty_by_day", "at")
    release.finish()
    assert (spark.table("empty_by_day").columns, _named(spark, "empty_by_day")) == (["n", "at"], [])
