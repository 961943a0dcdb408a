"""Laws of the reports on changes, arrivals and repeated trips, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from derrick.plans import arrivals
from derrick.plans.snapshots import changes_between, update_snapshots, with_changes
from derrick.sources.lake import new_run_dir
from derrick.sources.tables import read_table

OLD = [(1, "a", None), (2, "b", 1), (3, None, None), (4, "d", 4), (5, "same ", 5)]
NEW = [(1, "a", None), (2, "b", 2), (3, "c", None), (5, "same", 5), (6, None, None)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_turn_the_old_snapshot_into_the_new(spark):
    old, new = (spark.createDataFrame(rows, "id long, name string, n int") for rows in (OLD, NEW))
    changes = changes_between(old, new, "id")
    assert {r["id"]: r["change"] for r in changes.collect()} == {2: "updated", 3: "updated", 4: "deleted", 5: "updated", 6: "inserted"}
    once = with_changes(old, changes, "id")
    assert _rows(once) == _rows(with_changes(once, changes, "id")) == _rows(new)
    assert changes_between(old, old, "id").isEmpty()
    swapped = {r["id"]: r["change"] for r in changes_between(new, old, "id").collect()}
    assert swapped == {2: "updated", 3: "updated", 4: "inserted", 5: "updated", 6: "deleted"}


def test_stored_snapshots_are_brought_up_to_date(spark, odd):
    rows = read_table(spark, odd, "deliveries")
    old, new = rows.filter("id % 5 <> 0"), rows.filter("id % 7 <> 0").withColumn("cost", F.when(F.col("id") % 3 > 0, F.col("cost")))
    found = update_snapshots(spark, {"deliveries": (old, new)}, new_run_dir(spark, "snapshots"))
    assert _rows(spark.table("snapshot_deliveries")) == _rows(new)
    assert found.count() == spark.table("changes_deliveries").count()


def test_lateness_does_not_depend_on_blocks(spark, monkeypatch):
    start = dt.date(2024, 1, 1)
    days = [0, 0, 2, 1, None, 5, 0, 5, 4, 9, 3, 9]
    rows = [(i, start + dt.timedelta(d) if d is not None else None) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "id long, at date").repartition(3)
    known = [d for d in days if d is not None]
    late = sorted(max([0, *(e - d for e in known[:i])]) for i, d in enumerate(known))
    expected = [(k, late.count(k), sum(x <= k for x in late) / len(late)) for k in sorted(set(late))]
    for bits in (1, 2, 20):
        monkeypatch.setattr(arrivals, "BLOCK_BITS", bits)
        assert _rows(arrivals.lateness_of(df, "at")) == expected
