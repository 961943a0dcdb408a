"""Repeated reports, previous-event times and failure episodes on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime

import pandas as pd
import pytest
from derrick.operators.temporal import with_previous_time
from derrick.plans.performance import failure_episodes, latest_by_id, mtbf_of

T = datetime


def test_previous_time_matches_a_sorted_scan(spark):
    # Made-up events: two keys, a NULL key, a NULL time, ties and runs across midnight.
    rows = [
        (1, 10, T(2024, 3, 1, 23, 50)),
        (2, 10, T(2024, 3, 2, 0, 5)),
        (3, 10, T(2024, 3, 2, 0, 5)),
        (4, 10, T(2024, 3, 5, 12, 0)),
        (5, 10, None),
        (6, 20, T(2024, 3, 1, 1, 0)),
        (7, 20, T(2024, 3, 1, 0, 30)),
        (8, None, T(2024, 3, 1, 2, 0)),
        (9, None, T(2024, 3, 3, 2, 0)),
        (10, 10, T(2024, 3, 1, 8, 0)),
    ]
    df = spark.createDataFrame(rows, "id long, key long, ts timestamp_ntz")
    got = {r["id"]: r["prev_time"] for r in with_previous_time(df, ["key"], "ts", tiebreak=["id"]).collect()}

    pdf = pd.DataFrame(rows, columns=["id", "key", "ts"])
    timed = pdf[pdf["ts"].notna()].copy()
    timed["grp"] = timed["key"].fillna(-1)
    timed = timed.sort_values(["grp", "ts", "id"])
    timed["prev"] = timed.groupby("grp")["ts"].shift(1)
    expected = {int(i): (None if pd.isna(p) else p.to_pydatetime()) for i, p in zip(timed["id"], timed["prev"])}
    expected[5] = None
    assert len(got) == len(rows)
    assert got == expected


def test_latest_report_with_a_value_wins(spark):
    # Made-up re-sends: a correction, a later report with a missing value, a NULL key.
    rows = [
        (1, 7, date(2024, 1, 1), 10.0),
        (5, 7, date(2024, 1, 1), 12.0),
        (9, 7, date(2024, 1, 1), None),
        (2, 7, date(2024, 1, 2), None),
        (3, None, date(2024, 1, 2), 4.0),
    ]
    df = spark.createDataFrame(rows, "id long, well_id long, prod_date date, oil_volume double")
    got = {(r[0], r[1]): r[2] for r in latest_by_id(df, ["well_id", "prod_date"], ["oil_volume"]).collect()}
    assert got == {(7, date(2024, 1, 1)): 12.0, (7, date(2024, 1, 2)): None}


@pytest.fixture
def failure_log(spark):
    # Made-up failure log: a repeat chain across midnight, type spelling variants,
    # free text, a missing type, and entries without a pump or a time.
    rows = [
        (1, 7, T(2024, 3, 1, 23, 50, 0), "overheat"),
        (2, 7, T(2024, 3, 2, 0, 10, 0), " Overheat "),
        (3, 7, T(2024, 3, 2, 0, 35, 0), "OVERHEAT"),
        (4, 7, T(2024, 3, 2, 6, 35, 0), "overheat"),
        (5, 7, T(2024, 3, 4, 6, 35, 0), "overheat"),
        (6, 7, T(2024, 3, 4, 6, 35, 0), "overheat"),
        (7, 7, T(2024, 3, 2, 1, 0, 0), "bearing noise, checked"),
        (8, 7, T(2024, 3, 3, 1, 0, 0), None),
        (9, None, T(2024, 3, 3, 1, 0, 0), "vibration"),
        (10, 8, None, "vibration"),
        (11, 8, T(2024, 3, 9, 9, 0, 0), "  "),
    ]
    return spark.createDataFrame(rows, "id long, pump_id long, fail_ts timestamp_ntz, fail_type string")


def test_repeats_collapse_into_one_failure(failure_log):
    got = sorted(tuple(r) for r in failure_episodes(failure_log, repeat_minutes=30).collect())
    assert got == [
        (7, "other", T(2024, 3, 2, 1, 0), 1),
        (7, "overheat", T(2024, 3, 1, 23, 50), 3),
        (7, "overheat", T(2024, 3, 2, 6, 35), 1),
        (7, "overheat", T(2024, 3, 4, 6, 35), 2),
        (7, "unspecified", T(2024, 3, 3, 1, 0), 1),
        (8, "unspecified", T(2024, 3, 9, 9, 0), 1),
    ]


def test_hours_between_failures(failure_log):
    rows = {(r["pump_id"], r["fail_type"]): r for r in mtbf_of(failure_log).collect()}
    over = rows[(7, "overheat")]
    assert (over["failures"], over["log_entries"]) == (3, 6)
    assert over["first_failure"] == T(2024, 3, 1, 23, 50) and over["last_failure"] == T(2024, 3, 4, 6, 35)
    # Gaps: 6 h 45 min and 48 h.
    assert over["mean_hours_between"] == pytest.approx((6.75 + 48.0) / 2)
    assert over["median_hours_between"] == pytest.approx((6.75 + 48.0) / 2)
    single = rows[(7, "other")]
    assert single["failures"] == 1 and single["mean_hours_between"] is None and single["median_hours_between"] is None
    assert set(rows) == {(7, "overheat"), (7, "other"), (7, "unspecified"), (8, "unspecified")}
