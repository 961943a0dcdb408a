"""Joins and calendars in time: look-ahead labels, time grids, gaps and previous events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from derrick.operators.ordering import join_on_keys


def _hours(n: int):
    return F.make_dt_interval(F.lit(0), F.lit(n), F.lit(0), F.lit(0))


def hour_number(time: Column) -> Column:
    """Whole hours from 1970 to ``time``, a timestamp without time zone, on a clock without daylight saving."""
    since = time.cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = since.cast("interval second").cast("decimal(20,6)")
    return F.floor(seconds / 3600).cast("long")


def hour_start(number: Column) -> Column:
    """The timestamp without time zone at which hour ``number`` begins."""
    hours = F.make_dt_interval(F.lit(0), number.cast("int"), F.lit(0), F.lit(0))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + hours


def label_within_horizon(
    readings: DataFrame,
    events: DataFrame,
    key: str = "pump_id",
    time_col: str = "ts",
    event_time: str = "fail_ts",
    horizon_hours: int = 48,
    label: str = "pre_failure",
) -> DataFrame:
    """Add ``label``: 1 when the same key has an event with event - horizon <= time <= event.

    Both ends count. Several covering events still give one row per reading;
    a reading with a NULL key or time gets 0, and events with a NULL key or
    time are ignored.

    Events are grouped by key and clock hour: each is listed under the at most ``horizon_hours + 1`` hours its window
    touches, and a reading is tested only against the distinct event times of its own hour. The join has one row per
    key and hour on the right, so it never repeats a reading, and no key's whole history meets in one task.
    """
    spread = (
        events.filter(F.col(key).isNotNull() & F.col(event_time).isNotNull())
        .select(
            F.col(key).alias("_ekey"),
            F.col(event_time).alias("_etime"),
            F.explode(
                F.sequence(hour_number(F.col(event_time)) - F.lit(horizon_hours), hour_number(F.col(event_time)))
            ).alias("_ehour"),
        )
        .groupBy("_ekey", "_ehour")
        .agg(F.collect_set("_etime").alias("_etimes"))
    )
    hour = hour_number(F.col(time_col))
    joined = readings.withColumn("_hour", hour).join(
        spread, (F.col(key) == F.col("_ekey")) & (F.col("_hour") == F.col("_ehour")), "left"
    )
    covered = F.exists("_etimes", lambda e: (e - _hours(horizon_hours) <= F.col(time_col)) & (F.col(time_col) <= e))
    return joined.select(*readings.columns, F.coalesce(covered, F.lit(False)).cast("int").alias(label))


def readings_before_events(
    readings: DataFrame,
    events: DataFrame,
    key: str = "pump_id",
    time_col: str = "ts",
    event_time: str = "fail_ts",
    horizon_hours: int = 48,
) -> DataFrame:
    """Each event with every reading of its key from event - horizon to event, both ends included.

    ``events`` may have more columns than key and time. Rows with a NULL key or time have no match. Both sides meet on
    key and clock hour, so a busy key is spread over as many groups as its history has hours.
    """
    last = hour_number(F.col(event_time))
    hours = F.explode(F.sequence(last - F.lit(horizon_hours), last)).alias("_hour")
    spread = events.filter(F.col(event_time).isNotNull()).select("*", hours)
    found = readings.withColumn("_hour", hour_number(F.col(time_col))).join(spread, [key, "_hour"])
    inside = (F.col(event_time) - _hours(horizon_hours) <= F.col(time_col)) & (F.col(time_col) <= F.col(event_time))
    return found.filter(inside).drop("_hour")


def time_grid(entities: DataFrame, start, end, step_hours: int = 24, time_name: str = "ts") -> DataFrame:
    """Every entity row crossed with the inclusive series start, start + step, ..., end.

    ``start`` and ``end`` are values or columns of ``entities``, dates included.
    """
    series = F.sequence(F.lit(start), F.lit(end), _hours(step_hours))
    return entities.select("*", F.explode(series).alias(time_name))


def hourly_coverage(df: DataFrame, key: str = "well_id", time_col: str = "ts") -> DataFrame:
    """Per key: first and last hour with a reading, expected and covered hours, missing hours
    and the longest run of consecutive missing hours.

    Readings are first reduced to distinct (key, hour) pairs, so a key's work is
    bounded by its time span, not by its reading rate.
    """
    hours = (
        df.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .select(key, hour_number(F.col(time_col)).alias("_hour"))
        .distinct()
    )
    following = F.lead("_hour").over(Window.partitionBy(key).orderBy("_hour"))
    gaps = hours.withColumn("_gap", F.coalesce(following - F.col("_hour") - 1, F.lit(0)))
    out = gaps.groupBy(key).agg(
        F.min("_hour").alias("_first"),
        F.max("_hour").alias("_last"),
        F.count(F.lit(1)).alias("hours_with_data"),
        F.max("_gap").alias("longest_gap"),
    )
    expected = F.col("_last") - F.col("_first") + 1
    return out.select(
        key,
        hour_start(F.col("_first")).alias("first_hour"),
        hour_start(F.col("_last")).alias("last_hour"),
        expected.alias("expected_hours"),
        "hours_with_data",
        (expected - F.col("hours_with_data")).alias("missing_hours"),
        "longest_gap",
    )


def with_previous_time(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    name: str = "prev_time",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the time of the row just before this one in its ``by`` group.

    Rows are ordered by ``(time_col, *tiebreak)``; the first row of a group
    gets NULL, and a row tied in time with an earlier one gets that same time.
    Rows with a NULL ``time_col`` get NULL and precede nobody. NULL keys form
    a group of their own.

    A window over a whole group would put a busy key's history in one task.
    Rows are cut by calendar day instead: within a day the previous row comes
    from a window over (group, day), and the first row of a day takes the last
    time of the group's latest earlier day, from a table of one row per group
    and day. A task holds at most one group's day.
    """
    by = list(by)
    timed = df.filter(F.col(time_col).isNotNull()).withColumn("_day", F.to_date(F.col(time_col)))
    days = timed.groupBy(*by, "_day").agg(F.max(time_col).alias("_day_last"))
    carry = days.select(
        *by, "_day", F.lag("_day_last").over(Window.partitionBy(*by).orderBy("_day")).alias("_carry")
    )
    within = Window.partitionBy(*by, "_day").orderBy(time_col, *tiebreak)
    out = join_on_keys(timed, carry, [*by, "_day"]).withColumn(
        name, F.coalesce(F.lag(time_col).over(within), F.col("_carry"))
    )
    untimed = df.filter(F.col(time_col).isNull()).withColumn(name, F.lit(None).cast(df.schema[time_col].dataType))
    return out.drop("_day", "_carry").unionByName(untimed)
