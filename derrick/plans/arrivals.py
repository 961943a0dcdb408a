"""How late rows reach the fact tables: how long a day's figures must stay open."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derrick.sources.schemas import TIME_COLUMNS
from derrick.sources.tables import read_table

TABLES = ("production", "telemetry", "pump_sensors", "pump_failures", "deliveries")
#: Rows whose ids differ in so many low bits only are ordered together.
BLOCK_BITS = 18


def lateness_of(facts: DataFrame, time_col: str) -> DataFrame:
    """How many rows of ``facts`` arrived how many days late: days_late, n_rows and the share of rows at most that late.

    Ids are serial in order of arrival. A row is late by the days between its own day and the latest day among all rows
    with lower ids. That latest day is carried from one block of ids to the next, so no task orders the whole table.
    """
    rows = facts.select(F.shiftright("id", BLOCK_BITS).alias("block"), "id", F.to_date(time_col).alias("day")).dropna()
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.max("day").alias("last")).select("block", F.max("last").over(earlier).alias("carried"))
    lower = Window.partitionBy("block").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    late = F.date_diff(F.greatest("carried", F.max("day").over(lower)), "day")
    days = rows.join(blocks, "block").select(F.greatest(F.coalesce(late, F.lit(0)), F.lit(0)).alias("days_late"))
    counts = days.groupBy("days_late").agg(F.count("*").alias("n_rows"))
    so_far = Window.orderBy("days_late").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumn("cum_share", F.sum("n_rows").over(so_far) / F.sum("n_rows").over(whole))


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """The lateness of every fact table that reports what has happened."""
    parts = [lateness_of(read_table(spark, root, t), TIME_COLUMNS[t]).select(F.lit(t).alias("table_name"), "*") for t in TABLES]
    return reduce(DataFrame.unionByName, parts)


def _lateness_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, days_late, count(*) AS n_rows,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cum_share
FROM (SELECT greatest(coalesce(max(day) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - day, 0), 0)::INT AS days_late
      FROM (SELECT id, {TIME_COLUMNS[table]}::DATE AS day FROM {table} WHERE {TIME_COLUMNS[table]} IS NOT NULL))
GROUP BY days_late
"""


ARRIVAL_LATENESS_SQL = "UNION ALL".join(_lateness_sql(t) for t in TABLES)
