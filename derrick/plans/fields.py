"""The monthly production report: fields, regions and the company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.functions import trimmed
from derrick.plans.performance import latest_by_id
from derrick.sources.releases import replace_mart
from derrick.sources.tables import read_table


def _place(name: str):
    return F.nullif(F.lower(trimmed(name)), F.lit("")).alias(name)


def monthly_report_of(wells: DataFrame, production: DataFrame) -> DataFrame:
    """Oil and gas per month for each field, each region and all wells, with share and change against the month before.

    A day's oil and gas are those of the latest report that has them. Names of fields and regions compare without case and
    outer white space; wells without one form a group of their own, whose name is NULL as in subtotals, so ``level`` tells
    them apart. Volumes are summed per well first, so the subtotals add up rows of wells, not of days.
    """
    days = latest_by_id(production, ["well_id", "prod_date"], ["oil_volume", "gas_volume"])
    months = days.groupBy("well_id", F.trunc("prod_date", "month").alias("month")).agg(
        F.sum("oil_volume").alias("oil"), F.sum("gas_volume").alias("gas")
    )
    placed = months.filter("oil IS NOT NULL OR gas IS NOT NULL").join(wells.select("well_id", _place("region"), _place("field")), "well_id")
    parts = [("field", ["region", "field"]), ("region", ["region"]), ("all", [])]
    levels = F.explode(
        F.array(*[F.struct(F.lit(name).alias("level"), *[(F.col(c) if c in cols else F.lit(None).cast("string")).alias(c) for c in ("region", "field")]) for name, cols in parts])
    )
    group = ["level", "region", "field"]
    sums = (
        placed.select("month", "oil", "gas", levels.alias("of"))
        .groupBy("month", *[F.col(f"of.{c}").alias(c) for c in group])
        .agg(F.count("oil").alias("n_wells"), F.sum("oil").alias("oil"), F.sum("gas").alias("gas"))
    )
    whole = sums.filter("level = 'all'").select("month", F.col("oil").alias("company"))
    before = sums.select(F.add_months("month", 1).alias("month"), *[F.col(c).alias(f"_{c}") for c in (*group, "oil")])
    same = F.col("now.month") == F.col("before.month")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = sums.alias("now").join(before.alias("before"), same, "left").select("now.*", "_oil").join(whole, "month")
    return joined.select(
        "month",
        *group,
        "n_wells",
        F.col("oil").cast("double").alias("total_oil"),
        F.col("gas").cast("double").alias("total_gas"),
        F.try_divide(F.col("oil").cast("double"), F.col("company").cast("double")).alias("oil_share"),
        (F.col("oil") - F.col("_oil")).cast("double").alias("oil_change"),
    )


def monthly_field_report(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Publish the monthly production report."""
    report = monthly_report_of(read_table(spark, root, "wells"), read_table(spark, root, "production"))
    return replace_mart(report, "mart_monthly_field_report", marts_root)


MONTHLY_FIELD_REPORT_SQL = r"""
WITH days AS (
    SELECT well_id, prod_date,
           arg_max(oil_volume, id) FILTER (WHERE oil_volume IS NOT NULL) AS oil,
           arg_max(gas_volume, id) FILTER (WHERE gas_volume IS NOT NULL) AS gas
    FROM production WHERE prod_date IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT d.*, date_trunc('month', prod_date)::DATE AS month,
           nullif(lower(regexp_replace(region, '^\s+|\s+$', '', 'g')), '') AS region,
           nullif(lower(regexp_replace(field, '^\s+|\s+$', '', 'g')), '') AS field
    FROM days d JOIN wells USING (well_id) WHERE oil IS NOT NULL OR gas IS NOT NULL
),
sums AS (
    SELECT month, 'field' AS level, region, field, count(DISTINCT well_id) FILTER (WHERE oil IS NOT NULL) AS n_wells,
           sum(oil)::DOUBLE AS total_oil, sum(gas)::DOUBLE AS total_gas FROM placed GROUP BY month, region, field
    UNION ALL
    SELECT month, 'region', region, NULL, count(DISTINCT well_id) FILTER (WHERE oil IS NOT NULL), sum(oil)::DOUBLE,
           sum(gas)::DOUBLE FROM placed GROUP BY month, region
    UNION ALL
    SELECT month, 'all', NULL, NULL, count(DISTINCT well_id) FILTER (WHERE oil IS NOT NULL), sum(oil)::DOUBLE,
           sum(gas)::DOUBLE FROM placed GROUP BY month
)
SELECT s.*, s.total_oil / nullif(a.total_oil, 0) AS oil_share, s.total_oil - b.total_oil AS oil_change
FROM sums s JOIN sums a ON a.level = 'all' AND a.month = s.month
LEFT JOIN sums b ON b.level = s.level AND b.region IS NOT DISTINCT FROM s.region AND b.field IS NOT DISTINCT FROM s.field
                AND b.month = (s.month - INTERVAL 1 MONTH)::DATE
"""
