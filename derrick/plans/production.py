"""Production analytics: daily field totals, well KPIs, production with telemetry.

Facts are aggregated per well before any join, so a well's production and
telemetry rows never multiply each other (the fan-out variant reproduces the
original nightly numbers on purpose, from the same per-well aggregates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from derrick.functions import exact_mean, exact_sum, round_half_even, sum_or_zero
from derrick.operators.cleaning import TrimStep
from derrick.operators.stats import binned_grid, correlation_matrix
from derrick.plans.telemetry import (
    clean_for_analysis,
    clean_for_lake,
    daily_aggregates,
    downtime_pct,
)
from derrick.sources.lake import new_run_dir, write_snapshot
from derrick.sources.releases import replace_mart
from derrick.sources.tables import read_table


def daily_production(production: DataFrame) -> DataFrame:
    """Per prod_date (the NULL date included): summed oil and gas, mean water cut. Not rounded."""
    return production.groupBy("prod_date").agg(
        exact_sum("oil_volume").alias("total_oil"),
        exact_sum("gas_volume").alias("total_gas"),
        exact_mean("water_cut").alias("avg_water_cut"),
    )


def mart_daily_production(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Daily field totals over all production rows."""
    return replace_mart(daily_production(read_table(spark, root, "production")), "mart_daily_production", marts_root)


MART_DAILY_PRODUCTION_SQL = """
SELECT prod_date,
       sum(oil_volume)::DOUBLE AS total_oil,
       sum(gas_volume)::DOUBLE AS total_gas,
       sum(water_cut)::DOUBLE / count(water_cut) AS avg_water_cut
FROM production
GROUP BY prod_date
"""


def _production_per_well(production: DataFrame, zero_total: bool) -> DataFrame:
    total = sum_or_zero("oil_volume") if zero_total else exact_sum("oil_volume")
    return (
        production.filter(F.col("well_id").isNotNull())
        .groupBy("well_id")
        .agg(exact_mean("oil_volume").alias("avg_oil"), total.alias("total_oil"), F.count(F.lit(1)).alias("_p_rows"))
    )


def well_kpi_all(wells: DataFrame, production: DataFrame, telemetry: DataFrame, fanout: bool = False) -> DataFrame:
    """Nightly KPI for every registered well, from production and raw telemetry.

    Each fact is aggregated per well on its own, then left-joined to the
    register, so wells without facts keep NULL measures. With ``fanout`` the
    three totals are multiplied as the original many-to-many join on well
    multiplies them: oil by the well's telemetry row count, runtime and
    downtime by its production row count (each at least 1).
    """
    prod = _production_per_well(production, zero_total=False)
    tele = (
        telemetry.filter(F.col("well_id").isNotNull())
        .groupBy("well_id")
        .agg(
            exact_mean("pressure").alias("avg_pressure"),
            exact_mean("temperature").alias("avg_temperature"),
            exact_sum("downtime").alias("total_downtime"),
            exact_sum("pump_runtime").alias("total_runtime"),
            F.count(F.lit(1)).alias("_t_rows"),
        )
    )
    j = wells.select("well_id", "well_name", "field", "region").join(prod, "well_id", "left").join(tele, "well_id", "left")
    if fanout:
        p_mult = F.greatest(F.coalesce(F.col("_p_rows"), F.lit(0)), F.lit(1)).cast("double")
        t_mult = F.greatest(F.coalesce(F.col("_t_rows"), F.lit(0)), F.lit(1)).cast("double")
        j = j.withColumns(
            {
                "total_oil": F.col("total_oil") * t_mult,
                "total_downtime": F.col("total_downtime") * p_mult,
                "total_runtime": F.col("total_runtime") * p_mult,
            }
        )
    return j.select(
        "well_id",
        "well_name",
        "field",
        "region",
        "avg_oil",
        "total_oil",
        "avg_pressure",
        "avg_temperature",
        "total_downtime",
        "total_runtime",
        round_half_even(downtime_pct(), 2).alias("downtime_pct"),
    )


def mart_well_kpi_all(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Nightly well KPI, each fact aggregated on its own."""
    kpi = well_kpi_all(*(read_table(spark, root, t) for t in ("wells", "production", "telemetry")))
    return replace_mart(kpi, "mart_well_kpi_all", marts_root)


def mart_well_kpi_all_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Nightly well KPI with the original's multiplied totals."""
    return well_kpi_all(*(read_table(spark, root, t) for t in ("wells", "production", "telemetry")), fanout=True)


_WELL_KPI_ALL_CTES = """
WITH p AS (
  SELECT well_id, sum(oil_volume)::DOUBLE / count(oil_volume) AS avg_oil,
         sum(oil_volume)::DOUBLE AS total_oil, count(*) AS p_rows
  FROM production WHERE well_id IS NOT NULL GROUP BY well_id),
t AS (
  SELECT well_id, sum(pressure)::DOUBLE / count(pressure) AS avg_pressure,
         sum(temperature)::DOUBLE / count(temperature) AS avg_temperature,
         sum(downtime)::DOUBLE AS total_downtime, sum(pump_runtime)::DOUBLE AS total_runtime,
         count(*) AS t_rows
  FROM telemetry WHERE well_id IS NOT NULL GROUP BY well_id),
j AS (
  SELECT w.well_id, w.well_name, w.field, w.region, p.avg_oil, p.total_oil, p.p_rows,
         t.avg_pressure, t.avg_temperature, t.total_downtime, t.total_runtime, t.t_rows
  FROM wells w LEFT JOIN p ON w.well_id = p.well_id LEFT JOIN t ON w.well_id = t.well_id)
"""

_DOWNTIME_PCT_SQL = (
    "round_even(CASE WHEN total_runtime + total_downtime <> 0 "
    "THEN total_downtime * 100.0 / (total_runtime + total_downtime) END * 100, 0) / 100"
)

MART_WELL_KPI_ALL_SQL = (
    _WELL_KPI_ALL_CTES
    + f"""
SELECT well_id, well_name, field, region, avg_oil, total_oil, avg_pressure, avg_temperature,
       total_downtime, total_runtime, {_DOWNTIME_PCT_SQL} AS downtime_pct
FROM j
"""
)

MART_WELL_KPI_ALL_FANOUT_SQL = (
    _WELL_KPI_ALL_CTES
    + f"""
SELECT well_id, well_name, field, region, avg_oil,
       total_oil * greatest(coalesce(t_rows, 0), 1) AS total_oil,
       avg_pressure, avg_temperature,
       total_downtime * greatest(coalesce(p_rows, 0), 1) AS total_downtime,
       total_runtime * greatest(coalesce(p_rows, 0), 1) AS total_runtime,
       {_DOWNTIME_PCT_SQL} AS downtime_pct
FROM j
"""
)


def well_kpi(wells: DataFrame, production: DataFrame, cleaned_telemetry: DataFrame) -> DataFrame:
    """Analysts' well KPI: cleaned telemetry and production per well, inner-joined to the register.

    All measures are rounded half to even to 2 places, each from its unrounded value.
    """
    tele = (
        cleaned_telemetry.filter(F.col("well_id").isNotNull())
        .groupBy("well_id")
        .agg(
            exact_mean("pressure").alias("avg_pressure"),
            exact_mean("temperature").alias("avg_temperature"),
            exact_mean("power").alias("avg_power"),
            sum_or_zero("pump_runtime").alias("total_runtime"),
            sum_or_zero("downtime").alias("total_downtime"),
        )
        .withColumn("downtime_pct", downtime_pct())
    )
    prod = _production_per_well(production, zero_total=True).drop("_p_rows")
    measures = [
        "avg_pressure",
        "avg_temperature",
        "avg_power",
        "total_runtime",
        "total_downtime",
        "downtime_pct",
        "avg_oil",
        "total_oil",
    ]
    j = tele.join(prod, "well_id").join(wells, "well_id")
    return j.select(
        "well_id",
        *[round_half_even(m, 2).alias(m) for m in measures],
        "well_name",
        "field",
        "region",
        "start_date",
    )


def _analysis_inputs(spark: SparkSession, root: str):
    cleaned, _ = clean_for_analysis(read_table(spark, root, "telemetry"))
    return cleaned


def mart_well_kpi(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Analysts' well KPI over cleaned telemetry."""
    kpi = well_kpi(read_table(spark, root, "wells"), read_table(spark, root, "production"), _analysis_inputs(spark, root))
    return replace_mart(kpi, "mart_well_kpi", marts_root)


def production_telemetry(production: DataFrame, cleaned_telemetry: DataFrame) -> DataFrame:
    """Production rows inner-joined to the same well-day's means of cleaned telemetry."""
    daily = daily_aggregates(cleaned_telemetry).select("well_id", "date", "avg_pressure", "avg_temperature", "avg_power")
    cond = (production["well_id"] == daily["well_id"]) & (production["prod_date"] == daily["date"])
    return production.join(daily, cond, "inner").select(
        production["*"], daily["date"], daily["avg_pressure"], daily["avg_temperature"], daily["avg_power"]
    )


def mart_production_telemetry(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Production with cleaned daily telemetry; matched rows only."""
    rows = production_telemetry(read_table(spark, root, "production"), _analysis_inputs(spark, root))
    return replace_mart(rows, "mart_production_telemetry", marts_root)


CORRELATED_COLUMNS = ("oil_volume", "avg_pressure", "avg_temperature", "avg_power")


def production_telemetry_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of oil volume and the three daily telemetry means."""
    return correlation_matrix(mart_production_telemetry(spark, root), CORRELATED_COLUMNS)


def best_worst(kpi: DataFrame, by: str, k: int, first: str, last: str, first_desc: bool, cols) -> DataFrame:
    """The first ``k`` and last ``k`` rows of ``kpi`` ordered by ``by``, NULLs after all values.

    Each list is a distributed top-k (``orderBy`` then ``limit``); ranks are
    numbered on the k rows that remain.
    """
    asc, desc = F.col(by).asc_nulls_last(), F.col(by).desc_nulls_last()
    if first_desc:
        head_order, tail_order = desc, asc
    else:
        head_order = asc
        # "Last k" of an ascending order with NULLs last: NULLs first, then the largest values.
        tail_order = F.col(by).desc_nulls_first()

    def ranked(order, name):
        top = kpi.orderBy(order).limit(k)
        w = Window.partitionBy(F.lit(name)).orderBy(order)
        return top.select(F.lit(name).alias("list"), F.row_number().over(w).cast("int").alias("rank"), *cols)

    return ranked(head_order, first).unionByName(ranked(tail_order, last))


def best_worst_wells(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top and bottom ``k`` wells by rounded average oil."""
    return best_worst_of(mart_well_kpi(spark, root), k)


def best_worst_of(kpi: DataFrame, k: int = 3) -> DataFrame:
    """Top and bottom ``k`` rows of a well KPI table by avg_oil, NULLs last in both lists."""
    # The bottom list orders ascending with NULLs last, as the top list does descending.
    asc = F.col("avg_oil").asc_nulls_last()
    desc = F.col("avg_oil").desc_nulls_last()
    cols = ["well_id", "well_name", "avg_oil", "downtime_pct"]

    def ranked(order, name):
        top = kpi.orderBy(order, "well_id").limit(k)
        w = Window.partitionBy(F.lit(name)).orderBy(order, "well_id")
        return top.select(F.lit(name).alias("list"), F.row_number().over(w).cast("int").alias("rank"), *cols)

    return ranked(desc, "top").unionByName(ranked(asc, "bottom"))


def pressure_oil_grid(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Cells of daily pressure and of daily temperature against oil volume."""
    pt = mart_production_telemetry(spark, root)
    parts = [
        binned_grid(pt, x, "oil_volume", bins).select(F.lit(x).alias("x_name"), "x_bin", "y_bin", "n", "x_lo", "y_lo")
        for x in ("avg_pressure", "avg_temperature")
    ]
    return parts[0].unionByName(parts[1])


def trim_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by each step of the analysts' telemetry cleaning, with the bounds used."""
    telemetry = read_table(spark, root, "telemetry")
    _, steps = clean_for_analysis(telemetry, count_rows=True)
    return trim_report_of(telemetry, steps)


def trim_report_of(telemetry: DataFrame, steps: list[TrimStep]) -> DataFrame:
    """The report on a cleaning of ``telemetry`` whose ``steps`` counted their rows."""
    rows = [(0, "drop_missing", telemetry.count(), steps[0].rows_in, None, None)]
    rows += [(i, s.column, s.rows_in, s.rows_out, s.lower, s.upper) for i, s in enumerate(steps, start=1)]
    df = telemetry.sparkSession.createDataFrame(
        rows, "step int, name string, rows_in bigint, rows_out bigint, lower double, upper double"
    )
    return df.select(
        "step", "name", "rows_in", (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"), "rows_out", "lower", "upper"
    )


def telemetry_daily_lake(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Cleaned daily telemetry per well, as the lake stores it."""
    cleaned, _ = clean_for_lake(read_table(spark, root, "telemetry"))
    return _landed(daily_aggregates(cleaned, with_ratio=True), "telemetry_daily", lake_root)


def _landed(df: DataFrame, name: str, lake_root: str | None) -> DataFrame:
    """Write ``df`` as the lake dataset ``name`` and read it back."""
    path = f"{lake_root or new_run_dir(df.sparkSession, 'lake')}/{name}"
    write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def approx_trim_telemetry_daily(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily telemetry with sketch-based trim bounds, plus surviving readings per day."""
    cleaned, _ = clean_for_lake(read_table(spark, root, "telemetry"), approximate=True, accuracy=10_000)
    return daily_aggregates(cleaned, with_ratio=True, with_count=True)


def production_with_daily(production: DataFrame, daily: DataFrame) -> DataFrame:
    """Every production row with the same well-day's daily telemetry; NULLs when none."""
    d = daily.select(
        F.col("well_id").alias("_well_id"),
        "date",
        "avg_pressure",
        "avg_temperature",
        "avg_power",
        "total_runtime",
        "total_downtime",
        "downtime_ratio",
    )
    cond = (production["well_id"] == d["_well_id"]) & (production["prod_date"] == d["date"])
    return production.join(d, cond, "left").drop("_well_id")


def mart_production_lake(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Production rows with the cleaned daily telemetry of the lake."""
    daily = telemetry_daily_lake(spark, root, lake_root)
    return _landed(production_with_daily(read_table(spark, root, "production"), daily), "mart_production", lake_root)


# Sequential trims in SQL: each pass takes its bounds from the previous pass's rows.
_LAKE_TRIM_SQL = """
WITH t0 AS (SELECT * FROM telemetry WHERE pressure IS NOT NULL AND temperature IS NOT NULL),
b1 AS (SELECT quantile_cont(pressure::DOUBLE, 0.05) AS lo, quantile_cont(pressure::DOUBLE, 0.95) AS hi FROM t0),
t1 AS (SELECT t0.* FROM t0, b1 WHERE pressure::DOUBLE >= lo AND pressure::DOUBLE <= hi),
b2 AS (SELECT quantile_cont(temperature::DOUBLE, 0.05) AS lo, quantile_cont(temperature::DOUBLE, 0.95) AS hi FROM t1),
t2 AS (SELECT t1.* FROM t1, b2 WHERE temperature::DOUBLE >= lo AND temperature::DOUBLE <= hi),
b3 AS (SELECT quantile_cont(power::DOUBLE, 0.05) AS lo, quantile_cont(power::DOUBLE, 0.95) AS hi FROM t2),
t3 AS (SELECT t2.* FROM t2, b3 WHERE power::DOUBLE >= lo AND power::DOUBLE <= hi),
daily AS (
  SELECT well_id, CAST(ts AS DATE) AS date,
         sum(pressure)::DOUBLE / count(pressure) AS avg_pressure,
         sum(temperature)::DOUBLE / count(temperature) AS avg_temperature,
         sum(power)::DOUBLE / count(power) AS avg_power,
         coalesce(sum(pump_runtime)::DOUBLE, 0) AS total_runtime,
         coalesce(sum(downtime)::DOUBLE, 0) AS total_downtime
  FROM t3 WHERE well_id IS NOT NULL AND ts IS NOT NULL GROUP BY well_id, CAST(ts AS DATE)),
lake AS (
  SELECT *, total_downtime / (total_runtime + total_downtime + 0.000001) AS downtime_ratio FROM daily)
"""

TELEMETRY_DAILY_LAKE_SQL = _LAKE_TRIM_SQL + "SELECT * FROM lake"

MART_PRODUCTION_LAKE_SQL = (
    _LAKE_TRIM_SQL
    + """
SELECT p.id, p.well_id, p.prod_date, p.oil_volume, p.gas_volume, p.water_cut,
       l.date, l.avg_pressure, l.avg_temperature, l.avg_power, l.total_runtime, l.total_downtime, l.downtime_ratio
FROM production p LEFT JOIN lake l ON p.well_id = l.well_id AND p.prod_date = l.date
"""
)

_ANALYSIS_TRIM_SQL = """
WITH t0 AS (SELECT * FROM telemetry WHERE pressure IS NOT NULL AND temperature IS NOT NULL AND power IS NOT NULL),
b1 AS (SELECT quantile_cont(pressure::DOUBLE, 0.05) AS lo, quantile_cont(pressure::DOUBLE, 0.95) AS hi FROM t0),
t1 AS (SELECT t0.* FROM t0, b1 WHERE pressure::DOUBLE >= lo AND pressure::DOUBLE <= hi),
b2 AS (SELECT quantile_cont(temperature::DOUBLE, 0.05) AS lo, quantile_cont(temperature::DOUBLE, 0.95) AS hi FROM t1),
t2 AS (SELECT t1.* FROM t1, b2 WHERE temperature::DOUBLE >= lo AND temperature::DOUBLE <= hi),
b3 AS (SELECT quantile_cont(power::DOUBLE, 0.05) AS lo, quantile_cont(power::DOUBLE, 0.95) AS hi FROM t2),
t3 AS (SELECT t2.* FROM t2, b3 WHERE power::DOUBLE >= lo AND power::DOUBLE <= hi),
daily AS (
  SELECT well_id, CAST(ts AS DATE) AS date,
         sum(pressure)::DOUBLE / count(pressure) AS avg_pressure,
         sum(temperature)::DOUBLE / count(temperature) AS avg_temperature,
         sum(power)::DOUBLE / count(power) AS avg_power
  FROM t3 WHERE well_id IS NOT NULL AND ts IS NOT NULL GROUP BY well_id, CAST(ts AS DATE)),
pt AS (
  SELECT p.*, d.date, d.avg_pressure, d.avg_temperature, d.avg_power
  FROM production p JOIN daily d ON p.well_id = d.well_id AND p.prod_date = d.date)
"""

MART_PRODUCTION_TELEMETRY_SQL = _ANALYSIS_TRIM_SQL + "SELECT * FROM pt"

TRIM_REPORT_SQL = (
    _ANALYSIS_TRIM_SQL
    + """
SELECT 0 AS step, 'drop_missing' AS name, (SELECT count(*) FROM telemetry) AS rows_in,
       (SELECT count(*) FROM telemetry) - (SELECT count(*) FROM t0) AS rows_removed,
       (SELECT count(*) FROM t0) AS rows_out, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper
UNION ALL SELECT 1, 'pressure', (SELECT count(*) FROM t0), (SELECT count(*) FROM t0) - (SELECT count(*) FROM t1),
       (SELECT count(*) FROM t1), lo, hi FROM b1
UNION ALL SELECT 2, 'temperature', (SELECT count(*) FROM t1), (SELECT count(*) FROM t1) - (SELECT count(*) FROM t2),
       (SELECT count(*) FROM t2), lo, hi FROM b2
UNION ALL SELECT 3, 'power', (SELECT count(*) FROM t2), (SELECT count(*) FROM t2) - (SELECT count(*) FROM t3),
       (SELECT count(*) FROM t3), lo, hi FROM b3
"""
)

_WELL_KPI_CTES = (
    _ANALYSIS_TRIM_SQL
    + """,
tk AS (
  SELECT well_id, sum(pressure)::DOUBLE / count(pressure) AS avg_pressure,
         sum(temperature)::DOUBLE / count(temperature) AS avg_temperature,
         sum(power)::DOUBLE / count(power) AS avg_power,
         coalesce(sum(pump_runtime)::DOUBLE, 0) AS total_runtime,
         coalesce(sum(downtime)::DOUBLE, 0) AS total_downtime
  FROM t3 WHERE well_id IS NOT NULL GROUP BY well_id),
pk AS (
  SELECT well_id, sum(oil_volume)::DOUBLE / count(oil_volume) AS avg_oil,
         coalesce(sum(oil_volume)::DOUBLE, 0) AS total_oil
  FROM production WHERE well_id IS NOT NULL GROUP BY well_id),
kpi AS (
  SELECT tk.well_id,
         round_even(tk.avg_pressure * 100, 0) / 100 AS avg_pressure,
         round_even(tk.avg_temperature * 100, 0) / 100 AS avg_temperature,
         round_even(tk.avg_power * 100, 0) / 100 AS avg_power,
         round_even(tk.total_runtime * 100, 0) / 100 AS total_runtime,
         round_even(tk.total_downtime * 100, 0) / 100 AS total_downtime,
         round_even(CASE WHEN tk.total_runtime + tk.total_downtime <> 0
              THEN tk.total_downtime * 100.0 / (tk.total_runtime + tk.total_downtime) END * 100, 0) / 100 AS downtime_pct,
         round_even(pk.avg_oil * 100, 0) / 100 AS avg_oil,
         round_even(pk.total_oil * 100, 0) / 100 AS total_oil,
         w.well_name, w.field, w.region, w.start_date
  FROM tk JOIN pk ON tk.well_id = pk.well_id JOIN wells w ON tk.well_id = w.well_id)
"""
)

MART_WELL_KPI_SQL = _WELL_KPI_CTES + "SELECT * FROM kpi"

# Rows per day folder of a raw snapshot, in SQL.
RAW_SNAPSHOT_SQL = "\nUNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, CAST({c} AS DATE) AS date, count(*)::BIGINT AS rows FROM {t} GROUP BY CAST({c} AS DATE)"
        for t, c in (
            ("production", "prod_date"),
            ("telemetry", "ts"),
            ("well_targets", "target_date"),
            ("pump_sensors", "ts"),
            ("pump_failures", "fail_ts"),
            ("deliveries", "delivery_date"),
        )
    ]
    + ["SELECT 'wells' AS table_name, NULL::DATE AS date, count(*)::BIGINT AS rows FROM wells"]
)

# The six fact tables' day folders, without the unpartitioned register.
INCREMENTAL_INGEST_SQL = RAW_SNAPSHOT_SQL.rsplit("\nUNION ALL ", 1)[0]

PRODUCTION_TELEMETRY_CORRELATION_SQL = (
    _ANALYSIS_TRIM_SQL
    + """,
cols AS (SELECT * FROM (VALUES ('oil_volume', 0), ('avg_pressure', 1), ('avg_temperature', 2), ('avg_power', 3)) AS c(name, pos)),
v AS (SELECT [oil_volume::DOUBLE, avg_pressure, avg_temperature, avg_power] AS x FROM pt),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, a.pos AS i, b.pos AS j FROM cols a, cols b),
m AS (
  SELECT col_a, col_b, i, j,
         count(*) FILTER (WHERE x[i + 1] IS NOT NULL AND x[j + 1] IS NOT NULL) AS n,
         regr_sxy(x[j + 1], x[i + 1]) AS sxy, regr_sxx(x[j + 1], x[i + 1]) AS sxx, regr_syy(x[j + 1], x[i + 1]) AS syy
  FROM pairs, v GROUP BY col_a, col_b, i, j)
SELECT col_a, col_b,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN CASE WHEN i = j THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS r
FROM m
"""
)

PRESSURE_OIL_GRID_SQL = (
    _ANALYSIS_TRIM_SQL
    + """,
r AS (
  SELECT 'avg_pressure' AS x_name, avg_pressure AS x, oil_volume::DOUBLE AS y FROM pt
  WHERE avg_pressure IS NOT NULL AND oil_volume IS NOT NULL
  UNION ALL
  SELECT 'avg_temperature', avg_temperature, oil_volume::DOUBLE FROM pt
  WHERE avg_temperature IS NOT NULL AND oil_volume IS NOT NULL),
b AS (SELECT x_name, min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM r GROUP BY x_name),
c AS (SELECT r.x_name,
             CASE WHEN xh > xl THEN least(floor((x - xl) / (xh - xl) * 20), 19) ELSE 0 END::INTEGER AS x_bin,
             CASE WHEN yh > yl THEN least(floor((y - yl) / (yh - yl) * 20), 19) ELSE 0 END::INTEGER AS y_bin,
             xl, xh, yl, yh FROM r JOIN b ON r.x_name = b.x_name)
SELECT x_name, x_bin, y_bin, count(*)::BIGINT AS n,
       any_value(xl) + x_bin * (any_value(xh) - any_value(xl)) / 20.0 AS x_lo,
       any_value(yl) + y_bin * (any_value(yh) - any_value(yl)) / 20.0 AS y_lo
FROM c GROUP BY x_name, x_bin, y_bin
"""
)
