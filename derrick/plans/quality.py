"""Data-quality reports over the seven source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derrick.operators.ordering import approx_quantiles, exact_quantiles
from derrick.operators.quality import (
    enforce_null_gate,
    grain_repeats as grain_repeats_of,
    iqr_outlier_counts,
    key_violations as key_violations_of,
    null_gate_report,
    null_profiles,
    table_shapes as table_shapes_of,
)
from derrick.operators.temporal import hourly_coverage
from derrick.sources.schemas import PRIMARY_KEYS, SOURCE_TABLES
from derrick.sources.tables import read_table, read_tables

GATE_TABLES = ("production", "telemetry", "deliveries")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share of every column of the seven tables."""
    return null_profiles(read_tables(spark, root))


def quality_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """The NULL gate's report: production, telemetry and deliveries, stopping at the first failure."""
    tables = {t: read_table(spark, root, t) for t in GATE_TABLES}
    return null_gate_report(tables).drop("_order", "_pos")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate's report of a run that may go on; a column over half NULL raises :class:`QualityGateError`."""
    run_quality_gate(spark, root)
    return quality_gate_report(spark, root)


def run_quality_gate(spark: SparkSession, root: str) -> list:
    """Evaluate the gate and raise :class:`QualityGateError` when a column is over half NULL."""
    tables = {t: read_table(spark, root, t) for t in GATE_TABLES}
    return enforce_null_gate(null_gate_report(tables))


def telemetry_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tukey outlier counts of raw pressure, temperature and power; a report only."""
    return iqr_outlier_counts(read_table(spark, root, "telemetry"), ["pressure", "temperature", "power"])


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and declared column counts of every source table."""
    return table_shapes_of(read_tables(spark, root))


_PARENTS = {"production": "well_id", "telemetry": "well_id", "well_targets": "well_id"}


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated primary keys and NULL or orphan foreign keys per table."""
    tables = read_tables(spark, root)
    parts = []
    for t in SOURCE_TABLES:
        fk = _PARENTS.get(t)
        parts.append(
            key_violations_of(
                tables[t], t, PRIMARY_KEYS[t], fk, tables["wells"] if fk else None, "well_id" if fk else None
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GRAINS = {
    "production": ("well_id", "prod_date"),
    "well_targets": ("well_id", "target_date"),
    "telemetry": ("well_id", "ts"),
    "pump_sensors": ("pump_id", "ts"),
    "pump_failures": ("pump_id", "fail_ts"),
}


def grain_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated entity-and-time keys in the five fact tables with such a grain."""
    parts = [grain_repeats_of(read_table(spark, root, t), t, g) for t, g in GRAINS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def telemetry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing hours per registered well between its first and last reading."""
    cov = hourly_coverage(read_table(spark, root, "telemetry"))
    wells = read_table(spark, root, "wells").select("well_id")
    return cov.join(wells, "well_id", "left_semi")


_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
_NAMES = ["p05", "p25", "p50", "p75", "p95"]
_SENSORS = ["pressure", "temperature", "power"]


def telemetry_quantiles_by_well(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-well percentiles of the three sensors over raw telemetry.

    Readings of one well seldom repeat a value, so a task that counts values keeps nearly one per reading and sensor in memory.
    Each sensor is counted on its own, which keeps a third of them at a time.
    """
    t = read_table(spark, root, "telemetry").filter(F.col("well_id").isNotNull())
    sensors = [exact_quantiles(t, [c], _PROBS, by=["well_id"], names=_NAMES, column_name="sensor") for c in _SENSORS]
    return reduce(DataFrame.unionByName, sensors)


def approx_telemetry_quantiles(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """Per-well percentiles from mergeable sketches, rank error at most n / accuracy."""
    t = read_table(spark, root, "telemetry").filter(F.col("well_id").isNotNull())
    return approx_quantiles(t, _SENSORS, _PROBS, by=["well_id"], names=_NAMES, column_name="sensor", accuracy=accuracy)


def _null_profile_sql() -> str:
    from derrick.sources.schemas import SCHEMAS

    parts = []
    for t, schema in SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                f"count(*) - count({f.name}) AS n_null FROM {t}"
            )
    body = "\nUNION ALL ".join(parts)
    return f"""
SELECT table_name, column_name, n_rows::BIGINT AS n_rows, n_null::BIGINT AS n_null,
       CASE WHEN n_rows > 0 THEN round_even(n_null * 100.0 / n_rows * 100, 0) / 100 END AS null_pct
FROM ({body})
"""


NULL_PROFILE_SQL = _null_profile_sql()

TELEMETRY_OUTLIER_COUNTS_SQL = """
WITH v AS (
  SELECT 'pressure' AS column_name, pressure::DOUBLE AS x FROM telemetry
  UNION ALL SELECT 'temperature', temperature::DOUBLE FROM telemetry
  UNION ALL SELECT 'power', power::DOUBLE FROM telemetry),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name),
b AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT b.column_name, b.q1, b.q3, b.lower, b.upper,
       count(*) FILTER (WHERE v.x < b.lower OR v.x > b.upper)::BIGINT AS n_outliers
FROM b JOIN v ON v.column_name = b.column_name
GROUP BY b.column_name, b.q1, b.q3, b.lower, b.upper
"""

TABLE_SHAPES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, {n}::INTEGER AS n_columns FROM {t}"
    for t, n in (
        ("wells", 5),
        ("production", 6),
        ("telemetry", 8),
        ("well_targets", 4),
        ("pump_sensors", 7),
        ("pump_failures", 4),
        ("deliveries", 9),
    )
)


def _key_violations_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        pk = PRIMARY_KEYS[t]
        fk = _PARENTS.get(t)
        orphans = (
            f"(SELECT count(*) FROM {t} c WHERE c.{fk} IS NOT NULL AND c.{fk} NOT IN (SELECT well_id FROM wells WHERE well_id IS NOT NULL))"
            if fk
            else "0"
        )
        nulls = f"(SELECT count(*) FROM {t} WHERE {fk} IS NULL)" if fk else "0"
        parts.append(
            f"SELECT '{t}' AS table_name, "
            f"(SELECT count(*) FROM {t} WHERE {pk} IS NULL)::BIGINT AS pk_nulls, "
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} WHERE {pk} IS NOT NULL GROUP BY {pk} HAVING count(*) > 1))::BIGINT AS pk_repeats, "
            f"{orphans}::BIGINT AS fk_orphans, {nulls}::BIGINT AS fk_nulls"
        )
    return "\nUNION ALL ".join(parts)


KEY_VIOLATIONS_SQL = _key_violations_sql()


def _grain_sql() -> str:
    parts = []
    for t, (a, b) in GRAINS.items():
        parts.append(
            f"""SELECT '{t}' AS table_name,
       count(*) FILTER (WHERE NOT nk)::BIGINT AS n_keys,
       count(*) FILTER (WHERE NOT nk AND n > 1)::BIGINT AS n_repeated_keys,
       coalesce(sum(n - 1) FILTER (WHERE NOT nk), 0)::BIGINT AS n_extra_rows,
       coalesce(sum(n) FILTER (WHERE nk), 0)::BIGINT AS n_null_keys
FROM (SELECT {a}, {b}, count(*) AS n, ({a} IS NULL OR {b} IS NULL) AS nk FROM {t} GROUP BY {a}, {b})"""
        )
    return "\nUNION ALL ".join(parts)


GRAIN_REPEATS_SQL = _grain_sql()

TELEMETRY_GAPS_SQL = """
WITH h AS (
  SELECT DISTINCT well_id, date_trunc('hour', ts) AS hr FROM telemetry
  WHERE well_id IS NOT NULL AND ts IS NOT NULL AND well_id IN (SELECT well_id FROM wells)),
g AS (SELECT well_id, hr, lead(hr) OVER (PARTITION BY well_id ORDER BY hr) AS nxt FROM h)
SELECT well_id, min(hr) AS first_hour, max(hr) AS last_hour,
       (date_diff('hour', min(hr), max(hr)) + 1)::BIGINT AS expected_hours,
       count(*)::BIGINT AS hours_with_data,
       (date_diff('hour', min(hr), max(hr)) + 1 - count(*))::BIGINT AS missing_hours,
       coalesce(max(date_diff('hour', hr, nxt) - 1), 0)::BIGINT AS longest_gap
FROM g GROUP BY well_id
"""

TELEMETRY_QUANTILES_BY_WELL_SQL = """
WITH v AS (
  SELECT well_id, 'pressure' AS sensor, pressure::DOUBLE AS x FROM telemetry WHERE well_id IS NOT NULL
  UNION ALL SELECT well_id, 'temperature', temperature::DOUBLE FROM telemetry WHERE well_id IS NOT NULL
  UNION ALL SELECT well_id, 'power', power::DOUBLE FROM telemetry WHERE well_id IS NOT NULL)
SELECT well_id, sensor, count(x)::BIGINT AS n_values,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95
FROM v GROUP BY well_id, sensor
"""


def _gate_sql() -> str:
    from derrick.sources.schemas import SCHEMAS

    parts = []
    for order, t in enumerate(GATE_TABLES):
        for f in SCHEMAS[t].fields:
            parts.append(
                f"SELECT {order} AS ord, '{t}' AS table_name, '{f.name}' AS column_name, "
                f"(count(*) - count({f.name}))::BIGINT AS n_null, count(*) AS n_rows FROM {t}"
            )
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH p AS (
  SELECT ord, table_name, column_name, n_null,
         CASE WHEN n_rows > 0 THEN round_even(n_null * 100.0 / n_rows * 100, 0) / 100 END AS null_pct
  FROM ({body})),
f AS (SELECT *, coalesce(null_pct > 50, false) AS failed FROM p),
first_fail AS (SELECT min(ord) FILTER (WHERE failed) AS ff FROM f)
SELECT table_name, column_name, n_null, null_pct, failed
FROM f, first_fail WHERE ff IS NULL OR ord <= ff
"""


QUALITY_GATE_SQL = _gate_sql()
