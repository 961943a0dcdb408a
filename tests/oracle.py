"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("wells", "production", "telemetry", "well_targets", "pump_sensors", "pump_failures", "deliveries")


def duck(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with the source tables of ``root`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, (date, datetime, str, int, bool)):
        return v
    return v


def normalise(rows, places: int = 6):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, root: str, sql: str, places: int = 6):
    """The Spark result equals the DuckDB result, columns by name, rows in any order."""
    expected, names = duck(root, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected)
    assert normalise(got, places) == normalise(expected, places)
