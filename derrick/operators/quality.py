"""Data-quality checks: NULL profiles, the NULL gate, outlier counts, key checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from derrick.functions import round_half_even
from derrick.operators.ordering import exact_quantiles


class QualityGateError(ValueError):
    """Raised when a table fails the NULL gate; carries the gate report rows."""

    def __init__(self, table: str, report: list):
        super().__init__(f"quality gate failed on table {table!r}: a column is more than half NULL")
        self.table = table
        self.report = report


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and percentage of every column, in one pass over ``df``.

    Columns: table_name, column_name, n_rows, n_null, null_pct (100 x n_null /
    n_rows, rounded half to even to 2 places; NULL for an empty table).
    Empty strings are values, not NULLs.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    long = counts.select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        F.stack(
            F.lit(len(cols)),
            *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"_null_{i}"), F.lit(i))],
        ).alias("column_name", "n_null", "_pos"),
    )
    pct = round_half_even(F.try_divide(F.col("n_null") * F.lit(100.0), F.col("n_rows")), 2)
    return long.select(
        "table_name", "column_name", "n_rows", "n_null", pct.alias("null_pct"), "_pos"
    )


def null_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`null_profile` of several tables, stacked."""
    return _union([null_profile(df, name) for name, df in tables.items()]).drop("_pos")


def null_gate_report(tables: Mapping[str, DataFrame], max_pct: float = 50.0) -> DataFrame:
    """The NULL gate's report over ``tables``, checked in their given order.

    One row per column: table_name, column_name, n_null, null_pct, failed
    (null_pct strictly above ``max_pct``). Checking stops at the first failing
    table, so tables after it have no rows. An empty table passes.
    """
    parts = []
    for order, (name, df) in enumerate(tables.items()):
        p = null_profile(df, name).withColumn("_order", F.lit(order))
        parts.append(p)
    rep = _union(parts).withColumn("failed", F.coalesce(F.col("null_pct") > F.lit(max_pct), F.lit(False)))
    first_fail = rep.agg(
        F.min(F.when(F.col("failed"), F.col("_order"))).alias("_first_fail")
    )
    # One row, so broadcasting it is always safe.
    rep = rep.crossJoin(F.broadcast(first_fail)).filter(
        F.col("_first_fail").isNull() | (F.col("_order") <= F.col("_first_fail"))
    )
    return rep.select("table_name", "column_name", "n_null", "null_pct", "failed", "_order", "_pos")


def enforce_null_gate(report: DataFrame) -> list:
    """Collect the gate report (one row per column) and raise if any row failed."""
    rows = report.orderBy("_order", "_pos").collect()
    failed = [r for r in rows if r["failed"]]
    if failed:
        raise QualityGateError(failed[0]["table_name"], rows)
    return rows


def iqr_outlier_counts(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Values more than ``k`` interquartile ranges outside the quartiles, per column.

    Columns: column_name, q1, q3, lower, upper, n_outliers. Quartiles are exact
    and interpolated; NULLs are never outliers; a column with no values has
    NULL bounds and 0 outliers. A report, not a filter.
    """
    q = exact_quantiles(df, cols, [0.25, 0.75], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select(
        "column_name",
        "q1",
        "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )
    # One row holding two bounds per requested column: its size is fixed by
    # the call, so broadcasting it is safe.
    wide = bounds.groupBy().pivot("column_name", list(cols)).agg(
        F.first("lower").alias("lo"), F.first("upper").alias("hi")
    )
    counted = df.select(*cols).crossJoin(F.broadcast(wide)).agg(
        *[
            F.count_if(
                (F.col(c).cast("double") < F.col(f"{c}_lo")) | (F.col(c).cast("double") > F.col(f"{c}_hi"))
            ).alias(c)
            for c in cols
        ]
    )
    n = counted.select(
        F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))]).alias(
            "column_name", "n_outliers"
        )
    )
    return bounds.join(n, "column_name").select(
        "column_name", "q1", "q3", "lower", "upper", "n_outliers"
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count (all rows) and declared column count of each table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
            )
            for name, df in tables.items()
        ]
    )


def key_violations(
    df: DataFrame,
    table_name: str,
    pk: str,
    fk: str | None = None,
    parent: DataFrame | None = None,
    parent_key: str | None = None,
) -> DataFrame:
    """NULL and repeated primary keys, and NULL or orphan foreign keys, of one table.

    pk_repeats counts every row whose non-NULL key occurs more than once.
    fk_orphans counts rows whose non-NULL foreign key is absent from the
    parent; a NULL foreign key is legal and counted as fk_nulls instead.
    """
    per_key = df.groupBy(pk).agg(F.count(F.lit(1)).alias("_n"))
    pk_stats = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(pk).isNull(), F.col("_n"))), F.lit(0)).alias("pk_nulls"),
        F.coalesce(
            F.sum(F.when(F.col(pk).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)
        ).alias("pk_repeats"),
    )
    if fk is None:
        fk_stats = df.sparkSession.range(1).select(
            F.lit(0).cast("long").alias("fk_orphans"), F.lit(0).cast("long").alias("fk_nulls")
        )
    else:
        keys = parent.select(F.col(parent_key).alias(fk))
        orphans = (
            df.select(fk)
            .filter(F.col(fk).isNotNull())
            .join(keys, fk, "left_anti")
            .agg(F.count(F.lit(1)).alias("fk_orphans"))
        )
        nulls = df.agg(F.count_if(F.col(fk).isNull()).alias("fk_nulls"))
        fk_stats = orphans.crossJoin(nulls)
    return pk_stats.crossJoin(fk_stats).select(
        F.lit(table_name).alias("table_name"),
        F.col("pk_nulls").cast("long").alias("pk_nulls"),
        F.col("pk_repeats").cast("long").alias("pk_repeats"),
        F.col("fk_orphans").cast("long").alias("fk_orphans"),
        F.col("fk_nulls").cast("long").alias("fk_nulls"),
    )


def grain_repeats(df: DataFrame, table_name: str, grain: Sequence[str]) -> DataFrame:
    """How often the entity-and-time grain repeats in a table.

    Columns: table_name, n_keys (distinct grain values among rows with no NULL
    in the grain), n_repeated_keys (those held by more than one row),
    n_extra_rows (rows beyond the first per key), n_null_keys (rows with a
    NULL in the grain).
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in grain])
    per_key = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.count_if(~F.col("_null")).alias("n_keys"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("n_repeated_keys"),
        F.coalesce(F.sum(F.when(~F.col("_null"), F.col("_n") - 1)), F.lit(0)).alias("n_extra_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("n_null_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.col(c).cast("long").alias(c) for c in ("n_keys", "n_repeated_keys", "n_extra_rows", "n_null_keys")],
    )
