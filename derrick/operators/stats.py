"""Statistics over groups: z-scores, correlations, box plots, grids, model metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from derrick.functions import bin_lower_edge, equal_width_bin
from derrick.operators.ordering import counted_quantiles, running_totals, value_counts


def group_zscore(
    df: DataFrame, by: str, cols: Sequence[str], prefix: str = "z_", among: Column | None = None
) -> DataFrame:
    """Add ``z_<col>`` = (value - group mean) / group population deviation.

    Mean and deviation are those of the rows where ``among`` holds, all rows by default.

    The moments are exact sums of the stored decimals, aggregated per group
    with map-side partial aggregation and joined back on the group key (one
    row per group), so no group's history has to meet in one task. z is NULL
    when the value or the key is NULL or the deviation is 0.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        if isinstance(df.schema[c].dataType, IntegralType):
            x = x.cast("decimal(10,0)")  # squares and products of 64-bit sums would overflow
        if among is not None:
            x = F.when(among, x)
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.sum(x).alias(f"_s{i}"),
            F.sum(x * x).alias(f"_q{i}"),
        ]
    moments = df.filter(F.col(by).isNotNull()).groupBy(by).agg(*aggs)
    stats = []
    for i, _ in enumerate(cols):
        n = F.col(f"_n{i}").cast("double")
        mean = F.try_divide(F.col(f"_s{i}").cast("double"), n)
        # n * sum(x^2) - sum(x)^2 is exact in decimal; one division at the end.
        spread = (F.col(f"_n{i}") * F.col(f"_q{i}") - F.col(f"_s{i}") * F.col(f"_s{i}")).cast("double")
        var = F.try_divide(spread, n * n)
        stats += [mean.alias(f"_m{i}"), F.sqrt(F.greatest(var, F.lit(0.0))).alias(f"_d{i}")]
    moments = moments.select(by, *stats)
    joined = df.join(moments, by, "left")
    zs = [
        F.when(F.col(f"_d{i}") > 0, F.try_divide(F.col(c).cast("double") - F.col(f"_m{i}"), F.col(f"_d{i}"))).alias(
            f"{prefix}{c}"
        )
        for i, c in enumerate(cols)
    ]
    return joined.select(*df.columns, *zs)


def zscore_flag(cols: Sequence[str], threshold: float = 3.0):
    """1 when any of the z columns exceeds ``threshold`` in magnitude; a NULL z never does."""
    cond = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.abs(F.col(c)) > F.lit(threshold), F.lit(False)) for c in cols],
    )
    return cond.cast("int")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``, diagonal included.

    Each pair uses the rows where both values are present. r is NULL with
    fewer than 2 such rows or when either column is constant on them. One
    aggregate pass computes every pair's co-moments.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xs, ys = F.when(both, x), F.when(both, y)
            aggs += [
                F.count(xs).alias(f"n_{i}_{j}"),
                F.regr_sxy(ys, xs).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(ys, xs).alias(f"sxx_{i}_{j}"),
                F.regr_syy(ys, xs).alias(f"syy_{i}_{j}"),
            ]
            pairs.append((i, j))
    m = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        n, sxy, sxx, syy = (F.col(f"{p}_{i}_{j}") for p in ("n", "sxy", "sxx", "syy"))
        r = F.when(
            (n >= 2) & (sxx > 0) & (syy > 0),
            F.when(F.lit(i == j), F.lit(1.0)).otherwise(F.try_divide(sxy, F.sqrt(sxx * syy))),
        )
        rows.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), r.alias("r")))
        if i != j:
            rows.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), r.alias("r")))
    return m.select(F.inline(F.array(*rows)))


def box_stats(
    df: DataFrame, by: Sequence[str], cols: Sequence[str], k: float = 1.5, column_name: str = "sensor"
) -> DataFrame:
    """The numbers behind a box plot, per group and column, over non-NULL values.

    n; q1, median, q3 (exact, interpolated); whisker_lo and whisker_hi, the
    furthest values within k x IQR of the quartiles; n_outliers, the values
    outside the whiskers. Everything is taken from the count of each distinct
    value, so a group's rows are read once and never meet in one task.
    """
    keys = [*by, column_name]
    counts = value_counts(df, cols, by, column_name).filter(F.col("value").isNotNull())
    quartiles = counted_quantiles(counts, [0.25, 0.5, 0.75], keys, ["q1", "median", "q3"])
    reach = F.lit(k) * (F.col("q3") - F.col("q1"))
    low, high = F.col("value") < F.col("q1") - reach, F.col("value") > F.col("q3") + reach
    return (
        counts.join(quartiles, keys)
        .groupBy(*keys)
        .agg(
            F.first("n_values").alias("n"),
            *[F.first(c).alias(c) for c in ("q1", "median", "q3")],
            F.min(F.when(~low, F.col("value"))).alias("whisker_lo"),
            F.max(F.when(~high, F.col("value"))).alias("whisker_hi"),
            F.coalesce(F.sum(F.when(low | high, F.col("_n"))), F.lit(0)).alias("n_outliers"),
        )
    )


def axis_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the minimum and maximum (as doubles) of each column: ``<c>_lo``, ``<c>_hi``."""
    return df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"{c}_lo") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"{c}_hi") for c in cols],
    )


def binned_grid(
    df: DataFrame, x: str, y: str, bins: int = 20, value: str | None = None, value_name: str = "avg_value"
) -> DataFrame:
    """Rows per equal-width cell of x against y, over rows where both are present.

    Each axis spans its minimum to maximum over those rows; the maximum goes
    to the last bin and a constant axis to bin 0. Columns: x_bin, y_bin, n,
    the mean of ``value`` when given, and the cells' lower edges x_lo, y_lo.
    The bounds are a one-row aggregate joined by broadcast.
    """
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    b = axis_bounds(rows, [x, y])
    # A single row: broadcasting it is always safe.
    d = rows.crossJoin(F.broadcast(b))
    d = d.withColumns(
        {
            "x_bin": equal_width_bin(F.col(x).cast("double"), F.col(f"{x}_lo"), F.col(f"{x}_hi"), bins),
            "y_bin": equal_width_bin(F.col(y).cast("double"), F.col(f"{y}_lo"), F.col(f"{y}_hi"), bins),
        }
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        aggs.append(F.try_divide(F.sum(F.col(value)).cast("double"), F.count(F.col(value)).cast("double")).alias(value_name))
    aggs += [F.first(c).alias(c) for c in (f"{x}_lo", f"{x}_hi", f"{y}_lo", f"{y}_hi")]
    g = d.groupBy("x_bin", "y_bin").agg(*aggs)
    out = [
        "x_bin",
        "y_bin",
        "n",
        *([value_name] if value is not None else []),
        bin_lower_edge(F.col("x_bin"), F.col(f"{x}_lo"), F.col(f"{x}_hi"), bins).alias("x_lo"),
        bin_lower_edge(F.col("y_bin"), F.col(f"{y}_lo"), F.col(f"{y}_hi"), bins).alias("y_lo"),
    ]
    return g.select(*out)


def regression_metrics(df: DataFrame, actual: str, predictions: Mapping[str, str]) -> DataFrame:
    """MAE, RMSE and R squared of each named prediction column, one row per name.

    R2 = 1 - SSE / SST; with a constant actual it is 1 when every error is 0,
    else 0. Columns: name, n_rows, MAE, RMSE, R2. One aggregate pass.
    """
    y = F.col(actual).cast("double")
    aggs = [F.count(F.lit(1)).alias("_n"), F.var_pop(y).alias("_var")]
    for i, p in enumerate(predictions.values()):
        e = y - F.col(p).cast("double")
        aggs += [F.avg(F.abs(e)).alias(f"_mae{i}"), F.avg(e * e).alias(f"_mse{i}")]
    m = df.agg(*aggs)
    rows = []
    for i, name in enumerate(predictions):
        mse = F.col(f"_mse{i}")
        r2 = F.when(F.col("_var") > 0, F.lit(1.0) - mse / F.col("_var")).otherwise(
            F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
        )
        rows.append(
            F.struct(
                F.lit(name).alias("name"),
                F.col("_n").cast("long").alias("n_rows"),
                F.col(f"_mae{i}").alias("MAE"),
                F.sqrt(mse).alias("RMSE"),
                r2.alias("R2"),
            )
        )
    return m.select(F.inline(F.array(*rows)))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row, ``auc``: P(score of a random positive > that of a random negative), ties half.

    Rows are reduced to (score, positives, negatives) per distinct score and
    ranked without a global sort; NULL when either class is absent.
    """
    per_score = (
        df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("_s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) != 1).alias("_neg"),
        )
    )
    ranked = running_totals(per_score, "_s", ["_neg"])
    m = ranked.agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg") * 0.5)).alias("_u"),
        F.sum("_pos").alias("_n1"),
        F.sum("_neg").alias("_n0"),
    )
    return m.select(
        F.when((F.col("_n1") > 0) & (F.col("_n0") > 0), F.col("_u") / (F.col("_n1") * F.col("_n0"))).alias("auc")
    )


def classification_report(df: DataFrame, label: str, predicted: str, score: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted F1, and AUC.

    Two classes, 0 and 1. Undefined ratios are 0. One row per metric:
    metric, value. ``auc`` is NULL without a score column or when a class is
    absent.
    """
    c = df.agg(
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    c = c.select(
        p0.alias("precision_0"), r0.alias("recall_0"), f1(p0, r0).alias("f1_0"), s0.alias("support_0"),
        p1.alias("precision_1"), r1.alias("recall_1"), f1(p1, r1).alias("f1_1"), s1.alias("support_1"),
        ratio(tp + tn, n).alias("accuracy"),
    )
    c = c.withColumns(
        {
            "macro_f1": (F.col("f1_0") + F.col("f1_1")) / 2,
            "weighted_f1": ratio(F.col("f1_0") * F.col("support_0") + F.col("f1_1") * F.col("support_1"),
                                 F.col("support_0") + F.col("support_1")),
        }
    )
    if score is not None:
        c = c.crossJoin(roc_auc(df, label, score))
    else:
        c = c.withColumn("auc", F.lit(None).cast("double"))
    names = ["precision_0", "recall_0", "f1_0", "support_0", "precision_1", "recall_1", "f1_1", "support_1",
             "accuracy", "macro_f1", "weighted_f1", "auc"]
    return c.select(
        F.stack(F.lit(len(names)), *[x for m in names for x in (F.lit(m), F.col(m).cast("double"))]).alias(
            "metric", "value"
        )
    )
