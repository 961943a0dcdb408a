"""Order statistics without a global sort.

Percentiles of groups are found by counting values by their leading bits.
Rank-based AUC, running shares and row positions need, for each row, how much
of its group lies before it in some order. A window ordered over a whole group
would pull the group into one task, so these operators cut each group into ``buckets`` value ranges first: the split points
come from an approximate quantile sketch (small, mergeable partial states),
each bucket is ordered on its own, and the bucket offsets (a table of groups x
buckets rows) are added back. The sketch only balances the work; the results
are exact whatever split points it returns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_grp"
_BUCKET = "_bucket"
_SPLITS = "_splits"
#: Into so many cells the values between two powers of two are counted to find a percentile.
CELLS = 1 << 6


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    # The helper columns are never NULL; plain equality lets a window on them reuse the join's shuffle.
    pairs = [(k, left[k], renamed[f"_rk_{k}"]) for k in keys]
    cond = reduce(lambda a, b: a & b, [x == y if k in (_GROUP, _BUCKET) else x.eqNullSafe(y) for k, x, y in pairs])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def default_buckets(df: DataFrame) -> int:
    """How many value ranges a group is cut into: as many as the cluster has shuffle partitions, two at least."""
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _smaller_splits(splits: Column, value: Column, most: int) -> Column:
    """How many of at most ``most`` ascending ``splits`` are smaller than ``value``, found by halving."""
    steps = [1 << k for k in reversed(range(most.bit_length()))]

    def further(found: Column, step: Column) -> Column:
        return F.when(F.get(splits, found + step - 1) < value, found + step).otherwise(found)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), further)


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    buckets: int | None = None,
    accuracy: int = 10_000,
    evenly: bool = False,
) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_total`` for each column ``c`` of ``sum_cols``.

    ``<c>_before`` sums ``c`` over the rows of the same ``by`` group that come
    earlier in ``(order_col, *tiebreak)`` order; ``<c>_total`` is the group sum.
    Rows with a NULL ``order_col`` are not ordered and must be removed first.
    Groups of any size take the same way: they are cut into ``buckets`` value
    ranges (:func:`default_buckets` unless given). ``evenly`` says that
    ``order_col`` is a 64-bit hash, whose ranges are known without a sketch.
    """
    by = list(by)
    keys = by or [_GROUP]
    d = df if by else df.withColumn(_GROUP, F.lit(0))
    if buckets is None:
        buckets = default_buckets(df)
    if evenly:
        d = d.withColumn(_BUCKET, F.shiftright((F.shiftright(order_col, 32) + F.lit(1 << 31)) * F.lit(buckets), 32))
    elif buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        splits = d.groupBy(*keys).agg(
            F.percentile_approx(F.col(order_col), probs, accuracy).alias(_SPLITS)
        )
        d = join_on_keys(d, splits, keys)
        d = d.withColumn(_BUCKET, _smaller_splits(F.col(_SPLITS), F.col(order_col), buckets - 1)).drop(_SPLITS)
    else:
        d = d.withColumn(_BUCKET, F.lit(0))

    sums = [F.sum(F.col(c)).alias(c) for c in sum_cols]
    per_bucket = d.groupBy(*keys, _BUCKET).agg(*sums)
    w_prev = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        _BUCKET,
        *sum_cols,
        *[F.coalesce(F.sum(c).over(w_prev), F.lit(0)).alias(f"{c}_before") for c in sum_cols],
        *[F.sum(c).over(w_all).alias(f"{c}_total") for c in sum_cols],
    )
    offsets = offsets.drop(*sum_cols).withColumnsRenamed({f"{c}_before": f"_off_{c}" for c in sum_cols})
    d = join_on_keys(d, offsets, [*keys, _BUCKET])
    w_in = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(order_col, *tiebreak)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.select(
        *[c for c in d.columns if not c.startswith("_off_")],
        *[
            (F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0))).alias(f"{c}_before")
            for c in sum_cols
        ],
    )
    d = d.drop(_BUCKET)
    return d if by else d.drop(_GROUP)


def _prob_name(p: float) -> str:
    return f"p{round(p * 100):02d}"


def value_counts(df: DataFrame, value_cols: Sequence[str], by: Sequence[str] = (), column_name: str = "column_name") -> DataFrame:
    """How often each value (a double, or NULL) occurs in each column, per group: by, column_name, value, _n."""
    stacked = F.stack(
        F.lit(len(value_cols)),
        *[x for c in value_cols for x in (F.lit(c), F.col(c).cast("double"))],
    ).alias(column_name, "value")
    return df.select(*by, stacked).groupBy(*by, column_name, "value").agg(F.count(F.lit(1)).alias("_n"))


def exact_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    column_name: str = "column_name",
) -> DataFrame:
    """Exact, linearly interpolated percentiles of several columns, per group.

    For each ``by`` group and each column of ``value_cols`` the result has one
    row: the group keys, ``column_name``, ``n_values`` (non-NULL values) and one
    double column per probability (named by ``names``, default ``p05`` style).
    The percentile at ``p`` interpolates between the order statistics at
    0-based positions ``floor((n-1)p)`` and ``ceil((n-1)p)`` of the ascending
    values, as NumPy's default method does. Groups whose column has no value
    get ``n_values`` 0 and NULL percentiles. Values are first reduced to
    distinct (value, count) pairs, which is small for fixed-scale sensors.
    """
    names = list(names) if names is not None else [_prob_name(p) for p in probs]
    counts = value_counts(df, value_cols, by, column_name)
    return counted_quantiles(counts, probs, [*by, column_name], names)


def leading_bits(value: Column) -> Column:
    """The sign, exponent and first bits of a double as one number; larger values never have a smaller one."""
    size = F.abs(value)
    exponent = F.floor(F.log2(size))
    bits = (exponent + 1100) * F.lit(8 * CELLS) + F.floor(size / F.pow(F.lit(2.0), exponent) * F.lit(CELLS))
    bits = F.when(size == 0, 0).when(size < F.lit(float("inf")), bits).otherwise(1 << 62)
    return F.when(value < 0, -bits).otherwise(bits)


def counted_quantiles(
    counts: DataFrame, probs: Sequence[float], keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """The percentiles of :func:`exact_quantiles` from the result of :func:`value_counts`, whose group columns are ``keys``.

    Values are dealt out by group and leading bits, once. Each such cell is counted and, if a wanted value lies in it, put in
    order where it is; only the sizes of the cells move again. The group columns and the bits are one struct, in which NULL
    equals NULL, so the join on it needs no other layout.
    """
    keys = list(keys)
    cell = F.struct(*keys, leading_bits(F.col("value")).alias(_BUCKET)).alias("_cell")
    placed = counts.select(cell, "value", "_n").repartition("_cell")
    group = [F.col("_cell")[k].alias(k) for k in keys]
    in_cell = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))), F.lit(0))
    whole = Window.partitionBy(*keys)
    smaller = whole.orderBy(F.col("_cell")[_BUCKET]).rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy("_cell").agg(in_cell.alias("_in")).select("*", *group).select(
        "_cell",
        "_in",
        F.coalesce(F.sum("_in").over(smaller), F.lit(0)).alias("_start"),
        F.sum("_in").over(whole).alias("n_values"),
    )
    positions = [(F.col("n_values") - 1).cast("double") * F.lit(float(p)) for p in probs]
    wanted = F.col("n_values") == 0  # keeps groups without values
    for pos in positions:
        wanted |= (F.ceil(pos) >= F.col("_start")) & (F.floor(pos) < F.col("_start") + F.col("_in"))
    near = placed.join(cells.filter(wanted).drop("_in"), "_cell")
    inside = Window.partitionBy("_cell").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_first")
    last = first + F.col("_n") - 1
    picks = []
    for i, pos in enumerate(positions):
        for side, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            picks.append(F.max(F.when((k >= first) & (k <= last), F.col("value"))).alias(f"_{side}{i}"))
    ranked = near.withColumn("_first", F.col("_start") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    found = ranked.select("*", *group).groupBy(*keys).agg(F.max("n_values").alias("n_values"), *picks)
    outs = []
    for i, (pos, name) in enumerate(zip(positions, names)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(name))
    return found.select(*keys, "n_values", *outs)


def approx_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    column_name: str = "column_name",
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles with a bounded rank error, from Spark's quantile sketch.

    Same shape as :func:`exact_quantiles`. Each value is an element of the
    column whose rank is within ``n / accuracy`` of the exact rank. Partial
    sketches are merged, so memory per group stays fixed however long the
    history.
    """
    by = list(by)
    names = list(names) if names is not None else [_prob_name(p) for p in probs]
    stacked = F.stack(
        F.lit(len(value_cols)),
        *[x for c in value_cols for x in (F.lit(c), F.col(c).cast("double"))],
    ).alias(column_name, "value")
    agg = (
        df.select(*by, stacked)
        .groupBy(*by, column_name)
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", list(probs), accuracy).alias("_q"),
        )
    )
    return agg.select(
        *by,
        column_name,
        "n_values",
        *[
            F.when(F.col("n_values") > 0, F.col("_q")[i]).alias(name)
            for i, name in enumerate(names)
        ],
    )


def seeded_hash(seed: int, key: str | Column) -> Column:
    """A 64-bit hash of ``(seed, key)``: the random draw behind splits and samples."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), k)


def hash_rank(
    df: DataFrame, key: str, seed: int, by: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Add ``hash_rank`` (1-based) and ``group_rows``: a seeded random order per group.

    Rows are ordered by ``seeded_hash(seed, key)`` and then by ``key``, so the
    order depends only on the seed and the key values, not on partitioning.
    """
    d = df.withColumn("_h", seeded_hash(seed, key)).withColumn("_one", F.lit(1))
    d = running_totals(d, "_h", ["_one"], by=by, tiebreak=[key], buckets=buckets, evenly=True)
    return (
        d.withColumn("hash_rank", F.col("_one_before") + 1)
        .withColumnRenamed("_one_total", "group_rows")
        .drop("_h", "_one", "_one_before")
    )


def ordered_position(
    df: DataFrame, order_col: str, by: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Add ``position``: 1-based place in ascending ``order_col`` order, NULLs last.

    Ties take consecutive positions in an unspecified order. Distinct values
    are ranked first, so only rows sharing one value are numbered together.
    """
    by = list(by)
    counts = df.groupBy(*by, order_col).agg(F.count(F.lit(1)).alias("_n"))
    nn = counts.filter(F.col(order_col).isNotNull())
    ranked = running_totals(nn, order_col, ["_n"], by=by, buckets=buckets)
    non_null = nn.groupBy(*by).agg(F.sum("_n").alias("_nn"))
    starts = ranked.select(*by, order_col, F.col("_n_before").alias("_start"))
    d = join_on_keys(df, starts, [*by, order_col], "left")
    if by:
        d = join_on_keys(d, non_null, by, "left")
    else:
        d = d.crossJoin(F.broadcast(non_null))
    start = F.when(F.col(order_col).isNull(), F.coalesce(F.col("_nn"), F.lit(0))).otherwise(F.col("_start"))
    w = Window.partitionBy(*by, order_col).orderBy(F.lit(0))
    return d.withColumn("position", start + F.row_number().over(w)).drop("_start", "_nn")


def quota_ceil(total: Column, share: float) -> Column:
    """ceil(total x share) as a long, computed exactly for decimal shares."""
    num = int(round(share * 1_000_000))
    return F.floor((total * F.lit(num) + F.lit(999_999)) / F.lit(1_000_000)).cast("long")


def largest_remainder_quotas(counts: dict, share: float) -> dict:
    """Per-class test quotas: ceil(share x n) in total, each within 1 of share x n_c.

    Every class first gets floor(share x n_c); the remaining places go to the
    classes with the largest fractional parts (ties by class value).
    """
    total = sum(counts.values())
    target = math.ceil(round(share * total, 9))
    quotas = {c: math.floor(round(share * n, 9)) for c, n in counts.items()}
    order = sorted(counts, key=lambda c: (-(share * counts[c] - quotas[c]), c))
    for c in order[: max(0, target - sum(quotas.values()))]:
        quotas[c] += 1
    return quotas
