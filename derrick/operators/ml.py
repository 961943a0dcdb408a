"""Model helpers: seeded splits, indicator features and least squares.

Splits are exact in size and depend only on the seed and the row keys, never
on partitioning. Least squares is solved from one distributed pass of
centered cross-products.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from derrick.operators.ordering import largest_remainder_quotas, seeded_hash
from derrick.operators.selection import smallest_of


def random_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42, flag: str = "is_test") -> DataFrame:
    """Add ``flag``: exactly ceil(test_share x n) rows are test, chosen by a seeded hash of ``key``.

    The hash value that so many rows don't exceed is found by counting, and each row is compared with it; no row is moved.
    The choice depends on the seed and the key values alone, so input order, partitioning and cluster size do not change it.
    """
    return smallest_of(df, seeded_hash(seed, key), lambda counts: largest_remainder_quotas(counts, test_share))(df, flag)


def stratified_split(
    df: DataFrame, key: str, label: str, test_share: float = 0.25, seed: int = 42, flag: str = "is_test"
) -> DataFrame:
    """A seeded split that keeps each class's share of test rows, see :func:`stratified_marker`."""
    return stratified_marker(df, key, label, test_share, seed)(df, flag)


def stratified_marker(
    df: DataFrame, key: str, label: str, test_share: float = 0.25, seed: int = 42
) -> Callable[[DataFrame, str], DataFrame]:
    """Choose the test rows of ``df``; the result adds a flag for them to ``df`` or a wider table with the same rows.

    ceil(share x n) rows are test in total; each class gets floor(share x n_c)
    plus one of the remaining places by largest remainder, so its count is
    within 1 of share x n_c. Rows are compared with one hash value per class.
    """
    return smallest_of(
        df, seeded_hash(seed, key), lambda counts: largest_remainder_quotas(counts, test_share), by=F.col(label)
    )


def indicator_rows(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """The ones of a drop-first one-hot encoding, as (key, feature) rows.

    Levels are the distinct non-NULL values of each column as stored, ordered
    by code point; the first is dropped. Every other value v of column c gives
    a row (key, 'c_v'). NULL and the dropped level give no row. The dropped
    level is a one-row aggregate, so no list of levels is gathered.
    """
    firsts = df.agg(*[F.min(F.col(c)).alias(f"_first_{c}") for c in cols])
    # One row: safe to broadcast.
    d = df.select(key, *cols).crossJoin(F.broadcast(firsts))
    parts = [
        d.filter(F.col(c).isNotNull() & (F.col(c) != F.col(f"_first_{c}"))).select(
            key, F.concat(F.lit(f"{c}_"), F.col(c)).alias("feature")
        )
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class LinearFit:
    """Least-squares coefficients with an intercept."""

    features: list[str]
    intercept: float | None
    coefficients: list[float | None]
    n_rows: int

    def predict(self) -> Column:
        """The fitted prediction as a column expression."""
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(f).cast("double")
        return expr


def least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Ordinary least squares with an intercept and no regularisation.

    Two distributed passes: the means, then the centered cross-products (a
    (k+1) x (k+1) table of sums, whatever the row count). The driver solves
    the small system; when it is singular, the coefficients with least
    Euclidean norm are returned, as a pseudo-inverse gives.
    """
    cols = [*features, label]
    means_row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    n = int(means_row["_n"])
    if n == 0:
        return LinearFit(list(features), None, [None] * len(features), 0)
    mu = {c: float(means_row[c]) for c in cols}
    centered = {c: F.col(c).cast("double") - F.lit(mu[c]) for c in cols}
    prods = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            prods.append(F.sum(centered[a] * centered[b]).alias(f"{a}|{b}"))
    row = df.agg(*prods).first()
    k = len(features)
    m = np.zeros((k + 1, k + 1))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i:], start=i):
            m[i, j] = m[j, i] = float(row[f"{a}|{b}"])
    sxx, sxy = m[:k, :k], m[:k, k]
    beta = np.linalg.pinv(sxx, rcond=1e-12, hermitian=True) @ sxy
    intercept = mu[label] - float(np.dot(beta, [mu[f] for f in features]))
    return LinearFit(list(features), intercept, [float(b) for b in beta], n)


def assemble(df: DataFrame, features: Sequence[str], output: str = "features", missing: str = "error") -> DataFrame:
    """Add a dense feature vector of ``features`` (doubles); with ``missing`` "keep", NULLs become NaN."""
    d = df.withColumns({f"_f_{c}": F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=output, handleInvalid=missing).transform(d).drop(
        *[f"_f_{c}" for c in features]
    )


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over one partition per core of the cluster (or per shuffle partition, if more).

    Fitting a model costs CPU per row, not bytes. Inputs that are small on disk
    arrive in a few partitions (a single file, or shuffles that adaptive
    execution merged by size), which would leave every pass to a few cores. Adaptive execution keeps an explicit partition
    count as given, and the count grows with the cluster.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def balanced_weights(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Add ``weight`` = n / (classes x n_class): each class weighs the same in total."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, k = sum(counts.values()), len(counts)
    w = F.lit(None).cast("double")
    for c, n_c in counts.items():
        w = F.when(F.col(label) == F.lit(c), F.lit(total / (k * n_c))).otherwise(w)
    return df.withColumn(weight, w)


def positive_probability(pred: DataFrame, name: str = "proba") -> DataFrame:
    """Add the predicted probability of class 1 from MLlib's probability vector."""
    return pred.withColumn(name, vector_to_array(F.col("probability"))[1])
