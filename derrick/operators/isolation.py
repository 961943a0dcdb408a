"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

1. Sample: every tree needs psi = min(256, n) rows. Each row draws, by seeded
   hash, the trees it is offered to, with a probability that gives each tree
   about four times psi candidates, and each tree keeps the psi candidates
   with the smallest second hash. The table is never multiplied by the
   number of trees; the candidate set is about 4 x psi x trees rows. Of a
   table with more rows than that, one hash deals each row to one tree or none.
2. Grow: ``groupBy("tree").applyInPandas`` grows each tree on its sample to
   depth ceil(log2 psi), splitting on a random non-constant feature at a
   uniform point between its minimum and maximum.
3. Score: the node tables (at most trees x (2 psi - 1) rows, fixed by the
   parameters) go to the executors inside a vectorised pandas UDF, which
   walks one tree after the other over Arrow batches.
4. Flag: rows scoring strictly above the exact (1 - contamination)
   percentile of all scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from derrick.operators.selection import percentiles
from derrick.sources.lake import shared_work_dir

_NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def _grower(cols: Sequence[str], max_depth: int, seed: int):
    """The per-tree growing function; self-contained so executors need only NumPy and pandas."""
    cols = list(cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[cols].to_numpy(dtype=float)
        rows = []
        stack = [(0, np.arange(len(x)), 0)]
        next_id = 1
        while stack:
            node, idx, depth = stack.pop()
            sub = x[idx]
            if depth >= max_depth or len(idx) <= 1:
                rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
                continue
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if len(usable) == 0:
                rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
                continue
            q = int(rng.choice(usable))
            p = float(rng.uniform(lo[q], hi[q]))
            go_left = sub[:, q] < p
            left, right = next_id, next_id + 1
            next_id += 2
            rows.append((tree, node, q, p, left, right, len(idx), depth))
            stack.append((right, idx[~go_left], depth + 1))
            stack.append((left, idx[go_left], depth + 1))
        return pd.DataFrame(rows, columns=[f.name for f in _NODE_SCHEMA.fields])

    return grow


def _scorer(nodes: pd.DataFrame, trees: int, psi: int):
    """A pandas UDF scoring rows against the grown trees (node arrays captured by value)."""
    width = int(nodes["node"].max()) + 1
    feat = np.full((trees, width), -1, dtype=np.int64)
    thr = np.zeros((trees, width))
    left = np.zeros((trees, width), dtype=np.int64)
    right = np.zeros((trees, width), dtype=np.int64)
    leaf_len = np.zeros((trees, width))
    t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    feat[t, n] = nodes["feature"].to_numpy()
    thr[t, n] = nodes["threshold"].to_numpy()
    left[t, n] = np.maximum(nodes["left"].to_numpy(), 0)
    right[t, n] = np.maximum(nodes["right"].to_numpy(), 0)
    sizes = nodes["size"].to_numpy()

    def c_of(m):
        m = np.asarray(m, dtype=float)
        out = np.where(m > 2, 2.0 * (np.log(np.maximum(m - 1, 1)) + 0.5772156649) - 2.0 * (m - 1) / np.maximum(m, 1), 0.0)
        return np.where(m == 2, 1.0, out)

    leaf_len[t, n] = nodes["depth"].to_numpy() + c_of(sizes)
    max_depth = int(nodes["depth"].max())
    norm = float(c_of([psi])[0]) or 1.0
    # A leaf is its own child, so rows that reach it early stay there.
    leaf = feat < 0
    child = np.stack([np.where(leaf, np.arange(width), right), np.where(leaf, np.arange(width), left)], axis=2).reshape(trees, -1)
    column = np.maximum(feat, 0)

    def score(*series: pd.Series) -> pd.Series:
        n = len(series[0])
        x = np.concatenate([s.to_numpy(dtype=float) for s in series])
        here = np.arange(n)
        lengths = np.empty((n, trees))
        # One tree after the other: its nodes and the rows' places in it stay in the processor's cache.
        for tree in range(trees):
            start, limit, to = column[tree] * n, thr[tree], child[tree]
            at = np.zeros(n, dtype=np.int64)
            for _ in range(max_depth):
                at = to[2 * at + (x[start[at] + here] < limit[at])]
            lengths[:, tree] = leaf_len[tree][at]
        return pd.Series(np.power(2.0, -lengths.mean(axis=1) / norm))

    return score


def isolation_forest(
    df: DataFrame,
    cols: Sequence[str],
    key: str = "id",
    trees: int = 100,
    sample_size: int = 256,
    contamination: float = 0.05,
    seed: int = 42,
    oversample: float = 4.0,
) -> DataFrame:
    """Add ``iso_score`` and ``iso_anomaly`` to every row of ``df``.

    One model is fitted on, and scores, the rows with no NULL in ``cols``;
    other rows get a NULL score and flag 0. ``iso_anomaly`` is 1 when the
    score is strictly above the exact (1 - contamination) percentile of the
    scores. ``key`` must identify rows; it drives the seeded sampling.
    """
    return isolation_marker(df, cols, key, trees, sample_size, contamination, seed, oversample)(df)


def isolation_marker(
    df: DataFrame,
    cols: Sequence[str],
    key: str = "id",
    trees: int = 100,
    sample_size: int = 256,
    contamination: float = 0.05,
    seed: int = 42,
    oversample: float = 4.0,
) -> Callable[[DataFrame], DataFrame]:
    """Fit on and score the rows of ``df``, see :func:`isolation_forest`.

    The result adds the two columns to ``df``, or to a table with the same rows and more columns.
    """
    cols = list(cols)
    complete = df.filter(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    n = complete.count()
    if n == 0:
        return lambda rows: rows.withColumns({"iso_score": F.lit(None).cast("double"), "iso_anomaly": F.lit(0)})
    psi = min(sample_size, n)
    depth = max(1, math.ceil(math.log2(psi))) if psi > 1 else 0
    measures = [F.col(c).cast("double").alias(c) for c in cols]
    places = int(n / (oversample * psi))
    if places > trees:
        place = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(places))
        candidates = complete.filter(place < trees).select(key, *measures, place.cast("int").alias("tree"))
    else:
        p = min(1.0, oversample * psi / n)
        cut = int(p * 2**31)
        offered = F.filter(
            F.sequence(F.lit(0), F.lit(trees - 1)),
            lambda t: F.pmod(F.xxhash64(F.lit(seed), t, F.col(key)), F.lit(2**31)) < F.lit(cut) if p < 1.0 else F.lit(True),
        )
        candidates = complete.select(key, *measures, F.explode(offered).alias("tree"))
    w = Window.partitionBy("tree").orderBy(F.xxhash64(F.lit(seed + 1), F.col("tree"), F.col(key)), key)
    sample = candidates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r", key)
    # Trees are grown in parallel: an explicit count keeps adaptive execution
    # from merging the small sample into one task.
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    sample = sample.repartition(max(1, min(trees, cores)), "tree")
    nodes = sample.groupBy("tree").applyInPandas(_grower(cols, depth, seed), _NODE_SCHEMA).toPandas()
    score_fn = F.pandas_udf(_scorer(nodes, trees, psi), T.DoubleType())
    # The score is used twice, for its percentile and for the flag. Only it and the key are written to the shared
    # checkpoint folder, which keeps the UDF to one pass and cuts the lineage.
    shared_work_dir(spark)
    scores = complete.select(key, score_fn(*[F.col(c).cast("double") for c in cols]).alias("iso_score")).checkpoint(eager=True)
    _, _, (cut,) = percentiles(scores, "iso_score", [1.0 - contamination])

    def marked(rows: DataFrame) -> DataFrame:
        kept = [c for c in rows.columns if c != "iso_score"]
        scored = rows.select(kept).join(scores, key, "left").select(*kept, "iso_score")
        return scored.withColumn("iso_anomaly", F.coalesce((F.col("iso_score") > F.lit(cut.value)).cast("int"), F.lit(0)))

    return marked
