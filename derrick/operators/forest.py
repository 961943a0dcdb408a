"""Random forests grown by counting.

Rows are first turned into small whole numbers: a measure into one of :data:`BINS` ranges with about as many rows each, a
text into the number of its level. Rows that are alike in all of them and in the label become one row with a count. All
trees then grow together, one level a pass: each task walks its rows down the trees and adds up label and weight per node
and bin, and the sums of a tree meet where its splits are chosen. What is sent and kept depends on the trees and bins, not on
the number of rows. A row's place in a bootstrap sample is drawn again in each pass from the same seed, so nothing is kept
per row and tree.

A text column is split by its indicators, one level against all others. Its most frequent levels are counted like bins. The
rows of every other level are in one task, which compares these levels itself, so thousands of levels cost no more than few.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from derrick.sources.lake import shared_work_dir

BINS = 32
#: So many levels of the column with most levels are counted everywhere; of the others, each is counted in one task.
FREQUENT = 32
#: Up to so many different rows of bins, a forest grown on more rows than that predicts each once and looks the rest up.
KNOWN = 1 << 20
_CHUNK = 1 << 16
_SUMS_BYTES = 1 << 27
_END = 1 << 40
_SUMS = "tree int, sums binary, best binary"
_SPLITS = "tree int, node int, column int, low long, high long, gain double, weight double, total double, right_weight double, right_total double"


def frequent_levels(df: DataFrame, column: str) -> list[str]:
    """The levels of ``column`` that have an indicator, most frequent first: all but the first by code point."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).collect()
    first = min((r[column] for r in counts), default=None)
    return [r[column] for r in sorted(counts, key=lambda r: (-r["n"], r[column])) if r[column] != first]


def _right_sides(rules: np.ndarray, size: int, feature: int, first: int) -> np.ndarray:
    """For every code of a column, the nodes of one or more levels that send it right, as bits from ``first`` on.

    The last entry belongs to codes without an indicator, which always go left.
    """
    column, low, high = rules
    own = np.flatnonzero((column == feature) & (low < size - 1))
    changes = np.zeros(size, dtype=np.int64)
    bits = np.int64(1) << (own + first)
    np.bitwise_xor.at(changes, low[own] + 1, bits)
    np.bitwise_xor.at(changes, np.minimum(high[own] + 1, size - 1), bits)
    return np.bitwise_xor.accumulate(changes)


def _walk(x: np.ndarray, rules: Sequence[np.ndarray]) -> np.ndarray:
    """The node that each row reaches in one tree; ``rules`` has column, low and high of every node, level by level.

    What the nodes of the first six levels decide for a row fits into one number, and so does what the seventh level's
    decide. It is looked up once per column, so that a level costs a shift and not a search for the node's rule.
    """
    n = x.shape[1]
    at = np.ones(n, dtype=np.int64)  # the first node is 1 and the children of k are 2k and 2k + 1
    sizes = x.max(axis=1, initial=0) + 2
    for levels, first in ((rules[:6], 1), (rules[6:7], 0)):
        if levels:
            nodes = np.concatenate(levels, axis=1)
            right = np.zeros(n, dtype=np.int64)
            for feature in np.unique(nodes[0]):
                right |= _right_sides(nodes, sizes[feature], feature, first)[x[feature]]
            for _ in levels:
                side = right >> (at & 63)
                side &= 1
                at <<= 1
                at |= side
    at -= 1 << min(len(rules), 7)
    flat, here = x.reshape(-1), np.arange(n)
    for column, low, high in rules[7:]:
        v = flat[(column * n)[at] + here]
        at = 2 * at + ((v > low[at]) & (v <= high[at]))
    return at


def _gain(weight, total, all_weight, all_total):
    """By how much a split lowers the squared error, given the sums of one side and of the node."""
    rest = all_weight - weight
    least = 1e-9 * all_weight
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = weight * rest / all_weight * (total / weight - (all_total - total) / rest) ** 2
    return np.where((weight > least) & (rest > least) & (gain > 1e-10 * all_weight), gain, 0.0)


def _chunks(batches: Iterable[pd.DataFrame], wide: str | None) -> Iterator[pd.DataFrame]:
    """The rows in larger frames. Rows come ordered by ``wide``, and those of a rare level stay in one frame."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= _CHUNK:
            rows = pd.concat(held, ignore_index=True)
            last = rows[wide].iloc[-1] if wide else 0
            end = int(rows[wide].searchsorted(last)) if last >= FREQUENT else len(rows)
            if end:
                yield rows[:end]
            held, n = [rows[end:]], len(rows) - end if end else 0
    rows = pd.concat(held, ignore_index=True) if held else []
    if len(rows):
        yield rows


def _drawn(rng: np.random.Generator, counts: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """How often each row is in a bootstrap sample: Poisson numbers with the rows' counts as means."""
    out = _ONCE[rng.integers(0, len(_ONCE), len(counts), dtype=np.uint16)]
    out[repeated] = rng.poisson(counts[repeated])
    return out


def _poisson_table(size: int = 1 << 16) -> np.ndarray:
    """Poisson numbers of mean 1, each as often as its probability says."""
    share = np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)])
    return np.searchsorted(np.cumsum(share), (np.arange(size) + 0.5) / size).astype(float)


_ONCE = _poisson_table()


def _looked_up(predictions: np.ndarray, sizes: Sequence[int]):
    """A function of the coded columns that finds each row's prediction by its codes, the last column's changing fastest."""

    @F.pandas_udf(T.DoubleType())
    def look_up(*columns: pd.Series) -> pd.Series:
        spot = np.zeros(len(columns[0]), dtype=np.int64)
        for codes, size in zip(columns, sizes):
            # A missing measure has a code of its own; its row gets no prediction.
            spot = spot * size + np.clip(codes.fillna(0).to_numpy(dtype=np.int64), 0, size - 1)
        return pd.Series(predictions[spot])

    return look_up


@dataclass
class Forest:
    """A forest of regression trees on measures (``cuts``) and on indicators of texts (``levels``).

    For labels 0 and 1 a prediction is the probability of 1.
    """

    cuts: Mapping[str, list[float]]
    levels: Mapping[str, list[str]]
    rules: list[np.ndarray] = field(default_factory=list)
    values: np.ndarray | None = None
    importances: dict[str, float] = field(default_factory=dict)
    n_rows: int = 0

    @property
    def codes(self) -> list[str]:
        return [f"_x{i}" for i in range(len(self.cuts) + len(self.levels))]

    def coded(self, df: DataFrame) -> DataFrame:
        """Add the whole number of every column."""
        names = iter(self.codes)
        for (column, cuts), name in zip(self.cuts.items(), names):
            df = df.withColumn(name, F.col(column).cast("double") if cuts else F.lit(0))
            if cuts:
                ends = [-math.inf, *cuts, math.inf]
                bins = Bucketizer(splits=ends, inputCol=name, outputCol="_bin", handleInvalid="keep").transform(df)
                df = bins.withColumn(name, F.col("_bin").cast("int")).drop("_bin")
        for (column, levels), name in zip(self.levels.items(), names):
            # The levels came through the driver, so they can be broadcast.
            table = df.sparkSession.createDataFrame(list(zip(levels, range(len(levels)))), f"_level string, {name} int")
            df = df.join(F.broadcast(table), F.col(column) == F.col("_level"), "left").drop("_level")
            df = df.withColumn(name, F.coalesce(name, F.lit(len(levels))))
        return df

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the mean of the trees' predictions; rows with a missing measure get NULL."""
        sizes = [len(c) + 1 for c in self.cuts.values()] + [len(v) + 1 for v in self.levels.values()]
        if math.prod(sizes) <= min(KNOWN, self.n_rows):
            predict = _looked_up(self._all_predictions(df.sparkSession, sizes), sizes)
        else:
            predict = self._predict()
        known = F.lit(True)
        for column in self.cuts:
            known &= F.col(column).isNotNull()
        scored = self.coded(df).withColumn(output, predict(*self.codes))
        return scored.withColumn(output, F.when(known, F.col(output))).drop(*self.codes)

    def _predict(self):
        """A function of the coded columns that walks each row down every tree."""
        rules, values = self.rules, self.values

        @F.pandas_udf(T.DoubleType())
        def predict(*columns: pd.Series) -> pd.Series:
            x = np.array([c.fillna(0).to_numpy(dtype=np.int64) for c in columns])
            total = np.zeros(x.shape[1])
            for tree, leaves in enumerate(values):
                total += leaves[_walk(x, [r[:, tree] for r in rules])]
            return pd.Series(np.clip(total / len(values), values.min(), values.max()))

        return predict

    def _all_predictions(self, spark: SparkSession, sizes: Sequence[int]) -> np.ndarray:
        """The prediction of every row of codes, in the order of :func:`_looked_up`; at most :data:`KNOWN`."""
        spot, codes = F.col("id"), []
        for size in reversed(sizes):
            codes.insert(0, F.pmod(spot, F.lit(size)).cast("int"))
            spot = F.floor(spot / size)
        found = spark.range(math.prod(sizes)).select("id", self._predict()(*codes).alias("p")).toArrow()
        out = np.empty(math.prod(sizes))
        out[found["id"].to_numpy()] = found["p"].to_numpy()
        return out


def _counter(seed: int, trees: range, rules: list[np.ndarray], sizes: list[int], codes: list[str], wide: int | None, totals):
    """Adds up weight and label of a task's rows per tree, node and bin, and finds the best of the levels that only it has."""
    nodes, edges = 1 << len(rules), np.cumsum([0, *sizes])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        sums = np.zeros((len(trees), 2, nodes, edges[-1]))
        best = np.zeros((len(trees), 4, nodes))
        for number, rows in enumerate(_chunks(batches, None if wide is None else codes[wide])):
            x = np.ascontiguousarray(rows[codes].to_numpy(dtype=np.int64).T)
            counts, weight, label = (rows[c].to_numpy(dtype=float) for c in ("_n", "_w", "_y"))
            dense = [np.where((x[i] >= 0) & (x[i] < size), x[i], size - 1) for i, size in enumerate(sizes)]
            repeated = np.flatnonzero(counts > 1)
            if totals is not None:
                rare = slice(int(x[wide].searchsorted(FREQUENT)), None)
                own, level = np.unique(x[wide][rare], return_inverse=True)
                level *= nodes
            for i, tree in enumerate(trees):
                w = _drawn(np.random.default_rng([seed, tree, part, number]), counts, repeated) * weight
                wy = w * label
                at = _walk(x, [r[:, tree] for r in rules])
                for f, size in enumerate(sizes):
                    key = at * size + dense[f]
                    for k, v in enumerate((w, wy)):
                        sums[i, k, :, edges[f] : edges[f + 1]] += np.bincount(key, v, nodes * size).reshape(nodes, size)
                if totals is not None and len(own):
                    # Rows are in the order of their levels, so those of a level add to neighbouring sums.
                    key = level + at[rare]
                    lw, ly = (np.bincount(key, v[rare], nodes * len(own)).reshape(-1, nodes).T for v in (w, wy))
                    gain = _gain(lw, ly, *totals[:, tree, :, None])
                    top = (np.arange(nodes), gain.argmax(axis=1))
                    found = np.array([gain[top], own[top[1]], lw[top], ly[top]])
                    best[i] = np.where(found[0] > best[i, 0], found, best[i])
        yield pd.DataFrame({"tree": list(trees), "sums": [s.tobytes() for s in sums], "best": [b.tobytes() for b in best]})

    return count


def _chooser(seed: int, depth: int, sizes: list[int], measures: int, wide: int | None, tried: int):
    """Chooses the best split of every node of one tree on one level from the sums of all tasks."""
    nodes, edges = 1 << depth, np.cumsum([0, *sizes])

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree = int(parts["tree"].iloc[0])
        # In the order of their bytes, so that rounding doesn't depend on which task ended first.
        sums = sum(np.frombuffer(b) for b in sorted(parts["sums"])).reshape(2, nodes, edges[-1])
        weight, total = sums[:, :, : edges[1]].sum(axis=2)
        order = np.random.default_rng([seed, tree, depth]).random((nodes, len(sizes))).argsort(axis=1)
        best = np.zeros((6, nodes))  # gain, column, low, high, and the sums of the right side
        here = np.arange(nodes)
        for f in range(len(sizes)):
            w, y = sums[:, :, edges[f] : edges[f + 1] - 1]
            if f < measures:
                w, y = weight[:, None] - w.cumsum(axis=1), total[:, None] - y.cumsum(axis=1)
            if not w.shape[1]:
                continue
            gain = np.where(order[:, f, None] < tried, _gain(w, y, weight[:, None], total[:, None]), 0.0)
            at = gain.argmax(axis=1)
            low, high = (at, np.full(nodes, _END)) if f < measures else (at - 1, at)
            found = np.array([gain[here, at], np.full(nodes, f), low, high, w[here, at], y[here, at]])
            best = np.where(found[0] > best[0], found, best)
        if wide is not None:
            for gain, level, w, y in (np.frombuffer(b).reshape(4, nodes) for b in sorted(parts["best"])):
                best = np.where(gain > best[0], np.array([gain, np.full(nodes, wide), level - 1, level, w, y]), best)
        gain, column, low, high, w, y = best
        return pd.DataFrame(
            {"tree": tree, "node": here, "column": column.astype(int), "low": low.astype(int), "high": high.astype(int), "gain": gain}
            | {"weight": weight, "total": total, "right_weight": w, "right_total": y}
        )

    return choose


def _importances(splits: list[pd.DataFrame], forest: Forest) -> dict[str, float]:
    """The share of every measure and indicator in the decrease of squared error, averaged over the trees."""
    names = list(forest.cuts) + list(forest.levels)
    out = dict.fromkeys(forest.cuts, 0.0) | {f"{c}_{v}": 0.0 for c, levels in forest.levels.items() for v in levels}
    if splits:
        rows = pd.concat(splits)
        rows["share"] = rows["gain"] / rows.groupby("tree")["gain"].transform("sum")
        rows["share"] /= rows["share"].sum()
        for column, high, share in zip(rows["column"], rows["high"], rows["share"]):
            name = names[column]
            out[name if name in forest.cuts else f"{name}_{forest.levels[name][high]}"] += share
    return out


def fit_forest(
    train: DataFrame,
    label: str,
    measures: Sequence[str],
    levels: Mapping[str, list[str]] | None = None,
    weight: str | None = None,
    trees: int = 200,
    max_depth: int = 8,
    seed: int = 42,
    tried: int | None = None,
) -> Forest:
    """Grow ``trees`` trees, each on a bootstrap sample of all rows of ``train``, with squared-error splits.

    ``measures`` have no NULL. ``levels`` has the text columns with the levels that have an indicator, see
    :func:`frequent_levels`. ``tried`` columns, chosen at random, are considered at each split, all by default. For labels 0
    and 1 the squared error is the Gini impurity. Importances are shares of the decrease in error, averaged over the trees.
    """
    spark = train.sparkSession
    levels = dict(levels or {})
    y = F.col(label).cast("double")
    shares = [i / BINS for i in range(1, BINS)]
    found = train.agg(
        *[f(y) for f in (F.count, F.avg, F.stddev_pop, F.min, F.max)],
        *[F.percentile_approx(F.col(c).cast("double"), shares, 10_000) for c in measures],
    ).first()
    n, mean, spread, lowest, highest = (x or d for x, d in zip(found[:5], (0, 0.0, 1.0, 0.0, 0.0)))
    forest = Forest({c: sorted(set(cuts or [])) for c, cuts in zip(measures, found[5:])}, levels, n_rows=n)

    codes, many = forest.codes, [len(v) for v in levels.values()]
    sizes = [len(c) + 1 for c in forest.cuts.values()] + [k + 1 for k in many]
    wide = len(measures) + many.index(max(many)) if max(many, default=0) > FREQUENT else None
    columns = [*codes, ((y - F.lit(mean)) / F.lit(spread)).alias("_y"), (F.col(weight) if weight else F.lit(1.0)).alias("_w")]
    cells = forest.coded(train).select(*columns).groupBy(*codes, "_y", "_w").agg(F.count(F.lit(1)).alias("_n"))
    parts = min(spark.sparkContext.defaultParallelism, 1 + n // 4096)
    spot = F.xxhash64(*codes, "_y")
    if wide is None:
        cells = cells.repartition(parts, spot)
    else:
        none = sizes[wide] - 1  # rows without an indicator are no level
        sizes[wide] = FREQUENT + 1
        code = F.col(codes[wide])
        cells = cells.withColumn(codes[wide], F.when(code == none, F.lit(-1)).otherwise(code))
        cells = cells.repartition(parts, F.when(code >= FREQUENT, code.cast("long")).otherwise(spot)).sortWithinPartitions(codes[wide])
    shared_work_dir(spark)
    cells = cells.checkpoint(eager=True)

    tried = min(tried or len(sizes), len(sizes))
    kept, totals = [], None
    is_open, values = np.ones((trees, 1), dtype=bool), np.zeros((trees, 1))
    # Levels that one task compares need the sums of the whole node, which for the first node take a pass of their own.
    for depth in [0] * (wide is not None) + list(range(max_depth)):
        nodes = 1 << depth
        at_once = max(1, _SUMS_BYTES // (16 * nodes * sum(sizes)))
        found = []
        for first in range(0, trees, at_once):
            group = range(first, min(first + at_once, trees))
            count = _counter(seed, group, forest.rules, sizes, codes, wide, totals)
            choose = _chooser(seed, depth, sizes, len(measures), wide, tried)
            found.append(cells.mapInPandas(count, _SUMS).groupBy("tree").applyInPandas(choose, _SPLITS).toPandas())
        found = pd.concat(found).sort_values(["tree", "node"])
        grid = {c: found[c].to_numpy().reshape(trees, nodes) for c in found}
        sums, right = (np.array([grid[a], grid[b]]) for a, b in (("weight", "total"), ("right_weight", "right_total")))
        if depth == 0:
            values = sums[1] / np.maximum(sums[0], 1e-300)
            if wide is not None and totals is None:
                totals = sums
                continue
        split = is_open & (grid["gain"] > 0)
        if not split.any():
            break
        forest.rules.append(np.array([np.where(split, grid["column"], 0), np.where(split, grid["low"], _END), grid["high"]]))
        kept.append(found[split.reshape(-1)])
        totals = np.stack([sums - right, right], axis=3).reshape(2, trees, 2 * nodes)
        is_open = np.repeat(split, 2, axis=1)
        means = totals[1] / np.where(is_open, totals[0], 1.0)
        values = np.where(is_open, means, np.repeat(values, 2, axis=1))
        if wide is None:
            totals = None
    forest.values = np.clip(values * spread + mean, lowest, highest)
    forest.importances = _importances(kept, forest)
    return forest
