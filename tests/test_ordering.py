"""Order statistics: exact percentiles, positions, seeded ranks and AUC against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from derrick.operators import ordering
from derrick.operators.ordering import (
    approx_quantiles,
    exact_quantiles,
    hash_rank,
    largest_remainder_quotas,
    ordered_position,
    quota_ceil,
    running_totals,
)
from derrick.operators.stats import roc_auc


def _values(spark, rows):
    return spark.createDataFrame(rows, "g int, x double, y double")


ODD = [
    (1, 1.0, None), (1, 1.0, 2.0), (1, 3.5, 2.0), (1, None, None), (1, -2.25, 7.0), (1, 10.0, 7.0),
    (2, 5.0, 5.0), (3, None, None), (None, 4.0, 1.0), (None, 4.0, 2.0),
]


@pytest.mark.parametrize("cells", [1, 3, 1024])
def test_exact_quantiles_match_numpy(spark, monkeypatch, cells):
    monkeypatch.setattr(ordering, "CELLS", cells)
    df = _values(spark, ODD)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {(r["g"], r["column_name"]): r for r in exact_quantiles(df, ["x", "y"], probs, by=["g"]).collect()}
    for g in (1, 2, 3, None):
        for c, idx in (("x", 1), ("y", 2)):
            vals = [r[idx] for r in ODD if r[0] == g and r[idx] is not None]
            row = got[(g, c)]
            assert row["n_values"] == len(vals)
            for p in probs:
                name = f"p{round(p * 100):02d}"
                if vals:
                    assert row[name] == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-12)
                else:
                    assert row[name] is None


@pytest.mark.parametrize("cells", [1, 1024])
def test_quantiles_of_uneven_values(spark, monkeypatch, cells):
    monkeypatch.setattr(ordering, "CELLS", cells)
    rng = np.random.default_rng(5)
    groups = {
        "spread": 10.0 ** rng.uniform(-200, 200, 700),
        "huge": np.array([-1.7e308, 1.6e308, 3.0, 4.0, 5.0, 5e-324, -5e-324, 0.0]),
        "normal": rng.normal(size=2000),
        "few": rng.integers(0, 4, 900).astype(float),
        "one": np.array([2.5] * 30),
    }
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, x double")
    probs = [0.0, 0.1, 0.5, 0.9, 0.999, 1.0]
    for row in exact_quantiles(df, ["x"], probs, by=["g"], names=list("abcdef")).collect():
        values = np.sort(groups[row["g"]])
        for p, name in zip(probs, "abcdef"):
            at = (len(values) - 1) * p
            low, high = values[int(np.floor(at))], values[int(np.ceil(at))]
            assert row[name] == pytest.approx(low + (high - low) * (at - np.floor(at)), rel=1e-12)


def test_leading_bits_keep_the_order(spark):
    rng = np.random.default_rng(6)
    near = [s * np.nextafter(2.0**e, t) for e in range(-1074, 1024, 7) for s in (-1, 1) for t in (0, np.inf)]
    values = [*near, *(2.0 ** np.arange(-1074, 1024, 3)), *rng.normal(size=3000), 0.0, -0.0, np.inf, -np.inf]
    df = spark.createDataFrame([(float(v),) for v in values], "x double").select("x", ordering.leading_bits(F.col("x")).alias("b"))
    bits = [r["b"] for r in sorted(df.collect())]
    assert bits == sorted(bits)


def test_bucketed_running_totals_equal_unbucketed(spark):
    df = spark.range(0, 5000).select(F.pmod(F.col("id") * 7919, F.lit(977)).cast("double").alias("v"), F.lit(1).alias("one"))
    df = df.withColumn("k", F.col("v") % 3)
    a = running_totals(df, "v", ["one"], by=["k"], tiebreak=[], buckets=1).groupBy("k", "v").agg(F.min("one_before").alias("b"))
    b = running_totals(df, "v", ["one"], by=["k"], tiebreak=[], buckets=17).groupBy("k", "v").agg(F.min("one_before").alias("b"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_approx_quantiles_rank_error(spark):
    vals = [float((i * 37) % 1000) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    row = approx_quantiles(df, ["x"], [0.05, 0.5, 0.95], accuracy=1000).first()
    srt = np.sort(vals)
    n = len(vals)
    for p, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
        lo = np.searchsorted(srt, row[name], "left") + 1
        hi = np.searchsorted(srt, row[name], "right")
        assert min(abs(r - p * n) for r in (lo, hi)) <= 0.01 * n + 1 or lo <= p * n <= hi


def test_ordered_position_nulls_last(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (3,), (2,)], "t int")
    rows = sorted(ordered_position(df, "t").collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["t"] for r in rows] == [1, 2, 3, 3, None]


def test_hash_rank_independent_of_partitioning(spark):
    df = spark.range(0, 3000)
    a = {r["id"]: r["hash_rank"] for r in hash_rank(df, "id", 42).collect()}
    b = {r["id"]: r["hash_rank"] for r in hash_rank(df.repartition(7), "id", 42, buckets=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 3001))


def test_quotas():
    assert largest_remainder_quotas({0: 10, 1: 3}, 0.25) == {0: 3, 1: 1}
    q = largest_remainder_quotas({0: 997, 1: 14}, 0.25)
    assert sum(q.values()) == 253 and all(abs(q[c] - 0.25 * n) < 1 for c, n in {0: 997, 1: 14}.items())


def test_quota_ceil(spark):
    got = spark.range(1).select(*[quota_ceil(F.lit(n), 0.2).alias(f"c{n}") for n in (0, 1, 5, 6, 1632)]).first()
    assert list(got) == [0, 1, 1, 2, 327]


def test_auc_matches_mann_whitney(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400) + 0.3 * labels, 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "y int, s double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert roc_auc(df, "y", "s").first()["auc"] == pytest.approx(brute, abs=1e-12)
    one_class = spark.createDataFrame([(1, 0.2), (1, 0.4)], "y int, s double")
    assert roc_auc(one_class, "y", "s").first()["auc"] is None


@pytest.mark.parametrize("splits", [[1.0], [1.0, 1.0, 2.0], [float(i // 2) for i in range(199)]])
def test_counts_the_splits_below_a_value(spark, splits):
    values = [-1.0, 0.0, 1.0, 1.5, 2.0, 50.0, 99.0, 1e9]
    df = spark.createDataFrame([(v, splits) for v in values], "v double, s array<double>")
    found = df.select("v", ordering._smaller_splits(F.col("s"), F.col("v"), 199).alias("n")).collect()
    assert {r.v: r.n for r in found} == {v: sum(s < v for s in splits) for v in values}
