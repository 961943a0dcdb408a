"""Selection by counting against sorting, for every kind of number, ties and odd values."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from derrick.operators import selection
from derrick.operators.ml import random_split, stratified_split
from derrick.operators.ordering import hash_rank

INF, NAN = math.inf, math.nan


def _columns() -> dict[str, list]:
    draw = random.Random(4)
    return {
        "double": [draw.gauss(0, 1) for _ in range(3000)] + [1e300, -1e-300, 0.0, None, NAN],
        "decimal(8,2)": [Decimal(draw.randrange(-99999, 99999)).scaleb(-2) for _ in range(2000)] + [Decimal("999999.99"), None],
        "decimal(18,9)": [Decimal(draw.randrange(10**17)).scaleb(-9) for _ in range(500)],
        "long": [draw.randrange(-(2**63), 2**63) for _ in range(2000)] + [2**63 - 1, -(2**63), None],
        "int": [draw.randrange(5) for _ in range(1000)],
        "float": [1.5] * 10,
    }


@pytest.mark.parametrize("kind", _columns())
@pytest.mark.parametrize("bits", [3, 16])
def test_every_rank_equals_sorting(spark, monkeypatch, kind, bits):
    monkeypatch.setattr(selection, "CELL_BITS", bits)
    values = _columns()[kind]
    known = sorted(v for v in values if v is not None and v == v)
    ranks = {0, 1, len(known) // 3, len(known) // 2, len(known) - 1}
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}").repartition(3)
    found = selection.select_ranks(df, F.col("v"), lambda counts: {None: ranks})[None]
    assert (found.rows, found.values) == (len(values), len(known))
    for k, place in found.places.items():
        assert place.value == (float(known[k]) if "decimal" in kind else known[k])
        assert (place.before, place.same) == (known.index(known[k]), known.count(known[k]))
    assert set(found.places) == ranks


def test_infinite_and_missing_values(spark):
    rows = [INF, -INF, 1e308, -1e308, 0.0, 5.0, None, NAN]
    df = spark.createDataFrame([(v,) for v in rows], "v double")
    found = selection.select_ranks(df, F.col("v"), lambda counts: {g: range(n) for g, n in counts.items()})[None]
    assert [found.places[k].value for k in range(6)] == [-INF, -1e308, 0.0, 5.0, 1e308, INF]
    assert selection.percentiles(df.where("v IS NULL"), "v", [0.5]) == (1, 0, [])
    assert selection.percentiles(df.limit(0), "v", [0.5]) == (0, 0, [])


def test_percentiles_count_what_lies_outside(spark):
    draw = random.Random(2)
    for size in (1, 2, 7, 400):
        values = [float(draw.randrange(60)) for _ in range(size)]
        df = spark.createDataFrame([(v,) for v in values], "v double")
        for p, found in zip((0.05, 0.5, 0.95), selection.percentiles(df, "v", (0.05, 0.5, 0.95))[2], strict=True):
            assert found.value == pytest.approx(np.percentile(values, 100 * p), abs=1e-12)
            assert (found.below, found.up_to) == (sum(v < found.value for v in values), sum(v <= found.value for v in values))


def test_short_decimals_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    values = [Decimal(i * i % 977).scaleb(-2) for i in range(500)] + [Decimal("999999.99"), None, None]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(8,2)").mapInPandas(counted, "v decimal(8,2)")
    rows, known, (middle,) = selection.percentiles(df, "v", [0.5])
    assert (rows, known, read.value) == (503, 501, 503)
    assert middle.value == pytest.approx(np.median([float(v) for v in values if v is not None]))


def test_splits_take_the_smallest_hashes(spark):
    df = spark.range(0, 4321).withColumn("y", (F.col("id") % 7 == 0).cast("int"))
    ranked = {r["id"]: r["hash_rank"] for r in hash_rank(df, "id", 42).collect()}
    split = {r["id"]: r["is_test"] for r in random_split(df.repartition(5), "id", 0.2, 42).collect()}
    assert split == {i: rank <= math.ceil(4321 * 0.2) for i, rank in ranked.items()}
    by_class = stratified_split(df, "id", "y").where("is_test").groupBy("y").count().collect()
    assert {r["y"]: r["count"] for r in by_class} == {0: 926, 1: 155}


def test_rows_with_one_hash_are_split(spark):
    df = spark.createDataFrame([(1, i) for i in range(50)] + [(2, i) for i in range(50)], "k long, n long")
    split = random_split(df, "k", 0.3)
    assert split.count() == 100 and split.where("is_test").count() == 30
    assert random_split(df.limit(0), "k").collect() == []
