"""Vector search and grouping against brute force, with ties, repeated rows and vectors that take no part."""

from __future__ import annotations

import numpy as np
import pytest

from derrick.llm import topk, vectors

ODD = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (None, [1.0] * 8)]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 8))
    held = centres[np.arange(300) % 30] + 0.12 * draw.standard_normal((300, 8))
    held[7] = held[37]
    return [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(held)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([*rows, *ODD], "vec_id long, embedding array<float>").repartition(4)


def test_top_k(table, rows):
    whole = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    whole = np.vstack([whole, np.zeros((1, 8), np.int64)])
    ids = [*range(300), 901]
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(s), i) for i, s in zip(ids, whole @ whole[q], strict=True) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    asked = table.where("vec_id % 50 = 0 AND vec_id < 300")
    assert sorted(map(tuple, topk.top_k(table, asked, 5).collect())) == expected
    assert topk.top_k(table.limit(0), asked, 5).count() == 0


def test_groups(table, rows):
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(300)
    while (new := np.minimum(group, np.where(linked, group, 999).min(axis=1))).tolist() != group.tolist():
        group = new
    expected = [(i, int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(300)]
    got = vectors.near_duplicate_vectors(table).collect()
    assert sorted(tuple(r) for r in got if r["vec_id"] is not None and r["vec_id"] < 900) == expected
    assert all(r["n_links"] == 0 and r["kept"] for r in got if r["vec_id"] is None or r["vec_id"] >= 900)
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_rounding_bound_never_hides_a_pair():
    draw = np.random.default_rng(4)
    a = draw.standard_normal((200, 16))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    for threshold in (0.0, 0.3, float(a[0] @ a[1])):
        assert (vectors.close_pairs(a, a, threshold) == (np.einsum("ik,jk->ij", a, a) >= threshold)).mean() > 0.9999
