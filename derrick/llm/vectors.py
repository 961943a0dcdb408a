"""Near-duplicate vectors by cosine, from products of 8-bit tiles with proven error bounds.

Vectors are dealt to buckets by the signs of random projections, several times over, so that close vectors meet. Within
a bucket, tiles of vectors rounded to 8 bits are multiplied. The rounding error of each vector bounds the error of its
products, so only pairs whose bound reaches across the threshold are computed again in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from derrick.llm.common import connected_components, materialised
from derrick.llm.jaccard import connecting_links

TILE = 1024
BUCKET = 512
SEED = 7


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127, the scale of each, and the length of what rounding left out."""
    scale = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    whole = np.rint(unit / scale[:, None])
    error = np.sqrt(np.square(unit - whole * scale[:, None]).sum(axis=1))
    return whole.astype(np.int8), scale, error


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """A matrix of flags: whether the cosine of each row of ``a`` with each row of ``b`` (unit vectors) is large enough."""
    (qa, sa, ea), (qb, sb, eb) = rounded(a), rounded(b)
    # Products of 8-bit numbers are exact in single precision up to 1040 dimensions, in double precision beyond.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    product = (qa.astype(kind) @ qb.astype(kind).T) * sa[:, None] * sb
    # x.y - x'.y' = x'.(y - y') + (x - x').y, where x' and y' are the rounded vectors and y has length 1.
    bound = (1 + ea[:, None]) * eb + ea[:, None] + 1e-9
    close = product - bound >= threshold
    i, j = np.nonzero((product + bound >= threshold) & ~close)
    for start in range(0, len(i), 65536):
        x, y = i[start : start + 65536], j[start : start + 65536]
        close[x, y] = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
    return close


def tables_for(count: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs per bucket and number of tables, so that a pair at the threshold meets with probability ``recall``."""
    bits = min(max(0, math.ceil(math.log2(max(count, 1) / BUCKET))), 62)
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def _planes(dims: int, bits: int, tables: int) -> np.ndarray:
    return np.random.default_rng([SEED, dims]).standard_normal((tables * bits, dims))


def _codes(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket number of each vector in each table."""
    signs = (unit @ _planes(unit.shape[1], bits, tables).T > 0).reshape(len(unit), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _unit(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay finite
    return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.9999) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) whose cosine is at least ``threshold``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable by links, itself included) and kept (whether that is its own). No pair below the threshold is linked; a pair
    exactly at it is found with probability ``recall``, a closer one more surely. Vectors that are NULL or zero, or hold
    NULL or a number that is not finite, link with nothing, nor do vectors of different lengths or rows without an id.
    Rows that share a vec_id and a vector are one vector; rows that share only the vec_id do not link with each other.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & usable & F.exists("embedding", lambda x: x != 0))
    valid = valid.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").distinct()
    valid = materialised(valid.withColumn("dims", F.size("embedding")), "vectors")
    bits, tables = tables_for(valid.count(), threshold, recall)

    def deal(batches):
        for batch in batches:
            dims = batch["dims"].to_numpy()
            for n in np.unique(dims):
                rows = batch.filter(pa.array(dims == n))
                codes = _codes(_unit(rows["embedding"], int(n)), bits, tables)
                for table in range(tables):
                    number = pa.array(np.full(len(rows), table, np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [rows["vec_id"], rows["embedding"], rows["dims"], number, pa.array(codes[:, table])],
                        names=["vec_id", "embedding", "dims", "table", "code"],
                    )

    kind = valid.schema["embedding"].dataType.simpleString()
    dealt = valid.mapInArrow(deal, f"vec_id long, embedding {kind}, dims int, table int, code long")
    bucket = ["dims", "table", "code"]
    # A bucket of many vectors is cut into tiles, and each pair of tiles is one piece of work.
    sizes = dealt.groupBy(*bucket).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("n"))
    tiled = dealt.join(sizes.where("n > 1").drop("n"), bucket).withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    work = tiled.withColumn("other", other).select(
        "vec_id", "embedding", *bucket, "tile", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right")
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        dims, table, _, left, right = (k.as_py() for k in key)
        ids, tile = rows["vec_id"].to_numpy(), rows["tile"].to_numpy()
        unit = _unit(rows["embedding"], dims)
        a, b = np.flatnonzero(tile == left), np.flatnonzero(tile == right)
        if not len(a) or not len(b):
            return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "n")})
        close = close_pairs(unit[a], unit[b], threshold) & (ids[a][:, None] != ids[b])
        # A pair that met in an earlier table was counted there.
        codes = _codes(unit, bits, tables)[:, :table]
        for t in range(table):
            close &= codes[a, t][:, None] != codes[b, t]
        counts = [(ids[a], close.sum(axis=1))] + ([(ids[b], close.sum(axis=0))] if left != right else [])
        who, n = (np.concatenate(x) for x in zip(*counts, strict=True))
        links = connecting_links(close, ids[a], ids[b])
        return pa.table(
            {
                "a": pa.array([*who[n > 0].tolist(), *(x for x, _ in links)], pa.int64()),
                "b": pa.array([*[None] * int((n > 0).sum()), *(y for _, y in links)], pa.int64()),
                "n": pa.array([*n[n > 0].tolist(), *[None] * len(links)], pa.int64()),
            }
        )

    found = work.groupBy(*bucket, "left", "right").applyInArrow(compare, "a long, b long, n long")
    found = materialised(found, "vector-links")
    degrees = found.where("n IS NOT NULL").groupBy("a").agg(F.sum("n").alias("n_links")).withColumnRenamed("a", "vec_id")
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(degrees, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )
