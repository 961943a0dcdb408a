"""Exact top-k search by inner product over an impact-ordered index, one score level at a time.

Vectors of whole numbers are postings (dimension, value). An index block keeps its postings in segments by the size of
the value, largest first. A segment is added to the scores of all queries at once; what is not yet added can change a
score by at most the product of the two remaining lengths. A search ends only when that bound leaves few possible members
of a result, and those are scored again exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024


class ImpactIndex:
    """Postings of a block of integer vectors in segments of falling impact: each holds values of one binary order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = np.abs(vectors)
        level = np.frexp(sizes.astype(np.float64))[1]  # values from 2**(level - 1) up to 2**level
        self.segments = []
        rest = np.square(vectors.astype(np.float64)).sum(axis=1)
        for n in np.unique(level[sizes > 0])[::-1]:
            segment = np.where(level == n, vectors, 0).astype(np.float64)
            rest = np.maximum(rest - np.square(segment).sum(axis=1), 0)
            self.segments.append((segment, np.sqrt(rest)))

    def possible(self, queries: np.ndarray, k: int) -> np.ndarray:
        """A matrix (query, row) of flags: true wherever the row may be among the query's ``k`` best, ties included."""
        queries = queries.astype(np.float64)
        lengths = np.sqrt(np.square(queries).sum(axis=1))[:, None]
        scores = np.zeros((len(queries), len(self.vectors)))
        possible = np.ones(scores.shape, bool)
        if len(self.vectors) <= k:
            return possible
        for segment, rest in self.segments:
            scores += queries @ segment.T
            margin = lengths * (rest * (1 + 1e-9) + 1e-6)
            least = np.partition(scores - margin, -k, axis=1)[:, -k, None]
            possible = scores + margin >= least
            if possible.sum() <= 4 * k * len(queries):
                break
        return possible


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``, both (vec_id, embedding).

    Components count as floor(scale * x). Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, rows with the query's own vec_id are left out, and fewer rows come back where there are fewer. Vectors that
    are NULL, or hold NULL or a number that is not finite, take no part, nor do rows without an id. Vectors of different
    lengths are not compared. Of queries with the same vec_id, the one with the smallest vector counts. Both sides are dealt to blocks, and each pair of blocks is one piece of work.
    """

    def valid(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        kept = df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        return kept.select(F.col("vec_id").cast("long").alias("vec_id"), _whole(F.col("embedding"), scale).alias("v"))

    rows, asked = valid(vectors), valid(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    n_rows = max(1, -(-vectors.count() // BLOCK_ROWS))
    n_queries = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int, is_query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("vec_id", "v", F.size("v").alias("dims"), block, every, F.lit(is_query).alias("is_query"))

    work = dealt(rows, "row_block", n_rows, "query_block", n_queries, False).unionByName(
        dealt(asked, "query_block", n_queries, "row_block", n_rows, True)
    )

    def search(key: tuple, block: pa.Table) -> pa.Table:
        ids, is_query = block["vec_id"].to_numpy(), block["is_query"].to_numpy(zero_copy_only=False)
        values = block["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        query, row = ids[:0], ids[:0]
        scores = ids[:0]
        if is_query.any() and not is_query.all():
            held, wanted = values[~is_query], values[is_query]
            if held.shape[1]:
                # A query's own rows may be among the best.
                own = np.unique(ids[~is_query], return_counts=True)[1].max()
                query, row = np.nonzero(ImpactIndex(held).possible(wanted, k + own))
            else:
                query, row = np.nonzero(np.ones((len(wanted), len(held)), bool))
            scores = np.concatenate(
                [np.einsum("ij,ij->i", wanted[query[i : i + 65536]], held[row[i : i + 65536]]) for i in range(0, len(query), 65536)]
            )
            query, row = ids[is_query][query], ids[~is_query][row]
            other = query != row
            query, row, scores = query[other], row[other], scores[other]
            order = np.lexsort((row, -scores, query))
            query, row, scores = query[order], row[order], scores[order]
            first = np.searchsorted(query, query)
            best = np.arange(len(query)) - first < k
            query, row, scores = query[best], row[best], scores[best]
        return pa.table({"query_id": query, "vec_id": row, "score": scores})

    found = work.groupBy("row_block", "query_block", "dims").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
