"""Exact search for the highest inner products, in three phases.

Queries and vectors meet in blocks, each pair of blocks in one task.  First,
every pair reports a short list of each query's best scores; the k-th best of a
query's lists is a safe cutoff, since that many vectors reach it.  Then the
cutoffs go back to the blocks, which collect every vector whose floating-point
score can reach its query's cutoff.  These few scores are resolved exactly, in
whole numbers, and ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries per block: some megabytes each at usual dimensions.
VECTORS, QUERIES = 4096, 1024

# Sums up to this size are exact in double precision.
EXACT = 2.0**53


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _each(n: int) -> Column:
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(queries: pa.Table, vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole-number matrices of both sides, their products in double precision, and the products' error bounds."""
    width = max(np.diff(t.column("v").combine_chunks().offsets.to_numpy()).max(initial=0) for t in (queries, vectors))
    q, v = _matrix(queries.column("v"), width), _matrix(vectors.column("v"), width)
    product = q.astype(float) @ v.T.astype(float)
    size = np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(v, axis=1)[None]
    error = np.where(size < EXACT / 2, 0.0, size * (width + 2) * 2.0**-52)
    product[queries.column("id").to_numpy()[:, None] == vectors.column("id").to_numpy()[None]] = -np.inf
    return q, v, product, error


def top_scores(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, itself left out.

    ``vector`` holds arrays of whole numbers, NULL for rows that take no part;
    scores must fit 64 bits.  Returns query_id, rank from 1, vec_id and score;
    equal scores are ranked by ``key``, and a query has fewer rows when there are
    fewer vectors.  Rows that share a key count each as a vector.
    """
    rows = vectors.filter(F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).cast("array<bigint>").alias("v"), is_query.alias("asks"))
    counted = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_vectors, n_queries = (max(1, math.ceil(n / size)) for n, size in zip(counted, (VECTORS, QUERIES)))
    spread = F.xxhash64("id")
    held = rows.select("id", "v", F.pmod(spread, n_vectors).alias("vb"), _each(n_queries).alias("qb"))
    asked = rows.filter("asks").select("id", "v", F.pmod(spread, n_queries).alias("qb"))
    to_all = _each(n_vectors).alias("vb")
    # With many blocks, few scores of each are enough for a good cutoff.
    short = min(k, max(1, math.ceil(4 * k / n_vectors)))

    def best_scores(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not queries.num_rows or not block.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "low": pa.array([], pa.float64())})
        _, _, product, error = _scores(queries, block)
        low = product - error
        n = min(short, low.shape[1])
        top = np.partition(low, low.shape[1] - n, axis=1)[:, low.shape[1] - n :]
        return pa.table({"id": np.repeat(queries.column("id").to_numpy(), n), "low": top.reshape(-1)})

    def candidates(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if queries.num_rows and block.num_rows:
            q, v, product, error = _scores(queries, block)
            ids = block.column("id").to_numpy()
            reach = (product + error >= queries.column("cutoff").to_numpy()[:, None]) & (product > -np.inf)
            for i in np.flatnonzero(reach.any(axis=1)):
                at = np.flatnonzero(reach[i])
                # Up to its error a score this large may wrap around in 64 bits only if the result does, too.
                score = v[at] @ q[i]
                order = np.lexsort((ids[at], -score))[:k]
                found.append((np.full(len(order), queries.column("id")[int(i)].as_py()), ids[at][order], score[order]))
        query, vec, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    def meet(queries: DataFrame, work, schema: str) -> DataFrame:
        apart = queries.select(*[F.col(c).alias(c) for c in queries.columns], to_all)  # both sides come from one table
        return apart.groupBy("vb", "qb").cogroup(held.groupBy("vb", "qb")).applyInArrow(work, schema)

    lists = meet(asked, best_scores, "id long, low double")
    kth = F.get(F.sort_array(F.collect_list("low"), asc=False), F.lit(k - 1))
    cutoffs = lists.groupBy("id").agg(F.coalesce(kth, F.lit(float("-inf"))).alias("cutoff"))
    found = meet(asked.join(cutoffs, "id"), candidates, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
