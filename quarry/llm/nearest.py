"""Exact search for the vectors with the largest inner product, with a pivot table.

Every vector's distances to some pivots are computed once. By the triangle inequality,
each pivot gives a lower bound for the distance of a query and a candidate; the largest
of them gives an upper bound for their inner product. Candidates with similar distances
are put into tiles, which share a bound. The tiles with the highest bounds are evaluated
first; of the others, those whose bound reaches the k-th best score found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.store import Workspace

PIVOTS = 24
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
AT_ONCE = 128  # queries evaluated at once
TILE = 128  # candidates that share a bound
FIRST_TILES = 8  # evaluated before others are left out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, uids: np.ndarray, ids: np.ndarray,
                 pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of the ``k`` best vectors for each query in a block,
    leaving out the vector whose uid is the query's ``own``."""
    exact = np.float64 if max(np.abs(queries).max(), np.abs(vectors).max()) ** 2 * vectors.shape[1] < 2**52 else object

    def by_pivot(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order that puts rows near the same pivot together, and their distances in it."""
        to_pivots = _distances(rows.astype(float), pivots)
        order = np.lexsort((to_pivots.min(1), to_pivots.argmin(1))) if len(pivots) else np.arange(len(rows))
        return order, to_pivots[order]

    order, table = by_pivot(vectors)
    vectors, uids, ids = vectors[order].astype(exact), uids[order], ids[order]
    starts = np.arange(0, len(vectors), TILE)
    near, far = np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)
    norms = np.maximum.reduceat((vectors.astype(float) ** 2).sum(1), starts)
    query_order, query_table = by_pivot(queries)
    found = []
    for start in range(0, len(queries), AT_ONCE):
        rows, to_pivots = query_order[start:start + AT_ONCE], query_table[start:start + AT_ONCE]
        q, gap = queries[rows].astype(exact), np.zeros((len(rows), len(starts)))
        for p in range(len(pivots)):
            d = to_pivots[:, p:p + 1]
            np.maximum(gap, np.maximum(near[:, p] - d, d - far[:, p]), out=gap)
        lengths = (q.astype(float) ** 2).sum(1)[:, None] + norms
        bound = (lengths - gap * gap) / 2 + 1e-9 * lengths + 1e-6  # rounding never hides a candidate
        scores = np.full((len(rows), len(vectors)), -np.inf, exact)

        def evaluate(tiles: np.ndarray) -> np.ndarray:
            some = (starts[tiles][:, None] + np.arange(TILE)).ravel()
            some = some[some < len(vectors)]
            new = q @ vectors[some].T
            new[uids[some] == own[rows][:, None]] = -np.inf
            scores[:, some] = new
            return new

        best_first = np.argsort(-bound.max(0))
        first = evaluate(best_first[:FIRST_TILES])
        least = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(rows), -np.inf, exact)
        others = best_first[FIRST_TILES:]
        others = others[(bound[:, others] >= least[:, None].astype(float)).any(0)]
        if len(others):
            evaluate(others)
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        score = scores[row, column]
        top = np.lexsort((ids[column], -score, row))
        row, column, score = row[top], column[top], score[top]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((rows[row[rank < k]], order[column[rank < k]], score[rank < k]))
    return tuple(np.concatenate([f[j] for f in found]) for j in range(3))


def top_inner_products(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best partners of every row where ``is_query`` holds: (query_id, rank,
    vec_id, score). Each component x counts as floor(scale * x); the score is the inner
    product, ties go to the smaller id. Every row but the query's own is a candidate, also
    other rows with its id. Rows with a null id, a null or empty vector, or a null or
    non-finite component take no part. Vectors of different lengths are not compared.

    Queries and candidates are cut into blocks of bounded size by a hash of the row, and
    each pair of blocks is one group."""
    spark = vectors.sparkSession
    x = F.transform(F.col(vector_column), lambda v: v.cast("double"))
    valid = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float(2**50)))
    with Workspace(spark, "nearest") as work:
        rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), x.alias("x"), is_query.alias("query"), valid.alias("valid"))
        rows = rows.where("vec_id is not null and valid and size(x) > 0").select(
            F.monotonically_increasing_id().alias("uid"), "vec_id", F.size("x").alias("dim"), F.coalesce("query", F.lit(False)).alias("query"),
            F.transform("x", lambda v: F.floor(v * scale).cast("long")).alias("v"))
        rows = work.keep(rows, "rows")
        n, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
        c_blocks, q_blocks = math.ceil(n / CANDIDATE_BLOCK) or 1, math.ceil(n_queries / QUERY_BLOCK) or 1
        pivots = spark.sparkContext.broadcast([r.v for r in rows.orderBy(F.xxhash64("uid")).limit(PIVOTS).collect()])

        block = lambda count: F.pmod(F.xxhash64("uid"), F.lit(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        queries = rows.where("query").withColumn("q", block(q_blocks)).withColumn("c", every(c_blocks))
        candidates = rows.withColumn("c", block(c_blocks)).withColumn("q", every(q_blocks))

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            names = ["query_uid", "query_id", "vec_id", "score"]
            if not left.num_rows or not right.num_rows:
                return pa.table({name: pa.array([], pa.int64()) for name in names})
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)
            dim = left["dim"][0].as_py()
            near = [p for p in pivots.value if len(p) == dim]  # none for a rare length: all candidates are evaluated
            ids, query_uids = right["vec_id"].to_numpy(), left["uid"].to_numpy()
            a, b, score = search_block(matrix(left), query_uids, matrix(right), right["uid"].to_numpy(), ids,
                                       np.array(near, float).reshape(len(near), dim), k)
            return pa.table([pa.array(z) for z in (query_uids[a], left["vec_id"].to_numpy()[a], ids[b], score.astype(np.int64))], names)

        found = queries.groupBy("q", "c", "dim").cogroup(candidates.groupBy("q", "c", "dim")).applyInArrow(
            run, "query_uid long, query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query_uid").orderBy(F.desc("score"), "vec_id"))
        return work.result(found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
