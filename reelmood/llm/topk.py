"""Exact inner-product search that skips blocks of vectors which can't reach the best results.

Vectors are dealt to slabs. In each, similar vectors lie together in blocks that
keep the largest and smallest value of every dimension. They bound the score that
a block could reach. A query meets its most promising block first, then only
those that could still reach its k-th best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.sources.tables import read_table

#: Rows of a slab, of a block in it, and of a group of queries that one task answers; queries that meet a block at once.
SLAB, BLOCK, GROUP, AT_ONCE = 16_384, 128, 4_096, 1_024


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; what a shorter vector lacks is 0."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _order(rows: np.ndarray) -> np.ndarray:
    """An order in which vectors that point the same way are neighbours."""
    pivots = rows[:: max(1, len(rows) // 64)]
    return np.argsort((rows @ pivots.T).argmax(1), kind="stable")


def _keep_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def search_slab(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best rows of a slab for each query as (query ids, row ids, scores), a query's own id left out."""
    order = _order(rows)
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(rows), BLOCK)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    first = bound.argmax(1)
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def meet(block: int, asking: np.ndarray) -> None:
        here = slice(starts[block], starts[block] + BLOCK)
        for part in np.split(asking, range(AT_ONCE, len(asking), AT_ONCE)):
            scores = queries[part] @ rows[here].T
            scores[query_ids[part, None] == ids[None, here]] = -np.inf
            better = (scores >= best[part, -1:]).any(1)
            some, scores = part[better], scores[better]
            near = np.broadcast_to(ids[here], scores.shape)
            best[some], found[some] = _keep_best(np.hstack([best[some], scores]), np.hstack([found[some], near]), k)

    for block in np.unique(first):
        meet(block, np.flatnonzero(first == block))
    for block in np.argsort(-bound.max(0), kind="stable"):
        asking = np.flatnonzero((bound[:, block] >= best[:, -1]) & (first != block))
        if len(asking):
            meet(block, asking)
    hit = np.isfinite(best)
    yield np.repeat(query_ids, hit.sum(1)), found[hit], best[hit]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query, both (vec_id, vector of whole numbers).

    Returns query_id, rank (from 1), vec_id, score. Ties go to the smaller
    vec_id; a query's own id is no result. Scores are exact while they stay below
    2^53. Vectors of different lengths are compared as if the shorter one ended
    in zeros. Every slab meets every group of queries in a task of its own, and
    only k results of each go on.
    """
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_queries, wide = queries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width, slabs, groups = max(width, wide), n // SLAB + 1, n_queries // GROUP + 1
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = vectors.select(part(slabs).alias("slab"), every(groups).alias("group"), "vec_id", "vector")
    asked = queries.select(every(slabs).alias("slab"), part(groups).alias("group"), "vec_id", "vector")

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        parts = []
        if rows.num_rows and asked.num_rows:
            sides = [(t["vec_id"].to_numpy(), _matrix(t["vector"], width)) for t in (rows, asked)]
            parts = list(search_slab(*sides[0], *sides[1], k))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.array([])] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])

    near = rows.groupBy("slab", "group").cogroup(asked.groupBy("slab", "group")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("v")))), 1, k)
    ranked = near.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
    return ranked.select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.v").alias("vec_id"), (-F.col("col.s")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every 50th embedding among all, by whole-number inner product.

    Components are scaled by 256 and rounded down. Vectors that are null or
    hold a null or non-finite component take no part.
    """
    table = read_table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
