"""Approximate nearest neighbours by collision counting over sorted single projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import ensure_importable

PROJECTIONS = 48
#: Share of the projections in which a vector must fall into the query's window to be verified.
COLLISIONS = 0.7
#: Windows grow until this share of a block's vectors has enough collisions.
VERIFIED = 0.2
#: Vectors and queries that meet in one group.
BLOCK_ROWS, QUERY_ROWS = 20_000, 20_000


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query, ids, scores)`` of the ``k`` largest inner products found in a block, ties to smaller ids.

    Vectors get one more coordinate that makes all lengths equal, so the largest product is the least
    distance. Each random projection keeps its values sorted. A query's window in every projection widens
    round by round (as if all were hashed anew with wider buckets) and only the newly
    covered vectors are counted. Those that collide often enough are verified with exact products.
    """
    norms = (vectors.astype(float) ** 2).sum(axis=1)
    lifted = np.hstack([vectors, np.sqrt(norms.max() - norms)[:, None]]).astype(np.float32)
    directions = np.random.default_rng(11).normal(size=(lifted.shape[1], PROJECTIONS)).astype(np.float32)
    values = (lifted @ directions).T
    order = np.argsort(values, axis=1)
    values = np.take_along_axis(values, order, axis=1)
    # A query is scaled to the length of the vectors, which changes no order.
    scale = np.sqrt(norms.max() / (queries.astype(float) ** 2).sum(axis=1))
    centres = (queries * scale[:, None]).astype(np.float32) @ directions[:-1]
    needed, limit = max(min(len(ids), 4 * k + 20), int(VERIFIED * len(ids))), int(np.ceil(COLLISIONS * PROJECTIONS))
    rounds: list[np.ndarray] = [np.stack([np.searchsorted(v, c) for v, c in zip(values, centres.T)], axis=1).repeat(2, axis=1)]
    for q in range(len(queries)):
        counts, r = 0, 0
        while True:
            r += 1
            if r == len(rounds):
                radius = float(np.sqrt(norms.max())) * 1.35**r * 0.6
                rounds.append(np.stack([x for v, c in zip(values, centres.T) for x in (np.searchsorted(v, c - radius), np.searchsorted(v, c + radius, "right"))], axis=1))
            old, new = rounds[r - 1][q].tolist(), rounds[r][q].tolist()
            fresh = [order[j, a:b] for j in range(PROJECTIONS) for a, b in ((new[2 * j], old[2 * j]), (old[2 * j + 1], new[2 * j + 1]))]
            counts = counts + np.bincount(np.concatenate(fresh), minlength=len(ids))
            found = np.flatnonzero(counts >= limit)
            if len(found) >= needed:
                break
        found = found[ids[found] != query_ids[q]]
        if not len(found):
            continue
        rough = vectors[found] @ queries[q]
        if len(found) > k:
            found = found[rough >= np.partition(rough, -k)[-k] - 1e-4 * max(1.0, float(np.abs(rough).max()))]
        scores = (vectors[found].astype(float) * queries[q].astype(float)).sum(axis=1)
        best = np.lexsort((ids[found], -scores))[:k]
        yield query_ids[q], ids[found][best], scores[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, itself excluded.

    Rows and queries are dealt into blocks of bounded size and every pair of blocks is searched; the best of
    all blocks are ranked together. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Null, empty and
    zero vectors and those with null or non-finite components take no part, nor do null ids; vectors only
    meet those of their own length. A repeated query counts once, other repeated rows as often as they come.
    """
    ensure_importable(vectors.sparkSession)
    vector = F.col(vector_column)
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(fine & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), vector.alias("v"), F.size(vector).alias("size"), is_query.alias("query"))
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, parts = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // QUERY_ROWS))
    data = rows.select("id", "v", "size", F.lit(False).alias("query"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asks = rows.where("query").dropDuplicates(["id"]).select(
        "id", "v", "size", F.lit(True).alias("query"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))

    def search(group: pa.Table) -> pa.Table:
        asked = group.column("query").to_numpy()
        ids = group.column("id").to_numpy()
        flat = group.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        found = [] if asked.all() or not asked.any() else list(search_block(ids[~asked], flat[~asked], ids[asked], flat[asked], k))
        if not found:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        queries = np.repeat([q for q, *_ in found], [len(i) for _, i, _ in found])
        return pa.table({"query_id": queries, "vec_id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([s for *_, s in found])})

    found = data.unionByName(asks).groupBy("size", "block", "part").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
