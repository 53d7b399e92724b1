"""Exact top-k inner products by pivot elimination.

Distances from every vector to a few pivots are computed once.  By the triangle
inequality, two vectors are at least as far apart as their distances to any
pivot differ, which bounds their inner product from above.  Candidates are
evaluated in the order of that bound until it falls below the k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.rows import written

#: Queries that are compared with all rows in one pass.
QUERY_BLOCK = 4096
STEP = 64


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of floor(256 x) as floats, which are exact here; shorter rows are filled with 0."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    flat = np.floor(256 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


class _Best:
    """The k best (score, id) of each query so far, ties to the smaller id.
    Equal pairs take one place."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.zeros((queries, k), np.int64)

    def add(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[q], scores), np.append(self.ids[q], ids)
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        new = np.append(True, (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1]))
        kept = np.flatnonzero(new & (scores > -np.inf))[:self.k]
        self.scores[q, :len(kept)], self.ids[q, :len(kept)] = scores[kept], ids[kept]


def search_block(best: _Best, queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 pivots: np.ndarray) -> int:
    """Add ``rows`` to ``best``; returns how many inner products it took."""
    def to_pivots(x: np.ndarray) -> np.ndarray:
        d = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
        return np.sqrt(np.maximum(d, 0))

    table, own = to_pivots(rows), to_pivots(queries)
    norms, lengths, evaluated = (rows ** 2).sum(1), (queries ** 2).sum(1), 0
    for q in range(len(queries)):
        apart = np.abs(table - own[q]).max(1)
        # Half a unit covers rounding, as scores are whole numbers.
        bound = (lengths[q] + norms - apart ** 2) / 2 + 0.5
        bound[ids == query_ids[q]] = -np.inf
        left = np.flatnonzero(bound >= best.scores[q, -1]) if np.isfinite(best.scores[q, -1]) else np.flatnonzero(np.isfinite(bound))
        left = left[np.argsort(-bound[left], kind="stable")]
        at, step = 0, STEP
        while at < len(left) and bound[left[at]] >= best.scores[q, -1]:
            some = left[at:at + step]
            best.add(q, rows[some] @ queries[q], ids[some])
            at, step = at + len(some), 2 * step
        evaluated += at
    return evaluated


def top_k(spark: SparkSession, vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id",
          vector: str = "embedding", pivots: int = 16) -> DataFrame:
    """query_id, rank, ``key`` and score of the ``k`` highest inner products of
    each row that meets ``is_query`` with all rows of another id.

    Components x count as floor(256 x).  Vectors that are null, or hold a null or
    non-finite component, and rows without an id take no part.  Of repeated query
    ids the vector that sorts first is searched; repeated rows count once.
    """
    sound = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))).select(
            F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    queries = written(spark, sound.where("asked").groupBy("id").agg(F.min("v").alias("v")), "queries")
    n, width = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, sound.agg(F.max(F.size("v"))).first()[0] or 0)
    sample = sound.select("v").orderBy(F.xxhash64("id"), "v").limit(pivots).toArrow()
    centres = _matrix(sample.column("v").combine_chunks(), width) if len(sample) and width else None
    blocks = math.ceil((n or 0) / QUERY_BLOCK) if centres is not None else 0
    found = spark.createDataFrame([], "query_id long, id long, score long")
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not len(asked):
            continue
        shared = spark.sparkContext.broadcast((asked.column("id").to_numpy(), _matrix(asked.column("v").combine_chunks(), width)))

        def search(batches, shared=shared):
            query_ids, wanted = shared.value
            best = _Best(len(query_ids), k)
            for batch in batches:
                if batch.num_rows:
                    search_block(best, wanted, query_ids, _matrix(batch.column("v"), width),
                                 batch.column("id").to_numpy(), centres)
            have = np.isfinite(best.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, have.sum(1))), pa.array(best.ids[have]),
                 pa.array(best.scores[have].astype(np.int64))], names=["query_id", "id", "score"])

        part = sound.select("id", "v").mapInArrow(search, "query_id long, id long, score long")
        found = found.unionByName(written(spark, part, "best"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
