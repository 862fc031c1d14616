"""Nearest neighbours by cosine as a block matrix join.

Queries and candidates are dealt into blocks of bounded size and every pair of
blocks meets once. Inside, vectors are quantised to int8 and multiplied tile by
tile. The length of what rounding took away bounds the error of each product, so
only pairs that can still reach a query's k-th best are computed in double
precision. Their scores go into a heap for each query; the heaps' contents are
merged over all blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.session import ship_package, table_path

BLOCK_ROWS = 4096  # vectors in a block
TILE_ROWS = 1024   # candidates multiplied at a time


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 with a scale each, and the length of the rounding error."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of two arrays in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def best_in_block(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple]]:
    """For each query its k nearest of the block as (-cosine, vec_id), nearest first."""
    best: list[list[tuple]] = [[] for _ in ids]
    q_int, q_scale, q_error = quantised(queries)
    for start in range(0, len(others), TILE_ROWS):
        names, tile = others[start:start + TILE_ROWS], vectors[start:start + TILE_ROWS]
        c_int, c_scale, c_error = quantised(tile)
        # Whole numbers below 2^53 are exact in double precision, whatever the order of the sum.
        product = (q_int.astype(np.float64) @ c_int.T.astype(np.float64)) * q_scale[:, None] * c_scale
        error = q_error[:, None] + (1 + q_error[:, None]) * c_error + 1e-9
        own = ids[:, None] == names
        lower, upper = np.where(own, -np.inf, product - error), np.where(own, -np.inf, product + error)
        reach = np.partition(lower, -k, axis=1)[:, -k] if len(names) >= k else np.full(len(ids), -np.inf)
        reach = np.maximum(reach, [-heap[-1][0] - 1e-9 if len(heap) == k else -np.inf for heap in best])
        at_q, at_c = np.nonzero((upper >= reach[:, None]) & ~own)
        scores = np.concatenate([np.zeros(0), *(cosine(queries[at_q[i:i + 65536]], tile[at_c[i:i + 65536]])
                                                for i in range(0, len(at_q), 65536))])
        order = np.lexsort((names[at_c], -scores, at_q))
        at_q, scores, found = at_q[order], scores[order], names[at_c[order]]
        first = np.searchsorted(at_q, np.arange(len(ids) + 1))
        for q in np.unique(at_q).tolist():
            few = slice(first[q], min(first[q + 1], first[q] + k))
            best[q] = list(islice(heapq.merge(best[q], zip((-scores[few]).tolist(), found[few].tolist())), k))
    return best


def block_join(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)

    def join(queries: pa.Table, others: pa.Table) -> pa.Table:
        rows = []
        if len(queries) and len(others):
            ids = queries["vec_id"].to_numpy()
            found = best_in_block(ids, matrix(queries), others["vec_id"].to_numpy(), matrix(others), k)
            rows = [(q, name, -score) for q, best in zip(ids.tolist(), found) for score, name in best]
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()), "vec_id": pa.array([r[1] for r in rows], pa.int64()),
                         "score": pa.array([r[2] for r in rows], pa.float64())})

    return join


def nearest(vectors: DataFrame, is_query: str, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest other vectors of every query by cosine.

    `vectors` needs vec_id and embedding; `is_query` is a SQL condition that selects
    the queries. Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id. Vectors that are null, empty, zero or hold null or non-finite components take
    no part, and only vectors of equal length are compared. A vec_id that occurs more
    than once counts once, with its smallest vector.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
             .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
             .groupBy("vec_id").agg(F.min("embedding").alias("vector")).withColumn("size", F.size("vector")))
    blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-vectors.filter(is_query).count() // block_rows))
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = clean.filter(is_query).withColumn("q", block(query_blocks, 1)).withColumn("c", every(blocks))
    others = clean.withColumn("c", block(blocks, 2)).withColumn("q", every(query_blocks))
    found = (queries.groupBy("size", "q", "c").cogroup(others.groupBy("size", "q", "c"))
             .applyInArrow(block_join(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours in `embeddings` of every fiftieth vector."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id % 50 = 0")
