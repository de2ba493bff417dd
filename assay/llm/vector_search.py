"""Exact nearest neighbours by inner product, with a three-phase uniform threshold.

The components are cut into ``lists`` groups.  First, every block of vectors
lists them by the first group's part of the score and gathers the head of the
list with exact scores; the k-th best over all blocks is a safe cutoff for a
query, the same for every block.  Each block then adds up all groups but the
last and collects the entries that can still reach the cutoff, since the last
part is at most the product of the two lengths there.  Only for those the
remaining scores are resolved exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
LISTS = 4

# Entries of a local list that are scored exactly for the cutoff, for each result wanted.
HEADS = 4

# Pairs whose exact scores are computed at a time.
PAIRS = 1 << 16

# Vectors and queries that one task compares at a time.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024

_LOWEST = np.iinfo(np.int64).min


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): every component as floor(scale * x); unusable vectors are left out.

    Those are null or empty ones and any with a null or non-finite component.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _groups(width: int, lists: int) -> list[slice]:
    """The groups of neighbouring components, of about equal size."""
    n = min(lists, width)
    return [slice(width * i // n, width * (i + 1) // n) for i in range(n)]


def exact_scores(queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Integer inner products of the given pairs."""
    out = np.empty(len(row), np.int64)
    for i in range(0, len(row), PAIRS):
        own = slice(i, i + PAIRS)
        out[own] = np.einsum("ij,ij->i", queries[row[own]], vectors[column[own]])
    return out


def list_heads(queries: np.ndarray, vectors: np.ndarray, other: np.ndarray, size: int, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` pairs of each query that lead by the first group of components, among those that ``other`` allows."""
    first = _groups(queries.shape[1], lists)[0]
    part = np.where(other, queries[:, first].astype(float) @ vectors[:, first].astype(float).T, -np.inf)
    size = min(size, len(vectors))
    column = np.argpartition(-part, size - 1, axis=1)[:, :size].ravel()
    row = np.repeat(np.arange(len(queries)), size)
    allowed = other[row, column]
    return row[allowed], column[allowed]


def sufficient_entries(queries: np.ndarray, vectors: np.ndarray, other: np.ndarray, cutoff: np.ndarray,
                       lists: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that can reach their query's cutoff, by all groups of components but the last.

    Sums are doubles; the slack covers their rounding many times over, so no pair is lost.
    """
    last = _groups(queries.shape[1], lists)[-1]
    q, v = queries.astype(float), vectors.astype(float)
    length = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    most = q[:, :last.start] @ v[:, :last.start].T
    most += np.outer(length(q[:, last]), length(v[:, last]))
    most += np.outer(1e-9 * length(q), length(v))
    return np.nonzero((most >= cutoff[:, None]) & other)


def _ranked(query: np.ndarray, vector: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Which entries are among the ``top`` of their query, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < top]


def _entries(query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vector, pa.int64()),
                     "score": pa.array(score, pa.int64())})


def _compare(top: int, lists: int, cutoffs: bool):
    """Best entries between a block of queries and one of vectors: of the list heads, or of all that reach the cutoffs."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            none = np.zeros(0, np.int64)
            return _entries(none, none, none)
        query_ids, ids = queries.column("of").to_numpy(), vectors.column("vec_id").to_numpy()
        left, right = _matrix(queries, "query"), _matrix(vectors, "vector")
        other = query_ids[:, None] != ids[None, :]
        if cutoffs:
            row, column = sufficient_entries(left, right, other, queries.column("cutoff").to_numpy().astype(float), lists)
        else:
            row, column = list_heads(left, right, other, HEADS * top, lists)
        score = exact_scores(left, right, row, column)
        best = _ranked(row, ids[column], score, top)
        return _entries(query_ids[row[best]], ids[column[best]], score[best])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP, lists: int = LISTS,
            block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` vectors for each query, itself left out.

    Both tables hold (vec_id, vector) with whole numbers.  Ties go to the
    smaller vec_id; a query with fewer candidates gets them all.  Vectors are
    compared with queries of the same number of components.  Blocks of vectors
    meet blocks of queries, so a task holds one of each at any size.  Vectors
    that share a vec_id are candidates each; as queries they count once, with
    the smallest vector.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    spread = lambda n, size: max(1, -(-n // size))
    n_blocks, q_blocks = spread(vectors.count(), block_vectors), spread(queries.count(), block_queries)
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    keys = ["width", "block", "query_block"]
    right = vectors.select("vec_id", "vector", F.size("vector").alias("width"), place(n_blocks).alias("block"),
                           F.explode(numbers(q_blocks)).alias("query_block"))

    def left(table: DataFrame, *more: str) -> DataFrame:
        return table.select(F.col("vec_id").alias("of"), F.col("vector").alias("query"), *more,
                            F.size("vector").alias("width"), place(q_blocks).alias("query_block"),
                            F.explode(numbers(n_blocks)).alias("block"))

    schema = "query_id long, vec_id long, score long"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    heads = left(queries).groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare(top, lists, False), schema)
    cutoffs = (heads.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == top)
               .select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    ready = queries.join(cutoffs, "vec_id", "left").fillna({"cutoff": int(_LOWEST)})
    found = left(ready, "cutoff").groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _compare(top, lists, True), schema)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five best matches of each embedding whose id is divisible by ``every``, among all embeddings."""
    vectors = integer_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
