"""Exact top-k vector search with Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size.  Within a block every dimension
has its list of vectors sorted by value.  A query reads its lists from the
best end on, scores what it meets in full, and stops once the best score that
an unmet vector could have is below its k-th result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_BLOCK_ROWS = 4096
FIRST_DEPTH = 8


class SortedLists:
    """The per-dimension lists of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(self.vectors, self.order.T, axis=0).T

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than the query's own, ties to smaller ids."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        up = query[used] > 0
        met = np.zeros(n, bool)
        scored = self.ids == query_id
        best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth = min(FIRST_DEPTH, n)
        while True:
            if len(used) and depth < n:
                met[self.order[used[up], n - depth :]] = True
                met[self.order[used[~up], :depth]] = True
                edge = np.where(up, self.values[used, n - depth], self.values[used, depth - 1])
                bound = int(edge @ query[used])
            else:
                met[:] = True
                bound = None
            new = np.flatnonzero(met & ~scored)
            scored[new] = True
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(best) > k:
                top = np.lexsort((best, -scores))[:k]
                best, scores = best[top], scores[top]
            # An unmet vector may tie with the bound and win by its smaller id.
            if bound is None or (len(best) == k and scores.min() > bound):
                top = np.lexsort((best, -scores))
                return self.ids[best[top]], scores[top]
            depth = min(n, depth * 4)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.flatten() if not isinstance(flat, pa.ChunkedArray) else pa.concat_arrays([c.flatten() for c in flat.chunks])
    return flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _search_block(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(vectors):
            width = queries["width"][0].as_py()
            lists = SortedLists(vectors["id"].to_numpy(), _matrix(vectors["v"], width))
            for query_id, query in zip(queries["id"].to_numpy(), _matrix(queries["v"], width)):
                ids, scores = lists.search(query_id, query, k)
                rows.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) if rows else np.empty(0, np.int64) for c in (zip(*rows) if rows else ((), (), ()))]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, <id_col>, score``.

    Vectors are arrays of integers whose products fit 64 bits.  A query does
    not find itself, ties go to smaller ids, and with fewer than ``k`` others
    all are returned.  Only vectors of equal length are compared.  Rows with a
    null id, vector or component take no part; of rows that repeat an id the
    greatest vector counts; empty tables give no rows.  All blocks of vectors
    meet all blocks of queries, each pair in a task of its own.
    """

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
        rows = rows.filter("id is not null and size(v) > 0 and not exists(v, x -> x is null)")
        return rows.groupBy("id").agg(F.max("v").alias("v")).withColumn("width", F.size("v"))

    spark = vectors.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(vectors.count() / BLOCK_ROWS), partitions)
    query_blocks = math.ceil(max(1, queries.count()) / QUERY_BLOCK_ROWS)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own)
        return clean(df).select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    keys = ["width", "block", "query_block"]
    left = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
    right = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_search_block(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 10 nearest others of every hundredth embedding, by inner product in steps of 1/1024."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    finite = "size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    scaled = F.expr("transform(embedding, x -> floor(1024D * cast(x as double)))")
    vectors = rows.filter(finite).select("vec_id", scaled.alias("v"))
    return exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"), 10, "vec_id", "v")
