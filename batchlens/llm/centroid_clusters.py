"""Exact k-means in which only vectors that may change sides are looked at again.

Every cluster keeps its vectors in a heap, ordered by the gap between the
distances to the second nearest and the nearest centroid.  Instead of changing
all gaps when centroids move, a cluster adds up the drift, and a vector's gap
is stored offset by the drift so far.  Once the drift reaches a stored gap the
vector is popped, compared with all centroids and pushed anew.

The heaps are tables of sorted runs in the shared folder.  Drift only grows, so
a round pops exactly the entries between the last drift and the new one: a
filter that Parquet's statistics answer for most of the data, and no entry is
ever changed or deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from batchlens.llm.workspace import Workspace

MARGIN = 0.01
"""Taken off every gap for rounding errors; centroids are whole numbers, so they drift by 1 at least or not at all."""

LARGEST = 1 << 27
"""Components up to this size have squared distances that fit 64 bits, for vectors of up to 256 components."""


class Clusters(NamedTuple):
    """``vectors`` has a row per vector: its id, ``cluster`` and squared ``distance``."""

    vectors: DataFrame
    centroids: list[list[int]]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid, all of them whole numbers."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if largest > LARGEST:
        raise ValueError(f"components must not exceed {LARGEST}")
    if vectors.shape[1] * (2 * int(largest)) ** 2 < 1 << 53:
        # Whole numbers of this size stay exact as doubles, which multiply faster.
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v * v).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * (v @ c.T)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _push(centroids: np.ndarray, spent: np.ndarray):
    """Heap entries of vectors under the given centroids; ``was`` is the cluster that they come from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(_matrix(batch.column(1), centroids.shape[1]), centroids)
            cluster = distances.argmin(axis=1)
            gap = np.full(len(batch), np.inf)
            if len(centroids) > 1:
                two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2])
                gap = np.maximum(two[:, 1] - two[:, 0] - MARGIN, 0)
            columns = [*batch.columns[:2], pa.array(cluster.astype(np.int32)), batch.column(2), pa.array(spent[cluster] + gap + MARGIN / 2)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "v", "cluster", "was", "gap"])

    return run


def _changed_sums(clusters: int, width: int):
    """What a run of entries adds to each cluster's component sums and, at place ``width``, to its size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, width + 1), np.int64)
        for batch in batches:
            vectors = np.column_stack([_matrix(batch.column(0), width), np.ones(len(batch), np.int64)])
            now, was = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for k in range(clusters):
                sums[k] += vectors[now == k].sum(axis=0) - vectors[was == k].sum(axis=0)
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums[cluster, place])],
            ["cluster", "place", "total"],
        )

    return run


def _distances(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(_matrix(batch.column(1), centroids.shape[1]), centroids)
            mine = distances[np.arange(len(batch)), batch.column(2).to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(mine)], ["id", "cluster", "distance"])

    return run


def _between(low: np.ndarray, high: np.ndarray) -> Column:
    """Whether an entry's gap lies above ``low`` and not above ``high`` of its cluster."""
    each = [
        (F.col("cluster") == k) & (F.col("gap") > float(a)) & (F.col("gap") <= float(b))
        for k, (a, b) in enumerate(zip(low, high))
        if b > a
    ]
    return reduce(Column.__or__, each, F.lit(False))


def cluster_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, width: int, clusters: int = 8, rounds: int = 10, seed: int = 3
) -> Clusters:
    """Lloyd's k-means over whole-number vectors, with the result that a full scan in every round would give.

    The first centroids are the vectors whose id, after the seed and a colon,
    has the smallest SHA-256.  Each round assigns every vector to its nearest
    centroid (ties to the smaller number) and moves the centroids to the means
    of their vectors, rounded down; one without vectors stays.  Vectors are
    assigned once more at the end.

    Vectors that are null, hold a null or have another length than ``width``
    take no part.  Repeated ids, and rows without one, count as vectors of
    their own.  With fewer vectors than ``clusters`` each one starts a cluster;
    an empty table gives no rows and no centroids.  Further columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "clusters")
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
    kept = kept.filter(F.expr(f"size(v) = {width} and not exists(v, x -> x is null)"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["v"] for r in kept.orderBy(order, "v").limit(clusters).collect()], np.int64).reshape(-1, width)
    id_field = StructField(id_col, vectors.schema[id_col].dataType)
    result = StructType([id_field, *StructType.fromDDL("cluster int, distance long")])
    if not len(centroids):
        return Clusters(vectors.sparkSession.createDataFrame([], result), [])

    entry = StructType([StructField("id", id_field.dataType), *StructType.fromDDL("v array<long>, cluster int, was int, gap double")])
    sums = np.zeros((len(centroids), width + 1), object)
    spent = np.zeros(len(centroids))
    runs: list[DataFrame] = []
    popped = kept.withColumn("cluster", F.lit(-1))
    for number in range(rounds + 1):
        pushed = popped.select("id", "v", "cluster").mapInArrow(_push(centroids, spent), entry)
        pushed = work.save(pushed.sortWithinPartitions("cluster", "gap"), f"run-{number}")
        runs.append(pushed)
        if number == rounds:
            break
        changed = pushed.filter("cluster != was").select("v", "cluster", "was")
        changed = changed.mapInArrow(_changed_sums(len(centroids), width), "cluster int, place int, total long")
        for row in changed.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            sums[row["cluster"], row["place"]] += int(row["total"])
        moved = np.array([[int(x) // int(s[-1]) for x in s[:-1]] if s[-1] else c for s, c in zip(sums, centroids)], np.int64)
        drift = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        if not drift.any():
            break
        others = [np.delete(drift, k).max(initial=0) for k in range(len(drift))]
        before, spent, centroids = spent, spent + drift + others, moved
        popped = reduce(DataFrame.unionByName, runs).filter(_between(before, spent))

    live = reduce(DataFrame.unionByName, runs).filter(_between(spent, np.full(len(spent), np.inf)))
    found = live.select("id", "v", "cluster").mapInArrow(_distances(centroids), StructType([entry["id"], *result[1:]]))
    found = work.save(found.withColumnRenamed("id", id_col), "assigned")
    work.drop(*runs)
    return Clusters(found, centroids.tolist())


def clustered_embeddings(spark, data_dir: str) -> DataFrame:
    """The ``embeddings`` of 64 finite components in 8 clusters, in steps of 1/1024, with the clusters' inertia."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    finite = "size(embedding) = 64 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    scaled = F.expr("transform(embedding, x -> floor(1024D * cast(x as double)))")
    found, centroids = cluster_vectors(rows.filter(finite).select("vec_id", scaled.alias("v")), "vec_id", "v", 64)
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*[F.lit(v).cast(kind) for v in values]).cast(f"array<{kind}>"), F.col("cluster"))

    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([sums.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
