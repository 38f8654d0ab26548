"""Clusters of vectors around centroids, with exact whole-number distances.

Distances to a few fixed pivots are stored with each vector once. By the
triangle inequality, the difference of two distances to one pivot is a lower
bound of the distance between a vector and a centroid, so most centroids are
ruled out for a vector without being compared with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored
from ledgerlake.sources.tables import SourceTables

#: Components at or beyond this size are refused: squared distances must fit into 64 bits.
LARGEST = 2.0**19
SCALE = 256
#: Vectors compared at once; bounds the memory of a task.
STEP = 2048


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """Vectors of ``dims`` finite components, each as floor(256 * x); others are left out."""
    fit = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where((F.size("embedding") == dims) & fit).select("vec_id", whole.alias("v"))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def spread_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those taken before it."""
    taken = vectors[:1]
    gap = squared(vectors, taken[0])
    while len(taken) < count and gap.max() > 0:
        taken = np.vstack([taken, vectors[gap.argmax()]])
        gap = np.minimum(gap, squared(vectors, taken[-1]))
    return taken


def nearest(vectors: np.ndarray, reach: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the smaller number on a tie.

    ``reach`` holds the distances of the vectors to the pivots.
    """
    near = np.sqrt(squared(centroids[:, None], pivots[None]).astype(float))
    low = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(low, np.abs(reach[:, p, None] - near[None, :, p]), out=low)
    best = squared(vectors, centroids[low.argmin(1)])
    # The margin covers the rounding of stored distances to 32 bits.
    margin = (reach.max(1) + near.max()) * 2.0**-22
    rows, numbers = np.nonzero(low <= (np.sqrt(best.astype(float)) + margin)[:, None])
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[rows, numbers] = squared(vectors[rows], centroids[numbers])
    cluster = exact.argmin(1)
    return cluster, exact[np.arange(len(vectors)), cluster]


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in steps of bounded size, with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            part = batch.slice(start, STEP)
            yield part, matrix(part["v"]).astype(np.int64)


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: str = "2:", pivots: int = 16) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``cluster`` and squared ``distance``, and the centroids that they refer to.

    ``vectors`` has vec_id and embedding; other columns are ignored. Vectors
    with another number of components, with a null, NaN or infinite one, or
    with one of 2^19 or more are left out. The first centroids are the ``k``
    vectors whose id hashes lowest after ``seed`` (those without an id last),
    or all vectors if there are fewer. A round moves each centroid to the
    rounded-down mean of its vectors; one without vectors stays. Rows that
    repeat count each time. Without vectors there are no clusters.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims)
    rank = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(rank.asc_nulls_last(), "v").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, dims), np.int64)
    centroids = np.array([r.v for r in first], np.int64)
    fixed = spread_pivots(centroids, pivots)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, v in steps(batches):
            reach = np.sqrt(squared(v[:, None], fixed[None]).astype(float)).astype(np.float32)
            ends = pa.array(np.arange(len(v) + 1) * len(fixed), pa.int32())
            yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["v"], pa.ListArray.from_arrays(ends, pa.array(reach.ravel()))], ["vec_id", "v", "reach"])

    table = stored(whole.mapInArrow(measured, "vec_id long, v array<int>, reach array<float>"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for rows, v in steps(batches):
            cluster, _ = nearest(v, matrix(rows["reach"]), centroids, fixed)
            np.add.at(sums, cluster, v)
            counts += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(counts)
        columns = [held.astype(np.int32), counts[held], *sums[held].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "n", *names])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, v in steps(batches):
            cluster, distance = nearest(v, matrix(rows["reach"]), centroids, fixed)
            yield pa.RecordBatch.from_arrays([rows["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    names = [f"s{i}" for i in range(dims)]
    for _ in range(rounds):
        # At most k rows reach the driver: one sum for each centroid.
        moved = table.mapInArrow(summed, "cluster int, n long, " + ", ".join(f"{c} long" for c in names)).groupBy("cluster").agg(*[F.sum(c).alias(c) for c in ["n", *names]])
        centroids = centroids.copy()
        for r in moved.collect():
            centroids[r.cluster] = [r[c] // r.n for c in names]
    return table.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every vector, with the summed distances of clusters and of all vectors."""
    found, centroids = cluster_vectors(SourceTables(spark, source_dir).read("embeddings"))
    found = stored(found)
    spent = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(i, spent.get(i, 0), sum(spent.values()), m) for i, m in enumerate(marks)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
