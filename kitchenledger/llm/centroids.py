"""Group embedding vectors around centroids, exactly and in whole numbers.

The nearest centroid is found by the threshold algorithm. For every dimension
the centroids are sorted by value, and the lists are walked outwards from the
vector's own value. A centroid not yet met lies at least as far away as the
frontier of every list, so the walk ends once the squared frontier distances add
up to more than the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

LIMIT = 2**27  # larger components are held here, so that squared distances fit 64 bits
BLOCK = 2048


def whole_vectors(column: pa.ListArray, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have ``size`` finite components, and these components as whole numbers."""
    right = pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(column.filter(pa.array(right))).cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)  # nulls become NaN
    finite = np.isfinite(values).all(1)
    right[right] = finite
    return right, np.clip(np.floor(scale * values[finite]), -LIMIT, LIMIT).astype(np.int64)


class SortedLists:
    """The centroids sorted by value in every dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        edge = np.full((1, centroids.shape[1]), 2 * LIMIT)
        self.values = np.concatenate([-edge, np.take_along_axis(centroids, self.order, 0), edge])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; the smallest number among equals."""
        found = [self.walk(vectors[i:i + BLOCK]) for i in range(0, len(vectors), BLOCK)]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, dims = self.centroids.shape
        column = np.arange(dims)
        distance = np.full((len(vectors), k), np.iinfo(np.int64).max)
        right = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in column], 1)
        left, active = right - 1, np.arange(len(vectors))
        while len(active):
            at = vectors[active]
            below, above = at - self.values[left, column], self.values[right, column] - at
            down = below <= above
            met = np.zeros((len(active), k), bool)
            met[np.arange(len(active))[:, None], self.order[np.where(down, left, right) - 1, column]] = True
            row, centroid = np.nonzero(met & (distance[active] == np.iinfo(np.int64).max))
            distance[active[row], centroid] = ((at[row] - self.centroids[centroid]) ** 2).sum(1)
            frontier = (np.minimum(below, above) ** 2).sum(1)
            best = distance[active]
            on = (frontier <= best.min(1)) & (best.max(1) == np.iinfo(np.int64).max)
            left, right, active = (left - down)[on], (right + ~down)[on], active[on]
        nearest = distance.argmin(1)
        return nearest, distance[np.arange(len(vectors)), nearest]


def first_centroids(vectors: DataFrame, k: int, size: int, scale: float, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, as whole numbers."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right, whole = whole_vectors(batch.column(1), size, scale)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(right)), pa.array(list(whole), pa.list_(pa.int64()))],
                                             ["hash", "vector"])

    hashed = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256).alias("hash"),
                            "embedding")
    schema = StructType([hashed.schema["hash"], StructField("vector", ArrayType(LongType()))])
    rows = hashed.mapInArrow(usable, schema).orderBy("hash", "vector").limit(k).collect()
    return np.array([row.vector for row in rows], np.int64).reshape(-1, size)


def moved(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down; those without vectors stay."""
    size = centroids.shape[1]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, sums = SortedLists(centroids), np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            _, whole = whole_vectors(batch.column(0), size, scale)
            np.add.at(sums, lists.nearest(whole)[0], np.insert(whole, size, 1, axis=1))
        row, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(place), pa.array(sums[row, place])], ["row", "place", "total"])

    # One row per task, centroid and component, summed on the cluster; centroids x components come back.
    parts = vectors.select("embedding").mapInArrow(totals, "row long, place long, total long")
    sums = np.zeros((len(centroids), size + 1), object)
    for row in parts.groupBy("row", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.row, row.place] = int(row.total)
    return np.array([[total // line[-1] for total in line[:-1]] if line[-1] else old
                     for line, old in zip(sums.tolist(), centroids.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``k`` centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as
    floor(``scale`` * x). Rows without exactly ``size`` components, or with a null
    or non-finite one, are left out. Fewer than ``k`` vectors give fewer centroids
    and no vectors an empty result. Returns ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all; null where a sum exceeds 64 bits) and ``centroid_sha256``.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, k, size, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedLists(centroids) if len(centroids) else None
        for batch in batches if lists else ():
            right, whole = whole_vectors(batch.column(1), size, scale)
            cluster, distance = lists.nearest(whole)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(right)), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    given = vectors.select("vec_id", "embedding")
    fields = f"vec_id {given.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    assigned = given.mapInArrow(assign, fields).checkpoint()
    wide = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = assigned.groupBy("cluster").agg(wide.alias("sum"))
    total = sums.agg(F.sum("sum").cast("decimal(38,0)").try_cast("long")).first()[0]
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
                                    "cluster int, centroid_sha256 string")
    of_cluster = sums.join(digests, "cluster").select(
        "cluster", F.col("sum").try_cast("long").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
