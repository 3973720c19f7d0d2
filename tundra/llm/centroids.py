"""Group vectors around centroids (k-means) in exact integer arithmetic.

Vectors are scaled to integers.  Each round assigns every vector to its nearest centroid and moves
each centroid to the mean of its vectors.  The search is the equal-average equal-variance one:
centroids are sorted by the mean of their components, and a vector scans them outwards from its own
mean.  The differences of the means and of the deviations from them give a lower bound for the
distance: once the means alone are too far apart, the rest of that side can't win, and a centroid
whose bound is too large is passed over.  The others are compared in integers, so that ties and sums
don't depend on how the vectors are spread.

Every task sends one row of sums per centroid and the driver keeps just the centroids; vectors
are never shuffled.

Defined results for unusual rows: vectors of another length, or with a component that is NULL or
not finite, are left out; components beyond ``LIMIT`` count as ``LIMIT``, so that squared
distances fit into a long; rows that repeat an id count one by one; with fewer vectors than
centroids wanted, each vector is one; columns other than the id and the vector are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundra.sources.tables import load

LIMIT = 1 << 26


def whole_vectors(column: pa.Array, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a list column as integers, floor(scale * x), and their places."""
    lists = column.cast(pa.list_(pa.float64()))
    offsets = lists.offsets.to_numpy()
    fits = np.flatnonzero((np.diff(offsets) == size) & lists.is_valid().to_numpy(zero_copy_only=False))
    values = lists.values.to_numpy(zero_copy_only=False)
    rows = values[offsets[fits][:, None] + np.arange(size)] if len(fits) else np.empty((0, size))
    finite = np.isfinite(rows).all(axis=1)
    return np.floor(rows[finite] * scale).clip(-LIMIT, LIMIT).astype(np.int64), fits[finite]


class Search:
    """Finds the nearest of some centroids; the smaller number wins a tie."""

    def __init__(self, centroids: np.ndarray):
        self.order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.order]
        self.sums, self.deviations = self.features(self.centroids)

    @staticmethod
    def features(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the components, and the length of what differs from their mean."""
        means = vectors.mean(axis=1, keepdims=True)
        return vectors.sum(axis=1).astype(float), np.linalg.norm(vectors - means, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroid number and squared distance for each vector."""
        n, size = vectors.shape
        sums, deviations = self.features(vectors)
        best = np.full(n, np.iinfo(np.int64).max)
        number = np.full(n, len(self.order))
        up = np.searchsorted(self.sums, sums)
        down = up - 1
        ends = np.concatenate(([-np.inf], self.sums, [np.inf]))  # place i is at i + 1
        todo = np.arange(n)
        while len(todo):
            above, below = ends[up[todo] + 1] - sums[todo], sums[todo] - ends[down[todo] + 1]
            gap = np.minimum(above, below)
            # The means' part of the bound; a billionth less, for rounding.
            apart = gap * gap / size * (1 - 1e-9)
            near = apart <= best[todo]
            near &= np.isfinite(gap)
            todo, apart, rising = todo[near], apart[near], (above <= below)[near]
            at = np.where(rising, up[todo], down[todo])
            up[todo] += rising
            down[todo] -= ~rising
            other = np.abs(self.deviations[at] - deviations[todo]) - 1e-9 * (self.deviations[at] + deviations[todo])
            open_ = apart + np.maximum(other, 0) ** 2 <= best[todo]
            rows, at = todo[open_], at[open_]
            differences = vectors[rows] - self.centroids[at]
            distance = np.einsum("ij,ij->i", differences, differences)
            wins = (distance < best[rows]) | ((distance == best[rows]) & (self.order[at] < number[rows]))
            best[rows[wins]], number[rows[wins]] = distance[wins], self.order[at[wins]]
        return number, best


def assigned(vectors: DataFrame, centroids: np.ndarray, scale: float) -> DataFrame:
    """(vec_id, cluster, distance) for every usable vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centroids)
        for batch in batches:
            rows, places = whole_vectors(batch.column(1), centroids.shape[1], scale)
            number, distance = search.nearest(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_sums(vectors: DataFrame, centroids: np.ndarray, scale: float) -> dict[int, tuple[int, int, list[int]]]:
    """For each centroid with vectors: their number, summed distance and summed components."""
    size = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums = Search(centroids), np.zeros((len(centroids), size + 2), np.int64)
        for batch in batches:
            rows, _ = whole_vectors(batch.column(1), size, scale)
            number, distance = search.nearest(rows)
            order = np.argsort(number, kind="stable")
            if len(order):
                first = np.flatnonzero(np.diff(number[order], prepend=-1))
                parts = np.column_stack((np.ones(len(rows), np.int64), distance, rows))[order]
                sums[number[order][first]] += np.add.reduceat(parts, first)
        own = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(sums[own].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    found = (vectors.mapInArrow(add_up, "cluster int, sums array<long>").groupBy("cluster")
             .agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(size + 2))).alias("sums")).collect())
    return {r.cluster: (r.sums[0], r.sums[1], r.sums[2:]) for r in found}


def first_centroids(vectors: DataFrame, k: int, size: int, scale: float, rank: Column) -> np.ndarray:
    """The ``k`` usable vectors that are first by ``rank``."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = whole_vectors(batch.column(1), size, scale)
            # Only the first of each batch can be among the first of all.
            some = np.argsort(batch.column(2).take(pa.array(places)).to_numpy(zero_copy_only=False), kind="stable")[:k]
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(places[some])), pa.array(rows[some].tolist(), pa.list_(pa.int64()))], ["rank", "vector"])
    ranked = vectors.select("*", rank.alias("rank")).mapInArrow(usable, "rank string, vector array<long>")
    rows = ranked.orderBy("rank", "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64).reshape(-1, size)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors`` (vec_id, embedding) to ``k`` centroids after ``rounds`` rounds.

    The first centroids are picked by a hash of the seed and the id.  Returns a row per
    usable vector -- vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all), centroid_sha256 -- and the centroids."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    centroids = first_centroids(vectors, k, size, scale, F.sha2(name, 256))
    for _ in range(rounds):
        for cluster, (n, _, sums) in cluster_sums(vectors, centroids, scale).items():
            centroids[cluster] = [s // n for s in sums]
    inertia = {c: distance for c, (_, distance, _) in cluster_sums(vectors, centroids, scale).items()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    own = F.array(*(F.struct(F.lit(inertia.get(i, 0)).cast("long").alias("inertia"), F.lit(d).alias("sha")) for i, d in enumerate(digests)))
    known = own if digests else F.array().cast("array<struct<inertia:long,sha:string>>")
    found = assigned(vectors, centroids, scale).select(
        "vec_id", "cluster", "distance", F.get(known, "cluster")["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(known, "cluster")["sha"].alias("centroid_sha256"))
    return found, centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clusters of all embeddings of 64 components, around 16 centroids."""
    return cluster_vectors(load(spark, data_dir, "embeddings"))[0]
