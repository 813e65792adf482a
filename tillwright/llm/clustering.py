"""k-means over embeddings in whole numbers, so that a result is the same on every cluster.

Every round builds a vantage-point tree over the centroids and broadcasts it. Each vector searches the tree from its most
promising branch on and leaves out the branches that cannot hold a centroid as near as the best one found.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.session import checkpoint_root


@dataclass
class _Node:
    """A centroid, and branches as (node, least, largest distance of its centroids from this one)."""

    number: int
    branches: list[tuple[int, float, float]]


class VantageTree:
    """Exact nearest centroids by squared Euclidean distance; of equally near ones the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[_Node] = []
        if len(centroids):
            self._grow(np.arange(len(centroids)))

    def _grow(self, numbers: np.ndarray) -> int:
        here = len(self.nodes)
        node = _Node(int(numbers[0]), [])
        self.nodes.append(node)
        rest = numbers[1:]
        away = np.sqrt(_squares(self.centroids[rest], self.centroids[numbers[0]]))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                node.branches.append((self._grow(rest[half]), away[half[0]], away[half[-1]]))
        return here

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each point.

        All points search at once, each in its own order: in every step a point visits the open node with its least
        possible distance, and it is done when that exceeds its best one. Equal distances stay open for the sake of
        ties; the slack covers the rounding of square roots, while distances themselves are whole numbers.
        """
        least = np.full((len(points), len(self.nodes)), np.inf)
        least[:, :1] = 0
        best = np.full(len(points), np.iinfo(np.int64).max)
        found = np.zeros(len(points), np.int64)
        searching = np.arange(len(points))
        while len(searching):
            node = least[searching].argmin(axis=1)
            bound = least[searching, node]
            near = bound * (1 - 1e-12) - 1e-3 <= np.sqrt(best[searching])
            searching, node = searching[near], node[near]
            least[searching, node] = np.inf
            for visited in np.unique(node):
                rows = searching[node == visited]
                number = self.nodes[visited].number
                squares = _squares(points[rows], self.centroids[number])
                better = (squares < best[rows]) | ((squares == best[rows]) & (number < found[rows]))
                best[rows[better]], found[rows[better]] = squares[better], number
                away = np.sqrt(squares)
                for branch, low, high in self.nodes[visited].branches:
                    least[rows, branch] = np.maximum(0, np.maximum(low - away, away - high))
        return found, best


def _squares(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((points - centre) ** 2).sum(axis=1)


def whole_points(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, point) for vectors (vec_id, embedding) of exactly `size` components: each as floor(scale * component).

    Left out are vectors of another size, with a null or non-finite component, or so long that squared distances
    between them would not fit 64 bits.
    """
    largest = math.isqrt((2**63 - 1) // size) // 2

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["embedding"]), size), False))
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            values = np.floor(scale * values)
            kept = (np.abs(values) <= largest).all(axis=1)
            flat = pa.array(values[kept].astype(np.int32).ravel())
            points = pa.ListArray.from_arrays(pa.array(np.arange(kept.sum() + 1, dtype=np.int32) * size), flat)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(kept)), points], ["vec_id", "point"])

    ids = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(rounded, f"vec_id {ids}, point array<int>")


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["point"].flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's points, rounded down; one without points stays."""
    size = centroids.shape[1]
    tree = points.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            here = _matrix(batch, size)
            found, _ = tree.value.nearest(here)
            np.add.at(total, found, here)
            count += np.bincount(found, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
            np.repeat(used, size), np.tile(np.arange(size), len(used)), total[used].ravel(), np.repeat(count[used], size))],
            ["cluster", "place", "total", "n"])

    parts = points.mapInArrow(sums, "cluster long, place long, total long, n long")
    after = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        after[row.cluster, row.place] = int(row.total) // row.n
    tree.unpersist()
    return after


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, *, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every vector that `whole_points` keeps.

    The first centroids are the k vectors with the smallest SHA-256 of `seed:vec_id`, those without a vec_id last; with
    fewer vectors there are fewer centroids. Repeated rows count as often as they occur. `distance` is squared,
    `cluster_inertia` and `inertia` are its sums. What reaches the driver is of the size of the centroids.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    points = whole_points(vectors, size, scale).checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds):
        before, centroids = centroids, _moved(points, centroids)
        if (before == centroids).all():  # Further rounds would change nothing.
            break
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, squares = tree.value.nearest(_matrix(batch, size))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found.astype(np.int32)), pa.array(squares)],
                                             ["vec_id", "cluster", "distance"])

    ids = points.schema["vec_id"].dataType.simpleString()
    found = points.mapInArrow(assigned, f"vec_id {ids}, cluster int, distance long").checkpoint()
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    clusters = spark.createDataFrame(
        [(c, n, sum(inertia.values()), digest(centroids[c])) for c, n in sorted(inertia.items())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
