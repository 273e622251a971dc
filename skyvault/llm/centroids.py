"""Centroid clustering of whole-number vectors, with Ptolemy's inequality to spare most distance computations.

For any vector x, centroid c and pivots p and s, Ptolemy's inequality gives

    |x - c| * |p - s|  >=  | |x - p| * |c - s|  -  |x - s| * |c - p| |

The pivots are the first centroids and never move, so each vector's distances to them are computed once and stored beside
it. In every round the stored distances bound each centroid's distance from below; only centroids whose bound doesn't
exceed the best exact distance are compared with the vector itself. Bounds are rounded down, so no nearest centroid is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.llm.shared import keep, map_batches
from skyvault.session import ship_package

_ROUNDING = 32 * np.finfo(np.float64).eps    # more than all rounding errors of a bound together


def whole_numbers(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column with exactly ``size`` finite components, and their components x as floor(scale * x).

    Components are held within a range in which no squared distance exceeds 64 bits (2**27 either way for 64 components).
    """
    rows = np.flatnonzero(pc.equal(pc.list_value_length(column), size).fill_null(False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(math.nan)
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    most = math.isqrt(2**62 // size) // 2
    return rows[finite], np.clip(np.floor(values[finite] * scale), -most, most).astype(np.int64)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a list column."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    diff = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", diff, diff)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each point to each of a few others."""
    return np.sqrt(np.stack([squared(points, o) for o in others], axis=1).astype(np.float64))


@dataclass
class Bounds:
    """The centroids of a round with what their lower bounds need: fixed pivot pairs and distances to the pivots."""

    centroids: np.ndarray
    pivots: np.ndarray

    def __post_init__(self):
        between = distances(self.pivots, self.pivots)
        partner = between.argmax(axis=1)     # each pivot is paired with the one farthest from it
        pairs = {(min(p, s), max(p, s)) for p, s in enumerate(partner.tolist()) if between[p, s] > 0}
        self.pairs = [(p, s, between[p, s]) for p, s in sorted(pairs)]
        self.to_pivots = distances(self.centroids, self.pivots)

    def below(self, to_pivots: np.ndarray) -> np.ndarray:
        """For each vector, given by its distances to the pivots, a number that no centroid's squared distance is below."""
        least = np.zeros((len(to_pivots), len(self.centroids)))
        for p, s, apart in self.pairs:
            one = to_pivots[:, p, None] * self.to_pivots[:, s]
            two = to_pivots[:, s, None] * self.to_pivots[:, p]
            np.maximum(least, (np.abs(one - two) - _ROUNDING * (one + two)) / apart, out=least)
        return least * least * (1 - _ROUNDING)

    def nearest(self, points: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the smaller number among equals, and the squared distance."""
        least, row = self.below(to_pivots), np.arange(len(points))
        guess = least.argmin(axis=1)
        best = squared(points, self.centroids[guess])
        exact = np.full(least.shape, np.iinfo(np.int64).max)
        exact[row, guess] = best
        least[row, guess] = np.inf
        rows, left = np.nonzero(least <= best[:, None])
        exact[rows, left] = squared(points[rows], self.centroids[left])
        cluster = exact.argmin(axis=1)
        return cluster, exact[row, cluster]


def cluster_vectors(vectors: DataFrame, id_column: str, vector_column: str, clusters: int = 16, rounds: int = 3, size: int = 64,
                    scale: int = 64, seed: str = "1") -> DataFrame:
    """Lloyd's clustering of all vectors of ``size`` finite components, each component x taken as floor(scale * x).

    The first centroids are the vectors whose id has the smallest SHA-256 after ``<seed>:``. Each round moves every centroid
    to the floor of its vectors' mean; one that has none stays. All arithmetic is exact, so reruns agree.

    One row for each vector: the id, cluster (from 0), distance (squared), cluster_inertia and inertia (distance summed over
    the cluster and over all; null if beyond 64 bits) and centroid. Rows without a vector, or with another number of
    components, a null or a non-finite one, are left out. Repeated rows count each time. Fewer vectors than ``clusters`` give
    as many clusters as there are vectors, none an empty table. Other columns of ``vectors`` don't matter.

    Only the centroids and their sums pass through the driver: ``clusters`` rows, whatever the input.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    id_type = given.schema["id"].dataType.simpleString()

    def numbers(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, points = whole_numbers(batch.column(1), size, scale)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists(points, pa.int32())], ["id", "point"])

    points = map_batches(given, numbers, f"id {id_type}, point array<int>")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(drawn, "point").limit(clusters).collect()
    described = f"{id_column} {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], described)
    pivots = np.array([r["point"] for r in first], dtype=np.int64)

    def measured(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        to_pivots = distances(matrix(batch.column(1), size), pivots)
        yield pa.RecordBatch.from_arrays([*batch.columns, lists(to_pivots, pa.float64())], ["id", "point", "to_pivots"])

    stored = keep(map_batches(points, measured, f"id {id_type}, point array<int>, to_pivots array<double>"), "vectors")
    centroids = pivots
    for _ in range(rounds):
        centroids = _moved(stored, Bounds(centroids, pivots))
    bounds = Bounds(centroids, pivots)

    def assigned(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cluster, distance = bounds.nearest(matrix(batch.column(1), size), matrix(batch.column(2), len(pivots)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    found = keep(map_batches(stored, assigned, f"id {id_type}, cluster int, distance long"), "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())

    def fitting(total) -> int | None:
        return int(total) if total < 2**63 else None

    summary = [(c, fitting(t), fitting(sum(sums.values())), centroids[c].tolist()) for c, t in sums.items()]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _moved(stored: DataFrame, bounds: Bounds) -> np.ndarray:
    """The centroids after one round: each task adds up its own vectors, Spark the tasks' sums."""
    k, size = bounds.centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), dtype=np.int64)      # the last column counts
        for batch in batches:
            points = matrix(batch.column(1), size).astype(np.int64)
            cluster, _ = bounds.nearest(points, matrix(batch.column(2), bounds.pivots.shape[0]))
            for c in np.unique(cluster):
                mine = points[cluster == c]
                total[c, :size] += mine.sum(axis=0)
                total[c, size] += len(mine)
        at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at[0], pa.int32()), pa.array(at[1], pa.int32()), pa.array(total[at])], ["c", "i", "total"])

    total = np.zeros((k, size + 1), dtype=np.int64)
    for c, i, t in stored.mapInArrow(sums, "c int, i int, total long").groupBy("c", "i").agg(F.sum("total")).collect():
        total[c, i] = t
    some = total[:, size] > 0
    moved = bounds.centroids.copy()
    moved[some] = total[some, :size] // total[some, size:]
    return moved
