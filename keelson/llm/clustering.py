"""Clustering of vectors around centroids, in exact integers.

Distances from every vector to a few fixed vectors, the pivots, are computed
once and stored beside it. By the triangle inequality, a vector is at least as
far from a centroid as their distances to any pivot differ. So each round a
vector meets its centroids in the order of that lower bound and computes exact
distances only until the bound exceeds the nearest one found.

A round moves one sum of vectors per task and centroid, merged in a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson import session
from keelson.llm import tables

DIMENSIONS = 64
SCALE = 64
ROUNDING = 1e-12          # far above the relative error of a distance in doubles
SMALL = float(1 << 27)    # squared distances of smaller components fit a long


def integers(points: np.ndarray) -> np.ndarray:
    """Whole-numbered doubles as integers whose squared distances are exact:
    64-bit ones, or Python's if a component is too large for them."""
    if np.abs(points).max(initial=0) < SMALL:
        return points.astype(np.int64)
    return np.array([[int(x) for x in row] for row in points], object)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Components times 64, rounded down."""
    return integers(np.floor(vectors * SCALE))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows, exact."""
    return ((a - b) ** 2).sum(-1)


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One column of distances per pivot."""
    return np.stack([np.sqrt(squared(points, p).astype(float)) for p in pivots], 1)


def nearest(points: np.ndarray, known: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of and squared distance to each point's nearest centroid (ties:
    the smaller number), and how many exact distances that took.

    ``known`` has the points' distances to the pivots.
    """
    bound = np.zeros((len(points), len(centroids)))
    for column, row in zip(known.T, to_pivots(centroids, pivots).T):
        apart = np.abs(column[:, None] - row) - ROUNDING * (column[:, None] + row)
        np.maximum(bound, apart, out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    rows = np.arange(len(points))
    choice = order[:, 0].copy()
    best = squared(points, centroids[choice])
    computed = len(points)
    for k in range(1, len(centroids)):
        near = np.sqrt(best[rows].astype(float)) * (1 + ROUNDING)
        rows = rows[bound[rows, order[rows, k]] <= near]
        if not len(rows):
            break
        other = order[rows, k]
        distance = squared(points[rows], centroids[other])
        computed += len(rows)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (other < choice[rows]))
        at = rows[closer.astype(bool)]
        best[at], choice[at] = distance[closer.astype(bool)], other[closer.astype(bool)]
    return choice, best, computed


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding``: the vectors with exactly 64 finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x * SCALE) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where((F.size("embedding") == DIMENSIONS) & finite))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hashes of seed and id (repeated ids:
    the smaller vector first)."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(key, "embedding").limit(k).select("embedding").collect()
    return scaled(np.array([row["embedding"] for row in rows], float).reshape(-1, DIMENSIONS))


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds and a last assignment:
    ``vec_id, cluster, distance`` (squared), ``cluster_inertia, inertia`` and
    ``centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors of another length and
    those with a null, infinite or undefined component are left out; repeated
    rows count each time. With fewer than ``k`` vectors each starts a cluster;
    without any there are no rows. A sum or distance too large for a long is null.
    """
    spark = vectors.sparkSession
    session.ship_package(spark)
    vectors = usable(vectors)
    pivots = centroids = first_centroids(vectors, k, seed)

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.floor(_rows(batch.column("embedding"), DIMENSIONS) * SCALE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), _lists(points), _lists(to_pivots(integers(points), pivots))],
                ["vec_id", "point", "known"])

    if not len(pivots):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia "
                                         "long, inertia long, centroid_sha256 string")
    stored = tables.materialise(vectors.mapInArrow(
        with_distances, "vec_id long, point array<double>, known array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, ...]:
        own = integers(_rows(batch.column("point"), DIMENSIONS))
        choice, distance, _ = nearest(own, _rows(batch.column("known"), len(pivots)), centres, pivots)
        return own, choice, distance

    for _ in range(rounds):
        def summed(batches: Iterator[pa.RecordBatch], centres=centroids) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(centres), DIMENSIONS + 1), object)
            for batch in batches:
                own, choice, _ = assigned(batch, centres)
                for c in np.unique(choice):
                    members = own[choice == c]
                    totals[c] += np.append(members.sum(0), len(members)).astype(object)
            yield pa.RecordBatch.from_pydict({"totals": [[str(x) for x in totals.ravel()]]})

        totals = (stored.select("point", "known").mapInArrow(summed, "totals array<string>").rdd
                  .map(lambda row: np.array([int(x) for x in row["totals"]], object))
                  .treeReduce(np.add).reshape(len(centroids), -1))
        centroids = integers(np.array(
            [row[:-1] // row[-1] if row[-1] else old for row, old in zip(totals, centroids)], object))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, choice, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(choice, pa.int32()),
                 pa.array([int(d) if d < 1 << 63 else None for d in distance], pa.int64())],
                ["vec_id", "cluster", "distance"])

    found = tables.materialise(
        stored.mapInArrow(placed, "vec_id long, cluster int, distance long"), "clusters")
    known = F.count("distance") == F.count("*")
    sums = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(
        F.when(known, F.try_sum("distance")).alias("inertia")).collect()}  # a row per centroid
    total = None if None in sums.values() else sum(sums.values())
    about = spark.createDataFrame(
        [(c, inertia, total if total is None or total < 1 << 63 else None,
          hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
