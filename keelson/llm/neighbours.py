"""Exact nearest neighbours, by comparing every query with every vector.

Queries go to all tasks in shares of bounded size, and each task compares its
vectors with a share by matrix products. A product gives a squared distance up
to a known rounding error; every pair that could be among the nearest within
that error is measured again from the differences of its components, in double
precision. So neither the number of vectors nor their lengths change what is
found. The work grows with queries times vectors.

Equal vectors are one point, so a vector that occurs a million times is
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson import session
from keelson.llm import tables

SHARE_BYTES = 64 << 20  # queries sent to the tasks at a time
TILE = 2048             # vectors and queries in one matrix product


def usable(embeddings: DataFrame) -> DataFrame:
    """The rows that take part: not those without an id, null and zero vectors,
    vectors with null or non-finite components, and vectors of another length
    than most."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    good = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(value, lambda x: x != 0))
    rows = embeddings.where(F.col("vec_id").isNotNull() & good)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0))


def nodes(rows: DataFrame, members: int = 11) -> DataFrame:
    """``node, embedding, ids``: one row per distinct vector, with the smallest
    ``vec_id`` as ``node`` and its ``members`` smallest ids."""
    first = Window.partitionBy("embedding").orderBy("vec_id")
    return (rows.select("vec_id", "embedding").distinct()
            .withColumn("k", F.row_number().over(first)).where(F.col("k") <= members)
            .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
            .select(F.get("ids", 0).alias("node"), "embedding", "ids"))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows in double precision."""
    flat = vectors.flatten() if isinstance(vectors, pa.Array) else vectors.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


class Nearest:
    """The ``k`` nearest nodes seen so far of each query, ties by node."""

    def __init__(self, q: np.ndarray, k: int):
        self.q, self.k = q, k
        self.squares = (q * q).sum(1)
        self.d = np.full((len(q), k), np.nan)  # squared; NaN: none yet, sorts last
        self.node = np.zeros((len(q), k), np.int64)

    def add(self, node: np.ndarray, x: np.ndarray) -> None:
        squares = (x * x).sum(1)
        for at in range(0, len(self.q), TILE):
            self._compare(slice(at, at + TILE), node, x, squares)

    def _compare(self, part: slice, node: np.ndarray, x: np.ndarray, squares: np.ndarray) -> None:
        q = self.q[part]
        scale = self.squares[part, None] + squares
        about = scale - 2 * (q @ x.T)
        error = scale * (4 * (x.shape[1] + 4) * np.finfo(np.float64).eps)
        limit = self.d[part, -1]
        if np.isnan(limit).any() and len(node) >= self.k:
            limit = np.fmin(limit, np.partition(about + error, self.k - 1, axis=1)[:, self.k - 1])
        row, column = np.nonzero(~(about - error > limit[:, None]))
        step = max(1, (4 << 20) // x.shape[1])
        for at in range(0, len(row), step):
            r, c = row[at:at + step], column[at:at + step]
            self._keep(r + part.start, node[c], ((q[r] - x[c]) ** 2).sum(1))

    def _keep(self, row: np.ndarray, node: np.ndarray, d: np.ndarray) -> None:
        changed = np.unique(row)
        rows = np.concatenate([np.repeat(changed, self.k), row])
        ds = np.concatenate([self.d[changed].ravel(), d])
        ids = np.concatenate([self.node[changed].ravel(), node])
        order = np.lexsort((ids, ds, rows))
        starts = np.searchsorted(rows[order], changed)
        best = order[starts[:, None] + np.arange(self.k)]
        self.d[changed], self.node[changed] = ds[best], ids[best]


def search(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query, node, d``: the ``k`` nearest of ``points`` (``node, embedding``)
    for each of ``queries`` (``query, embedding``), by Euclidean distance."""
    size = queries.agg(F.sum(F.size("embedding") * 8)).first()[0] or 0
    shares = size // SHARE_BYTES + 1
    found = []
    for share in range(shares):
        asked = queries.where(F.pmod(F.xxhash64("query"), F.lit(shares)) == share).toArrow()
        if not asked.num_rows:
            continue
        shared = points.sparkSession.sparkContext.broadcast(
            (asked["query"].to_numpy(), matrix(asked["embedding"])))

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query, q = shared.value
            best = Nearest(q, k)
            for batch in batches:
                for at in range(0, batch.num_rows, TILE):
                    part = batch.slice(at, TILE)
                    best.add(part.column("node").to_numpy(), matrix(part.column("embedding")))
            for at in range(0, len(query), 10_000):
                d = best.d[at:at + 10_000]
                row, column = np.nonzero(~np.isnan(d))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[at + row]), pa.array(best.node[at + row, column]),
                     pa.array(np.sqrt(d[row, column]))], ["query", "node", "d"])

        near = points.select("node", "embedding").mapInArrow(compare, "query long, node long, d double")
        order = Window.partitionBy("query").orderBy("d", "node")
        found.append(tables.materialise(
            near.withColumn("k", F.row_number().over(order)).where(F.col("k") <= k).drop("k"), "nearest"))
        shared.destroy()
    if not found:
        return queries.select("query", F.col("query").alias("node"), F.lit(0.0).alias("d")).limit(0)
    return reduce(DataFrame.union, found)


def nearest(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``is_query`` selects:
    ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``.

    A query gets fewer rows only if there are fewer vectors. Repeated rows
    count once; tables without a usable vector give no rows.
    """
    session.ship_package(embeddings.sparkSession)
    rows = usable(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                                    is_query.alias("asked")))
    points = tables.materialise(nodes(rows, k + 1), "points")
    queries = tables.materialise(
        rows.where("asked").select(F.col("vec_id").alias("query"), "embedding").distinct(), "queries")
    # One more than asked for: a query's own vector is among the points.
    found = search(points, queries, k + 1)
    order = Window.partitionBy("query").orderBy("d", "vec_id")
    return (found.join(points.select("node", "ids"), "node")
            .select("query", "d", F.explode("ids").alias("vec_id")).where("vec_id <> query")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", "vec_id", F.col("d").alias("score")))
