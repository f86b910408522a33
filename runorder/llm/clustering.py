"""Clusters of vectors around centroids, exact to the last digit.

Each round builds a vantage-point tree over the centroids and broadcasts it.
Every vector searches it best first: it opens the branch that may hold the
nearest centroid, and stops when no branch left can hold one as near as the best
so far. Components are whole numbers, so distances and means are exact, and a
rerun on other machines gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.llm.common import table
from runorder.llm.vector_search import whole_numbers
from runorder.session import materialize

SEARCH_ROWS = 4_096  # vectors that walk the tree together


class VantageTree(NamedTuple):
    """One centroid a node. Children are node numbers, -1 for none, with the least and largest distance of what hangs below."""

    centroids: np.ndarray
    point: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray


def vantage_tree(centroids: np.ndarray) -> VantageTree:
    """A tree over all centroids: below each one, the nearer half of the rest and the farther half."""
    n = len(centroids)
    tree = VantageTree(centroids, np.zeros(n, int), np.full((n, 2), -1), np.zeros(n), np.zeros(n))
    todo, used = [(np.arange(n), -1, 0, None)], 0
    while todo:
        members, parent, side, away = todo.pop()
        node, used = used, used + 1
        if parent >= 0:
            tree.child[parent, side], tree.low[node], tree.high[node] = node, away.min(), away.max()
        tree.point[node], rest = members[0], members[1:]
        away = np.sqrt(((centroids[rest] - centroids[members[0]]) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        for side, half in enumerate((order[:(len(order) + 1) // 2], order[(len(order) + 1) // 2:])):
            if len(half):
                todo.append((rest[half], node, side, away[half]))
    return tree


def nearest(vectors: np.ndarray, tree: VantageTree) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the smallest number."""
    n = len(vectors)
    bounds = np.full((n, len(tree.point)), np.inf)  # of branches that a vector may still open
    bounds[:, 0] = 0
    best, number = np.full(n, np.inf), np.full(n, len(tree.point))
    live = np.arange(n)
    while len(live):
        node = bounds[live].argmin(1)
        bound = bounds[live, node]
        # A branch that just touches the best distance may hold a tie; the margin covers rounding of the roots.
        open_ = np.isfinite(bound) & (bound <= np.sqrt(best[live]) * (1 + 1e-9) + 1e-9)
        live, node, bound = live[open_], node[open_], bound[open_]
        bounds[live, node] = np.inf
        point = tree.point[node]
        gap = vectors[live] - tree.centroids[point]
        square = np.einsum("ij,ij->i", gap, gap)
        better = (square < best[live]) | ((square == best[live]) & (point < number[live]))
        best[live[better]], number[live[better]] = square[better], point[better]
        away = np.sqrt(square)
        for kid in tree.child[node].T:
            has = kid >= 0
            below = kid[has]
            reach = np.maximum(away[has] - tree.high[below], tree.low[below] - away[has])
            bounds[live[has], below] = np.maximum(bound[has], reach)
    return number, best


def searched(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, cluster, squared distance) of the rows, block by block."""
    for batch in batches:
        for at in range(0, batch.num_rows, SEARCH_ROWS):
            part = batch.slice(at, SEARCH_ROWS)
            vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part["vec_id"], vectors, *nearest(vectors, tree)


def moved(rows: DataFrame, tree: VantageTree) -> np.ndarray:
    """The centroids after every non-empty one moved to the floor of its vectors' mean."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = shared.value.centroids.shape
        total = np.zeros((k, size + 1), "int64")  # the last column counts vectors
        for _, vectors, cluster, _ in searched(batches, shared.value):
            np.add.at(total, cluster, np.column_stack((vectors, np.ones(len(vectors)))).astype("int64"))
        met = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(met, pa.int32()), "sums": pa.array(list(total[met]), pa.list_(pa.int64()))})

    parts = rows.mapInArrow(sums, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums").alias("at", "part"))
    found = parts.groupBy("cluster", "at").agg(F.sum("part").alias("total")).collect()  # centroids x components
    centroids, size = tree.centroids.copy(), tree.centroids.shape[1]
    counts = {r["cluster"]: r["total"] for r in found if r["at"] == size}
    for r in found:
        if r["at"] < size:
            centroids[r["cluster"], r["at"]] = r["total"] // counts[r["cluster"]]
    return centroids


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 40, rounds: int = 5, seed: str = "2") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable row of ``vectors``.

    ``vectors`` has vec_id and vector, whole numbers as doubles; distances are exact while components stay below two
    million. Null vectors and those without exactly ``size`` components take no part. The first centroids are the
    vectors whose ids have the smallest sha256 after ``seed``; a row without an id joins a cluster but never starts one,
    and rows that share an id count one by one. With fewer rows than ``clusters`` there are as many clusters as rows.
    An empty table gives no rows. Distances are squared; inertia is their sum.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.where(F.size("vector") == size).select("vec_id", "vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    named = "vec_id {}, cluster int, distance bigint".format(vectors.schema["vec_id"].dataType.simpleString())
    if not first:
        return spark.createDataFrame([], f"{named}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = np.array([r["vector"] for r in first])
    for _ in range(rounds):
        centroids = moved(rows, vantage_tree(centroids))
    shared = spark.sparkContext.broadcast(vantage_tree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in searched(batches, shared.value):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance.astype("int64"))], ["vec_id", "cluster", "distance"])

    assigned = materialize(rows.mapInArrow(assign, named))
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    texts = spark.createDataFrame(
        [(c, total, sum(inertia.values()), ",".join(str(int(x)) for x in centroids[c])) for c, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    described = texts.select("cluster", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all embeddings, at a resolution of 1/256."""
    return cluster_vectors(table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector")))
