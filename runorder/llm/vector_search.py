"""Exact search for the vectors with the largest inner products, by a pivot-distance index.

One more component gives all vectors the same length, so that the largest inner
product is the smallest distance. Vectors are keyed by their nearest pivot and
sorted into rings by their distance from it. A query looks into its own ring
first; the k-th score found there bounds the distance of any better vector, and
by the triangle inequality only rings that reach within that distance are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runorder.llm.common import table
from runorder.session import materialize

PIVOTS, RINGS = 24, 12
SAMPLE_ROWS = 4_000  # vectors that pivots and ring borders are chosen from
BLOCK_ROWS = 4_096  # vectors or queries compared at once
FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for each component; null if the vector or a component is null or not finite."""
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the points, each the farthest from those before it."""
    chosen = [points[0]]
    gap = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < n and gap.max() > 0:
        chosen.append(points[int(gap.argmax())])
        gap = np.minimum(gap, ((points - chosen[-1]) ** 2).sum(1))
    return np.array(chosen)


def best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k best rows for each query, ties to the smaller id; a query is no answer to itself."""
    rows = rows.sort_values("vec_id", kind="stable")
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        asked = part["vec_id"].to_numpy()
        scores = np.stack(part["vector"]) @ vectors.T
        scores[asked[:, None] == ids[None, :]] = -np.inf
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        score = np.take_along_axis(scores, top, 1).ravel()
        found = pd.DataFrame({"query_id": np.repeat(asked, top.shape[1]), "vec_id": ids[top].ravel(), "score": score})
        yield found[np.isfinite(score)].astype("int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each query row.

    ``vectors`` has vec_id and vector, whole numbers as doubles. ``is_query`` is a condition on vec_id. Null vectors,
    and those whose length isn't the usual one, take no part, nor do rows without an id, which no answer could name. All rows are indexed; no row is ever skipped but by
    the bound, so the result is exact.
    """
    vectors = vectors.where("vec_id is not null")
    sizes = vectors.where("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    rows = vectors.where(F.size("vector") == sizes["size"])
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = float(rows.agg(F.max(square)).first()[0])
    sample = np.stack([r[0] for r in rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()])

    def lifted(v: np.ndarray) -> np.ndarray:
        return np.column_stack((v, np.sqrt(np.maximum(longest - (v * v).sum(1), 0))))

    def distances(v: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((v * v).sum(1)[:, None] + pivot_squares - 2 * v @ pivots.T, 0))

    pivots = far_apart(lifted(sample), PIVOTS)
    pivot_squares = (pivots * pivots).sum(1)
    near = distances(lifted(sample))
    borders = [np.quantile(near[near.argmin(1) == p, p], np.arange(1, RINGS) / RINGS) for p in range(len(pivots))]

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = distances(lifted(np.stack(batch["vector"]))) if len(batch) else np.zeros((0, len(pivots)))
            pivot = far.argmin(1) if len(batch) else np.zeros(0, int)
            distance = far[np.arange(len(batch)), pivot]
            ring = [int(np.searchsorted(borders[p], d)) for p, d in zip(pivot, distance)]
            yield batch.assign(cell=(pivot * RINGS + ring).astype("int32") if len(batch) else pivot.astype("int32"), distance=distance)

    index = materialize(rows.select("vec_id", "vector").mapInPandas(keyed, "vec_id bigint, vector array<double>, cell int, distance double"))
    # PIVOTS x RINGS rows at most.
    cells = index.groupBy("cell").agg(F.min("distance").alias("low"), F.max("distance").alias("high"),
                                      F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).toPandas()
    blocks = F.broadcast(vectors.sparkSession.createDataFrame(cells[["cell", "blocks"]], "cell int, blocks int"))
    placed = index.join(blocks, "cell").withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) as int)")).drop("blocks")

    def own_ring(rows: pd.DataFrame) -> pd.DataFrame:
        """Each query of a block with the k-th best score in that block."""
        queries = rows[rows["asked"]]
        found = [f for f in best(queries, rows, k)] if len(queries) else []
        kth = pd.concat(found).groupby("query_id")["score"].agg(lambda s: s.min() if len(s) == k else -np.inf) if found else {}
        return pd.DataFrame({"vec_id": queries["vec_id"], "vector": queries["vector"],
                             "kth": [float(kth.get(i, -np.inf)) for i in queries["vec_id"]]})

    low, high, cell = (cells[c].to_numpy() for c in ("low", "high", "cell"))

    def within_reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries with the cells that may hold a score as good as their k-th."""
        for batch in batches:
            if not len(batch):
                continue
            v = np.stack(batch["vector"])
            reach = np.sqrt(np.maximum((v * v).sum(1) + longest - 2 * (batch["kth"].to_numpy() - 0.5), 0))[:, None]
            query = np.column_stack((v, np.zeros(len(v))))
            far = distances(query)[:, cell // RINGS]
            reads = (far - high <= reach) & (low - far <= reach)
            yield batch[["vec_id", "vector"]].assign(cells=[cell[r].tolist() for r in reads])

    queries = materialize(placed.withColumn("asked", is_query).groupBy("cell", "block")
                          .applyInPandas(own_ring, "vec_id bigint, vector array<double>, kth double"))
    turns = max(1, -(-queries.count() // BLOCK_ROWS))  # so many parts of the query set visit each block in turn
    visits = (queries.mapInPandas(within_reach, "vec_id bigint, vector array<double>, cells array<int>")
              .select("vec_id", "vector", F.explode("cells").alias("cell")).join(blocks, "cell")
              .withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
              .withColumn("turn", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(turns)).cast("int")))
    answers = placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))

    def visit(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return pd.concat(best(queries, rows, k))

    keys = ["cell", "block", "turn"]
    found = visits.groupBy(keys).cogroup(answers.groupBy(keys)).applyInPandas(visit, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    rows = table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(rows, F.col("vec_id") % 50 == 0)
