"""Vectors of nearly the same direction, linked exactly by walking two cover trees at once.

A cover tree nests balls: their radii halve from level to level, and every ball
keeps the centre of the one it lies in. Two balls too far apart for any link are
dropped together; two that are close enough to be linked throughout are linked
without a comparison; only what is left is opened. Each tree covers one block of
rows, so memory is bounded, and pairs of blocks are compared by tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.llm.common import join_counted, table
from runorder.llm.components import components
from runorder.session import materialize

RADII = (1.0, 0.5, 0.25, 0.125)
BLOCK_ROWS = 16_384  # vectors that one tree covers
LEAST_BLOCKS = 8  # so that a small table is compared by several tasks
SAMPLE_ROWS, CELLS = 4_000, 64  # vectors that the topmost balls are chosen from, and how many of these there may be
CELL_PAIRS = 1 << 21  # cosines held at once
MARGIN = 1e-6  # covers rounding in distances; cosines of single vectors decide without it


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def balls(points: np.ndarray, radius: float) -> np.ndarray:
    """A ball number for each point. The first point of a ball is its centre, and no centre lies in an earlier ball."""
    ball, used, todo = np.full(len(points), -1), 0, np.arange(len(points))
    least = 1 - radius * radius / 2
    while len(todo):
        head, rest, first = todo[:256], todo[256:], used
        near, centres = points[head] @ points[head].T >= least, []
        for i, row in enumerate(head):
            if ball[row] < 0:
                ball[head[near[i] & (ball[head] < 0)]] = used
                ball[row] = used
                centres.append(row)
                used += 1
        reach = points[rest] @ points[centres].T
        nearest = reach.argmax(1)
        inside = reach[np.arange(len(rest)), nearest] >= least
        ball[rest[inside]] = first + nearest[inside]
        todo = rest[~inside]
    return ball


def nested_balls(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in tree order, each ball in one piece behind its centre, and the first level at which each row is a centre."""
    order, opens = np.arange(len(points)), np.full(len(points), len(RADII))
    bounds = np.array([0, len(points)])
    for level, radius in enumerate(RADII):
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                members = order[start:end]
                ball = balls(points[members], radius)
                centres = members[np.unique(ball, return_index=True)[1]]
                order[start:end] = members[np.argsort(ball, kind="stable")]
            else:
                centres = order[start:end]
            opens[centres] = np.minimum(opens[centres], level)
        bounds = np.append(np.flatnonzero(opens[order] <= level), len(points))
    return order, opens[order]


class CoverTree(NamedTuple):
    """Points in tree order; for each level where its balls start, where the next level's balls inside each begin, how far
    they reach, and whether they hold one point."""

    points: np.ndarray
    copies: np.ndarray
    starts: list[np.ndarray]
    inner: list[np.ndarray]
    radius: list[np.ndarray]
    alone: list[np.ndarray]

    def rows(self, level: int, ball: int) -> slice:
        ends = self.starts[level]
        return slice(ends[ball], ends[ball + 1] if ball + 1 < len(ends) else len(self.points))

    def below(self, level: int, chosen: np.ndarray) -> np.ndarray:
        """The next level's balls inside the chosen ones."""
        first = self.inner[level][chosen]
        count = self.inner[level][chosen + 1] - first
        return np.repeat(first - np.append(0, count.cumsum()[:-1]), count) + np.arange(count.sum())


def cover_tree(points: np.ndarray, opens: np.ndarray, copies: np.ndarray) -> CoverTree:
    starts = [np.flatnonzero(opens <= level) for level in range(len(RADII) + 1)]
    sizes = [np.diff(np.append(s, len(points))) for s in starts]
    away = [distance(np.einsum("ij,ij->i", points, points[np.repeat(s, n)])) for s, n in zip(starts, sizes)]
    inner = [np.append(np.searchsorted(below, s), len(below)) for s, below in zip(starts, starts[1:])]
    return CoverTree(points, copies, starts, inner, [np.maximum.reduceat(d, s) for d, s in zip(away, starts)], [n == 1 for n in sizes])


class Links:
    """Links between two trees, or inside one: each row's number of linked vectors, and groups of rows that links connect."""

    def __init__(self, a: CoverTree, b: CoverTree, least: float):
        self.a, self.b, self.least, self.reach = a, b, least, float(distance(least))
        self.shift = 0 if a is b else len(a.points)
        self.group = np.arange(self.shift + len(b.points))
        self.count = np.zeros(len(self.group), "int64")
        self.compare(0, np.arange(len(a.starts[0])), np.arange(len(b.starts[0])))

    def connect(self, rows: np.ndarray) -> None:
        groups = np.unique(self.group[rows])
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]

    def link_single(self, rows: np.ndarray, others: np.ndarray, linked: np.ndarray) -> None:
        if self.a is self.b:
            linked = linked & (rows[:, None] != others)
        else:
            self.count[others + self.shift] += (self.a.copies[rows].astype(float) @ linked).astype("int64")
        self.count[rows] += (linked @ self.b.copies[others].astype(float)).astype("int64")
        for i in np.flatnonzero(linked.any(1)):
            self.connect(np.append(others[linked[i]] + self.shift, rows[i]))

    def link_whole(self, rows: slice, others: slice) -> None:
        self.count[rows] += self.b.copies[others].sum()
        if self.a is not self.b:
            self.count[others.start + self.shift:others.stop + self.shift] += self.a.copies[rows].sum()
        elif rows == others:
            self.count[rows] -= self.a.copies[rows]
        self.connect(np.append(np.arange(rows.start, rows.stop), np.arange(others.start, others.stop) + self.shift))

    def compare(self, level: int, xs: np.ndarray, ys: np.ndarray) -> None:
        """Finds all links between the balls ``xs`` of one tree and ``ys`` of the other."""
        a, b = self.a, self.b
        for at in range(0, len(xs), max(1, CELL_PAIRS // len(ys))):
            part = xs[at:at + max(1, CELL_PAIRS // len(ys))]
            rows, others = a.starts[level][part], b.starts[level][ys]
            cosine = a.points[rows] @ b.points[others].T
            one_x, one_y = a.alone[level][part], b.alone[level][ys]
            linked = cosine >= self.least
            linked[~one_x], linked[:, ~one_y] = False, False
            if linked.any():
                self.link_single(rows, others, linked)
            for i in np.flatnonzero(~one_x):
                open_ = self.open_balls(level, part[i:i + 1], ys, cosine[i])
                if open_.any():
                    self.compare(level + 1, a.below(level, part[i:i + 1]), b.below(level, ys[open_]))
            single = part[one_x]
            for j in np.flatnonzero(~one_y) if len(single) else ():
                open_ = self.open_balls(level, single, ys[j:j + 1], cosine[one_x, j])
                if open_.any():
                    self.compare(level + 1, a.below(level, single[open_]), b.below(level, ys[j:j + 1]))

    def open_balls(self, level: int, xs: np.ndarray, ys: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Which pairs of balls may hold links and others; those that are linked throughout are linked here."""
        away, span = distance(cosine), self.a.radius[level][xs] + self.b.radius[level][ys]
        whole = away + span <= self.reach - MARGIN
        for i in np.flatnonzero(whole):
            self.link_whole(self.a.rows(level, xs[i if len(xs) > 1 else 0]), self.b.rows(level, ys[i if len(ys) > 1 else 0]))
        return (away - span <= self.reach + MARGIN) & ~whole


def lists(vectors: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, vectors.shape[1], dtype="int32"), vectors.ravel())


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``, which has vec_id and vector.

    Rows are linked if their cosine is ``least`` or more; component_id is the smallest id that links lead to. Vectors
    that are null, empty or zero, or hold null or non-finite components, link with nothing, and vectors of different
    lengths don't link. Equal vectors are compared once and counted each. A row without an id counts as a link of others
    but connects none of them; its component_id is null and it is kept. A vector goes by its smallest id; two vectors that
    go by the same one share their component.
    """
    spark = vectors.sparkSession
    good = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    key = F.when(good, F.sha2(F.col("vector").cast("string"), 256))
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).withColumn("key", key)
    distinct = materialize(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.any_value("vector").alias("vector")))
    total = distinct.count()
    sample = [r["vector"] for r in distinct.select("vector").orderBy("key").limit(SAMPLE_ROWS).collect()]
    usual = max(map(len, sample), key=[len(v) for v in sample].count) if sample and len({*map(len, sample)}) > 1 else len(sample[0]) if sample else 0
    points = unit(np.array([v for v in sample if len(v) == usual])) if sample else np.zeros((0, 1))
    centres = points[:1]
    if len(points):
        order, opens = nested_balls(points)
        few = [level for level in range(len(RADII)) if (opens <= level).sum() <= CELLS]
        centres = points[order[opens <= few[-1]]] if few else centres

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Unit vectors with their topmost ball, the one whose centre is nearest; other lengths have a ball each."""
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                points = unit(part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
                cosine = points @ centres.T if length == usual else np.ones((len(points), 1))
                cell = cosine.argmax(1) if length == usual else np.full(len(points), -length)
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["id"], part["n"], lists(points), pa.array(cell, pa.int32()), pa.array(distance(cosine.max(1)))],
                    ["key", "id", "n", "vector", "cell", "away"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    kept = f"key string, id {kind}, n bigint, vector array<double>"
    placed = materialize(distinct.mapInArrow(place, f"{kept}, cell int, away double"))
    # One row for each topmost ball and each unusual length.
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("rows")).orderBy("cell").collect()
    size = min(BLOCK_ROWS, max(1, -(-total // LEAST_BLOCKS)))
    blocks = [-(-c["rows"] // size) for c in cells]
    first = np.append(0, np.cumsum(blocks)).tolist()

    def in_reach(c, d) -> bool:
        if c["cell"] < 0 or d["cell"] < 0:
            return c["cell"] == d["cell"]
        return c is d or distance(centres[c["cell"]] @ centres[d["cell"]]) - c["radius"] - d["radius"] <= distance(least) + MARGIN

    plan = [(c["cell"], first[i], blocks[i], [x for j, d in enumerate(cells) if in_reach(c, d) for x in [(first[j], first[j + 1] - 1)]])
            for i, c in enumerate(cells)]
    plan = F.broadcast(spark.createDataFrame(plan, "cell int, first bigint, blocks bigint, partners array<struct<a: bigint, b: bigint>>"))

    def grow(rows: pa.Table) -> pa.Table:
        """The rows of a block in the order of its tree."""
        order, opens = nested_balls(np.array(rows["vector"].combine_chunks().flatten()).reshape(rows.num_rows, -1))
        return rows.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)), pa.int32())).append_column("opens", pa.array(opens, pa.int32()))

    dealt = placed.join(plan, "cell").withColumn("block", F.expr("first + pmod(xxhash64(key), blocks)")).select("key", "id", "n", "vector", "cell", "block")
    trees = materialize(dealt.groupBy("block").applyInArrow(grow, f"{kept}, cell int, block bigint, place int, opens int"))
    other = F.explode(F.flatten(F.transform("partners", lambda r: F.sequence(r["a"], r["b"]))))
    pairs = trees.join(plan.select("cell", "partners"), "cell").withColumn("other", other).select(
        F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "key", "id", "n", "vector", "place", "opens")

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("place", "ascending")]).combine_chunks()
        points = np.array(rows["vector"].combine_chunks().flatten()).reshape(rows.num_rows, -1)
        block, opens, copies = (rows[c].to_numpy() for c in ("block", "opens", "n"))
        cut = int(np.searchsorted(block, block[0], side="right"))
        if cut == len(block) and rows["a"][0] != rows["b"][0]:  # the other block is empty
            return rows.select(["key"]).slice(0, 0).append_column("links", pa.array([], pa.int64())).append_column("id", rows["id"].slice(0, 0)).append_column("root", rows["id"].slice(0, 0))
        a = cover_tree(points[:cut], opens[:cut], copies[:cut])
        links = Links(a, cover_tree(points[cut:], opens[cut:], copies[cut:]) if cut < len(block) else a, least)
        met = np.flatnonzero(links.count)
        ids = rows["id"]
        return pa.table({"key": rows["key"].take(pa.array(met, pa.int64())), "links": pa.array(links.count[met], pa.int64()),
                         "id": ids.take(pa.array(met, pa.int64())), "root": ids.take(pa.array(links.group[met], pa.int64()))})

    found = materialize(pairs.groupBy("a", "b").applyInArrow(link, f"key string, links bigint, id {kind}, root {kind}"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).where("a is not null and b is not null"))
    counted = distinct.select("key", "id", "n").join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
    summed = counted.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "n", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    linked = join_counted(materialize(rows.where("key is not null").select("vec_id", "key")), summed, "key")
    alone = rows.where("key is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    component = F.when(F.col("vec_id").isNotNull(), F.col("component_id"))
    return linked.select("vec_id", "n_links", component.alias("component_id")).unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all embeddings, whatever their labels."""
    return near_vectors(table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
