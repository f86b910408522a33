"""Mixing document sources to target weights by balanced sampling (the cube method).

A source that should give r times its words gives every document floor(r) times,
and once more with probability r - floor(r). These probabilities are settled
by walking inside the null space of two constraints, the sum of words and the
number of documents: each step moves three undecided documents so that both
totals stay as they are and one document at least is decided. Blocks of a source
are settled in parallel; the one or two documents that each leaves undecided meet
in larger blocks, until the few of a whole source are landed on the nearest total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runorder.llm.common import split_words, table
from runorder.session import materialize

BLOCK_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, cap: float = 3.0) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in code point order, null last, take ``weights`` in turn and divide ``share`` of all words. No target
    exceeds ``cap`` times its source; what is cut off goes to the others by weight, until none is above.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    rows = materialize(sizes.withColumn("weight", weight))
    total = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    full, level = F.lit(False), 0.0
    while True:
        free = rows.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, cap * F.col("source_size")))).first()
        if not free[0]:
            break
        now = (total - (free[1] or 0.0)) / free[0]
        if now <= level:
            break
        level = now
        full = F.col("weight") * level > cap * F.col("source_size")
    return rows.select("source", "source_size", F.least(F.col("weight") * level, cap * F.col("source_size")).alias("target"))


def settle(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances moved to 0 or 1, but for two at most, with both totals kept."""
    chance = chance.astype(float).copy()
    draws = rng.random(len(chance) + 3)
    open_rows: list[int] = []
    for i in np.flatnonzero((chance > 0) & (chance < 1)).tolist():
        open_rows.append(i)
        if len(open_rows) < 3:
            continue
        a, b, c = open_rows
        # Orthogonal to the sizes and to (1, 1, 1).
        step = [float(size[c] - size[b]), float(size[a] - size[c]), float(size[b] - size[a])]
        if not any(step):
            step = [1.0, -1.0, 0.0]
        at = [chance[a], chance[b], chance[c]]
        up = min((1 - p) / s if s > 0 else -p / s for p, s in zip(at, step) if s)
        down = min(p / s if s > 0 else (p - 1) / s for p, s in zip(at, step) if s)
        by = up if draws[i] * (up + down) < down else -down
        for row, p, s in zip((a, b, c), at, step):
            p += by * s
            chance[row] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        open_rows = [r for r in open_rows if 0 < chance[r] < 1]
    return chance


def land(size: np.ndarray, start: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """``chance`` with the undecided documents, two at most, rounded to the nearest total of words.

    The total is that of ``start``, the chances before settling. If a long document makes the difference too
    large, the one decided document that mends it best is decided the other way.
    """
    wanted = float(size @ start)
    rows = np.flatnonzero((chance > 0) & (chance < 1))
    chance = chance.copy()
    base = wanted - float(size @ np.where((chance > 0) & (chance < 1), 0, chance))
    choices = [[(k >> j) & 1 for j in range(len(rows))] for k in range(2 ** len(rows))]
    chance[rows] = min(choices, key=lambda c: (abs(base - float(size[rows] @ np.array(c, float))), c))
    missing = wanted - float(size @ chance)
    free = np.flatnonzero((start > 0) & (start < 1))
    if len(free):
        after = np.abs(missing - np.where(chance[free] == 1, -size[free], size[free]))
        if after.min() < abs(missing):
            best = free[int(after.argmin())]
            chance[best] = 1 - chance[best]
    return chance


def block_settler(seed: int, depth: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Settles one block; in the last round what stays undecided is landed."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["id", "size"], kind="stable")
        size, start = part["size"].to_numpy(), part["chance"].to_numpy()
        chance = settle(size, start, np.random.default_rng([seed, depth, int(part["block"].iloc[0])]))
        return part.assign(chance=land(size, start, chance) if last else chance).drop(columns="block")

    return run


def balanced_sample(rows: DataFrame, seed: int = 1) -> DataFrame:
    """``rows`` (source, id, size, chance and more) with every chance settled to 0 or 1.

    The sizes and the number of chosen rows of each source stay near their expected totals. Deterministic:
    blocks are drawn by hash and sorted, and each has a seed of its own.
    """
    settled, undecided, depth, last = [], rows, 0, False
    while not last:
        counts = undecided.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
        last = (counts.agg(F.max("blocks")).first()[0] or 1) == 1
        block = F.pmod(F.xxhash64("id", F.lit(seed + depth)), F.col("blocks")).cast("int")
        dealt = undecided.alias("u").join(counts.alias("c"), F.col("u.source").eqNullSafe(F.col("c.source"))).select("u.*", block.alias("block"))
        moved = materialize(dealt.groupBy("source", "block").applyInPandas(block_settler(seed, depth, last), rows.schema))
        settled.append(moved.where("chance in (0, 1)"))
        undecided, depth = moved.where("chance not in (0, 1)"), depth + 1
    return reduce(DataFrame.unionByName, settled)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """(id, size, source, source_size, target, copies) for every row: how often the mix takes the document.

    Sizes are numbers of words; a null text has none. Targets are those of ``source_targets``.
    """
    sized = materialize(docs.select(F.col(doc_id).alias("id"), F.size(split_words(F.col(text))).cast("bigint").alias("size"),
                                    F.col(source).cast("string").alias("source")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-9)
    rows = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", "source_size", "target", whole.alias("copies"), F.greatest(ratio - whole, F.lit(0.0)).alias("chance")))
    return balanced_sample(rows).withColumn("copies", F.col("copies") + F.col("chance").cast("bigint")).drop("chance")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, sources weighing 1, 2, 3 in turn."""
    mix = mix_sources(table(spark, folder, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
