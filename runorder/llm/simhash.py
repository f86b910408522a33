"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the document's shingles.
Documents whose fingerprints differ in a few bits are linked, and linked
documents form groups. Distances to reference fingerprints (pivots) are computed
once for each fingerprint: two fingerprints within k bits differ by k at most in
every pivot distance, so most pairs are discarded by these coordinates, and only
the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.llm.common import join_counted, table
from runorder.llm.components import components
from runorder.session import materialize

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
BLOCK_ROWS = 4096  # more fingerprints under one key are compared in blocks of this size, pair by pair of blocks


def simhash(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 (seed 42) of the text's word shingles, A-Z lower-cased, repeats counted.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))
    n = max(1, len(words) - shingle + 1)
    first, last = starts[:n].tolist(), (starts[-n:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = [xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(first[at:at + 65_536], last[at:at + 65_536])]
        votes += np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], index=texts.index, dtype="int64")

    return docs.select(F.col(doc_id).alias("id"), of(text).alias("fingerprint"))


def block_keys(fingerprint: str, max_bits: int):
    """Keys under which fingerprints within ``max_bits`` bits meet.

    Of max_bits + 2 blocks of bits at least two are equal, so each pair of blocks is a key. Pivot distances
    alone can't serve as keys: those of random fingerprints lie too close together to part them.
    """
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [int(np.array(a | b, np.uint64).view(np.int64)) for a, b in combinations(masks, 2)]
    return F.array(*(F.xxhash64(F.lit(i), F.col(fingerprint).bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other, as a forest under each key.

    A key with very many fingerprints is dealt out in blocks: each pair of blocks is a group of its own, so
    no task holds more than two blocks of one key.
    """
    keyed = distinct.select("fingerprint", F.explode(block_keys("fingerprint", max_bits)).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS).select(
        "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    grouped = (keyed.join(crowded, "key", "left").select("key", "fingerprint", F.coalesce("blocks", F.lit(1)).alias("blocks"))
               .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "fingerprint"))

    def forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            open_group = (rows["group"] == rows["group"].iloc[-1]).to_numpy()  # may go on in the next batch
            rest = rows[open_group]
            yield spanning_links(rows[~open_group], max_bits)
        if rest is not None:
            yield spanning_links(rest, max_bits)

    return grouped.repartition("group").sortWithinPartitions("group").mapInPandas(forest, "a bigint, b bigint")


def spanning_links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Of the pairs within ``max_bits`` bits in each group, as many as connect what all of them connect."""
    group, prints = rows["group"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    far = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((far[:, 0], group))
    group, prints, far = group[order], prints[order], far[order]
    root = np.arange(len(group))
    found: list[tuple[int, int]] = []
    left, step = np.arange(len(group)), 1
    while True:
        # Sorted by group and first pivot distance: who is too far from a neighbour is too far from all after it.
        left = left[left + step < len(group)]
        right = left + step
        near = (group[left] == group[right]) & (far[right, 0] - far[left, 0] <= max_bits)
        left, right = left[near], right[near]
        if not len(left):
            break
        apart = root[left] != root[right]
        a, b = left[apart], right[apart]
        close = np.abs(far[a] - far[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[close], b[close]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        for i, j in zip(a[same].tolist(), b[same].tolist()):
            ri, rj = _top(root, i), _top(root, j)
            if ri != rj:
                root[max(ri, rj)] = min(ri, rj)
                found.append((i, j))
        if same.any():
            while not np.array_equal(up := root[root], root):
                root = up
        step += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    signed = prints.view(np.int64)
    return pd.DataFrame({"a": signed[pairs[:, 0]], "b": signed[pairs[:, 1]]})


def _top(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = root[i]
    return int(i)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component) for every row: component is the smallest id reachable over links.

    Equal fingerprints are one node, so copies are never paired. Texts without words all have fingerprint 0.
    """
    prints = materialize(fingerprints(docs, doc_id, text, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count("*").alias("n")))
    roots = components(links(distinct, max_bits))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").drop("node")
    groups = named.where("root is not null").groupBy("root").agg(F.min("least").alias("component"))
    ids = named.join(groups, "root", "left").select("fingerprint", F.coalesce("component", "least").alias("component"), "n")
    return join_counted(prints, materialize(ids), "fingerprint")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
