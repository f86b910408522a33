"""Near vectors and clusters against plain computations over all pairs. All vectors are made up."""
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from runorder.llm import clustering, near_vectors
from runorder.llm.vector_search import whole_numbers

SCHEMA = "vec_id bigint, vector array<double>"
UNUSABLE = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] + [1.0] * 7), (904, [None] * 8), (905, [float("inf")] * 8)]


def grouped_vectors(rng, spread):
    """Random directions, one of them with many near copies at several distances, and some equal rows."""
    base = rng.normal(0, 1, (260, 8))
    base[60:160] = base[3] + rng.normal(0, 1, (100, 8)) * rng.uniform(0, spread, (100, 1))
    base[160:200] = base[5]
    base[200:210] = base[7] * 3
    return base


def plain_links(rows, least):
    size = np.sqrt((rows * rows).sum(1))
    linked = rows @ rows.T / size[:, None] / size >= least
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    while True:
        lower = np.minimum(group, np.where(linked, group, len(rows)).min(1))
        if (lower == group).all():
            return linked.sum(1), group
        group = lower


@pytest.mark.parametrize("spread, block_rows", [(0.2, 16_384), (0.8, 40)])
def test_links_agree_with_all_cosines(spark, monkeypatch, spread, block_rows):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    vectors = grouped_vectors(np.random.default_rng(3), spread)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + UNUSABLE + [(910, [1.0, 2.0]), (911, [2.0, 4.0])], SCHEMA)
    got = {r["vec_id"]: tuple(r)[1:] for r in near_vectors.near_vectors(df.withColumn("key", F.lit("clashes"))).collect()}
    count, group = plain_links(vectors, 0.95)
    expected = {i: (int(count[i]), int(group[i]), bool(group[i] == i)) for i in range(len(vectors))}
    expected |= {i: (0, i, True) for i, _ in UNUSABLE} | {910: (1, 910, True), 911: (1, 910, False)}
    assert got == expected


def test_rows_without_an_id_count_but_connect_nothing(spark):
    df = spark.createDataFrame([(None, [1.0, 0.1]), (4, [1.0, 0.0]), (4, [0.0, 1.0]), (2, [0.0, 1.0])], SCHEMA)
    got = sorted(map(tuple, near_vectors.near_vectors(df).collect()), key=str)
    assert got == [(2, 1, 2, True), (4, 1, 2, False), (4, 1, 4, True), (None, 1, None, True)]
    assert near_vectors.near_vectors(df.where("false")).count() == 0


def plain_clusters(ids, rows, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = rows[first].copy()
    for turn in range(rounds + 1):
        square = ((rows[:, None] - centroids) ** 2).sum(2)
        nearest = square.argmin(1)  # the first of equals
        if turn == rounds:
            return nearest, square.min(1), centroids
        for c in set(nearest.tolist()):
            centroids[c] = [int(x) // int((nearest == c).sum()) for x in rows[nearest == c].sum(0)]


def test_clusters_agree_with_all_distances(spark, monkeypatch):
    monkeypatch.setattr(clustering, "SEARCH_ROWS", 50)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (400, 6)) / 256.0  # a coarse grid has many ties and equal rows
    vectors[100:230] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + UNUSABLE + [(910, [1.0, 2.0])], SCHEMA)
    whole = df.select("vec_id", whole_numbers(F.col("vector")).alias("vector"), F.lit("clashes").alias("cluster"))
    got = clustering.cluster_vectors(whole, size=6, clusters=20, rounds=3).collect()
    rows = np.floor(vectors * 256)
    nearest, square, centroids = plain_clusters(range(400), rows, 20, 3)
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    assert {tuple(r) for r in got} == {
        (i, int(c), int(square[i]), int(square[nearest == c].sum()), int(square.sum()), digests[c]) for i, c in enumerate(nearest)}
    assert len(got) == 400


def test_clusters_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [9.0, 9.0])], SCHEMA)
    got = clustering.cluster_vectors(df, size=2).collect()
    # Both centroids start equal; the first one takes all rows and moves away, the other stays.
    assert sorted((r["vec_id"] or 0, r["cluster"]) for r in got) == [(0, 0), (1, 1), (1, 1)]
    assert clustering.cluster_vectors(df.where("false"), size=2).count() == 0


def test_tree_finds_the_smallest_number_of_equal_centroids():
    rng = np.random.default_rng(5)
    centroids = np.repeat(rng.integers(-5, 5, (9, 3)), 3, axis=0).astype(float)
    vectors = rng.integers(-6, 6, (500, 3)).astype(float)
    number, square = clustering.nearest(vectors, clustering.vantage_tree(centroids))
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (square == every.min(1)).all()
