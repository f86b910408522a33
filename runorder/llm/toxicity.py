"""Toxicity by compression distance.

Text that resembles a zstandard dictionary compresses to fewer bytes with it.
Two dictionaries are trained: one on ordinary text, one on ordinary text plus
the words typical of toxic text. Parts that these words share with ordinary
ones are in both, so that they save nothing. Each short window of a document is
compressed with both; the bytes that the toxic dictionary saves, window by
window, are the evidence. A logistic threshold over these savings is calibrated
on documents that the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.llm.common import held_out, labelled_sample, let, table
from runorder.session import materialize

WINDOW_BYTES = 64
TAIL = b" " * 24  # follows each window and always compresses
PART = 5  # characters of the word parts that toxic and ordinary text are compared by
MORE_COMMON = 8  # how many times as common a toxic word or part is in toxic text
WORDS = 2_000  # toxic words that a dictionary holds at most
SAVINGS = (2, 4, 6, 8)  # bytes saved in a window, each a threshold whose share of windows is a feature


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds the intercept first. Without weights every text scores 0: nothing is known against it."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: tuple[float, ...] = ()


def normalise(text: str | None) -> bytes:
    return f" {' '.join((text or '').lower().split())} ".encode("utf-8", "replace")


def windows(data: bytes) -> np.ndarray:
    """(offset, length) rows that cover ``data``, cut at blanks where one is near, else after WINDOW_BYTES."""
    marks = np.arange(WINDOW_BYTES, len(data), WINDOW_BYTES)
    blanks = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), 2**62)
    after = blanks[np.searchsorted(blanks, marks)]
    cuts = np.unique(np.concatenate(([0], np.where(after - marks < WINDOW_BYTES, after, marks), [len(data)])))
    ends = np.minimum(cuts[1:] + 1, len(data))  # the closing blank belongs to both neighbours
    return np.stack((cuts[:-1], ends - cuts[:-1]), axis=1).astype("<u8")


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    # Tables with a place for each byte of the dictionary, and no larger, as each window starts from a copy of them.
    # The greedy strategy indexes every byte; the fast ones skip some. Matches are longer than a PART: shorter ones are
    # mostly chance, such as a common ending, and were not compared when the toxic words were chosen.
    log = max(12, len(dictionary).bit_length())
    params = zstandard.ZstdCompressionParameters(
        window_log=max(14, log), hash_log=log, chain_log=log, search_log=5, min_match=PART + 1, target_length=0,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=content)


def savings(data: bytes, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """Bytes that the toxic dictionary saves over the ordinary one, per window.

    zstandard stores input that hardly compresses as it is, and looks for no matches in the last few bytes. Both would
    hide what a short word saves, so TAIL follows each window.
    """
    cut = windows(data)
    tailed = b"".join(data[start:start + size] + TAIL for start, size in cut.tolist())
    sizes = cut[:, 1] + np.uint64(len(TAIL))
    rows = zstandard.BufferWithSegments(tailed, np.stack((np.cumsum(sizes) - sizes, sizes), axis=1).astype("<u8").tobytes())
    return np.subtract(*([len(x) for x in c.multi_compress_to_buffer(rows, threads=1)] for c in (ordinary, toxic)))


def window_features(model: ToxicityModel):
    """Column function of a text: shares of windows by saving, their mean saving, the mean of the three largest and the largest."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = compressor(model.ordinary), compressor(model.toxic)
        for texts in batches:
            rows = []
            for text in texts:
                saved = savings(normalise(text), *pair)
                rows.append([*(float((saved >= k).mean()) for k in SAVINGS), float(np.maximum(saved, 0).mean()),
                             float(np.sort(saved)[-3:].mean()), float(saved.max())])
            yield pd.Series(rows, index=texts.index)

    return features


def toxic_words(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words that toxic documents of ``sample`` use too often for chance, most common first; and their ordinary parts.

    A word counts once for each pair of neighbours it stands between, so copies of one document count once. It is
    taken if it is MORE_COMMON times as common in toxic text, and fewer than one of all words would be so by chance.
    Where labels are too few for any such word, those with the most evidence are taken.
    """
    def places(words):
        return F.transform(words, lambda word, i: F.struct(
            word.alias("word"), F.get(words, i - 1).alias("before"), F.get(words, i + 1).alias("after")))

    seen = sample.select("label", F.explode(let(F.split(F.lower("text"), r"\s+"), places)).alias("x")).where("x.word != ''").distinct()
    counts = materialize(seen.groupBy("x.word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
    toxic, ordinary, tried = counts.agg(F.sum("toxic"), F.sum("ordinary"), F.count_if(F.col("toxic") > 0)).first()
    if not toxic or not ordinary:
        return [], []
    more_common = F.col("toxic") * ordinary >= F.col("ordinary") * toxic * MORE_COMMON
    n, usual = F.col("toxic") + F.col("ordinary"), toxic / (toxic + ordinary)
    share = F.col("toxic") / n
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = n * (share * F.log(share / usual) + rest)  # Chernoff's bound for so large a share, as a logarithm
    telling = counts.where("toxic > 0").where(more_common).withColumn("evidence", evidence)
    most = telling.agg(F.max("evidence")).first()[0] or 0.0
    words = [r["word"] for r in telling.where(F.col("evidence") >= min(most, math.log(tried)))
             .orderBy(F.desc("toxic"), "word").limit(WORDS).collect()]

    def parts(word: str) -> list[str]:
        return [f" {word} "[i:i + PART] for i in range(max(1, len(word) + 3 - PART))]

    wanted = sample.sparkSession.createDataFrame([(p,) for p in sorted({p for w in words for p in parts(w)})], "part string")
    spaced = F.concat(F.lit(" "), "word", F.lit(" "))
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(spaced) - (PART - 1), F.lit(1))), lambda i: F.substr(spaced, i, F.lit(PART)))
    common = {r["part"] for r in counts.select("toxic", "ordinary", F.explode(cut).alias("part")).join(F.broadcast(wanted), "part")
              .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).where(~more_common).collect()}
    shared: dict[str, None] = {}
    for word in words:
        run = ""
        for part in [*parts(word), None]:
            if part in common:
                run = run + part[-1] if run else part
            elif run:
                shared[run] = None
                run = ""
    return words, list(shared)


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Dictionaries and threshold from up to ``per_class`` labelled documents of each kind.

    Ids are ordered by hash; the first half of each kind builds the dictionaries,
    the second calibrates. Only toxic and frequent words and feature rows of the
    sample reach the driver. If a kind has fewer than two documents, or nothing
    tells the kinds apart, every text scores 0.
    """
    sample = materialize(labelled_sample(docs, labels, label, per_class))
    order = F.xxhash64("doc_id", F.lit(1))
    ids = sample.groupBy("label").agg(F.sort_array(F.collect_set(order)).alias("ids")).where(F.size("ids") > 1)
    middle = {r["label"]: r["middle"] for r in ids.select("label", F.expr("ids[size(ids) div 2]").alias("middle")).collect()}
    if len(middle) < 2:
        return ToxicityModel()
    sample = sample.withColumn("half", (order >= F.when(F.col("label") == 1, middle[1]).otherwise(middle[0])).cast("int"))
    build = sample.where("half = 0")
    frequent = (build.where("label = 0").select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
                .groupBy("word").count().orderBy(F.desc("count"), "word").limit(300))
    words, shared = toxic_words(build)
    ordinary = "\n".join([*shared, f" {' '.join(r['word'] for r in reversed(frequent.collect()))} "]).encode()
    model = ToxicityModel(ordinary, f" {' '.join(reversed(words))} \n".encode() + ordinary)
    rows = sample.where("half = 1").select(window_features(model)("text").alias("x"), "label", "weight").collect()
    x = np.array([r["x"] for r in rows])
    weights = calibrate(x, np.array([r["label"] for r in rows]), np.array([r["weight"] for r in rows]))
    if not weights or (x @ weights[1:] + weights[0] > -1e-9).all():  # all would be toxic, ordinary ones included
        return ToxicityModel()
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights))


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[float]:
    """Logistic weights whose score 0.5 lies where precision and recall balance best (largest F1).

    That is between two different scores, and above the score of a text without evidence. If none is above it, there are no weights.
    """
    mean, spread = x.mean(0), x.std(0) + 1e-9
    a = np.column_stack((np.ones(len(x)), (x - mean) / spread))
    w = np.zeros(a.shape[1])
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        ridge = np.full(len(w), 1e-2 * len(x) / 100)
        w += np.linalg.solve((a.T * (weight * p * (1 - p) + 1e-9)) @ a + np.diag(ridge), a.T @ (weight * (y - p)) - ridge * w)
    slopes = w[1:] / spread
    z = a @ w
    order = np.argsort(-z)
    hits, taken = np.cumsum((weight * y)[order]), np.cumsum(weight[order])
    above, below = z[order], np.maximum(np.append(z[order][1:], -np.inf), w[0] - slopes @ mean)
    balance = np.where(above - below > 1e-6, 2 * hits / (taken + (weight * y).sum()), 0)
    best = int(np.argmax(balance))
    if not balance[best]:
        return []
    cut = (above[best] + below[best]) / 2
    return [float(w[0] - cut - slopes @ mean), *map(float, slopes)]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1; 0.5 and more: toxic). A column of that name is replaced.

    Whole texts are scored. Null and empty texts have one empty window and get the score of a text without evidence.
    """
    if not model.weights:
        return docs.withColumn("toxicity", F.lit(0.0))
    features = F.transform(F.array(window_features(model)("text")), lambda x: sum(
        (x[i] * w for i, w in enumerate(model.weights[1:])), F.lit(model.weights[0])))[0]
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-features)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
