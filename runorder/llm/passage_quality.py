"""A quality classifier that learns from whole documents which passages matter.

Attention-based multiple-instance learning: every passage of a document is
encoded; a gated attention network weighs the passages; the weighted sum of
their encodings is scored. Only documents have labels, the weights of the
passages are learnt from these.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.llm.common import held_out, labelled_sample, table
from runorder.session import materialize

PASSAGE_BYTES = 1024
HIDDEN = 16
# Kinds of bytes whose neighbourhoods are counted: white space, lower case, upper case, digits, sentence marks,
# other signs, and bytes of other letters.
KINDS = np.full(256, 6)
for kind, members in enumerate((b" \t\n\r\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-")):
    KINDS[list(members)] = kind
KINDS[[b for b in range(128) if KINDS[b] == 6]] = 5
FEATURES = 128 + 49 + 2


def encode_passages(text: str | None) -> np.ndarray:
    """A row of features per PASSAGE_BYTES of the text: its characters, neighbouring kinds, and how much repeats.

    An empty text has one passage of zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros((1, FEATURES), np.float32)
    n = -(-len(data) // PASSAGE_BYTES)
    at = np.arange(len(data)) // PASSAGE_BYTES
    sizes = np.bincount(at, minlength=n)[:, None]
    chars = np.bincount(at * 128 + np.minimum(data, 127), minlength=n * 128).reshape(n, 128)
    kinds = KINDS[data]
    pairs = np.bincount(at[1:] * 49 + kinds[:-1] * 7 + kinds[1:], minlength=n * 49).reshape(n, 49)
    runs = data.astype(np.int64)
    runs = runs[:-4] + (runs[1:-3] << 8) + (runs[2:-2] << 16) + (runs[3:-1] << 24) + (runs[4:] << 32)
    distinct = np.bincount(np.unique((at[:len(runs)] << 40) + runs) >> 40, minlength=n)[:, None]
    return np.hstack((np.sqrt(chars / sizes), np.sqrt(pairs / sizes), distinct / sizes, np.minimum(sizes / PASSAGE_BYTES, 1))).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Weights by name; without any, every text scores ``base``."""

    weights: dict[str, np.ndarray] | None = None
    base: float = 1.0


def forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of the documents whose passages begin at ``starts``, with what the gradients need."""
    sizes = np.diff(np.append(starts, len(x)))
    doc = np.repeat(np.arange(len(starts)), sizes)
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
    a = (t * g) @ w["attend"]
    e = np.exp(a - np.maximum.reduceat(a, starts)[doc])
    a = e / np.add.reduceat(e, starts)[doc]
    z = np.add.reduceat(h * a[:, None], starts)
    return {"doc": doc, "h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["bias"], -30, 30)))}


def fit(x: np.ndarray, starts: np.ndarray, y: np.ndarray, weight: np.ndarray, epochs: int = 150, seed: int = 1) -> dict[str, np.ndarray]:
    """Minimise the weighted log loss of the documents with Adam, on all of them at once."""
    rng = np.random.default_rng(seed)
    mean, spread = x.mean(0), x.std(0) + 1e-2
    x = (x - mean) / spread
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "tanh": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "score": (HIDDEN,), "bias": (1,)}
    w = {k: (rng.normal(0, s[0] ** -0.5, s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    weight = weight / weight.sum()
    for epoch in range(1, epochs + 1):
        f = forward(w, x, starts)
        doc, h, t, g, a = f["doc"], f["h"], f["t"], f["g"], f["a"]
        err = weight * (f["p"] - y)
        dz = err[:, None] * w["score"]
        da = np.einsum("ij,ij->i", h, dz[doc])
        da = a * (da - np.add.reduceat(a * da, starts)[doc])
        dt = da[:, None] * w["attend"] * g * (1 - t * t)
        dg = da[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz[doc] + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h * h)
        slopes = {"encode": x.T @ dh + 1e-4 * w["encode"], "encode_bias": dh.sum(0), "tanh": h.T @ dt, "gate": h.T @ dg,
                  "attend": (t * g).T @ da, "score": f["z"].T @ err, "bias": err.sum(keepdims=True)}
        for k, slope in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope * slope
            w[k] = (w[k] - 0.02 * first[k] / (1 - 0.9**epoch) / (np.sqrt(second[k] / (1 - 0.999**epoch)) + 1e-8)).astype(np.float32)
    return w | {"encode": w["encode"] / spread[:, None], "encode_bias": w["encode_bias"] - (mean / spread) @ w["encode"]}


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2000) -> QualityModel:
    """Fit on up to ``per_class`` labelled documents of each kind; their passages' features reach the driver.

    If a kind is missing, the model is a constant.
    """
    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encode_passages(t).ravel())

    sample = materialize(labelled_sample(docs, labels, label, per_class))
    rows = sample.select("label", "weight", features("text").alias("x")).toPandas()
    if rows["label"].nunique() < 2:
        return QualityModel(base=float(rows["label"].iloc[0]) if len(rows) else 1.0)
    x = np.concatenate(rows["x"].tolist()).reshape(-1, FEATURES)
    starts = np.cumsum([0, *(len(r) // FEATURES for r in rows["x"])])[:-1]
    return QualityModel(fit(x, starts, rows["label"].to_numpy(), rows["weight"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) of the whole text. A column of that name is replaced."""
    if model.weights is None:
        return docs.withColumn("quality_score", F.lit(model.base))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(forward(model.weights, encode_passages(t), np.array([0]))["p"][0])).astype("float64")

    return docs.withColumn("quality_score", score(F.coalesce(F.col(text), F.lit(""))))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
