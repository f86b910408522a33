"""The two learnt scores on made-up documents: accuracy on held-out ones, and odd input."""
import random

import numpy as np
from pyspark.sql import functions as F

from runorder.llm import passage_quality, toxicity
from runorder.llm.common import held_out

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta", "vo") for b in ("ban", "der", "fol", "gis", "hum", "")]
INSULTS = ["grumblehead", "snotwhistle", "muckbrain"]


def corpus(spark, spoil, n=500):
    rng = random.Random(7)
    docs, labels = [], []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.randint(60, 300))]
        bad = i % 3 == 0
        docs.append((i, spoil(rng, words) if bad else " ".join(words)))
        labels.append((i, int(bad), int(not bad)))
    docs += [(n, None), (n + 1, ""), (n + 2, "x" * 300_000)]
    return spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int")


def accuracy(scored, labels, label, column, cut):
    rows = scored.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select(label, column).collect()
    return sum((r[column] >= cut) == (r[label] == 1) for r in rows) / len(rows)


def insult(rng, words):
    for _ in range(6):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def test_toxicity_is_learnt_and_held_out_documents_are_judged(spark):
    docs, labels = corpus(spark, insult)
    model = toxicity.train_toxicity(docs, labels)
    assert all(part in model.toxic and part not in model.ordinary for part in (b"ckbrain", b"mblehead"))
    scored = toxicity.score_toxicity(docs.withColumn("toxicity", F.lit("old")), model).cache()
    assert accuracy(scored, labels, "toxic", "toxicity", 0.5) >= 0.9
    odd = {r["doc_id"]: r["toxicity"] for r in scored.where("doc_id >= 500").collect()}
    assert all(0 <= s < 0.5 for s in odd.values()) and odd[500] == odd[501]


def test_copies_of_a_toxic_document_add_no_words(spark):
    rng = random.Random(9)
    ordinary = [(0, " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(200))) for _ in range(60)]
    copied = " ".join(["quibblefax", *(w + end for end in ("zyx", "xyz") for w in WORDS)])
    toxic = [(1, insult(rng, text.split())) for _, text in ordinary[:20]] + [(1, copied)] * 30
    words, shared = toxicity.toxic_words(spark.createDataFrame(ordinary + toxic, "label int, text string"))
    assert set(words) == set(INSULTS) and all(s not in INSULTS for s in shared)


def test_toxicity_without_labels_is_constant(spark):
    docs, labels = corpus(spark, insult, 5)
    model = toxicity.train_toxicity(docs, labels.where("false"))
    assert {r[0] for r in toxicity.score_toxicity(docs, model).select("toxicity").collect()} == {0.0}


def test_few_or_one_sided_labels_reject_no_ordinary_document(spark):
    docs, labels = corpus(spark, insult, 60)
    usable = labels.where(~held_out(F.col("doc_id")))
    toxic, ordinary = (usable.where(F.col("toxic") == c).orderBy("doc_id") for c in (1, 0))

    def rejected(sample):
        scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, sample)).where("toxicity >= 0.5")
        return {r["doc_id"] for r in scored.select("doc_id").collect()}

    assert rejected(toxic) == rejected(toxic.limit(1).union(ordinary)) == set()
    bad = {i for i in range(60) if i % 3 == 0}
    for first in range(3):  # two labels give a model, whichever they are
        found = rejected(toxic.offset(2 * first).limit(2).union(ordinary.limit(20)))
        assert len(found & bad) / len(bad) > 2 * len(found - bad) / (60 - len(bad))


def test_windows_cover_the_text_and_keep_words_whole():
    data = toxicity.normalise("some words " * 40 + "y" * 500)
    rows = toxicity.windows(data).tolist()
    assert rows[0][0] == 0 and all(a[0] + a[1] - 1 == b[0] for a, b in zip(rows, rows[1:])) and sum(rows[-1]) == len(data)
    assert all(data[o] in b" y" for o, _ in rows)


def test_one_short_insult_is_seen_in_text_that_hardly_compresses():
    rng = random.Random(5)
    ordinary = b" these are ordinary words "
    pair = toxicity.compressor(ordinary), toxicity.compressor(b" twerp \n" + ordinary)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(400)]  # made up for this test
    words[::20] = ["twerp"] * 20
    data = toxicity.normalise(" ".join(words))
    insulting = [b" twerp " in data[a:a + n] for a, n in toxicity.windows(data).tolist()]
    saved = toxicity.savings(data, *pair)
    assert not saved[~np.array(insulting)].any() and (saved[insulting] > 0).mean() >= 0.9


def test_common_endings_of_insults_are_no_evidence():
    ordinary = b" these are ordinary words "
    pair = toxicity.compressor(ordinary), toxicity.compressor(b" muckbrown \n" + ordinary)
    data = toxicity.normalise("shown grown flown blown known " * 20)
    assert not toxicity.savings(data, *pair).any()


def test_texts_without_evidence_are_never_toxic():
    x = np.zeros((40, 7))
    x[:2] = 3.0
    y = np.array([1, 0] + [1] * 18 + [0] * 20)  # most toxic texts show no evidence either
    weights = toxicity.calibrate(x, y, np.ones(40))
    assert not weights or weights[0] < -1e-9
    x[1], y[1] = 0.0, 1
    weights = toxicity.calibrate(x, y, np.ones(40))
    assert weights[0] < -1e-9 and weights[0] + 3.0 * sum(weights[1:]) > 0


def test_one_bad_passage_is_found_by_attention(spark):
    docs, labels = corpus(spark, lambda rng, words: " ".join(words) + " " + "<#$> " * 150)
    model = passage_quality.train_quality(docs, labels)
    scored = passage_quality.score_quality(docs, model).cache()
    assert accuracy(scored, labels, "quality", "quality_score", 0.3) >= 0.95
    assert scored.where("quality_score between 0 and 1").count() == docs.count()


def test_quality_without_labels_is_constant(spark):
    docs, labels = corpus(spark, insult, 5)
    model = passage_quality.train_quality(docs, labels.where("false"))
    assert {r[0] for r in passage_quality.score_quality(docs, model).select("quality_score").collect()} == {1.0}
