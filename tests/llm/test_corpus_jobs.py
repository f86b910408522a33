"""Search, URL rules, mixing, tokens, shards and the pipeline on small made-up rows."""
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from runorder.llm import mixing, sharding, subwords, url_rules, vector_search

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_top_k_agrees_with_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.3, (300, 6))
    vectors[100:200] = vectors[3]  # a third of the rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [1.0]), (None, vectors[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = df.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    got = vector_search.top_k(whole, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    ints = np.floor(vectors * 256)
    expected = []
    for q in range(0, 300, 10):
        scores = ints @ ints[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert [tuple(r) for r in got] == expected


def test_top_k_with_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (10, [3.0, 1.0])], "vec_id bigint, vector array<double>")
    assert sorted(map(tuple, vector_search.top_k(df, F.lit(True)).collect())) == [(0, 1, 10, 5), (10, 1, 0, 5)]
    assert vector_search.top_k(df.where("false"), F.lit(True)).count() == 0


def test_closest_rule_wins_however_the_urls_are_parted(spark, monkeypatch):
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "myexample.com", "x.net", "NET", "org", "example.com:80", ""]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/en", "/es/?q=/fr/", "/fr/#x", "?/en/")]
    urls += [None, "", "example.com/en/", "a://b://com/en/"] + ["http://hot.example.com/en/7"] * 50
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("clashes"))
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")

    def closest(url):
        _, found, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if found else ""
        path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
        host = host.lower()
        fits = [(len(h), len(p), h + p, v) for h, p, v in url_rules.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, None)))

    expected = {i: closest(u) for i, u in enumerate(urls)}
    for rows in (20_000, 9):
        monkeypatch.setattr(url_rules, "PART_ROWS", rows)
        assert {r["id"]: tuple(r)[1:] for r in url_rules.match_urls(pages, rules).collect()} == expected
    assert url_rules.match_urls(pages.where("false"), rules).count() == 0


def test_large_page_ids_come_back_unchanged(spark):
    ids = [2**53 + 1, 2**63 - 1, -2**63 + 1, 5, None]
    pages = spark.createDataFrame([(i, "https://example.com/en/") for i in ids], "page_id bigint, url string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    found = url_rules.match_urls(pages, rules)
    assert found.schema["id"].dataType == pages.schema["page_id"].dataType
    assert Counter(r["id"] for r in found.collect()) == Counter(ids)


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    rng = random.Random(9)
    source = {i: rng.choice(["a", "a", "a", "b", "c", None]) for i in range(900)}
    rows = [(i, " ".join("w" * rng.randint(1, 60)), s) for i, s in source.items()] + [(900, None, "a"), (901, "", "tiny"), (902, "one two", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    first, again = (mixing.mix_sources(docs).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == len(rows)
    total = sum(r["size"] for r in first)
    targets, taken, sizes = {}, Counter(), Counter()
    for r in first:
        targets[r["source"]] = r["target"]
        taken[r["source"]] += r["size"] * r["copies"]
        sizes[r["source"]] += r["size"]
        assert 0 <= r["copies"] <= 3
    assert abs(sum(targets.values()) - total) < 1e-3
    assert targets["tiny"] == 6 and all(t <= 3 * sizes[s] + 1e-6 for s, t in targets.items())
    assert all(abs(taken[s] - t) <= max(8, 0.02 * t) for s, t in targets.items())
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_settling_keeps_both_totals():
    rng = np.random.default_rng(10)
    size, chance = rng.integers(1, 1000, 200), np.full(200, 0.37)
    moved = mixing.settle(size, chance, rng)
    open_rows = (moved > 0) & (moved < 1)
    assert open_rows.sum() <= 2
    assert abs(size @ moved - size @ chance) < 1e-3 and abs(moved.sum() - chance.sum()) < 1e-6


ODD_TEXTS = ["", "a", "a  b", "  a", "a\nb c ", "\t x", " ", "   ", "a    b      c" + " " * 23 + "d", "日本語 テスト", "x" * 3000, "\n\n", "\x00a",
             "🎉 don't $$$ or.$$$ e.g. 12.5%", "     \n  ", "the " * 500, "# ## ### ####\n<a href='x'>"]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    rows = list(enumerate(ODD_TEXTS * 2)) + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("tokens", F.lit("old"))
    both = subwords.decode(subwords.encode(docs, MODEL), MODEL).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(both) == len(rows)
    for r in both:
        assert r["tokens"] == library.encode(r["text"] or "")
        assert r["decoded"] == (r["text"] or "")
    checked = subwords.encode_checked(docs, MODEL)
    assert {(r["doc_id"], tuple(r["tokens"]), r["round_trip"]) for r in checked.collect()} == {(r["doc_id"], tuple(r["tokens"]), True) for r in both}
    marked = spark.createDataFrame([(1, "a\u2581b")], "doc_id bigint, text string")  # the mark comes back as a blank
    assert not subwords.encode_checked(marked, MODEL).first()["round_trip"]


def test_shards_hold_every_record_once_in_a_repeatable_order(spark):
    rows = [(i, None if i % 50 == 0 else "text " * (i % 7), "clashes") for i in range(501)] + [(7, "same", "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")

    def deal():
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
        return sorted((r["shard"], r["slot"], tuple(r["record"])) for r in sharding.write_shards(docs, path, 8, bucket_bytes=300).collect())

    dealt = deal()
    assert dealt == deal()
    assert Counter(r[2] for r in dealt) == Counter(rows)
    sizes = Counter(r[0] for r in dealt)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert [r[1] for r in dealt] == [slot for s in range(8) for slot in range(sizes[s])]
    assert [r[2][0] for r in dealt] != sorted(r[2][0] for r in dealt)
    empty = sharding.write_shards(docs.where("false"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards", 8)
    assert empty.count() == 0


def test_pipeline_stages_follow_on_each_other(spark):
    import corpus_pipeline

    rng = random.Random(11)
    line = lambda n: " ".join(rng.choice(["ka", "lo", "mi", "ne"]) + rng.choice(["ban", "der", "fol"]) for _ in range(n)) + "."
    copy = "\n".join(line(30) for _ in range(3))
    rows = [(i, copy if i % 10 == 0 else line(80), "en", f"s{i % 3}") for i in range(60)] + [(60, None, None, None), (61, "", "en", "s1")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert sorted(r[0] for r in kept.where("doc_id % 10 = 0").select("doc_id").collect()) == [0, 60]
    out = corpus_pipeline.run(spark, folder)
    assert out.where("not round_trip or round_trip is null").isEmpty()
    assert out.columns == ["doc_id", "source", "tokens", "round_trip"] and 0 < out.count() <= 3 * len(rows)


def test_every_group_of_near_duplicates_keeps_one_row_whatever_its_ids(spark):
    import corpus_pipeline

    rng = random.Random(12)
    a, b, c, d, e, f = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(6))
    # Made-up rows with null and repeated ids.
    rows = [(None, a, "x"), (None, b, "x"), (None, b, "y"), (7, c, "x"), (7, d, "x"), (3, d, "x"), (9, e, "x"), (9, e, "x"), (None, e, "x"), (5, f, None), (5, f, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(None, a), (None, b), (7, c), (3, d), (9, e), (5, f)])


def test_the_mix_meets_its_targets_where_ids_are_null_or_repeated(spark):
    import corpus_pipeline

    rng = random.Random(13)
    # Made-up rows: half of the ids are null, the others repeated; some rows are equal.
    rows = [(None if i % 2 else i % 6, " ".join("w" * rng.randint(1, 60)), "abc"[i % 3]) for i in range(600)] + [(1, "w w w", "a")] * 40
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    targets = {r["source"]: r["target"] for r in mixing.mix_sources(docs).select("source", "target").distinct().collect()}
    taken, copies = Counter(), Counter()
    for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect():
        taken[r["source"]] += len(r["text"].split())
        copies[tuple(r)] += 1
    assert all(abs(taken[s] - t) <= max(8, 0.02 * t) for s, t in targets.items())
    there = Counter(rows)
    assert all(n <= 3 * there[row] for row, n in copies.items())
