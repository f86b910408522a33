"""Line deduplication, near duplicates and quality rules against plain computations. All texts are made up."""
import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from runorder.llm import line_dedup, quality_rules, simhash
from runorder.llm.components import components

SCHEMA = "doc_id bigint, text string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("ban", "der", "fol", "gis", "hum")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def texts(df, column="text"):
    return {r["doc_id"]: r[column] for r in df.collect()}


def test_repeated_lines_go_but_the_first_appearance_stays(spark):
    rng = random.Random(1)
    shared, other = sentence(rng, 60), sentence(rng, 60)
    menu = "home\nnews\nabout us and everything else\ncontact the editors of this site today"
    rows = [
        (1, f"{other}\n{shared}"), (2, f"A new line of its own, long enough to be judged by itself.\n{shared}"),
        (3, f"{shared}\nshort\n{shared}"), (4, f"{menu}\nOnly here."), (5, f"{menu}\nOnly there."),
        (6, None), (7, ""), (8, "short\nshort"), (9, f"{other}\n{shared}"),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("runs", F.lit("clashes")).withColumn("removed_lines", F.lit("old"))
    out = line_dedup.dedup_lines(df)
    assert set(out.columns) == set(df.columns)
    got = texts(out)
    assert got[1] == rows[0][1]
    assert got[2] == rows[1][1].split("\n")[0]
    assert got[3] == "short"
    assert got[4] == rows[3][1] and got[5] == "Only there."  # short lines repeated as a run
    assert got[6] is None and got[7] == "" and got[8] == "short\nshort"
    assert got[9] == ""
    assert texts(out, "removed_lines")[9] == 2


def test_line_dedup_agrees_with_a_plain_search(spark):
    rng = random.Random(2)
    pool = [sentence(rng, rng.choice([1, 2, 3, 15])) for _ in range(12)]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 8)))) for i in range(40)]
    got = texts(line_dedup.dedup_lines(spark.createDataFrame(rows, SCHEMA)))
    docs = [(i, t.split("\n")) for i, t in rows]

    def long_enough(lines):
        return sum(len(x.encode()) for x in lines) >= 60

    first = {}
    runs = [(d, a, b, tuple(lines[a:b])) for d, lines in docs for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)]
    for d, a, b, run in runs:
        first.setdefault(run, (d, a, b))
    gone = collections.defaultdict(set)
    for d, a, b, run in runs:
        if long_enough(run) and first[run] != (d, a, b):
            skip = first[run][2] if first[run][0] == d else 0
            gone[d].update(range(max(a, skip), b))
    for d, lines in docs:
        kept = [x for i, x in enumerate(lines) if i not in gone[d]]
        # Longer runs than a window may start in another document, so a line more may stay, never one go.
        assert len(got[d].split("\n") if got[d] else []) >= len(kept)
        assert [x for x in lines if long_enough([x]) and x not in got[d]] == [
            x for i, x in enumerate(lines) if long_enough([x]) and i in gone[d] and x not in got[d]]


def test_very_long_texts_and_empty_tables_lose_repeated_lines_too(spark):
    lines = [f"Line {i} of a very long text, with words enough to be judged alone." for i in range(30_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines[:20_000], "The only new line here."])), (3, f"{lines[7]}\nshort")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = texts(line_dedup.dedup_lines(df))
    assert got == {1: rows[0][1], 2: "The only new line here.", 3: "short"}
    assert line_dedup.dedup_lines(df.where("false")).count() == 0


def test_near_duplicates_agree_with_all_pairs(spark):
    rng = random.Random(3)
    base = [sentence(rng, 150) for _ in range(6)]
    rows = [(i, f"{t} {i % 3}" if i % 2 else t) for i, t in enumerate(base * 6)]
    rows += [(100 + i, sentence(rng, 40)) for i in range(20)] + [(200, None), (201, ""), (202, " \n"), (203, "Two words"), (204, "two WORDS")]
    found = {r["id"]: (r["fingerprint"], r["component"]) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: simhash.simhash(t, 4) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4) for i in prints}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert found[201] == (0, 200) and found[204][1] == 203


def test_crowded_keys_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 5)
    rng = np.random.default_rng(4)
    prints = sorted({int(np.bitwise_xor.reduce([1 << int(b) for b in rng.integers(0, 62, 3)])) for _ in range(60)})
    linked = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), 2)
    roots = {r["node"]: r["root"] for r in components(linked).collect()}
    group = {p: p for p in prints}
    for _ in range(12):
        group = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    assert {p: roots.get(p, p) for p in prints} == group


def test_near_duplicates_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_measures_agree_with_plain_loops(spark):
    rng = random.Random(5)
    line = sentence(rng, 12)
    made = [None, "", " \n\t", "one", line, f"{line}\n{line}\n\n{line}", "the " * 50, f"{line} {sentence(rng, 30)} {line}", "a|b <c> #d $5\n" * 4]
    made += ["\n".join(sentence(rng, rng.randint(1, 30)) for _ in range(6)) for _ in range(20)]
    df = spark.createDataFrame(list(enumerate(made)), SCHEMA).withColumn("_words", F.lit(1))
    for r in quality_rules.apply_rules(df).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), text
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_documents_that_lose_too_much_are_rejected(spark):
    rng = random.Random(6)
    prose = "\n".join(sentence(rng, 25) for _ in range(4))
    noise = "\n".join(sentence(rng, 25).upper() for _ in range(5))
    rows = [(1, prose), (2, f"{prose}\nAll rights reserved."), (3, f"{sentence(rng, 25)}\n{noise}")]
    out = quality_rules.apply_rules(spark.createDataFrame(rows, SCHEMA))
    assert texts(out, "kept") == {1: True, 2: True, 3: False}
    assert texts(out, "cleaned")[2] == prose


def test_menus_of_short_lines_go_and_headings_stay(spark):
    rng = random.Random(15)
    menu = "\n".join(["Home", "News", "About us", "Our team", "Contact", "Press and media", "Jobs", "Shop", "Local weather today", "Sports", "Travel", "Archive"])
    prose = [sentence(rng, 25) for _ in range(4)]
    headed = "\n".join(["A heading", "Its second line", prose[0], "", "Another heading", prose[1], *prose[2:]])
    verse = "\n".join(f"{sentence(rng, 4)[:-1]}{mark}" for mark in ",;,.,;,.")
    rows = [(1, menu), (2, headed), (3, f"{menu}\n" + "\n".join(prose)), (4, verse)]
    out = quality_rules.apply_rules(spark.createDataFrame(rows, SCHEMA))
    assert texts(out, "kept") == {1: False, 2: True, 3: True, 4: True}
    assert texts(out, "cleaned") == {1: "", 2: headed.replace("\n\n", "\n"), 3: "\n".join(prose), 4: verse}
