"""Spelling variants against a comparison of all words. All words are made up."""
import itertools
import random
from collections import Counter

import pytest

from runorder.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = [b[:i] + b[i + 1:] for i in range(len(b))]
    if len(a) < len(b):
        return a in cut
    return sum(x != y for x, y in zip(a, b)) == 1


def expected_rows(uses):
    words = {w: n for w, n in uses.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in words if v != w and one_edit(v, w)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


@pytest.mark.parametrize("common, list_words, compared", [(50_000, 20_000, 512), (40, 15, 4)])
def test_variants_agree_with_all_pairs(spark, monkeypatch, common, list_words, compared):
    monkeypatch.setattr(spelling, "COMMON_GRAMS", common)
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    monkeypatch.setattr(spelling, "COMPARED", compared)
    rng = random.Random(1)
    stems = ["".join(rng.choice(["ana", "tion", "ba", "éle", "nan", "x"]) for _ in range(4)) for _ in range(25)] + ["aaaaaaa", "banananana"]
    uses = Counter()
    for stem in stems:
        uses[stem] += 300
        for _ in range(12):  # one edit away, and some two edits away
            word = stem
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(word) + 1)
                word = word[:at] + rng.choice(["", "a", "ß", "n"]) + word[at + rng.choice([0, 1]):]
            uses[word] += rng.choice([1, 2, 3, 30])
    uses["short"] = 50
    rows = [(w,) for w, n in uses.items() for _ in range(n)] + [(None,), ("",)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == expected_rows(uses)


def test_every_edit_leaves_one_of_the_rarest_grams():
    common = {"ana": 9, "nan": 9, "anan": 5, "^an": 3}
    for word in ("ananana", "bananas", "abcdefgh", "nananananan"):
        own = set(spelling.rarest_grams(word, common))
        edits = {word[:i] + c + word[i + k:] for i, c, k in itertools.product(range(len(word) + 1), ["", "a", "q"], [0, 1])}
        for other in edits - {word}:
            if len(other) >= spelling.LEAST_LETTERS:
                assert own & set(spelling.rarest_grams(other, common)), (word, other)


def test_words_come_from_whole_texts_and_an_empty_table_has_none(spark):
    text = "x" * 50_000 + " Éclairage élan's ABCDEFGH_abcdefg 7seventh naïveté"  # made-up text
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (None, "nowhere")], "doc_id bigint, text string")
    words = sorted(r["word"] for r in spelling.long_words(docs).collect())
    assert words == sorted(["x" * 50_000, "Éclairage", "abcdefgh", "abcdefg", "seventh", "naïveté", "nowhere"])
    assert spelling.spelling_variants(spelling.long_words(docs.where("false"))).count() == 0
