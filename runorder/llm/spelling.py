"""Words that are spelt one letter apart, grouped around the form that is used most.

Grams of variable length index the words: a gram grows until it is rare, so that
its list of words stays short. One edit leaves all grams that don't touch it as
they were. So each word knows how many of its grams one edit can change at most,
and two words one edit apart must share a list among that many rarest grams, and
one more, of each. Words that meet in such a list are then compared letter by letter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runorder.session import materialize

SHORTEST_GRAM, LONGEST_GRAM = 3, 5
# With a mark at each end, a word of so many letters keeps at least one whole gram beside any edit.
LEAST_LETTERS = SHORTEST_GRAM + LONGEST_GRAM - 1
COMMON_GRAMS = 200_000  # grams that the dictionary has at most, the commonest ones; all others count as rare
LIST_WORDS = 20_000  # words in a list that isn't split
TASK_ROWS = 100_000  # entries of lists that a task compares, more or less
COMPARED = 512  # words compared with all others of a list at once
LETTERS = "[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word) for every run of ``least`` letters or more in each whole text, A to Z lower-cased; none for a null text."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", CAPITALS, SMALL).alias("word"))


def grams(word: str, common: dict[str, int]) -> list[tuple[int, str]]:
    """The gram that starts at each place of a marked word: as short as it can be without being common."""
    found = []
    for at in range(len(word) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end - at < LONGEST_GRAM and end < len(word) and word[at:end] in common:
            end += 1
        found.append((at, word[at:end]))
    return found


def rarest_grams(word: str, common: dict[str, int]) -> list[str]:
    """Of a word's grams the rarest ones, one more than a single edit can change."""
    marked = f"^{word}$"
    touched, seen, named = [0] * len(marked), {}, []
    for at, gram in grams(marked, common):
        for place in range(at, at + len(gram)):
            touched[place] += 1
        seen[gram] = again = seen.get(gram, 0) + 1  # a gram's second appearance is a gram of its own
        named.append((common.get(gram, 0), gram if again == 1 else f"{gram}\t{again}"))
    return [gram for _, gram in sorted(named)[:max(touched) + 1]]


def common_grams(words: DataFrame) -> dict[str, int]:
    """The dictionary: how many places of all words hold each gram that is common.

    A common gram fills at least one in ``COMMON_GRAMS`` of all places, so there can't be more of them than that.
    """
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    sizes = F.sequence(F.lit(SHORTEST_GRAM), F.lit(LONGEST_GRAM))
    places = F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.length("marked") - n + 1), lambda at: F.substr(F.col("marked"), at, n))))
    grams_of = words.select(marked.alias("marked")).select(places.alias("grams"))
    least = (grams_of.agg(F.sum(F.size("grams"))).first()[0] or 0) / COMMON_GRAMS
    counts = grams_of.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") >= max(least, 2)).collect()}


def letter_pairs(word: str) -> int:
    """A bit for each pair of neighbouring letters: one edit changes four bits at most."""
    marked = f"^{word}$"
    return sum(1 << bit for bit in {(31 * ord(a) + ord(b)) % 63 for a, b in zip(marked, marked[1:])})


def alike_in_lists(rows: pa.Table) -> pa.Table:
    """Pairs of words that share a list and nearly all pairs of letters."""
    rows = rows.sort_by("gram").combine_chunks()
    bits, gram = rows["bits"].to_numpy(), rows["gram"].combine_chunks().dictionary_encode().indices.to_numpy()
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    starts = np.append(np.flatnonzero(np.diff(gram, prepend=-1)), len(gram))
    for start, end in zip(starts[:-1], starts[1:]):
        for at in range(start, end - 1, COMPARED):
            alike = np.bitwise_count(bits[at:min(at + COMPARED, end), None] ^ bits[None, at:end]) <= 4
            a, b = np.nonzero(alike)
            left.append(at + a[a < b])
            right.append(at + b[a < b])
    a, b = pa.array(np.concatenate(left)), pa.array(np.concatenate(right))
    return pa.table({"word": rows["word"].take(a), "n": rows["n"].take(a), "near": rows["word"].take(b), "near_n": rows["n"].take(b)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that one inserted, deleted or replaced letter tells apart, both ways.

    Words are distinct, not null and have ``LEAST_LETTERS`` letters or more. Long lists are split, so that each two of
    their parts meet in a list of their own.
    """
    shared = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, names, bits = [], [], []
            for i, word in enumerate(batch["word"].to_pylist()):
                found = rarest_grams(word, shared.value)
                for gram in found:
                    parts = -(-shared.value.get(gram, 0) // LIST_WORDS)
                    own = zlib.crc32(word.encode()) % max(parts, 1)
                    names += [f"{gram}\n{min(own, k)} {max(own, k)}" for k in range(parts)] if parts > 1 else [gram]
                row += [i] * (len(names) - len(row))
                bits.append(letter_pairs(word))
            rows = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(c.take(rows) for c in (pa.array(bits, pa.int64()), batch["word"], batch["n"]))],
                ["gram", "bits", "word", "n"])

    lists = materialize(words.select("word", "n").mapInArrow(listed, "gram string, bits bigint, word string, n bigint"))
    tasks = 8 + lists.count() // TASK_ROWS
    pairs = lists.groupBy(F.pmod(F.xxhash64("gram"), F.lit(tasks))).applyInArrow(alike_in_lists, "word string, n bigint, near string, near_n bigint")
    near = pairs.where(F.levenshtein("word", "near", 1) == 1)
    back = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return near.select(back.alias("pair")).select("pair.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following the forms ends. Each round doubles the steps taken."""
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = materialize(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, least_uses: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of ``words``, which has a row for each use.

    Words of at least ``LEAST_LETTERS`` letters and ``least_uses`` uses (n) count. Of the n_near words one edit away, the
    most used is the form of the word, ties to the first in code-point order, if it is used ``times`` as often; else form and
    form_n are null. root is the form's form, and so on to the last, or the word itself. Nulls are no words; an empty
    table gives no rows.
    """
    counted = materialize(words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses))
    near = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("near"), F.max("near_n").alias("near_n"))
    enough = F.col("near_n") >= times * F.col("n")
    formed = materialize(counted.join(near, "word", "left").select(
        "word", F.when(enough, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(enough, F.col("near_n")).alias("form_n")))
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
