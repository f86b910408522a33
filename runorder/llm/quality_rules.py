"""Quality rules that clean a document line by line before judging it.

Lines that read like menus, notices, code or noise rather than sentences are
removed. A document that loses too much of its text is rejected, and so is one
that is very short or repeats itself.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.llm.common import BLANKS, let, split_words, table

SYMBOLS = r"[#*$%&|<>]"
NOTICES = r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookies?|enable javascript|lorem ipsum|sign (in|up)|log in)\b"
MENU_LINES = 3  # so many short lines in a row are a menu; one or two may be headings
MENU_LINE_CHARS = 40
CLOSED = r"[.!?…。！？,;:，；：、][\"'”’»)\]]*\s*$"
REPEAT_WORDS = 8
MAX_LOST = 0.5  # share of the text


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of REPEAT_WORDS words that the text has twice or more."""
    def count(hashes):
        def covered(places):
            gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS)))
            return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

        def repeats(ordered):
            twice = F.filter(ordered, lambda x, i: F.coalesce(F.get(ordered, i - 1)["hash"] == x["hash"], F.lit(False))
                             | F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False)))
            return let(F.array_sort(F.transform(twice, lambda x: x["at"])), covered)

        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), repeats))

    def windows(w):
        starts = F.sequence(F.lit(0), F.size(w) - REPEAT_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(REPEAT_WORDS))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashes, lambda w: F.when(F.size(w) < REPEAT_WORDS, 0).otherwise(let(windows(w), count)))


def line_fails(line: Column) -> Column:
    """Whether a line with words is no prose: no sentence mark, a menu, a short notice, shouting or symbols throughout."""
    size = F.length(line)
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    no_sentence = (size >= 80) & ~line.rlike(r"[.!?…。！？]")
    shouting = (size >= 20) & (line == F.upper(line)) & (line != F.lower(line))
    return no_sentence | (symbols * 25 > size) | shouting | ((size < 200) & line.rlike(NOTICES))


def in_menu(lines: Column) -> Column:
    """For each line, whether it lies in a run of MENU_LINES short lines or more, none with a closing mark."""
    def runs(short):
        def around(_, i):
            windows = ([F.get(short, i + (k - j)) for k in range(MENU_LINES)] for j in range(MENU_LINES))
            return reduce(or_, (F.coalesce(reduce(and_, window), F.lit(False)) for window in windows))
        return F.transform(short, around)

    return let(F.transform(lines, lambda x: (F.length(F.btrim(x, F.lit(BLANKS))) < MENU_LINE_CHARS) & ~x.rlike(CLOSED)), runs)


def apply_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the text's measures, ``base_failed``, ``cleaned`` (the lines that pass) and ``kept``.

    Columns of these names are replaced. A null text counts as empty: it has no words and fails.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def judged(lines):
        worded = F.filter(lines, lambda x: F.btrim(x, F.lit(BLANKS)) != "")
        return let(worded, lambda w: F.struct((F.size(w) - F.size(F.array_distinct(w))).cast("bigint").alias("duplicates"),
                                              let(in_menu(w), lambda menu: F.array_join(
                                                  F.filter(w, lambda x, i: ~line_fails(x) & ~F.get(menu, i)), "\n")).alias("cleaned")))

    def measured(words):
        return F.struct(F.size(words).cast("bigint").alias("n"), F.length(F.array_join(words, "")).cast("bigint").alias("chars"),
                        repeated_words(words).cast("bigint").alias("repeated"))

    rows = docs.withColumns({"_words": let(split_words(whole), measured), "_lines": let(F.split(whole, "\n"), judged)})
    rows = rows.withColumns({
        "n_words": F.col("_words.n"), "word_chars": F.col("_words.chars"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": F.col("_lines.duplicates"), "n_repeat_words": F.col("_words.repeated"), "cleaned": F.col("_lines.cleaned")})
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    enough = F.length("cleaned") >= (1 - MAX_LOST) * F.length(F.btrim(whole, F.lit(BLANKS)))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & enough).drop("_words", "_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
