"""Removing runs of lines that an earlier document, or an earlier part of the same one, already has.

Lines are hashed. Starting from every line, the shortest window of lines with at
least ``min_bytes`` bytes is read forwards and backwards. A repeated run of that
length contains whole windows, so it cannot escape. Windows are joined to the
first appearance of the same lines; forward and backward windows together cover
the repeated run to both ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.llm.common import let, table
from runorder.session import materialize

# Each first appearance is joined in so many copies, so that the rows of one very common passage spread over tasks.
SALTS = 8
# So many lines are a window however short they are.
WINDOW_LINES = 10


def document_key(doc_id: str, text: str) -> Column:
    """Documents are told apart, and ordered, by id and text. Null ids are one id."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))


def written_lines(text: Column) -> Column:
    """(line number, hash, bytes) of each line that isn't blank; blanks around a line don't count."""
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.trim(line))
    lines = F.transform(trimmed, lambda line, i: F.struct(
        i.alias("line"), F.xxhash64(line).alias("hash"), F.octet_length(line).alias("bytes")))
    return F.filter(lines, lambda x: x["bytes"] > 0)


def window(lines: Column, min_bytes: int, direction: int) -> Column:
    """The shortest head of ``lines`` that is long enough: its extent, fingerprint and content hash."""
    start = F.struct(F.lit(0).alias("bytes"), F.lit(0).alias("lines"), F.lit(0).alias("end"),
                     F.lit(2**63 - 1).alias("fingerprint"), F.lit(0).cast("bigint").alias("content"))

    def add(seen, line):
        return F.when(seen["bytes"] >= min_bytes, seen).otherwise(F.struct(
            (seen["bytes"] + line["bytes"]).alias("bytes"), (seen["lines"] + 1).alias("lines"), line["line"].alias("end"),
            F.least(seen["fingerprint"], line["hash"]).alias("fingerprint"),
            F.xxhash64(seen["content"], line["hash"], F.lit(direction)).alias("content")))

    return F.aggregate(lines, start, add)


def line_windows(docs: DataFrame, doc_id: str, text: str, min_bytes: int) -> DataFrame:
    """One row per window: document, first and last line number, fingerprint and content.

    A line that is long enough alone is one window, not one in each direction.
    """
    def around(lines):
        def at(line, i):
            # By element, as slicing copies the whole array every time.
            part = lambda end: F.transform(F.sequence(i, end), lambda j: F.get(lines, j))
            after = part(F.least(i + (WINDOW_LINES - 1), F.size(lines) - 1))
            before = part(F.greatest(i - (WINDOW_LINES - 1), F.lit(0)))
            found = lambda part, direction: F.struct(line["line"].alias("at"), window(part, min_bytes, direction).alias("w"))
            return F.when(line["bytes"] >= min_bytes, F.array(found(F.array(line), 1))).otherwise(
                F.array(found(after, 1), found(before, -1)))
        return F.flatten(F.transform(lines, at))

    # Keys and windows are made before the rows are multiplied; else every window would carry and hash the whole text.
    found = docs.select(document_key(doc_id, text).alias("doc"), let(written_lines(F.col(text)), around).alias("windows"))
    rows = found.select("doc", F.explode("windows").alias("x"))
    return rows.where((F.col("x.w.bytes") >= min_bytes) | (F.col("x.w.lines") == WINDOW_LINES)).select(
        "doc", F.least("x.at", "x.w.end").alias("first"), F.greatest("x.at", "x.w.end").alias("last"),
        "x.w.fingerprint", "x.w.content")


def repeated_runs(windows: DataFrame) -> DataFrame:
    """(doc, first, last) of each window whose lines appeared earlier; the first appearance itself stays whole."""
    keys = ["fingerprint", "content"]
    origins = (windows.groupBy(keys).agg(F.min(F.struct("doc", "first", "last")).alias("origin"), F.count("*").alias("n"))
               .where("n > 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = windows.withColumn("salt", F.pmod(F.xxhash64("doc", "first"), F.lit(SALTS)).cast("int"))
    same = F.col("doc") == F.col("origin.doc")
    first = F.when(same, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return (salted.join(origins, [*keys, "salt"]).where(~(same & (F.col("first") == F.col("origin.first"))))
            .select("doc", first.alias("first"), "last").where("first <= last"))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_bytes: int = 60) -> DataFrame:
    """``docs`` without lines that lie in a run found earlier, of at least ``min_bytes`` bytes or WINDOW_LINES lines.

    Earlier means in a document with a smaller id (then text hash), or higher up in the same one. Rows equal in
    id and text count as one document and get the same result. Adds ``removed_lines``, replacing a column of that
    name. Null texts stay null; a text that was repeated in full becomes empty.
    """
    windows = materialize(line_windows(docs, doc_id, text, min_bytes))
    removed = repeated_runs(windows).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    rows = docs.select(F.struct("*").alias("row"), document_key(doc_id, text).alias("doc")).join(removed, "doc", "left")

    def without(pair):
        lines, runs = pair["lines"], pair["runs"]
        gone = F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["last"]))))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(F.array_join(F.transform(kept, lambda i: lines[i]), "\n").alias("text"), F.size(gone).alias("removed"))

    whole = F.col(f"row.`{text}`")
    result = rows.select("row", F.when(F.col("runs").isNotNull(), let(
        F.struct(F.split(whole, "\n").alias("lines"), "runs"), without)).alias("cut"))
    return result.select("row.*", "cut").withColumns({
        text: F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col(text)),
        "removed_lines": F.coalesce("cut.removed", F.lit(0))}).drop("cut")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after line deduplication, and how many lines it lost."""
    return dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))
