"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A plain reference inside a lambda may be inlined by the optimizer and then
    computed once per array element.
    """
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text in order; none for a null text or one without words."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id: never used for training, so it measures accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, label) of up to ``per_class`` training documents with each label, chosen by hash.

    At most 2 x ``per_class`` ids are broadcast. ``weight`` says how many
    labelled training rows one sampled row stands for.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picks = [usable.where(F.col("label") == c).orderBy(*order).limit(per_class) for c in (0, 1)]
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    weight = F.lit(0.0)
    for c, total in totals.items():
        weight = F.when(F.col("label") == c, max(1.0, total / per_class)).otherwise(weight)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(picks[0].unionByName(picks[1])), "doc_id").withColumn("weight", weight))


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, hot: int = 1_000_000) -> DataFrame:
    """``rows`` joined with ``keyed``, which has each key once and, in ``n``, how many rows have it.

    Keys of ``hot`` rows and more are broadcast, one in a million rows at most; so no task gathers all rows of
    a key. ``rows`` is read twice and should be a written table.
    """
    heavy = F.broadcast(keyed.where(F.col("n") >= hot).drop("n"))
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(keyed.where(F.col("n") < hot).drop("n"), key)
    return rows.join(heavy, key).unionByName(rest)
