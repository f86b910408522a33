"""From raw documents to training tokens in five stages.

Toxic documents go; lines that repeat earlier ones go; of near duplicates one
document stays; sources are mixed to their target weights; the mix is encoded,
and decoded again to check it.
Each stage reads what the one before wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.llm import line_dedup, mixing, simhash, subwords, toxicity
from runorder.llm.common import table
from runorder.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that are scored 0.5 or more, learnt from the folder's labels."""
    model = toxicity.train_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones. Those with nothing else left go; empty ones stay."""
    cleaned = line_dedup.dedup_lines(docs).where("removed_lines = 0 or text rlike '[^\\\\s]'")
    return cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart where ids are null or repeated, and orders them by id, null last. Only equal rows share a key."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*map(F.xxhash64, docs.columns)).alias("content"))


def chosen_rows(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """``keyed`` joined with ``chosen``, which has a ``key`` once and, in ``n``, how many equal rows share it. One of them stays."""
    if not chosen.where("n > 1").isEmpty():
        keyed = keyed.dropDuplicates(["key"])
    return keyed.join(chosen, "key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id, or any if none has an id."""
    keyed = docs.withColumn("key", row_key(docs))
    first = simhash.near_duplicates(keyed, "key").where("id = component")
    return chosen_rows(keyed, first.groupBy(F.col("id").alias("key")).agg(F.count("*").alias("n"))).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, as rows of their own."""
    keyed = docs.withColumn("key", row_key(docs).cast("string"))
    copies = mixing.mix_sources(keyed, doc_id="key").groupBy(F.col("id").alias("key")).agg(
        F.sum("copies").cast("int").alias("copies"), F.count("*").alias("n")).where("copies > 0")
    return chosen_rows(keyed, copies).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Document ids, sources and tokens, and whether decoding the tokens gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.encode_checked(docs, model).select("doc_id", "source", "tokens", "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("tokens", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written below the checkpoint folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
