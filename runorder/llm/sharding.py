"""Dealing a corpus into shards in random order, by a two-pass external shuffle.

The first pass scatters records uniformly over buckets that fit in memory, by a
seeded hash. The second shuffles each bucket (Fisher-Yates) and writes it. The
buckets, one after the other, are one random order of the whole corpus; it is
cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from runorder.llm.common import table
from runorder.session import checkpoint_root

BUCKET_BYTES = 16_000_000


def write_shards(docs: DataFrame, path: str, shards: int, text: str = "text", seed: int = 1,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to ``path``, a folder per shard, and return what was written.

    Columns: shard, slot (the record's place in its shard, from 0 without gaps) and record, the whole input row,
    so that no column name can clash. The order depends on the rows and the seed alone; equal rows are
    interchangeable. An empty table writes no shard.
    """
    total, size = docs.agg(F.count("*"), F.sum(F.coalesce(F.octet_length(text), F.lit(0)))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    digest = F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in docs.columns))
    records = docs.select(F.struct("*").alias("record"), digest.alias("digest")).withColumn(
        "bucket", F.pmod("digest", F.lit(buckets)))
    counts = records.groupBy("bucket").count()
    before = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")  # one row per bucket
    starts = counts.select("bucket", before.alias("start"))
    schema = StructType([StructField("shard", IntegerType()), StructField("slot", LongType()), records.schema["record"]])

    def shuffled(bucket: pa.Table, start: pa.Table) -> pa.Table:
        order = np.argsort(bucket["digest"].to_numpy(), kind="stable")
        number, first = bucket["bucket"][0].as_py(), start["start"][0].as_py()
        np.random.default_rng([seed, number]).shuffle(order)
        place = first + np.arange(len(order), dtype=np.int64)
        shard = ((place + 1) * shards - 1) // total
        return pa.table({"shard": shard.astype(np.int32), "slot": place - shard * total // shards,
                         "record": bucket["record"].take(pa.array(order))})

    placed = records.groupBy("bucket").cogroup(starts.groupBy("bucket")).applyInArrow(shuffled, schema)
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies after dealing them all into eight shards of equal row counts."""
    path = f"{checkpoint_root(spark)}/shards/{uuid.uuid4().hex}"
    written = write_shards(table(spark, folder, "documents").select("doc_id", "text"), path, 8)
    text = F.coalesce("record.text", F.lit(""))
    return written.select("record.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
