"""Storing results as tables.

Every store writes a new version folder below the output root and then points
a catalog view at it, in one operation. A reader sees the old version until the
new one is complete, a stop at any point leaves a readable table, and nothing
already stored is deleted.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runorder.session import output_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def checked_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def new_version_path(spark: SparkSession, name: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{checked_name(name)}/v{stamp}_{uuid.uuid4().hex[:8]}"


def _point(spark: SparkSession, name: str, path: str, fmt: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {checked_name(name)} AS SELECT * FROM {fmt}.`{path}`")


def folder_table(name: str, folder: str) -> str:
    """A table name of its own for each data folder."""
    return f"{checked_name(name)}_{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def store(df: DataFrame, name: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return the stored rows.

    The table's schema is the frame's: a store replaces rows and schema.
    """
    spark = df.sparkSession
    path = new_version_path(spark, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _point(spark, name, path, fmt)
    return spark.read.format(fmt).load(path)


def store_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``store``, and the number of rows, counted while they are written."""
    seen = Observation()
    stored = store(df.observe(seen, F.count(F.lit(1)).alias("rows")), name)
    return stored, seen.get["rows"]


def store_ordered(df: DataFrame, name: str, *by: str) -> DataFrame:
    """``store`` in files that give the rows ordered by ``by`` when read by name, one after the other (up to 100,000 files).

    Each file holds a range of the order, so no task sorts more than one range.
    """
    return store(df.repartitionByRange(*by).sortWithinPartitions(*by), name)


def store_if_nonempty(df: DataFrame, name: str, partition_by: list[str] | None = None) -> bool:
    """Store only when ``df`` has rows; an empty result keeps the old table. True if stored."""
    if df.isEmpty():
        return False
    store(df, name, partition_by)
    return True


def create_if_absent(spark: SparkSession, name: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """An empty typed table, unless a table of that name exists already."""
    if not spark.catalog.tableExists(checked_name(name)):
        path = new_version_path(spark, name)
        spark.createDataFrame([], schema).write.mode("errorifexists").format(fmt).save(path)
        _point(spark, name, path, fmt)
    return spark.table(name)


def current(spark: SparkSession, name: str) -> DataFrame:
    """The stored rows of table ``name``."""
    return spark.table(checked_name(name))


def quarantine(df: DataFrame, name: str) -> str:
    """Set rows aside in a new folder ``<output root>/quarantine/<name>/v…``; returns the folder."""
    path = new_version_path(df.sparkSession, f"quarantine_{name}")
    df.write.mode("errorifexists").parquet(path)
    return path


def write_json_lines(records: DataFrame, name: str) -> str:
    """Write a one-column frame of JSON text as text files, one object per line."""
    path = new_version_path(records.sparkSession, name)
    records.write.mode("errorifexists").text(path)
    return path
