"""Reading the stored tables.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a file or a directory of part files). Reads use the declared schema, so a
projection or filter downstream reaches the Parquet scan as column pruning
and pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from runorder.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(base, name))


@dataclass
class Tables:
    """Lazy handles on the stored tables of one data folder."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
