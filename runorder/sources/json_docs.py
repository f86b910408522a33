"""Documents that are JSON arrays of flat records, read as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def json_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON-array documents (one or many files) with a declared schema; ``[]`` gives no rows."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def json_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-array documents inferring columns and types; keys absent from a record become null.

    A sample of only empty arrays infers no columns, so pass a schema to
    :func:`json_scan` when the input may be empty.
    """
    return spark.read.option("multiLine", True).json(path)


def json_records_with_index(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each document whole and keep each record's index in its document.

    The JSON reader gives no array index, so documents are read as text and
    parsed with ``from_json``; the index is the arrival order within a body.
    Columns: path, record_index, and the schema's fields.
    """
    docs = spark.read.option("wholetext", True).text(path).select(F.input_file_name().alias("path"), "value")
    arr = F.from_json("value", schema.simpleString().replace("struct<", "array<struct<", 1) + ">")
    exploded = docs.select("path", F.posexplode(arr).alias("record_index", "_r"))
    return exploded.select("path", F.col("record_index").cast("long"), *[F.col("_r")[f.name].alias(f.name) for f in schema.fields])
