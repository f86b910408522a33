"""Stored tables, JSON documents and fetching from file URLs."""
import json
import os
import subprocess
import sys
import tempfile
import time
from types import SimpleNamespace
from pyspark.sql import functions as F

from runorder.schemas import POSITION_RECORD, SESSION_DATA
from runorder.session import output_root
from runorder.sinks import tables as sinks
from runorder.sources import json_docs


def test_empty_refresh_keeps_the_old_table(spark):
    first = spark.createDataFrame([("Osthal", "Race", 1, 10, 44, 1, None)], SESSION_DATA)
    assert sinks.store_if_nonempty(first, "kept_table")
    assert not sinks.store_if_nonempty(spark.createDataFrame([], SESSION_DATA), "kept_table")
    assert sinks.current(spark, "kept_table").count() == 1


def test_store_replaces_rows_and_schema(spark):
    sinks.store(spark.createDataFrame([(1, "a")], "k bigint, v string"), "replaced_table")
    stored = sinks.store(spark.createDataFrame([(2.5,)], "x double"), "replaced_table")
    assert sinks.current(spark, "replaced_table").columns == ["x"] and stored.count() == 1


def test_create_if_absent_leaves_existing_table(spark):
    sinks.store(spark.createDataFrame([(1,)], "k bigint"), "present_table")
    assert sinks.create_if_absent(spark, "present_table", SESSION_DATA).count() == 1
    assert sinks.create_if_absent(spark, "absent_table", SESSION_DATA).count() == 0


def _write_docs(folder, docs):
    for i, d in enumerate(docs):
        with open(os.path.join(folder, f"doc{i}.json"), "w", encoding="utf-8") as f:
            f.write(d)


def test_json_scans(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_docs(folder, [
        json.dumps([{"driver_number": 1, "position": 2, "date": "2023-01-01T00:00:00+00:00"},
                    {"driver_number": 3, "date": "2023-01-01T00:00:01+00:00", "extra": "é"}]),
        "[]",
    ])
    typed = json_docs.json_scan(spark, folder, POSITION_RECORD)
    assert typed.count() == 2 and typed.where(F.col("position").isNull()).count() == 1
    inferred = json_docs.json_scan_inferred(spark, folder)
    assert "extra" in inferred.columns
    indexed = json_docs.json_records_with_index(spark, folder, POSITION_RECORD)
    assert sorted(r.record_index for r in indexed.collect()) == [0, 1]


def test_ordered_files_give_the_order_back(spark):
    rows = spark.range(20_000).selectExpr("pmod(xxhash64(id), 997) as k", "id as v")
    files = sorted(sinks.store_ordered(rows, "in_order", "k", "v").inputFiles())
    read = [tuple(r) for f in files for r in spark.read.parquet(f).coalesce(1).collect()]
    assert read == sorted(map(tuple, rows.collect()))


def test_a_clusters_shared_warehouse_may_have_any_name():
    shared = {"spark.sql.warehouse.dir": "file:/shared/spark-warehouse/"}
    cluster = SimpleNamespace(conf=shared, sparkContext=SimpleNamespace(master="spark://cluster"))
    assert output_root(cluster) == "file:/shared/spark-warehouse"
