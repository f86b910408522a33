"""Reshaping jobs: series as arrays, zipped labels, the wide matrix and its round trip.

Every job covers all Race sessions, or those of one ``location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.operators import reshape, timeline
from runorder.plans.common import race_changes, tables
from runorder.plans.race import RACE_CTES

DRIVER_SERIES_SQL = "WITH " + RACE_CTES + """
SELECT session_key, driver_number, list(position ORDER BY event_no) AS positions FROM timeline GROUP BY ALL"""


def driver_series_of(changes: DataFrame) -> DataFrame:
    return reshape.series_arrays(timeline.rank_runs(changes))


def driver_series(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Each lineup driver's ranks at events 1..N of a Race session as one list, nulls in place."""
    return driver_series_of(race_changes(tables(spark, base), location, reused=True))


ZIP_SERIES_SQL = "WITH " + RACE_CTES + "SELECT session_key, driver_number, event_no, position FROM timeline"


def zip_series(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Each session's event labels zipped with every driver's rank list, the shorter padded with nulls.

    Lists hold a chunk of events each, so neither they nor the labels joined to them grow with the session.
    """
    changes = race_changes(tables(spark, base), location, reused=True)
    keys = ["session_key", "chunk"]
    arrays = reshape.series_arrays(timeline.split_runs(timeline.rank_runs(changes)), keys)
    spans = timeline.event_counts(changes, "session_key", "event_no", "end").withColumn("start", F.lit(1))
    labels = timeline.split_runs(spans).select(*keys, F.sequence("start", "end").alias("labels"))
    return reshape.zip_with_labels(arrays, labels, keys).drop("chunk")


def lineup_members(changes: DataFrame) -> list[int]:
    """Distinct car numbers of all lineups, sorted: the pivot's column list (bounded by the car numbers in use)."""
    rows = timeline.lineup(changes).select("driver_number").distinct().orderBy("driver_number").collect()
    return [r[0] for r in rows]


def position_matrix(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Wide Race timeline: one row per session and event, one column per lineup car number."""
    changes = race_changes(tables(spark, base), location, reused=True)
    return reshape.pivot_runs(timeline.rank_runs(changes), lineup_members(changes))


MATRIX_ROUND_TRIP_SQL = "WITH " + RACE_CTES + """
SELECT session_key, event_no, CAST(driver_number AS VARCHAR) AS driver, position FROM timeline"""


def matrix_round_trip(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Pivot the Race timeline wide and unpivot it back; absent cells drop, null ranks stay."""
    changes = race_changes(tables(spark, base), location, reused=True)
    wide = reshape.pivot_runs(timeline.rank_runs(changes), lineup_members(changes), mark_present=True)
    return reshape.unpivot_members(wide, marked=True)
