"""Shared steps of the jobs: the Race rows, their numbered changes and timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.operators import relational, timeline
from runorder.operators.ordered import number_instants
from runorder.session import ensure_utc, materialize
from runorder.sources.tables import Tables


def tables(spark: SparkSession, base: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, base)


def race_rows(t: Tables, location: str | None = None) -> DataFrame:
    """Dated rows of Race sessions, each stored row once."""
    return relational.race_rows(t.positions, t.meetings, t.sessions, location)


def race_changes(t: Tables, location: str | None = None, reused: bool = False) -> DataFrame:
    """First reports of every Race session, numbered by event.

    With ``reused`` the numbered log is written once below the checkpoint
    folder, for jobs that read it along several branches (standings, reshaping,
    weather); without the copy each branch would repeat the scan, the merge of
    repeated reports and the numbering.
    """
    changes = timeline.numbered_changes(race_rows(t, location))
    return materialize(changes) if reused else changes


def race_timeline_of(t: Tables, location: str | None = None) -> DataFrame:
    """The dense Race timeline, built from one written copy of the numbered log.

    The fill reads the log along several branches (successor search, block
    heads, event counts); without the copy each would rescan positions.
    """
    return timeline.dense_timeline(race_changes(t, location, reused=True))


def numbered_rows(rows: DataFrame, series: str = "session_key", time: str = "date") -> DataFrame:
    """Rows with the event number of their instant; exact copies stay.

    Instants are de-duplicated before they are numbered, so copies never share
    a ranking task; the numbers are then joined back on (series, instant).
    """
    instants = rows.select(series, time).where(F.col(time).isNotNull()).distinct()
    numbered = number_instants(instants, series, time, timeline.EVENT)
    return rows.join(numbered, [series, time])


def race_rows_numbered(t: Tables, location: str | None = None) -> DataFrame:
    """Race rows (repeats kept) with event_no."""
    return numbered_rows(race_rows(t, location))
