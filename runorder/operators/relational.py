"""Joins and filters over meetings, sessions and positions.

Sessions and meetings are dimensions; positions is the fact table. Each join
keeps the multiplicity an inner join gives (a session stored twice doubles its
rows), and columns are projected before joining so that names never clash and
only the needed columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runorder.operators.broadcast import checked_broadcast

RACE = "Race"


def _eq(c: str, value) -> Column:
    return F.col(c) == F.lit(value)


def meeting_sessions(meetings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each session with its meeting's name and location; repeats multiply."""
    m = meetings.select("meeting_key", "meeting_name", "location")
    s = sessions.select("meeting_key", "session_key", "session_name", "session_type", "date_start")
    return s.join(checked_broadcast(m), "meeting_key").select(
        "meeting_key", "session_key", "meeting_name", "location", "session_name", "session_type", "date_start"
    )


def session_dimension(
    meetings: DataFrame,
    sessions: DataFrame,
    session_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """``sessions`` joined to ``meetings``: session_key, meeting_key, session_name, location.

    Filters are exact and case-sensitive and reach both scans. The location is
    the meeting's, not the session's. Repeated rows multiply, as in the join.
    """
    s = sessions.select("session_key", "meeting_key", "session_name")
    if session_name is not None:
        s = s.where(_eq("session_name", session_name))
    m = meetings.select("meeting_key", "location")
    if location is not None:
        m = m.where(_eq("location", location))
    return s.join(m, "meeting_key")


def session_keys(
    meetings: DataFrame,
    sessions: DataFrame,
    session_name: str | None = RACE,
    location: str | None = None,
) -> DataFrame:
    """Distinct keys of the sessions that match, with their meeting's location."""
    return session_dimension(meetings, sessions, session_name, location).select("session_key", "location").distinct()


def session_data(
    positions: DataFrame,
    meetings: DataFrame,
    sessions: DataFrame,
    session_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Every position row denormalised with its session and meeting.

    Columns: location, session_name, meeting_key, session_key, driver_number,
    position, datetime. Rows without a matching session and meeting vanish.
    """
    dim = checked_broadcast(session_dimension(meetings, sessions, session_name, location))
    p = positions.select("session_key", "driver_number", "position", F.col("date").alias("datetime"))
    return p.join(dim, "session_key").select(
        "location", "session_name", "meeting_key", "session_key", "driver_number", "position", "datetime"
    )


def race_rows(
    positions: DataFrame,
    meetings: DataFrame,
    sessions: DataFrame,
    location: str | None = None,
    session_name: str = RACE,
) -> DataFrame:
    """Dated position rows of the matching sessions, each row once.

    A semi join on the distinct session keys: repeated session or meeting rows
    do not multiply the facts. Columns: session_key, driver_number, position,
    date, ingest_seq.
    """
    keys = checked_broadcast(session_keys(meetings, sessions, session_name, location).select("session_key"))
    return (
        positions.select("session_key", "driver_number", "position", "date", "ingest_seq")
        .where(F.col("date").isNotNull())
        .join(keys, "session_key", "left_semi")
    )


def rows_of_known_sessions(positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Position rows whose session_key appears in ``sessions`` (no meetings join)."""
    keys = checked_broadcast(sessions.select("session_key").distinct())
    return positions.join(keys, "session_key", "left_semi")
