"""Dimension and season jobs: joins of meetings and sessions, per-season lookups, request lists.

The loader's dependent lookups (sessions per meeting, positions per session,
weather per meeting) become semi joins on key tables, so one relational step
replaces a loop of requests, and repeated dimension rows never multiply facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.functions.urls import request_url
from runorder.operators import relational
from runorder.operators.broadcast import checked_broadcast
from runorder.plans.common import tables
from runorder.plans.race import RACE_EVENTS_SQL, RACE_TIMELINE_SQL, race_events, race_timeline
from runorder.schemas import SESSION_DATA
from runorder.sinks.tables import current, store_if_nonempty

SESSION_DATA_JOIN_SQL = """
SELECT m.location, s.session_name, m.meeting_key, s.session_key, p.driver_number, p.position, p.date AS datetime
FROM positions p JOIN sessions s ON p.session_key = s.session_key JOIN meetings m ON s.meeting_key = m.meeting_key
"""


def session_data_frame(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return relational.session_data(t.positions, t.meetings, t.sessions)


def session_data_join(spark: SparkSession, base: str) -> DataFrame:
    """Every position row with its session and meeting, stored as table ``session_data``.

    An empty join leaves the stored table as it was; the job then returns the
    (empty, typed) join itself.
    """
    joined = session_data_frame(spark, base)
    if store_if_nonempty(joined, "session_data"):
        return current(spark, "session_data")
    return spark.createDataFrame([], SESSION_DATA)


DRIVER_SESSIONS_SQL = """
SELECT m.location, s.session_name, p.driver_number
FROM positions p JOIN sessions s ON p.session_key = s.session_key JOIN meetings m ON s.meeting_key = m.meeting_key
"""


def driver_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Location, session name and driver of every joined position row, duplicates kept."""
    return session_data_frame(spark, base).select("location", "session_name", "driver_number")


MEETING_SESSIONS_SQL = """
SELECT m.meeting_key, s.session_key, m.meeting_name, m.location, s.session_name, s.session_type, s.date_start
FROM sessions s JOIN meetings m ON s.meeting_key = m.meeting_key
"""


def meeting_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Inner join of meetings and sessions: each session with its meeting's name and location."""
    t = tables(spark, base)
    return relational.meeting_sessions(t.meetings, t.sessions)


RACE_SESSION_KEYS_SQL = "SELECT DISTINCT session_key FROM sessions WHERE session_name = 'Race'"


def race_session_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys of all sessions named exactly 'Race'."""
    t = tables(spark, base)
    return t.sessions.where(F.col("session_name") == relational.RACE).select("session_key").distinct()


def _season(t, year: int | None) -> DataFrame:
    """A one-row frame with the season: the given year, or the latest stored one."""
    if year is not None:
        return t.spark.createDataFrame([(int(year),)], "year bigint")
    return t.meetings.agg(F.max("year").alias("year"))


SEASON_CTE = "season AS (SELECT max(year) AS year FROM meetings)"


def season_meeting_keys(t, year: int | None) -> DataFrame:
    return t.meetings.join(F.broadcast(_season(t, year)), "year").select("meeting_key").distinct()


def season_session_keys(t, year: int | None) -> DataFrame:
    keys = checked_broadcast(season_meeting_keys(t, year))
    return t.sessions.join(keys, "meeting_key", "left_semi").select("session_key").distinct()


MEETING_NAMES_SQL = "WITH " + SEASON_CTE + """
SELECT DISTINCT meeting_key, meeting_name FROM meetings WHERE year = (SELECT year FROM season)"""


def meeting_names(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Meeting keys and names of one season (default: the latest stored season)."""
    t = tables(spark, base)
    return t.meetings.join(F.broadcast(_season(t, year)), "year").select("meeting_key", "meeting_name").distinct()


SESSION_CATALOG_SQL = "WITH " + SEASON_CTE + """
SELECT DISTINCT meeting_key, session_key, session_type, session_name FROM sessions
WHERE meeting_key IN (SELECT meeting_key FROM meetings WHERE year = (SELECT year FROM season))"""


def session_catalog(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Each session's type, name and key, for the meetings of one season."""
    t = tables(spark, base)
    keys = checked_broadcast(season_meeting_keys(t, year))
    return t.sessions.join(keys, "meeting_key", "left_semi").select(
        "meeting_key", "session_key", "session_type", "session_name"
    ).distinct()


SEASON_MEETINGS_SQL = "WITH " + SEASON_CTE + "SELECT DISTINCT * FROM meetings WHERE year = (SELECT year FROM season)"


def season_meetings(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Distinct meetings rows of one season; the year filter reaches the Parquet scan."""
    t = tables(spark, base)
    if year is not None:
        return t.meetings.where(F.col("year") == F.lit(int(year))).distinct()
    return t.meetings.join(F.broadcast(_season(t, None)), "year").select(*t.meetings.columns).distinct()


SEASON_SESSIONS_SQL = "WITH " + SEASON_CTE + """
SELECT DISTINCT session_key, meeting_key, session_name, session_type, date_start, date_end FROM sessions
WHERE meeting_key IN (SELECT meeting_key FROM meetings WHERE year = (SELECT year FROM season))"""


def season_sessions(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Distinct sessions of the meetings of one season (the per-meeting lookup as a semi join)."""
    t = tables(spark, base)
    keys = checked_broadcast(season_meeting_keys(t, year))
    return t.sessions.join(keys, "meeting_key", "left_semi").select(
        "session_key", "meeting_key", "session_name", "session_type", "date_start", "date_end"
    ).distinct()


SEASON_POSITION_ROWS_SQL = "WITH " + SEASON_CTE + """
SELECT * FROM positions WHERE session_key IN (
  SELECT session_key FROM sessions WHERE meeting_key IN (
    SELECT meeting_key FROM meetings WHERE year = (SELECT year FROM season)))"""


def season_position_rows(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Position rows of every session of one season, meetings to sessions to positions."""
    t = tables(spark, base)
    keys = checked_broadcast(season_session_keys(t, year))
    return t.positions.join(keys, "session_key", "left_semi").select(*t.positions.columns)


SEASON_WEATHER_SQL = "WITH " + SEASON_CTE + """
SELECT * FROM weather WHERE meeting_key IN (SELECT meeting_key FROM meetings WHERE year = (SELECT year FROM season))"""


def season_weather(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Weather readings of every meeting of one season, glitch values included."""
    t = tables(spark, base)
    keys = checked_broadcast(season_meeting_keys(t, year))
    return t.weather.join(keys, "meeting_key", "left_semi").select(*t.weather.columns)


SEASON_REQUEST_URLS_SQL = "WITH " + SEASON_CTE + """,
mk AS (SELECT DISTINCT meeting_key FROM meetings WHERE year = (SELECT year FROM season)),
sk AS (SELECT DISTINCT session_key FROM sessions WHERE meeting_key IN (SELECT meeting_key FROM mk)),
req AS (
  SELECT 'meetings' AS endpoint, year AS query_key FROM season WHERE year IS NOT NULL
  UNION SELECT 'sessions', meeting_key FROM mk
  UNION SELECT 'weather', meeting_key FROM mk
  UNION SELECT 'position', session_key FROM sk)
SELECT endpoint, query_key,
       'https://timing.example.invalid/v1/' || endpoint || '?' ||
       CASE endpoint WHEN 'meetings' THEN 'year' WHEN 'sessions' THEN 'meeting_key'
                     WHEN 'weather' THEN 'meeting_key' ELSE 'session_key' END || '=' || CAST(query_key AS VARCHAR) AS request_url
FROM req"""


def season_requests(t, year: int | None) -> DataFrame:
    """(endpoint, query_key) of every request a full load of one season makes."""
    season = _season(t, year).where(F.col("year").isNotNull())
    meetings = season_meeting_keys(t, year)
    sessions = season_session_keys(t, year)
    return (
        season.select(F.lit("meetings").alias("endpoint"), F.col("year").alias("query_key"))
        .unionByName(meetings.select(F.lit("sessions").alias("endpoint"), F.col("meeting_key").alias("query_key")))
        .unionByName(meetings.select(F.lit("weather").alias("endpoint"), F.col("meeting_key").alias("query_key")))
        .unionByName(sessions.select(F.lit("position").alias("endpoint"), F.col("session_key").alias("query_key")))
        .distinct()
    )


def season_request_urls(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Every request URL of a full load of one season, for fan-out fetching."""
    t = tables(spark, base)
    req = season_requests(t, year)
    return req.select("endpoint", "query_key", request_url("endpoint", "query_key").alias("request_url"))


MEETING_LOCATIONS_SQL = """
SELECT location, count(DISTINCT meeting_key) AS meetings, min(year) AS first_year, max(year) AS last_year
FROM meetings GROUP BY location"""


def meeting_locations(spark: SparkSession, base: str) -> DataFrame:
    """Venues with the number of meetings they hosted and their first and last year."""
    t = tables(spark, base)
    return t.meetings.groupBy("location").agg(
        F.count_distinct("meeting_key").alias("meetings"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


STAGE_ROW_COUNTS_SQL = """
WITH sd AS (""" + SESSION_DATA_JOIN_SQL + """),
re AS (""" + RACE_EVENTS_SQL + """),
tl AS (""" + RACE_TIMELINE_SQL + """)
SELECT 'meetings' AS stage, count(*) AS rows FROM meetings
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'positions', count(*) FROM positions
UNION ALL SELECT 'session_data', count(*) FROM sd
UNION ALL SELECT 'race_rows', count(*) FROM sd WHERE session_name = 'Race'
UNION ALL SELECT 'race_events', count(*) FROM re
UNION ALL SELECT 'timeline', count(*) FROM tl"""


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows present at each stage of the load-to-timeline flow."""
    t = tables(spark, base)
    sd = session_data_frame(spark, base)

    def count_of(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

    parts = [
        count_of(t.meetings, "meetings"),
        count_of(t.sessions, "sessions"),
        count_of(t.positions, "positions"),
        count_of(sd, "session_data"),
        count_of(sd.where(F.col("session_name") == relational.RACE), "race_rows"),
        count_of(race_events(spark, base), "race_events"),
        count_of(race_timeline(spark, base), "timeline"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
