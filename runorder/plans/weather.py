"""Weather jobs: summaries per session, wet flags, and weather matched to race events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.operators.asof import latest_at_or_before, ranks_at
from runorder.operators.broadcast import checked_broadcast
from runorder.operators.relational import session_keys
from runorder.plans.common import race_changes, tables
from runorder.plans.race import RACE_CTES
from runorder.plans.standings import LEADERS_CTE, leaders_with_times

# Readings below this are sensor glitches (the feed writes -999.0), not temperatures.
MIN_VALID_AIR_TEMPERATURE = -50.0

WEATHER_SESSION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM weather WHERE session_key IS NOT NULL)
SELECT session_key, count(*) AS readings,
       min(air_temperature) FILTER (WHERE air_temperature >= -50) AS min_air,
       max(air_temperature) FILTER (WHERE air_temperature >= -50) AS max_air,
       avg(air_temperature) FILTER (WHERE air_temperature >= -50) AS avg_air,
       max(track_temperature) AS max_track,
       count(*) FILTER (WHERE rainfall = 1) AS rain_readings
FROM r GROUP BY session_key"""


def weather_session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Temperature range, mean and rain readings per session; glitch temperatures excluded."""
    t = tables(spark, base)
    r = t.weather.where(F.col("session_key").isNotNull()).distinct()
    air = F.col("air_temperature")
    valid = F.when(air >= F.lit(MIN_VALID_AIR_TEMPERATURE), air)
    return r.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(valid).alias("min_air"), F.max(valid).alias("max_air"), F.avg(valid).alias("avg_air"),
        F.max("track_temperature").alias("max_track"),
        F.sum(F.when(F.col("rainfall") == 1, 1).otherwise(0)).cast("long").alias("rain_readings"),
    )


WET_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT session_key, date_start, date_end FROM sessions),
wet AS (SELECT DISTINCT s.session_key FROM s JOIN weather w ON w.session_key = s.session_key
        WHERE w.rainfall = 1 AND w.date >= s.date_start AND (s.date_end IS NULL OR w.date <= s.date_end))
SELECT DISTINCT session_key, session_key IN (SELECT session_key FROM wet) AS wet FROM s"""


def wet_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every session flagged wet if rain was reported while it ran."""
    t = tables(spark, base)
    windows = checked_broadcast(t.sessions.select("session_key", "date_start", "date_end").distinct())
    rain = t.weather.where(F.col("rainfall") == 1).select("session_key", "date")
    during = (F.col("date") >= F.col("date_start")) & (F.col("date_end").isNull() | (F.col("date") <= F.col("date_end")))
    wet = rain.join(windows, "session_key").where(during).select("session_key").distinct().withColumn("_wet", F.lit(True))
    keys = t.sessions.select("session_key").distinct()
    return keys.join(wet, "session_key", "left").select("session_key", F.coalesce("_wet", F.lit(False)).alias("wet"))


# DuckDB CTEs: the latest reading at or before each Race event (``wae``).
WEATHER_PICK_CTES = """,
et AS (SELECT session_key, event_no, min(date) AS t FROM ev GROUP BY ALL),
r AS (SELECT DISTINCT session_key, date, air_temperature, track_temperature, rainfall FROM weather
      WHERE session_key IS NOT NULL AND date IS NOT NULL),
pick AS (
  SELECT et.session_key, et.event_no, max(r.date) AS reading_time FROM et
  LEFT JOIN r ON r.session_key = et.session_key AND r.date <= et.t GROUP BY ALL),
first_reading AS (
  SELECT session_key, date, air_temperature, track_temperature, rainfall FROM r
  QUALIFY row_number() OVER (PARTITION BY session_key, date
    ORDER BY air_temperature NULLS LAST, track_temperature NULLS LAST, rainfall NULLS LAST) = 1),
wae AS (
  SELECT p.session_key, p.event_no, p.reading_time, f.air_temperature, f.track_temperature, f.rainfall
  FROM pick p LEFT JOIN first_reading f ON f.session_key = p.session_key AND f.date = p.reading_time)
"""

WEATHER_AT_EVENTS_SQL = "WITH " + RACE_CTES + WEATHER_PICK_CTES + "SELECT * FROM wae"


def weather_at_events_of(t, changes: DataFrame) -> DataFrame:
    """(session_key, event_no, reading_time, air_temperature, track_temperature, rainfall) per event."""
    events = changes.groupBy("session_key", "event_no").agg(F.min("date").alias("date"))
    readings = t.weather.where(F.col("session_key").isNotNull() & F.col("date").isNotNull()).select(
        "session_key", "date", "air_temperature", "track_temperature", "rainfall"
    ).distinct()
    race_readings = readings.join(events.select("session_key").distinct(), "session_key", "left_semi")
    picked = latest_at_or_before(events, race_readings, "session_key", "date", "reading_time")
    order = F.struct(
        F.col("air_temperature").isNull(), F.col("air_temperature"),
        F.col("track_temperature").isNull(), F.col("track_temperature"),
        F.col("rainfall").isNull(), F.col("rainfall"),
    )
    first = race_readings.groupBy("session_key", "date").agg(
        F.min_by(F.struct("air_temperature", "track_temperature", "rainfall"), order).alias("_r")
    ).select("session_key", F.col("date").alias("reading_time"), "_r")
    return (
        events.join(picked, ["session_key", "date"], "left")
        .join(first, ["session_key", "reading_time"], "left")
        .select(
            "session_key", "event_no", "reading_time",
            F.col("_r.air_temperature").alias("air_temperature"),
            F.col("_r.track_temperature").alias("track_temperature"),
            F.col("_r.rainfall").alias("rainfall"),
        )
    )


def weather_at_events(spark: SparkSession, base: str) -> DataFrame:
    """The latest weather reading at or before each event of every Race session."""
    t = tables(spark, base)
    return weather_at_events_of(t, race_changes(t, reused=True))


WET_RACE_EVENTS_SQL = "WITH " + RACE_CTES + LEADERS_CTE + WEATHER_PICK_CTES + """
SELECT l.session_key, l.event_no, e.event_time, l.leader, w.air_temperature, w.track_temperature
FROM leaders l JOIN event_time e USING (session_key, event_no) JOIN wae w USING (session_key, event_no)
WHERE w.rainfall = 1"""


def wet_race_events(spark: SparkSession, base: str) -> DataFrame:
    """Race events run while the latest weather reading reported rain, with the leader then.

    For comparing who leads in the wet: the as-of weather of each event joined
    to the event's leader.
    """
    t = tables(spark, base)
    changes = race_changes(t, reused=True)
    wet = weather_at_events_of(t, changes).where(F.col("rainfall") == 1)
    led = leaders_with_times(changes)
    return led.join(wet, ["session_key", "event_no"]).select(
        "session_key", "event_no", "event_time", "leader", "air_temperature", "track_temperature"
    )


POSITIONS_AT_WEATHER_READINGS_SQL = "WITH " + RACE_CTES + """,
et AS (SELECT session_key, event_no, min(date) AS t FROM ev GROUP BY ALL),
probes AS (SELECT DISTINCT session_key, date AS reading_time FROM weather
           WHERE session_key IS NOT NULL AND date IS NOT NULL AND session_key IN (SELECT session_key FROM race_keys)
             AND session_key IN (SELECT session_key FROM ev)),
pe AS (SELECT p.session_key, p.reading_time, max(et.event_no) AS event_no FROM probes p
       LEFT JOIN et ON et.session_key = p.session_key AND et.t <= p.reading_time GROUP BY ALL)
SELECT pe.session_key, pe.reading_time, l.driver_number, tl.position
FROM pe JOIN lineup l ON l.session_key = pe.session_key
LEFT JOIN timeline tl ON tl.session_key = pe.session_key AND tl.driver_number = l.driver_number AND tl.event_no = pe.event_no"""


def positions_at_weather_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each lineup driver's rank at the instant of each weather reading of a Race session."""
    t = tables(spark, base)
    changes = race_changes(t, reused=True)
    races = checked_broadcast(session_keys(t.meetings, t.sessions).select("session_key"))
    probes = (
        t.weather.where(F.col("session_key").isNotNull() & F.col("date").isNotNull())
        .select("session_key", "date").join(races, "session_key", "left_semi").distinct()
    )
    return ranks_at(probes, changes).withColumnRenamed("date", "reading_time")
