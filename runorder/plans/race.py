"""Race jobs: the events of Race sessions and the dense timeline built from them.

Race rows are the dated position rows of sessions named exactly 'Race' that
join to a meeting. Events are the distinct instants of a session's Race rows,
numbered 1..N; the lineup is who reports at event 1; of several reports of a
driver at one instant the earliest-arrived counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.operators import relational, timeline
from runorder.operators.ordered import number_rows
from runorder.plans.common import (
    numbered_rows,
    race_changes,
    race_rows,
    race_rows_numbered,
    race_timeline_of,
    tables,
)
from runorder.session import materialize
from runorder.sinks.tables import store, store_ordered, write_json_lines

# DuckDB CTEs shared by the Race statements: Race rows (each row once), first
# reports, events, lineup, spine and the dense timeline (an as-of join).
RACE_CTES = """
race_keys AS (
  SELECT DISTINCT s.session_key FROM sessions s JOIN meetings m ON s.meeting_key = m.meeting_key
  WHERE s.session_name = 'Race'),
race_rows AS (
  SELECT p.session_key, p.driver_number, p.position, p.date, p.ingest_seq FROM positions p
  WHERE p.date IS NOT NULL AND p.session_key IN (SELECT session_key FROM race_keys)),
instants AS (
  SELECT session_key, date, CAST(dense_rank() OVER (PARTITION BY session_key ORDER BY date) AS INTEGER) AS event_no
  FROM (SELECT DISTINCT session_key, date FROM race_rows)),
chg AS (
  SELECT session_key, driver_number, date, arg_min_null(position, ingest_seq) AS position
  FROM race_rows GROUP BY session_key, driver_number, date),
ev AS (SELECT c.*, i.event_no FROM chg c JOIN instants i USING (session_key, date)),
lineup AS (SELECT DISTINCT session_key, driver_number FROM ev WHERE event_no = 1),
spine AS (SELECT DISTINCT session_key, event_no FROM ev),
n_events AS (SELECT session_key, max(event_no) AS events FROM ev GROUP BY session_key),
known AS (SELECT session_key, driver_number, event_no, position FROM ev WHERE position IS NOT NULL),
grid AS (SELECT g.session_key, l.driver_number, g.event_no FROM spine g JOIN lineup l USING (session_key)),
timeline AS (
  SELECT g.session_key, g.driver_number, g.event_no, k.position
  FROM grid g ASOF LEFT JOIN known k
    ON g.session_key = k.session_key AND g.driver_number = k.driver_number AND g.event_no >= k.event_no)
"""

RACE_TIMELINE_SQL = "WITH " + RACE_CTES + "SELECT session_key, driver_number, event_no, position FROM timeline"


def race_timeline(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Every starting driver's rank at every event of every Race session.

    The rank at an event is the driver's latest known rank at or before it;
    null before the first one. Later arrivals create events but get no rows.
    Rows per session = N x lineup size.
    """
    return race_timeline_of(tables(spark, base), location)


# The joined rows of Race sessions, numbered per session, repeats multiplied.
RACE_EVENTS_SQL = """
WITH j AS (
  SELECT m.location, s.session_key, p.driver_number, p.position, p.date
  FROM positions p JOIN sessions s ON p.session_key = s.session_key JOIN meetings m ON s.meeting_key = m.meeting_key
  WHERE s.session_name = 'Race' AND p.date IS NOT NULL)
SELECT location, session_key, driver_number, position,
       CAST(dense_rank() OVER (PARTITION BY session_key ORDER BY date) AS INTEGER) AS event_no
FROM j
"""


def race_event_rows(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    t = tables(spark, base)
    rows = relational.session_data(t.positions, t.meetings, t.sessions, relational.RACE, location)
    rows = rows.where(F.col("datetime").isNotNull())
    return numbered_rows(rows, "session_key", "datetime")


def race_events(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Joined Race rows with the number of their instant in their session.

    One row per joined row with a date (repeats multiplied by the join remain);
    optionally only one location. Columns: location, session_key,
    driver_number, position, event_no.
    """
    return race_event_rows(spark, base, location).select(
        "location", "session_key", "driver_number", "position", "event_no"
    )


def _location_or_first(t, location: str | None) -> DataFrame:
    """A one-row frame holding the location; by default the smallest Race location."""
    if location is not None:
        return t.spark.createDataFrame([(location,)], "location string")
    dim = relational.session_dimension(t.meetings, t.sessions, relational.RACE)
    return dim.agg(F.min("location").alias("location"))


LAP_NUMBERS_SQL = """
WITH loc AS (
  SELECT min(m.location) AS location FROM sessions s JOIN meetings m ON s.meeting_key = m.meeting_key
  WHERE s.session_name = 'Race'),
j AS (
  SELECT m.location, s.session_name, m.meeting_key, s.session_key, p.driver_number, p.position, p.date
  FROM positions p JOIN sessions s ON p.session_key = s.session_key JOIN meetings m ON s.meeting_key = m.meeting_key
  WHERE s.session_name = 'Race' AND m.location = (SELECT location FROM loc) AND p.date IS NOT NULL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY session_key ORDER BY date) AS INTEGER) AS "LapNo" FROM j
"""


def lap_numbers(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Join, filter to one location's Race and number the change instants, keeping seven columns.

    ``LapNo`` is the event ordinal of the row's instant, not a lap. Without a
    location the smallest Race location is used.
    """
    t = tables(spark, base)
    loc = F.broadcast(_location_or_first(t, location))
    rows = relational.session_data(t.positions, t.meetings, t.sessions, relational.RACE)
    rows = rows.join(loc, "location").where(F.col("datetime").isNotNull())
    numbered = numbered_rows(rows, "session_key", "datetime")
    return numbered.select(
        "location", "session_name", "meeting_key", "session_key", "driver_number", "position",
        F.col("datetime").alias("date"), F.col("event_no").alias("LapNo"),
    )


RACE_SESSION_ROWS_SQL = """
SELECT m.location, s.session_name, m.meeting_key, s.session_key, p.driver_number, p.position, p.date AS datetime
FROM positions p JOIN sessions s ON p.session_key = s.session_key JOIN meetings m ON s.meeting_key = m.meeting_key
WHERE s.session_name = 'Race'
"""


def race_session_rows(spark: SparkSession, base: str, session_name: str | None = relational.RACE,
                      location: str | None = None) -> DataFrame:
    """The joined rows of one session name at one location; either filter may be omitted."""
    t = tables(spark, base)
    return relational.session_data(t.positions, t.meetings, t.sessions, session_name, location)


EXPORT_RACE_EVENTS_JSON_SQL = """
WITH e AS (""" + RACE_EVENTS_SQL + """)
SELECT '{"location":' || COALESCE(to_json(location)::VARCHAR, 'null')
    || ',"session_key":' || COALESCE(CAST(session_key AS VARCHAR), 'null')
    || ',"driver_number":' || COALESCE(CAST(driver_number AS VARCHAR), 'null')
    || ',"position":' || COALESCE(CAST(position AS VARCHAR), 'null')
    || ',"event_no":' || COALESCE(CAST(event_no AS VARCHAR), 'null') || '}' AS record
FROM e
"""


def race_event_records(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """The race events as compact JSON objects with nulls written out."""
    events = race_events(spark, base, location)
    record = F.to_json(
        F.struct("location", "session_key", "driver_number", "position", "event_no"),
        {"ignoreNullFields": "false"},
    )
    return events.select(record.alias("record"))


def export_race_events_json(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Write the race events as JSON lines to a new folder and return the written records."""
    path = write_json_lines(race_event_records(spark, base, location), "race_events_json")
    return spark.read.text(path).withColumnRenamed("value", "record")


EVENT_SPINE_SQL = "WITH " + RACE_CTES + "SELECT session_key, event_no FROM spine"


def event_spine(spark: SparkSession, base: str) -> DataFrame:
    """The gap-free event axis 1..N of each Race session."""
    return timeline.event_spine(race_changes(tables(spark, base)))


EVENT_DRIVER_GRID_SQL = "WITH " + RACE_CTES + "SELECT session_key, event_no, driver_number FROM grid"


def event_driver_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every event of each Race session paired with every lineup driver of that session.

    Built as one run 1..N per lineup driver, expanded, rather than as a join of
    events with drivers.
    """
    changes = race_changes(tables(spark, base))
    starters = timeline.lineup(changes)
    totals = timeline.event_counts(changes, timeline.SERIES, timeline.EVENT, "events")
    runs = starters.join(totals, timeline.SERIES).select(
        timeline.SERIES, timeline.ENTITY, F.lit(1).alias("start"), F.col("events").alias("end")
    )
    return timeline.expand_runs(runs, rank=None, spread=True).select("session_key", "event_no", "driver_number")


SESSION_EVENT_COUNTS_SQL = "WITH " + RACE_CTES + "SELECT session_key, events FROM n_events"


def session_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of events (distinct instants) in each Race session."""
    changes = race_changes(tables(spark, base))
    return timeline.event_counts(changes, timeline.SERIES, timeline.EVENT, "events")


LINEUP_SIZE_SQL = "WITH " + RACE_CTES + """
SELECT session_key, count(DISTINCT driver_number) AS drivers FROM ev WHERE event_no = 1 GROUP BY session_key"""


def lineup_size(spark: SparkSession, base: str) -> DataFrame:
    """Number of starting drivers in each Race session."""
    changes = race_changes(tables(spark, base))
    return (
        changes.where(F.col("event_no") == 1)
        .groupBy("session_key").agg(F.count_distinct("driver_number").alias("drivers"))
    )


STARTING_LINEUP_SQL = "WITH " + RACE_CTES + "SELECT session_key, driver_number, position FROM ev WHERE event_no = 1"


def starting_lineup(spark: SparkSession, base: str) -> DataFrame:
    """Drivers and ranks at the first event of each Race session (earliest report wins)."""
    changes = race_changes(tables(spark, base))
    return changes.where(F.col("event_no") == 1).select("session_key", "driver_number", "position")


FIRST_CHANGE_SQL = "WITH " + RACE_CTES + "SELECT session_key, driver_number, event_no, position FROM ev"


def first_change(spark: SparkSession, base: str) -> DataFrame:
    """One rank per driver and event, the earliest-arrived report winning; all drivers."""
    changes = race_changes(tables(spark, base))
    return changes.select("session_key", "driver_number", "event_no", "position")


LINEUP_CHANGES_SQL = "WITH " + RACE_CTES + """
SELECT r.session_key, r.driver_number, i.event_no, r.position, r.ingest_seq
FROM race_rows r JOIN instants i USING (session_key, date)
WHERE (r.session_key, r.driver_number) IN (SELECT (session_key, driver_number) FROM lineup)"""


def lineup_changes(spark: SparkSession, base: str) -> DataFrame:
    """Race rows of lineup drivers only, repeats kept, numbered before the filter."""
    t = tables(spark, base)
    rows = race_rows_numbered(t)
    starters = rows.where(F.col("event_no") == 1).select("session_key", "driver_number").distinct()
    return rows.join(starters, ["session_key", "driver_number"], "left_semi").select(
        "session_key", "driver_number", "event_no", "position", "ingest_seq"
    )


EVENT_SLICE_SQL = "WITH " + RACE_CTES + """
SELECT r.session_key, r.driver_number, r.position, r.ingest_seq
FROM race_rows r JOIN instants i USING (session_key, date) WHERE i.event_no = 2"""


def event_slice(spark: SparkSession, base: str, event_no: int = 2) -> DataFrame:
    """All Race rows at one event number of each session, repeats included."""
    rows = race_rows_numbered(tables(spark, base))
    return rows.where(F.col("event_no") == event_no).select("session_key", "driver_number", "position", "ingest_seq")


DRIVER_AT_EVENT_SQL = "WITH " + RACE_CTES + """
SELECT session_key, position FROM ev WHERE driver_number = 44 AND event_no = 1"""


def driver_at_event(spark: SparkSession, base: str, driver_number: int = 44, event_no: int = 1) -> DataFrame:
    """One driver's chosen rank at one event in each Race session; no row where it has none."""
    changes = race_changes(tables(spark, base))
    return changes.where((F.col("driver_number") == driver_number) & (F.col("event_no") == event_no)).select(
        "session_key", "position"
    )


ORDERED_EVENT_LOG_SQL = "WITH " + RACE_CTES + """
SELECT r.session_key,
       row_number() OVER (PARTITION BY r.session_key ORDER BY i.event_no, r.ingest_seq) AS seq,
       i.event_no, r.driver_number, r.position, r.ingest_seq
FROM race_rows r JOIN instants i USING (session_key, date)"""


def ordered_event_log(spark: SparkSession, base: str) -> DataFrame:
    """Race rows in event order, lineup first, with the order as ``seq`` (1-based per session).

    Exact copies are collapsed with a count, numbered by a running sum that
    never holds more than one second of one session in a task, and expanded
    again to consecutive numbers. The log is stored in files that are in the same order.
    """
    t = tables(spark, base)
    copies = materialize(
        race_rows(t).groupBy("session_key", "driver_number", "position", "date", "ingest_seq")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    numbered = numbered_rows(number_rows(copies, "session_key", "date", ["ingest_seq"], weight="_copies", out="_last"))
    log = numbered.withColumn("seq", F.explode(F.sequence(F.col("_last") - F.col("_copies") + 1, F.col("_last"))))
    columns = ["session_key", "seq", "event_no", "driver_number", "position", "ingest_seq"]
    return store_ordered(log.select(columns), "ordered_event_log", "session_key", "seq")


RACE_REPLAY_LOG_SQL = "WITH " + RACE_CTES + """
SELECT row_number() OVER (ORDER BY date, session_key, ingest_seq) AS replay_no, session_key, driver_number, position, date, ingest_seq
FROM (SELECT DISTINCT ON (ingest_seq) * FROM race_rows)"""


def race_replay_log(spark: SparkSession, base: str) -> DataFrame:
    """Every rank change of all Race sessions once, numbered in time order over the whole log.

    It is stored in files that give the same order when read by name, so past races can be replayed
    from them. Numbers are running sums over seconds and hours: no task sees more than one second of all sessions.
    """
    changes = materialize(race_rows(tables(spark, base)).dropDuplicates(["ingest_seq"]))
    numbered = number_rows(changes.withColumn("log", F.lit(0)), "log", "date", ["session_key", "ingest_seq"], out="replay_no")
    columns = ["replay_no", "session_key", "driver_number", "position", "date", "ingest_seq"]
    return store_ordered(numbered.select(columns), "race_replay_log", "replay_no")


LATE_ARRIVALS_SQL = "WITH " + RACE_CTES + """,
d AS (SELECT DISTINCT r.session_key, r.driver_number, r.position, r.date, r.ingest_seq, i.event_no
      FROM race_rows r JOIN instants i USING (session_key, date))
SELECT session_key, driver_number, count(*) AS rows, min(event_no) AS first_event FROM d
WHERE (session_key, driver_number) NOT IN (SELECT (session_key, driver_number) FROM lineup)
GROUP BY session_key, driver_number"""


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Drivers with Race rows but no row at event 1: their distinct rows and first event."""
    t = tables(spark, base)
    distinct_rows = race_rows(t).distinct()
    rows = numbered_rows(distinct_rows)
    starters = rows.where(F.col("event_no") == 1).select("session_key", "driver_number").distinct()
    return (
        rows.join(starters, ["session_key", "driver_number"], "left_anti")
        .groupBy("session_key", "driver_number")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("event_no").alias("first_event"))
    )


EVENT_INTERVALS_SQL = "WITH " + RACE_CTES + """,
d AS (SELECT DISTINCT r.session_key, r.driver_number, r.position, r.ingest_seq, i.event_no, i.date
      FROM race_rows r JOIN instants i USING (session_key, date)),
per_event AS (SELECT session_key, event_no, min(date) AS event_time, count(*) AS rows FROM d GROUP BY ALL)
SELECT a.session_key, a.event_no, a.event_time,
       (epoch_us(a.event_time) - epoch_us(b.event_time)) / 1000000.0 AS seconds_since_previous, a.rows
FROM per_event a LEFT JOIN per_event b ON a.session_key = b.session_key AND b.event_no = a.event_no - 1"""


def event_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Instant of each Race event, seconds since the previous one, and its distinct rows.

    The previous event is found by an equi-join on ``event_no - 1``, not a
    window over the whole session.
    """
    t = tables(spark, base)
    rows = numbered_rows(race_rows(t).select("session_key", "driver_number", "position", "ingest_seq", "date").distinct())
    per_event = rows.groupBy("session_key", "event_no").agg(
        F.min("date").alias("event_time"), F.count(F.lit(1)).alias("rows")
    )
    prev = per_event.select(
        "session_key", (F.col("event_no") + 1).alias("event_no"), F.col("event_time").alias("_prev_time")
    )
    seconds = (F.unix_micros("event_time") - F.unix_micros("_prev_time")) / F.lit(1_000_000.0)
    return per_event.join(prev, ["session_key", "event_no"], "left").select(
        "session_key", "event_no", "event_time", seconds.alias("seconds_since_previous"), "rows"
    )


ALL_SESSIONS_TIMELINE_SQL = RACE_TIMELINE_SQL.replace(
    """SELECT DISTINCT s.session_key FROM sessions s JOIN meetings m ON s.meeting_key = m.meeting_key
  WHERE s.session_name = 'Race'""",
    "SELECT DISTINCT session_key FROM sessions",
)


def all_sessions_timeline_frame(spark: SparkSession, base: str) -> DataFrame:
    """Dense timeline of every session listed in sessions, any name or type, with its year."""
    t = tables(spark, base)
    rows = relational.rows_of_known_sessions(
        t.positions.select("session_key", "driver_number", "position", "date", "ingest_seq"), t.sessions
    ).where(F.col("date").isNotNull())
    years = t.sessions.groupBy("session_key").agg(F.max("year").alias("year"))
    runs = timeline.rank_runs(timeline.numbered_changes(rows)).join(years, "session_key", "left")
    return timeline.expand_runs(runs, keep=["year"])


def all_sessions_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Store the all-session timeline partitioned by session year and return its rows."""
    stored = store(all_sessions_timeline_frame(spark, base), "all_sessions_timeline", partition_by=["year"])
    return stored.select("session_key", "driver_number", "event_no", "position")
