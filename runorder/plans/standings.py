"""Standings jobs over the Race timeline: classification, leaders, duels, teams.

Every job covers all Race sessions, or those of one ``location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runorder.operators import standings, timeline
from runorder.plans.common import race_changes, tables
from runorder.plans.race import RACE_CTES

LEADERS_CTE = """,
leaders AS (
  SELECT session_key, event_no,
         arg_min(driver_number, (position, driver_number)) FILTER (WHERE position IS NOT NULL) AS leader
  FROM timeline GROUP BY session_key, event_no),
event_time AS (SELECT session_key, event_no, min(date) AS event_time FROM ev GROUP BY ALL),
final AS (
  SELECT t.session_key, t.driver_number, t.position FROM timeline t JOIN n_events n
  ON t.session_key = n.session_key AND t.event_no = n.events),
winners AS (SELECT l.session_key, l.leader AS winner FROM leaders l JOIN n_events n
  ON l.session_key = n.session_key AND l.event_no = n.events)
"""


def race_runs(spark: SparkSession, base: str, location: str | None = None):
    t = tables(spark, base)
    changes = race_changes(t, location, reused=True)
    return t, changes, timeline.rank_runs(changes)


FINAL_CLASSIFICATION_SQL = "WITH " + RACE_CTES + """
SELECT a.session_key, a.driver_number, a.position AS start_position, f.position AS final_position,
       a.position - f.position AS gained
FROM timeline a JOIN n_events n ON a.session_key = n.session_key
JOIN timeline f ON f.session_key = a.session_key AND f.driver_number = a.driver_number AND f.event_no = n.events
WHERE a.event_no = 1"""


def final_classification_of(runs: DataFrame) -> DataFrame:
    sf = standings.start_and_finish(runs)
    return sf.select(
        "session_key", "driver_number", "start_position", "final_position",
        (F.col("start_position") - F.col("final_position")).alias("gained"),
    )


def final_classification(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Start and finish rank of every lineup driver in each Race session, and places gained."""
    _, _, runs = race_runs(spark, base, location)
    return final_classification_of(runs)


TOP_GAINERS_SQL = "WITH fc AS (" + FINAL_CLASSIFICATION_SQL + """)
SELECT session_key, place, driver_number, gained FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY session_key ORDER BY gained DESC, driver_number) AS INTEGER) AS place
  FROM fc WHERE gained IS NOT NULL) WHERE place <= 3"""


def top_gainers(spark: SparkSession, base: str, k: int = 3, location: str | None = None) -> DataFrame:
    """The k drivers who gained the most places in each Race session."""
    _, _, runs = race_runs(spark, base, location)
    fc = final_classification_of(runs).where(F.col("gained").isNotNull())
    top = standings.top_k(fc, "session_key", [F.col("gained").desc(), F.col("driver_number")], k)
    return top.select("session_key", F.col("place").cast("int"), "driver_number", "gained")


RACE_LEADERS_SQL = "WITH " + RACE_CTES + LEADERS_CTE + """
SELECT l.session_key, l.event_no, e.event_time, l.leader FROM leaders l JOIN event_time e USING (session_key, event_no)"""


def leaders_with_times(changes: DataFrame) -> DataFrame:
    """(session_key, event_no, event_time, next_time, leader) of every event; ``next_time`` is null for the last one."""
    chunks = standings.leaders_by_chunk(timeline.rank_runs(changes)).join(timeline.chunk_times(changes), ["session_key", "chunk"])
    events = F.transform("leaders", lambda leader, i: F.struct(
        (timeline.first_event() + i).alias("event_no"), F.get("times", i).alias("event_time"),
        F.get("times", i + 1).alias("next_time"), leader.alias("leader")))
    return chunks.select("session_key", F.inline(events))


def race_leaders(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Who led each Race session at each event, with the event's instant."""
    changes = race_changes(tables(spark, base), location, reused=True)
    return leaders_with_times(changes).select("session_key", "event_no", "event_time", "leader")


LEAD_CHANGES_SQL = "WITH " + RACE_CTES + LEADERS_CTE + """
SELECT a.session_key,
       count(*) FILTER (WHERE b.event_no IS NOT NULL AND a.leader IS DISTINCT FROM b.leader) AS lead_changes,
       count(DISTINCT a.leader) AS leaders
FROM leaders a LEFT JOIN leaders b ON a.session_key = b.session_key AND b.event_no = a.event_no - 1
GROUP BY a.session_key"""


def lead_changes(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Times the lead changed hands in each Race session, and distinct leaders."""
    changes = race_changes(tables(spark, base), location, reused=True)
    return standings.lead_changes(timeline.rank_runs(changes))


TIME_LED_SQL = "WITH " + RACE_CTES + LEADERS_CTE + """,
d AS (SELECT l.session_key, l.leader, COALESCE((epoch_us(b.event_time) - epoch_us(a.event_time)) / 1000000.0, 0) AS dur
      FROM leaders l JOIN event_time a USING (session_key, event_no)
      LEFT JOIN event_time b ON b.session_key = l.session_key AND b.event_no = l.event_no + 1)
SELECT session_key, leader AS driver_number, count(*) AS events_led, sum(dur) AS seconds_led
FROM d WHERE leader IS NOT NULL GROUP BY ALL"""


def time_led(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Events and seconds each driver led each Race session; the last event lasts 0 s."""
    changes = race_changes(tables(spark, base), location, reused=True)
    duration = F.coalesce((F.unix_micros("next_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0), F.lit(0.0))
    return (
        leaders_with_times(changes).where(F.col("leader").isNotNull())
        .groupBy("session_key", F.col("leader").alias("driver_number"))
        .agg(F.count(F.lit(1)).alias("events_led"), F.sum(duration).alias("seconds_led"))
    )


RANK_DISTRIBUTION_SQL = "WITH " + RACE_CTES + """
SELECT session_key, driver_number, position, count(*) AS events FROM timeline
WHERE position IS NOT NULL GROUP BY ALL"""


def rank_distribution(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Events each lineup driver spent at each rank in each Race session."""
    _, _, runs = race_runs(spark, base, location)
    return standings.time_at_rank(runs).select("session_key", "driver_number", "position", F.col("events").cast("long"))


HEAD_TO_HEAD_SQL = "WITH " + RACE_CTES + """
SELECT a.session_key, a.driver_number AS driver_a, b.driver_number AS driver_b,
       count(*) FILTER (WHERE a.position < b.position) AS events_ahead
FROM timeline a JOIN timeline b
  ON a.session_key = b.session_key AND a.event_no = b.event_no AND a.driver_number <> b.driver_number
GROUP BY ALL"""


def head_to_head(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """For each ordered pair of lineup drivers of a Race session, events at which a ran ahead of b."""
    _, _, runs = race_runs(spark, base, location)
    return standings.duels(runs)


CIRCUIT_WINNERS_SQL = "WITH " + RACE_CTES + LEADERS_CTE + """,
sm AS (SELECT DISTINCT s.session_key, m.year, m.circuit_short_name FROM sessions s JOIN meetings m USING (meeting_key))
SELECT w.session_key, sm.year, sm.circuit_short_name, w.winner FROM winners w JOIN sm USING (session_key)"""


def session_years(t) -> DataFrame:
    """(session_key, year) of every session that has a meeting; the year is the meeting's."""
    return _session_meeting(t).select("session_key", "year").distinct()


def _session_meeting(t) -> DataFrame:
    s = t.sessions.select("session_key", "meeting_key").distinct()
    m = t.meetings.select("meeting_key", "year", "circuit_short_name").distinct()
    return s.join(m, "meeting_key").drop("meeting_key")


def circuit_winners(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Winner of every Race session with its meeting's year and circuit."""
    t, _, runs = race_runs(spark, base, location)
    return standings.winners(runs).join(_session_meeting(t), "session_key").select(
        "session_key", "year", "circuit_short_name", "winner"
    )


DRIVER_SEASON_SUMMARY_SQL = "WITH " + RACE_CTES + LEADERS_CTE + """,
sm AS (SELECT DISTINCT s.session_key, m.year FROM sessions s JOIN meetings m USING (meeting_key))
SELECT sm.year, f.driver_number, count(*) AS races,
       count(*) FILTER (WHERE w.winner = f.driver_number) AS wins, avg(f.position) AS avg_final_position
FROM final f JOIN sm USING (session_key) LEFT JOIN winners w USING (session_key)
GROUP BY ALL"""


def driver_season_summary(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Per season and driver: Race sessions started, wins, mean finishing rank."""
    t, _, runs = race_runs(spark, base, location)
    final = standings.start_and_finish(runs)
    rows = final.join(standings.winners(runs), "session_key", "left").join(session_years(t), "session_key")
    return rows.groupBy("year", "driver_number").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum(F.when(F.col("winner") == F.col("driver_number"), 1).otherwise(0)).cast("long").alias("wins"),
        F.avg("final_position").alias("avg_final_position"),
    )


OVERTAKES_SQL = "WITH " + RACE_CTES + """,
d AS (SELECT a.session_key, a.driver_number, b.position - a.position AS d
      FROM timeline a JOIN timeline b ON a.session_key = b.session_key AND a.driver_number = b.driver_number
       AND b.event_no = a.event_no - 1 WHERE a.position IS NOT NULL AND b.position IS NOT NULL)
SELECT l.session_key, l.driver_number,
       COALESCE(sum(CASE WHEN d > 0 THEN d ELSE 0 END), 0) AS places_won,
       COALESCE(sum(CASE WHEN d < 0 THEN -d ELSE 0 END), 0) AS places_lost,
       count(*) FILTER (WHERE d <> 0) AS moves
FROM lineup l LEFT JOIN d USING (session_key, driver_number) GROUP BY ALL"""


def overtakes(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Places won and lost by each lineup driver, counted event by event."""
    _, _, runs = race_runs(spark, base, location)
    return standings.rank_moves(runs)


PIT_WINDOW_MOVES_SQL = "WITH " + RACE_CTES + """,
loss AS (
  SELECT b.session_key, b.driver_number, b.event_no, a.position AS was, b.position - a.position AS places
  FROM timeline a JOIN timeline b ON a.session_key = b.session_key AND a.driver_number = b.driver_number
   AND b.event_no = a.event_no + 1 WHERE b.position > a.position),
judged AS (
  SELECT l.session_key, l.driver_number, l.event_no, l.places, COALESCE(bool_or(c.position <= l.was), FALSE) AS back
  FROM loss l LEFT JOIN timeline c ON c.session_key = l.session_key AND c.driver_number = l.driver_number
   AND c.event_no BETWEEN l.event_no + 1 AND l.event_no + 5 GROUP BY ALL)
SELECT i.session_key, i.driver_number, count(j.event_no) AS losses, count(*) FILTER (WHERE j.back) AS recovered,
       COALESCE(sum(j.places) FILTER (WHERE j.back), 0) AS places_recovered
FROM lineup i LEFT JOIN judged j USING (session_key, driver_number) GROUP BY ALL"""


def pit_window_moves(spark: SparkSession, base: str, within: int = 5, location: str | None = None) -> DataFrame:
    """Rank losses of each lineup driver, and those made good within a few events, as after a pit stop."""
    _, _, runs = race_runs(spark, base, location)
    return standings.recovered_losses(runs, within)


TEAM_RACE_RESULTS_SQL = "WITH " + RACE_CTES + LEADERS_CTE + """,
roster AS (SELECT DISTINCT session_key, driver_number, team_name FROM drivers WHERE team_name IS NOT NULL)
SELECT f.session_key, r.team_name, count(*) AS cars, min(f.position) AS best_final
FROM final f JOIN roster r USING (session_key, driver_number) GROUP BY ALL"""


def team_race_results(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Each team's best finishing rank and cars in every Race session."""
    t, _, runs = race_runs(spark, base, location)
    final = standings.start_and_finish(runs)
    roster = t.drivers.where(F.col("team_name").isNotNull()).select("session_key", "driver_number", "team_name").distinct()
    return final.join(roster, ["session_key", "driver_number"]).groupBy("session_key", "team_name").agg(
        F.count(F.lit(1)).alias("cars"), F.min("final_position").alias("best_final")
    )


TIMELINE_WITH_DRIVER_NAMES_SQL = "WITH " + RACE_CTES + """,
roster AS (
  SELECT session_key, driver_number,
         min((name_acronym, team_name, team_colour, full_name)) AS lab
  FROM (SELECT DISTINCT session_key, driver_number, name_acronym, team_name, team_colour, full_name FROM drivers)
  GROUP BY ALL)
SELECT t.session_key, t.driver_number, t.event_no, t.position,
       ro.lab[1] AS name_acronym, ro.lab[2] AS team_name, upper(ro.lab[3]) AS team_colour,
       regexp_replace(ro.lab[4], '^\\s+|\\s+$', '', 'g') AS full_name
FROM timeline t LEFT JOIN roster ro USING (session_key, driver_number)"""


def roster_labels(drivers: DataFrame) -> DataFrame:
    """One label set per (session_key, driver_number): acronym, team, colour, full name."""
    label = F.min(F.struct("name_acronym", "team_name", "team_colour", "full_name")).alias("r")
    return drivers.groupBy("session_key", "driver_number").agg(label).select(
        "session_key", "driver_number",
        F.col("r.name_acronym").alias("name_acronym"),
        F.col("r.team_name").alias("team_name"),
        F.upper(F.col("r.team_colour")).alias("team_colour"),
        F.regexp_replace(F.col("r.full_name"), r"^\s+|\s+$", "").alias("full_name"),
    )


def timeline_with_driver_names(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """The Race timeline labelled with each driver's acronym, team and colour."""
    t = tables(spark, base)
    runs = timeline.rank_runs(race_changes(t, location, reused=True))
    labelled = runs.join(roster_labels(t.drivers), ["session_key", "driver_number"], "left")
    return timeline.expand_runs(labelled, keep=["name_acronym", "team_name", "team_colour", "full_name"])


RANK_PERMUTATION_CHECK_SQL = "WITH " + RACE_CTES + """,
sizes AS (SELECT session_key, count(*) AS drivers FROM lineup GROUP BY ALL),
c AS (
  SELECT t.session_key, t.event_no, s.drivers,
         count(*) FILTER (WHERE t.position IS NULL) AS nulls,
         count(DISTINCT t.position) AS distinct_positions,
         count(*) FILTER (WHERE t.position < 1 OR t.position > s.drivers) AS out_of_range
  FROM timeline t JOIN sizes s USING (session_key) GROUP BY ALL)
SELECT * FROM c WHERE nulls > 0 OR out_of_range > 0 OR distinct_positions < drivers"""


def rank_permutation_check(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Events at which the lineup's carried ranks are not a permutation of 1..lineup size."""
    _, _, runs = race_runs(spark, base, location)
    drivers = F.size("lineup")
    known = F.filter(F.col("lineup")["r"], lambda rank: rank.isNotNull())
    checked = timeline.lineups(runs).select(
        "session_key", "event_no", drivers.cast("long").alias("drivers"),
        (drivers - F.size(known)).cast("long").alias("nulls"),
        F.size(F.array_distinct(known)).cast("long").alias("distinct_positions"),
        F.size(F.filter(known, lambda rank: (rank < 1) | (rank > drivers))).cast("long").alias("out_of_range"),
    )
    return checked.where((F.col("nulls") > 0) | (F.col("out_of_range") > 0) | (F.col("distinct_positions") < F.col("drivers")))
