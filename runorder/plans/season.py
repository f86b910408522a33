"""Comparisons over whole seasons: championship tables, qualifying against race, pace of rank changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runorder.operators import relational, standings, timeline
from runorder.plans.common import race_changes, tables
from runorder.plans.race import ALL_SESSIONS_TIMELINE_SQL, RACE_CTES
from runorder.plans.standings import FINAL_CLASSIFICATION_SQL, OVERTAKES_SQL, race_runs, session_years
from runorder.plans.weather import WEATHER_PICK_CTES, weather_at_events_of
from runorder.session import materialize

# Points for final ranks 1 to 10.
POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
QUALIFYING = "Qualifying"


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)


def per_hour(count: str, hours: str) -> Column:
    return F.when(F.col(hours) != 0, F.col(count) / F.col(hours))


DRIVER_RANK_VOLATILITY_SQL = "WITH " + RACE_CTES + ", moved AS (" + OVERTAKES_SQL + """),
years AS (SELECT DISTINCT s.session_key, m.year FROM sessions s JOIN meetings m USING (meeting_key)),
lengths AS (SELECT session_key, (epoch_us(max(date)) - epoch_us(min(date))) / 3600000000.0 AS hours FROM ev GROUP BY ALL)
SELECT year, driver_number, count(*) AS races, sum(moves) AS rank_changes, sum(hours) AS racing_hours,
       CASE WHEN sum(hours) <> 0 THEN sum(moves) / sum(hours) END AS changes_per_hour
FROM moved JOIN years USING (session_key) JOIN lengths USING (session_key) GROUP BY year, driver_number"""


def driver_rank_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Rank changes per hour of racing for each car and season."""
    t, changes, runs = race_runs(spark, base)
    lengths = changes.groupBy("session_key").agg(hours_between(F.min("date"), F.max("date")).alias("hours"))
    rows = standings.rank_moves(runs).join(lengths, "session_key").join(session_years(t), "session_key")
    return rows.groupBy("year", "driver_number").agg(
        F.count("*").alias("races"), F.sum("moves").alias("rank_changes"), F.sum("hours").alias("racing_hours"),
    ).withColumn("changes_per_hour", per_hour("rank_changes", "racing_hours"))


RAIN_AND_OVERTAKING_SQL = "WITH " + RACE_CTES + WEATHER_PICK_CTES + """,
years AS (SELECT DISTINCT s.session_key, m.year FROM sessions s JOIN meetings m USING (meeting_key)),
steps AS (
  SELECT a.session_key, a.event_no, count(*) AS n FROM timeline a JOIN timeline b
    ON a.session_key = b.session_key AND a.driver_number = b.driver_number AND b.event_no = a.event_no + 1
  WHERE a.position <> b.position GROUP BY ALL),
stretches AS (
  SELECT a.session_key, a.event_no, (epoch_us(b.t) - epoch_us(a.t)) / 3600000000.0 AS hours,
         CASE w.rainfall WHEN 1 THEN 'wet' WHEN 0 THEN 'dry' END AS condition
  FROM et a JOIN et b ON a.session_key = b.session_key AND b.event_no = a.event_no + 1
  JOIN wae w ON w.session_key = a.session_key AND w.event_no = a.event_no)
SELECT y.year, s.condition, count(DISTINCT s.session_key) AS races, sum(s.hours) AS hours, COALESCE(sum(c.n), 0) AS rank_changes,
       CASE WHEN sum(s.hours) <> 0 THEN COALESCE(sum(c.n), 0) / sum(s.hours) END AS changes_per_hour
FROM stretches s JOIN years y USING (session_key) LEFT JOIN steps c USING (session_key, event_no)
WHERE s.condition IS NOT NULL GROUP BY y.year, s.condition"""


def rain_and_overtaking(spark: SparkSession, base: str) -> DataFrame:
    """Rank changes per hour of racing in the wet and in the dry, for each season.

    The time between two events counts as the weather reading in force at the first one says.
    """
    t, changes, runs = race_runs(spark, base)
    event = ["session_key", "event_no"]
    condition = F.when(F.col("rainfall") == 1, "wet").when(F.col("rainfall") == 0, "dry")
    weather = weather_at_events_of(t, changes).select(*event, condition.alias("condition")).where("condition is not null")
    steps = (standings.rank_steps(runs).where("before != position")
             .groupBy("session_key", (F.col("start") - 1).alias("event_no")).agg(F.count("*").alias("steps")))
    stretches = timeline.event_times(changes).where("next_time is not null")
    rows = stretches.join(weather, event).join(steps, event, "left").join(session_years(t), "session_key")
    # First one row per session, so that seasons are summed from few rows.
    sessions = rows.groupBy("year", "condition", "session_key").agg(
        F.sum(hours_between(F.col("event_time"), F.col("next_time"))).alias("hours"),
        F.coalesce(F.sum("steps"), F.lit(0)).alias("rank_changes"))
    return sessions.groupBy("year", "condition").agg(
        F.count("*").alias("races"), F.sum("hours").alias("hours"), F.sum("rank_changes").alias("rank_changes"),
    ).withColumn("changes_per_hour", per_hour("rank_changes", "hours"))


CHAMPIONSHIP_STANDINGS_SQL = "WITH fc AS (" + FINAL_CLASSIFICATION_SQL + """),
rounds AS (
  SELECT session_key, year, row_number() OVER (PARTITION BY year ORDER BY date_start, session_key) AS round
  FROM (SELECT DISTINCT s.session_key, m.year, s.date_start FROM sessions s JOIN meetings m USING (meeting_key)
        WHERE s.session_key IN (SELECT session_key FROM fc))),
people AS (SELECT DISTINCT session_key, driver_number, driver_id FROM entries),
scored AS (
  SELECT year, round, driver_id, COALESCE([25, 18, 15, 12, 10, 8, 6, 4, 2, 1][final_position], 0) AS points,
         CASE WHEN final_position = 1 THEN 1 ELSE 0 END AS win
  FROM fc JOIN rounds USING (session_key) JOIN people USING (session_key, driver_number)),
tables AS (
  SELECT r.year, r.round, s.driver_id, sum(s.points) AS points, sum(s.win) AS wins
  FROM rounds r JOIN scored s ON s.year = r.year AND s.round <= r.round GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY year, round ORDER BY points DESC, wins DESC) AS standing FROM tables"""


def championship_standings(spark: SparkSession, base: str) -> DataFrame:
    """Points, wins and standing of every person after each Race of a season, under whatever car number.

    Whoever has started once stays in the season's tables.
    """
    t, _, runs = race_runs(spark, base)
    final = materialize(standings.start_and_finish(runs))
    starts = t.sessions.select("session_key", "date_start").distinct()
    calendar = Window.partitionBy("year").orderBy("date_start", "session_key")  # one row per race
    rounds = (final.select("session_key").distinct().join(session_years(t), "session_key").join(starts, "session_key")
              .select("session_key", "year", F.row_number().over(calendar).alias("round")))
    people = t.entries.select("session_key", "driver_number", "driver_id").distinct()
    points = F.coalesce(F.get(F.array(*map(F.lit, POINTS)), F.col("final_position").cast("int") - 1), F.lit(0))
    results = final.join(people, ["session_key", "driver_number"]).join(rounds, "session_key").groupBy("year", "round", "driver_id").agg(
        F.sum(points).alias("points"), F.count_if(F.col("final_position") == 1).alias("wins"))
    career = Window.partitionBy("year", "driver_id").orderBy("round")
    held = results.select("year", "round", "driver_id", F.sum("points").over(career).alias("points"),
                          F.sum("wins").over(career).alias("wins"), (F.lead("round").over(career) - 1).alias("until"))
    last = rounds.groupBy("year").agg(F.max("round").alias("last"))
    tables_ = held.join(last, "year").withColumn("round", F.explode(F.sequence("round", F.coalesce("until", "last"))))
    place = F.rank().over(Window.partitionBy("year", "round").orderBy(F.desc("points"), F.desc("wins")))
    return tables_.select("year", "round", "driver_id", "points", "wins", place.alias("standing"))


QUALIFYING_TO_RACE_SQL = "WITH fc AS (" + FINAL_CLASSIFICATION_SQL + "), every AS (" + ALL_SESSIONS_TIMELINE_SQL + """),
ends AS (SELECT session_key, max(event_no) AS event_no FROM every GROUP BY ALL),
ranks AS (SELECT e.session_key, e.driver_number, e.position FROM every e JOIN ends USING (session_key, event_no)),
pick AS (
  SELECT r.session_key, arg_max(q.session_key, (q.date_start, q.session_key)) AS qualifying
  FROM sessions r JOIN sessions q ON q.meeting_key = r.meeting_key AND q.date_start < r.date_start
  WHERE q.session_name = 'Qualifying' AND q.session_key IN (SELECT session_key FROM ends) GROUP BY r.session_key)
SELECT f.session_key, f.driver_number, k.position AS qualifying_position, f.start_position AS grid_position, f.final_position,
       k.position - f.start_position AS grid_change
FROM fc f LEFT JOIN pick p ON p.session_key = f.session_key
LEFT JOIN ranks k ON k.session_key = p.qualifying AND k.driver_number = f.driver_number"""


def qualifying_to_race(spark: SparkSession, base: str) -> DataFrame:
    """Each Race starter's rank at the end of the last Qualifying before it, on the grid and at the finish."""
    t = tables(spark, base)
    final = standings.first_and_last_ranks(race_changes(t))
    sessions = t.sessions.select("session_key", "meeting_key", "session_name", "date_start").distinct()
    qualifying = sessions.where(F.col("session_name") == QUALIFYING)
    rows = relational.rows_of_known_sessions(
        t.positions.select("session_key", "driver_number", "position", "date", "ingest_seq"), qualifying)
    qualified = materialize(standings.first_and_last_ranks(timeline.numbered_changes(rows))).select(
        F.col("session_key").alias("qualifying"), "driver_number", F.col("final_position").alias("qualifying_position"))
    before = qualifying.select("meeting_key", F.col("session_key").alias("qualifying"), F.col("date_start").alias("held")).join(
        qualified.select("qualifying").distinct(), "qualifying", "left_semi")
    pick = (sessions.where(F.col("session_name") == relational.RACE).join(before, "meeting_key").where("held < date_start")
            .groupBy("session_key").agg(F.max_by("qualifying", F.struct("held", "qualifying")).alias("qualifying")))
    return final.join(pick, "session_key", "left").join(qualified, ["qualifying", "driver_number"], "left").select(
        "session_key", "driver_number", "qualifying_position", F.col("start_position").alias("grid_position"), "final_position",
        (F.col("qualifying_position") - F.col("start_position")).alias("grid_change"))
