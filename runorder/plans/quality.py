"""Data-quality jobs over the stored change log and sessions.

They find what the timeline silently skips or repairs: repeats and
conflicting reports, rows of unknown sessions, rows outside their session's
time window, misspelt session names, and sessions with no rows at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runorder.operators.broadcast import checked_broadcast
from runorder.operators.ordered import number_instants
from runorder.plans.common import tables
from runorder.sinks.tables import quarantine, store

CLEAN_POSITIONS_SQL = """
SELECT meeting_key, session_key, driver_number, position, date, ingest_seq FROM positions
WHERE date IS NOT NULL AND session_key IN (SELECT session_key FROM sessions)
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY ingest_seq) = 1"""


def clean_positions_frame(positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per (session_key, driver_number, date): the earliest-arrived report, columns unchanged."""
    keys = checked_broadcast(sessions.select("session_key").distinct())
    kept = positions.where(F.col("date").isNotNull()).join(keys, "session_key", "left_semi")
    best = F.min_by(F.struct(*positions.columns), "ingest_seq").alias("_row")
    return kept.groupBy("session_key", "driver_number", "date").agg(best).select(
        *[F.col("_row")[c].alias(c) for c in positions.columns]
    )


def clean_positions(spark: SparkSession, base: str) -> DataFrame:
    """Store the clean change log and set aside null-dated rows and rows of unknown sessions.

    Running it on its own output returns the output unchanged.
    """
    t = tables(spark, base)
    keys = checked_broadcast(t.sessions.select("session_key").distinct())
    unplaceable = t.positions.where(F.col("date").isNull()).unionByName(
        t.positions.where(F.col("date").isNotNull()).join(keys, "session_key", "left_anti")
    )
    quarantine(unplaceable, "positions_unplaceable")
    return store(clean_positions_frame(t.positions, t.sessions), "clean_positions")


DUPLICATE_REPORTS_SQL = """
WITH rep AS (
  SELECT session_key, count(*) - count(DISTINCT (meeting_key, session_key, driver_number, position, date, ingest_seq)) AS repeated_rows
  FROM positions GROUP BY session_key),
con AS (
  SELECT session_key, count(*) AS conflicts FROM (
    SELECT session_key, driver_number, date FROM positions WHERE date IS NOT NULL AND position IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT position) >= 2) GROUP BY session_key)
SELECT r.session_key, r.repeated_rows, COALESCE(c.conflicts, 0) AS conflicts
FROM rep r LEFT JOIN con c ON r.session_key IS NOT DISTINCT FROM c.session_key
WHERE r.repeated_rows > 0 OR COALESCE(c.conflicts, 0) > 0"""


def duplicate_reports(spark: SparkSession, base: str) -> DataFrame:
    """Per session: exact repeat rows and driver-instants with conflicting ranks."""
    t = tables(spark, base)
    cols = t.positions.columns
    copies = t.positions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    repeated = copies.groupBy("session_key").agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    conflicts = (
        t.positions.where(F.col("date").isNotNull() & F.col("position").isNotNull())
        .groupBy("session_key", "driver_number", "date")
        .agg(F.count_distinct("position").alias("_ranks"))
        .where(F.col("_ranks") >= 2)
        .groupBy("session_key").agg(F.count(F.lit(1)).alias("conflicts"))
    )
    joined = repeated.join(conflicts, "session_key", "left").select(
        "session_key", F.col("repeated_rows").cast("long"), F.coalesce("conflicts", F.lit(0)).cast("long").alias("conflicts")
    )
    return joined.where((F.col("repeated_rows") > 0) | (F.col("conflicts") > 0))


ORPHAN_POSITIONS_SQL = """
SELECT session_key, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM positions
WHERE session_key NOT IN (SELECT session_key FROM sessions) GROUP BY session_key"""


def orphan_rows(t) -> DataFrame:
    keys = checked_broadcast(t.sessions.select("session_key").distinct())
    return t.positions.join(keys, "session_key", "left_anti")


def orphan_positions(spark: SparkSession, base: str) -> DataFrame:
    """Position rows of unknown sessions, quarantined and summarised per missing key."""
    t = tables(spark, base)
    path = quarantine(orphan_rows(t), "orphan_positions")
    return spark.read.parquet(path).groupBy("session_key").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


SESSIONS_WITHOUT_POSITIONS_SQL = """
SELECT DISTINCT session_key, session_name, year FROM sessions
WHERE session_key NOT IN (SELECT DISTINCT session_key FROM positions)"""


def sessions_without_positions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions no position row references: candidates for a re-fetch."""
    t = tables(spark, base)
    referenced = t.positions.select("session_key").distinct()
    return t.sessions.join(referenced, "session_key", "left_anti").select("session_key", "session_name", "year").distinct()


POSITIONS_OUTSIDE_WINDOW_SQL = """
WITH s AS (SELECT DISTINCT session_key, date_start, date_end FROM sessions),
j AS (SELECT p.session_key, p.date < s.date_start AS early,
             s.date_end IS NOT NULL AND p.date > s.date_end AS late
      FROM positions p JOIN s USING (session_key) WHERE p.date IS NOT NULL)
SELECT session_key, count(*) FILTER (WHERE early) AS early_rows, count(*) FILTER (WHERE late) AS late_rows
FROM j GROUP BY session_key HAVING count(*) FILTER (WHERE early OR late) > 0"""


def positions_outside_window(spark: SparkSession, base: str) -> DataFrame:
    """Per session, rows dated before it started or after it ended."""
    t = tables(spark, base)
    windows = checked_broadcast(t.sessions.select("session_key", "date_start", "date_end").distinct())
    j = t.positions.select("session_key", "date").where(F.col("date").isNotNull()).join(windows, "session_key")
    early = F.col("date") < F.col("date_start")
    late = F.col("date_end").isNotNull() & (F.col("date") > F.col("date_end"))
    counts = j.groupBy("session_key").agg(
        F.sum(F.when(early, 1).otherwise(0)).cast("long").alias("early_rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
    )
    return counts.where((F.col("early_rows") > 0) | (F.col("late_rows") > 0))


# The session names the feed uses, exactly as it spells them.
STANDARD_SESSION_NAMES = [
    "Practice 1", "Practice 2", "Practice 3", "Qualifying", "Sprint Shootout", "Sprint", "Race", "Day 1", "Day 2", "Day 3",
]

SESSION_NAME_ANOMALIES_SQL = """
WITH std(standard_name) AS (VALUES """ + ", ".join(f"('{n}')" for n in STANDARD_SESSION_NAMES) + """)
SELECT DISTINCT s.session_key, s.session_name, std.standard_name FROM sessions s JOIN std
  ON lower(regexp_replace(s.session_name, '^\\s+|\\s+$', '', 'g')) = lower(std.standard_name)
WHERE s.session_name NOT IN (SELECT standard_name FROM std)"""


def session_name_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Sessions whose name is a standard one only after trimming blanks and ignoring case."""
    t = tables(spark, base)
    std = spark.createDataFrame([(n, n.lower()) for n in STANDARD_SESSION_NAMES], "standard_name string, _key string")
    key = F.lower(F.regexp_replace("session_name", r"^\s+|\s+$", ""))
    return (
        t.sessions.select("session_key", "session_name").distinct()
        .where(~F.col("session_name").isin(STANDARD_SESSION_NAMES))
        .withColumn("_key", key)
        .join(F.broadcast(std), "_key")
        .select("session_key", "session_name", "standard_name")
    )


BUSIEST_SESSIONS_SQL = """
WITH c AS (SELECT session_key, count(*) AS rows FROM positions GROUP BY session_key),
tot AS (SELECT count(*) AS n FROM positions)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, session_key) AS INTEGER) AS place, session_key, rows,
       rows / (SELECT n FROM tot) AS share
FROM c ORDER BY rows DESC, session_key LIMIT 10"""


def busiest_sessions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k sessions with the most position rows and their share of all rows (a top-k report)."""
    t = tables(spark, base)
    counts = t.positions.groupBy("session_key").agg(F.count(F.lit(1)).alias("rows"))
    total = t.positions.agg(F.count(F.lit(1)).alias("_total"))
    top = counts.orderBy(F.col("rows").desc(), F.col("session_key").asc_nulls_first()).limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    w = Window.orderBy(F.col("rows").desc(), F.col("session_key").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("place"), "session_key", "rows",
        (F.col("rows") / total.scalar()).alias("share"),
    )


APPROX_DISTINCT_DRIVERS_PER_YEAR_SQL = """
SELECT s.year, count(DISTINCT p.driver_number) AS drivers
FROM positions p JOIN (SELECT DISTINCT session_key, year FROM sessions) s USING (session_key) GROUP BY s.year"""


def approx_distinct_drivers_per_year(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct car numbers per season (HyperLogLog++, relative error about ``rsd``)."""
    t = tables(spark, base)
    years = checked_broadcast(t.sessions.select("session_key", "year").distinct())
    return t.positions.select("session_key", "driver_number").join(years, "session_key").groupBy("year").agg(
        F.approx_count_distinct("driver_number", rsd).alias("drivers")
    )


APPROX_EVENT_GAP_QUANTILES_SQL = """
WITH rows AS (SELECT DISTINCT session_key, date FROM positions
              WHERE date IS NOT NULL AND session_key IN (SELECT session_key FROM sessions)),
ev AS (SELECT session_key, date, dense_rank() OVER (PARTITION BY session_key ORDER BY date) AS event_no FROM rows),
gaps AS (SELECT a.session_key, (epoch_us(a.date) - epoch_us(b.date)) / 1000000.0 AS gap
         FROM ev a JOIN ev b ON a.session_key = b.session_key AND b.event_no = a.event_no - 1),
typed AS (SELECT g.gap, s.session_type FROM gaps g JOIN (SELECT DISTINCT session_key, session_type FROM sessions) s USING (session_key))
SELECT session_type, count(*) AS gaps, quantile_disc(gap, 0.5) AS p50, quantile_disc(gap, 0.9) AS p90
FROM typed GROUP BY session_type"""


def approx_event_gap_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the seconds between consecutive events, per session type."""
    t = tables(spark, base)
    keys = checked_broadcast(t.sessions.select("session_key").distinct())
    instants = (
        t.positions.select("session_key", "date").where(F.col("date").isNotNull())
        .join(keys, "session_key", "left_semi").distinct()
    )
    ev = number_instants(instants, "session_key", "date", "event_no")
    prev = ev.select("session_key", (F.col("event_no") + 1).alias("event_no"), F.col("date").alias("_prev"))
    gaps = ev.join(prev, ["session_key", "event_no"]).select(
        "session_key", ((F.unix_micros("date") - F.unix_micros("_prev")) / F.lit(1_000_000.0)).alias("gap")
    )
    types = checked_broadcast(t.sessions.select("session_key", "session_type").distinct())
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return gaps.join(types, "session_key").groupBy("session_type").agg(
        F.count(F.lit(1)).alias("gaps"), q.alias("_q")
    ).select("session_type", "gaps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
