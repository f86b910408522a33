"""From a sparse log of rank changes to a dense timeline.

The log holds a row for every competitor at the first instant of a session and
afterwards only when a competitor's rank changes. Events are the distinct
instants of a session, numbered 1..N; the lineup is who has a row at event 1;
the dense timeline gives every lineup competitor a rank at every event by
carrying the last known rank forward.

Column names default to the timing feed's (session_key, driver_number,
position, date, ingest_seq) and can be passed for any other rank history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runorder.operators.ordered import event_counts, number_instants

SERIES = "session_key"
ENTITY = "driver_number"
RANK = "position"
TIME = "date"
ARRIVAL = "ingest_seq"
EVENT = "event_no"

# Events per block when finding each change's successor, and the largest array
# one sequence() builds when a run of unchanged ranks is expanded.
SUCCESSOR_BLOCK = 4096
RUN_CHUNK = 1024

# Events per block where single events are looked up in runs: about as many runs start in a block as cross it.
PROBE_BLOCK = 16


def first_reports(rows: DataFrame, series: str = SERIES, entity: str = ENTITY, time: str = TIME,
                  rank: str = RANK, arrival: str = ARRIVAL) -> DataFrame:
    """One row per (series, entity, instant): the rank of the earliest-arrived report.

    Exact repeats collapse and later conflicting reports lose. The rank may be
    null when the earliest report has none. An aggregate with a map-side partial
    step, so repeats are merged before any shuffle.
    """
    return (
        rows.where(F.col(time).isNotNull())
        .groupBy(series, entity, time)
        .agg(F.min_by(rank, arrival).alias(rank))
    )


def numbered_changes(rows: DataFrame, series: str = SERIES, entity: str = ENTITY, time: str = TIME,
                     rank: str = RANK, arrival: str = ARRIVAL) -> DataFrame:
    """First reports with the event number of their instant: (series, entity, time, rank, event_no)."""
    changes = first_reports(rows, series, entity, time, rank, arrival)
    return number_instants(changes, series, time, EVENT, instants=rows.where(F.col(time).isNotNull()))


def lineup(changes: DataFrame, series: str = SERIES, entity: str = ENTITY) -> DataFrame:
    """Who has a row at event 1 of each series: (series, entity)."""
    return changes.where(F.col(EVENT) == 1).select(series, entity).distinct()


def _runs(changes: DataFrame, series: str, entity: str, rank: str) -> DataFrame:
    """Runs of constant rank of lineup members: (series, entity, start, end, rank, events).

    Each non-null rank holds from its event until the event before the
    member's next non-null rank, or to the series' last event N. The successor
    is found inside blocks of event numbers, and across blocks from a small
    table of each block's first events, so no window holds more than one block
    of one member. Lineup members (a row at event 1) get a null run before
    their first non-null rank; everyone else is dropped. N comes from the same
    small table, so one shuffle of the change log feeds every step.
    """
    blk, nxt = "_ro_block", "_ro_next"
    any_first, known_first, last = "_ro_any_first", "_ro_known_first", "_ro_last"
    nxt_blk, starter, all_known, head = "_ro_next_block", "_ro_starter", "_ro_all_known", "_ro_head"
    known_event = F.when(F.col(rank).isNotNull(), F.col(EVENT))

    a = changes.select(series, entity, EVENT, rank).withColumn(blk, F.floor(F.col(EVENT) / F.lit(SUCCESSOR_BLOCK)))
    later_in_block = (
        Window.partitionBy(series, entity, blk).orderBy(F.col(EVENT).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    a = a.withColumn(nxt, F.min(known_event).over(later_in_block))

    blocks = a.groupBy(series, entity, blk).agg(
        F.min(EVENT).alias(any_first), F.min(known_event).alias(known_first), F.max(EVENT).alias(last)
    )
    totals = blocks.groupBy(series).agg(F.max(last).alias("events"))
    member = Window.partitionBy(series, entity)
    later_blocks = member.orderBy(F.col(blk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn(nxt_blk, F.min(known_first).over(later_blocks))
        .withColumn(starter, F.min(any_first).over(member) == 1)
        .withColumn(all_known, F.min(known_first).over(member))
        .withColumn(head, F.row_number().over(member.orderBy(blk)) == 1)
        .where(F.col(starter))
        .join(totals, series)
    )

    runs = (
        a.where(F.col(rank).isNotNull())
        .join(blocks.select(series, entity, blk, nxt_blk, "events"), [series, entity, blk])
        .select(
            series, entity, F.col(EVENT).alias("start"),
            (F.coalesce(F.col(nxt), F.col(nxt_blk), F.col("events") + 1) - 1).alias("end"),
            F.col(rank), "events",
        )
    )
    lead_in = (
        blocks.where(F.col(head))
        .select(
            series, entity, F.lit(1).alias("start"),
            F.coalesce(F.col(all_known) - 1, F.col("events")).alias("end"),
            F.lit(None).cast(changes.schema[rank].dataType).alias(rank), "events",
        )
        .where(F.col("end") >= 1)
    )
    return runs.unionByName(lead_in)


def split_runs(runs: DataFrame, size: int = RUN_CHUNK) -> DataFrame:
    """Runs cut at every multiple of ``size`` events; ``chunk`` numbers the stretches between the cuts."""
    k = F.lit(size)
    return runs.withColumn("chunk", F.explode(F.sequence(F.floor(F.col("start") / k), F.floor(F.col("end") / k)))).withColumns({
        "start": F.greatest(F.col("start"), F.col("chunk") * k).cast("int"),
        "end": F.least(F.col("end"), F.col("chunk") * k + k - 1).cast("int"),
    })


def gather_runs(runs: DataFrame, keys: Sequence[str], entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(keys, entity, runs): each member's runs in order, as an array of (start, end, r)."""
    return runs.groupBy(*keys, entity).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", F.col(rank).alias("r")))).alias("runs"))


def unrolled(runs: Column, cell: Callable[[Column], Column] = lambda run: run["r"]) -> Column:
    """An array with one element per event from gathered runs: the rank, or what ``cell`` makes of a run."""
    return F.flatten(F.transform(runs, lambda run: F.array_repeat(cell(run), (run["end"] - run["start"] + 1).cast("int"))))


def chunks_together(runs: DataFrame, series: str = SERIES) -> DataFrame:
    """Runs cut into chunks, all members' runs of one chunk in one task.

    What is grouped by series and chunk afterwards isn't shuffled again, so runs are moved instead of the many events they stand for.
    """
    return split_runs(runs).repartition(series, "chunk")


def first_event() -> Column:
    """The first event of a row's chunk."""
    return F.greatest(F.col("chunk") * RUN_CHUNK, F.lit(1)).cast("int")


def chunk_members(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """One row per chunk: (series, chunk, members), where ``members`` holds every member's name ``e`` and its gathered ``runs``."""
    return gather_runs(chunks_together(runs, series), [series, "chunk"], entity, rank).groupBy(series, "chunk").agg(
        F.collect_list(F.struct("runs", F.col(entity).alias("e"))).alias("members"))


def chunk_times(changes: DataFrame, series: str = SERIES, time: str = TIME) -> DataFrame:
    """The instants of each chunk's events in order, as an array, and the next chunk's first one: (series, chunk, times)."""
    chunks = [F.floor((F.col(EVENT) - back) / F.lit(RUN_CHUNK)) for back in (0, 1)]
    return changes.select(series, time, F.explode(F.array_distinct(F.array(*chunks))).alias("chunk")).groupBy(series, "chunk").agg(
        F.array_sort(F.collect_set(time)).alias("times"))


def event_times(changes: DataFrame, series: str = SERIES, time: str = TIME) -> DataFrame:
    """(series, event_no, event_time, next_time) of every event; ``next_time`` is null for the last one."""
    events = F.transform("times", lambda at, i: F.struct(
        (first_event() + i).alias(EVENT), at.alias("event_time"), F.get("times", i + 1).alias("next_time")))
    rows = chunk_times(changes, series, time).select(series, "chunk", F.inline(events))
    return rows.where(F.col(EVENT) < (F.col("chunk") + 1) * RUN_CHUNK).drop("chunk")


def lineups(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """One row per event: (series, event_no, lineup), where ``lineup`` holds every member's rank ``r`` and name ``e``."""
    members = chunk_members(runs, series, entity, rank)
    ranks = F.transform("members", lambda m: unrolled(m["runs"], lambda run: F.struct(run["r"].alias("r"), m["e"].alias("e"))))
    # The outer transform has a single element, so that the members' ranks are unrolled once and not for every event.
    events = F.flatten(F.transform(F.array(ranks), lambda every: F.transform(
        F.sequence(F.lit(0), F.size(every[0]) - 1), lambda i: F.transform(every, lambda member: member[i]))))
    return members.select(series, "chunk", F.posexplode(events).alias("_ro_at", "lineup")).select(
        series, (first_event() + F.col("_ro_at")).alias(EVENT), "lineup")


def expand_runs(runs: DataFrame, series: str = SERIES, entity: str | None = ENTITY, rank: str | None = RANK,
                spread: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per event of each run [start, end], built in chunks so no array grows past RUN_CHUNK.

    Columns in ``keep`` are carried along: joining what belongs to a series or
    member to its few runs is far cheaper than joining it to the expanded rows.
    With ``spread`` the chunk rows (one per RUN_CHUNK events) are shuffled
    before they are expanded, so a run as long as a whole huge session is
    expanded by many tasks; use it where runs are few and long.
    """
    cols = [c for c in (series, entity, EVENT, rank) if c is not None]
    chunks = split_runs(runs)
    if spread:
        chunks = chunks.repartition(*[c for c in (series, entity, "chunk") if c is not None])
    return chunks.withColumn(EVENT, F.explode(F.sequence("start", "end"))).select(*cols, *keep)


def runs_at(probes: DataFrame, runs: DataFrame, series: str = SERIES) -> DataFrame:
    """Each probe (series, event_no and more) with every run of its series that holds the event.

    Probes and runs meet in blocks of PROBE_BLOCK events, so a huge series is
    spread over many tasks and no run is expanded event by event.
    """
    placed = probes.withColumn("chunk", F.floor(F.col(EVENT) / F.lit(PROBE_BLOCK)))
    whole = runs.withColumns({"_ro_start": F.col("start"), "_ro_end": F.col("end")})
    pieces = split_runs(whole, PROBE_BLOCK).withColumns({"start": F.col("_ro_start"), "end": F.col("_ro_end")})
    held = placed.join(pieces.drop("_ro_start", "_ro_end"), [series, "chunk"])
    return held.where(F.col(EVENT).between(F.col("start"), F.col("end"))).drop("chunk")


def dense_timeline(changes: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """Every lineup member's rank at every event 1..N, carrying the last non-null rank forward.

    ``changes`` is the output of :func:`numbered_changes`. A member without a
    known rank yet has a null rank. Rows per series = N x lineup size.
    """
    return expand_runs(_runs(changes, series, entity, rank), series, entity, rank)


def event_spine(changes: DataFrame, series: str = SERIES) -> DataFrame:
    """The gap-free event axis 1..N of each series: (series, event_no)."""
    totals = event_counts(changes, series, EVENT, "events")
    runs = totals.select(series, F.lit(1).alias("start"), F.col("events").alias("end"))
    return expand_runs(runs, series, None, None, spread=True)


def rank_runs(changes: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """Runs of constant rank of lineup members with the series' event count.

    Columns: series, entity, start, end, rank, events. Every lineup member has
    a run starting at 1 (null if its first rank is not known yet) and a run
    ending at ``events``; the runs of a member tile 1..events without gaps.
    """
    return _runs(changes, series, entity, rank)
