"""Standings derived from a rank timeline: leaders, finishing order, duels.

Most of these work on runs of constant rank (see ``timeline.rank_runs``)
rather than on the dense timeline, because a run stands for many events: the
final rank is the run that ends at N, the time spent at a rank is a run's
length, and a rank change is the boundary between two consecutive runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runorder.operators import timeline
from runorder.operators.timeline import ENTITY, EVENT, RANK, SERIES


def leading(members: str, entity: str = "e") -> Column:
    """Who leads at each event of a chunk, as an array: smallest non-null rank, ties to the smaller entity; null if none.

    ``members`` is an array of structs with each member's gathered ``runs`` and its name.
    """
    def places(member: Column) -> Column:
        return timeline.unrolled(member["runs"], lambda run: F.when(
            run["r"].isNotNull(), F.struct(run["r"].alias("r"), member[entity].alias("e"))))

    others = F.slice(members, 2, F.size(members))
    best = F.aggregate(others, places(F.col(members)[0]), lambda led, member: F.zip_with(
        led, places(member), lambda one, other: F.least(one, other)))
    return F.transform(best, lambda place: place["e"])


def leaders_by_chunk(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(series, chunk, leaders): the leader at each event of a chunk, as an array."""
    return timeline.chunk_members(runs, series, entity, rank).select(series, "chunk", leading("members").alias("leaders"))


def leaders(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(series, event_no, leader): smallest non-null rank, ties to the smaller entity; null if none."""
    return leaders_by_chunk(runs, series, entity, rank).select(series, "chunk", F.posexplode("leaders").alias("_ro_at", "leader")).select(
        series, (timeline.first_event() + F.col("_ro_at")).alias(EVENT), "leader")


def lead_changes(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(series, lead_changes, leaders): how often another member, or none, led than at the event before, and how many led."""
    led = F.col("leaders")
    pairs = F.arrays_zip(F.slice(led, 1, F.size(led) - 1).alias("a"), F.slice(led, 2, F.size(led)).alias("b"))
    chunks = leaders_by_chunk(runs, series, entity, rank).select(
        series, "chunk", led[0].alias("first"), F.struct(F.element_at(led, -1).alias("leader")).alias("last"),
        F.size(F.filter(pairs, lambda pair: ~pair["a"].eqNullSafe(pair["b"]))).alias("changes"), F.array_distinct(led).alias("leaders"))
    before = F.lag("last").over(Window.partitionBy(series).orderBy("chunk"))  # one row per chunk
    handed_over = F.when(F.col("before").isNotNull() & ~F.col("before.leader").eqNullSafe(F.col("first")), 1).otherwise(0)
    return chunks.withColumn("before", before).groupBy(series).agg(
        F.sum(F.col("changes") + handed_over).alias("lead_changes"),
        F.size(F.array_compact(F.array_distinct(F.flatten(F.collect_set("leaders"))))).cast("long").alias("leaders"))


def previous_event(df: DataFrame, series: str, cols: list[str], suffix: str = "_prev") -> DataFrame:
    """Join each event to the previous one of its series on event_no - 1 (an equi-join, no window)."""
    prev = df.select(series, (F.col(EVENT) + 1).alias(EVENT), *[F.col(c).alias(c + suffix) for c in cols])
    return df.join(prev, [series, EVENT], "left")


def next_event(df: DataFrame, series: str, cols: list[str], suffix: str = "_next") -> DataFrame:
    nxt = df.select(series, (F.col(EVENT) - 1).alias(EVENT), *[F.col(c).alias(c + suffix) for c in cols])
    return df.join(nxt, [series, EVENT], "left")


def start_and_finish(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(series, entity, start_position, final_position) of every lineup member."""
    return runs.groupBy(series, entity).agg(
        F.max(F.when(F.col("start") == 1, F.col(rank))).alias("start_position"),
        F.max(F.when(F.col("end") == F.col("events"), F.col(rank))).alias("final_position"),
    )


def winners(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(series, winner): the leader at the last event, null when no rank is known then."""
    last = runs.where((F.col("end") == F.col("events")) & F.col(rank).isNotNull())
    best = F.min(F.struct(F.col(rank).alias("r"), F.col(entity).alias("e")))
    all_series = runs.select(series).distinct()
    won = last.groupBy(series).agg(best.alias("_best")).select(series, F.col("_best.e").alias("winner"))
    return all_series.join(won, series, "left")


def first_and_last_ranks(changes: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """What ``start_and_finish`` gives, straight from numbered changes: a member's last known rank is also its final one."""
    known = F.when(F.col(rank).isNotNull(), F.col(EVENT))
    return changes.groupBy(series, entity).agg(
        F.min(EVENT).alias("_ro_first"), F.max(F.when(F.col(EVENT) == 1, F.col(rank))).alias("start_position"),
        F.max_by(rank, known).alias("final_position")).where("_ro_first = 1").drop("_ro_first")


def time_at_rank(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(series, entity, rank, events): events spent at each non-null rank."""
    return (
        runs.where(F.col(rank).isNotNull())
        .groupBy(series, entity, rank)
        .agg(F.sum(F.col("end") - F.col("start") + 1).alias("events"))
    )


def block_of(event: Column) -> Column:
    return F.floor(event / F.lit(timeline.SUCCESSOR_BLOCK))


def with_rank_before(runs: DataFrame, series: str, entity: str, rank: str, within: int = 0) -> DataFrame:
    """Every run with ``before``, the rank that its member had until then, and ``best``, its best rank in runs that start soon after.

    ``best`` covers runs that start in the next ``within`` events. Runs meet in blocks of events, so no task holds a member's
    whole series: each run is also put in the block where its successor starts, and in those where it may count as soon after.
    """
    own = block_of(F.col("start"))
    blocks = F.array_union(F.sequence(block_of(F.col("start") - within), own), F.array(block_of(F.col("end") + 1)))
    block = Window.partitionBy(series, entity, "_block").orderBy("start")
    earlier = F.lag(F.struct("end", rank)).over(block)
    rows = runs.select(series, entity, "start", "end", rank, F.explode(blocks).alias("_block")).withColumn("_earlier", earlier)
    if within:
        rows = rows.withColumn("best", F.min(rank).over(block.rangeBetween(1, within)))
    follows = F.col("_earlier.end") + 1 == F.col("start")
    return rows.where(F.col("_block") == own).withColumn("before", F.when(follows, F.col("_earlier")[rank])).drop("_block", "_earlier", "end")


def rank_steps(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """Boundaries of consecutive known runs: (series, entity, start, before, rank); both ranks may be equal."""
    steps = with_rank_before(runs, series, entity, rank).where(F.col("before").isNotNull() & F.col(rank).isNotNull())
    return steps.select(series, entity, "start", "before", rank)


def rank_moves(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """Places won and lost per member, from the boundaries between consecutive known runs."""
    d = with_rank_before(runs, series, entity, rank).select(series, entity, (F.col("before") - F.col(rank)).alias("d"))
    return d.groupBy(series, entity).agg(
        F.sum(F.when(F.col("d") > 0, F.col("d")).otherwise(0)).alias("places_won"),
        F.sum(F.when(F.col("d") < 0, -F.col("d")).otherwise(0)).alias("places_lost"),
        F.count_if(F.col("d") != 0).alias("moves"),
    )


def recovered_losses(runs: DataFrame, within: int, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(series, entity, losses, recovered, places_recovered) of every member.

    A loss is recovered if the member is back at its old rank, or better, at one
    of the next ``within`` events. Only a run that starts in that time can bring
    it back.
    """
    lost = F.col(rank) > F.col("before")
    back = lost & (F.col("best") <= F.col("before"))
    return with_rank_before(runs, series, entity, rank, within).groupBy(series, entity).agg(
        F.count_if(lost).alias("losses"), F.count_if(back).alias("recovered"),
        F.sum(F.when(back, F.col(rank) - F.col("before")).otherwise(0)).alias("places_recovered"))


def duels(runs: DataFrame, series: str = SERIES, entity: str = ENTITY, rank: str = RANK) -> DataFrame:
    """(series, driver_a, driver_b, events_ahead) for every ordered pair of lineup members.

    The runs of two members overlap in intervals, and each overlap begins
    where one of the two starts a run. So for every run start of a member x the
    other members' runs that hold this event are looked up, and the overlap
    [start, min(ends)] is credited to whichever of the two ranks ahead. An
    overlap where both start a run at once is counted from the smaller member
    only. Work grows with runs x lineup size, not events x lineup size squared.
    """
    starts = runs.select(
        series, F.col(entity).alias("_x"), F.col("start").alias(EVENT), F.col("end").alias("_x_end"),
        F.col(rank).alias("_x_rank"),
    )
    overlaps = timeline.runs_at(starts, runs, series).where(
        (F.col("start") < F.col(EVENT)) | ((F.col("start") == F.col(EVENT)) & (F.col("_x") < F.col(entity))))
    length = F.least("_x_end", "end") - F.col(EVENT) + 1

    def credit(a, b, a_rank, b_rank):
        ahead = F.when(F.col(a_rank) < F.col(b_rank), length).otherwise(0)
        return F.struct(F.col(a).alias("driver_a"), F.col(b).alias("driver_b"), ahead.alias("_n"))

    credits = overlaps.select(series, F.inline(F.array(
        credit("_x", entity, "_x_rank", rank), credit(entity, "_x", rank, "_x_rank"))))
    return credits.groupBy(series, "driver_a", "driver_b").agg(F.sum("_n").cast("long").alias("events_ahead"))


def top_k(df: DataFrame, series: str, order: list, k: int, place: str = "place") -> DataFrame:
    """The first ``k`` rows of each series in ``order``, numbered 1..k.

    Groups here are the members of one session's lineup, bounded by the
    number of distinct car numbers, so a window per series is safe.
    """
    w = Window.partitionBy(series).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w)).where(F.col(place) <= k)
