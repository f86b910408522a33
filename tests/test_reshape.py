"""Wide and long forms of a timeline keep every cell, nulls included."""
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from runorder.operators import reshape, standings, timeline
from runorder.plans import race
from runorder.plans import reshape as plans
from runorder.plans import standings as standing_plans

# Four events of three cars; car 16 has no rank at event 4.
MATRIX = [
    (1, 1, 1, 1), (1, 1, 44, 2), (1, 1, 16, 3),
    (1, 2, 1, 2), (1, 2, 44, 1), (1, 2, 16, 3),
    (1, 3, 1, 3), (1, 3, 44, 1), (1, 3, 16, 2),
    (1, 4, 1, 1), (1, 4, 44, 2), (1, 4, 16, None),
]


def test_pivot_and_back_keeps_nulls(spark):
    dense = spark.createDataFrame(MATRIX, "session_key bigint, event_no int, driver_number bigint, position bigint")
    wide = reshape.pivot_members(dense, [1, 16, 44], mark_present=True)
    assert wide.count() == 4
    long = reshape.unpivot_members(wide, marked=True)
    got = sorted((r.event_no, r.driver, r.position) for r in long.collect())
    assert got == sorted((e, str(d), p) for _, e, d, p in MATRIX)


def test_absent_member_is_not_a_null_cell(spark):
    dense = spark.createDataFrame(MATRIX + [(2, 1, 5, 1)], "session_key bigint, event_no int, driver_number bigint, position bigint")
    wide = reshape.pivot_members(dense, [1, 5, 16, 44], mark_present=True)
    long = reshape.unpivot_members(wide, marked=True)
    assert long.where(F.col("session_key") == 2).count() == 1
    assert long.count() == len(MATRIX) + 1


def test_series_arrays_and_zip(spark):
    runs = spark.createDataFrame(
        [(1, 16, 1, 3, 3), (1, 16, 4, 4, None), (1, 44, 1, 1, 2), (1, 44, 2, 4, 1)],
        "session_key bigint, driver_number bigint, start int, end int, position bigint",
    )
    arrays = {r.driver_number: r.positions for r in reshape.series_arrays(runs).collect()}
    assert arrays == {16: [3, 3, 3, None], 44: [2, 1, 1, 1]}
    labels = spark.createDataFrame([(1, [1, 2, 3, 4, 5])], "session_key bigint, labels array<int>")
    zipped = reshape.zip_with_labels(reshape.series_arrays(runs), labels)
    got = sorted((r.driver_number, r.event_no, r.position) for r in zipped.collect())
    assert (16, 5, None) in got and (44, 5, None) in got and len(got) == 10


def test_one_location_has_only_its_own_race(spark):
    base = data_dir("sf0.001")
    place = race.race_events(spark, base).groupBy("location").count().orderBy("count", "location").first()["location"]
    rows = race.race_timeline(spark, base, place).collect()
    matrix = plans.position_matrix(spark, base, place)
    assert sorted(map(int, matrix.columns[2:])) == sorted({r.driver_number for r in rows})
    got = {(r.session_key, r.event_no, int(c)): r[c] for r in matrix.collect() for c in matrix.columns[2:] if r[c] is not None}
    assert got == {(r.session_key, r.event_no, r.driver_number): r.position for r in rows if r.position is not None}


RUNS = [(1, 1, 1, 1100, 1, 1100), (1, 16, 1, 2, None, 1100), (1, 16, 3, 1100, 2, 1100), (1, 44, 1, 1050, 2, 1100), (1, 44, 1051, 1100, 1, 1100),
        (2, 5, 1, 2, None, 2)]
RUN_COLUMNS = "session_key bigint, driver_number bigint, start int, end int, position bigint, events int"


def shuffles(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().toString().split("== Physical Plan ==")[1].splitlines() if "Exchange" in line]


def test_leaders_move_runs_instead_of_events(spark):
    found = standings.leaders(spark.createDataFrame(RUNS, RUN_COLUMNS))
    got = {(r.session_key, r.event_no): r.leader for r in found.collect()}
    assert got == {(1, e): 1 for e in range(1, 1101)} | {(2, 1): None, (2, 2): None}
    assert shuffles(found) and not any("event_no" in line for line in shuffles(found))


def test_pivoted_runs_are_the_pivoted_timeline(spark):
    runs = spark.createDataFrame(RUNS, RUN_COLUMNS)
    wide = reshape.pivot_runs(runs, [1, 5, 16, 44], mark_present=True)
    dense = timeline.expand_runs(runs)
    expected = reshape.pivot_members(dense, [1, 5, 16, 44], mark_present=True)
    assert sorted(map(str, wide.collect())) == sorted(map(str, expected.collect()))
    assert shuffles(wide) and not any("event_no" in line for line in shuffles(wide))


def test_lineups_hold_every_rank_of_an_event(spark):
    found = timeline.lineups(spark.createDataFrame(RUNS, RUN_COLUMNS)).where("session_key = 1 and event_no in (2, 1024, 1100)")
    got = {r.event_no: sorted((m.e, m.r) for m in r.lineup) for r in found.collect()}
    assert got == {2: [(1, 1), (16, None), (44, 2)], 1024: [(1, 1), (16, 2), (44, 2)], 1100: [(1, 1), (16, 2), (44, 1)]}


def test_wet_events_meet_leaders_in_one_join_of_events(spark):
    plan = standing_plans.leaders_with_times(timeline.numbered_changes(spark.createDataFrame(
        [], "session_key bigint, driver_number bigint, position bigint, date timestamp, ingest_seq bigint")))
    assert not any("hashpartitioning(session_key" in line and "event_no" in line.split("plan_id")[0] for line in shuffles(plan))


# A loss at the last event of a block of 4,096 is made good in the next block; another is never made good.
LOSSES = [(1, 4, 1, 4094, 3, 9000), (1, 4, 4095, 4097, 5, 9000), (1, 4, 4098, 8191, 2, 9000), (1, 4, 8192, 9000, 4, 9000),
          (1, 5, 1, 9000, None, 9000)]


def test_losses_and_recoveries_meet_across_blocks_without_a_join(spark):
    runs = spark.createDataFrame(LOSSES, RUN_COLUMNS)
    found = standings.recovered_losses(runs, 5)
    assert sorted(map(tuple, found.collect())) == [(1, 4, 2, 1, 2), (1, 5, 0, 0, 0)]
    assert sorted(map(tuple, standings.recovered_losses(runs, 2).collect())) == [(1, 4, 2, 0, 0), (1, 5, 0, 0, 0)]
    assert sorted(map(tuple, standings.rank_moves(runs).collect())) == [(1, 4, 3, 4, 3), (1, 5, 0, 0, 0)]
    assert sorted(map(tuple, standings.rank_steps(runs).collect())) == [(1, 4, 4095, 3, 5), (1, 4, 4098, 5, 2), (1, 4, 8192, 2, 4)]
    for plan in (found, standings.rank_moves(runs), standings.rank_steps(runs)):
        assert "Join" not in plan._jdf.queryExecution().executedPlan().toString()


def test_end_ranks_need_no_runs(spark):
    changes = spark.createDataFrame(
        [(1, 4, 1, None), (1, 4, 2, 3), (1, 4, 5, None), (1, 5, 1, 1), (1, 5, 3, 2), (1, 6, 2, 9), (1, 7, 1, None), (1, 7, 4, None)],
        "session_key bigint, driver_number bigint, event_no int, position bigint")
    found = standings.first_and_last_ranks(changes)
    assert len(shuffles(found)) == 1
    assert sorted(map(str, found.collect())) == sorted(map(str, standings.start_and_finish(timeline.rank_runs(changes)).collect()))
