"""The dense timeline on a recorded race and on hand-made edge cases."""
import datetime
import random

from pyspark.sql import functions as F

from runorder.operators import timeline
from runorder.operators.ordered import number_instants

START = datetime.datetime(2023, 4, 2, 5, 0, 0)


def race_rows(cars=20, events=120, seed=3):
    """A made-up race: at every event neighbours in the running order change places; now and then a car falls far back."""
    rng = random.Random(seed)
    order = rng.sample(range(1, 99), cars)
    rows = [(1, car, rank, START, rank) for rank, car in enumerate(order, 1)]
    for event in range(1, events):
        before = list(order)
        at = rng.randrange(cars - 1)
        order.insert(rng.randrange(at + 1, cars) if event % 9 == 0 else at + 1, order.pop(at))
        changed = [(car, rank) for rank, car in enumerate(order, 1) if before[rank - 1] != car]
        rows += [(1, car, rank, START + datetime.timedelta(seconds=event), len(rows) + i) for i, (car, rank) in enumerate(changed)]
    return rows


def ranks_by_loop(rows):
    """(car, event) -> rank, by replaying the changes instant by instant."""
    ranks, out = {}, {}
    for event, instant in enumerate(sorted({r[3] for r in rows}), 1):
        ranks.update({car: rank for _, car, rank, date, _ in rows if date == instant})
        out.update({(car, event): rank for car, rank in ranks.items()})
    return out


SCHEMA = "session_key bigint, driver_number bigint, position bigint, date timestamp, ingest_seq bigint"


def dense_of(spark, rows, partitions=4):
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return timeline.dense_timeline(timeline.numbered_changes(df))


def test_timeline_replays_a_race(spark):
    rows = race_rows()
    dense = {(r.driver_number, r.event_no): r.position for r in dense_of(spark, rows).collect()}
    assert len(dense) == 20 * 120
    assert dense == ranks_by_loop(rows)


def test_result_does_not_depend_on_partitioning(spark):
    rows = race_rows()
    a = sorted(dense_of(spark, rows, 1).collect())
    b = sorted(dense_of(spark, list(reversed(rows)), 7).collect())
    assert a == b


def ts(text):
    return datetime.datetime.fromisoformat(text).astimezone(datetime.timezone.utc).replace(tzinfo=None)


# Edge cases: tie at one instant, a late arrival, two reports of one car at one
# instant, the same instant written in another offset, a null rank, and a
# session with a single event.
EDGE = [
    (1, 1, 1, "2023-04-02T05:00:00+00:00", 0),
    (1, 44, 2, "2023-04-02T05:00:00+00:00", 1),
    (1, 16, 3, "2023-04-02T05:00:00+00:00", 2),
    (1, 44, 1, "2023-04-02T05:00:00.500000+00:00", 3),
    (1, 1, 2, "2023-04-02T05:00:00.500000+00:00", 4),
    (1, 99, 4, "2023-04-02T05:01:00+00:00", 5),
    (1, 16, 2, "2023-04-02T05:02:00+00:00", 6),
    (1, 16, 1, "2023-04-02T05:02:00+00:00", 7),
    (1, 1, 3, "2023-04-02T07:02:00+02:00", 8),
    (1, 44, None, "2023-04-02T05:03:00+00:00", 9),
    (2, 1, 1, "2023-04-02T05:00:00+00:00", 0),
]


def test_edge_cases(spark):
    rows = [(s, d, p, ts(t), i) for s, d, p, t, i in EDGE]
    dense = dense_of(spark, rows)
    series = {}
    for r in dense.orderBy("event_no").collect():
        series.setdefault((r.session_key, r.driver_number), []).append(r.position)
    assert series == {
        (1, 1): [1, 2, 2, 3, 3],
        (1, 16): [3, 3, 3, 2, 2],
        (1, 44): [2, 1, 1, 1, 1],
        (2, 1): [1],
    }


def test_null_first_rank_and_duplicate_lineup(spark):
    rows = [
        (5, 7, None, ts("2023-01-01T00:00:00+00:00"), 0),
        (5, 8, 1, ts("2023-01-01T00:00:00+00:00"), 1),
        (5, 8, 1, ts("2023-01-01T00:00:00+00:00"), 1),
        (5, 8, 3, ts("2023-01-01T00:00:00+00:00"), 2),
        (5, 7, 2, ts("2023-01-01T00:00:02+00:00"), 3),
        (5, 9, None, ts("2023-01-01T00:00:03+00:00"), 4),
        (5, 9, 1, None, 5),
    ]
    dense = dense_of(spark, rows)
    got = sorted((r.driver_number, r.event_no, r.position) for r in dense.collect())
    assert got == [(7, 1, None), (7, 2, 2), (7, 3, 2), (8, 1, 1), (8, 2, 1), (8, 3, 1)]


def test_empty_input_gives_empty_typed_result(spark):
    dense = dense_of(spark, [])
    assert dense.count() == 0
    assert dense.columns == ["session_key", "driver_number", "event_no", "position"]


def test_numbering_of_a_long_hot_session(spark):
    # One session over three days with several instants in some seconds, next
    # to small sessions: numbers must run 1..N across second and hour bounds.
    base = spark.range(0, 40_000).select(
        F.when(F.col("id") % 10 == 0, F.lit(2)).otherwise(F.lit(1)).cast("long").alias("session_key"),
        F.timestamp_micros(F.lit(1_700_000_000_000_000) + (F.col("id") * 7_919_000_003) % 259_200_000_000).alias("date"),
    )
    got = number_instants(base.distinct(), "session_key", "date", "event_no")
    from pyspark.sql import Window
    expected = base.distinct().withColumn(
        "event_no", F.dense_rank().over(Window.partitionBy("session_key").orderBy("date")).cast("int")
    )
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0
