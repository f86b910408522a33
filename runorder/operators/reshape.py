"""Long, array and wide forms of a timeline.

Long form (one row per series, member and event) is canonical. A member's
series as an array is built from its runs, so only the sparse runs are
gathered into one row, not one row per event. Wide form pivots members into
columns; its column list is passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runorder.operators.timeline import ENTITY, EVENT, RANK, SERIES, chunks_together, first_event, gather_runs, unrolled


def series_arrays(runs: DataFrame, series: str | list[str] = SERIES, entity: str = ENTITY, rank: str = RANK,
                  out: str = "positions") -> DataFrame:
    """(series, entity, out): ranks at events 1..N in order, nulls in place.

    ``series`` may be several columns, such as a series and the chunk of a split run.
    """
    keys = [series, entity] if isinstance(series, str) else [*series, entity]
    return gather_runs(runs, keys[:-1], entity, rank).select(*keys, unrolled(F.col("runs")).alias(out))


def zip_with_labels(arrays: DataFrame, labels: DataFrame, series: str | list[str] = SERIES, entity: str = ENTITY,
                    values: str = "positions", label_list: str = "labels") -> DataFrame:
    """Align each member's value list with its series' label list, null-padding the shorter.

    Output: (series, entity, event_no, value) with event_no the k-th label.
    """
    keys = [series] if isinstance(series, str) else series
    zipped = arrays.join(labels, keys).select(
        *keys, entity, F.inline(F.arrays_zip(F.col(label_list).alias("l"), F.col(values).alias("v")))
    )
    return zipped.select(*keys, entity, F.col("l").alias(EVENT), F.col("v").alias(RANK))


def pivot_members(dense: DataFrame, members: list, series: str = SERIES, entity: str = ENTITY,
                  rank: str = RANK, mark_present: bool = False, event: str = EVENT) -> DataFrame:
    """One row per (series, event), one column per member in ``members``.

    With ``mark_present`` each cell is a struct holding the rank, so a member
    outside a series' lineup (no row, null struct) stays apart from a known
    member with a null rank (a struct holding null).
    """
    cell = F.struct(F.col(rank).alias(rank)) if mark_present else F.col(rank)
    return dense.groupBy(series, event).pivot(entity, members).agg(F.first(cell))


def pivot_runs(runs: DataFrame, members: list, series: str = SERIES, entity: str = ENTITY, rank: str = RANK,
               mark_present: bool = False) -> DataFrame:
    """``pivot_members`` of the dense timeline that the runs stand for.

    The members' runs are pivoted chunk by chunk and become events only then, so no row per member and event is shuffled.
    """
    gathered = gather_runs(chunks_together(runs, series), [series, "chunk"], entity, rank)
    chunks = pivot_members(gathered, members, series, entity, "runs", event="chunk")
    names = chunks.columns[2:]

    def cell(run):
        return F.struct(run["r"].alias(rank)) if mark_present else run["r"]

    cells = [F.coalesce(unrolled(F.col(f"`{name}`"), cell), F.array()).alias(name) for name in names]
    return chunks.select(series, "chunk", F.posexplode(F.arrays_zip(*cells)).alias("_at", "_cells")).select(
        series, (first_event() + F.col("_at")).alias(EVENT), *[F.col("_cells")[name].alias(name) for name in names])


def unpivot_members(wide: DataFrame, series: str = SERIES, label: str = "driver", rank: str = RANK,
                    marked: bool = False) -> DataFrame:
    """Wide back to long: (series, event_no, label as text, rank); absent marked cells are dropped."""
    value_cols = [c for c in wide.columns if c not in (series, EVENT)]
    long = wide.unpivot([series, EVENT], value_cols, label, "_cell")
    if marked:
        long = long.where(F.col("_cell").isNotNull()).withColumn("_cell", F.col("_cell")[rank])
    return long.select(series, EVENT, F.col(label).cast("string"), F.col("_cell").alias(rank))
