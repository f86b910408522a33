"""Running aggregates and dense numbering along time, per key, without hot tasks.

A window partitioned by session alone sends each session to one task, so one
very large session would stall the job. These operators split time into
minutes instead: the rows of one minute of a key are ranked or summed
together, and the totals of the key's earlier minutes are added. The totals
are aggregated before they are shuffled, so the rows themselves move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MINUTE = "_ro_minute"
_LOCAL = "_ro_local"
_PER_MINUTE = "_ro_per_minute"
_OFFSET = "_ro_offset"


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _by_minute(df: DataFrame, time: str) -> DataFrame:
    return df.withColumn(_MINUTE, F.floor(F.unix_seconds(F.col(time)) / F.lit(60)))


def _offsets(df: DataFrame, keys: list[str], per_minute: Column, how: str) -> DataFrame:
    """What all earlier minutes of the key add up to: (keys, minute, offset), null for the first minute."""
    agg = F.sum if how == "sum" else F.max
    before = Window.partitionBy(*keys).orderBy(_MINUTE).rowsBetween(Window.unboundedPreceding, -1)  # one row per minute
    totals = df.groupBy(*keys, _MINUTE).agg(per_minute.alias(_PER_MINUTE))
    return totals.select(*keys, _MINUTE, agg(_PER_MINUTE).over(before).alias(_OFFSET))


def number_instants(df: DataFrame, key: str | list[str], time: str, out: str = "event_no", instants: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the dense ascending number (1..N) of ``time`` among the key's distinct instants.

    Rows sharing an instant share its number. Rows with a null ``time`` must be
    removed first. Repeated instants are fine, but a caller expecting many exact
    copies should de-duplicate before calling, so that copies do not share a task.
    ``instants`` may give the same instants, in any number of rows, where that is cheaper than computing ``df`` twice.
    """
    keys = _keys(key)
    local_w = Window.partitionBy(*keys, _MINUTE).orderBy(time)
    d = _by_minute(df, time).withColumn(_LOCAL, F.dense_rank().over(local_w))
    offsets = _offsets(_by_minute(df if instants is None else instants, time), keys, F.count_distinct(time), "sum")
    return (
        d.join(offsets, [*keys, _MINUTE])
        .withColumn(out, (F.coalesce(F.col(_OFFSET), F.lit(0)) + F.col(_LOCAL)).cast("int"))
        .drop(_MINUTE, _LOCAL, _OFFSET)
    )


def running_aggregate(df: DataFrame, key: str | list[str], time: str, value: str, how: str = "sum", out: str = "running") -> DataFrame:
    """Add ``out``: sum or max of ``value`` over the key's rows at or before this row's instant.

    Ties in ``time`` are included (a RANGE frame). Nulls are skipped; a sum over
    no non-null value is 0 and a max is null.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    keys = _keys(key)
    agg = F.sum if how == "sum" else F.max
    d = _by_minute(df, time)
    local_w = Window.partitionBy(*keys, _MINUTE).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = _offsets(d, keys, agg(value), how)
    d = d.withColumn(_LOCAL, agg(value).over(local_w))
    if how == "sum":
        total = F.coalesce(F.col(_OFFSET), F.lit(0)) + F.coalesce(F.col(_LOCAL), F.lit(0))
    else:
        total = F.greatest(F.col(_OFFSET), F.col(_LOCAL))
    return d.join(offsets, [*keys, _MINUTE]).withColumn(out, total).drop(_MINUTE, _LOCAL, _OFFSET)


def event_counts(numbered: DataFrame, key: str | list[str], event: str = "event_no", out: str = "events") -> DataFrame:
    """Highest event number per key (the N of 1..N)."""
    return numbered.groupBy(*_keys(key)).agg(F.max(event).alias(out))


def number_rows(df: DataFrame, key: str | list[str], time: str, tiebreak: list[str], weight: str | None = None,
                out: str = "seq") -> DataFrame:
    """Add ``out``: the running row count (1-based) within the key, ordered by ``time`` then ``tiebreak``.

    ``(time, *tiebreak)`` must order the rows strictly. With ``weight``, each row
    stands for that many identical rows and ``out`` is the number of the last of
    them, so exact copies can be collapsed before numbering and expanded after.
    """
    keys = _keys(key)
    w = F.col(weight) if weight else F.lit(1)
    d = _by_minute(df.withColumn("_ro_w", w), time)
    local_w = Window.partitionBy(*keys, _MINUTE).orderBy(time, *tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = _offsets(d, keys, F.sum("_ro_w"), "sum")
    d = d.withColumn(_LOCAL, F.sum("_ro_w").over(local_w))
    return (
        d.join(offsets, [*keys, _MINUTE])
        .withColumn(out, (F.coalesce(F.col(_OFFSET), F.lit(0)) + F.col(_LOCAL)).cast("long"))
        .drop(_MINUTE, _LOCAL, _OFFSET, "_ro_w")
    )
