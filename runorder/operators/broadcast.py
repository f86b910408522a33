"""Broadcast a join side only when its size is checked.

Dimension tables (meetings, sessions, rosters) are small today but nothing
bounds them. Before hinting a broadcast the side is counted up to a limit; past
the limit the join stays a shuffle join, and adaptive execution still decides
at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
