"""Labels for display: numbers as text and text back to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_label(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def as_rank(c: Column | str) -> Column:
    """Text or number to a BIGINT rank; text that is no integer becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("bigint")
