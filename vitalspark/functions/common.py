"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, to: str) -> Column:
    """Lenient cast: NULL instead of an error when the value does not convert (ANSI-safe)."""
    return col(c).try_cast(to)
