"""Exact arithmetic on measures.

Measures arrive as doubles but carry a fixed number of decimals. Summing them
as decimals makes totals independent of summation order, so the "exactly
zero" test that decides whether a sparse metric is emitted is stable across
partitionings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DecimalType


def exact(c: Column, scale: int = 2) -> Column:
    """A double measure as a decimal with ``scale`` decimals (rounded half up)."""
    return c.cast(DecimalType(24 + scale, scale))


def to_double(c: Column) -> Column:
    return c.cast("double")
