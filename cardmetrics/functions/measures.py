"""Ratios shared by the marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` in double precision, unrounded; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def mean(total: Column, count: Column) -> Column:
    """A mean rebuilt from its sum and count; NULL when the count is 0."""
    return F.try_divide(total, count.cast("double"))
