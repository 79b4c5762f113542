"""Threshold flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LITIGATION_THRESHOLD = 20000.0  # claims costing strictly more are treated as litigated


def above_flag(col: Column | str, threshold: float = LITIGATION_THRESHOLD) -> Column:
    """1 when the value is strictly above ``threshold``, 0 when at most, null when null."""
    c = F.col(col) if isinstance(col, str) else col
    return (c > F.lit(threshold)).cast("int")
