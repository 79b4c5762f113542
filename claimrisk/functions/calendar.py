"""Calendar features of a date column.

Weekday numbering follows Spark: 1 = Sunday, 2 = Monday, ..., 7 = Saturday.
The two flags are 0, never null, for a missing date, so they can feed a
feature vector directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKEND_DAYS = (1, 7)  # Sunday and Saturday in Spark's dayofweek numbering
WINTER_MONTHS = (12, 1, 2, 3)  # December to March


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def incident_month(date_col: Column | str) -> Column:
    """Month 1..12 of the date, null for a null date."""
    return F.month(_c(date_col))


def day_of_week(date_col: Column | str) -> Column:
    """Day of the week, 1 = Sunday .. 7 = Saturday, null for a null date."""
    return F.dayofweek(_c(date_col))


def weekend_flag(date_col: Column | str, days: Sequence[int] = WEEKEND_DAYS) -> Column:
    """1 when the date falls on one of ``days`` (Saturday or Sunday), else 0."""
    return F.when(F.dayofweek(_c(date_col)).isin(*days), 1).otherwise(0).cast("int")


def winter_flag(date_col: Column | str, months: Sequence[int] = WINTER_MONTHS) -> Column:
    """1 when the month of the date is one of ``months`` (December to March), else 0."""
    return F.when(F.month(_c(date_col)).isin(*months), 1).otherwise(0).cast("int")
