"""Column-level building blocks shared by operators."""

from claimrisk.functions.calendar import day_of_week, incident_month, weekend_flag, winter_flag
from claimrisk.functions.draws import uniform
from claimrisk.functions.flags import above_flag

__all__ = [
    "above_flag",
    "day_of_week",
    "incident_month",
    "uniform",
    "weekend_flag",
    "winter_flag",
]
