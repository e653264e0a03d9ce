"""Column expressions built from Spark's built-in functions.

Every helper returns a ``Column``; none is a Python UDF, so the expressions
stay inside whole-stage code generation.
"""

from fleet_delay.functions.clocks import clock_seconds
from fleet_delay.functions.timestamps import (
    date_midnight,
    local_wall_clock,
    seconds_of_day,
)
from fleet_delay.functions.values import (
    bearing_direction,
    is_present,
    speed_category,
    valid_yyyymmdd,
)

__all__ = [
    "bearing_direction",
    "clock_seconds",
    "date_midnight",
    "is_present",
    "local_wall_clock",
    "seconds_of_day",
    "speed_category",
    "valid_yyyymmdd",
]
