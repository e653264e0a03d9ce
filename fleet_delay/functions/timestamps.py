"""Local wall-clock time from epoch seconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_delay.schema import DEFAULT_TZ


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def utc_wall_clock(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as the UTC wall clock, a ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(epoch_seconds), _epoch_ntz())


def local_wall_clock(epoch_seconds: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds (UTC) as the wall clock of ``tz`` with the zone dropped.

    Daylight saving is honoured: in US/Eastern 1772953199 is
    2026-03-08 01:59:59 and 1772953200 is 2026-03-08 03:00:00.  The arithmetic
    runs on ``timestamp_ntz`` values, so the session time zone plays no part.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(epoch_seconds))


def seconds_of_day(wall_clock: Column | str) -> Column:
    """Seconds after local midnight of a wall clock, 0 to 86399, as ``int``."""
    c = _col(wall_clock)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def date_midnight(wall_clock_or_date: Column | str) -> Column:
    """Midnight of the calendar date of a wall clock, as ``timestamp_ntz``."""
    return F.to_date(_col(wall_clock_or_date)).cast("timestamp_ntz")


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Wall-clock ``ts`` plus a whole number of seconds."""
    return F.timestamp_add("SECOND", seconds, ts)


def add_minutes_exact(ts: Column, minutes: Column) -> Column:
    """Wall-clock ``ts`` plus fractional minutes, to the microsecond."""
    micros = F.round(minutes * F.lit(60_000_000.0)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, ts)
