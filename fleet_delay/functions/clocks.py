"""Timetable clocks: ``HH:MM:SS`` text whose hour may pass 23."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the colon-separated parts of a clock: hours, minutes, seconds.
CLOCK_PART_WEIGHTS = (3600, 60, 1)


def clock_seconds(clock: Column | str) -> Column:
    """Seconds after midnight of a timetable clock, as ``bigint``.

    ``25:10:00`` is 90600, ``7:05:00`` is 25500 and ``08:30`` is 30600.  The
    result is null when the text is null, has no colon (``0705``), has more
    parts than hours, minutes and seconds, or has a part that is not a whole
    number.
    """
    c = F.col(clock) if isinstance(clock, str) else clock
    parts = F.split(c, ":")
    n = F.size(parts)
    total = F.lit(0).cast("bigint")
    for i, weight in enumerate(CLOCK_PART_WEIGHTS):
        part = F.get(parts, i).try_cast("bigint")
        # Absent trailing parts weigh nothing; a present part must parse.
        total = total + F.when(n > i, part * weight).otherwise(F.lit(0))
    readable = c.contains(":") & (n <= len(CLOCK_PART_WEIGHTS))
    return F.when(readable, total).cast("bigint")
