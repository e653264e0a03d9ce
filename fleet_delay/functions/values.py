"""Value tests and bands used by the features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_delay.schema import (
    BEARING_BANDS,
    BEARING_LOWER_EDGE,
    SPEED_BANDS,
    SPEED_TOP_BAND,
)

# Numbers: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_WHOLE = r"^([+-]?[0-9]+)(?:\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(value: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    c = _col(value)
    return c.isNotNull() & ~F.isnan(c)


def filled(value: Column | str, default: float = 0.0) -> Column:
    """A double with null and NaN replaced by ``default``."""
    c = _col(value)
    return F.when(is_present(c), c).otherwise(F.lit(default))


def finite_number(text: Column) -> Column:
    """The double that a text writes, with optional fraction and exponent; null when it is not finite."""
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def whole_number(text: Column) -> Column:
    """The whole number that a text writes, also as 3.0 or 3e2; null when it is not whole."""
    plain = F.when(text.rlike(_WHOLE), F.substring_index(text, ".", 1).try_cast("bigint"))
    number = finite_number(text)
    via_double = F.when((number == F.floor(number)) & (F.abs(number) < F.lit(2.0**53)), number.cast("bigint"))
    return F.coalesce(plain, via_double)


def speed_category(speed: Column | str) -> Column:
    """Right-closed speed band of a filled speed: at most 0 is 'stopped'."""
    c = _col(speed)
    expr = None
    for label, upper in SPEED_BANDS:
        expr = F.when(c <= upper, label) if expr is None else expr.when(c <= upper, label)
    return expr.otherwise(SPEED_TOP_BAND)


def bearing_direction(bearing: Column | str) -> Column:
    """Eight-point compass label of a filled bearing, in right-closed bands.

    Over -1 to 22.5 is N, then NE, E, SE, S, SW, W, NW in steps of 45, and over
    337.5 to 360 is N again.  At most -1 or over 360 gives null.
    """
    c = _col(bearing)
    expr = None
    for label, upper in BEARING_BANDS:
        expr = F.when(c <= upper, label) if expr is None else expr.when(c <= upper, label)
    return F.when(c > BEARING_LOWER_EDGE, expr)


def valid_yyyymmdd(text: Column | str) -> Column:
    """The ``date`` of ``YYYYMMDD`` text, or null when it is not a real date."""
    c = _col(text)
    parsed = F.try_to_timestamp(c, F.lit("yyyyMMdd"))
    return F.when(c.rlike(r"^[0-9]{8}$"), F.to_date(parsed))


def null_safe_true(condition: Column) -> Column:
    """A boolean that is false wherever ``condition`` is null."""
    return F.coalesce(condition, F.lit(False))
