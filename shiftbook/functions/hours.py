"""Conversion from seconds to exact decimal hours.

Hours have six decimal places and are truncated toward zero. They are kept as integer microhours
until the last step, so that sums stay in 64-bit integers and do not depend on row order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit

from shiftbook.functions.clock import HOUR

REGULAR_SHIFT = 8 * HOUR

_MILLION = 1_000_000


def seconds_above(seconds: Column, threshold: int = REGULAR_SHIFT) -> Column:
    """Return the seconds above ``threshold``, or 0 if there are none or the duration is null."""
    return greatest(seconds - threshold, lit(0))


def to_microhours(seconds: Column) -> Column:
    """Convert seconds to integer microhours. Full hours are split off first to avoid overflow."""
    full_hours = call_function("div", seconds, lit(HOUR))
    return full_hours * _MILLION + call_function(
        "div", seconds % HOUR * _MILLION, lit(HOUR)
    )


def to_decimal_hours(microhours: Column) -> Column:
    """Convert microhours (millionths of an hour) to ``decimal(19,6)`` hours."""
    return (microhours.cast("decimal(19,0)") * Decimal("0.000001")).cast(
        "decimal(19,6)"
    )


def hours(seconds: Column) -> Column:
    """Convert seconds to ``decimal(19,6)`` hours."""
    return to_decimal_hours(to_microhours(seconds))
