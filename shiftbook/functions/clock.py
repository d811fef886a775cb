"""Wall-clock arithmetic independent of the session time zone and daylight saving time (DST).

*Epoch seconds* and *day numbers* count whole seconds and days since 0001-01-01 00:00:00 (not the
Unix epoch). That date is a Monday, so hours, days and weeks all follow from integer division.
Spark's ``timestampdiff`` and ``date_trunc`` are avoided on purpose: they convert timezone-naive
values through the session time zone and give incorrect results across DST transitions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    least,
    lit,
    pmod,
    substring,
    trunc,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Time-of-day format in the clean tables: HH:mm:ss or HH:mm:ss.ffffff.
STORED_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{6})?\z"


def date_literal(value: date) -> Column:
    """Build a date literal via a string so the JVM's time zone and calendar cannot affect it."""
    return lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_day_number(calendar_date: Column | str) -> Column:
    """Convert a date to the number of days since 0001-01-01."""
    return datediff(calendar_date, date_literal(date.min)).cast("long")


def from_day_number(day_number: Column) -> Column:
    """Convert a number of days since 0001-01-01 to a date."""
    return date_add(date_literal(date.min), day_number.cast("int"))


def trunc_to_month(calendar_date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(calendar_date, "month")


def trunc_to_week(calendar_date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(calendar_date, "week")


def is_weekend(calendar_date: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(calendar_date) >= 5


def date_time_to_seconds(calendar_date: Column, time: Column) -> Column:
    """Convert a date and stored time to whole seconds since 0001-01-01; null if either is invalid."""
    hour, minute, second = (
        substring(time, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    second_of_day = hour * HOUR + minute * MINUTE + second
    return when(
        time.rlike(STORED_TIME_PATTERN),
        to_day_number(calendar_date) * DAY + second_of_day,
    )


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a ``timestamp_ntz``."""
    return timestamp_literal(datetime.min) + seconds.cast("interval second")


def timestamp_to_seconds(timestamp: Column) -> Column:
    """Convert a whole-second ``timestamp_ntz`` to seconds since 0001-01-01."""
    return (timestamp - timestamp_literal(datetime.min)).cast("long")


def period_index(offset: Column, period_length: int) -> Column:
    """Return the index of the hour, day or other fixed-length period containing an epoch offset."""
    return floor(offset / period_length)


def nearest_slot(seconds: Column, slot_seconds: int) -> Column:
    """Map epoch seconds to the nearest time-of-day slot, so 05:55 and 06:05 can share a slot."""
    return pmod(
        period_index(seconds + slot_seconds // 2, slot_seconds), DAY // slot_seconds
    )


def count_weekdays_before(day_number: Column) -> Column:
    """Count the weekdays (Monday to Friday) before ``day_number``."""
    return period_index(day_number, 7) * 5 + least(pmod(day_number, 7), lit(5))
