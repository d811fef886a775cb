"""Parsing and formatting of source dates and times. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lpad,
    ltrim,
    nullif,
    octet_length,
    regexp_replace,
    rpad,
    rtrim,
    split,
    substring,
    trim,
    when,
)

from shiftbook.functions.clock import DAY, HOUR, MINUTE

# The delivery format is d.MM.yyyy H:mm:ss with optional fractional seconds. Extra spaces are
# allowed only after the date and before the time.
DELIVERED_DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{2}\.(?!0000)[0-9]{4} *\z"
DELIVERED_TIME_PATTERN = (
    r"\A *(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.,][0-9]+)?\z"
)

# Additional formats accepted when repairing rejected rows.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})[./]([0-9]{1,2})[./]((?!0000)[0-9]{4})\z"
SHORT_TIME_PATTERN = (
    r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:[.,][0-9]+)?)?\z"
)
END_OF_DAY = "24:00:00"


def parse_delivered_date(text: Column) -> Column:
    """Parse a d.MM.yyyy string, returning null if it is not a valid date."""
    padded = lpad(rtrim(text), 10, "0")
    day = padded.substr(1, 2)
    month = padded.substr(4, 2)
    year = padded.substr(7, 4)
    return when(
        text.rlike(DELIVERED_DATE_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def format_delivered_date(calendar_date: Column | str) -> Column:
    """Format a date as d.MM.yyyy. Unlike ``date_format``, this ignores the session time zone."""
    day, month, year = (
        extract(calendar_date).cast("string") for extract in (F.day, F.month, F.year)
    )
    return concat(day, lit("."), lpad(month, 2, "0"), lit("."), lpad(year, 4, "0"))


def parse_delivered_time(text: Column) -> Column:
    """Validate a delivered time and zero-pad its hour, leaving fractional seconds unchanged."""
    time = ltrim(text)
    padded = when(substring(time, 2, 1) == ":", concat(lit("0"), time)).otherwise(time)
    return when(text.rlike(DELIVERED_TIME_PATTERN), padded)


def to_sortable_time(time: Column) -> Column:
    """Convert :func:`parse_delivered_time` output to a string sort key with nanosecond precision."""
    truncated = time.substr(1, len("HH:mm:ss.fffffffff"))
    without_trailing_zeros = regexp_replace(truncated, r"[.,]([0-9]*?)0*\z", "$1")
    return when(_has_fraction(time), without_trailing_zeros).otherwise(time)


def to_stored_time(time: Column) -> Column:
    """Format :func:`parse_delivered_time` output as HH:mm:ss, plus six decimals unless all zero."""
    microseconds = nullif(rpad(time.substr(10, 6), 6, "0"), lit("000000"))
    normalized = concat_ws(".", time.substr(1, 8), microseconds)
    return when(_has_fraction(time), normalized).otherwise(time)


def parse_lenient_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format, or in day-first format with dots or slashes."""
    trimmed = trim(text)
    iso_date = when(trimmed.rlike(ISO_DATE_PATTERN), trimmed).when(
        trimmed.rlike(DAY_FIRST_DATE_PATTERN),
        regexp_replace(trimmed, DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
    )
    return iso_date.try_cast("date")


def parse_lenient_second_of_day(text: Column) -> Column:
    """Parse a time into seconds since midnight, allowing omitted seconds and 24:00:00."""
    trimmed = trim(text)
    parts = split(trimmed, "[:.,]")
    hour, minute, second = (get(parts, index).try_cast("int") for index in range(3))
    return when(trimmed == END_OF_DAY, DAY).when(
        trimmed.rlike(SHORT_TIME_PATTERN),
        hour * HOUR + minute * MINUTE + coalesce(second, lit(0)),
    )


def _has_fraction(time: Column) -> Column:
    return octet_length(time) > len("HH:mm:ss")
