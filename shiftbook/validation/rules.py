"""Validation rules and the functions that apply them to staged rows.

Checked rows have a ``rules`` column with the comma-separated codes of the rules they violate, in
rule order. It is empty for an accepted row. Null strings are treated as empty strings.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from shiftbook.functions.clock import date_literal
from shiftbook.functions.layouts import (
    parse_delivered_date,
    parse_delivered_time,
    to_sortable_time,
    to_stored_time,
)
from shiftbook.functions.names import has_invalid_characters
from shiftbook.operators.frames import evaluate_once

EMPLOYEE = "employee"
WORKTIME = "worktime"

TIME_FIELDS = ("start_date", "start_time", "stop_date", "stop_time")


class Rule(NamedTuple):
    """A validation rule's code, the entity it applies to and its log message template."""

    code: str
    entity: str
    message: str


# Rules in the order they are logged. Log consumers depend on these exact messages.
# The first %d is the record ID and the second is the shift's employee ID.
RULES = (
    Rule("E1", EMPLOYEE, "Employee ID %d is invalid"),
    Rule("E2", EMPLOYEE, "Employee (id: %d); Employee full name is empty"),
    Rule(
        "E3",
        EMPLOYEE,
        "Employee (id: %d); Employee full name contains invalid characters",
    ),
    Rule("W1", WORKTIME, "WorkTime ID %d is invalid"),
    Rule("W2", WORKTIME, "WorkTime (id: %d); Employee ID %d is invalid"),
    Rule("W3", WORKTIME, "WorkTime (id: %d); Start date and time is invalid"),
    Rule("W4", WORKTIME, "WorkTime (id: %d); Stop date and time is invalid"),
    Rule(
        "W5",
        WORKTIME,
        "WorkTime (id: %d); Start date and time is after stop date and time",
    ),
    Rule("R1", WORKTIME, "WorkTime (id: %d); Employee ID %d does not exist"),
)


def is_accepted() -> Column:
    """Return whether a checked row has no rule violations."""
    return col("rules") == ""


def violates(*codes: str) -> Column:
    """Return whether a checked row violates any of the given rules."""
    return col("rules").rlike("|".join(codes))


def accepted(checked: DataFrame) -> DataFrame:
    """Filter to the checked rows with no violations and drop the ``rules`` column."""
    return checked.filter(is_accepted()).drop("rules")


def check_employees(staged: DataFrame) -> DataFrame:
    """Add the violated ``rules`` to staged employees, leaving the other columns unchanged."""
    name = coalesce("full_name", lit(""))
    return staged.withColumn(
        "rules",
        _concat_violation_codes(
            E1=col("employee_id") < 0, E2=name == "", E3=has_invalid_characters(name)
        ),
    )


def check_shift_rows(staged: DataFrame) -> DataFrame:
    """Add the violated row-level ``rules`` to staged shifts, without checking the roster.

    Dates and times are converted to the clean table's format, or to null if unparseable.
    """
    parsed = evaluate_once(
        staged,
        start_day=parse_delivered_date(col("start_date")),
        start_clock=parse_delivered_time(col("start_time")),
        stop_day=parse_delivered_date(col("stop_date")),
        stop_clock=parse_delivered_time(col("stop_time")),
    )
    start = (col("start_day"), col("start_clock"))
    stop = (col("stop_day"), col("stop_clock"))
    return parsed.withColumns(
        {
            "start_date": col("start_day"),
            "start_time": to_stored_time(col("start_clock")),
            "stop_date": col("stop_day"),
            "stop_time": to_stored_time(col("stop_clock")),
            "rules": _concat_violation_codes(
                W1=col("id") < 0,
                W2=col("employee_id") < 0,
                W3=_is_unparseable(*start),
                W4=_is_unparseable(*stop),
                W5=_build_datetime_sort_key(*start) > _build_datetime_sort_key(*stop),
            ),
        }
    ).select(*staged.columns, "rules")


def match_roster(checked_shifts: DataFrame, clean_employees: DataFrame) -> DataFrame:
    """Like :func:`check_roster`, but add ``is_known``: true if the employee matched, else null."""
    known_employees = clean_employees.select("employee_id", lit(True).alias("is_known"))
    rules = when(is_accepted() & col("is_known").isNull(), "R1").otherwise(col("rules"))
    return (
        checked_shifts.join(known_employees, "employee_id", "left")
        .withColumn("rules", rules)
        .select(*checked_shifts.columns, "is_known")
    )


def check_roster(checked_shifts: DataFrame, clean_employees: DataFrame) -> DataFrame:
    """Flag otherwise valid shifts with R1 if their employee is not in ``clean_employees``."""
    return match_roster(checked_shifts, clean_employees).drop("is_known")


def check_worktimes(staged: DataFrame, clean_employees: DataFrame) -> DataFrame:
    """Add all violated ``rules`` to staged shifts, both row-level and referential integrity."""
    return check_roster(check_shift_rows(staged), clean_employees)


def get_valid_employees(staged: DataFrame) -> DataFrame:
    """Return the staged employees that pass validation."""
    return accepted(check_employees(staged))


def valid_worktimes(staged: DataFrame, clean_employees: DataFrame) -> DataFrame:
    """Return the staged shifts that pass validation, in the clean table's format."""
    shifts = accepted(check_shift_rows(staged))
    return shifts.join(clean_employees, "employee_id", "left_semi").select(
        *staged.columns
    )


def _concat_violation_codes(**violations: Column) -> Column:
    return concat_ws(
        ",", *(when(condition, code) for code, condition in violations.items())
    )


def _is_unparseable(date_col: Column, time_col: Column) -> Column:
    return date_col.isNull() | time_col.isNull()


def _build_datetime_sort_key(date_col: Column, time_col: Column) -> Column:
    """Sort unparseable datetimes first, so a valid start with an invalid stop also violates W5."""
    min_key = struct(
        date_literal(date.min).alias("day"), lit("00:00:00").alias("clock")
    )
    parsed_key = struct(
        date_col.alias("day"), to_sortable_time(time_col).alias("clock")
    )
    return when(_is_unparseable(date_col, time_col), min_key).otherwise(parsed_key)
