"""Base views of the clean shift table, shared by reports, audits and models."""

from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, last_day, lit

from shiftbook.functions.clock import (
    HOUR,
    MINUTE,
    date_literal,
    date_time_to_seconds,
    trunc_to_month,
)
from shiftbook.operators.frames import evaluate_once

# All models of shift duration treat longer shifts as missed clock-outs.
MAX_PLAUSIBLE_SHIFT_SECONDS = 16 * HOUR


def with_month(worktimes: DataFrame) -> DataFrame:
    """Add ``month_start`` if missing. Each shift is attributed entirely to its start month."""
    if "month_start" in worktimes.columns:
        return worktimes
    return worktimes.withColumn("month_start", trunc_to_month("start_date"))


def with_timestamps(worktimes: DataFrame) -> DataFrame:
    """Add timestamps ``start`` and ``stop`` and the duration ``seconds``; null if unparseable."""
    return evaluate_once(
        worktimes,
        start=date_time_to_seconds(col("start_date"), col("start_time")),
        stop=date_time_to_seconds(col("stop_date"), col("stop_time")),
    ).withColumn("seconds", col("stop") - col("start"))


def attendance_records(worktimes: DataFrame) -> DataFrame:
    """Return rows with a non-null employee ID and start date, even if other fields are invalid."""
    return worktimes.filter(
        col("employee_id").isNotNull() & col("start_date").isNotNull()
    )


def worked_shifts(worktimes: DataFrame) -> DataFrame:
    """Add timestamps and keep rows with an employee ID and a valid, non-negative duration."""
    return with_timestamps(attendance_records(worktimes)).filter(col("seconds") >= 0)


def is_manual_entry() -> Column:
    """Flag shifts that start exactly on the minute, which a time clock rarely records."""
    return col("start") % MINUTE == 0


def first_of_month(month: int | None, year: int | None) -> date | None:
    """Return the first day of the month, or ``None`` if the month or year is invalid."""
    if month in range(1, 13) and year in range(MINYEAR, MAXYEAR + 1):
        return date(year, month, 1)
    return None


def filter_by_month(
    worktimes: DataFrame, month: int | None, year: int | None
) -> DataFrame:
    """Return rows that start in the given month. An invalid month or year matches no rows."""
    month_start = first_of_month(month, year)
    return filter_by_months(worktimes, [month_start] if month_start else [])


def filter_by_months(worktimes: DataFrame, month_starts: Sequence[date]) -> DataFrame:
    """Add ``month_start`` and keep the rows where it is one of ``month_starts``.

    The date range predicate is pushed down to the Parquet scan, and the month list enables
    partition pruning when the table is partitioned by month.
    """
    if not month_starts:
        return with_month(worktimes).filter(lit(False))
    months = [date_literal(month_start) for month_start in sorted(month_starts)]
    in_range = col("start_date").between(months[0], last_day(months[-1]))
    return with_month(worktimes).filter(in_range & col("month_start").isin(months))
