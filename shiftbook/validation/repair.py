"""Propose corrections for rejected rows without modifying any table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, right, struct, when

from shiftbook.functions.clock import DAY, HOUR, to_day_number, seconds_to_timestamp
from shiftbook.functions.layouts import (
    parse_lenient_date,
    parse_lenient_second_of_day,
    format_delivered_date,
)
from shiftbook.functions.names import replace_non_letters
from shiftbook.functions.values import coalesce_zero
from shiftbook.operators.frames import evaluate_once
from shiftbook.validation.rules import (
    TIME_FIELDS,
    check_employees,
    check_shift_rows,
    violates,
)

MAX_REPAIRED_SHIFT_SECONDS = 14 * HOUR


def propose_name_repairs(
    staged_employees: DataFrame, staged_worktimes: DataFrame
) -> DataFrame:
    """Propose a fix for each name with invalid characters, and count the shift rows it blocks."""
    rejected = check_employees(staged_employees).filter(col("rules") == "E3")
    shift_counts = staged_worktimes.groupBy("employee_id").count()
    return (
        rejected.withColumn("letters", replace_non_letters(col("full_name")))
        .join(shift_counts, "employee_id", "left")
        .select(
            "employee_id",
            "full_name",
            nullif("letters", lit("")).alias("proposed_name"),
            coalesce_zero("count").alias("blocked_rows"),
        )
    )


def propose_time_repairs(
    staged_worktimes: DataFrame, max_seconds: int = MAX_REPAIRED_SHIFT_SECONDS
) -> DataFrame:
    """Leniently reparse shifts whose times are unparseable or out of order.

    A stop before the start on the same date is treated as an overnight shift whose stop date was
    not advanced. Shifts without a duration from 0 to ``max_seconds`` are left for manual review.
    """
    rejected = check_shift_rows(
        staged_worktimes.withColumn("written", struct(*TIME_FIELDS))
    ).filter(violates("W3", "W4", "W5"))
    parsed = evaluate_once(
        rejected,
        start_day=to_day_number(parse_lenient_date(col("written.start_date"))),
        start_second=parse_lenient_second_of_day(col("written.start_time")),
        stop_day=to_day_number(parse_lenient_date(col("written.stop_date"))),
        stop_second=parse_lenient_second_of_day(col("written.stop_time")),
    )
    start = col("start_day") * DAY + col("start_second")
    unadjusted_stop = col("stop_day") * DAY + col("stop_second")
    is_overnight = (col("start_day") == col("stop_day")) & (unadjusted_stop < start)
    stop = unadjusted_stop + when(is_overnight, DAY).otherwise(0)
    is_repaired = coalesce((stop - start).between(0, max_seconds), lit(False))
    return parsed.select(
        "id",
        "employee_id",
        is_repaired.alias("repaired"),
        when(is_repaired, seconds_to_timestamp(start)).alias("start_ts"),
        when(is_repaired, seconds_to_timestamp(stop)).alias("stop_ts"),
    )


def with_repaired_names(staged_employees: DataFrame) -> DataFrame:
    """Return the staged employees with proposed name repairs applied where available."""
    proposed_name = when(
        col("rules") == "E3", replace_non_letters(coalesce("full_name", lit("")))
    )
    return (
        check_employees(staged_employees)
        .withColumn("letters", proposed_name)
        .withColumn("full_name", coalesce(nullif("letters", lit("")), "full_name"))
        .select(*staged_employees.columns)
    )


def with_repaired_times(staged_worktimes: DataFrame) -> DataFrame:
    """Return the staged shifts with proposed start and stop repairs applied where available."""
    proposals = (
        propose_time_repairs(staged_worktimes).filter("repaired").drop("employee_id")
    )
    repaired_fields = {}
    for prefix in ("start", "stop"):
        timestamp = col(f"{prefix}_ts")
        repaired_fields[f"{prefix}_date"] = format_delivered_date(
            timestamp.cast("date")
        )
        repaired_fields[f"{prefix}_time"] = right(
            timestamp.cast("string"), lit(len("HH:mm:ss"))
        )
    return (
        staged_worktimes.join(proposals, "id", "left")
        .withColumns(
            {name: coalesce(value, name) for name, value in repaired_fields.items()}
        )
        .select(*staged_worktimes.columns)
    )
