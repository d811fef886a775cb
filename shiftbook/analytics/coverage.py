"""Shift coverage metrics per employee and across the workforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    explode,
    getbit,
    lit,
    max_by,
    sequence,
    when,
)

from shiftbook.functions.clock import (
    DAY,
    HOUR,
    from_day_number,
    period_index,
    seconds_to_timestamp,
)
from shiftbook.functions.values import bit_mask, coalesce_zero, sums
from shiftbook.operators.intervals import (
    covered_seconds,
    cut,
    find_short_gaps,
    build_timeline,
)
from shiftbook.shifts import with_month

MIN_DAILY_REST = 11 * HOUR


def net_hours(shifts: DataFrame) -> DataFrame:
    """Compute gross seconds and net seconds (overlaps merged) per employee and start month."""
    return covered_seconds(
        with_month(shifts), ["employee_id", "month_start"]
    ).withColumn("double_counted_seconds", col("gross_seconds") - col("net_seconds"))


def short_rests(shifts: DataFrame, required_rest: int = MIN_DAILY_REST) -> DataFrame:
    """Find each employee's rest periods shorter than ``required_rest``, with the next shift id."""
    gaps = find_short_gaps(
        shifts, ["employee_id"], required_rest, F.min("id").alias("next_id")
    )
    return gaps.select(
        "employee_id",
        seconds_to_timestamp(col("gap_start")).alias("rest_start"),
        seconds_to_timestamp(col("gap_end")).alias("rest_end"),
        (col("gap_end") - col("gap_start")).alias("rest_seconds"),
        "next_id",
    )


def compute_hourly_staffing(shifts: DataFrame) -> DataFrame:
    """Compute the shift count, distinct employee count and seconds worked per clock hour.

    To avoid exploding every shift into hours, the hours a shift or employee covers in a day are
    encoded as a 24-bit mask. Both are counted by mask in one pass, and only the result is exploded.
    """
    start_offset, stop_offset = (
        col(name) - col("day") * DAY for name in ("piece_start", "piece_stop")
    )
    first_hour = col("first")
    last_hour = col("last")
    hour = col("hour")
    is_employee_row = col("employee_id").isNotNull()
    seconds_before_start = when(hour == first_hour, col("before")).otherwise(0)
    seconds_after_stop = when(hour == last_hour, col("after")).otherwise(0)
    return (
        cut(shifts, DAY, "day")
        .withColumns(
            {
                "first": period_index(start_offset, HOUR),
                "last": period_index(stop_offset - 1, HOUR),
            }
        )
        .withColumns(
            {
                "before": start_offset - first_hour * HOUR,
                "after": (last_hour + 1) * HOUR - stop_offset,
            }
        )
        .withColumn("hours", bit_mask(last_hour + 1) - bit_mask(first_hour))
        .groupingSets(
            [["day", "first", "last"], ["day", "employee_id"]],
            *("day", "first", "last", "employee_id"),
        )
        .agg(
            bit_or("hours").alias("hours"),
            count("*").alias("shifts"),
            *sums("before", "after"),
        )
        .groupBy("day", "hours", "first", "last")
        .agg(
            count_if(is_employee_row).alias("employees"),
            F.sum(when(~is_employee_row, col("shifts"))).alias("shifts"),
            *sums("before", "after"),
        )
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(getbit("hours", hour) == 1)
        .groupBy(
            seconds_to_timestamp(col("day") * DAY + hour * HOUR).alias("hour_start")
        )
        .agg(
            F.sum("shifts").alias("shift_count"),
            F.sum("employees").alias("employee_count"),
            F.sum(
                col("shifts") * HOUR - seconds_before_start - seconds_after_stop
            ).alias("seconds"),
        )
    )


def daily_peaks(shifts: DataFrame) -> DataFrame:
    """Compute each date's peak concurrent shifts, when the peak began, and the midnight count."""
    active_shifts = col("running")
    second_of_day = col("at") - col("day") * DAY
    return (
        build_timeline(cut(shifts, DAY, "day"), ["day"])
        .filter(active_shifts > 0)
        .groupBy("day")
        .agg(
            F.max(active_shifts).alias("peak_shifts"),
            seconds_to_timestamp(
                max_by("at", active_shifts * DAY - second_of_day)
            ).alias("peak_at"),
            coalesce_zero(F.max(when(second_of_day == 0, active_shifts))).alias(
                "midnight_shifts"
            ),
        )
        .withColumn("day", from_day_number(col("day")))
        .withColumnRenamed("day", "work_date")
    )
