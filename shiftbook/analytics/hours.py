"""Hours and overtime by period. Overlapping and duplicate shifts count in full.

Every function takes the result of :func:`shiftbook.shifts.worked_shifts`. Shifts are pre-aggregated
by date, week or month before any window function runs, so each employee's window partition is
bounded by the number of calendar periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    format_string,
    least,
    lit,
    month,
    pmod,
    quarter,
    row_number,
    unix_date,
    when,
)

from shiftbook.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    from_day_number,
    period_index,
    seconds_to_timestamp,
    trunc_to_week,
)
from shiftbook.functions.hours import REGULAR_SHIFT, seconds_above
from shiftbook.functions.values import sums
from shiftbook.operators.chains import build_chained_windows
from shiftbook.operators.frames import shuffle_by
from shiftbook.operators.intervals import cut
from shiftbook.reports.totals import monthly_totals
from shiftbook.shifts import with_month

REGULAR_WEEK = 40 * HOUR
WEEKLY_LIMIT = 48 * HOUR
AVERAGING_WEEKS = 17

NIGHT_START = 22 * HOUR
NIGHT_END = 6 * HOUR
WEEKEND_START = 5 * DAY


def build_daily_timesheet(shifts: DataFrame) -> DataFrame:
    """Sum the seconds worked per employee and calendar date, splitting shifts at midnight."""
    duration = col("piece_stop") - col("piece_start")
    carryover_seconds = when(col("piece_start") > col("start"), duration).otherwise(0)
    return (
        cut(shifts, DAY, "day")
        .groupBy("employee_id", from_day_number(col("day")).alias("work_date"))
        .agg(
            count("*").alias("shift_count"),
            F.sum(duration).alias("seconds"),
            F.sum(carryover_seconds).alias("carried_seconds"),
            seconds_to_timestamp(F.min("piece_start")).alias("first_in"),
            seconds_to_timestamp(F.max("piece_stop")).alias("last_out"),
        )
    )


def compute_workforce_totals(shifts: DataFrame) -> DataFrame:
    """Roll up workforce headcount, hours and overtime by month, quarter, year and overall."""
    year = F.year("month_start")
    periods = create_map(
        *(lit("month"), format_string("%04d-%02d", year, month("month_start"))),
        *(lit("quarter"), format_string("%04d-Q%d", year, quarter("month_start"))),
        *(lit("year"), format_string("%04d", year)),
        *(lit("all"), lit("all")),
    )
    sum_exprs = sums("shift_count", "seconds", "overtime_seconds")
    return (
        monthly_totals(shifts)
        .select("*", explode(periods).alias("level", "period"))
        .groupBy("level", "period", "employee_id")
        .agg(*sum_exprs)
        .groupBy("level", "period")
        .agg(
            *sum_exprs,
            count("*").alias("employee_count"),
            count_if(col("overtime_seconds") > 0).alias("overtime_employee_count"),
        )
    )


def rank_employees_by_overtime(
    employees: DataFrame, shifts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top employees by overtime, including ties, with their share of it."""
    employee_totals = monthly_totals(shifts.filter(col("seconds") > REGULAR_SHIFT))
    monthly_overtime = employee_totals.groupBy("month_start").agg(
        F.sum("overtime_seconds").alias("whole")
    )
    # Spark pushes the rank limit down into each task, so only a month's top rows are shuffled.
    rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(desc("overtime_seconds"))
    )
    return (
        employee_totals.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(monthly_overtime, "month_start")
        .join(employees, "employee_id", "left")
        .select(
            "month_start",
            "employee_id",
            "full_name",
            "overtime_seconds",
            "place",
            (col("overtime_seconds") / col("whole")).alias("share"),
        )
    )


def overtime_three_ways(shifts: DataFrame) -> DataFrame:
    """Compute per-shift, daily (by start date) and weekly overtime for each employee and week."""
    seconds = col("seconds")
    return (
        shifts.withColumn("week_start", trunc_to_week("start_date"))
        .transform(shuffle_by, "employee_id", "week_start")
        .groupBy("employee_id", "week_start", "start_date")
        .agg(
            F.sum(seconds).alias("seconds"),
            F.sum(seconds_above(seconds)).alias("by_shift"),
        )
        .groupBy("employee_id", "week_start")
        .agg(
            F.sum(seconds).alias("seconds"),
            F.sum("by_shift").alias("shift_overtime_seconds"),
            F.sum(seconds_above(seconds)).alias("day_overtime_seconds"),
        )
        .withColumn("week_overtime_seconds", seconds_above(seconds, REGULAR_WEEK))
    )


def compute_rolling_average(
    shifts: DataFrame, weeks: int = AVERAGING_WEEKS, weekly_limit: int = WEEKLY_LIMIT
) -> DataFrame:
    """Compute rolling average hours per employee and week worked, flagging those over the limit."""
    trailing_window = (
        Window.partitionBy("employee_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    window_seconds = col("window_seconds")
    return (
        shifts.groupBy("employee_id", trunc_to_week("start_date").alias("week_start"))
        .agg(F.sum("seconds").alias("seconds"))
        .withColumn("window_seconds", F.sum("seconds").over(trailing_window))
        .withColumn("average_hours", window_seconds / weeks / HOUR)
        .withColumn("over_limit", window_seconds > weeks * weekly_limit)
    )


def compute_pay_bands(shifts: DataFrame) -> DataFrame:
    """Sum seconds per employee and start month into day/night and weekday/weekend pay bands.

    Each band's cumulative seconds have a closed-form expression, so a shift of any length needs
    only one subtraction per band and is never split.
    """
    start, stop = col("start"), col("stop")
    night = col("night")
    weekend = col("weekend")
    weekend_night = col("weekend_night")
    return (
        with_month(shifts)
        .groupBy("employee_id", "month_start")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.sum(_night_seconds_before(stop) - _night_seconds_before(start)).alias(
                "night"
            ),
            F.sum(_weekend_seconds_before(stop) - _weekend_seconds_before(start)).alias(
                "weekend"
            ),
            # Weekends are whole days, so the night formula also applies to cumulative weekend time.
            F.sum(
                _night_seconds_before(_weekend_seconds_before(stop))
                - _night_seconds_before(_weekend_seconds_before(start))
            ).alias("weekend_night"),
        )
        .select(
            "employee_id",
            "month_start",
            (col("seconds") - night - weekend + weekend_night).alias(
                "weekday_day_seconds"
            ),
            (night - weekend_night).alias("weekday_night_seconds"),
            (weekend - weekend_night).alias("weekend_day_seconds"),
            weekend_night.alias("weekend_night_seconds"),
        )
    )


def compute_working_days(shifts: DataFrame) -> DataFrame:
    """Aggregate each employee's shifts into 24-hour working days.

    A working day starts with the first shift after the previous working day ends.
    """
    shift_starts = shifts.select(
        "employee_id", col("start").alias("at"), lit(1).alias("shift_count"), "seconds"
    )
    day_number = row_number().over(
        Window.partitionBy("employee_id").orderBy("opens_at")
    )
    return build_chained_windows(
        shift_starts, "employee_id", DAY, ["shift_count", "seconds"]
    ).select(
        "employee_id",
        day_number.alias("day_no"),
        seconds_to_timestamp(col("opens_at")).alias("opens_at"),
        "shift_count",
        "seconds",
        seconds_above(col("seconds")).alias("overtime_seconds"),
    )


def _night_seconds_before(instant: Column) -> Column:
    second_of_day = pmod(instant, DAY)
    prior_days_total = period_index(instant, DAY) * (NIGHT_END + DAY - NIGHT_START)
    return (
        prior_days_total
        + least(second_of_day, lit(NIGHT_END))
        + seconds_above(second_of_day, NIGHT_START)
    )


def _weekend_seconds_before(instant: Column) -> Column:
    return period_index(instant, WEEK) * (WEEK - WEEKEND_START) + seconds_above(
        pmod(instant, WEEK), WEEKEND_START
    )
