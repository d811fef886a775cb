"""Attendance analytics: absence periods, work streaks and monthly turnover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    map_from_entries,
    sequence,
    struct,
    unix_date,
    when,
)

from shiftbook.functions.clock import to_day_number, count_weekdays_before
from shiftbook.shifts import attendance_records, with_month


def find_absence_periods(worktimes: DataFrame, min_weekdays: int = 5) -> DataFrame:
    """Find date ranges with no shift, from an employee's first shift to the dataset's last date."""
    records = attendance_records(worktimes)
    max_date = records.agg(F.max("start_date")).scalar()
    next_date = lead("start_date").over(
        Window.partitionBy("employee_id").orderBy("start_date")
    )
    weekdays = count_weekdays_before(
        to_day_number("last_date") + 1
    ) - count_weekdays_before(to_day_number("first_date"))
    return (
        records.select("employee_id", "start_date")
        .distinct()
        .withColumn("back_on", next_date)
        .withColumn("first_date", date_add("start_date", 1))
        .withColumn("last_date", coalesce(date_sub("back_on", 1), max_date))
        .select(
            "employee_id",
            "first_date",
            "last_date",
            weekdays.cast("int").alias("weekdays"),
            col("back_on").isNull().alias("ongoing"),
        )
        .filter(col("weekdays") >= min_weekdays)
    )


def find_attendance_streaks(shifts: DataFrame, min_days: int = 6) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates on which an employee starts a shift."""
    row_number = F.row_number().over(
        Window.partitionBy("employee_id").orderBy("start_date")
    )
    return (
        shifts.groupBy("employee_id", "start_date")
        .agg(count("*").alias("shift_count"), F.sum("seconds").alias("seconds"))
        .withColumn("streak", unix_date("start_date") - row_number)
        .groupBy("employee_id", "streak")
        .agg(
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            count("*").cast("int").alias("days"),
            F.sum("shift_count").alias("shift_count"),
            F.sum("seconds").alias("seconds"),
        )
        .filter(col("days") >= min_days)
        .drop("streak")
    )


def compute_monthly_turnover(worktimes: DataFrame) -> DataFrame:
    """Count employees who joined, stayed, returned or left per month, including empty months."""
    month = col("month_start")
    movement = col("move")
    active = (
        with_month(attendance_records(worktimes))
        .select("employee_id", "month_start")
        .distinct()
    )
    prev_active_month = lag(month).over(
        Window.partitionBy("employee_id").orderBy(month)
    )
    statuses = ("joined", "stayed", "returned")
    monthly_counts = (
        active.withColumn(
            "move",
            when(prev_active_month.isNull(), "joined")
            .when(add_months(prev_active_month, 1) == month, "stayed")
            .otherwise("returned"),
        )
        .groupBy(month)
        .agg(
            count("*").alias("active"),
            *(count_if(movement == status).alias(status) for status in statuses),
        )
    )
    # The aggregate has only one row per month, so the full history fits in a single map.
    history = monthly_counts.agg(
        map_from_entries(
            collect_list(struct(month, struct("active", *statuses)))
        ).alias("by"),
        sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH")).alias("months"),
    )
    current_counts = col("by")[month]
    prev_counts = col("by")[add_months(month, -1)]
    return (
        history.withColumn("month_start", explode("months"))
        .select(
            month,
            *(current_counts[name].alias(name) for name in ("active", *statuses)),
            prev_counts["active"].alias("dropped"),
        )
        .fillna(0)
        .withColumn("dropped", col("dropped") - col("stayed"))
    )
