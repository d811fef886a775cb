"""Published tables, partitioned by month so each month can be read or rebuilt independently."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, year

from shiftbook.functions.clock import date_literal, seconds_to_timestamp
from shiftbook.functions.hours import to_decimal_hours, seconds_above, hours
from shiftbook.functions.values import literal_array
from shiftbook.reports.totals import KEYS, MEASURES, monthly_totals
from shiftbook.shifts import (
    filter_by_months,
    with_timestamps,
    with_month,
    worked_shifts,
)
from shiftbook.sources.namespace import Target, resolve_namespace
from shiftbook.sources.scratch import materialize
from shiftbook.sources.tables import Table


def shift_details(worktimes: DataFrame) -> DataFrame:
    """Return the shift-level report detail: each stored row's start, stop, duration and overtime."""
    seconds = col("seconds")
    return with_timestamps(with_month(worktimes)).select(
        "id",
        "employee_id",
        "month_start",
        seconds_to_timestamp(col("start")).alias("start_ts"),
        seconds_to_timestamp(col("stop")).alias("stop_ts"),
        "seconds",
        hours(seconds).alias("hours"),
        hours(seconds_above(seconds)).alias("overtime_hours"),
    )


def attendance(employees: DataFrame, worktimes: DataFrame) -> DataFrame:
    """Compute absence, hours and overtime per employee for every month in which anyone worked."""
    totals = materialize(monthly_totals(worked_shifts(worktimes)))
    months = [
        row.month_start for row in totals.select("month_start").distinct().collect()
    ]
    ytd_window = Window.partitionBy("employee_id", year("month_start")).orderBy(
        "month_start"
    )
    overtime = col("overtime_microhours")
    return (
        employees.withColumn("month_start", explode(literal_array(months, "date")))
        .join(totals, KEYS, "left")
        .fillna(0, subset=MEASURES)
        .select(
            *KEYS,
            "full_name",
            "shift_count",
            (col("shift_count") == 0).alias("absent"),
            hours(col("seconds")).alias("hours"),
            to_decimal_hours(overtime).alias("overtime_hours"),
            to_decimal_hours(F.sum(overtime).over(ytd_window)).alias(
                "ytd_overtime_hours"
            ),
        )
    )


def publish_shift_details(
    worktimes: DataFrame, target: Target, month: date | None = None
) -> DataFrame:
    """Overwrite the ``shifts`` table, or only the partition containing the date ``month``."""
    if month:
        worktimes = filter_by_months(worktimes, [month.replace(day=1)])
    return _publish(shift_details(worktimes), target, "shifts", month)


def publish_attendance(
    employees: DataFrame,
    worktimes: DataFrame,
    target: Target,
    month: date | None = None,
) -> DataFrame:
    """Overwrite the ``attendance`` table, or only the partition containing the date ``month``.

    Year-to-date totals in later months are not updated until those partitions are also rebuilt.
    """
    if month:
        ytd_months = [
            date(month.year, month_number, 1)
            for month_number in range(1, month.month + 1)
        ]
        worktimes = filter_by_months(worktimes, ytd_months)
    return _publish(attendance(employees, worktimes), target, "attendance", month)


def _publish(
    df: DataFrame, target: Target, table_name: str, month: date | None
) -> DataFrame:
    table = Table(
        resolve_namespace(df.sparkSession, target), table_name, df.schema, "month_start"
    )
    if not month:
        return table.replace(df)
    month_start = month.replace(day=1)
    table.replace_partitions(
        [month_start], df.filter(col("month_start") == date_literal(month_start))
    )
    return table.read()
