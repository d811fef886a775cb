"""Process a batch of report requests with a single scan of the shifts."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    equal_null,
    explode,
    lit,
    make_date,
    when,
)

from shiftbook.functions.hours import to_decimal_hours, hours
from shiftbook.functions.values import literal_array
from shiftbook.reports.monthly import REPORTS
from shiftbook.reports.totals import KEYS, monthly_totals
from shiftbook.shifts import filter_by_months, with_timestamps


def answer_requests(
    requests: DataFrame, employees: DataFrame, worktimes: DataFrame
) -> DataFrame:
    """Return the report rows for each request, with the report's metric in ``hours``.

    Requests for unknown reports produce no rows. Only the distinct requested months, bounded by the
    valid date range, are collected to the driver; they are then used to prune the shift scan.
    """
    report = col("report")
    month = col("report_month")
    year = col("report_year")
    is_valid_month = month.between(1, 12) & year.between(MINYEAR, MAXYEAR)
    supported_requests = requests.filter(report.isin(*REPORTS)).select(
        "request_id",
        "report",
        when(is_valid_month, make_date(year, month, lit(1))).alias("asked"),
    )
    months = [
        row.asked
        for row in supported_requests.select("asked").dropna().distinct().collect()
    ]
    totals = monthly_totals(with_timestamps(filter_by_months(worktimes, months)))
    # A null month represents all invalid months, in which every employee is absent.
    months_with_null = concat(
        literal_array(months, "date"), array(lit(None).cast("date"))
    )
    employee_months = employees.withColumn("month_start", explode(months_with_null))
    attendance = employee_months.join(totals, KEYS, "left")
    metric = when(report == "hours", hours(col("seconds"))).when(
        report == "overtime", to_decimal_hours(col("overtime_microhours"))
    )
    return (
        attendance.join(supported_requests, equal_null("month_start", "asked"))
        .filter((report == "absent") == col("shift_count").isNull())
        .select(
            "request_id",
            "report",
            col("employee_id").alias("ID"),
            col("full_name").alias("Osoba"),
            metric.alias("hours"),
        )
    )
