"""Analytics queries over the stored shifts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shiftbook.analytics import attendance, coverage, hours, sketches
from shiftbook.sources.dataset import read_shifts, read_table


def daily_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily timesheets, splitting shifts at midnight."""
    return hours.build_daily_timesheet(read_shifts(spark, data_dir))


def hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, hours and overtime by month, quarter, year and overall."""
    return hours.compute_workforce_totals(read_shifts(spark, data_dir))


def top_overtime_per_month(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each month's top employees by overtime, with their share of the monthly total."""
    employees = read_table(spark, data_dir, "stored_employees")
    return hours.rank_employees_by_overtime(
        employees, read_shifts(spark, data_dir), top_n
    )


def overtime_by_shift_day_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overtime per shift with daily and weekly overtime."""
    return hours.overtime_three_ways(read_shifts(spark, data_dir))


def rolling_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the 17-week rolling average of weekly hours against a 48-hour limit."""
    return hours.compute_rolling_average(read_shifts(spark, data_dir))


def night_and_weekend_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly working time into day, night and weekend bands for pay supplements."""
    return hours.compute_pay_bands(read_shifts(spark, data_dir))


def working_day_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overtime for each employee's 24-hour working days."""
    return hours.compute_working_days(read_shifts(spark, data_dir))


def absence_spells(
    spark: SparkSession, data_dir: str, min_weekdays: int = 5
) -> DataFrame:
    """Find absences lasting at least ``min_weekdays`` weekdays."""
    return attendance.find_absence_periods(
        read_table(spark, data_dir, "stored_worktimes"), min_weekdays
    )


def work_streaks(spark: SparkSession, data_dir: str, min_days: int = 6) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days worked."""
    return attendance.find_attendance_streaks(read_shifts(spark, data_dir), min_days)


def workforce_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees who stayed, joined, returned or left each month."""
    return attendance.compute_monthly_turnover(
        read_table(spark, data_dir, "stored_worktimes")
    )


def net_hours_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly hours with overlapping shifts merged."""
    return coverage.net_hours(read_shifts(spark, data_dir))


def short_rest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps of under eleven hours between an employee's shifts."""
    return coverage.short_rests(read_shifts(spark, data_dir))


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-duty headcount and time worked per clock hour."""
    return coverage.compute_hourly_staffing(read_shifts(spark, data_dir))


def daily_peak_on_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent shifts and when it was reached."""
    return coverage.daily_peaks(read_shifts(spark, data_dir))


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many employees worked on each day and in the trailing 7 and 30 days."""
    return sketches.estimate_active_employees(
        read_table(spark, data_dir, "stored_worktimes")
    )


def approx_shift_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of shift length, per month and overall."""
    return sketches.estimate_shift_length_percentiles(read_shifts(spark, data_dir))


def approx_heavy_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared badges: employee ids with a disproportionate share of a month's rows."""
    return sketches.find_heavy_hitter_badges(
        read_table(spark, data_dir, "stored_worktimes")
    )
