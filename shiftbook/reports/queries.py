"""Reports on the stored tables in a data folder. Output tables are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from shiftbook.reports import monthly, published
from shiftbook.reports.requests import answer_requests
from shiftbook.sources.dataset import read_stored, read_table
from shiftbook.sources.scratch import scratch_folder, write_scratch


def absent_employees_report(
    spark: SparkSession, data_dir: str, month: int = 1, year: int = 2023
) -> DataFrame:
    """List the employees who started no shift in a month."""
    return monthly.absent_employees(*read_stored(spark, data_dir), month, year)


def present_employees_report(
    spark: SparkSession, data_dir: str, month: int = 1, year: int = 2023
) -> DataFrame:
    """List the employees who started a shift in a month."""
    return monthly.present_employees(*read_stored(spark, data_dir), month, year)


def work_hours_report(
    spark: SparkSession, data_dir: str, month: int = 1, year: int = 2023
) -> DataFrame:
    """Report the hours each employee worked in a month, highest first."""
    return monthly.work_hours(*read_stored(spark, data_dir), month, year)


def overtime_report(
    spark: SparkSession, data_dir: str, month: int = 1, year: int = 2023
) -> DataFrame:
    """Report each employee's monthly overtime (time beyond eight hours per shift), highest first."""
    return monthly.overtime(*read_stored(spark, data_dir), month, year)


def run_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a batch of report requests in one run and write the results partitioned by request."""
    requests = read_table(spark, data_dir, "report_requests")
    results = answer_requests(requests, *read_stored(spark, data_dir))
    return write_scratch(results, "answers", partition_by="request_id")


def shift_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every shift with its start, stop, hours and overtime."""
    worktimes = read_table(spark, data_dir, "stored_worktimes")
    return published.publish_shift_details(
        worktimes, scratch_folder(spark, "shift_durations")
    )


def monthly_attendance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill absence, hours and year-to-date overtime for all employees and months."""
    employees, worktimes = read_stored(spark, data_dir)
    return published.publish_attendance(
        employees, worktimes, scratch_folder(spark, "attendance")
    )
