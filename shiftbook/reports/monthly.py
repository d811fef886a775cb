"""Reports for a single month.

Consumers expect Polish column names: ``Osoba`` (person), ``Godziny`` (hours) and ``Nadgodziny``
(overtime). An invalid month does not raise an error and is treated as having no shifts. Shifts are
aggregated to one row per employee before joining the employee names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from shiftbook.functions.hours import REGULAR_SHIFT, to_decimal_hours, hours
from shiftbook.reports.totals import monthly_totals
from shiftbook.shifts import filter_by_month, with_timestamps


def absent_employees(
    employees: DataFrame, worktimes: DataFrame, month: int, year: int
) -> DataFrame:
    """Return the employees who started no shift in the month."""
    return _select_report_columns(
        employees.join(
            _present_employee_ids(worktimes, month, year), "employee_id", "left_anti"
        )
    )


def present_employees(
    employees: DataFrame, worktimes: DataFrame, month: int, year: int
) -> DataFrame:
    """Return the employees who started a shift in the month, including unfinished shifts."""
    return _select_report_columns(
        employees.join(
            _present_employee_ids(worktimes, month, year), "employee_id", "left_semi"
        )
    )


def work_hours(
    employees: DataFrame, worktimes: DataFrame, month: int, year: int
) -> DataFrame:
    """Return total hours per present employee, highest first; null if no shift has a duration."""
    totals = monthly_totals(with_timestamps(filter_by_month(worktimes, month, year)))
    return _build_ranked_report(employees, totals, "Godziny", hours(col("seconds")))


def overtime(
    employees: DataFrame,
    worktimes: DataFrame,
    month: int,
    year: int,
    regular_seconds: int = REGULAR_SHIFT,
) -> DataFrame:
    """Sum each present employee's hours beyond ``regular_seconds`` per shift, highest first."""
    totals = monthly_totals(
        with_timestamps(filter_by_month(worktimes, month, year)), regular_seconds
    )
    return _build_ranked_report(
        employees, totals, "Nadgodziny", to_decimal_hours(col("overtime_microhours"))
    )


REPORTS = {"absent": absent_employees, "hours": work_hours, "overtime": overtime}


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by its metric descending, if it has one, and then by employee id."""
    return report.orderBy(*map(desc_nulls_last, report.columns[2:]), "ID")


def _present_employee_ids(worktimes: DataFrame, month: int, year: int) -> DataFrame:
    return filter_by_month(worktimes, month, year).select("employee_id").distinct()


def _select_report_columns(employees: DataFrame, *metrics: Column) -> DataFrame:
    return employees.select(
        col("employee_id").alias("ID"), col("full_name").alias("Osoba"), *metrics
    )


def _build_ranked_report(
    employees: DataFrame, totals: DataFrame, metric_name: str, metric: Column
) -> DataFrame:
    return sort_report(
        _select_report_columns(
            employees.join(totals, "employee_id"), metric.alias(metric_name)
        )
    )
