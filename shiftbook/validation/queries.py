"""Validation queries for a data directory's staging tables. Output tables go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from shiftbook.shifts import with_month
from shiftbook.sources.dataset import read_staging, read_stored, read_table
from shiftbook.sources.scratch import materialize, write_scratch
from shiftbook.validation import impact, log, profile, repair, rules


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged employees that pass validation, unchanged."""
    employees = rules.get_valid_employees(read_table(spark, data_dir, "temp_employees"))
    return write_scratch(employees, "employees")


def clean_worktimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged shifts that pass validation, with typed dates and normalized times."""
    employees, worktimes = read_staging(spark, data_dir)
    valid_shifts = rules.valid_worktimes(
        worktimes, rules.get_valid_employees(employees)
    )
    return write_scratch(with_month(valid_shifts), "worktimes", "month_start").drop(
        "month_start"
    )


def validation_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numbered error log, with one message for every rule that a staged row violates."""
    staged_employees, staged_worktimes = read_staging(spark, data_dir)
    employees = rules.check_employees(staged_employees)
    worktimes = rules.check_worktimes(staged_worktimes, rules.accepted(employees))
    rejected = materialize(
        worktimes.filter(~rules.is_accepted()).drop(*rules.TIME_FIELDS)
    )
    error_log = write_scratch(
        log.build_error_log(employees, rejected), "validation_errors"
    )
    return error_log.select("id", "rule_id", "record_id", "message")


def rule_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each rule is violated, and how often it is a row's only violation."""
    return impact.summarize_rules(*read_staging(spark, data_dir))


def stored_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that no longer pass validation and would be dropped by a reload."""
    return log.find_stored_violations(*read_stored(spark, data_dir))


def hours_lost_to_rejected_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the work time excluded from reports because the employee is rejected or missing."""
    return impact.compute_lost_hours(*read_staging(spark, data_dir))


def false_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who would appear absent only because all their shifts in a month were rejected."""
    stored = read_table(spark, data_dir, "stored_worktimes")
    return impact.find_absences_from_rejects(*read_staging(spark, data_dir), stored)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: null, empty and distinct counts, maximum length and mode."""
    employees, worktimes = read_staging(spark, data_dir)
    return profile.profile_columns(
        {"temp_employees": employees, "temp_worktimes": worktimes}
    )


def datetime_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date and time formats found in the staged shifts."""
    return profile.profile_datetime_formats(
        read_table(spark, data_dir, "temp_worktimes")
    )


def repair_employee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose valid spellings for rejected names, with the number of shift rows each one blocks."""
    return repair.propose_name_repairs(*read_staging(spark, data_dir))


def repair_rejected_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrected times for shifts rejected because of common data entry errors."""
    return repair.propose_time_repairs(read_table(spark, data_dir, "temp_worktimes"))


def error_log_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text log of earlier loads into rule and record IDs, and flag open errors."""
    return log.triage_error_log(
        read_table(spark, data_dir, "stored_errors"),
        stored=log.records(*read_stored(spark, data_dir)),
        staged=log.records(*read_staging(spark, data_dir)),
    )
