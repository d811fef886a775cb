"""Audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shiftbook.audits import entries, identifiers, people
from shiftbook.operators.frames import union_with_label
from shiftbook.sources.dataset import read_shifts, read_staging, read_stored, read_table


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned shifts in stored data, in staging, and after swapping in the staged roster."""
    employees, worktimes = read_stored(spark, data_dir)
    staged_employees, staged_worktimes = read_staging(spark, data_dir)
    checks = {
        "stored": identifiers.find_orphaned_shifts(employees, worktimes),
        "staged": identifiers.find_orphaned_shifts(staged_employees, staged_worktimes),
        "roster_swap": identifiers.find_orphaned_shifts(staged_employees, worktimes),
    }
    return union_with_label("check_name", checks)


def unaccounted_shift_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of shift ids that were neither stored, staged nor logged as rejected."""
    table_names = ("stored_worktimes", "temp_worktimes", "stored_errors")
    return identifiers.find_missing_id_ranges(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def double_entered_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate shifts entered under different ids, which the reports double-count."""
    return entries.double_entries(read_shifts(spark, data_dir))


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every shift that overlaps another of the same employee."""
    return entries.overlapping(read_shifts(spark, data_dir))


def unusual_shift_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shift length outliers per employee, such as missed clock-outs."""
    return entries.unusual_lengths(read_shifts(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of shifts, stratified by month and overtime flag."""
    return entries.stratified_sample(read_shifts(spark, data_dir), sample_size, seed)


def duplicate_employee_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate employee records by fuzzy name matching."""
    return people.find_likely_duplicates(
        read_table(spark, data_dir, "stored_employees")
    )


def co_clocking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of employees who clock in and out at identical times, a sign of buddy punching."""
    return people.find_co_clocking_groups(read_shifts(spark, data_dir))
