"""Entry points that backfill each streaming job from a data directory, using scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from shiftbook.sources.dataset import read_archive, read_staging, read_table
from shiftbook.sources.delimited import restore_archived_positions, restore_files
from shiftbook.sources.scratch import scratch_folder
from shiftbook.streaming.announcements import PendingShiftBuffer
from shiftbook.streaming.backfill import backfill
from shiftbook.streaming.duty import DutySessions, OvertimeAlerts
from shiftbook.streaming.lines import (
    FileLanding,
    ShiftDeduplicator,
    LatestShifts,
    RejectionRateMonitor,
)
from shiftbook.streaming.staged import RunningTotals, ShiftValidation


def stream_import_worktime_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest shift files as they arrive, emitting valid lines and quarantining malformed ones."""
    job = FileLanding(spark, scratch_folder(spark, "landing"))
    lines = read_table(spark, data_dir, "worktime_lines")
    return restore_archived_positions(
        backfill(job, lines, arrival="file_id", deliver=restore_files), lines
    )


def stream_upsert_latest_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each shift as resends and corrections arrive."""
    job = LatestShifts(spark, scratch_folder(spark, "latest"))
    return backfill(
        job, read_table(spark, data_dir, "worktime_lines"), arrival="file_id"
    )


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate delivered shift records, regardless of how often or how late they are resent."""
    job = ShiftDeduplicator(spark, scratch_folder(spark, "sightings"))
    return backfill(
        job, read_table(spark, data_dir, "worktime_lines"), arrival="file_id"
    )


def stream_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the rejection rate of shift lines over a one-week sliding window on arrival time."""
    job = RejectionRateMonitor(spark, scratch_folder(spark, "rejections"))
    return backfill(
        job, read_table(spark, data_dir, "worktime_lines"), arrival="file_id"
    )


def stream_await_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer shifts for up to fourteen days if their employee record has not arrived yet."""
    job = PendingShiftBuffer(spark, scratch_folder(spark, "waiting"))
    return backfill(job, *read_archive(spark, data_dir), arrival="file_id")


def stream_validate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of shifts, writing to a clean table and an error log."""
    employees, worktimes = read_staging(spark, data_dir)
    job = ShiftValidation(spark, scratch_folder(spark, "validation"), employees)
    return backfill(job, worktimes, arrival="id")


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly hours and overtime totals from a stream of shifts."""
    employees, worktimes = read_staging(spark, data_dir)
    job = RunningTotals(spark, scratch_folder(spark, "totals"), employees)
    return backfill(job, worktimes, arrival="id")


def stream_duty_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge split and overlapping shifts into continuous duty sessions as they arrive."""
    job = DutySessions(spark, scratch_folder(spark, "sessions"))
    return backfill(job, read_table(spark, data_dir, "stored_worktimes"), arrival="id")


def stream_overtime_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an employee's overtime exceeds 150 hours in a calendar year."""
    job = OvertimeAlerts(spark, scratch_folder(spark, "alerts"))
    return backfill(job, read_table(spark, data_dir, "stored_worktimes"), arrival="id")
