"""Dry runs of the jobs against the tables in a data directory.

Each run uses a new warehouse in scratch space and returns its output, so a load or merge can be
previewed without modifying the source data. Imports read real files, which are restored from the
archived lines.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    nvl2,
    sort_array,
    struct,
)

from shiftbook import schemas
from shiftbook.deliveries.feeds import EMPLOYEE_FEED, FEEDS, WORKTIME_FEED
from shiftbook.functions.clock import timestamp_literal
from shiftbook.operators.frames import union_with_label, union_all
from shiftbook.operators.merge import detect_changes
from shiftbook.operators.sieve import KeyFilter
from shiftbook.plans import archive, export, reconcile, recovery, staging, updates
from shiftbook.plans.trial import (
    restore_inbox,
    restore_inboxes,
    read_stored_tables,
    create_scratch_warehouse,
)
from shiftbook.reports.totals import monthly_totals, restate_totals
from shiftbook.shifts import worked_shifts
from shiftbook.sources.dataset import read_staging, read_stored, read_table
from shiftbook.sources.delimited import restore_archived_positions, restore_files
from shiftbook.sources.scratch import materialize, scratch_folder, scratch_namespace
from shiftbook.sources.tables import Table
from shiftbook.steps import run_concurrently
from shiftbook.validation.log import RECORD_KEY, get_records_with_names
from shiftbook.validation.rules import get_valid_employees, valid_worktimes


def import_employee_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Import the employee files into staging, rejecting any invalid file in full."""
    inbox = restore_inbox(spark, data_dir, EMPLOYEE_FEED)
    return staging.import_files(
        create_scratch_warehouse(spark), EMPLOYEE_FEED, inbox, strict
    )


def import_worktime_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Import the shift files into staging, rejecting any invalid file in full."""
    inbox = restore_inbox(spark, data_dir, WORKTIME_FEED)
    return staging.import_files(
        create_scratch_warehouse(spark), WORKTIME_FEED, inbox, strict
    )


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (datetime(2023, 2, 1), datetime.max, datetime.max),
) -> DataFrame:
    """Run the incremental shift import for each of ``run_times``, reading only newly arrived files."""
    lines = read_table(spark, data_dir, "worktime_lines")
    arrival_time = F.min("received_at")
    runs_missed = sum(
        (arrival_time >= timestamp_literal(time)).cast("int") for time in run_times
    )
    file_runs = materialize(
        lines.groupBy("file_id").agg((runs_missed + 1).alias("run_no"))
    )
    lines_with_run = materialize(lines.join(file_runs, "file_id"))
    inbox = scratch_folder(spark, "inbox")
    job = staging.IncrementalImport(
        create_scratch_warehouse(spark), WORKTIME_FEED, inbox
    )
    runs = []
    for run_no in range(1, len(run_times) + 1):
        restore_files(lines_with_run.filter(col("run_no") == run_no), job.inbox)
        runs.append(job.run().select(lit(run_no).alias("run_no"), "*"))
    return union_all(runs)


def record_worktime_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every line of the shift files, valid or not, with its file ID and arrival time."""
    inbox = scratch_folder(spark, "inbox")
    restore_files(read_table(spark, data_dir, "worktime_lines"), inbox, stamped=True)
    job = staging.DeliveryRecorder(
        spark, scratch_folder(spark, "record"), WORKTIME_FEED, inbox
    )
    job.run()
    return job.result()


def append_with_key_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Append the validated delivery to the stored tables, rejecting keys that already exist."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(**read_stored_tables(spark, data_dir))
    return updates.append_delivery(warehouse, *read_staging(spark, data_dir), strict)


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full delivery into the stored tables and return each record's action and log messages."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(**read_stored_tables(spark, data_dir))
    actions = updates.merge_delivery(
        warehouse, *read_staging(spark, data_dir), delivery="staged"
    )
    sorted_messages = sort_array(collect_list(struct("id", "message")))["message"]
    new_entries = warehouse.validation_errors.read().filter(col("entity").isNotNull())
    messages = new_entries.groupBy(*RECORD_KEY).agg(
        array_join(sorted_messages, "|").alias("messages")
    )
    return (
        get_records_with_names(*warehouse.clean())
        .withColumn("in_table", lit(True))
        .join(actions.join(messages, RECORD_KEY, "left"), RECORD_KEY, "full")
        .select(*RECORD_KEY, "action", "in_table", "full_name", "messages")
        .fillna({"action": "kept", "in_table": False, "messages": ""})
    )


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the validated roster into the stored employees and return each with its merge action."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(employees=read_table(spark, data_dir, "stored_employees"))
    changes = updates.merge_employees(
        warehouse, read_table(spark, data_dir, "temp_employees")
    )
    previous_name = nvl2("action", "previous.full_name", "full_name")
    return (
        warehouse.employees.read()
        .join(changes.drop("full_name"), "employee_id", "left")
        .select(
            "employee_id", "full_name", previous_name.alias("previous_name"), "action"
        )
        .fillna({"action": "kept"})
    )


def upsert_worktimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert validated new, late and corrected shifts and return every shift with its merge action."""
    warehouse, (employees, worktimes) = create_scratch_warehouse(spark), read_staging(
        spark, data_dir
    )
    stored = read_table(spark, data_dir, "stored_worktimes")
    warehouse.adopt(employees=get_valid_employees(employees), worktimes=stored)
    actions = updates.merge_worktimes(warehouse, employees, worktimes).select(
        "id", "action"
    )
    return (
        KeyFilter(actions, "id")
        .join(warehouse.worktimes.read(), "left")
        .select(*schemas.WORKTIMES.names, "action")
        .fillna({"action": "kept"})
    )


def restate_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly totals for late and corrected shifts and return the totals that changed."""
    stored = read_table(spark, data_dir, "stored_worktimes")
    employees, worktimes = read_staging(spark, data_dir)
    incoming = valid_worktimes(worktimes, get_valid_employees(employees))
    baseline_totals = monthly_totals(worked_shifts(stored))
    totals_table = Table(
        scratch_namespace(spark, "restated"),
        "totals",
        baseline_totals.schema,
        "month_start",
    )
    _, changes = run_concurrently(
        spark,
        partial(totals_table.replace, baseline_totals),
        partial(materialize, detect_changes(stored, incoming, "id")),
    )
    return restate_totals(totals_table, changes)


def archive_departed_employees(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Archive departed employees and all their shifts, and return a summary per archived employee."""
    live_warehouse = create_scratch_warehouse(spark)
    archive_warehouse = create_scratch_warehouse(spark)
    employees, worktimes = read_stored(spark, data_dir)
    live_warehouse.adopt(employees=employees, worktimes=worktimes)
    archive.archive_departed(
        live_warehouse,
        archive_warehouse,
        read_table(spark, data_dir, "temp_employees"),
        cutoff,
    )
    return archive.summarize_archive(archive_warehouse)


def export_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as files in the delivery format, and return the lines written."""
    export_dir = scratch_folder(spark, "export")
    for df, feed in zip(read_stored(spark, data_dir), FEEDS, strict=True):
        export.export_feed(df, feed, export_dir)
    lines_by_feed = {
        feed.name: export.read_exported_lines(spark, feed, export_dir) for feed in FEEDS
    }
    return union_with_label("feed", lines_by_feed)
