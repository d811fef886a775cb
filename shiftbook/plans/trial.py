"""Temporary warehouses and inboxes for trial runs on archived data."""

from pyspark.sql import DataFrame, SparkSession

from shiftbook.deliveries.feeds import FEEDS, Feed
from shiftbook.operators.frames import union_with_label
from shiftbook.plans.warehouse import Warehouse
from shiftbook.sources.dataset import read_archive, read_stored, read_table
from shiftbook.sources.delimited import COMPLETION_MARKER, restore_files
from shiftbook.sources.locations import Location
from shiftbook.sources.scratch import scratch_folder


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in a new scratch folder."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the stored tables in ``data_dir``, keyed by warehouse table name."""
    employees, worktimes = read_stored(spark, data_dir)
    errors = read_table(spark, data_dir, "stored_errors")
    return {"employees": employees, "worktimes": worktimes, "validation_errors": errors}


def restore_inbox(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Restore all of a feed's archived files to a scratch folder and return its path."""
    inbox = scratch_folder(spark, "inbox")
    restore_files(read_table(spark, data_dir, feed.lines_table), inbox)
    return inbox


def restore_inboxes(spark: SparkSession, data_dir: str) -> list[str]:
    """Restore the employee and shift inboxes and return their paths."""
    return write_scratch_inboxes(*read_archive(spark, data_dir))


def write_scratch_inboxes(
    employee_lines: DataFrame, worktime_lines: DataFrame
) -> list[str]:
    """Write the lines as files to two scratch inboxes in a single job and return both paths."""
    spark = employee_lines.sparkSession
    feed_names = [feed.name for feed in FEEDS]
    folder = Location(spark, scratch_folder(spark, "inboxes"))
    lines = union_with_label(
        "feed", dict(zip(feed_names, (employee_lines, worktime_lines), strict=True))
    )
    restore_files(lines, folder.path, folders=["feed"])
    inboxes = [folder / f"feed={name}" for name in feed_names]
    for inbox in inboxes:
        (inbox / COMPLETION_MARKER).touch()
    return [inbox.path for inbox in inboxes]
