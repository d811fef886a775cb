"""Move departed employees and all their shifts from the live tables to an archive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shiftbook.functions.clock import date_literal
from shiftbook.plans.warehouse import Warehouse
from shiftbook.sources.scratch import materialize, scratch_scope
from shiftbook.sources.tables import Table


def archive_departed(
    live: Warehouse, archive: Warehouse, roster: DataFrame, cutoff: date
) -> None:
    """Archive employees who are not on the roster and started no shift on or after ``cutoff``.

    Both archive tables are written before any live rows are deleted, and shifts are deleted before
    their employee. An interrupted run therefore loses no rows and leaves no orphaned shifts, and
    rerunning it completes the move.
    """
    live.recover()
    archive.recover()
    employees, worktimes = live.clean()
    recent_shifts = worktimes.filter(
        (col("month_start") >= date_literal(cutoff.replace(day=1)))
        & (col("start_date") >= date_literal(cutoff))
    )
    active_ids = (
        roster.select("employee_id")
        .union(recent_shifts.select("employee_id"))
        .distinct()
    )
    with scratch_scope():
        departed = materialize(employees.join(active_ids, "employee_id", "left_anti"))
        departed_shifts = materialize(
            worktimes.join(departed, "employee_id", "left_semi").select(
                *worktimes.columns
            )
        )
        _append_missing_rows(archive.employees, departed)
        _append_missing_rows(archive.worktimes, departed_shifts)
        if departed.isEmpty():
            return
        months = live.worktimes.partitions_of(departed_shifts)
        remaining = live.worktimes.read(months).join(
            departed, "employee_id", "left_anti"
        )
        live.worktimes.replace_partitions(months, remaining.select(*worktimes.columns))
        live.employees.replace(employees.join(departed, "employee_id", "left_anti"))


def summarize_archive(archive: Warehouse) -> DataFrame:
    """Return each archived employee with their archived row count and latest shift start date."""
    shift_stats = (
        archive.worktimes.read()
        .groupBy("employee_id")
        .agg(
            count("*").alias("archived_rows"),
            F.max("start_date").alias("last_start_date"),
        )
    )
    return (
        archive.employees.read()
        .join(shift_stats, "employee_id", "left")
        .fillna({"archived_rows": 0})
    )


def _append_missing_rows(table: Table, df: DataFrame) -> None:
    table.append(df.subtract(table.read()) if table.exists() else df)
