"""Incremental appends and upserts to a warehouse's clean tables.

Cost should scale with the delivery size rather than the table size. Key lookups use range filters
for Parquet data skipping, and the last log id and row counts are read from file footers.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shiftbook.operators.frames import literal_dataframe, empty_dataframe
from shiftbook.operators.keys import find_invalid_primary_keys, require_no_violations
from shiftbook.operators.lookup import filter_by_keys
from shiftbook.operators.merge import detect_changes, draft_changes
from shiftbook.plans.load import check_delivery
from shiftbook.plans.warehouse import (
    CLEAN_TABLES,
    Warehouse,
    find_foreign_key_violations,
)
from shiftbook.shifts import with_month
from shiftbook.sources.footers import TableStats, extent_of
from shiftbook.sources.scratch import materialize, scratch_scope
from shiftbook.sources.tables import Table
from shiftbook.steps import run_concurrently
from shiftbook.validation.log import RECORD_KEY, build_error_log, records
from shiftbook.validation.rules import accepted, get_valid_employees, valid_worktimes

_ACTION_SCHEMA = (
    StructType()
    .add("entity", "string")
    .add("record_id", "long")
    .add("action", "string")
)
_APPEND_SUMMARY_SCHEMA = (
    "table_name string, rows_before bigint, appended bigint, refused bigint, "
    "rows_after bigint, max_id bigint"
)
_DELIVERY_TAG_PREFIX = "delivery "


def append_delivery(
    warehouse: Warehouse,
    staged_employees: DataFrame,
    staged_worktimes: DataFrame,
    strict: bool = False,
    delivery: str | None = None,
) -> DataFrame:
    """Validate and append a delivery, continuing the log id sequence; return per-table counts.

    Rows whose key already exists are written to the side tables ``refused_employees`` and
    ``refused_worktimes``; with ``strict`` they fail the run before anything is written. Pass a
    ``delivery`` name to make the run idempotent: tables that already committed it are skipped.
    """
    warehouse.recover()
    tag, stats_before, written_counts = (
        _delivery_tag(delivery),
        _collect_table_stats(warehouse),
        {},
    )
    if not _is_delivery_committed(warehouse, tag):
        with scratch_scope():
            validated = check_delivery(staged_employees, staged_worktimes)
            written_counts = _append(warehouse, *validated, strict, tag)
    summary_rows = [
        (
            name,
            before.rows,
            after.rows - before.rows,
            written_counts.get(f"refused_{name}", 0),
            *after,
        )
        for name, before, after in zip(
            CLEAN_TABLES, stats_before, _collect_table_stats(warehouse), strict=True
        )
    ]
    return literal_dataframe(warehouse.spark, summary_rows, _APPEND_SUMMARY_SCHEMA)


def merge_delivery(
    warehouse: Warehouse,
    staged_employees: DataFrame,
    staged_worktimes: DataFrame,
    delivery: str | None = None,
) -> DataFrame:
    """Validate a delivery, upsert both tables and log rejected rows; return each record's action.

    All validation and writes finish before anything is published. Employees are published first,
    then shifts, then the error log. Rerunning a named ``delivery`` completes an interrupted run.
    Replaying a committed one, even after later deliveries, is a no-op and returns no rows.
    """
    warehouse.recover()
    tag = _delivery_tag(delivery)
    if _is_delivery_committed(warehouse, tag):
        return empty_dataframe(warehouse.spark, _ACTION_SCHEMA)
    employees, worktimes = check_delivery(staged_employees, staged_worktimes)
    valid_shifts = with_month(accepted(worktimes))
    employee_changes, shift_changes, log_entries = run_concurrently(
        warehouse.spark,
        partial(_materialize_changes, warehouse.employees, accepted(employees)),
        partial(
            _materialize_changes,
            warehouse.worktimes,
            valid_shifts,
            is_materialized=True,
        ),
        partial(_build_new_log_entries, warehouse, employees, worktimes),
    )
    with scratch_scope():
        employee_draft, shift_draft, log_draft = run_concurrently(
            warehouse.spark,
            partial(draft_changes, warehouse.employees, employee_changes),
            partial(draft_changes, warehouse.worktimes, shift_changes),
            partial(warehouse.validation_errors.draft, log_entries, partitions=[]),
        )
        employee_draft.publish()
        shift_draft.publish()
        log_draft.publish(tag)
    rejected = log_entries.select(
        *RECORD_KEY, lit("rejected").alias("action")
    ).distinct()
    return records(employee_changes, shift_changes, "action").unionByName(rejected)


def merge_employees(warehouse: Warehouse, staged_employees: DataFrame) -> DataFrame:
    """Upsert valid employees and return each valid row with its merge action."""
    warehouse.recover()
    changes = _materialize_changes(
        warehouse.employees, get_valid_employees(staged_employees)
    )
    require_no_violations(
        {
            "repeated incoming employee ids": find_invalid_primary_keys(
                changes, "employee_id"
            )
        }
    )
    with scratch_scope():
        draft_changes(warehouse.employees, changes).publish()
    return changes


def merge_worktimes(
    warehouse: Warehouse, staged_employees: DataFrame, staged_worktimes: DataFrame
) -> DataFrame:
    """Upsert valid shifts, replacing changed rows in full; return each with its merge action.

    This is the shift half of :func:`merge_delivery`, without error logging. Merge employees first:
    if a shift references an employee that is not stored, it fails before anything is written.
    """
    warehouse.recover()
    incoming = valid_worktimes(staged_worktimes, get_valid_employees(staged_employees))
    changes = _materialize_changes(warehouse.worktimes, with_month(incoming))
    primary_key_violations = {
        "repeated incoming shift ids": find_invalid_primary_keys(changes, "id")
    }
    require_no_violations(
        primary_key_violations
        | find_foreign_key_violations(warehouse.employees.read(), changes)
    )
    with scratch_scope():
        draft_changes(warehouse.worktimes, changes).publish()
    return changes


def _append(
    warehouse: Warehouse,
    employees: DataFrame,
    worktimes: DataFrame,
    strict: bool,
    tag: str | None,
) -> dict[str, int]:
    """Append validated rows to tables yet to commit ``tag``; return rows written per table."""
    incoming_by_table = {
        "employees": accepted(employees),
        "worktimes": with_month(accepted(worktimes)),
    }

    def is_pending(name: str) -> bool:
        return tag is None or warehouse.table(name).tag() != tag

    def find_key_conflicts(table: Table) -> DataFrame:
        incoming = incoming_by_table[table.name]
        existing_keys = filter_by_keys(
            table.read().select(table.key), incoming, table.key
        )
        return materialize(incoming.join(existing_keys, table.key, "left_semi"))

    pending_tables = [
        warehouse.table(name) for name in incoming_by_table if is_pending(name)
    ]
    *conflict_dfs, log_entries = run_concurrently(
        warehouse.spark,
        *(partial(find_key_conflicts, table) for table in pending_tables),
        partial(_build_new_log_entries, warehouse, employees, worktimes),
    )
    rows_to_append, violations = {}, {}
    for table, conflict_df in zip(pending_tables, conflict_dfs, strict=True):
        rows_to_append[f"refused_{table.name}"] = violations[
            f"keys already in {table.name}"
        ] = conflict_df
        rows_to_append[table.name] = incoming_by_table[table.name].join(
            conflict_df, table.key, "left_anti"
        )
    rows_to_append["validation_errors"] = log_entries
    if strict and violations:
        require_no_violations(violations)

    writes = (
        partial(warehouse.table(name).draft, df, partitions=[])
        for name, df in rows_to_append.items()
        if is_pending(name)
    )
    drafts = run_concurrently(warehouse.spark, *writes)
    for draft in drafts:
        draft.publish(tag)
    return {draft.table.name: draft.metrics["rows"] for draft in drafts}


def _materialize_changes(
    table: Table, incoming: DataFrame, is_materialized: bool = False
) -> DataFrame:
    return materialize(
        detect_changes(table.read(), incoming, table.key, is_materialized)
    )


def _build_new_log_entries(
    warehouse: Warehouse, employees: DataFrame, worktimes: DataFrame
) -> DataFrame:
    last_id = extent_of(warehouse.validation_errors).last_key
    return build_error_log(employees, worktimes, first_id=(last_id or 0) + 1)


def _collect_table_stats(warehouse: Warehouse) -> list[TableStats]:
    tables = map(warehouse.table, CLEAN_TABLES)
    return run_concurrently(
        warehouse.spark, *(partial(extent_of, table) for table in tables)
    )


def _delivery_tag(delivery: str | None) -> str | None:
    return None if delivery is None else _DELIVERY_TAG_PREFIX + delivery


def _is_delivery_committed(warehouse: Warehouse, tag: str | None) -> bool:
    """Return whether a delivery has published the error log, which is its final step.

    The log's tag identifies the latest committed delivery. This check also records that tag in a
    ledger, before the next delivery can overwrite it.
    """
    ledger = warehouse.table("deliveries")
    latest_tag = warehouse.validation_errors.tag() or ""
    if latest_tag.startswith(_DELIVERY_TAG_PREFIX):
        ledger.append(
            warehouse.spark.range(1).select(lit(latest_tag).alias("tag")), latest_tag
        )
    return ledger.exists() and not ledger.read().filter(col("tag") == tag).isEmpty()
