"""Repair and revalidate the rows rejected by a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shiftbook.functions.clock import seconds_to_timestamp
from shiftbook.operators.keys import require_no_violations
from shiftbook.operators.merge import detect_changes
from shiftbook.plans.warehouse import (
    Warehouse,
    find_foreign_key_violations,
    find_primary_key_violations,
)
from shiftbook.shifts import with_timestamps, with_month
from shiftbook.sources.scratch import materialize, scratch_scope
from shiftbook.steps import run_concurrently
from shiftbook.validation.log import (
    RECORD_KEY,
    build_error_log,
    get_records_with_names,
    records,
)
from shiftbook.validation.repair import with_repaired_names, with_repaired_times
from shiftbook.validation.rules import (
    accepted,
    check_employees,
    check_worktimes,
    is_accepted,
    get_valid_employees,
)


def recover_rejects(warehouse: Warehouse) -> None:
    """Repair staged rows that fail validation and append those that now pass.

    A shift rejected only because of its employee's name is recovered unchanged. Repaired rows never
    overwrite existing rows. Unresolved errors are written to the side table ``remaining_errors``;
    staging and the original error log are not modified. The job is idempotent: a rerun only appends
    rows that an interrupted run did not write.
    """
    warehouse.recover()
    warehouse.require_loaded()
    staged_employees, staged_worktimes = warehouse.staged()
    clean_employees, clean_worktimes = warehouse.clean()
    first_pass_employees = check_employees(staged_employees).filter(~is_accepted())
    first_pass_worktimes = check_worktimes(
        staged_worktimes, get_valid_employees(staged_employees)
    )
    with scratch_scope():
        employees = materialize(
            check_employees(with_repaired_names(first_pass_employees.drop("rules")))
        )
        employee_changes = materialize(
            detect_changes(clean_employees, accepted(employees), "employee_id")
        )
        all_employees = clean_employees.unionByName(_inserted_rows(employee_changes))

        first_pass_worktimes = materialize(
            first_pass_worktimes.filter(~is_accepted()).select("id", "rules")
        )
        rejected_worktimes = materialize(
            staged_worktimes.join(first_pass_worktimes, "id", "left_semi")
        )
        worktimes = materialize(
            check_worktimes(with_repaired_times(rejected_worktimes), all_employees)
        )
        shift_changes = materialize(
            detect_changes(clean_worktimes, with_month(accepted(worktimes)), "id")
        )
        require_no_violations(
            find_primary_key_violations(all_employees, worktimes)
            | find_foreign_key_violations(all_employees, shift_changes)
        )

        outcomes = (
            records(first_pass_employees, first_pass_worktimes, "rules")
            .toDF(*RECORD_KEY, "rules_before")
            .join(
                records(employees, worktimes, "rules").toDF(*RECORD_KEY, "rules_after"),
                RECORD_KEY,
            )
            .join(
                records(employee_changes, shift_changes, "action"), RECORD_KEY, "left"
            )
            .withColumn("recovered", coalesce(col("action") != "updated", lit(False)))
        )
        for draft in run_concurrently(
            warehouse.spark,
            lambda: warehouse.employees.draft(
                _inserted_rows(employee_changes), partitions=[]
            ),
            lambda: warehouse.worktimes.draft(
                _inserted_rows(shift_changes), partitions=[]
            ),
            lambda: warehouse.table("remaining_errors").draft(
                build_error_log(employees, worktimes)
            ),
            lambda: warehouse.table("second_pass").draft(outcomes),
        ):
            draft.publish()


def recovery_report(warehouse: Warehouse) -> DataFrame:
    """Return the latest recovery's records with their violations in both passes and clean values.

    A record is ``recovered`` only if the clean table contains the repaired row itself, rather than
    a different row with the same key.
    """
    outcomes = warehouse.table("second_pass").read()
    recovered = get_records_with_names(*warehouse.clean()).join(
        outcomes.filter("recovered"), RECORD_KEY, "semi"
    )
    return with_timestamps(outcomes.join(recovered, RECORD_KEY, "left")).select(
        *outcomes.columns,
        "full_name",
        seconds_to_timestamp(col("start")).alias("start_ts"),
        seconds_to_timestamp(col("stop")).alias("stop_ts"),
    )


def _inserted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(col("action") == "inserted").drop("previous", "action")
