"""Streaming jobs that validate staged shifts against a static employee roster."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shiftbook import schemas
from shiftbook.functions.clock import seconds_to_timestamp
from shiftbook.functions.hours import to_decimal_hours, hours
from shiftbook.reports.totals import KEYS, MEASURES, add_to_totals, monthly_totals
from shiftbook.shifts import with_timestamps, with_month, worked_shifts
from shiftbook.sources.namespace import Target
from shiftbook.sources.scratch import cached, materialize
from shiftbook.steps import run_concurrently
from shiftbook.streaming.job import StreamJob
from shiftbook.validation.log import violations, with_messages
from shiftbook.validation.rules import (
    accepted,
    check_shift_rows,
    check_worktimes,
    get_valid_employees,
)


class RosterJob(StreamJob):
    """Base class for jobs that accept shifts only from staged employees who pass validation."""

    inputs = (schemas.STAGED_WORKTIMES,)

    def __init__(
        self, spark: SparkSession, target: Target, staged_employees: DataFrame
    ):
        super().__init__(spark, target)
        self.employees = get_valid_employees(staged_employees)


class ShiftValidation(RosterJob):
    """Append valid shifts to a clean table and rule violations to an error log."""

    def __init__(
        self, spark: SparkSession, target: Target, staged_employees: DataFrame
    ):
        super().__init__(spark, target, staged_employees)
        self.clean = self.table(
            "clean", schemas.WORKTIMES_BY_MONTH, partition_by="month_start"
        )
        self.log = self.table(
            "log", "id bigint, employee_id bigint, rule_id string, message string"
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        with cached(check_worktimes(batch, self.employees)) as checked:
            messages = with_messages(
                violations(checked.select("id", "employee_id", "rules")), "id"
            )
            run_concurrently(
                self.spark,
                partial(self.clean.append, with_month(accepted(checked)), tag),
                partial(self.log.append, messages, tag),
            )

    def result(self) -> DataFrame:
        """Return one row per valid shift or violation; ``outcome`` is ``clean`` or the rule ID."""
        valid_shifts = with_timestamps(self.clean.read()).select(
            "id",
            lit("clean").alias("outcome"),
            "employee_id",
            seconds_to_timestamp(col("start")).alias("start_ts"),
            seconds_to_timestamp(col("stop")).alias("stop_ts"),
        )
        log_entries = self.log.read().withColumnRenamed("rule_id", "outcome")
        return valid_shifts.unionByName(log_entries, allowMissingColumns=True)


class RunningTotals(RosterJob):
    """Incrementally update hours and overtime totals per employee and month."""

    def __init__(
        self, spark: SparkSession, target: Target, staged_employees: DataFrame
    ):
        super().__init__(spark, target, staged_employees)
        measures_ddl = ", ".join(f"{name} bigint" for name in MEASURES)
        self.totals = self.table(
            "totals",
            f"employee_id bigint, month_start date, {measures_ddl}",
            "month_start",
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        # Aggregate before joining the roster, so a shared badge ID is looked up once per month.
        batch_totals = monthly_totals(worked_shifts(accepted(check_shift_rows(batch))))
        valid_totals = batch_totals.join(self.employees, "employee_id", "left_semi")
        add_to_totals(self.totals, materialize(valid_totals), tag)

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .join(self.employees, "employee_id", "left")
            .select(
                *KEYS,
                "full_name",
                "shift_count",
                hours(col("seconds")).alias("hours"),
                to_decimal_hours(col("overtime_microhours")).alias("overtime_hours"),
            )
        )
