"""Measure the impact of a staged delivery's rejected rows on downstream reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    dayofmonth,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shiftbook.functions.hours import seconds_above
from shiftbook.functions.values import bit_mask, coalesce_zero
from shiftbook.operators.frames import union_with_label
from shiftbook.shifts import with_month, worked_shifts
from shiftbook.validation.rules import (
    EMPLOYEE,
    RULES,
    WORKTIME,
    Rule,
    accepted,
    check_employees,
    check_roster,
    check_shift_rows,
    is_accepted,
    get_valid_employees,
    violates,
)


def summarize_rules(
    staged_employees: DataFrame, staged_worktimes: DataFrame
) -> DataFrame:
    """For each rule, count the rows checked, the rows that failed it and those that failed only it."""

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("count"))))

    def build_rule_metrics(rule: Rule) -> Column:
        is_checked = col("entity") == rule.entity
        if rule.code == "R1":
            is_checked &= col("rules").isin("", rule.code)
        return struct(
            lit(rule.code).alias("rule_id"),
            count_rows_where(is_checked).alias("checked_rows"),
            count_rows_where(violates(rule.code)).alias("violations"),
            count_rows_where(col("rules") == rule.code).alias("sole_violations"),
        )

    employees = check_employees(staged_employees)
    shift_counts = (
        check_shift_rows(staged_worktimes).groupBy("employee_id", "rules").count()
    )
    counts_by_entity = {
        EMPLOYEE: employees.groupBy("rules").count(),
        WORKTIME: check_roster(shift_counts, accepted(employees)).drop("employee_id"),
    }
    return (
        union_with_label("entity", counts_by_entity)
        .agg(array(*map(build_rule_metrics, RULES)).alias("scores"))
        .select(inline("scores"))
        .withColumn("rate", try_divide("violations", "checked_rows"))
    )


def compute_lost_hours(
    staged_employees: DataFrame, staged_worktimes: DataFrame
) -> DataFrame:
    """Total the otherwise valid shifts excluded from reports, per rejected or missing employee."""
    employee_totals = (
        worked_shifts(accepted(check_shift_rows(staged_worktimes)))
        .groupBy("employee_id")
        .agg(
            count("*").alias("shift_count"),
            F.sum("seconds").alias("seconds"),
            F.sum(seconds_above(col("seconds"))).alias("overtime_seconds"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
    )
    cause = when(col("rules").isNull(), "missing").when(~is_accepted(), "rejected")
    return (
        employee_totals.join(check_employees(staged_employees), "employee_id", "left")
        .select(
            "employee_id",
            cause.alias("cause"),
            "full_name",
            *employee_totals.columns[1:]
        )
        .filter(col("cause").isNotNull())
    )


def find_absences_from_rejects(
    staged_employees: DataFrame,
    staged_worktimes: DataFrame,
    stored_worktimes: DataFrame,
) -> DataFrame:
    """Find employee-months that would be reported absent only because every shift was rejected."""
    employee_month_keys = ["employee_id", "month_start"]
    shifts = with_month(check_shift_rows(staged_worktimes))
    shifts_with_start = shifts.dropna(subset=["start_date", "start_time"])
    day_bitmask = bit_or(bit_mask(dayofmonth("start_date")))
    fully_rejected_months = (
        shifts_with_start.groupBy(*employee_month_keys)
        .agg(
            bool_or(is_accepted()).alias("has_accepted"),
            count("*").alias("rejected_shifts"),
            bit_count(day_bitmask).cast("long").alias("rejected_days"),
        )
        .filter(~col("has_accepted"))
    )
    stored_months = with_month(stored_worktimes).select(*employee_month_keys).distinct()
    return (
        fully_rejected_months.join(stored_months, employee_month_keys, "left_anti")
        .join(get_valid_employees(staged_employees), "employee_id")
        .select(*employee_month_keys, "full_name", "rejected_shifts", "rejected_days")
    )
