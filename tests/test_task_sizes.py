"""High-cardinality aggregations must scale by task count, not task size, as the input grows."""

import re

import pytest
from pyspark.sql.functions import col, date_add, floor, lit

from shiftbook.analytics import coverage, hours
from shiftbook.audits import entries
from shiftbook.shifts import worked_shifts
from shiftbook.sources.scratch import materialize
from tests.support import on_every_action, get_physical_plan


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("shiftbook.operators.frames.STORED_BYTES_PER_TASK", 2048)


def shifts(spark, row_count):
    day = date_add(lit("2023-01-02").cast("date"), (col("id") % 20).cast("int"))
    df = spark.range(row_count, numPartitions=1).select(
        "id",
        floor(col("id") / 20).alias("employee_id"),
        day.alias("start_date"),
        lit("08:00:00").alias("start_time"),
        day.alias("stop_date"),
        lit("17:00:00").alias("stop_time"),
    )
    return worked_shifts(materialize(df))


def count_grouping_tasks(spark, job, row_count):
    """Return the task count of a job's first aggregation, which must not run in the scan stage."""
    shifts_df, plans = shifts(spark, row_count), []
    with on_every_action(spark, lambda df: plans.append(get_physical_plan(df))):
        plans.append(get_physical_plan(job(shifts_df)))
    aggregate_input_plan = next(
        plan for plan in plans if "Aggregate" in plan
    ).rpartition("Aggregate")[2]
    (task_count,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", aggregate_input_plan)
    return int(task_count)


def assert_task_count_scales(spark, job):
    assert count_grouping_tasks(spark, job, 12_000) >= 2 * count_grouping_tasks(
        spark, job, 3000
    )


@pytest.mark.parametrize("job", [entries.overlapping, coverage.daily_peaks])
def test_task_count_scales_for_overlaps_and_daily_peaks(spark, job):
    assert_task_count_scales(spark, job)


def test_task_count_scales_for_unusual_lengths(spark):
    assert_task_count_scales(spark, entries.unusual_lengths)


def test_task_count_scales_for_overtime_three_ways(spark):
    assert_task_count_scales(spark, hours.overtime_three_ways)


def test_task_count_scales_for_double_entries(spark):
    assert_task_count_scales(spark, entries.double_entries)


@pytest.mark.parametrize("job", [coverage.short_rests, coverage.net_hours])
def test_task_count_scales_for_short_rests_and_net_hours(spark, job):
    assert_task_count_scales(spark, job)
