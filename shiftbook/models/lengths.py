"""Impute the length of shifts with a missing clock-out."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile, when

from shiftbook.functions.clock import HOUR, date_literal, nearest_slot
from shiftbook.functions.hours import REGULAR_SHIFT
from shiftbook.shifts import (
    MAX_PLAUSIBLE_SHIFT_SECONDS,
    attendance_records,
    with_timestamps,
)
from shiftbook.sources.scratch import materialize

MIN_SHIFTS_FOR_ESTIMATE = 3


def estimate_lengths(worktimes: DataFrame, holdout_start: date) -> DataFrame:
    """Return ``predicted_seconds`` for ``open`` shifts and, for evaluation, ``held_out`` shifts.

    The estimate is the median length of pre-holdout shifts at the most specific grouping level
    with enough data: employee and start hour, then employee, then start hour, then global. Coarser
    levels use the weighted median of the finest level's medians to avoid extra passes.
    """
    rows = (
        with_timestamps(attendance_records(worktimes))
        .filter(col("start").isNotNull())
        .withColumn("hour", nearest_slot(col("start"), HOUR))
    )
    is_open = col("stop").isNull()
    is_plausible = col("seconds").between(0, MAX_PLAUSIBLE_SHIFT_SECONDS)
    is_held_out = col("start_date") >= date_literal(holdout_start)
    employee_hour_stats = materialize(
        rows.filter(is_plausible & ~is_held_out)
        .groupBy("employee_id", "hour")
        .agg(F.median("seconds").alias("length"), count("*").alias("shifts"))
    )
    median = percentile("length", 0.5, col("shifts"))
    fallback_levels = {
        "habit": ["employee_id", "hour"],
        "own": ["employee_id"],
        "hourly": ["hour"],
    }

    estimates = rows.filter(is_open | (is_plausible & is_held_out))
    for level, keys in fallback_levels.items():
        level_stats = employee_hour_stats.groupBy(*keys).agg(
            median.alias(level), F.sum("shifts").alias("shifts")
        )
        eligible_stats = level_stats.filter(
            col("shifts") >= MIN_SHIFTS_FOR_ESTIMATE
        ).drop("shifts")
        estimates = estimates.join(materialize(eligible_stats), keys, "left")
    prediction = coalesce(
        *fallback_levels, employee_hour_stats.agg(median).scalar(), lit(REGULAR_SHIFT)
    )
    return estimates.select(
        "id",
        "employee_id",
        when(is_open, "open").otherwise("held_out").alias("kind"),
        prediction.alias("predicted_seconds"),
        col("seconds").alias("actual_seconds"),
    )
