"""Audits for shifts that pass validation but still distort the reports.

Every function takes the result of :func:`shiftbook.shifts.worked_shifts`.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, when, xxhash64

from shiftbook.functions.clock import HOUR
from shiftbook.functions.hours import REGULAR_SHIFT
from shiftbook.operators.frames import shuffle_by
from shiftbook.operators.intervals import overlaps
from shiftbook.operators.ordered import top_n_per_key
from shiftbook.shifts import with_month
from shiftbook.sources.scratch import materialize

MIN_SHIFTS_FOR_BASELINE = 10
MIN_OUTLIER_DEVIATION = 4 * HOUR
OUTLIER_SPREAD_MULTIPLIER = 5

_PARTS_PER_GROUP = 32


def double_entries(shifts: DataFrame) -> DataFrame:
    """Return duplicate shifts, excluding the one with the smallest id (``kept_id``) per group."""
    dedup_keys = ["employee_id", "start", "stop"]
    duplicate_groups = (
        _group_with_salt(shifts, *dedup_keys)
        .agg(F.min("id").alias("kept_id"), count("*").alias("copies"))
        .transform(shuffle_by, *dedup_keys)
        .groupBy(*dedup_keys)
        .agg(F.min("kept_id").alias("kept_id"), F.sum("copies").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        shifts.join(materialize(duplicate_groups), dedup_keys)
        .filter(col("id") != col("kept_id"))
        .select("id", "employee_id", "kept_id", "copies", "seconds")
    )


def overlapping(shifts: DataFrame) -> DataFrame:
    """Find shifts that overlap others of the same employee, with overlap count and duration."""
    return overlaps(shifts, ["employee_id"], "id")


def unusual_lengths(shifts: DataFrame) -> DataFrame:
    """Find shift length outliers per employee using the median and median absolute deviation.

    Both medians are exact. They are computed from counts per distinct length, so the window
    partition of a skewed key, such as a shared badge, grows with distinct lengths, not shift count.
    """
    abs_deviation = F.abs(col("seconds") - col("median_seconds"))
    length_counts = (
        _group_with_salt(shifts, "employee_id", "seconds")
        .count()
        .transform(shuffle_by, "employee_id")
        .groupBy("employee_id", "seconds")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(Window.partitionBy("employee_id")))
        .filter(col("total") >= MIN_SHIFTS_FOR_BASELINE)
    )
    outliers = (
        length_counts.transform(_with_median, col("seconds"), "median_seconds")
        .transform(_with_median, abs_deviation, "spread_seconds")
        .filter(abs_deviation > MIN_OUTLIER_DEVIATION)
        .filter(abs_deviation > col("spread_seconds") * OUTLIER_SPREAD_MULTIPLIER)
        .drop("count", "total")
    )
    direction = when(col("seconds") > col("median_seconds"), "long").otherwise("short")
    return shifts.join(materialize(outliers), ["employee_id", "seconds"]).select(
        "id", *outliers.columns, direction.alias("direction")
    )


def stratified_sample(shifts: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` shifts per month and overtime flag, with a sampling ``weight``.

    Selects the shifts with the smallest hash of seed and id, so the sample is deterministic
    regardless of row order or partitioning.
    """
    stratum_keys = ["month_start", "has_overtime"]
    shifts = with_month(shifts).withColumns(
        {
            "has_overtime": col("seconds") > REGULAR_SHIFT,
            "lot": xxhash64(lit(seed), "id"),
        }
    )
    weight = greatest(count("*") / sample_size, lit(1.0))
    return (
        top_n_per_key(shifts, stratum_keys, ["lot", "id"], sample_size)
        .join(shifts.groupBy(*stratum_keys).agg(weight.alias("weight")), stratum_keys)
        .select("id", "employee_id", *stratum_keys, "seconds", "weight")
    )


def _group_with_salt(shifts: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` plus a salt to spread skewed keys evenly across tasks as partial groups."""
    salted = shifts.withColumn("part", pmod(xxhash64("id"), lit(_PARTS_PER_GROUP)))
    return shuffle_by(salted, *keys, "part").groupBy(*keys, "part")


def _with_median(lengths: DataFrame, value: Column, name: str) -> DataFrame:
    employee_window = Window.partitionBy("employee_id")
    is_at_or_above_median = col("reached") * 2 >= col("total")
    return (
        lengths.withColumn(
            "reached", F.sum("count").over(employee_window.orderBy(value))
        )
        .withColumn(
            name, F.min(when(is_at_or_above_median, value)).over(employee_window)
        )
        .drop("reached")
    )
