"""Single-pass approximate aggregations over shifts. Only fixed-size sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    sequence,
    when,
    year,
)

from shiftbook.shifts import attendance_records, with_month

TRAILING_DAYS = (1, 7, 30)
PERCENTILES = (50, 90, 99)

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_PRECISION_BITS = 14

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

# Count error is below 4 / max_items_tracked of the rows; this keeps it under min_share / 10.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 40


def estimate_active_employees(worktimes: DataFrame) -> DataFrame:
    """Estimate distinct active employees in the trailing 1, 7 and 30 days for each date worked."""
    day_offset = col("age")

    def estimate_distinct(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("employees")))
        )

    return (
        attendance_records(worktimes)
        .groupBy("start_date")
        .agg(hll_sketch_agg("employee_id", _HLL_PRECISION_BITS).alias("employees"))
        .withColumn("age", explode(sequence(lit(0), lit(max(TRAILING_DAYS) - 1))))
        .groupBy(date_add("start_date", day_offset).alias("work_date"))
        .agg(
            F.min(day_offset).alias("age"),
            *(
                estimate_distinct(days).alias(f"active_{days}d")
                for days in TRAILING_DAYS
            ),
        )
        .filter(day_offset == 0)
        .drop("age")
    )


def estimate_shift_length_percentiles(shifts: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of shift length, per start month and overall."""
    month_label = format_string("%04d-%02d", year("month_start"), month("month_start"))
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    column_names = [f"p{percentile}_seconds" for percentile in PERCENTILES]
    return (
        with_month(shifts)
        .rollup("month_start")
        .agg(
            count("*").alias("shift_count"),
            percentile_approx("seconds", quantiles, _PERCENTILE_ACCURACY).alias(
                "lengths"
            ),
        )
        .select(
            when(col("month_start").isNull(), "all")
            .otherwise(month_label)
            .alias("period"),
            "shift_count",
            *(
                col("lengths")[index].alias(name)
                for index, name in enumerate(column_names)
            ),
        )
    )


def find_heavy_hitter_badges(
    worktimes: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all employee ids with at least ``min_share`` of a month's rows.

    The result may include false positives, but none below half of ``min_share``.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(_TRACKED_ITEMS_PER_HEAVY_HITTER / min_share)
    heavy_hitters = call_function(
        "approx_top_k", "employee_id", lit(top_k), lit(max_items_tracked)
    )
    return (
        with_month(attendance_records(worktimes))
        .groupBy("month_start")
        .agg(count("*").alias("month_rows"), heavy_hitters.alias("leaders"))
        .select("*", inline("leaders").alias("employee_id", "estimated_rows"))
        .filter(col("estimated_rows") >= col("month_rows") * min_share * 0.75)
        .select("month_start", "employee_id", "month_rows", "estimated_rows")
    )
