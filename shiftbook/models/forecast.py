"""Forecast total daily hours worked across the workforce."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    inline,
    lit,
    median,
    pmod,
    struct,
    when,
)

from shiftbook.functions.clock import HOUR, date_literal
from shiftbook.shifts import MAX_PLAUSIBLE_SHIFT_SECONDS


def daily_hours_forecast(
    shifts: DataFrame, first_day: date, days: int = 28, weeks: int = 4
) -> DataFrame:
    """Return ``forecast_hours`` and ``actual_hours`` for ``days`` dates starting at ``first_day``.

    The forecast is the median for the same weekday over the ``weeks`` before ``first_day``. This
    captures weekly seasonality and current headcount, and is robust to a single holiday.
    """
    origin = date_literal(first_day)
    day_offset = col("ahead")
    in_range = col("start_date").between(origin - 7 * weeks, origin + (days - 1))
    durations = shifts.filter(
        in_range & (col("seconds") <= MAX_PLAUSIBLE_SHIFT_SECONDS)
    ).select(datediff("start_date", origin).alias("ahead"), "seconds")
    date_spine = shifts.sparkSession.range(-7 * weeks, days, numPartitions=1).select(
        col("id").cast("int").alias("ahead"), lit(0).alias("seconds")
    )
    forecast_day = struct(
        date_add(origin, day_offset).alias("work_date"), "actual_hours"
    )
    return (
        durations.unionByName(date_spine)
        .groupBy(day_offset)
        .agg((F.sum("seconds") / HOUR).alias("actual_hours"))
        .groupBy(pmod(day_offset, 7))
        .agg(
            median(when(day_offset < 0, col("actual_hours"))).alias("forecast_hours"),
            collect_list(when(day_offset >= 0, forecast_day)).alias("coming_days"),
        )
        .select("forecast_hours", inline("coming_days"))
        .select("work_date", "forecast_hours", "actual_hours")
    )
