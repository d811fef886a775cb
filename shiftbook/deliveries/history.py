"""Delivery history analysis over all well-formed lines, including those in rejected files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    equal_null,
    lit,
    struct,
    when,
)

from shiftbook.deliveries.feeds import (
    EMPLOYEE_FEED,
    WORKTIME_FEED,
    Feed,
    parse_well_formed_lines,
)
from shiftbook.functions.clock import date_literal, trunc_to_month, timestamp_literal
from shiftbook.functions.values import lower_median, coalesce_zero
from shiftbook.operators.keys import find_invalid_primary_keys
from shiftbook.operators.ordered import max_before, sum_before
from shiftbook.shifts import first_of_month, with_timestamps
from shiftbook.sources.scratch import materialize
from shiftbook.validation.rules import (
    check_employees,
    check_shift_rows,
    is_accepted,
    get_valid_employees,
)

LATE_AFTER_DAYS = 14

_POSITION_COLUMNS = ["file_id", "line_no"]


def repeated_keys(lines: DataFrame, feed: Feed) -> DataFrame:
    """Summarize duplicate keys. A ``version_count`` above 1 means the duplicates conflict."""
    records = parse_well_formed_lines(lines, feed)
    # Distinct counts are expensive, so first filter to duplicate keys using a plain count.
    return (
        records.join(
            materialize(find_invalid_primary_keys(records, feed.key)),
            feed.key,
            "left_semi",
        )
        .groupBy(col(feed.key).alias("record_id"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_id").alias("file_count"),
            count_distinct(*feed.fields[1:]).alias("version_count"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
    )


def name_history(employee_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from valid employee lines, with a new version per name change."""
    roster = get_valid_employees(parse_well_formed_lines(employee_lines, EMPLOYEE_FEED))
    with_change_flag = max_before(
        roster,
        ["employee_id"],
        _POSITION_COLUMNS,
        struct(*_POSITION_COLUMNS, "full_name"),
        "previous",
    ).select(
        *roster.columns, (~equal_null("full_name", "previous.full_name")).alias("opens")
    )
    change_flag = col("opens").cast("int")
    lines = sum_before(
        with_change_flag,
        ["employee_id"],
        _POSITION_COLUMNS,
        change_flag,
        "earlier_versions",
    )
    versioned_lines = lines.select(
        "employee_id",
        (col("earlier_versions") + change_flag).alias("version"),
        "full_name",
        when(col("opens"), col("received_at")).alias("valid_from"),
    )
    version_ends = lines.filter(col("opens") & (col("earlier_versions") > 0)).select(
        "employee_id",
        col("earlier_versions").alias("version"),
        col("received_at").alias("valid_to"),
    )
    return (
        versioned_lines.unionByName(version_ends, allowMissingColumns=True)
        .groupBy("employee_id", col("version").cast("int").alias("version"))
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("full_name", "valid_from", "valid_to")
            ),
            count("full_name").alias("line_count"),
        )
    )


def compute_arrival_lags(
    worktime_lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag in days from shift end to first delivery, by shift start month."""
    arrival = struct(
        *_POSITION_COLUMNS,
        when(is_accepted(), trunc_to_month("start_date")).alias("month_start"),
        datediff(col("received_at").cast("date"), "stop_date").alias("lag"),
    )
    return (
        check_shift_rows(parse_well_formed_lines(worktime_lines, WORKTIME_FEED))
        .groupBy("id")
        .agg(F.min(arrival).alias("first"))
        .select("first.month_start", "first.lag")
        .dropna()
        .groupBy("month_start")
        .agg(
            count("*").alias("shift_count"),
            count_if(col("lag") > late_after_days).alias("late_count"),
            lower_median("lag").cast("int").alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def compute_hours_at_close(
    worktime_lines: DataFrame, month: int, year: int, close: datetime
) -> DataFrame:
    """Compare monthly employee totals as of ``close`` and now, using each shift's latest version."""
    first_day = first_of_month(month, year)
    is_in_month = (
        trunc_to_month("start_date") == date_literal(first_day)
        if first_day
        else lit(False)
    )
    eligible_seconds = when(is_accepted() & is_in_month, col("seconds")).alias(
        "seconds"
    )
    version = struct(*_POSITION_COLUMNS, "employee_id", eligible_seconds)
    received_before_close = col("received_at") < timestamp_literal(close)
    latest_versions = (
        with_timestamps(
            check_shift_rows(parse_well_formed_lines(worktime_lines, WORKTIME_FEED))
        )
        .select("id", "received_at", version.alias("version"))
        .groupBy("id")
        .agg(
            F.max(when(received_before_close, col("version"))).alias("close"),
            F.max("version").alias("final"),
        )
    )

    def build_aggregates(snapshot: str) -> list[Column]:
        seconds = when(col("view") == snapshot, col("version.seconds"))
        return [
            count(seconds).alias(f"{snapshot}_shifts"),
            coalesce_zero(F.sum(seconds)).alias(f"{snapshot}_seconds"),
        ]

    return (
        latest_versions.unpivot([], ["close", "final"], "view", "version")
        .filter(col("version.seconds").isNotNull())
        .groupBy(col("version.employee_id").alias("employee_id"))
        .agg(*build_aggregates("close"), *build_aggregates("final"))
        .withColumn("adjustment_seconds", col("final_seconds") - col("close_seconds"))
    )


def join_roster_as_of_arrival(
    employee_lines: DataFrame, worktime_lines: DataFrame
) -> DataFrame:
    """As-of join each shift line to its employee's latest roster line received at or before it.

    The feeds are unioned and ordered, and the roster line is forward-filled. The cost does not grow
    with the number of roster versions, and a skewed key (a shared badge) is spread over many tasks.
    """
    status = when(is_accepted(), "valid").otherwise("rejected").alias("status")
    roster = check_employees(
        parse_well_formed_lines(employee_lines, EMPLOYEE_FEED)
    ).select(
        "employee_id",
        "received_at",
        *_POSITION_COLUMNS,
        struct("received_at", *_POSITION_COLUMNS, "full_name", status).alias("entry"),
    )
    shifts = parse_well_formed_lines(worktime_lines, WORKTIME_FEED).select(
        "employee_id", "received_at", *_POSITION_COLUMNS, "id"
    )
    arrivals = roster.unionByName(shifts, allowMissingColumns=True).withColumn(
        "is_shift", col("entry").isNull()
    )
    order_cols = ["received_at", "is_shift", *_POSITION_COLUMNS]
    return (
        max_before(arrivals, ["employee_id"], order_cols, col("entry"), "roster")
        .filter("is_shift")
        .select(
            *_POSITION_COLUMNS,
            "id",
            "employee_id",
            col("roster.file_id").alias("roster_file_id"),
            "roster.full_name",
            coalesce("roster.status", lit("unknown")).alias("status"),
        )
    )
