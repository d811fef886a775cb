"""Data profiling for staged deliveries, before validation rules are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    regexp_replace,
    struct,
    translate,
    when,
)

from shiftbook.functions.values import coalesce_zero
from shiftbook.operators.frames import union_with_label
from shiftbook.validation.rules import TIME_FIELDS


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute null, empty and distinct counts, maximum length and mode for each column.

    Values are cast to strings. Each table is scanned once; all metrics derive from value counts.
    """
    value, row_count = col("value"), col("rows")

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, row_count)))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rank"), value))
    )
    return (
        union_with_label(
            "table_name", {name: _cells(table) for name, table in tables.items()}
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum(row_count).alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce_zero(-most_frequent["rank"]).alias("top_count"),
        )
    )


def profile_datetime_formats(staged_worktimes: DataFrame) -> DataFrame:
    """Profile dates and times by format pattern, e.g. ``7:05:00 AM`` maps to ``9:99:99 a``."""
    join_keys = ["column_name", "shape"]
    pattern = regexp_replace(translate("value", "012345678", "9" * 9), r"\p{L}+", "a")
    unpivoted = staged_worktimes.fillna("").unpivot(
        "employee_id", TIME_FIELDS, "column_name", "value"
    )
    # min() on strings forces a sort-based aggregation, so apply it to distinct values only.
    format_stats = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name", pattern.alias("shape"))
        .agg(F.sum("count").alias("row_count"), F.min("value").alias("example"))
    )
    employee_counts = unpivoted.groupBy("column_name", pattern.alias("shape")).agg(
        count_distinct("employee_id").alias("employee_count")
    )
    return format_stats.join(employee_counts, join_keys).select(
        *join_keys, "row_count", "employee_count", "example"
    )


def _cells(table: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count row per column so empty tables are profiled."""
    as_strings = table.select(*(col(name).cast("string") for name in table.columns))
    unpivoted = as_strings.unpivot(
        [], table.columns, "column_name", "value"
    ).withColumn("rows", lit(1))
    placeholders = table.sparkSession.range(1, numPartitions=1).select(
        explode(lit(table.columns)).alias("column_name"), lit(0).alias("rows")
    )
    return unpivoted.unionByName(placeholders, allowMissingColumns=True)
