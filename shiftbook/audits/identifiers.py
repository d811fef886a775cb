"""Audits for orphaned employee references and gaps in the shift id sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from shiftbook.operators.frames import union_all
from shiftbook.operators.gaps import find_missing_ranges

# Matches the prefix of a log message about a shift with a parseable id.
_LOGGED_SHIFT_ID_PATTERN = r"\AWorkTime \(id: ([0-9]{1,18})\);"


def find_orphaned_shifts(employees: DataFrame, worktimes: DataFrame) -> DataFrame:
    """Return the shift count and shift id range for each employee id missing from ``employees``."""
    return (
        worktimes.filter(col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .join(employees, "employee_id", "left_anti")
    )


def find_missing_id_ranges(
    stored: DataFrame, staged: DataFrame, error_log: DataFrame
) -> DataFrame:
    """Find ranges of shift ids that are neither stored, staged nor logged as rejected."""
    rejected_ids = error_log.select(
        regexp_extract("message", _LOGGED_SHIFT_ID_PATTERN, 1)
        .try_cast("long")
        .alias("id")
    )
    known_ids = union_all(df.select("id") for df in (stored, staged, rejected_ids))
    return (
        find_missing_ranges(known_ids.filter(col("id") >= 0), "id")
        .toDF("first_id", "last_id")
        .withColumn("missing", col("last_id") - col("first_id") + 1)
    )
