"""Explicit schemas for all tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Delivered files, archived as one row per line.
LINES = (
    StructType()
    .add("file_id", LongType())
    .add("line_no", LongType())
    .add("received_at", TimestampNTZType())
    .add("raw_line", StringType())
)

# Shared by the staging and clean employee tables.
EMPLOYEES = StructType().add("employee_id", LongType()).add("full_name", StringType())

# Staged shifts keep dates and times as raw source strings.
STAGED_WORKTIMES = (
    StructType()
    .add("id", LongType())
    .add("employee_id", LongType())
    .add("start_date", StringType())
    .add("start_time", StringType())
    .add("stop_date", StringType())
    .add("stop_time", StringType())
)

# Clean shifts. Times are strings formatted as HH:mm:ss or HH:mm:ss.ffffff.
WORKTIMES = (
    StructType()
    .add("id", LongType())
    .add("employee_id", LongType())
    .add("start_date", DateType())
    .add("start_time", StringType())
    .add("stop_date", DateType())
    .add("stop_time", StringType())
)

# Clean shifts as stored in the warehouse, partitioned by start month.
WORKTIMES_BY_MONTH = StructType(list(WORKTIMES)).add("month_start", DateType())

# Error log with free-text messages only.
MESSAGES = StructType().add("id", LongType()).add("message", StringType())

# Validation error log, which also identifies the record and the violated rule.
ERROR_LOG = (
    StructType(list(MESSAGES))
    .add("entity", StringType())
    .add("record_id", LongType())
    .add("rule_id", StringType())
)

REPORT_REQUESTS = (
    StructType()
    .add("request_id", LongType())
    .add("report", StringType())
    .add("report_month", IntegerType())
    .add("report_year", IntegerType())
)

# Import result for each delivery.
FILE_VERDICTS = (
    StructType()
    .add("file_id", StringType())
    .add("verdict", StringType())
    .add("data_lines", LongType())
    .add("reason", StringType())
)

# Incremental imports also record the batch that read the delivery.
FILE_LEDGER = StructType(list(FILE_VERDICTS)).add("batch", StringType())

# Import result for each data line. The feed's own columns follow these.
LINE_VERDICTS = (
    StructType()
    .add("file_id", StringType())
    .add("line_no", LongType())
    .add("fault", StringType())
    .add("loaded", BooleanType())
)

# Tags of the deliveries that have been appended or merged.
DELIVERY_LEDGER = StructType().add("tag", StringType())

# The rules that each rejected record violated before and after its repair.
SECOND_PASS = (
    StructType()
    .add("entity", StringType())
    .add("record_id", LongType())
    .add("rules_before", StringType())
    .add("rules_after", StringType())
    .add("recovered", BooleanType())
)
