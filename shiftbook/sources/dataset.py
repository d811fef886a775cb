"""Input readers for the built-in queries: archived lines, staging tables and stored tables.

A data directory holds each table as ``<name>.parquet``. A warehouse path can be used instead.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftbook import schemas
from shiftbook.shifts import worked_shifts
from shiftbook.sources.locations import Location
from shiftbook.sources.namespace import Namespace
from shiftbook.sources.tables import Table

TABLES = {
    "employee_lines": schemas.LINES,
    "worktime_lines": schemas.LINES,
    "temp_employees": schemas.EMPLOYEES,
    "temp_worktimes": schemas.STAGED_WORKTIMES,
    "stored_employees": schemas.EMPLOYEES,
    "stored_worktimes": schemas.WORKTIMES,
    "stored_errors": schemas.MESSAGES,
    "report_requests": schemas.REPORT_REQUESTS,
}

_WAREHOUSE_TABLE_NAMES = {
    "stored_employees": "employees",
    "stored_worktimes": "worktimes",
    "stored_errors": "validation_errors",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory or warehouse using its explicit schema.

    The warehouse partition column is retained so that month filters can prune partitions.
    """
    schema = TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    if Location(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    schema = schemas.WORKTIMES_BY_MONTH if name == "stored_worktimes" else schema
    return Table(
        Namespace(spark, data_dir), _WAREHOUSE_TABLE_NAMES.get(name, name), schema
    ).read()


def read_archive(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the archived raw lines of the employee files and the shift files."""
    return [
        read_table(spark, data_dir, name)
        for name in ("employee_lines", "worktime_lines")
    ]


def read_staging(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the staged employees and shifts pending validation."""
    return [
        read_table(spark, data_dir, name)
        for name in ("temp_employees", "temp_worktimes")
    ]


def read_stored(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the employees and shifts stored by previous loads."""
    return [
        read_table(spark, data_dir, name)
        for name in ("stored_employees", "stored_worktimes")
    ]


def read_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid stored shifts, with timestamps and durations."""
    return worked_shifts(read_table(spark, data_dir, "stored_worktimes"))
