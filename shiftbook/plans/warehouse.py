"""The five core tables of a load, stored under one root folder and one Spark catalog database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_sum, when
from pyspark.sql.types import StructType

from shiftbook import schemas
from shiftbook.operators.frames import literal_dataframe, union_with_label
from shiftbook.operators.keys import (
    find_invalid_primary_keys,
    find_orphan_keys,
    require_no_violations,
)
from shiftbook.reports.table_functions import create_report_functions
from shiftbook.shifts import with_month
from shiftbook.sources.namespace import Namespace
from shiftbook.sources.tables import REPLACED_FOLDER, Table
from shiftbook.steps import run_concurrently
from shiftbook.validation.log import get_logged_rules, records

# Core tables in load order. The first column of each is its primary key.
SCHEMAS = {
    "temp_employees": schemas.EMPLOYEES,
    "temp_worktimes": schemas.STAGED_WORKTIMES,
    "employees": schemas.EMPLOYEES,
    "worktimes": schemas.WORKTIMES_BY_MONTH,
    "validation_errors": schemas.ERROR_LOG,
}

CLEAN_TABLES = ("employees", "worktimes", "validation_errors")

# Import metadata for the staging tables.
_STAGING_SIDE_TABLES = {
    "employee_files": schemas.FILE_VERDICTS,
    "worktime_files": schemas.FILE_VERDICTS,
    "employee_file_lines": StructType([*schemas.LINE_VERDICTS, *schemas.EMPLOYEES]),
    "worktime_file_lines": StructType(
        [*schemas.LINE_VERDICTS, *schemas.STAGED_WORKTIMES]
    ),
    "employee_ledger": schemas.FILE_LEDGER,
    "worktime_ledger": schemas.FILE_LEDGER,
    "employee_open_batch": schemas.FILE_LEDGER[:1],
    "worktime_open_batch": schemas.FILE_LEDGER[:1],
}

# Audit records from appends, merges and recovery runs on the clean tables.
_CLEAN_SIDE_TABLES = {
    "deliveries": schemas.DELIVERY_LEDGER,
    "refused_employees": schemas.EMPLOYEES,
    "refused_worktimes": schemas.WORKTIMES_BY_MONTH,
    "remaining_errors": schemas.ERROR_LOG,
    "second_pass": schemas.SECOND_PASS,
}

ALL_TABLES = {**_STAGING_SIDE_TABLES, **_CLEAN_SIDE_TABLES, **SCHEMAS}


def find_primary_key_violations(
    employees: DataFrame, worktimes: DataFrame
) -> dict[str, DataFrame]:
    """Find null or duplicate employee ids and shift ids."""
    return {
        "null or repeated employee ids": find_invalid_primary_keys(
            employees, "employee_id"
        ),
        "null or repeated shift ids": find_invalid_primary_keys(worktimes, "id"),
    }


def find_foreign_key_violations(
    employees: DataFrame, worktimes: DataFrame
) -> dict[str, DataFrame]:
    """Find employee ids referenced by shifts but missing from ``employees``."""
    return {
        "unknown employees on shifts": find_orphan_keys(
            worktimes, employees, "employee_id"
        )
    }


class Warehouse:
    """Two staging tables, two clean tables and the error log. Shifts are partitioned by month.

    Each table is stored as Parquet in ``<root>/<table>`` and registered as ``<database>.<table>``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.namespace = Namespace(spark, root, database)
        self.temp_employees = self.table("temp_employees")
        self.temp_worktimes = self.table("temp_worktimes")
        self.employees = self.table("employees")
        self.worktimes = self.table("worktimes")
        self.validation_errors = self.table("validation_errors")

    def table(self, name: str) -> Table:
        """Return a core table or a side table, such as the file verdicts, by name."""
        partition_by = "month_start" if name == "worktimes" else None
        primary_key = SCHEMAS[name].names[0] if name in SCHEMAS else None
        return Table(self.namespace, name, ALL_TABLES[name], partition_by, primary_key)

    def staged(self) -> tuple[DataFrame, DataFrame]:
        """Return the staged employees and shifts."""
        return self.temp_employees.read(), self.temp_worktimes.read()

    def clean(self) -> tuple[DataFrame, DataFrame]:
        """Return the clean employees and shifts."""
        return self.employees.read(), self.worktimes.read()

    def recover(self) -> None:
        """Complete any interrupted publish. Jobs call this before writing."""
        for name in ALL_TABLES:
            self.table(name).recover()

    def drop(self) -> None:
        """Drop the core tables and side tables if they exist.

        The error log is dropped first, and shifts before employees, so an interrupted drop neither
        looks like a completed load nor leaves orphaned shifts. Other files in the folder are kept.
        """
        for name in reversed(ALL_TABLES):
            self.table(name).drop()

    def reset(self) -> None:
        """Drop all tables and recreate the core tables empty."""
        self.drop()
        for name in SCHEMAS:
            self.table(name).create()

    def forget_deliveries(self) -> None:
        """Drop the clean tables' audit records before those tables are overwritten."""
        for name in _CLEAN_SIDE_TABLES:
            self.table(name).drop()

    def replaced_files(self) -> str | None:
        """Return the folder of superseded data files from earlier runs, if it exists."""
        folder = self.namespace.folder / REPLACED_FOLDER
        return folder.path if folder.exists() else None

    def is_set_up(self) -> bool:
        """Return whether the last reset completed. It drops the log first and creates it last."""
        return self.validation_errors.exists()

    def is_filled(self, name: str) -> bool:
        """Return whether a write to the table, even an empty one, completed since the last reset."""
        return self.table(name).is_filled()

    def require_loaded(self) -> None:
        """Raise ``FileNotFoundError`` unless a load has completed."""
        if not self.is_filled("validation_errors"):
            raise FileNotFoundError(f"No load has finished in {self.root}.")

    def adopt(self, **tables: DataFrame) -> None:
        """Overwrite the named tables with the given DataFrames, setting missing columns to null."""
        if tables.keys() & CLEAN_TABLES:
            self.forget_deliveries()
        if "worktimes" in tables:
            tables["worktimes"] = with_month(tables["worktimes"])
        writes = [
            partial(self.table(name).replace, df.to(SCHEMAS[name]))
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def register_for_sql(self) -> None:
        """Register the existing tables and the three report functions in the catalog.

        This session can then query them by unqualified name and always reads their current data.
        """
        for table in map(self.table, ALL_TABLES):
            if table.exists():
                table.register()
                view_query = f"SELECT * FROM {table.sql_name}"
                self.spark.sql(
                    f"CREATE OR REPLACE TEMPORARY VIEW {table.name} AS {view_query}"
                )
        create_report_functions(self.spark, self.namespace.name)

    def check_keys(self) -> None:
        """Raise if the clean tables violate their primary key or foreign key constraints."""
        tables = self.clean()
        require_no_violations(
            find_primary_key_violations(*tables) | find_foreign_key_violations(*tables)
        )

    def summary(self, *names: str) -> DataFrame:
        """Return the row count and key min, max and sum per table (all core tables by default)."""
        keys_by_table = {
            name: self.table(name)
            .read()
            .selectExpr(f"{SCHEMAS[name].names[0]} AS key", "true")
            for name in names or SCHEMAS
        }
        # Add a placeholder row per table so that empty tables appear in the result.
        placeholder_rows = [(name, None, False) for name in keys_by_table]
        return (
            literal_dataframe(
                self.spark,
                placeholder_rows,
                "table_name string, key bigint, is_row boolean",
            )
            .union(union_with_label("table_name", keys_by_table))
            .groupBy("table_name")
            .agg(
                count_if("is_row").alias("row_count"),
                F.min("key").alias("min_id"),
                F.max("key").alias("max_id"),
                when(count("key") > 0, try_sum("key")).otherwise(0).alias("id_sum"),
            )
        )

    def verdicts(self) -> DataFrame:
        """Return every validated record with its violated ``rules`` and an ``accepted`` flag."""
        rejected = get_logged_rules(self.validation_errors.read())
        clean = records(*self.clean()).withColumn("rules", lit(""))
        return clean.unionByName(rejected).withColumn("accepted", col("rules") == "")

    def reconciliation(self) -> DataFrame:
        """Count each staged record's rows in staging, the clean tables and the error log."""
        records_by_source = {
            "staged_rows": records(*self.staged()),
            "clean_rows": records(*self.clean()),
            "error_rows": self.validation_errors.read().select("entity", "record_id"),
        }
        return (
            union_with_label("place", records_by_source)
            .groupBy("entity", "record_id")
            .agg(
                *(
                    count_if(col("place") == source).alias(source)
                    for source in records_by_source
                )
            )
            .filter(col("staged_rows") > 0)
        )
