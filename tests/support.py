"""Shared test helpers."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftbook.sources.dataset import TABLES
from shiftbook.sources.tables import Table

# Prevent AQE from coalescing small test partitions into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of generated tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_folder(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write each table to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_delivery(path: Path, rows: Iterable[tuple]) -> str:
    """Write a CSV file in the source format: BOM, header, CRLF and no trailing newline."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = ["header", *(";".join(map(str, row)) for row in rows)]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    return str(path)


def write_parts(folder: Path, *parts: Iterable[tuple]) -> None:
    """Write a complete delivery as CSV part files, followed by a ``_SUCCESS`` marker."""
    for part_index, rows in enumerate(parts):
        write_delivery(folder / f"part-{part_index}.csv", rows)
    (folder / "_SUCCESS").touch()


def make_stored_shift(
    shift_id: int, employee_id: int | None, start: datetime | str, hours: float
) -> tuple:
    """Build a row for the cleaned shift table."""
    start = datetime.fromisoformat(start) if isinstance(start, str) else start
    stop = start + timedelta(seconds=round(hours * 3600))
    return (
        shift_id,
        employee_id,
        start.date(),
        str(start.time()),
        stop.date(),
        str(stop.time()),
    )


def as_staged(row: tuple) -> tuple:
    """Convert a cleaned shift row to the raw source format."""
    shift_id, employee_id, start_date, start_time, stop_date, stop_time = row
    start_date, stop_date = (
        f"{d.day}.{d.month:02d}.{d.year:04d}" for d in (start_date, stop_date)
    )
    return (shift_id, employee_id, start_date, start_time, stop_date, stop_time)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by value with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB, with a small tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert actual.num_rows == expected.num_rows


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_before_publishing(table: Table) -> Iterator[None]:
    """Inject and expect a crash after the table's new rows are written but before they are visible."""
    original_publish = Table._publish

    def publish_or_crash(self: Table, draft, tag) -> None:
        if self.path == table.path:
            raise OSError("simulated crash")
        original_publish(self, draft, tag)

    with patch.object(Table, "_publish", publish_or_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def on_every_action(
    spark: SparkSession, look: Callable[[DataFrame], None]
) -> Iterator[None]:
    """Call ``look`` with every DataFrame written or collected inside the block."""

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            look(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *args, **kwargs)

        return wrapper

    actions_by_class = {
        DataFrameWriter: ("parquet", "text", "csv"),
        type(spark.range(0)): ("collect", "toArrow"),
    }
    with ExitStack() as stack:
        for cls, method_names in actions_by_class.items():
            for name in method_names:
                stack.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the rows the block scans (``read``) and writes (``wrote``) under ``folder``.

    Each scan is re-executed on its own, so the read count excludes rows removed by Parquet data skipping.
    """
    row_counts = Counter()
    existing_files = set(folder.rglob("*.parquet"))

    def count_scanned_rows(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for scan in map(leaves.apply, range(leaves.size())):
            if scan.getClass().getSimpleName() != "FileSourceScanExec":
                continue
            if str(folder) in scan.relation().location().rootPaths().toString():
                (
                    scan.executeColumnar()
                    if scan.supportsColumnar()
                    else scan.execute()
                ).count()
                row_counts.update(read=scan.metrics().apply("numOutputRows").value())

    with on_every_action(spark, count_scanned_rows):
        yield row_counts
    new_files = set(folder.rglob("*.parquet")) - existing_files
    row_counts["wrote"] = sum(pq.read_metadata(file).num_rows for file in new_files)


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggers."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group_id, "counted")
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def count_rows_on_disk(folder: Path | str) -> int:
    """Count the rows in all Parquet files under ``folder``, including hidden files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def assert_sql_and_path_reads_match(table: Table, expected_rows: list[tuple]) -> None:
    """Assert that reads by SQL table name and by path both return exactly ``expected_rows``."""
    spark, columns = table.spark, table.schema.names
    for session in (spark, spark.newSession()):
        assert (
            collect_sorted_rows(session.table(table.sql_name).select(*columns))
            == expected_rows
        )
    assert (
        collect_sorted_rows(
            spark.read.schema(table.schema).parquet(table.path).select(*columns)
        )
        == expected_rows
    )
    assert count_rows_on_disk(table.path) == len(expected_rows)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted
