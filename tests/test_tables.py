"""Tables must be readable by any client and remain unchanged after a failed write."""

import shutil
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, raise_error, when

from shiftbook.sources.locations import Location
from shiftbook.sources.namespace import Namespace
from shiftbook.sources.scratch import scratch_scope
from shiftbook.sources.tables import Table
from tests.support import (
    assert_sql_and_path_reads_match,
    crash_before_publishing,
    frame,
    collect_sorted_rows,
    count_rows_on_disk,
)

SCHEMA = "id bigint, month date, note string"
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
MARCH = date(2023, 3, 1)
ROWS = [(1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, None, "c")]


def make_notes_table(spark, root):
    return Table(
        Namespace(spark, str(root)), "notes", SCHEMA, partition_by="month", key="id"
    )


@pytest.fixture
def root(tmp_path):
    return tmp_path / "Ewa's 100%25 ż"


@pytest.fixture
def table(spark, root):
    table = make_notes_table(spark, root)
    table.replace(frame(spark, ROWS, SCHEMA))
    return table


@pytest.fixture
def inherited(spark, table, root, tmp_path):
    """Return a copy of the table to simulate files written by a previous run."""
    return make_notes_table(spark, shutil.copytree(root, tmp_path / "inherited"))


def test_unpublished_table_does_not_exist(spark, root):
    table = make_notes_table(spark, root)
    with crash_before_publishing(table):
        table.replace(frame(spark, ROWS, SCHEMA))
    assert not table.exists()
    assert not spark.catalog.tableExists(table.sql_name)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_existing_rows_and_leaves_no_partial_output(table, root):
    failing_df = table.read().withColumn(
        "note", when(col("id") == 2, raise_error("lost")).otherwise("x")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_sql_and_path_reads_match(table, ROWS)
    assert [path.name for path in root.iterdir()] == ["notes"]


def test_staged_write_reports_metrics_and_is_not_visible_until_published(spark, table):
    with scratch_scope():
        staged_write = table.draft(
            frame(spark, [(4, MARCH, "d")], SCHEMA), last=F.max("id")
        )
        assert staged_write.metrics == {"rows": 1, "last": 4}
        assert_sql_and_path_reads_match(table, ROWS)
        staged_write.publish()
    assert_sql_and_path_reads_match(table, [(4, MARCH, "d")])
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {table.sql_name}")) == [
        ("month=2023-03-01",)
    ]


def test_replace_partitions_overwrites_or_clears_only_given_partitions(spark, table):
    february_files = table.read([FEBRUARY]).inputFiles()
    table.replace_partitions([JANUARY, None], frame(spark, [(4, JANUARY, "d")], SCHEMA))
    assert_sql_and_path_reads_match(table, [(2, FEBRUARY, "b"), (4, JANUARY, "d")])
    assert collect_sorted_rows(table.read([FEBRUARY])) == [(2, FEBRUARY, "b")]
    assert table.read([FEBRUARY]).inputFiles() == february_files


def test_session_sees_new_writes_after_reading_table(spark, root):
    table = Table(Namespace(spark, str(root)), "plain", SCHEMA)
    table.create()
    assert_sql_and_path_reads_match(table, [])
    for row_count in (1, 2):
        table.append(frame(spark, ROWS[row_count - 1 : row_count], SCHEMA))
        assert_sql_and_path_reads_match(table, ROWS[:row_count])
    table.replace(table.read().filter("id = 2"))
    assert_sql_and_path_reads_match(table, ROWS[1:2])


def test_tagged_append_is_idempotent_across_compaction(spark, table):
    batch_df = frame(spark, [(4, JANUARY, "d")], SCHEMA)
    table.append(batch_df, "batch 7")
    table.compact()
    table.append(batch_df, "batch 7")
    assert collect_sorted_rows(table.read()) == [*ROWS, (4, JANUARY, "d")]
    assert len(table.read().inputFiles()) == 3


def test_parallel_write_produces_one_file_per_small_partition(spark, table):
    assert (
        len(table.replace(frame(spark, ROWS * 50, SCHEMA).repartition(8)).inputFiles())
        == 3
    )


def test_dictionary_page_size_is_capped_for_high_cardinality_column(spark, root):
    note = md5(expr("string(id div 4)")).alias("note")
    df = spark.range(40_000).select("id", lit(JANUARY).alias("month"), note)
    assert collect_sorted_rows(
        make_notes_table(spark, root).replace(df)
    ) == collect_sorted_rows(df)
    (file,) = root.rglob("*.parquet")
    column_metadata = pq.read_metadata(file).row_group(0).column(1)
    assert (
        0
        < column_metadata.data_page_offset - column_metadata.dictionary_page_offset
        <= 64 << 10
    )


def test_crash_at_any_rename_does_not_lose_or_duplicate_rows(
    spark, table, root, tmp_path, monkeypatch
):
    new_rows = [(4, JANUARY, "d"), (5, FEBRUARY, "e")]
    original_move_to = Location.move_to

    def write(target):
        target.replace_partitions([JANUARY], frame(spark, new_rows, SCHEMA), "batch 1")

    def move_or_crash(source, target):
        if next(rename_counter) == crash_index:
            raise OSError("simulated crash")
        original_move_to(source, target)

    for crash_index in range(5):
        rename_counter, folder = count(), shutil.copytree(
            root, tmp_path / f"stopped{crash_index}"
        )
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="simulated crash"
        ):
            patch.setattr(Location, "move_to", move_or_crash)
            write(make_notes_table(spark, folder))
        restarted_table = make_notes_table(
            spark, shutil.copytree(folder, tmp_path / f"restarted{crash_index}")
        )
        if crash_index:
            with pytest.raises(OSError, match="being published"):
                restarted_table.read()
        write(restarted_table)
        assert collect_sorted_rows(
            spark.table(restarted_table.sql_name).to(table.schema)
        ) == [*ROWS[1:], *new_rows]


def test_concurrent_writer_is_detected(spark, table, root):
    staged_write = table.draft(frame(spark, ROWS, SCHEMA), partitions=[])
    (root / "_incoming_notes").mkdir()
    with pytest.raises(FileExistsError):
        staged_write.publish()


def test_drop_removes_all_data_written_by_current_run(spark, table, root):
    (root / "keep.txt").write_text("not a table")
    table.replace_partitions(
        [JANUARY], frame(spark, [(4, JANUARY, "d")], SCHEMA), "batch 1"
    )
    table.compact()
    assert spark.catalog.getTable(table.sql_name).tableType == "MANAGED"
    for _ in range(2):
        table.drop()
        assert not spark.catalog.tableExists(table.sql_name)
        assert [path.name for path in root.iterdir()] == ["keep.txt"]


def test_table_from_previous_run_is_registered_unchanged(inherited):
    inherited.register()
    assert_sql_and_path_reads_match(inherited, ROWS)


def test_files_from_previous_run_are_archived_not_deleted(spark, inherited):
    root = Path(inherited.path).parent
    for note in "de":
        inherited.replace_partitions(
            [JANUARY], frame(spark, [(4, JANUARY, note)], SCHEMA)
        )
    assert_sql_and_path_reads_match(inherited, [*ROWS[1:], (4, JANUARY, "e")])
    assert count_rows_on_disk(root / "_replaced") == 1
    inherited.drop()
    assert not inherited.exists() and not spark.catalog.tableExists(inherited.sql_name)
    assert count_rows_on_disk(root / "_replaced") == 4
    visible_df = (
        spark.read.schema(SCHEMA).option("recursiveFileLookup", True).parquet(str(root))
    )
    assert visible_df.isEmpty()


def test_drop_preserves_unrelated_file_from_table_directory(table, root):
    (root / "notes" / "_remarks.txt").write_text("mine")
    table.drop()
    assert [path.read_text() for path in root.rglob("_remarks.txt")] == ["mine"]


def test_listing_preserves_special_characters_and_distinguishes_directories(
    spark, tmp_path
):
    files = {"a, b.csv", "50% {x}", "żółć\n"}
    folders = {"week 1", "_week=2"}
    for name in files:
        (tmp_path / name).touch()
    for name in folders:
        (tmp_path / name).mkdir()
    location = Location(spark, str(tmp_path))
    assert set(location.names()) == files | folders
    assert location.folder_names(lambda name: "=" not in name) == {"week 1"}
    assert (location / "week 1").names() == (location / "missing").names() == []


def test_non_table_directory_is_not_modified(spark, root):
    (root / "notes").mkdir(parents=True)
    (root / "notes" / "staff.csv").write_text("mine")
    table = make_notes_table(spark, root)
    for operation in (
        table.drop,
        table.create,
        lambda: table.replace(frame(spark, ROWS, SCHEMA)),
    ):
        with pytest.raises(FileExistsError, match="other than a finished table"):
            operation()
    assert [path.name for path in root.rglob("*")] == ["notes", "staff.csv"]


def test_conflicting_or_invalid_database_name_is_rejected(spark, table, tmp_path):
    conflicting_table = Table(
        Namespace(spark, str(tmp_path), table.namespace.name), "notes", SCHEMA
    )
    with pytest.raises(FileExistsError, match="another folder"):
        conflicting_table.drop()
    assert collect_sorted_rows(table.read()) == ROWS
    with pytest.raises(ValueError):
        Namespace(spark, str(tmp_path), "a; DROP TABLE b")
