"""Tests for reading, importing and exporting delimited files. All file contents are synthetic."""

import os
from datetime import datetime

import pytest

from shiftbook import schemas
from shiftbook.deliveries.feeds import EMPLOYEE_FEED, parse_lines
from shiftbook.deliveries.queries import late_arrival_report
from shiftbook.plans.export import export_feed
from shiftbook.plans.queries import record_worktime_files
from shiftbook.plans.reconcile import reconcile_files
from shiftbook.plans.staging import DeliveryRecorder, IncrementalImport, import_files
from shiftbook.plans.warehouse import Warehouse
from shiftbook.sources.dataset import read_table
from shiftbook.sources.delimited import (
    restore_archived_positions,
    read_lines,
    restore_files,
)
from tests.support import (
    crash_before_publishing,
    frame,
    collect_sorted_rows,
    settings,
    write_delivery,
)

LINE_PARSING_CASES = {
    "2;": (2, "", None),
    "3": (3, "", None),
    ";Ewa": (0, "Ewa", None),
    ' +007 ;"A B"': (7, '"A B"', None),
    "4; x ": (4, " x ", None),
    "1;A;B": (1, "A;B", None),
    "-2147483648;" + "ż" * 255: (-(2**31), "ż" * 255, None),
    "5;" + "ż" * 256: (5, None, "full_name"),
    "x;" + "ż" * 256: (None, None, "employee_id"),
    "2147483648;D": (None, "D", "employee_id"),
    "7.0;D": (None, "D", "employee_id"),
    "\t": (None, "", "employee_id"),
}


def collect_numbered_lines(spark, inbox):
    return collect_sorted_rows(
        read_lines(spark, str(inbox)).select("file_id", "line_no", "raw_line")
    )


def test_fields_are_parsed_by_position_and_validated(spark):
    lines_df = frame(
        spark,
        enumerate(["0;header", "", "  ", *LINE_PARSING_CASES], 1),
        "line_no long, raw_line string",
    )
    parsed_rows = collect_sorted_rows(parse_lines(lines_df, EMPLOYEE_FEED))
    assert {row[1]: row[2:] for row in parsed_rows} == LINE_PARSING_CASES


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, line_end):
    lines = ["", "header", *(f"{i};{'ż' * (i % 9)}" * (i % 4) for i in range(300))]
    (tmp_path / "site a+b 100%.csv").write_bytes(
        line_end.join(lines).encode("utf-8-sig")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = collect_numbered_lines(spark, tmp_path)
    assert actual == [
        ("site a+b 100%.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]


def test_restored_files_preserve_line_order_across_part_files(spark, tmp_path):
    file_ids = [-(2**63), -5, 9, 10, 2**40]
    archived_rows = [
        (file_id, line_no, datetime(2023, 1, 1), f"{file_id};{line_no}")
        for file_id in file_ids
        for line_no in range(1, 40 if file_id == 9 else 3)
    ]
    restore_files(
        frame(spark, archived_rows, schemas.LINES), str(tmp_path), longest_part=2
    )
    actual = collect_numbered_lines(spark, tmp_path)
    assert [row[1:] for row in actual] == [
        (line_no, line) for _, line_no, _, line in archived_rows
    ]


def test_restores_non_contiguous_archived_line_numbers(spark, tmp_path):
    positions = [(-5, 1), (-5, 2), (2**40, -3), (2**40, 1), (2**40, 7), (2**40, 2**35)]
    lines_df = frame(
        spark,
        [(*pos, datetime(2023, 1, 1), str(pos)) for pos in positions],
        schemas.LINES,
    )
    restore_files(lines_df, str(tmp_path))
    restored_df = restore_archived_positions(
        read_lines(spark, str(tmp_path)).filter("line_no > 1"), lines_df
    )
    assert collect_sorted_rows(restored_df.drop("received_at")) == [
        (*pos, str(pos)) for pos in positions if pos[1] != 1
    ]


@pytest.mark.parametrize("stops_at", ["ledger", "staged"])
def test_interrupted_incremental_import_recovers_without_duplicates(
    spark, tmp_path, stops_at
):
    def make_job():
        warehouse = Warehouse(spark, str(tmp_path / "tables"))
        return IncrementalImport(warehouse, EMPLOYEE_FEED, str(tmp_path / "in"))

    write_delivery(tmp_path / "in" / "b.csv", [(1, "Ewa"), (2, "Jan")])
    with crash_before_publishing(getattr(make_job(), stops_at)):
        make_job().run()
    write_delivery(tmp_path / "in" / "a.csv", [(2, "Ola")])
    os.utime(
        write_delivery(tmp_path / "in" / "from long ago.csv", [(3, "Uma")]), (1, 1)
    )
    make_job().run()
    assert collect_sorted_rows(make_job().staged.read()) == [
        (1, "Ewa"),
        (2, "Jan"),
        (3, "Uma"),
    ]
    assert collect_sorted_rows(make_job().run()) == [(0, 0, 0, 3)]


def test_file_ids_increment_in_arrival_order_across_runs(spark, tmp_path):
    job = DeliveryRecorder(
        spark, str(tmp_path / "tables"), EMPLOYEE_FEED, str(tmp_path / "in")
    )
    for arrivals in ({"a.csv": 7200, "b.csv": 3600}, {"c.csv": 0}):
        for name, mtime in arrivals.items():
            os.utime(
                write_delivery(tmp_path / "in" / name, [(1, name)]), (mtime, mtime)
            )
        job.run()
    assert collect_sorted_rows(
        read_table(spark, job.target, "employee_lines").filter("line_no > 1")
    ) == [
        (1, 2, datetime(1970, 1, 1, 2), "1;b.csv"),
        (2, 2, datetime(1970, 1, 1, 3), "1;a.csv"),
        (3, 2, datetime(1970, 1, 1, 1), "1;c.csv"),
    ]


@pytest.mark.parametrize("kind", ["generated", "awkward"])
def test_recorded_and_archived_lines_produce_same_late_arrival_report(
    spark, folders, tmp_path, kind
):
    recorded_df = record_worktime_files(spark, folders[kind])
    recorded_df.write.parquet(str(tmp_path / "worktime_lines.parquet"))
    expected = collect_sorted_rows(late_arrival_report(spark, folders[kind]))
    assert collect_sorted_rows(late_arrival_report(spark, str(tmp_path))) == expected


def test_exported_files_have_header_crlf_and_no_quoting(spark, tmp_path):
    employees_df = frame(
        spark, [(1, ' "Ż"; \\ '), (2, None), (3, "a\r\nb")], schemas.EMPLOYEES
    )
    export_feed(
        employees_df.repartitionByRange(3, "employee_id"), EMPLOYEE_FEED, str(tmp_path)
    )
    file_contents = sorted(
        path.read_bytes().decode() for path in tmp_path.glob("employee/*.csv")
    )
    expected_lines = ['1; "Ż"; \\ ', "2;", "3;a  b"]
    assert file_contents == [
        f"employee_id;full_name\r\n{line}\r\n" for line in expected_lines
    ]
