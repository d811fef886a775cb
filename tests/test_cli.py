"""Tests for the command-line interface. All names are synthetic."""

import pytest
from shiftbook.cli import main
from tests.support import collect_sorted_rows, write_delivery


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_cli


def test_close_month_writes_absence_report_from_files(spark, run, inboxes, tmp_path):
    input_args = ["--employees", inboxes[0], "--worktimes", inboxes[1]]
    run(
        "close-month",
        tmp_path / "tables",
        *input_args,
        "--month",
        1,
        "--year",
        2023,
        "--to",
        tmp_path
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "absent"))) == [
        (5, " "),
        (8, "Uma Ryś"),
    ]


def test_import_reports_rejected_file(run, tmp_path):
    invalid_file = write_delivery(tmp_path / "staff.csv", [("x", "Ewa")])
    output = run("import", tmp_path / "tables", "employee", invalid_file)
    assert "staff.csv" in output
    assert "line 2 is malformed" in output
    assert "tables/employee_files" in output


def test_strict_import_fails_with_rejection_reason(spark, tmp_path, capsys):
    invalid_file = write_delivery(tmp_path / "staff.csv", [(1, "Ewa"), (1, "Jan")])
    assert (
        main(["import", str(tmp_path / "tables"), "employee", invalid_file, "--strict"])
        == 1
    )
    assert "staff.csv: key 1 is repeated" in capsys.readouterr().err
