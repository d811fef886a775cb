"""Tests for incomplete or corrupt deliveries. All test data is synthetic."""

import pytest

from shiftbook.deliveries.admission import RejectedFilesError
from shiftbook.deliveries.feeds import EMPLOYEE_FEED
from shiftbook.plans.staging import (
    DeliveryRecorder,
    IncrementalImport,
    import_files,
    line_table,
    verdict_table,
)
from shiftbook.plans.warehouse import Warehouse
from shiftbook.sources.delimited import Delivery, list_deliveries, read_lines
from shiftbook.streaming.lines import FileLanding
from tests.support import collect_sorted_rows, settings, write_delivery, write_parts


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def staged(warehouse, inbox, **options):
    return collect_sorted_rows(
        import_files(warehouse, EMPLOYEE_FEED, str(inbox), **options)
    )


def verdicts(warehouse):
    return collect_sorted_rows(verdict_table(warehouse, EMPLOYEE_FEED).read())


def test_bare_carriage_return_is_preserved_in_field(target, inbox):
    (inbox / "a [1].csv").write_bytes(
        b"id;name\r\n1;Ann\r7;Lee\r\n2;Bo\r\r\n3;\rCy\n4;Di"
    )
    assert staged(target, inbox, strict=True) == [
        (1, "Ann\r7;Lee"),
        (2, "Bo\r"),
        (3, "\rCy"),
        (4, "Di"),
    ]


@pytest.mark.parametrize("line", [b"\r", b"7\r;Lee", b"\r7;Lee"])
def test_carriage_return_is_not_trimmed_from_id(target, inbox, line):
    (inbox / "a.csv").write_bytes(b"id;name\r\n1;Ann\r\n" + line + b"\r\n")
    assert staged(target, inbox) == []
    assert verdicts(target) == [("a.csv", "malformed", 2, "line 3 is malformed")]


def test_line_boundaries_are_independent_of_input_splits(spark, inbox):
    lines = [f"{i};" + "ż\r" * (i % 3) for i in range(60)]
    (inbox / "a.csv").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 23}):
        actual = collect_sorted_rows(
            read_lines(spark, str(inbox)).select("line_no", "raw_line")
        )
    assert actual == list(enumerate(lines, 1))


def test_non_utf8_file_is_rejected_with_line_number(target, inbox):
    files = {
        "a_windows.csv": "id;name\r\nx;Ewa\r\n\r\n2;Michał\r\n".encode("cp1250"),
        "b_utf16.csv": "id;name\r\n3;Ola".encode("utf-16"),
        "c_header.csv": "id;imię\r\n4;Jan".encode("cp1250"),
        "d_cut_off.csv": "id;name\r\n5;Michał".encode()[:-1],
        "e_overlong.csv": b"id;name\r\n6\xc0\xbbUma",
        "f_surrogate.csv": b"id;name\r\n7;\xed\xa0\x80",
        "g_sound.csv": "id;name\r\n4;Michał �".encode(),
    }
    for name, content in files.items():
        (inbox / name).write_bytes(content)
    with pytest.raises(
        RejectedFilesError, match=r"6 file.*a_windows\.csv: line 4 is not UTF-8"
    ):
        staged(target, inbox, strict=True)
    assert not target.temp_employees.exists()

    assert staged(target, inbox, report_lines=True) == [(4, "Michał �")]
    assert [(verdict, reason) for _, verdict, _, reason in verdicts(target)] == [
        *(
            ("not_utf8", f"line {line_no} is not UTF-8")
            for line_no in (4, 1, 1, 2, 2, 2)
        ),
        ("loaded", None),
    ]
    assert collect_sorted_rows(
        line_table(target, EMPLOYEE_FEED).read().filter("file_id RLIKE '^[acg]'")
    ) == [
        ("a_windows.csv", 2, "conversion", False, None, None),
        ("a_windows.csv", 4, "encoding", False, None, None),
        ("c_header.csv", 2, None, False, 4, "Jan"),
        ("g_sound.csv", 2, None, True, 4, "Michał �"),
    ]


def test_stream_preserves_bare_carriage_return_and_quarantines_invalid_utf8(
    spark, inbox, tmp_path
):
    (inbox / "a.csv").write_bytes(b"header\r\n5;7;a\r6;b\r\n8;7;\xb3\r\n")
    job = FileLanding(spark, str(tmp_path / "landing"))
    job.drain(*job.watch(str(inbox)))
    assert collect_sorted_rows(job.result()) == [
        ("a.csv", 2, 5, 7, "a\r6", "b", "", "")
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("a.csv", 3, None, "encoding", "8;7;�")
    ]


def test_directory_without_success_marker_is_skipped_and_reserves_no_keys(
    target, inbox
):
    write_delivery(inbox / "a" / "part-0.csv", [(1, "Ewa")])
    assert staged(target, inbox) == []
    write_parts(inbox / "b", [(1, "Jan")], [(2, "Ola")])
    with pytest.raises(RejectedFilesError, match="a: it has no _SUCCESS yet"):
        staged(target, inbox, strict=True)
    assert staged(target, inbox) == [(1, "Jan"), (2, "Ola")]
    assert [row[:3] for row in verdicts(target)] == [
        ("a", "incomplete", 0),
        ("b", "loaded", 2),
    ]


@pytest.mark.parametrize("last_id, verdict", [(2, "loaded"), ("x", "malformed")])
def test_part_files_arriving_between_runs_load_atomically(
    target, inbox, last_id, verdict
):
    job = IncrementalImport(target, EMPLOYEE_FEED, str(inbox))
    write_delivery(inbox / "week" / "part-0.csv", [(1, "Ewa")])
    assert collect_sorted_rows(job.run()) == [(0, 0, 0, 0)]
    assert job.waiting() == [Delivery("week", "incomplete", "it has no _SUCCESS yet")]

    write_delivery(inbox / "week" / "part-1.csv", [(last_id, "Jan")])
    (inbox / "week" / "_SUCCESS").touch()
    job.run()
    assert [row[:3] for row in collect_sorted_rows(job.ledger.read())] == [
        ("week", verdict, 2)
    ]
    assert job.staged.read().count() == (2 if verdict == "loaded" else 0)


def test_part_files_arriving_between_runs_are_recorded_as_one_file(
    spark, inbox, tmp_path
):
    job = DeliveryRecorder(spark, str(tmp_path / "tables"), EMPLOYEE_FEED, str(inbox))
    write_delivery(inbox / "week" / "part-0.csv", [(1, "Ewa")])
    job.run()
    assert job.result().isEmpty()
    write_parts(inbox / "week", [(1, "Ewa")], [(2, "Jan")])
    job.run()
    assert collect_sorted_rows(job.result().drop("received_at")) == [
        (1, 1, "header", "week"),
        (1, 2, "1;Ewa", "week"),
        (1, 3, "2;Jan", "week"),
    ]


def test_root_success_marker_applies_only_to_partition_directories(spark, inbox):
    for folder in ("by_hand", "site=7", "with_summary"):
        write_delivery(inbox / folder / "part-0.csv", [])
    (inbox / "with_summary" / "_SUCCESS").write_text('{"files": 1}')

    def get_skip_reasons():
        return [delivery.obstacle for delivery in list_deliveries(spark, str(inbox))]

    assert get_skip_reasons() == ["incomplete", "incomplete", None]
    (inbox / "_SUCCESS").touch()
    assert get_skip_reasons() == ["incomplete", None, None]
