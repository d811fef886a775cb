"""Streaming results must be independent of batch boundaries, arrival order and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shiftbook import schemas
from shiftbook.deliveries.feeds import WORKTIME_FEED, malformed_lines
from shiftbook.sources.dataset import TABLES, read_table
from shiftbook.statements import statement
from shiftbook.streaming.announcements import PendingShiftBuffer
from shiftbook.streaming.duty import DutySessions, OvertimeAlerts
from shiftbook.streaming.lines import (
    FileLanding,
    ShiftDeduplicator,
    LatestShifts,
    LineIngestion,
    RejectionRateMonitor,
)
from shiftbook.streaming.staged import RunningTotals, ShiftValidation
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_sql_and_path_reads_match,
    assert_matches_sql,
    crash_before_publishing,
    rows_moved,
    collect_sorted_rows,
    make_stored_shift,
    write_delivery,
)

# Reference SQL statement name -> (job class, streaming input tables, static lookup tables).
JOBS = {
    "stream_import_worktime_files": (LineIngestion, ["worktime_lines"], []),
    "stream_upsert_latest_shift": (LatestShifts, ["worktime_lines"], []),
    "stream_drop_resent_lines": (ShiftDeduplicator, ["worktime_lines"], []),
    "stream_rejection_rate": (RejectionRateMonitor, ["worktime_lines"], []),
    "stream_await_employee": (
        PendingShiftBuffer,
        ["employee_lines", "worktime_lines"],
        [],
    ),
    "stream_validate_shifts": (ShiftValidation, ["temp_worktimes"], ["temp_employees"]),
    "stream_monthly_totals": (RunningTotals, ["temp_worktimes"], ["temp_employees"]),
    "stream_duty_sessions": (DutySessions, ["stored_worktimes"], []),
    "stream_overtime_alerts": (OvertimeAlerts, ["stored_worktimes"], []),
}


class StreamInputDir:
    """A streaming source directory that tests add rows to as Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def add(self, rows):
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        # Spark ignores names starting with an underscore, so it never reads a partial file.
        temp_path = self.folder / f"_{name}"
        pq.write_table(make_arrow_table(rows, self.stream.schema), temp_path)
        temp_path.rename(self.folder / name)
        return self.stream


def crash_after_its_batch(job):
    """Make a job fail after writing its tables but before checkpointing, forcing a batch replay."""
    process = job.process

    def process_and_crash(batch, tag):
        process(batch, tag)
        raise OSError("simulated crash")

    job.process = process_and_crash
    return job


def run_in_disorder(spark, data_dir, folder, name):
    job_class, stream_tables, lookup_tables = JOBS[name]
    rng, tables = random.Random(3), awkward.tables()
    feeds = [
        (
            StreamInputDir(spark, folder / table, TABLES[table]),
            rng.sample(tables[table], len(tables[table])),
        )
        for table in stream_tables
    ]

    def create_job():
        lookups = [read_table(spark, data_dir, table) for table in lookup_tables]
        return job_class(spark, str(folder / "target"), *lookups)

    def add_batch(batch_index):
        return [input_dir.add(rows[batch_index::3]) for input_dir, rows in feeds]

    create_job().drain(*add_batch(0))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crash_after_its_batch(create_job()).drain(*add_batch(1))
    create_job().compact()
    create_job().drain(*add_batch(2))
    return create_job()


@pytest.fixture(scope="module")
def finished(spark, folders, tmp_path_factory):
    """Run every job with out-of-order input, a crash, a compaction and two restarts."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(
                run_in_disorder,
                spark,
                folders["awkward"],
                tmp_path_factory.mktemp(name),
                name,
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_out_of_order_input_and_batch_replay(
    finished, folders, name
):
    assert_matches_sql(
        finished[name].result().result(), folders["awkward"], statement(name)
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_upsert_latest_shift", "current"),
        ("stream_duty_sessions", "sessions"),
        ("stream_overtime_alerts", "alerts"),
    ],
)
def test_direct_parquet_read_returns_final_rows(spark, finished, folders, name, table):
    job = finished[name].result()
    parquet_df = spark.read.parquet(f"{job.target}/{table}").drop("bucket", "part")
    assert_matches_sql(parquet_df, folders["awkward"], statement(name))
    assert_sql_and_path_reads_match(
        getattr(job, table), collect_sorted_rows(getattr(job, table).read())
    )


def test_every_malformed_line_is_quarantined_once(spark, finished, folders):
    lines = read_table(spark, folders["awkward"], "worktime_lines")
    quarantine = finished["stream_import_worktime_files"].result().quarantine
    assert collect_sorted_rows(quarantine.read()) == collect_sorted_rows(
        malformed_lines(lines, WORKTIME_FEED)
    )


def test_small_files_can_be_compacted_between_runs(spark, tmp_path):
    job = LineIngestion(spark, str(tmp_path / "target"))
    lines = StreamInputDir(spark, tmp_path / "lines", schemas.LINES)
    for file_id in range(5):
        job.drain(lines.add([(file_id, 2, datetime(2023, 1, 10), "5;7")]))
        if file_id == 3:
            job.compact()
    assert [row[0] for row in collect_sorted_rows(job.result())] == list(range(5))
    assert len(job.result().inputFiles()) == 2


def test_delivered_files_are_ingested_incrementally(spark, tmp_path):
    def ingest(job):
        job.drain(*job.watch(str(tmp_path / "in")))
        return job

    # The file contents are synthetic test data.
    write_delivery(tmp_path / "in" / "a.csv", [(5, 7, "2.01.2023"), ("x", 7)])
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        ingest(crash_after_its_batch(FileLanding(spark, str(tmp_path / "target"))))
    write_delivery(tmp_path / "in" / "b.csv", [(), (5, 8)])
    job = ingest(FileLanding(spark, str(tmp_path / "target")))
    ingested_rows = [row[:5] for row in collect_sorted_rows(job.result())]
    assert ingested_rows == [("a.csv", 2, 5, 7, "2.01.2023"), ("b.csv", 3, 5, 8, "")]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("a.csv", 3, "id", "conversion", "x;7")
    ]


def test_multipart_delivery_is_ingested_exactly_once_after_success_marker(
    spark, tmp_path
):
    def ingest(prepare=lambda job: job):
        job = prepare(FileLanding(spark, str(tmp_path / "target")))
        job.drain(*job.watch(str(tmp_path / "in")))
        return [
            row[:3] for row in collect_sorted_rows(job.result())
        ], job.inbox.waiting()

    # The file contents are synthetic test data.
    week_dir = tmp_path / "in" / "week"
    single_file_row = ("a.csv", 2, 1)
    write_delivery(tmp_path / "in" / "a.csv", [(1, 7)])
    write_delivery(week_dir / "part-1.csv", [(3, 7)])
    assert ingest() == (
        [single_file_row],
        [("week", "incomplete", "it has no _SUCCESS yet")],
    )

    write_delivery(week_dir / "part-0.csv", [(2, 7)])
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        ingest(crash_after_its_batch)
    # The marker arrives with no new data files, while an already written batch awaits replay.
    (week_dir / "_SUCCESS").touch()
    assert (
        ingest() == ingest() == ([single_file_row, ("week", 2, 2), ("week", 3, 3)], [])
    )


def measure_incremental_batch_io(
    spark, folder, job_class, initial_batch, incremental_batch
):
    """Count the rows a job reads and writes in its own tables for a small batch after a large one."""
    job = job_class(spark, str(folder / "target"))
    inputs = [
        StreamInputDir(spark, folder / str(n), schema)
        for n, schema in enumerate(job_class.inputs)
    ]
    job.drain(*map(StreamInputDir.add, inputs, initial_batch))
    with rows_moved(spark, folder / "target") as io_counts:
        job.drain(*map(StreamInputDir.add, inputs, incremental_batch))
    return io_counts["read"], io_counts["wrote"]


def make_large_line_batch():
    return [(1, n + 2, datetime(2023, 1, 10), f"{n};{n % 800}") for n in range(40_000)]


def make_year_of_shifts():
    days = [datetime(2022, 1, 1, 8) + timedelta(day) for day in range(250)]
    return [
        make_stored_shift(0, employee, day, 9)
        for employee in range(160)
        for day in days
    ]


def test_new_shift_does_not_read_or_rewrite_existing_rows(spark, tmp_path):
    new_rows = [(2, 2, datetime(2023, 2, 1), "40000;8")]
    assert measure_incremental_batch_io(
        spark, tmp_path, LatestShifts, [make_large_line_batch()], [new_rows]
    ) == (0, 1)


def test_correction_scans_one_page_and_rewrites_one_bucket(spark, tmp_path):
    correction = [(2, 2, datetime(2023, 2, 1), "5;8")]
    rows_per_page = 2**12
    rows_per_bucket = 2**14
    io_counts = measure_incremental_batch_io(
        spark, tmp_path, LatestShifts, [make_large_line_batch()], [correction]
    )
    assert io_counts == (rows_per_page + rows_per_bucket, rows_per_bucket)


def test_correction_does_not_rewrite_other_files_in_bucket(spark, tmp_path):
    job = LatestShifts(spark, str(tmp_path / "target"))
    lines = StreamInputDir(spark, tmp_path / "lines", schemas.LINES)
    job.drain(lines.add(make_large_line_batch()))
    job.drain(lines.add([(2, 2, datetime(2023, 2, 1), "40000;8")]))
    with rows_moved(spark, tmp_path / "target") as io_counts:
        job.drain(lines.add([(3, 2, datetime(2023, 2, 2), "40000;9")]))
    assert (io_counts["wrote"], job.result().count()) == (1, 40_001)
    corrected_df = (
        job.result().filter("id = 40000").select("employee_id", "file_id", "line_count")
    )
    assert collect_sorted_rows(corrected_df) == [(9, 3, 2)]


def test_duplicate_line_is_detected_by_scanning_one_page(spark, tmp_path):
    duplicate_rows = [(2, 2, datetime(2023, 2, 1), "5;5")]
    assert measure_incremental_batch_io(
        spark, tmp_path, ShiftDeduplicator, [make_large_line_batch()], [duplicate_rows]
    ) == (2**12, 0)


@pytest.mark.parametrize(
    "is_announcement, most", [(False, (0, 1)), (True, (8000, 4000))]
)
def test_buffered_lines_are_rescanned_only_when_employee_record_arrives(
    spark, tmp_path, is_announcement, most
):
    line_metadata = (2, 2, datetime(2023, 1, 11))
    incremental_batch = (
        [[(*line_metadata, "7;Ewa")], []]
        if is_announcement
        else [[], [(*line_metadata, "5;7")]]
    )
    rows_read, rows_written = measure_incremental_batch_io(
        spark,
        tmp_path,
        PendingShiftBuffer,
        [[], make_large_line_batch()],
        incremental_batch,
    )
    assert rows_read <= most[0] and rows_written <= most[1]


def test_releasing_buffered_line_rewrites_only_its_file(spark, tmp_path):
    job = PendingShiftBuffer(spark, str(tmp_path / "target"), buckets=1)
    employees, shifts = (
        StreamInputDir(spark, tmp_path / name, schemas.LINES)
        for name in ("roster", "shifts")
    )
    monday, tuesday, friday = (datetime(2023, 2, day) for day in (6, 7, 10))
    new_employee_shifts = [(2, line, monday, f"5;{900 + line}") for line in (2, 3, 4)]
    job.drain(employees.add([]), shifts.add(make_large_line_batch()))
    job.drain(
        employees.add([(3, 2, tuesday, "902;Ewa")]), shifts.add(new_employee_shifts)
    )
    with rows_moved(spark, tmp_path / "target" / "held") as io_counts:
        with crash_before_publishing(job.held):
            job.drain(employees.add([(4, 2, friday, "903;Jan")]), shifts.stream)
        job.drain(employees.stream, shifts.stream)
    status_df = (
        job.result()
        .filter("file_id = 2")
        .select("employee_id", "status", "released_at")
    )
    assert collect_sorted_rows(status_df) == [
        (902, "waited", tuesday),
        (903, "waited", friday),
        (904, "unmatched", None),
    ]
    assert (io_counts["wrote"], job.result().count()) == (3, 40_003)


def test_late_shift_scans_two_weeks_and_rewrites_one(spark, tmp_path):
    late_shifts = [make_stored_shift(1, 7, "2022-03-02 18:00:00", 1)]
    io_counts = measure_incremental_batch_io(
        spark, tmp_path, DutySessions, [make_year_of_shifts()], [late_shifts]
    )
    assert io_counts == ((14 + 7) * 160, 7 * 160)


def test_overtime_after_limit_is_exceeded_does_not_read_daily_rows(spark, tmp_path):
    new_shifts = [make_stored_shift(1, 7, "2022-12-01 08:00:00", 9)]
    rows_read, rows_written = measure_incremental_batch_io(
        spark, tmp_path, OvertimeAlerts, [make_year_of_shifts()], [new_shifts]
    )
    # One daily row is appended, and one bucket each of `standings` and `alerts` is rewritten.
    assert 0 < rows_read < 30 and rows_written == 1 + 2 * rows_read


@pytest.mark.parametrize("stops_at", ["days", "alerts", "standings"])
def test_batch_is_counted_once_after_crash_between_table_writes(
    spark, tmp_path, stops_at
):
    job = OvertimeAlerts(spark, str(tmp_path / "target"), limit=3600)
    shifts = StreamInputDir(spark, tmp_path / "shifts", schemas.WORKTIMES)
    job.drain(shifts.add([make_stored_shift(1, 1, "2023-05-01 08:00:00", 10)]))
    with crash_before_publishing(getattr(job, stops_at)):
        job.drain(shifts.add([make_stored_shift(2, 1, "2023-06-01 08:00:00", 9)]))
    job.drain(shifts.stream)
    assert collect_sorted_rows(job.result()) == [
        (1, 2023, date(2023, 5, 1), 7200, 10800)
    ]
    assert collect_sorted_rows(job.standings.read()) == collect_sorted_rows(
        job.alerts.read()
    )


def test_late_shift_merges_sessions_across_month_boundary(spark, tmp_path):
    job = DutySessions(spark, str(tmp_path / "target"))
    shifts = StreamInputDir(spark, tmp_path / "shifts", schemas.WORKTIMES)
    shifts_with_gap = [
        make_stored_shift(1, 1, "2023-01-31 12:00:00", 8),
        make_stored_shift(2, 1, "2023-02-01 06:00:00", 1),
    ]
    job.drain(shifts.add(shifts_with_gap))
    assert job.result().count() == 2
    job.drain(shifts.add([make_stored_shift(3, 1, "2023-01-31 22:00:00", 6)]))
    assert collect_sorted_rows(job.result()) == [
        (1, datetime(2023, 1, 31, 12), datetime(2023, 2, 1, 7), 3, 54000)
    ]


def test_alert_is_raised_immediately_and_backdated_by_late_shift(spark, tmp_path):
    job = OvertimeAlerts(spark, str(tmp_path / "target"), limit=3600)
    shifts = StreamInputDir(spark, tmp_path / "shifts", schemas.WORKTIMES)
    query = job.start(shifts.stream, every="100 milliseconds")

    def add_shift_and_get_alerts(start, hours):
        shifts.add([make_stored_shift(1, 1, start, hours)])
        query.processAllAvailable()
        return collect_sorted_rows(job.result())

    try:
        assert add_shift_and_get_alerts("2023-05-01 08:00:00", 9) == []
        assert add_shift_and_get_alerts("2023-06-01 08:00:00", 9) == [
            (1, 2023, date(2023, 6, 1), 7200, 7200)
        ]
        assert add_shift_and_get_alerts("2023-02-01 08:00:00", 10) == [
            (1, 2023, date(2023, 2, 1), 7200, 14400)
        ]
    finally:
        query.stop()


def test_pending_shift_is_released_then_backdated_by_earlier_employee_record(
    spark, tmp_path
):
    job = PendingShiftBuffer(spark, str(tmp_path / "target"))
    employees, shifts = (
        StreamInputDir(spark, tmp_path / name, schemas.LINES)
        for name in ("roster", "shifts")
    )
    shifts.add([(1, 2, datetime(2023, 1, 10), "5;7")])

    def add_employee_and_get_status(received_at):
        job.drain(employees.add([(1, 2, received_at, "7;Ewa Żak")]), shifts.stream)
        return collect_sorted_rows(job.result().select("status", "released_at"))

    assert add_employee_and_get_status(datetime(2023, 1, 24, 0, 0, 1)) == [
        ("unmatched", None)
    ]
    assert add_employee_and_get_status(datetime(2023, 1, 24)) == [
        ("waited", datetime(2023, 1, 24))
    ]
    assert add_employee_and_get_status(datetime(2023, 1, 10)) == [
        ("known", datetime(2023, 1, 10))
    ]
