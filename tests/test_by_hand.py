"""Small test cases with hand-computed expected rows, plus invariants that hold on any dataset.

All names and file contents are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shiftbook.catalog import QUERIES
from shiftbook.sources.dataset import read_shifts
from tests import golden
from tests.support import collect_sorted_rows, make_stored_shift, write_data_folder

SECONDS_PER_HOUR = 3600
DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
STAGING_TABLES = {
    "temp_employees": golden.STAGED_EMPLOYEES,
    "temp_worktimes": golden.STAGED_WORKTIMES,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return collect_sorted_rows(
            QUERIES[name](spark, write_data_folder(tmp_path, **tables))
        )

    return run_query


@pytest.fixture
def generated(spark, folders):
    return lambda name: QUERIES[name](spark, folders["generated"]).toArrow().to_pandas()


def at(day, hour=0):
    """Return the timestamp for a day and hour, where day 1 is 2023-01-01 and day 2 is a Monday."""
    return datetime(2022, 12, 31) + timedelta(days=day, hours=hour)


def parse_day(day):
    return at(day).date()


def shifts(*rows):
    """Build stored shift rows from (employee ID, day, start hour, duration in hours) tuples."""
    return [
        make_stored_shift(n, row[0], at(*row[1:3]), row[3])
        for n, row in enumerate(rows, start=1)
    ]


def files(*file_specs):
    """Build archived line rows from one (arrival day, *data lines) tuple per file."""
    return [
        (file_id, line_no, at(day), raw_line)
        for file_id, (day, *lines) in enumerate(file_specs, start=1)
        for line_no, raw_line in enumerate(["header", *lines], start=1)
    ]


def line(shift_id, employee_id, day, stop_time="16:00:00"):
    return f"{shift_id};{employee_id};{day}.01.2023;8:00:00;{day}.01.2023;{stop_time}"


def test_daily_timesheet(run):
    worktimes = shifts((1, 2, 22, 8), (1, 3, 5, 2), (1, 4, 16, 8), (1, 9, 8, 0))
    assert run("daily_timesheet", stored_worktimes=worktimes) == [
        (1, parse_day(2), 1, 2 * SECONDS_PER_HOUR, 0, at(2, 22), at(3)),
        (
            1,
            parse_day(3),
            2,
            8 * SECONDS_PER_HOUR,
            6 * SECONDS_PER_HOUR,
            at(3),
            at(3, 7),
        ),
        (1, parse_day(4), 1, 8 * SECONDS_PER_HOUR, 0, at(4, 16), at(5)),
    ]


def test_hours_rollup(run):
    worktimes = shifts((1, 0, 20, 10), (1, 2, 8, 8), (2, 33, 8, 9))
    assert run("hours_rollup", stored_worktimes=worktimes) == [
        ("all", "all", 3, 27 * SECONDS_PER_HOUR, 3 * SECONDS_PER_HOUR, 2, 2),
        ("month", "2022-12", 1, 10 * SECONDS_PER_HOUR, 2 * SECONDS_PER_HOUR, 1, 1),
        ("month", "2023-01", 1, 8 * SECONDS_PER_HOUR, 0, 1, 0),
        ("month", "2023-02", 1, 9 * SECONDS_PER_HOUR, SECONDS_PER_HOUR, 1, 1),
        ("quarter", "2022-Q4", 1, 10 * SECONDS_PER_HOUR, 2 * SECONDS_PER_HOUR, 1, 1),
        ("quarter", "2023-Q1", 2, 17 * SECONDS_PER_HOUR, SECONDS_PER_HOUR, 2, 1),
        ("year", "2022", 1, 10 * SECONDS_PER_HOUR, 2 * SECONDS_PER_HOUR, 1, 1),
        ("year", "2023", 2, 17 * SECONDS_PER_HOUR, SECONDS_PER_HOUR, 2, 1),
    ]


def test_top_overtime_per_month(run):
    worktimes = shifts(
        (0, 2, 8, 12), *((n, 2, 8, 10) for n in range(1, 11)), (11, 2, 8, 9)
    )
    actual = run(
        "top_overtime_per_month",
        stored_employees=[(0, "Ewa")],
        stored_worktimes=worktimes,
    )
    tied_rows = [
        (JANUARY, n, None, 2 * SECONDS_PER_HOUR, 2, 2 / 25) for n in range(1, 11)
    ]
    assert actual == [(JANUARY, 0, "Ewa", 4 * SECONDS_PER_HOUR, 1, 4 / 25), *tied_rows]


def test_overtime_by_shift_day_week(run):
    worktimes = shifts(
        (1, 2, 6, 5), (1, 2, 14, 5), (1, 3, 8, 20), (1, 8, 20, 11), (1, 9, 8, 7)
    )
    assert run("overtime_by_shift_day_week", stored_worktimes=worktimes) == [
        (
            1,
            parse_day(2),
            41 * SECONDS_PER_HOUR,
            15 * SECONDS_PER_HOUR,
            17 * SECONDS_PER_HOUR,
            SECONDS_PER_HOUR,
        ),
        (1, parse_day(9), 7 * SECONDS_PER_HOUR, 0, 0, 0),
    ]


def test_rolling_weekly_hours(run):
    worktimes = shifts((1, 2, 0, 816), (1, 2 + 16 * 7, 8, 17), (1, 2 + 17 * 7, 8, 17))
    assert run("rolling_weekly_hours", stored_worktimes=worktimes) == [
        (1, parse_day(2), 816 * SECONDS_PER_HOUR, 816 * SECONDS_PER_HOUR, 48, False),
        (1, parse_day(114), 17 * SECONDS_PER_HOUR, 833 * SECONDS_PER_HOUR, 49, True),
        (1, parse_day(121), 17 * SECONDS_PER_HOUR, 34 * SECONDS_PER_HOUR, 2, False),
    ]


def test_night_and_weekend_hours(run):
    friday_evening = (1, 6, 20, 11)
    new_years_eve = (1, 0, 23, 26)
    worktimes = shifts(friday_evening, new_years_eve)
    assert run("night_and_weekend_hours", stored_worktimes=worktimes) == [
        (1, DECEMBER, 0, SECONDS_PER_HOUR, 16 * SECONDS_PER_HOUR, 9 * SECONDS_PER_HOUR),
        (
            1,
            JANUARY,
            2 * SECONDS_PER_HOUR,
            2 * SECONDS_PER_HOUR,
            SECONDS_PER_HOUR,
            6 * SECONDS_PER_HOUR,
        ),
    ]


def test_absence_spells(run):
    worktimes = shifts((1, 2, 8, 8), (1, 9, 8, 8), (1, 17, 8, -1), (2, 24, 8, 8))
    assert run("absence_spells", stored_worktimes=worktimes) == [
        (1, parse_day(10), parse_day(16), 5, False),
        (1, parse_day(18), parse_day(24), 5, True),
    ]


def test_work_streaks(run):
    daily_shifts = [(1, day, 8, 8) for day in (-2, -1, 0, 1, 2, 2, 5, 6, 7, 8, 9)]
    actual = run(
        "work_streaks",
        stored_worktimes=shifts(*daily_shifts, (1, 3, 8, 0), (1, 4, 8, -1)),
    )
    assert actual == [(1, parse_day(-2), parse_day(3), 6, 7, 48 * SECONDS_PER_HOUR)]


def test_workforce_movement(run):
    worktimes = shifts(
        (1, 0, 8, 8), (1, 2, 8, 8), (2, 2, 8, 8), (2, 70, 8, 8), (3, 70, 8, 8)
    )
    assert run("workforce_movement", stored_worktimes=worktimes) == [
        (DECEMBER, 1, 1, 0, 0, 0),
        (JANUARY, 2, 1, 1, 0, 0),
        (FEBRUARY, 0, 0, 0, 0, 2),
        (date(2023, 3, 1), 2, 1, 0, 1, 0),
    ]


def test_hourly_staffing(run):
    worktimes = shifts(
        (1, 2, 8.5, 1.5), (1, 2, 9.25, 0.25), (2, 2, 9.75, 0.5), (3, 2, 9, 0)
    )
    assert run("hourly_staffing", stored_worktimes=worktimes) == [
        (at(2, 8), 1, 1, 1800),
        (at(2, 9), 3, 2, 5400),
        (at(2, 10), 1, 1, 900),
    ]


def test_daily_peak_on_duty(run):
    worktimes = shifts((1, 2, 6, 8), (2, 2, 14, 10), (3, 2, 22, 8), (3, 3, 6, 1))
    assert run("daily_peak_on_duty", stored_worktimes=worktimes) == [
        (parse_day(2), 2, at(2, 22), 0),
        (parse_day(3), 1, at(3), 1),
    ]


def test_foreign_key_audit(run):
    worktimes = shifts((1, 2, 8, 8), (50, 2, 8, 8), (None, 2, 8, 8), (50, 3, 8, 8))
    stored_tables = {"stored_employees": [(50, "Left")], "stored_worktimes": worktimes}
    assert run("foreign_key_audit", **stored_tables, **STAGING_TABLES) == [
        ("roster_swap", 50, 2, 2, 4),
        ("staged", 999, 2, 14, 17),
        ("stored", 1, 1, 1, 1),
    ]


def test_unusual_shift_lengths(run):
    lengths_by_employee = {1: [1, 3, 7, 7, 8, 8.5, 9, 9, 13, 13.5], 2: [8] * 8 + [30]}
    worktimes = shifts(
        *(
            (e, 2, 8, hours)
            for e, lengths in lengths_by_employee.items()
            for hours in lengths
        )
    )
    assert run("unusual_shift_lengths", stored_worktimes=worktimes) == [
        (1, 1, SECONDS_PER_HOUR, 8 * SECONDS_PER_HOUR, SECONDS_PER_HOUR, "short"),
        (10, 1, 48600, 8 * SECONDS_PER_HOUR, SECONDS_PER_HOUR, "long"),
    ]


def test_duplicate_key_audit(run):
    employee_lines = files((1, "7;Ewa", "+7;Ewa", "8;Jan"), (2, "007;ewa", "8x;Jan"))
    worktime_lines = files((1, line(7, 1, 2)), (2, line(7, "01", 2), line(8, 1, 2)))
    assert run(
        "duplicate_key_audit",
        employee_lines=employee_lines,
        worktime_lines=worktime_lines,
    ) == [
        ("employee", 7, 3, 2, 2, 1, 2),
        ("worktime", 7, 2, 2, 1, 1, 2),
    ]


def test_employee_name_history(run):
    employee_lines = files(
        (1, "7;Ewa"), (2, "7;Ewa 2", "7;Ewa"), (3, "7;Eva"), (4, "7;Ewa", "-1;Jan")
    )
    assert run("employee_name_history", employee_lines=employee_lines) == [
        (7, 1, "Ewa", at(1), at(3), 2),
        (7, 2, "Eva", at(3), at(4), 1),
        (7, 3, "Ewa", at(4), None, 1),
    ]


def test_late_arrival_report(run):
    first_file = (
        20,
        line(1, 1, 21),
        line(2, 1, 18),
        line(3, 1, 6),
        line(4, 1, 5),
        line(5, -1, 2),
    )
    resent_file = (90, line(1, 1, 2), line(5, 1, 2))
    actual = run("late_arrival_report", worktime_lines=files(first_file, resent_file))
    assert actual == [(JANUARY, 4, 1, 2, 15)]


def test_hours_as_known_at_close(run):
    before_close = (40, line(1, 1, 2), line(2, 1, 3), line(3, 2, 3))
    at_close = (
        41,
        line(1, 1, 2, "18:00:00"),
        line(3, 2, 3, "unreadable"),
        line(4, 3, 9),
    )
    assert run(
        "hours_as_known_at_close", worktime_lines=files(before_close, at_close)
    ) == [
        (1, 2, 16 * SECONDS_PER_HOUR, 2, 18 * SECONDS_PER_HOUR, 2 * SECONDS_PER_HOUR),
        (2, 1, 8 * SECONDS_PER_HOUR, 0, 0, -8 * SECONDS_PER_HOUR),
        (3, 0, 0, 1, 8 * SECONDS_PER_HOUR, 8 * SECONDS_PER_HOUR),
    ]


def test_roster_as_of_arrival(run):
    employee_lines = files((5, "7;Ewa 1"), (9, "7;Ewa 2", "7;Ewa"))
    worktime_lines = files((4, "1;7"), (5, "2;7"), (9, "3;7"))
    assert run(
        "roster_as_of_arrival",
        employee_lines=employee_lines,
        worktime_lines=worktime_lines,
    ) == [
        (1, 2, 1, 7, None, None, "unknown"),
        (2, 2, 2, 7, 1, "Ewa 1", "rejected"),
        (3, 2, 3, 7, 2, "Ewa", "valid"),
    ]


def test_rule_violation_summary(run):
    counts = [("E1", 10, 1, 0), ("E2", 10, 1, 1), ("E3", 10, 3, 2), ("R1", 12, 2, 2)]
    counts += [("W1", 19, 1, 1), ("W2", 19, 1, 1), ("W3", 19, 3, 2), ("W4", 19, 2, 0)]
    expected = [(*row, row[2] / row[1]) for row in (*counts, ("W5", 19, 2, 1))]
    assert run("rule_violation_summary", **STAGING_TABLES) == expected


def test_stored_rule_violations(run):
    worktimes = shifts((1, 2, 8, 8), (2, 2, 8, 8), (1, 2, 8, -1))
    worktimes.append((4, 1, None, None, parse_day(2), "08:00:00"))
    employees = [(1, "Ewa"), (2, None)]
    actual = run(
        "stored_rule_violations", stored_employees=employees, stored_worktimes=worktimes
    )
    assert [row[1:3] for row in actual] == [(2, "E2"), (2, "R1"), (3, "W5"), (4, "W3")]


def test_hours_lost_to_rejected_employees(run):
    assert run("hours_lost_to_rejected_employees", **STAGING_TABLES) == [
        (
            3,
            "rejected",
            "Igor Sęk7",
            1,
            8 * SECONDS_PER_HOUR,
            0,
            parse_day(9),
            parse_day(9),
        ),
        (999, "missing", None, 1, 8 * SECONDS_PER_HOUR, 0, parse_day(9), parse_day(9)),
    ]


def test_false_absences(run):
    stop_times = [(1, ""), (1, "7:00:00"), (2, ""), (2, "9:00:00"), (3, ""), (4, "")]
    staged_rows = [
        (n, e, "2.01.2023", "8:00:00", "2.01.2023", stop)
        for n, (e, stop) in enumerate(stop_times)
    ]
    employees = [(1, "Ewa"), (2, "Jan"), (3, "Ola"), (4, "Uma 4")]
    staging_tables = {"temp_employees": employees, "temp_worktimes": staged_rows}
    actual = run(
        "false_absences",
        **staging_tables,
        stored_worktimes=shifts((3, 9, 8, 8), (1, 40, 8, 8)),
    )
    assert actual == [(1, JANUARY, "Ewa", 2, 1)]


def test_staging_column_profile(run):
    employees = [(9, "ż😀"), (10, "ż😀"), (-11, ""), (12, ""), (13, None)]
    actual = run("staging_column_profile", temp_employees=employees)
    assert actual[:2] == [
        ("temp_employees", "employee_id", 5, 0, 0, 5, 3, "-11", 1),
        ("temp_employees", "full_name", 5, 1, 2, 2, 2, "", 2),
    ]
    assert [row[2:] for row in actual[2:]] == [(0, 0, 0, 0, None, None, 0)] * 6


def test_datetime_format_census(run):
    staged_rows = [
        (1, 5, "2.01.2023", "7:05:00 AM", None, "٣"),
        (2, None, "1.02.2023", "7:05 ż", "", "٣"),
    ]
    assert run("datetime_format_census", temp_worktimes=staged_rows) == [
        ("start_date", "9.99.9999", 2, 1, "1.02.2023"),
        ("start_time", "9:99 a", 1, 0, "7:05 ż"),
        ("start_time", "9:99:99 a", 1, 1, "7:05:00 AM"),
        ("stop_date", "", 2, 1, ""),
        ("stop_time", "٣", 2, 1, "٣"),
    ]


def test_repair_employee_names(run):
    employees = [(0, " Zoé--O'Hara 2"), (3, "42"), (4, ""), (5, "Jan"), (-1, "Adam#")]
    actual = run(
        "repair_employee_names", **{**STAGING_TABLES, "temp_employees": employees}
    )
    assert actual == [(*employees[0], "Zoé O Hara", 7), (3, "42", None, 1)]


def test_repair_rejected_shifts(run):
    staged_rows = [
        (1, 7, "2023-01-02", " 22:00", "2/1/2023", "6:00:00.9"),
        (2, 7, "2.01.2023", "10:00:00", "2.01.2023", "24:00:00"),
        (3, 7, "2.01.2023", "9:59:59", "2.01.2023", "24:00:00"),
        (4, 7, "31.02.2023", "8:00", "1.03.2023", "9:00"),
        (5, 7, "2.01.2023", "8:00:00", "2.01.2023", "9:00:00"),
    ]
    assert run("repair_rejected_shifts", temp_worktimes=staged_rows) == [
        (1, 7, True, at(2, 22), at(3, 6)),
        (2, 7, True, at(2, 10), at(3)),
        (3, 7, False, None, None),
        (4, 7, False, None, None),
    ]


def test_run_report_requests(run):
    calls = [("hours", 1), ("overtime", 1), ("absent", 1), ("absent", 13)]
    calls += [("Hours", 1), ("hours", 0)]
    requests = [(request_id, *call, 2023) for request_id, call in enumerate(calls)]
    employees = [(1, "Ewa"), (2, "Jan")]
    worktimes = shifts((1, 2, 8, 26 / 3))
    stored_tables = {"stored_employees": employees, "stored_worktimes": worktimes}
    assert run("run_report_requests", report_requests=requests, **stored_tables) == [
        (0, "hours", 1, "Ewa", Decimal("8.666666")),
        (1, "overtime", 1, "Ewa", Decimal("0.666666")),
        (2, "absent", 2, "Jan", None),
        (3, "absent", 1, "Ewa", None),
        (3, "absent", 2, "Jan", None),
    ]


def test_time_breakdowns_sum_to_total_shift_seconds(spark, folders, generated):
    ((total_seconds,),) = collect_sorted_rows(
        read_shifts(spark, folders["generated"]).groupBy().sum("seconds")
    )
    for query_name in ("daily_timesheet", "hourly_staffing", "rolling_weekly_hours"):
        assert generated(query_name).seconds.sum() == total_seconds
    assert (
        generated("night_and_weekend_hours").filter(like="_seconds").to_numpy().sum()
        == total_seconds
    )
    assert set(generated("hours_rollup").groupby("level").seconds.sum()) == {
        total_seconds
    }


def test_query_results_satisfy_consistency_invariants(generated):
    weekly_overtime = generated("overtime_by_shift_day_week")
    assert (
        weekly_overtime.day_overtime_seconds >= weekly_overtime.shift_overtime_seconds
    ).all()
    movement = generated("workforce_movement").sort_values("month_start")
    assert (
        movement.active == movement.joined + movement.stayed + movement.returned
    ).all()
    assert (
        movement.active.shift(fill_value=0) == movement.stayed + movement.dropped
    ).all()
    duplicate_keys = generated("duplicate_key_audit")
    for column in ("file_count", "version_count"):
        assert duplicate_keys[column].between(1, duplicate_keys.line_count).all()
    rule_summary = generated("rule_violation_summary").set_index("rule_id")
    assert rule_summary.violations.sum() == len(generated("validation_error_log"))
    format_counts = generated("datetime_format_census")
    assert set(format_counts.groupby("column_name").row_count.sum()) == {
        rule_summary.checked_rows["W1"]
    }
    proposed_names = generated("repair_employee_names").proposed_name.dropna()
    assert all(word.isalpha() for name in proposed_names for word in name.split(" "))
