"""Test the monthly reports and the tables published with them."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftbook import schemas
from shiftbook.functions.hours import hours
from shiftbook.reports import monthly, published
from shiftbook.reports.queries import run_report_requests, work_hours_report
from tests.support import frame, collect_sorted_rows, make_stored_shift


def collect_report_values(report):
    return [(row[0], str(row[2])) for row in report.collect()]


def test_hours_are_truncated_toward_zero_and_do_not_overflow(spark):
    seconds_df = frame(
        spark, [(-2400,), (2400,), (3600 * 10**12 + 1,), (None,)], "seconds bigint"
    )
    expected = [
        Decimal("-0.666666"),
        Decimal("0.666666"),
        Decimal("1000000000000.000277"),
        None,
    ]
    assert [
        row[0] for row in collect_sorted_rows(seconds_df.select(hours(col("seconds"))))
    ] == expected


def test_report_output_is_partitioned_by_request_id(spark, folders):
    files = run_report_requests(spark, folders["awkward"]).inputFiles()
    partition_dirs = {name.split("/")[-2] for name in files}
    assert partition_dirs == {
        f"request_id={request_id}" for request_id in (-10, 1, 2, 3, 4, 5, 7)
    }


@pytest.mark.parametrize("table", ["details", "attendance"])
def test_republishing_month_overwrites_only_its_partition(spark, tmp_path, table):
    employees = frame(spark, [(1, "Ewa Żak"), (2, "Jan Łoś")], schemas.EMPLOYEES)

    def publish(shift_hours, folder, month=None):
        shifts = [
            make_stored_shift(n, 1, f"2023-0{n}-10 08:00:00", shift_hours)
            for n in (1, 2, 3)
        ]
        worktimes = frame(spark, shifts, schemas.WORKTIMES)
        path = str(tmp_path / folder)
        if table == "details":
            return published.publish_shift_details(worktimes, path, month)
        return published.publish_attendance(employees, worktimes, path, month)

    old_df = publish(9, "table")
    new_df = publish(10, "other")
    republished_df = publish(10, "table", date(2023, 2, 15))
    in_february = F.month("month_start") == 2
    assert collect_sorted_rows(republished_df) == collect_sorted_rows(
        old_df.filter(~in_february).union(new_df.filter(in_february))
    )
    assert all(
        "2023-02-01" in name
        for name in set(old_df.inputFiles()) ^ set(republished_df.inputFiles())
    )
