"""Tests for warehouse access by SQL or Parquet clients that do not use this library."""

import pytest

from shiftbook import schemas
from shiftbook.plans.trial import read_stored_tables
from shiftbook.plans.updates import merge_delivery
from shiftbook.plans.warehouse import Warehouse
from shiftbook.sources.tables import Table
from shiftbook.statements import statement
from tests.support import (
    assert_matches_sql,
)

REPORTS = ("absent_employees_report", "work_hours_report", "overtime_report")


@pytest.mark.parametrize("kind", ["generated", "awkward", "empty"])
def test_registered_reports_are_callable_from_another_session(
    spark, folders, tmp_path, kind
):
    warehouse = Warehouse(spark, str(tmp_path), database=f"payroll_{kind}")
    warehouse.adopt(**read_stored_tables(spark, folders[kind]))
    warehouse.register_for_sql()
    client_session = spark.newSession()
    client_session.sql(f"USE payroll_{kind}")
    for report in REPORTS:
        report_df = client_session.sql(f"SELECT * FROM {report}(1, 2023)")
        assert_matches_sql(report_df, folders[kind], statement(report))


def test_drop_removes_worktimes_before_employees_and_ignores_missing_tables(
    spark, tmp_path, monkeypatch
):
    dropped_tables, original_drop = [], Table.drop
    monkeypatch.setattr(
        Table,
        "drop",
        lambda table: (dropped_tables.append(table.name), original_drop(table)),
    )
    Warehouse(spark, str(tmp_path / "never made")).drop()
    assert dropped_tables[:3] == ["validation_errors", "worktimes", "employees"]
    assert not list(tmp_path.iterdir())
