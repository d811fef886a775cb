"""Test cluster safeguards: skew handling, small broadcasts and shared scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, when

from shiftbook import schemas
from shiftbook.analytics.hours import rank_employees_by_overtime
from shiftbook.audits.entries import double_entries, stratified_sample
from shiftbook.operators.merge import detect_changes
from shiftbook.shifts import worked_shifts
from shiftbook.sources.scratch import materialize, scratch_scope, shared_folder
from shiftbook.steps import run_concurrently
from shiftbook.validation.rules import check_worktimes, valid_worktimes
from tests.support import frame, get_physical_plan, settings

NUM_ROWS = 30_000

# Simulate large inputs: disable auto-broadcast and treat a few kilobytes as a large partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture
def employees(spark):
    return frame(
        spark, [(employee_id, "Ewa") for employee_id in range(100)], schemas.EMPLOYEES
    )


def make_skewed_shifts(spark, date_col):
    """Build shifts where a third of the rows are duplicates for a single employee ID."""
    return spark.range(NUM_ROWS, numPartitions=8).select(
        "id",
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("employee_id"),
        date_col.alias("start_date"),
        lit("08:00:00").alias("start_time"),
        date_col.alias("stop_date"),
        lit("17:00:00").alias("stop_time"),
    )


def stored(spark):
    return worked_shifts(
        materialize(make_skewed_shifts(spark, lit("2023-01-02").cast("date")))
    )


@pytest.mark.parametrize("validate", [check_worktimes, valid_worktimes])
def test_validation_uses_skew_join_for_hot_key(spark, employees, validate):
    with settings(spark, LARGE_SCALE_CONF):
        result = validate(make_skewed_shifts(spark, lit("2.01.2023")), employees)
        result.collect()
    assert "skew=true" in get_physical_plan(result)
    assert "Broadcast" not in get_physical_plan(result)


def test_large_duplicate_group_uses_skew_join_and_remains_one_group(spark):
    with settings(spark, LARGE_SCALE_CONF):
        result = double_entries(stored(spark))
        assert len(result.collect()) == NUM_ROWS // 3 - 1
    assert "skew=true" in get_physical_plan(result)


def test_rankings_apply_partial_window_limit_before_shuffle(spark, employees):
    shifts = stored(spark)
    for result in (
        rank_employees_by_overtime(employees, shifts),
        stratified_sample(shifts, 100, seed=0),
    ):
        limits = [
            line
            for line in get_physical_plan(result).splitlines()
            if "WindowGroupLimit" in line
        ]
        assert any(line.endswith("Partial") for line in limits)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def list_scratch_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())

    outer_df = materialize(spark.range(3))
    dirs_before = list_scratch_dirs()
    with scratch_scope():
        run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        assert len(list_scratch_dirs() - dirs_before) == 2
    assert list_scratch_dirs() == dirs_before
    assert outer_df.count() == 3


def make_session_without_shared_storage(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session_without_shared_storage(master))


def test_local_session_falls_back_to_temp_dir_without_setting_checkpoint_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_shared_storage("local[2]")
    assert shared_folder(session) == str(tmp_path)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_change_detection_for_small_batch_does_not_shuffle_history(spark):
    history = materialize(make_skewed_shifts(spark, lit("2023-01-02").cast("date")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        changes = detect_changes(history, history.filter("id < 8"), "id")
        plan = get_physical_plan(changes).splitlines()
        assert changes.count() == 8
    semi_join_index = next(n for n, line in enumerate(plan) if "LeftSemi" in line)
    scan_index = next(
        n for n, line in enumerate(plan) if n > semi_join_index and "FileScan" in line
    )
    assert "BroadcastHashJoin" in plan[semi_join_index]
    assert not any("Exchange" in line for line in plan[semi_join_index:scan_index])
