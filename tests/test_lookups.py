"""Tests that a small delivery reads only a few Parquet pages and skips the existing error log."""

import random
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, lit

from shiftbook import schemas
from shiftbook.operators.lookup import covering_ranges, filter_by_keys
from shiftbook.operators.merge import detect_changes, draft_changes
from shiftbook.plans.updates import append_delivery, merge_delivery
from shiftbook.plans.warehouse import Warehouse
from shiftbook.shifts import with_month
from shiftbook.sources.footers import extent_of
from shiftbook.sources.scratch import materialize
from shiftbook.sources.tables import REPLACED_FOLDER
from tests.support import (
    make_arrow_table,
    as_staged,
    frame,
    rows_moved,
    collect_sorted_rows,
    count_rows_on_disk,
    make_stored_shift,
)

HISTORY_ROWS = 600_000
PAGE_SIZE = 4096
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def keys(spark, values):
    return frame(spark, [(value,) for value in values], "id bigint")


@pytest.fixture
def long_history(spark, tmp_path):
    """Build a warehouse with six months of unsorted shifts and large employee and error tables."""
    ids_df = spark.range(HISTORY_ROWS, numPartitions=2).withColumn(
        "id", col("id") * 7919 % HISTORY_ROWS
    )
    shift_date = date_add(
        lit("2022-01-01").cast("date"), (col("id") / 3334).cast("int")
    )
    shift_columns = (lit(7), shift_date, lit("08:00:00"), shift_date, lit("16:00:00"))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(
        employees=ids_df.select("id", lit("Ewa")).toDF(*schemas.EMPLOYEES.names),
        worktimes=ids_df.select("id", *shift_columns).toDF(*schemas.WORKTIMES.names),
        validation_errors=ids_df.withColumn("message", lit("old")),
    )
    return warehouse


@pytest.mark.parametrize("take", [append_delivery, merge_delivery])
def test_small_delivery_scans_few_pages_and_skips_error_log(spark, long_history, take):
    resent_rows = collect_sorted_rows(
        long_history.worktimes.read().filter("id IN (17, 450000)").drop("month_start")
    )
    new_rows = [
        make_stored_shift(HISTORY_ROWS + n, 7, "2022-07-01 08:00:00", 8)
        for n in range(5)
    ]
    invalid_row = make_stored_shift(-1, 7, "2022-07-01 08:00:00", 8)
    shifts_df = frame(
        spark,
        map(as_staged, [*resent_rows, *new_rows, invalid_row]),
        schemas.STAGED_WORKTIMES,
    )
    with rows_moved(spark, Path(long_history.root)) as io_metrics:
        take(long_history, frame(spark, [(7, "Ewa")], schemas.EMPLOYEES), shifts_df)
    # One page for each of the two resent shifts, and one in each of the two employee table files.
    assert 0 < io_metrics["read"] <= 4 * PAGE_SIZE
    assert io_metrics["wrote"] < 10
    assert extent_of(long_history.worktimes) == (HISTORY_ROWS + 5, HISTORY_ROWS + 4)
    assert extent_of(long_history.validation_errors) == (HISTORY_ROWS + 1, HISTORY_ROWS)


def test_merge_rewrites_only_files_containing_updated_rows(spark, long_history):
    appended_rows = [
        make_stored_shift(HISTORY_ROWS + n, 7, "2022-03-10 08:00:00", 8)
        for n in range(100)
    ]
    long_history.worktimes.append(
        with_month(frame(spark, appended_rows, schemas.WORKTIMES))
    )
    long_history.employees.append(
        frame(spark, [(HISTORY_ROWS, "Jan")], schemas.EMPLOYEES)
    )
    updated_row = make_stored_shift(HISTORY_ROWS + 3, 7, "2022-04-01 08:00:00", 9)
    employees_df = frame(
        spark, [(7, "Ewa"), (HISTORY_ROWS, "Janusz")], schemas.EMPLOYEES
    )
    shifts_df = frame(spark, [as_staged(updated_row)], schemas.STAGED_WORKTIMES)
    with rows_moved(spark, Path(long_history.root)) as io_metrics:
        merge_delivery(long_history, employees_df, shifts_df)
    assert (
        io_metrics["wrote"] == len(appended_rows) + 1
        and io_metrics["read"] <= 3 * PAGE_SIZE
    )

    stored_df = spark.table(long_history.worktimes.sql_name).drop("month_start")
    assert collect_sorted_rows(stored_df.filter(col("id") >= HISTORY_ROWS)) == [
        *appended_rows[:3],
        updated_row,
        *appended_rows[4:],
    ]
    assert stored_df.count() == HISTORY_ROWS + len(appended_rows)
    name_counts_df = (
        spark.table(long_history.employees.sql_name).groupBy("full_name").count()
    )
    assert collect_sorted_rows(name_counts_df) == [("Ewa", HISTORY_ROWS), ("Janusz", 1)]


@pytest.mark.parametrize("steps_done", [0, 1])
def test_recover_completes_interrupted_file_rewrite(spark, tmp_path, steps_done):
    table = Warehouse(spark, str(tmp_path)).employees
    table.replace(frame(spark, [(1, "Ewa")], schemas.EMPLOYEES))
    external_file = Path(table.path) / "added by hand +1 [a].parquet"
    pq.write_table(
        make_arrow_table([(2, "Jan"), (3, "Ola")], schemas.EMPLOYEES), external_file
    )
    updates_df = frame(spark, [(2, "Janusz")], schemas.EMPLOYEES)
    pending_write = draft_changes(
        table, materialize(detect_changes(table.read(), updates_df, table.key))
    )

    side_effects = [*[DEFAULT] * steps_done, OSError("simulated crash")]
    with patch.object(
        table, "_take_out", wraps=table._take_out, side_effect=side_effects
    ):
        with pytest.raises(OSError, match="simulated crash"):
            pending_write.publish()
    table.recover()
    assert collect_sorted_rows(spark.table(table.sql_name)) == [
        (1, "Ewa"),
        (2, "Janusz"),
        (3, "Ola"),
    ]
    assert count_rows_on_disk(tmp_path / REPLACED_FOLDER) == 2


def test_covering_ranges_exclude_largest_gaps(spark):
    keys_df = keys(
        spark, [None, LOWEST, 5, 5, 1000, *range(10**6, 10**6 + 3000), HIGHEST]
    )
    assert covering_ranges(keys_df, "id", most=1) == [(LOWEST, HIGHEST)]
    assert covering_ranges(keys_df, "id", most=4) == [
        (LOWEST, LOWEST),
        (5, 1000),
        (10**6, 10**6 + 2999),
        (HIGHEST, HIGHEST),
    ]
    assert covering_ranges(keys_df.filter("id IS NULL"), "id") == []


@pytest.mark.parametrize("wanted", [0, 1, 70, 6000])
def test_key_lookup_matches_full_scan(spark, wanted):
    rng = random.Random(wanted)
    stored_keys = [
        LOWEST,
        HIGHEST,
        *(rng.randrange(-(2**40), 2**40) for _ in range(20_000)),
    ]
    lookup_keys = [
        key + rng.randrange(2) for key in rng.sample(stored_keys[2:], wanted)
    ] + stored_keys[:wanted]
    matched_df = filter_by_keys(
        materialize(keys(spark, sorted(stored_keys))), keys(spark, lookup_keys), "id"
    )
    assert collect_sorted_rows(matched_df) == [
        (key,) for key in sorted({*stored_keys} & {*lookup_keys})
    ]
