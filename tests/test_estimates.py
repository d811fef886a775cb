"""Tests that compare sketch estimates and samples with exact results."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from shiftbook import schemas
from shiftbook.analytics import sketches
from shiftbook.audits.entries import stratified_sample
from shiftbook.shifts import worked_shifts
from shiftbook.sources.dataset import read_table
from tests.support import (
    NO_COALESCE_CONF,
    frame,
    collect_sorted_rows,
    settings,
    make_stored_shift,
)


@pytest.fixture(scope="module", params=["generated", "awkward", "crowded"])
def worktimes(request, spark, folders):
    """Return worktimes; "crowded" exceeds sketch capacity and has two heavy-hitter employee IDs."""
    if request.param in folders:
        return read_table(spark, folders[request.param], "stored_worktimes")
    rows = []
    for shift_id in range(40_000):
        employee_id = (
            -1 if shift_id % 3 == 0 else -2 if shift_id % 61 == 0 else shift_id
        )
        start = datetime(2023, 1, 1, 8) + timedelta(days=shift_id % 47)
        rows.append(
            make_stored_shift(
                shift_id, employee_id, start, shift_id * 7919 % 50_000 / 3600
            )
        )
    return frame(spark, rows, schemas.WORKTIMES).repartition(5).checkpoint()


def collect_attendances(worktimes_df):
    return collect_sorted_rows(
        worktimes_df.select("start_date", "employee_id").dropna()
    )


def test_active_employee_estimates_are_within_five_percent(worktimes):
    employees_by_date = defaultdict(set)
    for day, employee_id in collect_attendances(worktimes):
        employees_by_date[day].add(employee_id)
    actual = collect_sorted_rows(sketches.estimate_active_employees(worktimes))
    assert [row[0] for row in actual] == sorted(employees_by_date)
    for day, *estimates in actual:
        for window_days, estimate in zip(
            sketches.TRAILING_DAYS, estimates, strict=True
        ):
            exact_count = len(
                set().union(
                    *(
                        employees_by_date.get(day - timedelta(offset), ())
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_percentile_rank_error_is_within_half_a_percent(worktimes):
    shifts_df = worked_shifts(worktimes)
    lengths_by_period = defaultdict(list)
    for day, seconds in collect_sorted_rows(shifts_df.select("start_date", "seconds")):
        lengths_by_period[f"{day:%Y-%m}"].append(seconds)
        lengths_by_period["all"].append(seconds)
    actual = collect_sorted_rows(sketches.estimate_shift_length_percentiles(shifts_df))
    assert [row[:2] for row in actual] == sorted(
        (period, len(values)) for period, values in lengths_by_period.items()
    )
    for period, _, *estimates in actual:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(sketches.PERCENTILES, estimates, strict=True):
            assert (
                np.mean(np.less(lengths_by_period[period], estimate))
                <= percentile / 100 + 0.005
            )
            assert (
                np.mean(np.less_equal(lengths_by_period[period], estimate))
                >= percentile / 100 - 0.005
            )


def test_heavy_hitters_include_all_frequent_badges_and_exclude_rare_ones(worktimes):
    badge_counts = Counter(
        (day.replace(day=1), employee_id)
        for day, employee_id in collect_attendances(worktimes)
    )
    month_counts = Counter(month for month, _ in badge_counts.elements())
    actual = collect_sorted_rows(sketches.find_heavy_hitter_badges(worktimes))
    heavy_hitters = {
        key
        for key, count in badge_counts.items()
        if count >= 0.01 * month_counts[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for month, employee_id, total, estimate in actual:
        assert total == month_counts[month]
        assert badge_counts[month, employee_id] >= 0.005 * total
        assert abs(estimate - badge_counts[month, employee_id]) <= 0.005 * total


def test_stratified_sample_is_uniform_and_deterministic_per_seed(worktimes):
    shifts_df = worked_shifts(worktimes)
    strata = defaultdict(list)
    for shift_id, day, seconds in collect_sorted_rows(
        shifts_df.select("id", "start_date", "seconds")
    ):
        strata[day.replace(day=1), seconds > 8 * 3600].append(shift_id)
    sample = collect_sorted_rows(stratified_sample(shifts_df, 100, seed=1))
    assert (
        collect_sorted_rows(
            stratified_sample(shifts_df.repartition(7, "seconds"), 100, seed=1)
        )
        == sample
    )
    seed_1_sample, seed_2_sample = (
        collect_sorted_rows(stratified_sample(shifts_df, 3, seed)) for seed in (1, 2)
    )
    assert seed_1_sample != seed_2_sample
    for stratum, ids in strata.items():
        weights_by_id = {row[0]: row[-1] for row in sample if row[2:4] == stratum}
        assert len(weights_by_id) == min(100, len(ids))
        assert weights_by_id.keys() <= set(ids)
        assert sum(weights_by_id.values()) == pytest.approx(len(ids))
        if len(ids) >= 200:
            assert (
                25
                <= sum(shift_id < ids[len(ids) // 2] for shift_id in weights_by_id)
                <= 75
            )


def test_stratified_sample_is_unchanged_above_window_group_limit_threshold(
    spark, worktimes
):
    shifts_df = worked_shifts(worktimes)
    expected = collect_sorted_rows(stratified_sample(shifts_df, 50, seed=1))
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 10, **NO_COALESCE_CONF}
    ):
        assert collect_sorted_rows(stratified_sample(shifts_df, 50, seed=1)) == expected
