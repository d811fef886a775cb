"""Test models against exact solutions, held-out data and synthetic cases."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from shiftbook import schemas
from shiftbook.models.absence import predict_absence_probabilities
from shiftbook.models.anomalies import compute_anomaly_scores
from shiftbook.models.effects import PENALTY, fit_employee_and_date_effects
from shiftbook.models.forecast import daily_hours_forecast
from shiftbook.models.lengths import estimate_lengths
from shiftbook.models.patterns import cluster_work_patterns
from shiftbook.shifts import MAX_PLAUSIBLE_SHIFT_SECONDS, worked_shifts
from shiftbook.sources.dataset import read_shifts, read_table
from shiftbook.sources.scratch import materialize_and_measure
from tests.support import (
    frame,
    collect_sorted_rows,
    get_sample_data_dir,
    make_stored_shift,
)

CUTOFF = date(2023, 3, 1)
BEFORE_CUTOFF = "start_date < DATE '2023-03-01'"
IS_PLAUSIBLE_SHIFT = f"seconds <= {MAX_PLAUSIBLE_SHIFT_SECONDS}"

# Invalid shifts: null employee, negative duration, unparseable times and all-null fields.
EDGE_CASE_ROWS = [
    make_stored_shift(90_001, None, "2023-02-14 03:00:00", 8),
    make_stored_shift(90_002, 1, "2023-02-14 03:00:00", -2),
    (90_003, 1, date(2023, 2, 14), "3:00", date(2023, 2, 14), "24:00:00"),
    (90_004, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def worktimes(spark):
    return read_table(spark, get_sample_data_dir("sf0.01"), "stored_worktimes")


def with_edge_case_rows(spark, rows):
    return frame(spark, [*rows, *EDGE_CASE_ROWS], schemas.WORKTIMES)


def make_weekday_shifts(employee_id, hour, hours, weeks=6):
    days = [
        datetime(2023, 1, 2, hour) + timedelta(day)
        for day in range(7 * weeks)
        if day % 7 < 5
    ]
    return [
        make_stored_shift(employee_id * 100 + n, employee_id, day, hours)
        for n, day in enumerate(days)
    ]


@pytest.mark.parametrize("kind", ["generated", "awkward"])
def test_effects_match_closed_form_ridge_regression(spark, folders, kind):
    extreme_date_rows = [
        make_stored_shift(1, 0, day, 3) for day in ("0001-01-01", "9999-12-31")
    ]
    shifts = read_shifts(spark, folders[kind]).union(
        worked_shifts(with_edge_case_rows(spark, extreme_date_rows))
    )
    rows = collect_sorted_rows(
        shifts.where(IS_PLAUSIBLE_SHIFT).select("employee_id", "start_date", "seconds")
    )
    terms = [
        (("employee", str(employee)), ("date", str(day))) for employee, day, _ in rows
    ]
    levels = sorted({level for pair in terms for level in pair})
    design_matrix = np.array(
        [[level in pair for level in levels] for pair in terms], dtype=float
    )
    hours = np.array([row[2] for row in rows]) / 3600
    normal_matrix = design_matrix.T @ design_matrix + PENALTY * np.eye(len(levels))
    effects = np.linalg.solve(normal_matrix, design_matrix.T @ (hours - hours.mean()))

    result = collect_sorted_rows(fit_employee_and_date_effects(shifts))
    assert [row[:2] for row in result] == levels
    assert [row[2] for row in result] == list(design_matrix.sum(axis=0))
    assert [row[3] for row in result] == pytest.approx(hours.mean() + effects, abs=1e-8)


def test_clusters_are_compact_with_correct_centroid_distances(worktimes):
    shifts = worked_shifts(worktimes)
    shifts_pdf = shifts.toArrow().to_pandas()
    day_quarter = shifts_pdf.start_time.str[:2].astype(int) // 6
    features = shifts_pdf[["employee_id"]].assign(
        **{f"quarter_{number}": day_quarter == number for number in range(4)},
        weekend=shifts_pdf.start_date.map(date.weekday) >= 5,
        long=shifts_pdf.seconds > 9 * 3600,
        short=shifts_pdf.seconds < 6 * 3600,
    )
    counts = features.groupby("employee_id").size()
    shares = features.groupby("employee_id").mean()[counts >= 20]

    result = (
        cluster_work_patterns(shifts)
        .toArrow()
        .to_pandas()
        .set_index("employee_id")
        .sort_index()
    )
    assert result.shift_count.to_dict() == counts[counts >= 20].to_dict()
    centroids = shares.groupby(result.cluster).mean().reindex(range(6))
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.distance) == pytest.approx(
        distances[range(len(result)), result.cluster], abs=1e-9
    )
    assert (result.distance**2).sum() <= 0.3 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()
    assert (np.nanargmin(distances, axis=1) == result.cluster).mean() >= 0.95


def test_clustering_is_exact_with_fewer_patterns_than_clusters(spark):
    rows = [
        row
        for n in range(6)
        for row in make_weekday_shifts(n, hour=8 + n % 2 * 14, hours=8)
    ]
    result = collect_sorted_rows(
        cluster_work_patterns(worked_shifts(with_edge_case_rows(spark, rows)))
    )
    assert [row[2] for row in result] in ([0, 1] * 3, [1, 0] * 3)
    assert [row[3] for row in result] == [0] * 6


def test_absence_predictions_are_accurate_without_data_leakage(worktimes):
    result = collect_sorted_rows(predict_absence_probabilities(worktimes, CUTOFF))
    dates = collect_sorted_rows(worktimes.select("start_date", "employee_id").dropna())
    last_dates = {
        employee: day for day, employee in dates if 0 < (CUTOFF - day).days <= 28
    }
    returned_ids = {employee for day, employee in dates if day >= CUTOFF}
    expected = sorted(
        (employee, day, employee not in returned_ids)
        for employee, day in last_dates.items()
    )
    assert [(employee, day, absent) for employee, day, _, absent in result] == expected

    probabilities = np.array([row[2] for row in result])
    absent = np.array([row[3] for row in result])
    assert (probabilities[absent][:, None] > probabilities[~absent]).mean() >= 0.8
    assert ((probabilities - absent) ** 2).mean() < absent.var()
    history_only_result = collect_sorted_rows(
        predict_absence_probabilities(worktimes.where(BEFORE_CUTOFF), CUTOFF)
    )
    assert [row[2] for row in history_only_result] == pytest.approx(
        probabilities, abs=1e-9
    )


def test_same_inactivity_predicts_absence_for_regular_but_not_casual_worker(spark):
    # Prediction must also work in a session where a load has already observed metrics.
    materialize_and_measure(spark.range(1), count("*"))

    def make_periodic_shifts(interval_days, employee_id, days_inactive):
        starts = (
            datetime(2023, 3, 1, 8) - timedelta(days_ago)
            for days_ago in range(days_inactive, 400, interval_days)
        )
        return [make_stored_shift(0, employee_id, start, 8) for start in starts]

    rows = (
        make_periodic_shifts(1, 1, 1)
        + make_periodic_shifts(1, 2, 12)
        + make_periodic_shifts(14, 3, 12)
    )
    for n in range(10, 40):
        rows += make_periodic_shifts(1, n, 40 + 7 * n + n % 5) + make_periodic_shifts(
            14, -n, 1 + n % 14
        )
    result = predict_absence_probabilities(with_edge_case_rows(spark, rows), CUTOFF)
    probabilities = dict(
        collect_sorted_rows(result.select("employee_id", "probability"))
    )
    assert probabilities[2] > 0.5 > max(probabilities[1], probabilities[3])


def test_absence_features_and_training_use_full_history(spark):
    def make_shifts(employee_id, days_ago):
        return [
            make_stored_shift(0, employee_id, datetime(2023, 3, 1) - timedelta(n), 8)
            for n in days_ago
        ]

    # Nobody has left in 600 days, and employees 2 and 3 differ only in rows over 500 days old.
    rows = (
        make_shifts(1, range(1, 8))
        + make_shifts(2, range(1, 500))
        + make_shifts(3, range(1, 900))
    )
    for i in range(10, 30):
        rows += make_shifts(i, range(600, 900)) + make_shifts(
            -i, range(14 * i + 491)[-7:]
        )
    result = predict_absence_probabilities(
        frame(spark, rows, schemas.WORKTIMES), CUTOFF
    )
    new_hire_prob, tenured_prob, longer_tenured_prob = (
        row[2] for row in collect_sorted_rows(result)
    )
    assert new_hire_prob > 0.5 > tenured_prob != longer_tenured_prob


def test_absence_probability_is_one_half_without_history(spark):
    result = collect_sorted_rows(
        predict_absence_probabilities(with_edge_case_rows(spark, []), CUTOFF)
    )
    assert result == [(1, date(2023, 2, 14), 0.5, True)]


def test_forecast_ignores_holiday_and_missed_clock_out(spark):
    rows = [
        row
        for row in make_weekday_shifts(1, 8, 8, weeks=9)
        if row[2] != date(2023, 2, 15)
    ]
    rows.append(make_stored_shift(-1, 2, "2023-03-01 08:00:00", 40))
    shifts = worked_shifts(with_edge_case_rows(spark, rows))
    result = collect_sorted_rows(daily_hours_forecast(shifts, CUTOFF, days=7))
    assert [row[1:] for row in result] == [(8, 8)] * 3 + [(0, 0)] * 2 + [(8, 0)] * 2


def test_forecast_beats_previous_month_mean_without_data_leakage(worktimes):
    shifts = worked_shifts(worktimes)
    hours_by_date = dict(
        collect_sorted_rows(
            shifts.where(IS_PLAUSIBLE_SHIFT)
            .groupBy("start_date")
            .agg(F.sum("seconds") / 3600)
        )
    )
    days, forecast, actual = zip(
        *collect_sorted_rows(daily_hours_forecast(shifts, CUTOFF)), strict=True
    )
    assert list(days) == [CUTOFF + timedelta(offset) for offset in range(28)]
    assert list(actual) == [hours_by_date.get(day, 0) for day in days]
    february_mean = np.mean([hours_by_date.get(day - timedelta(28), 0) for day in days])
    assert (
        np.abs(np.subtract(forecast, actual)).sum()
        <= 0.6 * np.abs(february_mean - actual).sum()
    )
    history_only_result = collect_sorted_rows(
        daily_hours_forecast(shifts.where(BEFORE_CUTOFF), CUTOFF)
    )
    assert [row[1:] for row in history_only_result] == [
        (hours, 0) for hours in forecast
    ]


def test_length_estimates_beat_global_median_without_data_leakage(worktimes):
    result = collect_sorted_rows(estimate_lengths(worktimes, CUTOFF))
    predicted, actual = np.array([row[3:] for row in result if row[2] == "held_out"]).T
    training = worked_shifts(worktimes).where(BEFORE_CUTOFF).where(IS_PLAUSIBLE_SHIFT)
    (median,) = training.agg(F.median("seconds")).first()
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(median - actual).mean()

    masked_worktimes = worktimes.withColumn(
        "stop_time", when(expr(BEFORE_CUTOFF), col("stop_time"))
    )
    masked_predictions = {
        row[0]: row[3]
        for row in collect_sorted_rows(estimate_lengths(masked_worktimes, CUTOFF))
    }
    assert all(masked_predictions[row[0]] == row[3] for row in result)


def test_length_estimates_fall_back_to_coarser_groups(spark):
    history = make_weekday_shifts(1, 8, 8) + make_weekday_shifts(1, 18, 3, weeks=1)
    history += make_weekday_shifts(2, 22, 10, weeks=2)
    starts = [
        (1, "17:55:00"),
        (1, "12:00:00"),
        (9, "22:05:00"),
        (9, "03:00:00"),
        (9, "3:00"),
        (None, "03:00:00"),
    ]
    open_shifts = [
        (-n, employee, CUTOFF, time, None, None)
        for n, (employee, time) in enumerate(starts, 1)
    ]
    result = collect_sorted_rows(
        estimate_lengths(with_edge_case_rows(spark, history + open_shifts), CUTOFF)
    )
    assert {row[0]: row[3] / 3600 for row in result} == {-1: 3, -2: 8, -3: 10, -4: 8}


def test_injected_anomalies_rank_highest(spark):
    rows = [
        row
        for n in range(1, 9)
        for row in make_weekday_shifts(n, 8 if n < 6 else 22, 8)
    ]
    # Employee 9 works long mornings and short evenings, but never a long evening.
    rows += make_weekday_shifts(9, 6, 10)[:15] + make_weekday_shifts(9, 17, 4)[15:]
    anomalies = [
        make_stored_shift(-1, 1, "2023-02-13 22:00:00", 8),
        make_stored_shift(-2, 2, "2023-02-13 08:00:00", 20),
        make_stored_shift(-3, 3, "2023-02-12 08:00:00", 8),
        make_stored_shift(-4, 4, "2023-02-10 08:10:00", 8),
        make_stored_shift(-5, 9, "2023-02-13 17:00:00", 10),
    ]
    shifts = worked_shifts(with_edge_case_rows(spark, rows + anomalies))
    ranking = compute_anomaly_scores(shifts).collect()
    assert sorted(row.id for row in ranking) == sorted(
        row[0] for row in rows + anomalies
    )
    assert {row.id for row in ranking[:5]} == {row[0] for row in anomalies}


def test_unusual_weekday_ranks_first_and_longer_shifts_score_higher(spark):
    mondays = [datetime(2018, 1, 1, 8) + timedelta(weeks=week) for week in range(50)]
    rows = [
        make_stored_shift(100 * e + n, e, day, 8)
        for e in range(5)
        for n, day in enumerate(mondays)
    ]
    thursday = make_stored_shift(-1, 1, "2018-03-08 08:00:00", 8)
    first, second = compute_anomaly_scores(
        worked_shifts(with_edge_case_rows(spark, [*rows, thursday]))
    ).take(2)
    assert (first.id, first.similar_shifts) == (
        -1,
        0,
    ) and first.score > second.score + 3

    missed_clock_outs = [
        make_stored_shift(-e, e, "2019-01-07 08:00:00", h)
        for e, h in ((3, 25), (2, 8760))
    ]
    ranking = compute_anomaly_scores(
        worked_shifts(with_edge_case_rows(spark, rows + missed_clock_outs))
    ).take(2)
    assert [row.id for row in ranking] == [-2, -3]


def test_missed_clock_outs_rank_high_despite_shared_badge(worktimes):
    ranking = compute_anomaly_scores(worked_shifts(worktimes)).toArrow().to_pandas()
    shared_badge_id = ranking.employee_id.mode()[0]
    assert (ranking.employee_id[:100] == shared_badge_id).mean() <= (
        ranking.employee_id == shared_badge_id
    ).mean()
    missed_clock_out_ranks = ranking.index[ranking.seconds > 24 * 3600]
    assert np.median(missed_clock_out_ranks) <= 0.02 * len(ranking)
