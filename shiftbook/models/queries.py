"""Queries that fit models to the shifts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftbook.models.absence import TRAINING_DATES, predict_absence_probabilities
from shiftbook.models.anomalies import compute_anomaly_scores
from shiftbook.models.effects import fit_employee_and_date_effects
from shiftbook.models.forecast import daily_hours_forecast
from shiftbook.models.lengths import estimate_lengths
from shiftbook.models.patterns import cluster_work_patterns
from shiftbook.sources.dataset import read_shifts, read_staging, read_table

CUTOFF = date(2023, 3, 1)


def employee_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of employee and date on shift length."""
    return fit_employee_and_date_effects(read_shifts(spark, data_dir))


def work_pattern_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster employees by shift pattern, such as office, night, rotating or weekend."""
    return cluster_work_patterns(read_shifts(spark, data_dir), clusters)


def predict_next_month_absence(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    training_dates: int = TRAINING_DATES,
) -> DataFrame:
    """Predict which recently active employees will be on next month's absence report."""
    return predict_absence_probabilities(
        read_table(spark, data_dir, "stored_worktimes"), cutoff, training_dates
    )


def forecast_daily_hours(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, weeks: int = 4
) -> DataFrame:
    """Forecast the workforce's hours for each day of the next four weeks."""
    return daily_hours_forecast(read_shifts(spark, data_dir), cutoff, weeks=weeks)


def estimate_missing_stops(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the length of shifts without a clock-out, with a holdout set for evaluation."""
    return estimate_lengths(read_table(spark, data_dir, "stored_worktimes"), cutoff)


def shift_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shifts by a joint anomaly score over start time, length, day and preceding rest."""
    return compute_anomaly_scores(read_shifts(spark, data_dir))
