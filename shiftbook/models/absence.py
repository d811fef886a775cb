"""Predict the probability that a recently active employee starts no shift in the coming month.

A logistic regression is trained on snapshots at earlier dates whose labels are known by the
cutoff. No data on or after the cutoff leaks into the model.
"""

import calendar
import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    exp,
    explode,
    last_day,
    lit,
    log,
    when,
)

from shiftbook.functions.clock import date_literal
from shiftbook.shifts import attendance_records
from shiftbook.sources.scratch import materialize

ACTIVE_DAYS = 28
DAYS_BETWEEN_EXAMPLES = 14
TRAINING_DATES = 32


def predict_absence_probabilities(
    worktimes: DataFrame, cutoff: date, training_dates: int = TRAINING_DATES
) -> DataFrame:
    """Predict each active employee's ``probability`` of no shift from ``cutoff`` to month end.

    ``absent`` is the observed label, included for evaluation. Features cover an employee's full
    history. To bound the training set, candidate snapshot dates are spaced 14 days apart, and only
    the top ``training_dates`` by volume of recent activity are used.
    """
    horizon = calendar.monthrange(cutoff.year, cutoff.month)[1] - cutoff.day + 1
    cutoff_day = date_literal(cutoff)
    snapshot_offset = col("asked")
    # Dates are represented as offsets in days before the cutoff.
    calendars = materialize(
        attendance_records(worktimes)
        .filter(col("start_date") <= last_day(cutoff_day))
        .groupBy("employee_id")
        .agg(collect_set(datediff(cutoff_day, "start_date")).alias("worked"))
    )
    snapshot_offsets = [
        0,
        *_select_training_dates(calendars, math.ceil(horizon / 7) * 7, training_dates),
    ]
    days_ago = col("worked") - snapshot_offset
    past_days_ago = when(days_ago > 0, days_ago)
    examples = materialize(
        calendars.withColumn("asked", explode(lit(snapshot_offsets)))
        .withColumn("worked", explode("worked"))
        .filter(days_ago > -horizon)
        .groupBy("employee_id", "asked")
        .agg(
            F.min(past_days_ago).alias("gap"),
            _features(past_days_ago).alias("features"),
            bool_and(days_ago > 0).alias("absent"),
        )
        .filter(col("gap") <= ACTIVE_DAYS)
    )
    last_work_date = date_sub(cutoff_day, "gap").alias("last_work_date")
    predictions = _predict(
        examples.filter(snapshot_offset > 0), examples.filter(snapshot_offset == 0)
    )
    return predictions.select("employee_id", last_work_date, "probability", "absent")


def _select_training_dates(
    calendars: DataFrame, min_offset: int, num_dates: int
) -> list[int]:
    """Select snapshot dates with known labels on the cutoff's weekday, as days before the cutoff."""
    work_offset = col("worked")
    next_snapshot = (
        work_offset - 1 - (work_offset - 1 - min_offset) % DAYS_BETWEEN_EXAMPLES
    )
    work_days = calendars.select(explode(work_offset).alias("worked")).filter(
        work_offset > min_offset
    )
    activity = work_days.groupBy(next_snapshot.alias("asked")).count()
    return [
        row.asked for row in activity.orderBy(desc("count"), "asked").take(num_dates)
    ]


def _features(days_ago: Column) -> Column:
    """Build log features: recency, missed workdays, days per week, recent activity and tenure."""
    gap = F.min(days_ago)
    tenure = F.max(days_ago) - gap + 1
    weeks = tenure / 7 + 1
    # Weight each day since the last shift by how often the employee worked on that weekday.
    missed_days = sum(
        count_if(days_ago % 7 == offset % 7) * ceil((gap - offset) / 7)
        for offset in range(1, 8)
    )
    recent_days = count_if(days_ago <= ACTIVE_DAYS)
    features = (
        gap,
        missed_days / weeks + 1,
        count(days_ago) / weeks,
        recent_days,
        tenure,
    )
    return array(*map(log, features))


def _predict(training_set: DataFrame, scoring_set: DataFrame) -> DataFrame:
    num_examples, num_absences = training_set.agg(
        count("*"), count_if("absent")
    ).first()
    if num_absences in (0, num_examples):
        return scoring_set.withColumn(
            "probability", lit((num_absences + 1) / (num_examples + 2))
        )
    labelled = training_set.select(
        array_to_vector("features").alias("features"),
        col("absent").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, family="binomial").fit(labelled)
    # The model references the session, which Spark 4.1 cannot serialize once it has observed any
    # metrics. Score with a column expression built from the coefficients instead.
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    # Round off floating-point noise caused by the order in which tasks sum their gradients.
    return scoring_set.withColumn("probability", F.round(probability, 6))
