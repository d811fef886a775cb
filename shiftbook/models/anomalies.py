"""Score how anomalous each shift is relative to the employee's history and peer group.

Start hour, length, day type and preceding rest are modelled *jointly*, so a common start and a
common length can still be a rare combination. A combination's probability blends its frequency in
the employee's other shifts with its frequency among peers, the other employees with the same most
frequent combination. New employees are therefore scored mostly against their peers, and
long-tenured employees against their own history. Combinations unseen in both rank highest when
their individual feature values are rare across the workforce. The probability is multiplied by that
of the weekday among the employee's other shifts with the same start hour and day type. Above the
last bucket boundary, each doubling of shift length adds one bit to the score.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    greatest,
    lit,
    log2,
    struct,
    weekday,
    when,
)

from shiftbook.functions.clock import (
    HOUR,
    is_weekend,
    nearest_slot,
    seconds_to_timestamp,
)
from shiftbook.operators.ordered import max_before
from shiftbook.sources.scratch import materialize

# Bucket boundaries in hours, chosen to fall between common shift and rest lengths, not on them.
LENGTH_BOUNDS_HOURS = (1, 3, 5, 7, 9, 11, 13, 16, 24)
REST_BOUNDS_HOURS = (0, 6, 11, 30)

# Weight of the peer prior, as an equivalent number of the employee's own shifts.
PEER_WEIGHT = 20

# Floor on the peer share. Without it, every rare shift on a shared badge would top the ranking.
MIN_PEER_SHARE = 0.1

_FEATURE_COLUMNS = ["start_hour", "length_band", "on_weekend", "rest_band"]


def compute_anomaly_scores(shifts: DataFrame) -> DataFrame:
    """Return every shift with its anomaly ``score``, sorted in descending order.

    The score is the surprisal in bits minus the employee's mean, so employees with irregular hours
    do not dominate the ranking. ``rest_seconds`` is negative if a shift overlaps an earlier one.
    """
    intervals = shifts.select(
        "id", "employee_id", "start_date", "start", "stop", "seconds"
    )
    rest = col("start") - col("previous_stop")
    features = materialize(
        max_before(
            intervals, ["employee_id"], ["start", "id"], col("stop"), "previous_stop"
        ).select(
            "id",
            "employee_id",
            seconds_to_timestamp(col("start")).alias("start_ts"),
            "seconds",
            rest.alias("rest_seconds"),
            nearest_slot(col("start"), HOUR).alias("start_hour"),
            _bucketize(col("seconds"), LENGTH_BOUNDS_HOURS).alias("length_band"),
            is_weekend("start_date").alias("on_weekend"),
            weekday("start_date").alias("weekday"),
            coalesce(
                _bucketize(rest, REST_BOUNDS_HOURS), lit(len(REST_BOUNDS_HOURS))
            ).alias("rest_band"),
        )
    )
    detail_columns = ["start_ts", "seconds", "rest_seconds", "similar_shifts"]
    length_penalty = log2(
        greatest(col("seconds") / (LENGTH_BOUNDS_HOURS[-1] * HOUR), lit(1))
    )
    return (
        features.join(
            materialize(_score_feature_combinations(features)),
            ["employee_id", *_FEATURE_COLUMNS, "weekday"],
        )
        .select(
            "id",
            "employee_id",
            *detail_columns,
            F.round(col("score") + length_penalty, 4).alias("score"),
        )
        .orderBy(desc("score"), "id")
    )


def _score_feature_combinations(features: DataFrame) -> DataFrame:
    """Score each combination of features and weekday, at most 8,400 per employee."""
    employee_window = Window.partitionBy("employee_id")
    own_count = col("own")
    total = col("total")
    share = col("share")
    most_frequent = first(struct(*_FEATURE_COLUMNS)).over(
        employee_window.orderBy(own_count.desc(), *_FEATURE_COLUMNS)
    )
    frequencies = materialize(
        features.groupBy("employee_id", *_FEATURE_COLUMNS, "weekday")
        .count()
        .withColumns(
            {
                "own": _employee_shift_count(*_FEATURE_COLUMNS),
                "total": _employee_shift_count(),
            }
        )
        .withColumns({"group": most_frequent, "weekday_odds": _weekday_lift()})
        .withColumn("share", col("count") / total)
    )
    # Replace the employee's own contribution to the peer group with the workforce baseline.
    peer_frequency_sum = greatest(col("group_shares") - own_count / total, lit(0))
    peer_probability = (peer_frequency_sum + col("base_chance")) / col("group_size")
    own_probability = (own_count - 1) / greatest(total - 1, lit(1))
    peer_share = greatest(PEER_WEIGHT / (total - 1 + PEER_WEIGHT), lit(MIN_PEER_SHARE))
    probability = peer_share * peer_probability + (1 - peer_share) * own_probability
    mean_surprisal = F.sum(share * col("surprise")).over(employee_window)
    return (
        frequencies.join(
            _peer_group_frequencies(frequencies), ["group", *_FEATURE_COLUMNS]
        )
        .withColumn("surprise", -log2(probability * col("weekday_odds")))
        .select(
            "employee_id",
            *_FEATURE_COLUMNS,
            "weekday",
            (col("count") - 1).alias("similar_shifts"),
            (col("surprise") - mean_surprisal).alias("score"),
        )
    )


def _employee_shift_count(*partition_columns: str) -> Column:
    return F.sum("count").over(Window.partitionBy("employee_id", *partition_columns))


def _weekday_lift() -> Column:
    """Return the weekday's lift over a uniform distribution, smoothed with a one-shift prior."""
    num_days = when(col("on_weekend"), 2).otherwise(5)
    other_shift_count = _employee_shift_count("start_hour", "weekday") - 1
    return (other_shift_count * num_days + 1) / _employee_shift_count(
        "start_hour", "on_weekend"
    )


def _peer_group_frequencies(frequencies: DataFrame) -> DataFrame:
    """Compute each combination's peer group and baseline frequency, weighting employees equally."""
    groups = frequencies.groupBy("group", *_FEATURE_COLUMNS).agg(
        F.sum("share").alias("group_shares")
    )
    headcount = frequencies.agg(F.sum("share")).scalar()
    marginals = (
        F.sum("shares").over(Window.partitionBy(feature)) / headcount
        for feature in _FEATURE_COLUMNS
    )
    baseline = (
        groups.groupBy(*_FEATURE_COLUMNS)
        .agg(F.sum("group_shares").alias("shares"))
        .select(*_FEATURE_COLUMNS, math.prod(marginals).alias("base_chance"))
    )
    group_size = F.sum("group_shares").over(Window.partitionBy("group"))
    return materialize(
        groups.withColumn("group_size", group_size).join(baseline, _FEATURE_COLUMNS)
    )


def _bucketize(seconds: Column, bounds_hours: tuple[int, ...]) -> Column:
    return sum((seconds >= bound * HOUR).cast("int") for bound in bounds_hours)
