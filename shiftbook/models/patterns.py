"""Cluster employees by work pattern, such as office, night, rotating or weekend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, pmod, sqrt

from shiftbook.functions.clock import HOUR, is_weekend, period_index
from shiftbook.sources.scratch import materialize

MIN_SHIFTS_FOR_PATTERN = 20


def cluster_work_patterns(
    shifts: DataFrame, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` for each employee with enough shifts.

    The features are the fractions of an employee's shifts that start in each quarter of the day,
    start on a weekend, last over nine hours and last under six.
    """
    indicators = _shift_features()
    profiles = materialize(
        shifts.groupBy("employee_id")
        .agg(
            count("*").alias("shift_count"),
            array(*(avg(indicator.cast("int")) for indicator in indicators)).alias(
                "shares"
            ),
        )
        .filter(col("shift_count") >= MIN_SHIFTS_FOR_PATTERN)
    ).withColumn("features", array_to_vector("shares"))
    clusters = min(clusters, profiles.select("shares").distinct().count())
    if clusters < 2:
        return profiles.select(
            "employee_id",
            "shift_count",
            lit(0).alias("cluster"),
            lit(0.0).alias("distance"),
        )
    kmeans = KMeans(k=clusters, seed=seed, maxIter=100, predictionCol="cluster")
    assignments = kmeans.fit(profiles).transform(profiles)

    # Recompute the centroids, since the model's lag one iteration behind its final assignment.
    feature_indices = range(len(indicators))
    shares, centroid = col("shares"), col("mean")
    mean_shares = array(*(avg(shares[i]) for i in feature_indices))
    centroids = assignments.groupBy("cluster").agg(mean_shares.alias("mean"))
    distance = sqrt(sum((shares[i] - centroid[i]) ** 2 for i in feature_indices))
    return assignments.join(broadcast(centroids), "cluster").select(
        "employee_id", "shift_count", "cluster", distance.alias("distance")
    )


def _shift_features() -> list[Column]:
    quarter = pmod(period_index(col("start"), 6 * HOUR), 4)
    return [
        *(quarter == i for i in range(4)),
        is_weekend("start_date"),
        col("seconds") > 9 * HOUR,
        col("seconds") < 6 * HOUR,
    ]
