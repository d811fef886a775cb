"""SparkSession configuration for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect query results.
DEFAULT_SPARK_CONF = {
    # Split skewed join partitions (e.g. from a shared badge), even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Allow AQE to coalesce the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Enough to broadcast the split metadata of a very large import; larger tables are shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Listing a few hundred directories on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Reuse generated code across the batches or passes of long jobs. Cache hits require the same
    # class name and class loader, and artifact isolation would give a stream a new loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Use small memory pages so sorts and aggregations don't allocate 64 MB for a few rows.
    "spark.buffer.pageSize": "4m",
    # Jobs run unattended, so skip the overhead of capturing call sites and formatting plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, leaving the master and cluster size to ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("shiftbook").config(map=conf).getOrCreate()
