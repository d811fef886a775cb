"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, greatest, inline, lit, struct
from pyspark.sql.types import StructType

# About 400,000 shifts. Sorting or grouping them takes roughly 20 times their on-disk size.
STORED_BYTES_PER_TASK = 4 << 20

_UNKNOWN_SIZE = 2**63 - 1


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter that references it, which
    would run the same regex several times. A generator acts as an optimizer barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on ``key`` so that Spark can split skewed partitions.

    Skew join optimization applies only if both sides come directly from a shuffle. Wrapping the
    aggregate's join key in an expression hides its existing partitioning and forces that shuffle.
    """
    return rows.join(aggregated.withColumn(key, greatest(key, key)), key, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        rows.select(lit(label).alias(label_column), "*") for label, rows in dfs.items()
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for compute-heavy work on small inputs.

    Spark coalesces small partitions unless the partition count is set explicitly.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count from plan statistics, capped at the shuffle partition count."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return min(estimated_bytes // bytes_per_partition + 1, shuffle_partitions(rows))


def source_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the source tables in bytes, or ``None`` if unknown."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def shuffle_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to bound task size.

    Use before a high-cardinality aggregation. Otherwise, map-side partial aggregation holds all of
    a split's groups in the scan task while barely reducing the row count. Aggregations and windows
    that include these keys need no further shuffle.
    """
    size = source_bytes(rows)
    if size is None:
        return rows.repartition(shuffle_partitions(rows), *keys)
    min_partitions = min(
        shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(
        max(size // STORED_BYTES_PER_TASK + 1, min_partitions), *keys
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty at planning time."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(lit(False))


def literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals without requiring a Python worker."""
    values = array(*(struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows))
    return spark.range(1, numPartitions=1).select(inline(values))
