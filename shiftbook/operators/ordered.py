"""Row numbering and running aggregates that never put a whole table or key into one task.

Rows are range-partitioned into roughly equal sizes, so a hot key spans many partitions. Each
partition is processed independently, then adjusted by a one-row summary of the preceding ones.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    histogram_numeric,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from shiftbook.functions.values import literal_array, coalesce_zero
from shiftbook.sources.scratch import materialize, materialize_and_measure

# monotonically_increasing_id stores the row index in its low 33 bits and the partition ID above them.
_ROW_BITS = 33
_MAX_RANGES = 2**24


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    first: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting from ``first``.

    ``num_partitions`` sets the number of sort tasks. By default, Spark chooses it.
    """
    if num_partitions:
        sorted_df = rows.repartitionByRange(
            num_partitions, *order
        ).sortWithinPartitions(*order)
    else:
        sorted_df = rows.orderBy(*order)
    partition_id = shiftright(name, _ROW_BITS)
    # With at least one bin per partition, the histogram gives exact per-partition row counts.
    indexed_df, bins = materialize_and_measure(
        sorted_df.withColumn(name, monotonically_increasing_id()),
        histogram_numeric(partition_id, lit(_MAX_RANGES)),
    )
    sizes = {index: int(size) for index, size in bins or []}
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = literal_array(accumulate(preceding_sizes, initial=first), "bigint")
    return indexed_df.withColumn(
        name, offsets[partition_id.cast("int")] + col(name) % 2**_ROW_BITS
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each non-null key. ``order`` must have no ties.

    Up to the window group limit threshold, Spark limits each task's rows before the shuffle. Above
    it, a window would send a whole key to one task, so rows are ranked by range partition instead.
    """
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return (
            rows.withColumn("_place", row_number)
            .filter(col("_place") <= n)
            .drop("_place")
        )
    ranked = sum_before(rows, keys, order, lit(1), "_earlier")
    return ranked.filter(col("_earlier") < n).drop("_earlier")


def sum_before(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same non-null keys; 0 for the first row."""
    return _aggregate_before(
        rows,
        keys,
        order,
        value,
        name,
        F.sum,
        lambda a, b: coalesce_zero(a) + coalesce_zero(b),
    )


def max_before(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the maximum ``value`` over preceding rows with the same non-null keys, or null if none.

    For a struct whose leading fields are the order columns, this is the last preceding non-null value.
    """
    return _aggregate_before(rows, keys, order, value, name, F.max, greatest)


def _aggregate_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn(name, value)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first key can continue from an earlier partition, so this has at most one
    # row per partition.
    carryover = (
        partitioned.groupBy(*keys, "_range")
        .agg(aggregate(name).alias(name))
        .withColumn(
            "_carried",
            aggregate(name).over(preceding.partitionBy(*keys).orderBy("_range")),
        )
        .filter(col("_carried").isNotNull())
        .drop(name)
    )
    local_agg = aggregate(name).over(
        preceding.partitionBy(*keys, "_range").orderBy(*order)
    )
    return (
        partitioned.withColumn(name, local_agg)
        .join(broadcast(carryover), [*keys, "_range"], "left")
        .select(*rows.columns, combine(col(name), col("_carried")).alias(name))
    )
