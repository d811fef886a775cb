"""Find missing ranges in an integer column without a global sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftright,
    try_add,
)

from shiftbook.functions.values import bit_mask
from shiftbook.operators.frames import union_all

# Block width in bits at each level. A block holds at most 2^16 runs or lower-level blocks.
_BLOCK_BITS = (16, 32, 48, 63)


def find_missing_ranges(numbers: DataFrame, column: str) -> DataFrame:
    """Return the gaps between non-negative integers as inclusive ``first`` to ``last`` ranges.

    Values are packed into 64-bit bitmaps before any shuffle. Each block emits its internal gaps
    and passes only its min and max to the next level, which finds the gaps between blocks.
    """
    ranges = _runs_within_words(numbers, col(column))
    gaps = []
    for bits in _BLOCK_BITS:
        ranges = ranges.withColumn("block", shiftright("low", bits)).repartition(
            "block"
        )
        previous_high = lag("high").over(Window.partitionBy("block").orderBy("low"))
        gaps.append(
            ranges.select(
                (previous_high + 1).alias("first"), (col("low") - 1).alias("last")
            )
        )
        ranges = ranges.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all(gaps).filter(col("first") <= col("last"))


def _runs_within_words(numbers: DataFrame, number: Column) -> DataFrame:
    """Return runs of consecutive integers from ``low`` to ``high``, split at multiples of 64."""
    run_starts = col("bits").bitwiseAND(bitwise_not(shiftleft("bits", 1)))
    shifted = call_function("shiftrightunsigned", "bits", "place")
    # Adding 1 clears exactly the trailing ones. It overflows only if that run is 63 bits long.
    run_length = coalesce(
        bit_count(shifted.bitwiseAND(bitwise_not(try_add(shifted, lit(1))))), lit(63)
    )
    low = col("word") + col("place")
    return (
        numbers.groupBy((number - number % 64).alias("word"))
        .agg(bit_or(bit_mask(number % 64)).alias("bits"))
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .filter(getbit(run_starts, "place") == 1)
        .select(low.alias("low"), (low + (run_length - 1)).alias("high"))
    )
