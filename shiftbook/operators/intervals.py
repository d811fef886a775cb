"""Operators on half-open intervals ``[start, stop)``, with both bounds in whole seconds.

No operator here compares intervals pairwise or sorts all intervals of a key in one task. Time is
split into blocks and rows are pre-aggregated by second, so a window partition holds at most one
row per second of one block, regardless of how many intervals the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    stack,
    when,
)

from shiftbook.functions.clock import WEEK, period_index
from shiftbook.functions.values import coalesce_zero, sums
from shiftbook.operators.frames import shuffle_by
from shiftbook.sources.scratch import materialize

BLOCK_SECONDS = WEEK


def cut(intervals: DataFrame, period_seconds: int, period_col: str) -> DataFrame:
    """Split each interval into one row per period of ``period_seconds`` that it overlaps.

    Adds the period index as ``period_col`` and the clipped bounds as ``piece_start`` and
    ``piece_stop``.
    """
    start = col("start")
    stop = col("stop")
    period = col(period_col)
    return _explode_periods(
        intervals.filter(start < stop), stop, period_seconds, period_col
    ).withColumns(
        {
            "piece_start": greatest(start, period * period_seconds),
            "piece_stop": least(stop, (period + 1) * period_seconds),
        }
    )


def build_timeline(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each piece endpoint (``at``) with the number of pieces ``running`` from then on.

    ``keys`` must include the period column used to split the intervals. ``opened`` counts the
    intervals that start in that second, excluding those carried over from the previous period.
    """
    is_first = (col("piece_start") == col("start")).cast("int")
    endpoints = stack(
        lit(2), "piece_start", lit(1), is_first, "piece_stop", lit(-1), lit(0)
    )
    return (
        shuffle_by(pieces, *keys)
        .select(*keys, endpoints.alias("at", "change", "opened"))
        .groupBy(*keys, "at")
        .agg(*sums("change", "opened"))
        .withColumn("running", F.sum("change").over(_cumulative_window(keys, "at", 0)))
    )


def covered_seconds(
    intervals: DataFrame, keys: Sequence[str], block: int = BLOCK_SECONDS
) -> DataFrame:
    """Sum durations per key, in full (``gross_seconds``) and counting overlaps once (``net_seconds``)."""
    start = col("start")
    stop = col("stop")
    block_index = col("block")
    block_keys = [*keys, "block"]
    pieces = _explode_periods(
        intervals, greatest(stop, start + 1), block, "block"
    ).withColumns(
        {
            "start": greatest(start, block_index * block),
            "stop": least(stop, (block_index + 1) * block),
        }
    )
    prev_max_stop = F.max("stop").over(_cumulative_window(block_keys, "start", -1))
    return (
        shuffle_by(pieces, *block_keys)
        .groupBy(*block_keys, "start")
        .agg(F.max(stop).alias("stop"), F.sum(stop - start).alias("gross"))
        .withColumn("net", greatest(stop - greatest(start, prev_max_stop), lit(0)))
        .groupBy(*keys)
        .agg(F.sum("gross").alias("gross_seconds"), F.sum("net").alias("net_seconds"))
    )


def find_short_gaps(
    intervals: DataFrame,
    keys: Sequence[str],
    threshold: int,
    *next_aggs: Column,
    block: int = BLOCK_SECONDS
) -> DataFrame:
    """Return the gaps shorter than ``threshold`` seconds, as ``gap_start`` and ``gap_end``.

    ``next_aggs`` are aggregates over the intervals that start where the gap ends. Each interval is
    replicated to the later blocks that begin less than ``threshold`` after it stops. The replicas
    collapse into one row per block, so blocks can be processed independently.
    """
    start, stop = col("start"), col("stop")
    block_keys = [*keys, "block"]
    start_in_block = when(start >= col("block") * block, start).alias("gap_end")
    return (
        _explode_periods(
            intervals.filter(start < stop), stop + threshold, block, "block"
        )
        .transform(shuffle_by, *block_keys)
        .groupBy(*block_keys, start_in_block)
        .agg(F.max(stop).alias("stop"), *next_aggs)
        .withColumn(
            "gap_start", F.max(stop).over(_cumulative_window(block_keys, "gap_end", -1))
        )
        .filter((col("gap_end") - col("gap_start")).between(1, threshold - 1))
        .drop("block", "stop")
    )


def overlaps(
    intervals: DataFrame, keys: Sequence[str], id_col: str, block: int = BLOCK_SECONDS
) -> DataFrame:
    """Return ``overlap_count`` and ``shared_seconds`` for intervals that overlap within a key.

    An interval overlaps those that are active when it starts and those that start before it
    stops. Both metrics are differences between running totals at its two endpoints.
    """
    block_keys = [*keys, "block"]
    pieces = materialize(
        cut(intervals.select(id_col, *keys, "start", "stop"), block, "block")
    )
    timeline = materialize(
        _running_overlap_totals(build_timeline(pieces, block_keys), block_keys)
    )
    overlap_blocks = materialize(timeline.select(*block_keys).distinct())

    endpoints = stack(lit(2), "piece_start", lit(-1), "piece_stop", lit(1)).alias(
        "at", "sign"
    )
    sign = col("sign")
    already_open = col("running") - col("opened")
    count_delta = sign * col("opened_before") + coalesce_zero(
        when(col("at") == col("start"), already_open - 1)
    )
    seconds_delta = sign * col("shared_before")
    return (
        pieces.join(overlap_blocks, block_keys, "left_semi")
        .select(id_col, *block_keys, "start", endpoints)
        .join(timeline, [*block_keys, "at"])
        .groupBy(id_col, *keys)
        .agg(
            F.sum(count_delta).alias("overlap_count"),
            F.sum(seconds_delta).alias("shared_seconds"),
        )
        .filter(col("overlap_count") > 0)
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Sequence[str],
    block: int = BLOCK_SECONDS,
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` seconds apart, summing ``measures``.

    Intervals are merged within each block first. Those remaining are more than ``max_gap`` apart,
    so the final pass over a whole key sees only a few rows per day. The output can be merged again.
    """
    aggs = [F.max("stop").alias("stop"), *sums(*measures)]

    def merge_within(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        prev_max_stop = F.max("stop").over(_cumulative_window(group_keys, "start", -1))
        merged_start = when(
            prev_max_stop.isNull() | (col("start") - prev_max_stop > max_gap),
            col("start"),
        )
        return (
            df.withColumn("opening", merged_start)
            .withColumn(
                "start",
                F.max("opening").over(_cumulative_window(group_keys, "start", 0)),
            )
            .groupBy(*group_keys, "start")
            .agg(*aggs)
        )

    by_second = intervals.groupBy(*keys, "start").agg(*aggs)
    by_block = by_second.withColumn("block", period_index(col("start"), block))
    return merge_within(merge_within(by_block, [*keys, "block"]), keys)


def _running_overlap_totals(
    timeline: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Add running totals of starts and overlapping seconds, keeping only blocks with overlaps."""
    running_window = _cumulative_window(block_keys, "at", 0)
    previous_at = lag("at").over(Window.partitionBy(*block_keys).orderBy("at"))
    was_overlapping = col("running") - col("change") > 1
    return (
        timeline.withColumn("shared", when(was_overlapping, col("at") - previous_at))
        .withColumns(
            {
                "opened_before": F.sum("opened").over(running_window) - col("opened"),
                "shared_before": coalesce_zero(F.sum("shared").over(running_window)),
                "peak": F.max("running").over(Window.partitionBy(*block_keys)),
            }
        )
        .filter(col("peak") > 1)
        .drop("change", "shared", "peak")
    )


def _explode_periods(
    intervals: DataFrame, until: Column, period_seconds: int, period_col: str
) -> DataFrame:
    periods = sequence(
        period_index(col("start"), period_seconds),
        period_index(until - 1, period_seconds),
    )
    return intervals.withColumn(period_col, explode(periods))


def _cumulative_window(keys: Sequence[str], order_col: str, offset: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, offset)
    )
