"""Build fixed-length windows, each opened by the first event after the previous window ends.

Each window's start depends on all earlier windows. To avoid a sequential scan of a key's events:

1. Partition time into blocks of a few windows. A chain can enter a block only near its start, so
   each block independently computes the exit time for every possible entry point.
2. Fold over these entry-to-exit transitions, instead of the events, across each key's blocks.
3. Emit each block's windows from its resolved entry point.

Events are pre-aggregated by second, so array sizes are bounded by time span rather than row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shiftbook.functions.clock import period_index
from shiftbook.functions.values import sums
from shiftbook.sources.scratch import materialize

WINDOWS_PER_BLOCK = 16

_MIN_TIMESTAMP = -(2**63)


def build_chained_windows(
    events: DataFrame,
    key: str,
    length: int,
    measures: Sequence[str],
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Return ``opens_at`` and summed measures per key and window. ``at`` is in whole seconds."""
    blocks = materialize(
        _candidate_windows(events, key, length, measures, windows_per_block)
    )
    entries = _resolve_block_entries(
        _build_block_transitions(blocks, key, length, windows_per_block), key
    )
    skipped = F.filter(
        "candidates", lambda window: window["opens_at"] < col("free_from")
    )
    selected_indices = _path(size(skipped), windows_per_block)
    windows = transform(selected_indices, lambda index: col("candidates")[index])
    return (
        blocks.join(entries, [key, "block"])
        .select(key, inline(windows))
        .drop("successor")
    )


def _candidate_windows(
    events: DataFrame,
    key: str,
    length: int,
    measures: Sequence[str],
    windows_per_block: int,
) -> DataFrame:
    """Collect each block's candidate windows, one per event time, with their successor indices."""
    event_time = col("at")
    block_length = length * windows_per_block
    # A block's last window can overlap the next block, so replicate that block's first events.
    target_blocks = sequence(
        period_index(event_time - length + 1, block_length),
        period_index(event_time, block_length),
    )
    block_window = Window.partitionBy(key, "block").orderBy("at")
    to_current_row = block_window.rowsBetween(Window.unboundedPreceding, 0)
    to_window_end = block_window.rangeBetween(Window.unboundedPreceding, length - 1)
    candidate = struct(
        event_time.alias("opens_at"),
        count("*").over(to_window_end).cast("int").alias("successor"),
        *(
            (
                F.sum(name).over(to_window_end)
                - F.sum(name).over(to_current_row)
                + col(name)
            ).alias(name)
            for name in measures
        ),
    )
    return (
        events.groupBy(key, "at")
        .agg(*sums(*measures))
        .withColumn("block", explode(target_blocks))
        .withColumn("candidate", candidate)
        .filter(col("block") == period_index(event_time, block_length))
        .groupBy(key, "block")
        .agg(sort_array(collect_list("candidate")).alias("candidates"))
    )


def _build_block_transitions(
    blocks: DataFrame, key: str, length: int, windows_per_block: int
) -> DataFrame:
    """Build each block's transitions, keeping the last ``entry`` of each run with equal ``exit``."""
    candidates = col("candidates")
    first_window_end = (col("block") * windows_per_block + 1) * length
    num_leading = size(
        F.filter(candidates, lambda window: window["opens_at"] < first_window_end)
    )

    def build_transition(entry_index: Column) -> Column:
        last_index = element_at(_path(entry_index, windows_per_block), -1)
        return struct(
            candidates[entry_index]["opens_at"].alias("entry"),
            (candidates[last_index]["opens_at"] + length).alias("exit"),
        )

    def is_run_end(current: Column, index: Column) -> Column:
        return ~get("routes", index + 1)["exit"].eqNullSafe(current["exit"])

    entry_indices = sequence(lit(0), least(num_leading, size(candidates) - 1))
    return blocks.withColumn(
        "routes", transform(entry_indices, build_transition)
    ).select(key, "block", inline(F.filter("routes", is_run_end)))


def _resolve_block_entries(transitions: DataFrame, key: str) -> DataFrame:
    """Return the earliest allowed window start for each block in which a window opens."""

    def make_entry(block: Column, earliest_start: Column, exit_time: Column) -> Column:
        return struct(
            block.alias("block"),
            earliest_start.alias("free_from"),
            exit_time.alias("exit"),
        )

    def apply_transition(acc: Column, transition: Column) -> Column:
        last = element_at(acc, -1)
        is_applicable = (transition["block"] > last["block"]) & (
            transition["entry"] >= last["exit"]
        )
        extended = concat(
            acc,
            array(make_entry(transition["block"], last["exit"], transition["exit"])),
        )
        return when(is_applicable, extended).otherwise(acc)

    sentinel = lit(_MIN_TIMESTAMP)
    sorted_transitions = sort_array(collect_list(struct("entry", "block", "exit")))
    entries = aggregate(
        sorted_transitions,
        array(make_entry(sentinel, sentinel, sentinel)),
        apply_transition,
    )
    return (
        transitions.groupBy(key)
        .agg(entries.alias("stops"))
        .select(key, inline_outer("stops"))
        .drop("exit")
    )


def _path(entry_index: Column, windows_per_block: int) -> Column:
    """Return the candidate indices visited by following successors from ``entry_index``."""
    candidates = col("candidates")

    def append_successor(path: Column, _: Column) -> Column:
        successor = candidates[element_at(path, -1)]["successor"]
        extended = concat(path, array(successor))
        return when(successor < size(candidates), extended).otherwise(path)

    return aggregate(
        sequence(lit(1), lit(windows_per_block)), array(entry_index), append_successor
    )
