"""Look up a delivery's keys in a large table without a full scan.

Join keys are not pushed down to a Parquet scan, so the keys are first summarized as a few ranges,
which are pushed down as a predicate. In files sorted by the key, the scan then reads only the
pages that overlap those ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

# Every scanned row is tested against the ranges, so more of them would cost more than they save.
MAX_RANGES = 64

_MAX_BLOCKS = 4096


def filter_by_keys(
    stored: DataFrame, keys_df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Return the stored rows whose integer ``key`` is in ``keys_df``, which should be cheap to read."""
    candidates = filter_by_key_ranges(stored, keys_df, key, max_ranges)
    return candidates.join(keys_df.select(key), key, "left_semi").select(
        *stored.columns
    )


def filter_by_key_ranges(
    stored: DataFrame, keys_df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Return a superset of :func:`filter_by_keys`, using a range predicate instead of a join."""
    return stored.filter(
        _build_range_predicate(f"`{key}`", covering_ranges(keys_df, key, max_ranges))
    )


def covering_ranges(
    df: DataFrame, key: str, most: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``most`` ascending, inclusive ranges that cover every non-null key.

    The ranges exclude the widest gaps, so a few corrections to old rows among many new keys cost
    a few extra pages rather than a scan of all the history in between.
    """
    blocks = _collect_block_bounds(df, key)
    gaps_by_width = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
    )
    split_points = sorted(gaps_by_width[: most - 1])
    block_spans = (
        zip([0, *split_points], [*split_points, len(blocks)], strict=True)
        if blocks
        else []
    )
    return [(blocks[start][0], blocks[end - 1][1]) for start, end in block_spans]


def _collect_block_bounds(
    df: DataFrame, key: str, shift_bits: int = 8
) -> list[tuple[int, int]]:
    """Collect the min and max of each key block, widening blocks until at most ``_MAX_BLOCKS`` remain."""
    keys_df = df.select(col(key).cast("long").alias("key")).dropna()
    blocks = keys_df.groupBy(shiftright("key", shift_bits)).agg(
        F.min("key"), F.max("key")
    )
    bounds = blocks.orderBy(blocks[0]).take(_MAX_BLOCKS + 1)
    if len(bounds) > _MAX_BLOCKS:
        return _collect_block_bounds(df, key, shift_bits + 8)
    return [(low, high) for _, low, high in bounds]


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate nested as a binary search, so each row needs only a few comparisons."""
    if len(ranges) <= 1:
        return (
            "{0} >= {1} AND {0} <= {2}".format(key, *ranges[0]) if ranges else "false"
        )
    middle = len(ranges) // 2
    lower = _build_range_predicate(key, ranges[:middle])
    upper = _build_range_predicate(key, ranges[middle:])
    pivot = ranges[middle][0]
    return f"({key} < {pivot} AND {lower} OR {key} >= {pivot} AND {upper})"
