"""Join a large table to many keys, using a Bloom filter to avoid shuffling unmatched rows.

A key set too large to broadcast still fits into a Bloom filter of bounded size. Rows rejected by
the filter cannot match and skip the shuffle. The rest go through the exact join, so the filter
affects only the shuffle size, never the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from shiftbook.functions.values import bit_mask
from shiftbook.operators.frames import source_bytes
from shiftbook.operators.lookup import filter_by_keys
from shiftbook.sources.scratch import materialize

# Keys from tables up to this size need no Bloom filter, because Spark can broadcast them directly.
FEW_BYTES = 4 << 20

_BITS_PER_KEY = 10
_WORDS_PER_LINE = 16
# Caps the filter at 32 MB. Above about 27 million keys, more false positives reach the join.
_MOST_LINES = 2**18
# Large key sets leave few gaps worth skipping, and testing many ranges slows the scan.
DEFAULT_RANGES = 8


def is_small_source(df: DataFrame) -> bool:
    """Return whether the source tables of ``df`` are known to be small enough to skip the filter."""
    size = source_bytes(df)
    return size is not None and size <= FEW_BYTES


class KeyFilter:
    """A join pre-filter on the integer column ``key`` of ``keys_df``, which should be cheap to read."""

    def __init__(self, keys_df: DataFrame, key: str):
        self._keys = keys_df
        self._key = key
        self._lines = None
        if is_small_source(keys_df):
            return
        num_blocks = min(
            keys_df.count() * _BITS_PER_KEY // (64 * _WORDS_PER_LINE) + 1, _MOST_LINES
        )
        block, word, mask = _bloom_position(col(key), num_blocks)
        words = (
            bit_or(when(word == i, mask).otherwise(0)) for i in range(_WORDS_PER_LINE)
        )
        blocks = keys_df.groupBy(block.alias("_line")).agg(
            array(*words).alias("_words")
        )
        self._lines = broadcast(materialize(blocks))
        self._passes = (block == col("_line")) & (
            col("_words")[word].bitwiseAND(mask) == mask
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys."""
        if self._lines is None:
            return filter_by_keys(df, self._keys, self._key)
        candidates = df.join(self._lines, self._passes, "left_semi")
        return filter_by_keys(candidates, self._keys, self._key, DEFAULT_RANGES)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the filter's source DataFrame. ``how`` must be ``left`` or ``left_anti``."""
        if self._lines is None:
            return df.join(self._keys, self._key, how)
        joined = df.join(self._lines, self._passes, "left_semi").join(
            self._keys, self._key, how
        )
        unmatched = df.join(self._lines, self._passes, "left_anti")
        return joined.unionByName(unmatched, allowMissingColumns=True)


def _bloom_position(key: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's filter block (``_line``), word index in that block, and three-hash bit mask."""

    def hash_to_bucket(shift: int, num_buckets: int) -> Column:
        return pmod(
            shiftright(xxhash64(key.cast("long")), shift), lit(num_buckets)
        ).cast("int")

    mask = (
        bit_mask(hash_to_bucket(0, 64))
        .bitwiseOR(bit_mask(hash_to_bucket(6, 64)))
        .bitwiseOR(bit_mask(hash_to_bucket(12, 64)))
    )
    return hash_to_bucket(32, num_blocks), hash_to_bucket(18, _WORDS_PER_LINE), mask
