"""Reorder a seeded document queue so that document boundaries align with planned cut points.

A cut point inside a long document would miss its quota by up to half the document's length. To
avoid this, the documents in a small window around each cut point are reordered so that those before
it sum to the target length, a bounded subset-sum problem. All others keep their seeded positions.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftbook.llm.batches import lengths_to_offsets
from shiftbook.sources.scratch import materialize

_SWAPS_SCHEMA = "pattern array<string>, ticket long, new_ticket long, new_before long"
_MAX_DISTINCT_SUMS = 1 << 20


def compute_boundary_swaps(
    queue_df: DataFrame, cuts_df: DataFrame, radius: int
) -> DataFrame:
    """Compute ``new_ticket`` and ``new_before`` for ``radius`` documents on each side of a cut.

    ``queue_df`` has ``pattern``, ``ticket``, ``rank``, a positive ``size`` and ``before``, the
    cumulative size of the preceding documents. ``cuts_df`` has ``pattern`` and ``cut``, an offset
    into that pattern's queue.
    """
    contains_cut = col("cut").between(col("before"), col("before") + col("size") - 1)
    boundary_docs_df = (
        queue_df.join(cuts_df, "pattern")
        .filter(contains_cut)
        .select("pattern", "cut", col("rank").alias("cut_rank"))
    )
    in_window = (col("rank") - col("cut_rank")).between(-radius, radius - 1)
    candidates_df = queue_df.join(materialize(boundary_docs_df), "pattern").filter(
        in_window
    )
    return candidates_df.groupBy("pattern").applyInArrow(
        lambda table: _swap_at_boundaries(table, radius), _SWAPS_SCHEMA
    )


def find_closest_subset(sizes: np.ndarray, target: int) -> np.ndarray:
    """Return a mask of the subset whose sum is closest to ``target``, preferring earlier elements.

    The result is exact for totals up to about a million. Above that, sizes are quantised.
    """
    scale = int(sizes.sum()) // _MAX_DISTINCT_SUMS + 1
    scaled_sizes = np.rint(sizes / scale).astype(int).tolist()
    target = max(0, round(target / scale))
    # Bit n of suffix_bitsets[i] is set if a subset of scaled_sizes[i:] sums to n.
    suffix_bitsets = list(
        accumulate(
            reversed(scaled_sizes), lambda acc, size: acc | acc << size, initial=1
        )
    )[::-1]
    bits = np.frombuffer(f"{suffix_bitsets[0]:b}".encode(), "S1")[::-1]
    reachable_sums = np.flatnonzero(bits == b"1")
    remaining = int(reachable_sums[np.abs(reachable_sums - target).argmin()])
    is_selected = np.zeros(len(scaled_sizes), bool)
    for index, (size, suffix_bitset) in enumerate(
        zip(scaled_sizes, suffix_bitsets[1:], strict=True)
    ):
        if size <= remaining and suffix_bitset >> (remaining - size) & 1:
            is_selected[index], remaining = True, remaining - size
    return is_selected


def _swap_at_boundaries(table: pa.Table, radius: int) -> pa.Table:
    """Reorder the documents around each of one pattern's cut points, in ascending cut order."""
    sorted_tickets, first_indices = np.unique(
        table["ticket"].to_numpy(), return_index=True
    )
    sizes, offsets = (
        table[name].to_numpy()[first_indices] for name in ("size", "before")
    )
    # Documents that are contiguous in the full queue have the same omitted word count before them.
    omitted_words = offsets - lengths_to_offsets(sizes)[:-1]
    tickets, first_movable = sorted_tickets.copy(), 0
    for cut in np.unique(table["cut"].to_numpy()):
        cut_index = np.searchsorted(offsets, cut, "right") - 1
        window = np.arange(
            max(first_movable, cut_index - radius),
            min(len(sorted_tickets), cut_index + radius),
        )
        window = window[omitted_words[window] == omitted_words[cut_index]]
        if len(window):
            start = offsets[window[0]]
            is_before_cut = find_closest_subset(sizes[window], cut - start)
            order = window[np.argsort(~is_before_cut, kind="stable")]
            tickets[window], sizes[window] = tickets[order], sizes[order]
            offsets[window] = start + lengths_to_offsets(sizes[window])[:-1]
            first_movable = window[0] + is_before_cut.sum()
    patterns = table["pattern"].take(first_indices)
    return pa.table(
        {
            "pattern": patterns,
            "ticket": tickets,
            "new_ticket": sorted_tickets,
            "new_before": offsets,
        }
    )
