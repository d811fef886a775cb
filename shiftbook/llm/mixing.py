"""Mix potentially overlapping sources according to target weights.

Documents with the same set of sources (a ``pattern``) are interchangeable, so Spark aggregates
their sizes by pattern and a min-cost flow allocates patterns to quotas with minimal repetition.
Each pattern's documents are ordered by a seeded hash (``ticket``), and quotas take consecutive
ranges of that order, wrapping around for further passes. Documents near a range boundary swap
hashes to bring the range to its planned size. The resulting plan holds only a few hash ranges and
swaps per pattern, so sampling does not shuffle any text.

A source with no shared documents is a single-arc network whose flow equals its quota. Spark handles
any number of these, such as the hosts of a crawl. Only overlapping sources are solved on the
driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bround,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shiftbook.functions.values import coalesce_zero
from shiftbook.llm.borders import compute_boundary_swaps
from shiftbook.llm.flow import solve_min_cost_flow
from shiftbook.llm.passthrough import restore_columns, stash_columns
from shiftbook.llm.text import word_count
from shiftbook.operators.ordered import add_row_numbers, sum_before
from shiftbook.sources.scratch import materialize, materialize_and_measure

# A weight per source, or a sequence of weights assigned round-robin to sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD_RANGES_SCHEMA = pa.schema(
    {
        "pattern": pa.list_(pa.string()),
        "quota": pa.string(),
        "first": pa.int64(),
        "last": pa.int64(),
        "length": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``summary`` lists each source (as ``quota``) with its ``source_size`` and ``target``.
    ``ranges`` holds each pattern's boundary swaps and the hash ranges assigned to each quota.
    """

    summary: DataFrame
    ranges: DataFrame
    sources: str
    seed: int

    def draw(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``quotas``, an array with one source name per time the row is sampled."""
        sample_hash = coalesce(try_element_at("trades", col("ticket")), "ticket")
        matched_ranges = F.filter(
            "ranges",
            lambda bounds: sample_hash.between(bounds["lowest"], bounds["highest"]),
        )
        keyed_docs = stash_columns(docs, *_queue_keys(docs, self.sources, self.seed))
        with_ranges = keyed_docs.join(self.ranges, "pattern", "left")
        return restore_columns(
            with_ranges, quotas=coalesce(matched_ranges["quota"], array())
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one copy of a row for each time it is sampled."""
        keyed_docs = stash_columns(docs, "doc_id", col(self.sources).alias("sources"))
        with_quotas = replace(self, sources="sources").draw(keyed_docs)
        return restore_columns(with_quotas.withColumn("quota", explode("quotas")))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    sources: str = "source",
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    cost_steps: int = 16,
    max_memberships: int = 100_000,
    reach: int = 32,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus size, with up to ``max_repeats`` uses per document.

    The ``sources`` column holds a name or an array of names. Null is treated as a source and sorts
    last, while an empty array means no source. ``size`` defaults to the word count of the full
    ``text``, and null counts as 0. Sources without a weight get a target of 0. Documents are never
    split, so each range gets as close to its planned size as the ``reach`` documents on either side
    of its boundary allow. Duplicate rows all count and are sampled together, and empty input
    produces an empty mix. Raises ``ValueError`` if the patterns of overlapping sources contain more
    than ``max_memberships`` names in total.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    doc_sizes = docs.select(*_queue_keys(docs, sources, seed), size.alias("size"))
    sizes_by_hash = materialize(
        doc_sizes.groupBy("pattern", "ticket").agg(F.sum("size").alias("size"))
    )
    patterns, max_pattern_sources = materialize_and_measure(
        sizes_by_hash.groupBy("pattern").agg(F.sum("size").alias("length")),
        F.max(F.size("pattern")),
    )
    memberships = patterns.withColumn("quota", explode("pattern"))
    source_sizes = memberships.groupBy("quota").agg(
        F.sum("length").alias("source_size"),
        F.max(F.size("pattern") > 1).alias("overlaps"),
    )
    (total_size,) = patterns.agg(coalesce_zero(F.sum("length"))).first()
    summary = compute_capped_targets(
        _with_weights(source_sizes, weights), share * total_size, max_repeats
    )

    flow = summary.filter(~col("overlaps")).select(
        array("quota").alias("pattern"),
        "quota",
        lit(0).cast("long").alias("first"),
        bround("target").cast("long").alias("last"),
        col("source_size").alias("length"),
    )
    if (max_pattern_sources or 0) > 1:
        overlapping = summary.filter("overlaps").select(
            col("quota").alias("source"), "target"
        )
        arcs = memberships.join(overlapping, col("quota").eqNullSafe(col("source")))
        flow = flow.unionByName(
            _allocate_overlapping_sources(
                arcs, max_repeats, cost_steps, max_memberships
            )
        )
    ranges = _to_hash_ranges(
        sizes_by_hash, materialize(_split_flow_into_passes(flow)), reach
    )
    return MixPlan(
        summary.select("quota", "source_size", "target"), ranges, sources, seed
    )


def compute_capped_targets(
    sources: DataFrame, total: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``total`` to sources in proportion to ``weight``.

    Targets are capped at ``max_repeats`` times ``source_size``. The excess is redistributed to the
    other sources until none exceeds its cap. Each iteration collects only three values.
    """
    cap = col("source_size").cast("double") * max_repeats
    weight = col("weight")
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= scale * weight
        num_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, scale * weight))
        scale = max(scale, (total - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = pa.array([*weights], pa.string())
        values = [*map(float, weights.values())]
        weights_df = sources.sparkSession.createDataFrame(
            pa.table({"name": names, "weight": values})
        )
        weighted = sources.join(
            weights_df, col("quota").eqNullSafe(col("name")), "left"
        )
        return materialize(weighted.withColumn("weight", greatest("weight", lit(0.0))))
    sources = materialize(sources.withColumn("is_last", isnull("quota")))
    numbered = add_row_numbers(sources, ["is_last", "quota"], "turn", first=0)
    return numbered.withColumn(
        "weight", lit([*map(float, weights)])[col("turn") % len(weights)]
    )


def _allocate_overlapping_sources(
    arcs: DataFrame, max_repeats: int, cost_steps: int, max_memberships: int
) -> DataFrame:
    """Solve the flow for overlapping sources and return a word range per pattern and quota."""
    arc_rows = arcs.limit(max_memberships + 1).collect()
    if len(arc_rows) > max_memberships:
        raise ValueError(
            f"The patterns of overlapping sources hold over {max_memberships} names."
        )
    arc_rows.sort(key=lambda arc: [_source_sort_key(source) for source in arc.pattern])
    capacities = {tuple(arc.pattern): arc.length for arc in arc_rows}
    quotas = {arc.quota: round(arc.target) for arc in arc_rows}
    word_ranges = []
    for pattern, amounts in solve_min_cost_flow(
        capacities, quotas, max_repeats, cost_steps
    ).items():
        for (quota, amount), end in zip(amounts.items(), accumulate(amounts.values())):
            values = (list(pattern), quota, end - amount, end, capacities[pattern])
            word_ranges.append(dict(zip(_WORD_RANGES_SCHEMA.names, values)))
    return arcs.sparkSession.createDataFrame(
        pa.Table.from_pylist(word_ranges, _WORD_RANGES_SCHEMA)
    )


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _queue_keys(docs: DataFrame, sources: str, seed: int) -> tuple[Column, Column]:
    is_array = dict(docs.dtypes)[sources].startswith("array")
    names = coalesce(sources, array(lit(None))) if is_array else array(sources)
    pattern = sort_array(array_distinct(names.cast("array<string>")))
    return pattern.alias("pattern"), xxhash64(lit(seed), "doc_id").alias("ticket")


def _split_flow_into_passes(flow: DataFrame) -> DataFrame:
    """Split each quota's word range into one range per pass over the pattern's ``length`` words."""
    start, end, length, pass_offset = map(col, ("first", "last", "length", "read"))
    return (
        flow.filter(end > start)
        .withColumn("read", explode(sequence(start - start % length, end - 1, length)))
        .withColumns({"first": start - pass_offset, "last": end - pass_offset})
        .drop("read")
    )


def _to_hash_ranges(
    sizes_by_hash: DataFrame, word_ranges: DataFrame, reach: int
) -> DataFrame:
    """Convert word ranges to hash ranges, assigning each document by its midpoint."""
    size = col("size")
    ordered_docs = sum_before(
        sizes_by_hash.filter(size > 0), ["pattern"], ["ticket"], size, "before"
    )
    ordered_docs = add_row_numbers(ordered_docs, ["pattern", "ticket"], "rank")
    boundaries = word_ranges.filter(col("last") < col("length")).select(
        "pattern", "last"
    )
    swaps = materialize(
        compute_boundary_swaps(ordered_docs, boundaries.toDF("pattern", "cut"), reach)
    )
    sample_hash = coalesce("new_ticket", "ticket")
    midpoint = coalesce("new_before", "before") + expr("size div 2")
    swap_map = map_from_entries(collect_list(struct("ticket", "new_ticket"))).alias(
        "trades"
    )
    swaps_by_pattern = (
        swaps.filter(col("ticket") != col("new_ticket"))
        .groupBy("pattern")
        .agg(swap_map)
    )
    return materialize(
        ordered_docs.join(swaps, ["pattern", "ticket"], "left")
        .join(word_ranges, "pattern")
        .filter((col("first") <= midpoint) & (midpoint < col("last")))
        .groupBy(*_WORD_RANGES_SCHEMA.names)
        .agg(F.min(sample_hash).alias("lowest"), F.max(sample_hash).alias("highest"))
        .groupBy("pattern")
        .agg(
            sort_array(collect_list(struct("quota", "lowest", "highest"))).alias(
                "ranges"
            )
        )
        .join(swaps_by_pattern, "pattern", "left")
    )
