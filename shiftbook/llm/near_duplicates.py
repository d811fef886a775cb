"""Group near-duplicate documents using MinHash LSH, odd sketches and exact Jaccard verification.

Candidate pairs are never materialised, because each group needs only enough edges to span it.

1. Deduplicate identical shingle sets, keeping one representative of each.
2. Pick the most central member of each LSH bucket as its leader, and merge buckets with the same
   leader into a candidate group. Any two documents that share a band share a candidate group.
3. Hash-partition each candidate group into bounded-size blocks, replicating the leader to each. A
   task finds a block's spanning edges, pruning pairs by sketch and verifying the rest on full sets.
4. Only members not connected to their leader can add a cross-block edge. Nearly all of them share
   too few shingles with any other document, for example when they only quote the same passage. The
   few that remain are compared with the other blocks, one tile (pair of blocks) at a time.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftbook.llm.batches import (
    Batches,
    flatten_list_array,
    map_text_batches,
    lengths_to_offsets,
    ranges,
    matrix_to_list_array,
    to_list_array,
)
from shiftbook.llm.odd_sketch import Sketcher, compute_shingle_sets
from shiftbook.llm.passthrough import given, restore_columns, stash_columns
from shiftbook.operators.components import connected_components
from shiftbook.operators.frames import join_aggregate, shuffle_partitions
from shiftbook.sources.scratch import materialize

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
)
_SHINGLE_SETS_SCHEMA = "doc_id long, sketch array<long>, shingles array<long>"
_EDGES_SCHEMA = "leader long, doc_id long, root long"
_MIN_WEIGHT = 1000


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and search parameters for near-duplicate matching.

    Two sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent``. A
    pair is pruned by its sketches only if the estimate is over ``margin`` standard errors below
    that threshold. Each task compares about ``block_shingles`` shingles at a time, with every
    document counting as at least 1,000.
    """

    percent: int = 75
    width: int = 5
    sketcher: Sketcher = Sketcher()
    margin: float = 5.5
    block_shingles: int = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the group, and ``kept`` marks the document with that id.
    Texts that are null or have no words have no shingles and never match. Rows that share an id are
    treated as one document, taking the largest shingle count and smallest component id among them.
    Rows with a null id are dropped, and other columns are ignored. Long texts are compared on all
    their shingles, and empty input returns no rows.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    signatures = materialize(
        map_text_batches(
            docs, partial(_compute_signatures, matching), _SIGNATURES_SCHEMA
        )
    )
    representatives = materialize(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "n_shingles", "buckets")))
    )

    members = materialize(_build_candidate_groups(representatives))
    block_counts = members.groupBy("leader").agg(_block_count(matching).alias("blocks"))
    large_groups = materialize(block_counts.filter(col("blocks") > 1))
    # The candidate ids grow with the corpus, so use a sort-merge join regardless of size.
    candidate_ids = members.select("doc_id").distinct().hint("merge")
    candidate_docs = docs.join(candidate_ids, "doc_id", "left_semi")
    sets = materialize(
        map_text_batches(
            candidate_docs,
            partial(_compute_shingles_and_sketches, matching),
            _SHINGLE_SETS_SCHEMA,
        )
    )
    sets = sets.filter(size("shingles") > 0)
    edges = materialize(_compare(_assign_blocks(members, large_groups), sets, matching))
    if not large_groups.isEmpty():
        tiles = _build_cross_block_tiles(
            members.join(large_groups, "leader"), edges, sets, matching
        )
        edges = edges.union(materialize(_compare(tiles, sets, matching)))

    component_id = coalesce("component_id", "doc_id")
    with_components = representatives.join(
        _find_connected_components(edges), "doc_id", "left"
    )
    groups = with_components.select("fingerprint", component_id.alias("component_id"))
    return (
        signatures.join(groups, "fingerprint", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(component_id).alias("component_id"),
        )
        .withColumn("kept", col("component_id") == col("doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep one unmodified row per group, choosing by smallest id and then by ascending text."""
    retained_ids = (
        find_near_duplicate_groups(docs, matching).filter("kept").select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(given("text"))
    )
    return restore_columns(
        stash_columns(docs, col("doc_id").cast("long"))
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .join(retained_ids, "doc_id", "left_semi")
    )


def _compute_signatures(matching: MatchConfig, chunks: Batches) -> Batches:
    sketcher = matching.sketcher
    for chunk in chunks:
        sets = compute_shingle_sets(chunk["text"], matching.width)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "buckets": matrix_to_list_array(
                    sketcher.band_keys(sketcher.samples(sets))
                ),
            }
        )


def _compute_shingles_and_sketches(matching: MatchConfig, chunks: Batches) -> Batches:
    sketcher = matching.sketcher
    for chunk in chunks:
        sets = compute_shingle_sets(chunk["text"], matching.width)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "sketch": matrix_to_list_array(
                    sketcher.sketches(sketcher.samples(sets))
                ),
                "shingles": to_list_array(
                    np.concatenate(sets),
                    lengths_to_offsets([len(shingles) for shingles in sets]),
                ),
            }
        )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return the members of each candidate group, including its ``leader``.

    A bucket's leader is the member whose shared buckets have the largest total size.
    """
    entries = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    collisions = materialize(
        join_aggregate(entries, shared_buckets, "bucket").withColumn("pull", centrality)
    )
    leader = min_by("doc_id", struct(-col("pull"), "doc_id")).alias("leader")
    with_leaders = join_aggregate(
        collisions, collisions.groupBy("bucket").agg(leader), "bucket"
    )
    return with_leaders.select("leader", "doc_id", "n_shingles").distinct()


def _block_count(matching: MatchConfig, condition: Column | bool = True) -> Column:
    weight = when(lit(condition), greatest("n_shingles", lit(_MIN_WEIGHT))).otherwise(0)
    return ceil(F.sum(weight) / matching.block_shingles)


def _hash_to_block(count: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), count)


def _assign_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    members = members.join(large_groups, "leader", "left").fillna(1, "blocks")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    is_leader = col("doc_id") == col("leader")
    tiles = when(is_leader, all_blocks).otherwise(array(_hash_to_block("blocks")))
    label = col("doc_id").alias("label")
    return members.select("leader", explode(tiles).alias("tile"), "doc_id", label)


def _build_cross_block_tiles(
    members: DataFrame, edges: DataFrame, sets: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Build tiles that pair each member not connected to its leader with all its possible matches.

    Documents with the same ``label`` are already connected. The number of a document's shingles
    that occur under multiple labels is an upper bound on its intersection with any document of
    another label, so pruning on it loses no matches. The required overlap grows with the other
    document's size, which is at least that of the smallest candidate in the group.
    """
    leader_edges = edges.filter(col("root") == col("leader")).select(
        "leader", "doc_id", "root"
    )
    labels = edges.groupBy("doc_id").agg(F.min("root").alias("label"))
    members = materialize(
        members.join(labels, "doc_id", "left")
        .join(leader_edges.distinct(), ["leader", "doc_id"], "left")
        .withColumn("label", coalesce("label", "doc_id"))
        .withColumn("outside", col("root").isNull() & (col("doc_id") != col("leader")))
    )
    doc_shingles = sets.join(
        members.select("doc_id", "label").distinct(), "doc_id"
    ).select("doc_id", "label", explode("shingles").alias("shingle"))
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_common")
    )
    overlap_bounds = (
        join_aggregate(doc_shingles, shingle_flags.filter("is_common"), "shingle")
        .groupBy("doc_id")
        .count()
    )
    candidates = materialize(
        members.join(overlap_bounds, "doc_id").filter(
            100 * col("count") >= matching.percent * col("n_shingles")
        )
    )
    min_sizes = materialize(
        candidates.groupBy("leader").agg(F.min("n_shingles").alias("smallest"))
    )
    min_union_size = col("n_shingles") + col("smallest") - col("count")
    candidates = candidates.join(min_sizes, "leader").filter(
        100 * col("count") >= matching.percent * min_union_size
    )

    is_unmatched = col("outside")
    block_counts = candidates.groupBy("leader").agg(
        _block_count(matching, is_unmatched).alias("outer"),
        _block_count(matching, ~is_unmatched).alias("inner"),
    )
    num_unmatched_blocks = col("outer")
    num_blocks = col("outer") + col("inner")
    block = when(is_unmatched, _hash_to_block("outer")).otherwise(
        num_unmatched_blocks + _hash_to_block("inner")
    )
    paired_blocks = sequence(
        lit(0), when(is_unmatched, num_blocks).otherwise(num_unmatched_blocks) - 1
    )
    tiles = transform(
        paired_blocks,
        lambda other: least(block, other) * num_blocks + greatest(block, other),
    )
    return candidates.join(
        materialize(block_counts.filter(num_unmatched_blocks > 0)), "leader"
    ).select(
        "leader",
        explode(tiles).alias("tile"),
        "doc_id",
        when(is_unmatched, col("label")).otherwise(col("leader")).alias("label"),
    )


def _compare(places: DataFrame, sets: DataFrame, matching: MatchConfig) -> DataFrame:
    return (
        places.join(sets, "doc_id")
        .repartition(shuffle_partitions(sets), "leader", "tile")
        .groupBy("leader", "tile")
        .applyInArrow(lambda tile: _find_spanning_edges(tile, matching), _EDGES_SCHEMA)
    )


def _find_spanning_edges(tile: pa.Table, matching: MatchConfig) -> pa.Table:
    """Link each document to its component's root within the tile, preferring the leader as root."""
    leader = tile["leader"][0].as_py()
    doc_ids = tile["doc_id"].to_numpy()
    roots = tile["label"].to_numpy().copy()
    sketches = flatten_list_array(tile["sketch"])[0].reshape(len(tile), -1)
    shingles, offsets = flatten_list_array(tile["shingles"])
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    sizes = np.diff(offsets)
    overlap_bounds = np.add.reduceat(
        (doc_freqs > 1)[shingle_ids], offsets[:-1], dtype=np.int64
    )
    sketcher = matching.sketcher
    threshold = matching.percent / 100
    sketch_threshold = threshold - matching.margin * sketcher.standard_error(threshold)

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= matching.percent * (
            sizes[row] + sizes[candidates] - overlap
        )

    def count_shared_shingles(row: int, candidates: np.ndarray) -> np.ndarray:
        has_shingle = np.zeros(len(doc_freqs), bool)
        has_shingle[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        is_shared = has_shingle[
            shingle_ids[ranges(offsets[candidates], sizes[candidates])]
        ]
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )

    order = np.argsort(doc_ids != leader, kind="stable")
    for next_pos, row in enumerate(order[:-1], start=1):
        candidates = order[next_pos:][roots[order[next_pos:]] != roots[row]]
        candidates = candidates[
            sketcher.similarity(sketches[row], sketches[candidates]) >= sketch_threshold
        ]
        candidates = candidates[
            meets_threshold(
                np.minimum(overlap_bounds[row], overlap_bounds[candidates]),
                row,
                candidates,
            )
        ]
        if len(candidates):
            matches = candidates[
                meets_threshold(count_shared_shingles(row, candidates), row, candidates)
            ]
            merged_roots = roots[np.append(matches, row)]
            roots[np.isin(roots, merged_roots)] = (
                leader if leader in merged_roots else merged_roots.min()
            )
    root_changed = roots != tile["label"].to_numpy()
    return (
        tile.select(["leader", "doc_id"])
        .append_column("root", [roots])
        .filter(root_changed)
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in ``edges`` to the smallest id in its connected component."""
    components = materialize(
        connected_components(edges.select("doc_id", "root").toDF("a", "b"))
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled_nodes = join_aggregate(components, min_ids, "component")
    return labelled_nodes.select(col("node").alias("doc_id"), "component_id")
