"""Exact similarity joins that avoid all-pairs comparison."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    overlay,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from shiftbook.functions.values import coalesce_zero, set_fingerprint
from shiftbook.operators.frames import shuffle_partitions
from shiftbook.operators.ordered import add_row_numbers
from shiftbook.sources.scratch import materialize

# An item with more members than this is frequent: its members are never joined pairwise.
MAX_RARE_ITEM_MEMBERS = 16

# A member with more frequent items than this is matched on single items instead of item pairs.
LARGE_ITEM_SET_SIZE = 1024

_ROWS_PER_TILE = 512


class Links(NamedTuple):
    """``partners`` counts per linked ``member``, and enough ``edges`` (``a``, ``b``) to connect them."""

    partners: DataFrame
    edges: DataFrame


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges connecting distinct texts (``node``, ``text``) at a code point edit distance of 1.

    Each text is keyed by every pattern formed by replacing a character with a wildcard or inserting
    one. Texts that share a pattern are all within one edit of each other, so linking each to the
    smallest node is enough. A pattern matches at most one text per character of the alphabet.
    """
    text, wildcard_pos = col("text"), col("blank")
    deletion_variant = when(
        wildcard_pos <= length(text), overlay(text, lit(""), wildcard_pos, 1)
    )
    min_node = F.min("node").over(Window.partitionBy("blank", "rest"))
    return (
        texts.withColumn("blank", explode(sequence(lit(1), length(text) + 1)))
        .select("node", "blank", explode(array(text, deletion_variant)).alias("rest"))
        .filter(col("rest").isNotNull())
        .select(col("node").alias("a"), min_node.alias("b"))
        .filter(col("a") != col("b"))
    )


def shared_item_links(
    member_items: DataFrame,
    min_shared: int,
    max_rare_members: int = MAX_RARE_ITEM_MEMBERS,
    large_set_size: int = LARGE_ITEM_SET_SIZE,
) -> Links:
    """Link members that share at least ``min_shared`` distinct items, given (``member``, ``item``) rows.

    Rare items are counted per member pair. Members with identical sets of frequent items form a
    group (``kind``), and links are counted between groups, so a million members sharing the same
    items cost no more than two. ``max_rare_members`` and ``large_set_size`` do not affect the result.
    """
    shared_items = materialize(
        member_items.groupBy("item")
        .agg(
            count("*").alias("holders"),
            (F.min("member") < F.max("member")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    shared = materialize(member_items.join(shared_items, "item")).distinct()
    is_frequent = col("holders") > max_rare_members
    rare_items = shared.filter(~is_frequent).select("item", "member")
    frequent_items = shared.filter(is_frequent)
    rare_pairs = (
        rare_items.toDF("item", "a")
        .join(rare_items.toDF("item", "b"), "item")
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("quiet_items"))
    )
    if frequent_items.isEmpty():
        edges = materialize(
            rare_pairs.filter(col("quiet_items") >= min_shared).select("a", "b")
        )
        return Links(_sum_partners(_explode_endpoints(edges)), edges)
    return _frequent_item_links(rare_pairs, frequent_items, min_shared, large_set_size)


def _frequent_item_links(
    rare_pairs: DataFrame,
    frequent_items: DataFrame,
    min_shared: int,
    large_set_size: int,
) -> Links:
    """Link groups that share enough frequent items, and member pairs that also need rare items."""
    fingerprints = materialize(
        frequent_items.groupBy("member").agg(set_fingerprint("item").alias("held"))
    )
    # Use each group's smallest member as its ID.
    groups = materialize(
        fingerprints.groupBy("held").agg(
            F.min("member").alias("kind"), count("*").alias("members")
        )
    )
    member_groups = materialize(
        fingerprints.join(groups, "held").select("member", "kind")
    )
    group_items = frequent_items.withColumnRenamed("member", "kind").join(
        groups, "kind", "left_semi"
    )
    overlap = _ItemSetOverlap(group_items, min_shared, large_set_size)

    pairs_with_groups = (
        rare_pairs.join(member_groups.toDF("a", "of_a"), "a", "left")
        .join(member_groups.toDF("b", "of_b"), "b", "left")
        .withColumn("both", sort_array(array("of_a", "of_b")))
        .withColumns({"kind_a": get("both", 0), "kind_b": get("both", 1)})
    )
    linked_by_rare_items = (min_shared - col("common")).between(1, col("quiet_items"))
    member_edges = materialize(
        overlap.look_up(pairs_with_groups).filter(linked_by_rare_items).select("a", "b")
    )

    group_edges = materialize(overlap.linked_kinds().toDF("a", "b"))
    reversed_edges = group_edges.filter(col("a") != col("b")).select("b", "a")
    # Any linked group has enough items to link to itself, so subtract 1 to exclude the self-match.
    group_partners = (
        group_edges.union(reversed_edges)
        .join(groups, col("b") == col("kind"))
        .groupBy(col("a").alias("kind"))
        .agg((F.sum("members") - 1).alias("partners"))
        .filter(col("partners") > 0)
    )
    linked_members = member_groups.join(materialize(group_partners), "kind")
    return Links(
        _sum_partners(
            _explode_endpoints(member_edges).unionByName(
                linked_members.select("member", "partners")
            )
        ),
        member_edges.union(group_edges).union(linked_members.select("member", "kind")),
    )


class _ItemSetOverlap:
    """Counts the items two groups have in common, without pairing groups that share only one.

    Items are split into ``min_shared - 1`` buckets, so by the pigeonhole principle, two of any
    ``min_shared`` common items are in the same bucket. Groups are joined only on such item pairs,
    which are rarely shared by chance. Buckets are assigned round-robin by frequency, so the few
    items that every member has do not form a pair. A *large* group, such as a shared badge, would
    produce too many pairs and is joined on single items instead.
    """

    def __init__(self, items: DataFrame, min_shared: int, large_set_size: int):
        self._least = min_shared
        items = materialize(items)
        set_sizes = materialize(items.groupBy("kind").count())
        is_large = ((col("count") > large_set_size) | (min_shared < 2)).alias(
            "is_large"
        )
        frequencies = items.select("holders", "item").distinct()
        ranked = add_row_numbers(frequencies, frequencies.columns, "rank")
        flagged = (
            items.join(ranked, "item")
            .join(set_sizes, "kind")
            .select("kind", "rank", is_large)
        )
        flagged = materialize(flagged)

        small_groups = flagged.filter(~col("is_large"))
        self._sets = materialize(
            small_groups.groupBy("kind").agg(collect_list("rank").alias("ranks"))
        )
        item_matches = _meetings(flagged.select("rank", "kind", "is_large"))
        self_pairs = set_sizes.select("kind", "kind", "count")
        self._counted = materialize(
            item_matches.groupBy(*item_matches.columns).count().union(self_pairs)
        )

    def candidates(self) -> DataFrame:
        """Return candidate pairs of small groups that share two items in the same bucket."""
        rank = col("rank")

        def is_later_in_bucket(other_rank: Column) -> Column:
            return (other_rank > rank) & (
                (other_rank - rank) % max(1, self._least - 1) == 0
            )

        signatures = (
            self._sets.filter(size("ranks") >= self._least)
            .withColumn("rank", explode("ranks"))
            .withColumn("other", explode(F.filter("ranks", is_later_in_bucket)))
        )
        return _meetings(
            signatures.select(xxhash64(rank, "other"), "kind", lit(True))
        ).distinct()

    def linked_kinds(self) -> DataFrame:
        """Return the group pairs (``kind_a <= kind_b``) that share at least ``min_shared`` items."""
        overlap_counts = self._with_common(self.candidates()).select(
            "kind_a", "kind_b", "common"
        )
        return (
            overlap_counts.union(self._counted)
            .filter(col("common") >= self._least)
            .drop("common")
        )

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Add the ``common`` item count to pairs with ``kind_a <= kind_b``; 0 if either is null."""
        overlap_counts = self._with_common(pairs).join(
            self._counted, ["kind_a", "kind_b"], "left"
        )
        return overlap_counts.withColumn("common", coalesce("count", "common"))

    def _with_common(self, pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(self._sets.toDF("kind_a", "ranks_a"), "kind_a", "left")
            .join(self._sets.toDF("kind_b", "ranks_b"), "kind_b", "left")
            .withColumn(
                "common",
                coalesce_zero(array_size(array_intersect("ranks_a", "ranks_b"))),
            )
        )


def _meetings(visits: DataFrame) -> DataFrame:
    """Self-join (blocking key, group, flag) rows into group pairs with at least one side flagged.

    Returns one row per pair and shared key. Flagged rows are salted (``tile``) to spread a hot key
    across many tasks.
    """
    visits = visits.toDF("place", "kind", "is_host")
    num_salts = ceil(count("*") / _ROWS_PER_TILE).alias("tiles")
    visits = visits.join(
        materialize(visits.filter("is_host").groupBy("place").agg(num_salts)), "place"
    )
    salt = pmod(xxhash64("kind"), col("tiles")).alias("tile")
    all_salts = explode(sequence(lit(0), col("tiles") - 1))
    left_group, group = col("host"), col("kind")
    return (
        visits.filter("is_host")
        .select("place", salt, group.alias("host"))
        .repartition(shuffle_partitions(visits), "place", "tile")
        .hint("shuffle_hash")
        .join(visits.withColumn("tile", all_salts), ["place", "tile"])
        .filter(~col("is_host") | (left_group < group))
        .select(
            least(left_group, group).alias("kind_a"),
            greatest(left_group, group).alias("kind_b"),
        )
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(
        explode(array("a", "b")).alias("member"), lit(1).alias("partners")
    )


def _sum_partners(partners: DataFrame) -> DataFrame:
    return partners.groupBy("member").agg(F.sum("partners").alias("partners"))
