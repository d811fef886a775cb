"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each node
is merged into the node with the smallest hash within two hops. This contracts a star in one pass
and shrinks any graph, including a long chain, by a constant factor, so the number of passes is
logarithmic and each is smaller than the last. No task has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from shiftbook.operators.frames import join_aggregate
from shiftbook.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between nodes ``a`` and ``b``.

    A component is identified by one of its nodes. Self-loops are ignored.
    """
    symmetric_edges = input_edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    edges = materialize(_simplify_edges(symmetric_edges))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, salt=len(mappings)))
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = materialize(
            _simplify_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def assign_groups(members: DataFrame, id_column: str) -> DataFrame:
    """Replace ``component`` with ``group_id`` (its smallest member ID) and ``group_size``.

    Singleton components are dropped.
    """
    groups = (
        members.groupBy("component")
        .agg(F.min(id_column).alias("group_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return members.join(materialize(groups), "component").drop("component")


def _choose_representatives(edges: DataFrame, salt: int) -> DataFrame:
    def hash_node(node: str):
        return xxhash64(lit(salt), node)

    def select_min_hash(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("a").agg(
            min_by("offer", hash_node("offer")).alias("offer")
        )
        representative = when(
            hash_node("offer") < hash_node("a"), col("offer")
        ).otherwise(col("a"))
        return best.select("a", representative)

    one_hop_minima = select_min_hash(edges.toDF("a", "offer")).toDF("b", "offer")
    return select_min_hash(join_aggregate(edges, one_hop_minima, "b")).toDF(
        "node", "component"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("a") != col("b")).distinct()
