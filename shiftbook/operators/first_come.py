"""First-come, first-served allocation in which a claimant acquires all of its keys or none.

Each outcome depends on earlier claimants' outcomes, in dependency chains of any length. Iterative
joins accept claimants that are first for all their keys and reject those that conflict with them,
until progress stalls. The remaining claimants form connected components with disjoint keys, which
are resolved in parallel. A component too large for one task is split into sequential chunks, and
the only state carried between chunks is the set of held keys that later claimants request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    bool_and,
    col,
    collect_list,
    concat,
    explode,
    floor,
    sort_array,
    struct,
    when,
)

from shiftbook.functions.values import set_fingerprint
from shiftbook.operators.components import connected_components
from shiftbook.operators.frames import union_all
from shiftbook.operators.ordered import sum_before
from shiftbook.sources.scratch import materialize, write_scratch

CLAIMS_PER_TASK = 20_000

# Keep iterating the joins while each pass resolves at least this fraction of the claims. On a long
# dependency chain, each pass would scan every claim to resolve only two claimants.
MIN_PROGRESS_RATIO = 0.1

_CLAIMANT_COLUMNS = ["queue", "turn"]
_KEY_COLUMNS = ["queue", "key"]


def find_rejected_claimants(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the ``queue`` and ``turn`` of claimants requesting a key held by an earlier winner.

    ``claims`` has one row per ``queue``, ``turn`` and ``key``. Queues are independent.
    """
    pending = _with_first_and_last(_find_contested_claims(claims))
    rejected = []
    pending_count = pending.count()
    while True:
        resolved = materialize(_resolve_first_claimants(pending))
        rejected.append(resolved.filter(~col("is_first")).select(*_CLAIMANT_COLUMNS))
        pending = pending.join(resolved, _CLAIMANT_COLUMNS, "left_anti").drop(
            "first", "last"
        )
        pending = _with_first_and_last(pending).filter(col("first") < col("last"))
        previous_count = pending_count
        pending_count = pending.count()
        if not pending_count:
            return union_all(rejected)
        if previous_count - pending_count < MIN_PROGRESS_RATIO * previous_count:
            winners = _winners(_assign_chunks(pending, claims_per_task))
            return union_all(
                [*rejected, pending.select(*_CLAIMANT_COLUMNS).subtract(winners)]
            )


def _resolve_first_claimants(claims: DataFrame) -> DataFrame:
    """Return claimants that are first for all their keys (``is_first``) and those they block."""
    is_first = bool_and(col("turn") == col("first")).alias("is_first")
    winners = claims.groupBy(*_CLAIMANT_COLUMNS).agg(is_first).filter("is_first")
    held_keys = claims.join(winners, _CLAIMANT_COLUMNS, "left_semi").select(
        *_KEY_COLUMNS
    )
    return (
        claims.join(held_keys, _KEY_COLUMNS, "left_semi")
        .groupBy(*_CLAIMANT_COLUMNS)
        .agg(is_first)
    )


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Keep the claims on one representative key per distinct set of two or more claimants."""
    representative_keys = (
        claims.groupBy(*_KEY_COLUMNS)
        .agg(set_fingerprint("turn").alias("rivals"))
        .filter(col("rivals.size") > 1)
        .groupBy("queue", "rivals")
        .agg(F.min("key").alias("key"))
    )
    return claims.join(representative_keys, _KEY_COLUMNS, "left_semi")


def _with_first_and_last(claims: DataFrame) -> DataFrame:
    claims = materialize(claims)
    turn_bounds = claims.groupBy(*_KEY_COLUMNS).agg(
        F.min("turn").alias("first"), F.max("turn").alias("last")
    )
    return claims.join(materialize(turn_bounds), _KEY_COLUMNS)


def _assign_chunks(pending: DataFrame, claims_per_task: int) -> DataFrame:
    """Add each claimant's connected component (``group``) and chunk index in it (``stretch``)."""
    claimant, first_claimant = (
        struct("queue", col(name).alias("turn")) for name in ("turn", "first")
    )
    groups = connected_components(
        pending.select(claimant.alias("a"), first_claimant.alias("b"))
    )
    groups = groups.select("node.*", col("component.turn").alias("group"))
    claimants = (
        pending.groupBy(*_CLAIMANT_COLUMNS).count().join(groups, _CLAIMANT_COLUMNS)
    )
    offsets = sum_before(
        claimants, ["queue", "group"], ["turn"], col("count"), "earlier"
    )
    chunk_index = floor(col("earlier") / claims_per_task).alias("stretch")
    return pending.join(
        offsets.select(*_CLAIMANT_COLUMNS, "group", chunk_index), _CLAIMANT_COLUMNS
    )


def _winners(claims: DataFrame) -> DataFrame:
    """Resolve winners in chunk order across all groups, reading one partition per chunk index."""
    claims = write_scratch(claims, "stretches", partition_by="stretch")
    carried_keys = claims.select(*_KEY_COLUMNS, "last").limit(0)
    winners = []
    for (chunk_index,) in sorted(claims.select("stretch").distinct().collect()):
        chunk = claims.filter(col("stretch") == chunk_index)
        rejected = chunk.join(carried_keys, _KEY_COLUMNS, "left_semi").select(
            *_CLAIMANT_COLUMNS
        )
        winners.append(
            materialize(
                _resolve_chunks(chunk.join(rejected, _CLAIMANT_COLUMNS, "left_anti"))
            )
        )
        held_keys = carried_keys.union(
            chunk.join(winners[-1], _CLAIMANT_COLUMNS, "left_semi").select(
                *_KEY_COLUMNS, "last"
            )
        )
        finished_keys = chunk.filter(col("turn") == col("last")).select(*_KEY_COLUMNS)
        carried_keys = materialize(
            held_keys.join(finished_keys, _KEY_COLUMNS, "left_anti")
        )
    return union_all(winners)


def _resolve_chunks(chunks: DataFrame) -> DataFrame:
    """Return the winners of each chunk, assuming none of its keys are already held."""

    def process_claimant(state: Column, claimant: Column) -> Column:
        held_keys = F.filter(
            state["held"], lambda claim: claim["last"] >= claimant["turn"]
        )
        rejected_state = struct(held_keys.alias("held"), state["won"].alias("won"))
        accepted_state = struct(
            concat(held_keys, claimant["claims"]).alias("held"),
            array_append(state["won"], claimant["turn"]).alias("won"),
        )
        has_conflict = arrays_overlap(held_keys["key"], claimant["claims"]["key"])
        return when(has_conflict, rejected_state).otherwise(accepted_state)

    key_type, turn_type = (dict(chunks.dtypes)[name] for name in ("key", "turn"))
    initial_state = struct(
        array()
        .cast(f"array<struct<key: {key_type}, last: {turn_type}>>")
        .alias("held"),
        array().cast(f"array<{turn_type}>").alias("won"),
    )
    return (
        chunks.groupBy("queue", "group", "turn")
        .agg(collect_list(struct("key", "last")).alias("claims"))
        .groupBy("queue", "group")
        .agg(sort_array(collect_list(struct("turn", "claims"))).alias("in_turn"))
        .select(
            "queue",
            explode(aggregate("in_turn", initial_state, process_claimant)["won"]).alias(
                "turn"
            ),
        )
    )
