"""Deduplication and rendering of chat logs that snapshot a conversation after every turn.

The hash of a conversation's first k turns is the sum of the turn hashes, each keyed by position.
A running sum can be distributed across tasks, which is done for conversations longer than one part.
Prefixes and full conversations are deduplicated before the anti-join, so a greeting or conversation
with millions of copies contributes a single row. Only Spark expressions are used.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftbook.functions.values import coalesce_zero
from shiftbook.llm.text import null_to_empty
from shiftbook.operators.frames import union_all
from shiftbook.operators.ordered import max_before, sum_before
from shiftbook.sources.scratch import materialize

_MAX_TURN = 2**63 - 1
_MESSAGE_KEYS = ["conv_id", "turn", "message"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and role names for rendering turns, including the role to train on."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    learnt_role: str = "assistant"
    prompt_role: str = "user"
    system_role: str = "system"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``learnt_spans``, the
    code point ranges that contribute to the loss. Identical conversations are deduplicated, keeping
    the smallest id.

    A new part starts at the first prompt after every ``turns_per_part`` turns, and a leading system
    turn is repeated in each part. A conversation is only split elsewhere when a full part's worth
    of turns contains no prompt.

    Turn numbers are only used for ordering. Nulls sort last, ties are broken by content, and
    duplicate rows count once. Null text is treated as empty, a null role becomes "unknown", and
    rows with a null ``conv_id`` are dropped. Template special tokens inside a message are escaped
    by inserting a space. Empty input returns no rows.
    """
    role = coalesce("role", lit("unknown"))
    text = null_to_empty("text")
    messages = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        xxhash64(role, text).alias("message"),
        role.alias("role"),
        text.alias("text"),
    )
    turn_counts = messages.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(col("count") > turns_per_part).select("conv_id")
    )
    short_convs = messages.join(long_conv_ids, "conv_id", "left_anti").repartition(
        "conv_id"
    )
    hash_dfs = [_compute_rolling_hashes(short_convs, _window_sum_before)]
    part_dfs = [short_convs.withColumn("part", lit(0))]
    if not long_conv_ids.isEmpty():
        long_convs = messages.join(long_conv_ids, "conv_id", "left_semi")
        hash_dfs.append(materialize(_compute_rolling_hashes(long_convs, sum_before)))
        part_dfs.append(
            long_convs.join(
                _assign_parts(hash_dfs[-1], template, turns_per_part), _MESSAGE_KEYS
            )
        )
    maximal_convs = _find_maximal_conversations(union_all(hash_dfs))
    return union_all(
        _render(df.join(maximal_convs, "conv_id"), template) for df in part_dfs
    )


def _window_sum_before(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute :func:`sum_before` with a window function, for keys known to have few rows."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumn(name, coalesce_zero(F.sum(value).over(window)))


def _compute_rolling_hashes(
    messages: DataFrame, running_sum: Callable[..., DataFrame]
) -> DataFrame:
    """Compute each distinct turn's ``position``, hash (``step``) and prefix hash (``rolled``).

    The prefix hash covers only the preceding turns.
    """
    turns = messages.select(*_MESSAGE_KEYS, "role").distinct()
    indexed_turns = running_sum(
        turns, ["conv_id"], _MESSAGE_KEYS[1:], lit(1), "position"
    )
    # Turn hashes are 84 bits, so billions of them can be summed without decimal overflow.
    high_bits = xxhash64("position", "message").cast("decimal(19,0)")
    turn_hash = high_bits * 2**20 + pmod(F.hash("position", "message"), lit(2**20))
    hashed_turns = indexed_turns.withColumn("step", turn_hash.cast("decimal(26,0)"))
    return running_sum(hashed_turns, ["conv_id"], ["position"], col("step"), "rolled")


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Assign each indexed turn to a ``part``, repeating a leading system turn in every part."""
    bucket = floor(col("position") / turns_per_part)
    role = col("role")
    prompt_bucket = when(role == template.prompt_role, bucket)
    turns = max_before(turns, ["conv_id"], ["position"], prompt_bucket, "opened")
    prompt_bucket = coalesce(prompt_bucket, "opened", bucket)
    turns = materialize(turns.withColumn("part", greatest(prompt_bucket, bucket - 1)))
    is_system_prompt = (col("position") == 0) & (role == template.system_role)
    later_parts = turns.select("conv_id", "part").filter(col("part") > 0).distinct()
    system_prompt_copies = (
        turns.filter(is_system_prompt).drop("part").join(later_parts, "conv_id")
    )
    return turns.unionByName(system_prompt_copies).select(*_MESSAGE_KEYS, "part")


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations whose hash matches no proper prefix."""
    prefixes = turns.select(col("position").alias("length"), "rolled").distinct()
    conv_hash = F.sum("step").cast(prefixes.schema["rolled"].dataType)
    return (
        turns.groupBy("conv_id")
        .agg(count("*").alias("length"), conv_hash.alias("rolled"))
        .groupBy("length", "rolled")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(prefixes, ["length", "rolled"], "left_anti")
        .select("conv_id", "n_copies")
    )


def _render(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    role, text = (
        _escape_special_tokens(col(name), template) for name in ("role", "text")
    )
    turn_struct = struct(
        *_MESSAGE_KEYS[1:],
        concat(lit(template.begin), role, lit(template.after_role)).alias("head"),
        concat(text, lit(template.end)).alias("body"),
        (col("role") == template.learnt_role).alias("learnt"),
    )

    def render_turn(turn: Column) -> Column:
        return concat(turn["head"], turn["body"], lit(template.after_end))

    return (
        messages.groupBy("conv_id", col("part").cast("long").alias("part"), "n_copies")
        .agg(sort_array(collect_set(turn_struct)).alias("turns"))
        .select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            "n_copies",
            array_join(transform("turns", render_turn), "").alias("text"),
            _loss_spans(col("turns"), len(template.after_end)).alias("learnt_spans"),
        )
    )


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.begin, template.end):
        if len(token.strip()) > 1:
            first_char_pattern = f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            text = regexp_replace(text, first_char_pattern, "$0 ")
    return text


def _loss_spans(turns: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + length(turn["head"])
        stop = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["learnt"], appended).otherwise(acc["spans"])
        return struct((stop + separator_length).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, stop: long>>")
    initial_state = struct(lit(0).cast("long").alias("at"), empty_spans.alias("spans"))
    return aggregate(turns, initial_state, accumulate_spans)["spans"]
