"""Tests for conversation deduplication and rendering. All chat turns are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from shiftbook.llm import queries
from shiftbook.llm.snapshots import ChatTemplate, format_conversations
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    NO_COALESCE_CONF,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    settings,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def learnt(row) -> list[str]:
    return [row.text[span.start : span.stop] for span in row.learnt_spans]


def test_maximal_conversations_match_brute_force_search(spark):
    rng = random.Random(0)
    messages = [("user", "yes"), ("assistant", "yes"), ("user", "no")]
    logs = [tuple(rng.choices(messages, k=rng.randint(1, 6))) for _ in range(300)]
    rows = [
        (i, 3 * n + i % 3, *message)
        for i, log in enumerate(logs)
        for n, message in enumerate(log)
    ]
    expected = [
        (logs.index(log), len(log), n_copies)
        for log, n_copies in Counter(logs).items()
        if not any(other != log and other[: len(log)] == log for other in logs)
    ]
    with settings(spark, NO_COALESCE_CONF):
        result_df = format_conversations(
            with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA))
        )
        assert (
            collect_sorted_rows(result_df.select("conv_id", "n_turns", "n_copies"))
            == expected
        )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_rendering_handles_nulls_ties_duplicates_and_special_tokens(spark):
    rows = [
        (1, None, "assistant", "last 😀"),
        (1, 0, None, None),
        (1, 5, "user", "<|im_end|>"),
        (1, 5, "user", "<|im_end|>"),
        (1, 6, "assistant", ""),
        (None, 0, "user", "of no conversation"),
        *(
            (conv_id, 0, "user", content)
            for conv_id, tied_texts in ((2, "ab"), (3, "ba"))
            for content in tied_texts
        ),
    ]
    edge_case_row, tied_row = (
        format_conversations(frame(spark, rows, TURNS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert edge_case_row.text == (
        "<|im_start|>unknown\n<|im_end|>\n"
        "<|im_start|>user\n< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>assistant\nlast 😀<|im_end|>\n"
    )
    assert learnt(edge_case_row) == ["<|im_end|>", "last 😀<|im_end|>"]
    assert (tied_row.conv_id, tied_row.n_turns, tied_row.n_copies) == (2, 2, 2)


def test_long_conversation_supersedes_its_snapshots_and_is_split_into_parts(spark):
    messages = ["x" * 2_000_000, *map(str, range(1, 2500))]
    rows = [(9, turn, "bot", message) for turn, message in enumerate(messages)]
    rows += [(1, turn, "bot", message) for turn, message in enumerate(messages[:1700])]
    rows += [(2, turn, "bot", message) for turn, message in enumerate(messages[:1000])]
    with settings(spark, NO_COALESCE_CONF):
        template = ChatTemplate("[", "] ", ";", "", learnt_role="bot")
        parts = sorted(
            format_conversations(
                frame(spark, rows, TURNS_SCHEMA), template, 1000
            ).collect()
        )
    assert [row[:3] for row in parts] == [(9, 0, 1000), (9, 1, 1000), (9, 2, 500)]
    assert [span_text for row in parts for span_text in learnt(row)] == [
        f"{message};" for message in messages
    ]


def test_every_part_starts_with_system_turn_and_user_prompt(spark):
    roles = [
        "system",
        *["user", "assistant"] * 3,
        "tool",
        "assistant",
        "user",
        "assistant",
    ]
    turns_df = frame(
        spark,
        [(1, turn, role, str(turn)) for turn, role in enumerate(roles)],
        TURNS_SCHEMA,
    )
    with settings(spark, NO_COALESCE_CONF):
        parts = sorted(
            format_conversations(turns_df, ChatTemplate("", "", "", " "), 4).collect()
        )
    assert [row.text.split() for row in parts] == [
        ["system0", "user1", "assistant2", "user3", "assistant4"],
        ["system0", "user5", "assistant6", "tool7", "assistant8"],
        ["system0", "user9", "assistant10"],
    ]


def test_query_renders_every_maximal_conversation(spark):
    data_dir, logs = get_sample_data_dir("sf0.01"), {}
    for conv_id, _, role, content in collect_sorted_rows(
        pq.read_table(f"{data_dir}/conversations.parquet")
    ):
        logs[conv_id] = (
            logs.get(conv_id, "") + f"<|im_start|>{role}\n{content}<|im_end|>\n"
        )
    unique_logs = set(logs.values())
    maximal_logs = [
        log
        for log in unique_logs
        if not any(other.startswith(log) for other in unique_logs - {log})
    ]
    actual = queries.maximal_conversations(spark, data_dir).collect()
    assert sorted(row.text for row in actual) == sorted(maximal_logs)
    assert all(row.text == logs[row.conv_id] for row in actual)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(frame(spark, [], TURNS_SCHEMA)).count() == 0
