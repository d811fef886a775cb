"""Test conversation repair against exhaustive search over edit scripts. All turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from shiftbook.llm.conversation_repair import repair_conversations
from shiftbook.llm.edit_lattice import EditCosts, find_min_cost_edits
from tests.llm.conversations import find_min_cost_repair, reference_repair
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    NO_COALESCE_CONF,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FAULTS = {"-": None, "T": "truncated", "B": "blank"}


def run_repair_search(turns, costs=EditCosts()):
    edits = find_min_cost_edits(turns, costs)
    return sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)


def test_search_finds_lexicographically_smallest_min_cost_script():
    rng = random.Random(0)
    turn_codes = ["s-", "u-", "a-", "?-", "sT", "uT", "aT", "?T", "uB"]
    cases = [
        turns for length in range(4) for turns in product(turn_codes, repeat=length)
    ]
    cases += [rng.choices(turn_codes, k=rng.randint(4, 12)) for _ in range(200)]
    for turns in cases:
        rows = [(0, turn[0], "") for turn in turns]
        faults = [FAULTS[turn[1]] for turn in turns]
        assert run_repair_search(turns) == find_min_cost_repair(rows, faults)[:2], turns


@pytest.mark.parametrize(
    "turns, costs, expected",
    [
        ("s- u- a-", EditCosts(), (0, "KKK")),
        ("s-", EditCosts(), (3, "D")),
        ("uT", EditCosts(), (3, "D")),
        ("u- u- a-", EditCosts(), (2, "KIKK")),
        ("a- u-", EditCosts(), (4, "IKKI")),
        ("a- u-", EditCosts(insert=5), (4, "RR")),
    ],
)
def test_repairs_match_hand_computed_results(turns, costs, expected):
    assert run_repair_search(turns.split(), costs) == expected


def test_search_handles_very_long_conversation_in_linear_space():
    assert run_repair_search(["u-", "u-", "a-"] * 10_000) == (20_000, "KIKK" * 10_000)


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_edge_cases_match_reference_with_and_without_chunking(spark, turns_per_part):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usr", "User", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes.",
        "No!\n",
        "Why? \t",
        "Wide.\xa0",
        *(f"No {n}." for n in range(12)),
    ]
    turn_numbers = [None, -2, *range(9)]
    conversations = {
        conv_id: [
            tuple(map(rng.choice, (turn_numbers, roles, texts)))
            for _ in range(1 + conv_id % 13)
        ]
        for conv_id in range(120)
    }
    conversations[120] = [(None, "user", "Again.")] * 20
    conversations[121] = [
        (0, "user", "long " * 600_000 + "."),
        (2**40, "assistant", "Short."),
    ]
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ] + [(None, 0, "", "")]
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }
    with settings(spark, NO_COALESCE_CONF):
        input_df = with_conflicting_columns(
            frame(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
        )
        repair = repair_conversations(input_df, turns_per_part=turns_per_part)
        assert collect_sorted_rows(repair.report()) == [
            (key, *report) for key, (report, _) in expected.items()
        ]
        assert collect_sorted_rows(repair.turns().drop("edit", "source_turn")) == [
            (key, i, *turn)
            for key, (_, turns) in expected.items()
            for i, turn in enumerate(turns)
        ]
    for chunks in filter(None, (repair.short, repair.long)):
        assert chunks.agg(F.max(size("turns"))).first()[0] <= turns_per_part


def test_repaired_turns_track_lineage_with_single_shuffle(spark):
    rows = [
        ("c", 4, "assistant", "Hi."),
        ("c", 5, "user", " "),
        ("c", 7, "tool", "So?"),
    ]
    turns = frame(
        spark,
        [*rows, ("c", 8, "assistant", "So.")],
        TURNS_SCHEMA.replace("long", "string", 1),
    )
    repaired = repair_conversations(turns).turns()
    assert get_physical_plan(repaired).count("Exchange") == 1
    assert [row[1:] for row in collect_sorted_rows(repaired)] == [
        (0, "user", "", "I", None),
        (1, "assistant", "Hi.", "K", 4),
        (2, "user", "So?", "R", 7),
        (3, "assistant", "So.", "K", 8),
    ]


def test_empty_input_returns_no_rows_and_zero_insert_cost_is_rejected(spark):
    repair = repair_conversations(frame(spark, [], TURNS_SCHEMA))
    assert (repair.report().count(), repair.turns().count()) == (0, 0)
    with pytest.raises(ValueError):
        repair_conversations(frame(spark, [], TURNS_SCHEMA), EditCosts(insert=0))
