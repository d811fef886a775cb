"""Test generic operators against brute force, using small blocks to exercise every boundary."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftbook.operators import intervals, similarity
from shiftbook.operators.chains import build_chained_windows
from shiftbook.operators.components import connected_components
from shiftbook.operators.first_come import find_rejected_claimants
from shiftbook.operators.gaps import find_missing_ranges
from shiftbook.operators.ordered import max_before, add_row_numbers, sum_before
from shiftbook.operators.similarity import one_edit_links, shared_item_links
from tests.support import (
    NO_COALESCE_CONF,
    frame,
    rows_moved,
    collect_sorted_rows,
    settings,
)

BLOCK_SIZE = 10


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def spans(dice):
    """Return (id, key, start, stop) intervals, sparse for low keys and dense for high keys."""
    starts = [
        (key, dice.randrange(-30, 90)) for key in range(30) for _ in range(key + 1)
    ]
    lengths = [0, 1, 1, 2, 3, 5, BLOCK_SIZE, 27]
    return [
        (n, key, start, start + dice.choice(lengths))
        for n, (key, start) in enumerate(starts)
    ]


@pytest.fixture
def span_rows(spark, spans):
    return frame(spark, spans, "id long, key long, start long, stop long")


def count_interval_coverage(spans):
    """Count the intervals covering each (key, second) pair."""
    return Counter(
        (key, second) for _, key, start, stop in spans for second in range(start, stop)
    )


def reference_connected_components(edges):
    groups = []
    for edge in edges:
        incident = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in incident] + [
            set(edge).union(*incident)
        ]
    return {frozenset(group) for group in groups if len(group) > 1}


def test_covered_seconds(spans, span_rows):
    gross, net = Counter(), Counter()
    for (key, _), depth in count_interval_coverage(spans).items():
        gross[key] += depth
        net[key] += 1
    result = intervals.covered_seconds(span_rows, ["key"], BLOCK_SIZE)
    assert collect_sorted_rows(result) == [
        (key, gross[key], net[key]) for key in range(30)
    ]


@pytest.mark.parametrize("below", [3, 25])
def test_find_short_gaps(spans, span_rows, below):
    expected = [
        (
            key,
            last + 1,
            first,
            min(s[0] for s in spans if s[1:3] == (key, first) and s[3] > first),
        )
        for (key, last), (next_key, first) in pairwise(
            sorted(count_interval_coverage(spans))
        )
        if key == next_key and 0 < first - last - 1 < below
    ]
    result = intervals.find_short_gaps(
        span_rows, ["key"], below, F.min("id").alias("id"), block=BLOCK_SIZE
    )
    assert (
        collect_sorted_rows(result.select("key", "gap_start", "gap_end", "id"))
        == expected
    )


def test_overlaps(spans, span_rows):
    coverage = count_interval_coverage(spans)
    expected = []
    for span_id, key, start, stop in spans:
        overlapping = [
            s for s in spans if s[1] == key and max(s[2], start) < min(s[3], stop)
        ]
        overlap_seconds = sum(
            coverage[key, second] > 1 for second in range(start, stop)
        )
        if overlap_seconds:
            expected.append((span_id, key, len(overlapping) - 1, overlap_seconds))
    assert (
        collect_sorted_rows(intervals.overlaps(span_rows, ["key"], "id", BLOCK_SIZE))
        == expected
    )


def test_merge_intervals(spans, span_rows):
    expected = []
    for value, key, start, stop in sorted(spans, key=lambda span: span[1:]):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 2:
            _, start, previous_stop, total = expected.pop()
            stop = max(stop, previous_stop)
            value = value + total
        expected.append((key, start, stop, value))
    assert (
        collect_sorted_rows(
            intervals.merge_intervals(span_rows, ["key"], 2, ["id"], BLOCK_SIZE)
        )
        == expected
    )


@pytest.mark.parametrize("windows_per_block", [1, 3, 16])
def test_build_chained_windows(spark, dice, windows_per_block):
    events = sorted(
        (key, dice.randrange(-50, 400), 1) for key in range(40) for _ in range(key * 8)
    )
    expected = []
    for key, timestamp, weight in events:
        if expected and expected[-1][0] == key and timestamp < expected[-1][1] + 10:
            _, timestamp, total = expected.pop()
            weight += total
        expected.append((key, timestamp, weight))
    df = frame(spark, events, "key long, at long, weight long")
    assert (
        collect_sorted_rows(
            build_chained_windows(df, "key", 10, ["weight"], windows_per_block)
        )
        == expected
    )


def test_connected_components_of_long_chains_stars_and_random_edges(spark, dice):
    edges = [*pairwise(range(300)), *((-1, -leaf) for leaf in range(2, 80)), (999, 999)]
    edges += [
        (dice.randrange(1000, 1200), dice.randrange(1000, 1200)) for _ in range(110)
    ]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(frame(spark, edges, "a long, b long"))
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == reference_connected_components(
        edges
    )
    assert all(component in nodes for component, nodes in members.items())


def test_find_missing_ranges_across_word_and_block_boundaries(spark, dice):
    boundaries = [
        100,
        *(2**bits for bits in (16, 17, 21, 22, 32, 33, 42, 43, 48, 49)),
        2**63 - 101,
    ]
    numbers = [
        boundary + dice.randrange(-100, 101)
        for boundary in boundaries
        for _ in range(250)
    ]
    numbers += [*range(640, 832), 0, 2**63 - 1, 2**30]
    expected = [
        (low + 1, high - 1)
        for low, high in pairwise(sorted(set(numbers)))
        if high > low + 1
    ]
    assert (
        collect_sorted_rows(
            find_missing_ranges(frame(spark, zip(numbers), "n long"), "n")
        )
        == expected
    )


@pytest.mark.parametrize("claims_per_task", [25, 10_000])
def test_first_come_first_served(spark, dice, claims_per_task):
    requested_keys = {
        ("chain", turn): {turn, turn + 1, turn + 100, turn + 101} for turn in range(40)
    }
    requested_keys |= {
        ("mixed", turn): set(dice.sample(range(60), 3)) for turn in range(-5, 30)
    }
    requested_keys |= {
        ("braid", turn): {turn, turn + 1, turn + 4, -(turn % 13)}
        for turn in range(1, 30)
    }
    granted, expected = set(), []
    for (queue, turn), keys in sorted(requested_keys.items()):
        if granted & (claims := {(queue, key) for key in keys}):
            expected.append((queue, turn))
        else:
            granted |= claims
    rows = [
        (*claimant, key) for claimant, keys in requested_keys.items() for key in keys
    ]
    result = find_rejected_claimants(
        frame(spark, rows, "queue string, turn long, key long"), claims_per_task
    )
    assert collect_sorted_rows(result) == expected


def test_hot_keys_after_short_conflict_chain_are_resolved_by_joins_only(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "shiftbook.operators.first_come._winners",
        lambda _: pytest.fail("Settled in turn."),
    )
    claims = [("crowd", turn, key) for turn in range(3) for key in (turn, turn + 1)]
    claims += [("crowd", turn, 1 if turn < 50 else 3) for turn in range(3, 100)]
    result = find_rejected_claimants(
        frame(spark, claims, "queue string, turn long, key long")
    )
    assert collect_sorted_rows(result) == [
        ("crowd", turn) for turn in range(100) if turn not in (0, 2)
    ]


def test_rows_moved_scale_linearly_with_chain_length(spark):
    def measure_rows_moved(length):
        claims = [
            ("chain", turn, key) for turn in range(length) for key in (turn, turn + 1)
        ]
        with rows_moved(
            spark, Path(spark.conf.get("spark.checkpoint.dir"))
        ) as row_counts:
            result = find_rejected_claimants(
                frame(spark, claims, "queue string, turn long, key long"), 301
            )
            assert collect_sorted_rows(result) == [
                ("chain", turn) for turn in range(1, length, 2)
            ]
        return row_counts.total()

    assert measure_rows_moved(1200) < 4.4 * measure_rows_moved(300)


def test_row_numbers_and_running_aggregates_continue_across_range_partitions(
    spark, dice
):
    rows = sorted(
        (dice.choice([1, 1, 1, n % 9]), n, dice.choice([None, -n, n]))
        for n in range(200)
    )
    df = frame(spark, dice.sample(rows, 200), "key long, n long, value long")
    value = col("value")
    with settings(spark, NO_COALESCE_CONF):
        row_numbers = collect_sorted_rows(
            add_row_numbers(df, ["key", "n"], "found", first=5)
        )
        sums = collect_sorted_rows(sum_before(df, ["key"], ["n"], value, "found"))
        maxima = collect_sorted_rows(max_before(df, ["key"], ["n"], value, "found"))
    preceding_values = [
        [v for k, m, v in rows if k == key and m < n and v is not None]
        for key, n, _ in rows
    ]
    assert [row[-1] for row in row_numbers] == list(range(5, 205))
    assert [row[-1] for row in sums] == [sum(values) for values in preceding_values]
    assert [row[-1] for row in maxima] == [
        max(values, default=None) for values in preceding_values
    ]


def test_one_edit_links(spark, dice):
    def get_deletion_variants(text):
        return [text[:i] + text[i + 1 :] for i in range(len(text))]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return a in get_deletion_variants(b) or b in get_deletion_variants(a)

    words = [
        "".join(w)
        for size in range(1, 6)
        for w in product("aż \U00020000", repeat=size)
    ]
    texts = sorted({*dice.sample(words, 90), "x", "y", "pq", "qp"})
    edges = collect_sorted_rows(
        one_edit_links(frame(spark, enumerate(texts), "node long, text string"))
    )
    pairs = combinations(range(len(texts)), 2)
    assert reference_connected_components(edges) == reference_connected_components(
        (a, b) for a, b in pairs if is_one_edit_apart(texts[a], texts[b])
    )


@pytest.mark.parametrize("limits", [(1, 1000), (1, 7), (7, 4), (1000, 1000)])
def test_shared_item_links_are_exact_for_any_skew_thresholds(spark, dice, limits):
    item_sets = {
        member: {
            *dice.sample(range(6), dice.randrange(5)),
            *dice.sample(range(10, 70), 6),
        }
        for member in range(60)
    }
    item_sets |= {member: {100, 101, 102, member} for member in range(200, 220)}
    expected_edges = [
        (a, b)
        for a, b in combinations(item_sets, 2)
        if len(item_sets[a] & item_sets[b]) >= 3
    ]
    rows = [(member, item) for member, items in item_sets.items() for item in items]
    links = shared_item_links(
        frame(spark, rows + rows[::9], "member long, item long"), 3, *limits
    )
    assert dict(collect_sorted_rows(links.partners)) == Counter(
        member for pair in expected_edges for member in pair
    )
    assert reference_connected_components(
        collect_sorted_rows(links.edges)
    ) == reference_connected_components(expected_edges)


def test_random_frequent_items_produce_few_candidate_pairs(spark, dice, monkeypatch):
    item_sets = [set(dice.sample(range(300), 12)) for _ in range(2000)]
    expected_edges = [
        (a, b)
        for a, b in combinations(range(2000), 2)
        if len(item_sets[a] & item_sets[b]) >= 5
    ]
    candidate_counts = []
    generate_pairs = similarity._meetings

    def generate_pairs_spy(df):
        candidate_counts.append(generate_pairs(df).count())
        return generate_pairs(df)

    monkeypatch.setattr(similarity, "_meetings", generate_pairs_spy)
    rows = [(member, item) for member, items in enumerate(item_sets) for item in items]
    links = shared_item_links(frame(spark, rows, "member long, item long"), 5)
    assert dict(collect_sorted_rows(links.partners)) == Counter(
        member for pair in expected_edges for member in pair
    )
    assert sum(candidate_counts) < 70_000
