"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from shiftbook.llm import near_duplicates, queries
from shiftbook.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shiftbook.llm.odd_sketch import Sketcher
from shiftbook.statements import statement
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lowered_words,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, get_sample_data_dir


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)) if tokens}
        for tokens in map(lowered_words, texts)
    ]
    group_ids = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingles), group_ids[i], group_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def replace_random_words(base: list[str], seed: int, n_edits: int) -> str:
    positions = set(random.Random(seed).sample(range(len(base)), n_edits))
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(base)
    )


@pytest.mark.parametrize("similarity", [0.75, 0.95])
def test_odd_sketch_estimates_are_unbiased_with_expected_standard_error(similarity):
    rng = np.random.default_rng(0)
    sketcher = Sketcher()
    n_exclusive = round(200 * (1 - similarity))
    unions = rng.integers(-(2**63), 2**63, (600, 400))
    left, right = (
        sketcher.sketches(sketcher.samples(list(sets)))
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    estimates = sketcher.similarity(left, right)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() == pytest.approx(
        sketcher.standard_error(similarity), rel=0.15
    )


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        text(0, 150_000),
        text(0, 149_000),
    ]
    for seed in range(1, 40):
        base = generate_words(seed, 104)
        texts += [" ".join(base), " ".join(base[: 78 + seed % 2])]
    chain_words = generate_words(99, 400)
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)
    ]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    )
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(texts)


def test_finds_matches_across_blocks_of_oversized_bucket(spark):
    base = generate_words(1, 120)
    rng = random.Random(0)
    texts = [replace_random_words(base, seed, rng.randint(1, 7)) for seed in range(150)]
    texts += [f"{content} again" for content in texts[::3]]
    suffixes = [
        " ".join(generate_words(2, 30 + step) + generate_words(3, 9 * (step % 5)))
        for step in range(25)
    ]
    texts += [f"{text(4, 100)} {suffix}" for suffix in suffixes]
    large_bucket_config = MatchConfig(
        sketcher=Sketcher(bands=16, rows=1), block_shingles=12_000
    )
    actual = find_near_duplicate_groups(documents(spark, texts), large_bucket_config)
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(texts)


def test_row_replication_is_bounded_for_many_duplicates_and_shared_passage(
    spark, monkeypatch
):
    base = generate_words(1, 150)
    passage = text(2, 100)
    texts = [replace_random_words(base, seed, 1) for seed in range(1500)]
    texts += [f"{passage} {text(seed, 40)}" for seed in range(10, 1510)]
    row_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    actual = find_near_duplicate_groups(
        documents(spark, texts), MatchConfig(block_shingles=50_000)
    )
    assert [row[2] for row in collect_sorted_rows(actual)] == [0] * 1500 + list(
        range(1500, 3000)
    )
    assert sum(row_counts) < 6 * len(texts)


def test_templated_pages_match_brute_force_with_few_cross_block_comparisons(
    spark, monkeypatch
):
    base = generate_words(1, 150)
    doc_counts = []
    original_compare = near_duplicates._compare
    texts = [
        replace_random_words(base, seed, 5 if seed % 20 else 2) for seed in range(600)
    ]

    def compare_spy(tiles, *args):
        doc_counts.append(tiles.select("doc_id").distinct().count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    actual = find_near_duplicate_groups(
        documents(spark, texts), MatchConfig(block_shingles=50_000)
    )
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(texts)
    assert doc_counts[1] < len(texts) / 3


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (7, text(1, 60), "a"),
        (3, text(1, 58), "b"),
        (3, text(1, 58), "b"),
        (None, "x", None),
    ]
    rows += [(8, None, None), (9, None, None), (-1, "", "c"), (-1, text(2, 9), "c")]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[:3] for row in collect_sorted_rows(deduplicated)] == [
        rows[6],
        rows[1],
        rows[4],
        rows[5],
    ]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement("near_duplicates")).to_arrow_table()
    assert collect_sorted_rows(
        queries.near_duplicates(spark, data_dir)
    ) == collect_sorted_rows(expected)
