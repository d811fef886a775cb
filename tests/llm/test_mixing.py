"""Test quotas and flows against exhaustive search, and check the documents sampled by a mix."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from shiftbook.llm import queries
from shiftbook.llm.borders import find_closest_subset
from shiftbook.llm.flow import solve_min_cost_flow
from shiftbook.llm.mixing import compute_capped_targets, plan_mix
from tests.llm.corpus import DOCUMENTS_SCHEMA, text, with_conflicting_columns
from tests.support import (
    NO_COALESCE_CONF,
    frame,
    collect_sorted_rows,
    get_sample_data_dir,
    settings,
)


def collect_by_source(summary, column):
    return dict(collect_sorted_rows(summary.select("quota", column)))


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 890, "empty": 0, "unwanted": 5}
    weights = {"tiny": 5, "small": 2, "large": 1, "empty": 5, "unwanted": 0}
    expected = {"tiny": 30, "small": 300, "large": 670, "empty": 0, "unwanted": 0}
    rows = [(name, size, float(weights[name])) for name, size in sizes.items()]
    sources = frame(spark, rows, "quota string, source_size long, weight double")
    assert collect_by_source(
        compute_capped_targets(sources, 1000, 3), "target"
    ) == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    capacities = {pattern: rng.choice([0, 2, 2, 4]) for pattern in patterns}
    quotas = {source: rng.randrange(6) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        consumed, filled = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            consumed[pattern] += amount
            filled[source] += amount
        if filled - Counter(quotas) or any(
            n > 2 * capacities[p] for p, n in consumed.items()
        ):
            return -1, 0
        cost = sum(
            (1 + 2 * i // capacities[p]) ** 2
            for p, n in consumed.items()
            for i in range(n)
        )
        return sum(amounts), -cost

    flow = solve_min_cost_flow(capacities, quotas, max_repeats=2, steps=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([flow[pattern].get(source, 0) for pattern, source in arcs])
        == best_score
    )


def test_shared_documents_are_assigned_to_avoid_oversampling(spark):
    patterns = [["web"]] * 6 + [
        ["books", "web"],
        ["web", "books", "web"],
        ["books"],
        [],
    ]
    rows = [(i, patterns[i % 10], 10) for i in range(1000)]
    docs = frame(spark, rows, "doc_id long, tags array<string>, tokens int")
    weights = {"web": 2, "books": 1}
    with settings(spark, NO_COALESCE_CONF):
        mix = plan_mix(docs, weights, sources="tags", size=col("tokens"), share=0.9)
    assignment_counts = Counter(
        (row.doc_id % 10 // 3, *row.quotas) for row in mix.draw(docs).collect()
    )
    assert assignment_counts == {
        (0, "web"): 300,
        (1, "web"): 300,
        (2, "books"): 300,
        (3,): 100,
    }


def test_mix_of_edge_case_rows_is_deterministic_per_seed_and_preserves_columns(spark):
    rows = [(i, text(i, 10), ["é", "Z", None, "a"][min(i % 8, 3)]) for i in range(400)]
    rows += [rows[0], (None, text(1, 10), "Z"), (500, None, "wordless"), (501, "", "a")]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    weights = (5, 2, 1)
    mix = plan_mix(docs, weights)
    sizes, targets = (
        collect_by_source(mix.summary, column) for column in ("source_size", "target")
    )
    assert sizes == {"Z": 510, "a": 2500, "wordless": 0, "é": 510, None: 500}
    assert list(targets.values()) == pytest.approx(
        [4020 * w / 14 for w in (5, 2, 0, 5, 2)]
    )
    mixed = mix.select(docs)
    assert mixed.columns == docs.columns
    sample_counts = Counter(row.source for row in mixed.collect() if row.text)
    assert all(
        abs(10 * sample_counts[source] - target) <= 10
        for source, target in targets.items()
    )
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), weights).select(docs)
    ) == collect_sorted_rows(mixed)
    assert collect_sorted_rows(
        plan_mix(docs, weights, seed=1).select(docs)
    ) != collect_sorted_rows(mixed)
    assert plan_mix(docs.limit(0), weights).select(docs).count() == 0
    overlapping = docs.withColumn("source", array("source", lit("all")))
    with pytest.raises(ValueError, match="over 4 names"):
        plan_mix(overlapping, weights, max_memberships=4)


def test_mix_supports_many_disjoint_sources(spark):
    docs = spark.range(100_001).selectExpr(
        "id AS doc_id", "format_string('%06d', id) AS source"
    )
    assignments = plan_mix(docs, (2, 1, 0), size=lit(10)).draw(docs)
    copy_counts = assignments.groupBy(col("doc_id") % 3, F.size("quotas")).count()
    assert collect_sorted_rows(copy_counts) == [
        (0, 2, 33_334),
        (1, 1, 33_334),
        (2, 0, 33_333),
    ]


def test_very_long_document_is_counted_and_sampled_without_truncation(spark):
    docs = frame(
        spark,
        [(1, text(1, 200_000), "a"), (2, text(2, 100_000), "b")],
        DOCUMENTS_SCHEMA,
    )
    mix = plan_mix(docs, {"a": 1, "b": 1}, share=4 / 3)
    assert collect_by_source(mix.summary, "source_size") == {"a": 200_000, "b": 100_000}
    assert collect_sorted_rows(mix.select(docs)) == [
        collect_sorted_rows(docs)[i] for i in (0, 1, 1)
    ]


@pytest.mark.parametrize("largest", [5, 3000, 10**12])
def test_closest_subset_sum_matches_brute_force_within_tolerance(largest):
    rng = np.random.default_rng(0)
    for _ in range(30):
        sizes = rng.integers(1, largest, size=7)
        target = int(rng.integers(-2, sizes.sum() + 3))
        min_error = min(
            abs(sizes @ mask - target) for mask in product((0, 1), repeat=7)
        )
        assert (
            abs(sizes @ find_closest_subset(sizes, target) - target)
            <= min_error + largest // 10_000
        )


@pytest.mark.parametrize("documents, reach", [(90, 32), (3000, 16)])
def test_overlapping_quotas_are_met_with_even_oversampling(spark, documents, reach):
    rng = random.Random(1)
    rows = [
        (i, ["a", "b", "c"], rng.randint(5, 90) if i % 3 else 0)
        for i in range(documents)
    ]
    docs = frame(spark, rows, "doc_id long, tags array<string>, n int")
    weights = {"a": 5, "b": 2, "c": 1}
    with settings(spark, NO_COALESCE_CONF):
        mix = plan_mix(
            docs, weights, sources="tags", size=col("n"), share=1.9, reach=reach
        )
    assignments = mix.draw(docs).filter("n > 0").collect()
    assert {len(row.quotas) for row in assignments} == {1, 2}
    for quota, target in collect_by_source(mix.summary, "target").items():
        assert (
            abs(sum(row.n * row.quotas.count(quota) for row in assignments) - target)
            <= 1
        )


@pytest.mark.parametrize("seed", range(2))
def test_skips_oversized_document_and_samples_short_ones(spark, seed):
    rows = [(i, "web", 10 if i else 5000) for i in range(20)]
    docs = frame(spark, rows, "doc_id long, source string, n int")
    mix = plan_mix(docs, {"web": 1}, size=col("n"), share=180 / 5190, seed=seed)
    assert [row.n for row in mix.select(docs).collect()] == [10] * 18


@pytest.mark.parametrize("scale, tolerance", [("sf0.001", 0.02), ("sf0.01", 0.001)])
def test_query_meets_every_target_within_tolerance(spark, scale, tolerance):
    rows = queries.source_mix(spark, get_sample_data_dir(scale)).collect()
    assert all(row.taken <= 3 * row.size for row in rows)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert error <= min(
            tolerance * source_rows[0].target,
            max(row.size for row in source_rows) / 2 + 1,
        )
