"""Test nearest-neighbour search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from shiftbook.llm import dimension_scan, queries
from shiftbook.llm.dimension_scan import Vectors, to_column_blocks, scan_top_k
from shiftbook.llm.neighbours import build_index
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, collect_sorted_rows, get_sample_data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_most_candidates_are_pruned_within_first_half_of_dimensions(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 128))[np.arange(3000) % 30] + 0.5 * rng.normal(
        size=(3000, 128)
    )
    rotation = np.linalg.qr(rng.normal(size=(128, 128)))[0]
    page, query_vectors = (
        Vectors(
            np.arange(len(embeddings)),
            embeddings,
            to_column_blocks(embeddings, rotation, 16),
        )
        for embeddings in (matrix, matrix[:50])
    )
    halfway_counts = []
    original_survivors = dimension_scan._survivors

    def survivors_spy(left, right, thresholds, fractions):
        halfway_counts.append(
            len(original_survivors(left[:4], right[:4], thresholds, fractions[:4])[0])
        )
        return original_survivors(left, right, thresholds, fractions)

    monkeypatch.setattr(dimension_scan, "_survivors", survivors_spy)
    actual = scan_top_k(page, query_vectors, np.full(50, -math.inf), k=10, margin=3.0)
    pairs = [
        (query_id, None, vec_id)
        for query_id, vec_id in zip(actual.query, actual.vec_id)
    ]
    assert recall(pairs, brute_force_neighbours(matrix, range(50), 10)) > 0.98
    assert sum(halfway_counts) < 0.2 * 50 * 3000


def test_exhaustive_search_is_exact_with_duplicates_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 21)) * np.exp(rng.normal(size=(900, 1)))
    matrix[::3] = 5 * matrix[0]
    vectors = with_conflicting_columns(
        frame(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    )
    index = build_index(vectors, page_vectors=100)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    actual = index.search(
        query_vectors, 7, probes=99, margin=math.inf, batch_queries=30
    )
    assert collect_sorted_rows(actual) == brute_force_neighbours(
        matrix, range(0, 900, 10), 7
    )
    assert max(len(page.ids) for page in index.pages.collect()) < 130


def test_returns_all_neighbours_with_float32_and_duplicate_ids_across_lists(spark):
    matrix = (
        np.random.default_rng(3).normal(size=(400, 8)).astype(np.float32).astype(float)
    )
    rows = [(i % 390, embedding) for i, embedding in enumerate(matrix.tolist())]
    vectors = frame(spark, rows, "vec_id long, embedding array<float>")
    index = build_index(vectors, lists=40)
    actual = index.search(
        vectors.filter("vec_id = 20"), 389, probes=40, margin=math.inf
    ).collect()
    scores = (matrix * matrix[20]).cumsum(axis=1)[:, -1]
    assert sorted(row.vec_id for row in actual) == [i for i in range(390) if i != 20]
    assert all(row.score in scores[row.vec_id :: 390] for row in actual)


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 32))[np.arange(4000) % 40] + 0.4 * rng.normal(
        size=(4000, 32)
    )
    vectors = frame(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors, lists=30)
    query_vectors = vectors.filter("vec_id % 7 = 0")
    probes = index.probes_for(query_vectors, 10)
    actual = collect_sorted_rows(index.search(query_vectors, 10, probes=probes))
    assert (
        probes <= 3
        and recall(actual, brute_force_neighbours(matrix, range(0, 4000, 7), 10)) > 0.94
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = frame(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], VECTORS_SCHEMA
    )
    assert collect_sorted_rows(
        build_index(vectors).search(vectors.filter("vec_id != 2"), 20)
    ) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (1, 1, 0, -2.0),
        (1, 2, 2, -6.0),
    ]


@pytest.mark.parametrize("indexed, asked", [(0, 0), (0, 1), (1, 0)])
def test_returns_no_rows_when_index_or_queries_are_empty(spark, indexed, asked):
    vectors = frame(spark, [(0, [1.0, 2.0])], VECTORS_SCHEMA)
    assert (
        build_index(vectors.limit(indexed)).search(vectors.limit(asked), 3).count() == 0
    )


def test_query_meets_recall_threshold(spark):
    data_dir = get_sample_data_dir("sf0.1")
    rows = collect_sorted_rows(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    expected = brute_force_neighbours(
        np.array([row[1] for row in rows]), range(0, len(rows), 20), 20
    )
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, data_dir))
    assert len(actual) == len(expected) and recall(actual, expected) > 0.93
