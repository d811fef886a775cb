"""Maximum inner product search over a page of vectors, one block of dimensions at a time.

See Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient
distance comparison operations" (SIGMOD 2023). After a random rotation, the leading dimensions are
an unbiased sample of the distance. A candidate is pruned once a hypothesis test on its partial
distance rejects it as too far away. Distances use unit vectors: if d is their distance, the inner
product is |q| |x| (1 - d^2 / 2), so a score threshold gives an upper bound on d for each pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 1e-4
_MAX_BATCH_SIZE = 512
_SPARSE_THRESHOLD = 0.05
_VALUES_PER_STEP = 1 << 20


class Matches(NamedTuple):
    """Scored query-vector pairs. ``query`` holds row indices into the queries."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


NO_MATCHES = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


@dataclass(frozen=True)
class Vectors:
    """Original vectors and their rotated unit vectors, laid out as [block, vector, dimension]."""

    ids: np.ndarray
    original: np.ndarray
    blocks: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the vectors at the given rows."""
        return Vectors(self.ids[rows], self.original[rows], self.blocks[:, rows])


def to_column_blocks(
    original: np.ndarray, rotation: np.ndarray, width: int
) -> np.ndarray:
    """Normalise and rotate vectors, then split them into blocks of ``width`` dimensions."""
    rotated = (l2_normalise(original) @ rotation).astype(np.float32)
    return np.ascontiguousarray(
        rotated.reshape(len(original), -1, width).swapaxes(0, 1)
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def scan_top_k(
    page: Vectors, queries: Vectors, min_scores: np.ndarray, k: int, margin: float
) -> Matches:
    """Return each query's top ``k`` matches that meet its minimum score, with exact scores.

    Self-matches are excluded. Partial distances are pruned at ``margin`` standard deviations, so an
    infinite margin gives exact results. The page is scanned in batches of increasing size, each of
    which raises the minimum scores for the next.
    """
    shares = _partial_distance_bounds(len(page.blocks), page.blocks.shape[2], margin)
    page_norms, query_norms = (
        np.linalg.norm(v.original, axis=1) for v in (page, queries)
    )
    top_k, min_scores = NO_MATCHES, min_scores.copy()
    for batch in _batch_slices(len(page.ids), 2 * k):
        limits = 2 - 2 * (min_scores / query_norms)[:, None] / page_norms[batch]
        limits[queries.ids[:, None] == page.ids[batch]] = -1
        limits = limits.clip(-1, 1e6).astype(np.float32)
        query_idx, vector_idx = _survivors(
            queries.blocks, page.blocks[:, batch], limits, shares
        )
        vector_idx += batch.start
        scores = _inner_products(queries.original, query_idx, page.original, vector_idx)
        candidates = (
            column[scores >= min_scores[query_idx]]
            for column in (query_idx, page.ids[vector_idx], scores)
        )
        top_k = merge_top_k(top_k, Matches(*candidates), k, min_scores)
    return top_k


def merge_top_k(
    left: Matches, right: Matches, k: int, min_scores: np.ndarray
) -> Matches:
    """Merge two sets of matches, keeping the top ``k`` distinct vector IDs per query.

    For each query with ``k`` matches, updates ``min_scores`` in place to its k-th best score.
    """
    combined = Matches(*map(np.concatenate, zip(left, right)))
    order = np.lexsort((-combined.score, combined.vec_id, combined.query))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(combined.query[order]) != 0) | (
        np.diff(combined.vec_id[order]) != 0
    )
    order = order[is_first]
    order = order[np.lexsort((-combined.score[order], combined.query[order]))]
    rank = np.arange(len(order)) - np.searchsorted(
        combined.query[order], combined.query[order]
    )
    kth_idx = order[rank == k - 1]
    min_scores[combined.query[kth_idx]] = combined.score[kth_idx]
    return Matches(*(column[order[rank < k]] for column in combined))


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    start = 0
    while start < count:
        yield slice(start, start + size)
        start = start + size
        size = min(2 * size, _MAX_BATCH_SIZE)


def _partial_distance_bounds(n_blocks: int, width: int, margin: float) -> list[float]:
    """Return upper bounds on each block prefix's beta-distributed share of the squared distance."""
    means = [n_scanned / n_blocks for n_scanned in range(1, n_blocks)]
    std_devs = (
        math.sqrt(2 * mean * (1 - mean) / (n_blocks * width + 2)) for mean in means
    )
    return [
        *(min(1.0, mean + margin * std_dev) for mean, std_dev in zip(means, std_devs)),
        1.0,
    ]


def _survivors(
    queries: np.ndarray, vectors: np.ndarray, limits: np.ndarray, shares: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the pairs that pass every partial distance test.

    Uses dense matrix multiplication while many pairs remain, as it is faster than per-pair updates.
    """
    block_iter = zip(queries, vectors, shares, strict=True)
    partial_dist = np.zeros_like(limits)
    is_candidate = np.ones(limits.shape, bool)
    for query_block, vector_block, share in block_iter:
        partial_dist += (
            (query_block**2).sum(axis=1)[:, None]
            + (vector_block**2).sum(axis=1)
            - 2 * query_block @ vector_block.T
        )
        is_candidate &= partial_dist <= limits * share + _ROUNDING_TOLERANCE
        if np.count_nonzero(is_candidate) < _SPARSE_THRESHOLD * is_candidate.size:
            break
    query_idx, vector_idx = np.nonzero(is_candidate)
    partial_dist = partial_dist[query_idx, vector_idx]
    limits = limits[query_idx, vector_idx]
    for query_block, vector_block, share in block_iter:
        partial_dist += ((query_block[query_idx] - vector_block[vector_idx]) ** 2).sum(
            axis=1
        )
        is_candidate = partial_dist <= limits * share + _ROUNDING_TOLERANCE
        query_idx = query_idx[is_candidate]
        vector_idx = vector_idx[is_candidate]
        partial_dist = partial_dist[is_candidate]
        limits = limits[is_candidate]
    return query_idx, vector_idx


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing in dimension order so that equal vectors tie exactly."""
    scores = np.empty(len(left_idx))
    batch_size = max(1, _VALUES_PER_STEP // left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).cumsum(
            axis=1
        )[:, -1]
    return scores
