"""Cumulative-link ordinal regression on sparse binary features.

See McCullagh, "Regression models for ordinal data" (1980). The probability that a grade exceeds the
k-th is sigmoid(w . x - threshold k), with the weights w shared across all ordered thresholds.
"""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse binary matrix in COO format: row ``rows[i]`` has feature ``features[i]``."""

    rows: np.ndarray
    features: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X @ weights``, the sum of each row's feature weights."""
        return np.bincount(self.rows, weights[self.features], self.shape[0]).astype(
            float
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return ``X.T @ values``, the sum of the row values for each feature."""
        return np.bincount(self.features, values[self.rows], self.shape[1]).astype(
            float
        )

    def holders(self) -> list[np.ndarray]:
        """Return the indices of the rows that contain each feature."""
        ends = np.bincount(self.features, minlength=self.shape[1]).cumsum()
        return np.split(self.rows[np.argsort(self.features, kind="stable")], ends[:-1])


def exceedance_probabilities(latent: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability that each row's grade exceeds each threshold."""
    return _sigmoid(latent[:, None] - thresholds)


def fit_cumulative_link(
    examples: SparseRows, ranks: np.ndarray, l1: float, l2: float, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net penalty.

    ``ranks`` must contain every integer from 0 to its maximum. Uses coordinate descent with Newton
    steps clipped to 1, a range over which the curvature changes too little to cause overshooting.
    """
    cum_counts = np.bincount(ranks).cumsum()[:-1]
    thresholds = np.concatenate(
        ([-np.inf], np.log(cum_counts / (len(ranks) - cum_counts)), [np.inf])
    )
    weights = np.zeros(examples.shape[1])
    latent = np.zeros(len(ranks))
    rows_by_feature = examples.holders()

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        lower, upper = (
            _sigmoid(thresholds[ranks[rows] + side] - latent[rows]) for side in (0, 1)
        )
        return 1 - lower - upper, lower * (1 - lower) + upper * (1 - upper)

    for _ in range(max_iter):
        previous_params = np.concatenate((weights, thresholds[1:-1]))
        exceeds_l1 = np.abs(examples.sums(compute_derivatives(slice(None))[0])) > l1
        for feature in np.flatnonzero(exceeds_l1 | (weights != 0)):
            gradient, curvature = (
                terms.sum() for terms in compute_derivatives(rows_by_feature[feature])
            )
            linear_term = curvature * weights[feature] - gradient
            target_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - l1, 0)
                / (curvature + l2 + 1e-12)
            )
            step = min(max(target_weight - weights[feature], -1), 1)
            weights[feature] += step
            latent[rows_by_feature[feature]] += step
        for k in range(1, len(thresholds) - 1):
            adjacent_scores = (latent[ranks == k - 1], latent[ranks == k])
            thresholds[k] += _threshold_step(
                thresholds[k - 1 : k + 2], *adjacent_scores
            )
        if (
            np.abs(np.concatenate((weights, thresholds[1:-1])) - previous_params).max()
            < _TOLERANCE
        ):
            break
    return weights, thresholds[1:-1]


def _threshold_step(
    thresholds: np.ndarray, scores_below: np.ndarray, scores_above: np.ndarray
) -> float:
    """Return the Newton step for the middle of three thresholds, clipped to preserve their order.

    ``scores_below`` and ``scores_above`` are the latent scores of the two adjacent grades.
    """
    probs = _sigmoid(thresholds[1] - np.concatenate((scores_below, scores_above)))
    gaps = np.diff(thresholds)
    counts = np.array([len(scores_below), len(scores_above)])
    gap_terms = np.exp(-gaps) / -np.expm1(-gaps)
    gradient = probs.sum() - len(scores_below) + (counts * gap_terms) @ [-1, 1]
    curvature = probs @ (1 - probs) + counts @ (gap_terms * (1 + gap_terms))
    return np.clip(
        -gradient / (curvature + 1e-12), -min(1, gaps[0] / 2), min(1, gaps[1] / 2)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
