"""Sparse logistic regression with counterfactual logit pairing, for a bounded training set.

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (AIES 2019).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 3_000
_TOLERANCE = 1e-4


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])

    def curvature_bound(self, sample_weight: np.ndarray | float) -> np.ndarray:
        """Return a diagonal upper bound on ``A.T @ diag(sample_weight) @ A``."""
        abs_matrix = self._replace(value=np.abs(self.value))
        return abs_matrix.transposed_times(
            sample_weight * abs_matrix.times(np.ones(self.shape[1]))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_paired_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    pairing_penalty: float,
    l1_penalty: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by accelerated projected gradient descent.

    The objective is the class-balanced log loss, plus ``l1_penalty`` times the weights, plus
    ``pairing_penalty`` times the squared logit difference for each row of ``pair_diffs``. Each
    such row is the feature difference between a sentence and its counterfactual.
    """
    sample_weight = len(labels) / 2 / np.bincount(labels)[labels]
    bound = features.curvature_bound(sample_weight) / 2 + pair_diffs.curvature_bound(
        2 * pairing_penalty
    )
    step_size = 1 / np.append(bound.clip(1e-9), len(labels) / 2)
    lower_bounds = np.append(np.zeros(features.shape[1]), -np.inf)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        errors = sample_weight * (sigmoid(features.times(weights) + bias) - labels)
        pair_grad = (
            2 * pairing_penalty * pair_diffs.transposed_times(pair_diffs.times(weights))
        )
        return np.append(
            features.transposed_times(errors) + pair_grad + l1_penalty, errors.sum()
        )

    params = lookahead = np.zeros(len(lower_bounds))
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        updated = np.maximum(
            lookahead - step_size * compute_gradient(lookahead), lower_bounds
        )
        delta = updated - params
        momentum_steps = (
            0 if ((lookahead - updated) / step_size) @ delta > 0 else momentum_steps + 1
        )
        params, lookahead = (
            updated,
            updated + momentum_steps / (momentum_steps + 3) * delta,
        )
        if np.abs(delta).max() < _TOLERANCE:
            break
    return params[:-1], float(params[-1])
