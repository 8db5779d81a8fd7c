"""Cumulative-link ordinal regression with a logit link (McCullagh, "Regression Models for Ordinal Data", 1980).

Each example's score is compared with ordered thresholds: P(grade > k) = sigmoid(score - thresholds[k]).
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 400
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade > k) for each score and threshold k. Each row sums to the expected grade."""
    return 0.5 + 0.5 * np.tanh((scores[:, None] - thresholds) / 2)


def fit_cumulative_link(
    features: SparseMatrix, grades: np.ndarray, levels: int, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and `levels` - 1 thresholds to zero-based grades by penalised maximum likelihood.

    Uses accelerated proximal gradient descent, scaling each parameter's step by a bound on its curvature.
    """
    num_examples, num_features = features.shape
    cumulative_probs = (
        np.cumsum(np.bincount(grades, minlength=levels) + 0.5)
        / (num_examples + levels / 2)
    )[:-1]
    current_params = np.concatenate(
        [np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    penalty_mask = np.arange(len(current_params)) < num_features
    squared_norms = np.bincount(features.columns, features.values**2, num_features)
    curvature = (
        np.concatenate([squared_norms / 4 + l2, np.full(levels - 1, num_examples / 4)])
        + 1e-9
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
        exceedance = compute_exceedance_probabilities(
            features.times(weights), thresholds
        )
        p_at_least = exceedance[np.arange(num_examples), grades]
        p_above = exceedance[np.arange(num_examples), grades + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        threshold_grad = np.bincount(
            grades, p_at_least * (1 - p_at_least) / likelihood, levels + 1
        )
        threshold_grad -= np.bincount(
            grades + 1, p_above * (1 - p_above) / likelihood, levels + 1
        )
        weight_grad = features.transposed_times(p_at_least + p_above - 1) + l2 * weights
        return l2 / 2 * weights @ weights - np.log(likelihood).sum(), np.concatenate(
            [weight_grad, threshold_grad[1:-1]]
        )

    def apply_proximal_step(params: np.ndarray, step_sizes: np.ndarray) -> np.ndarray:
        params = np.sign(params) * np.maximum(
            np.abs(params) - l1 * step_sizes * penalty_mask, 0
        )
        gaps = _MIN_THRESHOLD_GAP * np.arange(levels - 1)
        params[num_features:] = (
            np.maximum.accumulate(params[num_features:] - gaps) + gaps
        )
        return params

    lookahead, learning_rate = current_params, 1.0
    for step in range(_NUM_ITERATIONS):
        loss, gradient = loss_and_gradient(lookahead)
        learning_rate = min(1.1 * learning_rate, 100)
        while True:
            next_params = apply_proximal_step(
                lookahead - learning_rate * gradient / curvature,
                learning_rate / curvature,
            )
            delta = next_params - lookahead
            if (
                loss_and_gradient(next_params)[0]
                <= loss
                + gradient @ delta
                + curvature @ delta**2 / (2 * learning_rate)
                + 1e-6
            ):
                break
            learning_rate /= 2
        lookahead = apply_proximal_step(
            next_params + step / (step + 3) * (next_params - current_params),
            np.zeros(len(current_params)),
        )
        current_params = next_params
    return current_params[:num_features], current_params[num_features:]
