"""A second-order factorisation machine for sparse rows (Rendle, ICDM 2010).

Each feature has a weight and a latent vector, and each pair of features in a row interacts through the
inner product of their vectors. The sum over all pairs is (square of the sum - sum of the squares) / 2,
so the cost per row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.workers import lengths_to_offsets, concat_ranges


class SparseRows(NamedTuple):
    """Sparse rows in CSR format: feature indices, values and row offsets. Rows must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        row_lengths = self.bounds[indices + 1] - self.bounds[indices]
        entry_indices = concat_ranges(self.bounds[indices], row_lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(row_lengths),
        )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _logistic(self.margins(rows)[0])

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the sum of its latent vectors, scaled by feature value."""
        starts = rows.bounds[:-1]
        values = rows.values.astype(np.float64)
        scaled = self.vectors[rows.features] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        feature_terms = (
            self.weights[rows.features] * values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        return (
            self.bias
            + np.add.reduceat(feature_terms, starts)
            + np.square(sums).sum(axis=1) / 2,
            sums,
        )


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int = 8,
    steps: int = 400,
    batch_size: int = 32,
    learning_rate: float = 0.2,
    weight_decay: float = 1e-4,
    seed: int = 0,
) -> FactorisationMachine:
    """Minimise log loss with AdaGrad over random mini-batches. With no training rows, the model always predicts 0.5.

    Features unseen in training keep a zero weight and latent vector, so they do not affect scores.
    """
    rng = np.random.default_rng(seed)
    params = np.zeros((n_features, 1 + rank))
    seen_features = np.unique(rows.features)
    params[seen_features, 1:] = rng.normal(0, 0.01, (len(seen_features), rank))
    prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = FactorisationMachine(float(prior_log_odds), params[:, 0], params[:, 1:])
    # A non-zero initial accumulator keeps a rare word's first small gradient from causing a full-size step.
    grad_sq_sums = np.full(params.shape, 1e-3)

    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=batch_size)
        batch = rows.take(batch_indices)
        margins, sums = model.margins(batch)
        errors = (_logistic(margins) - labels[batch_indices]) / batch_size

        active, inverse = np.unique(batch.features, return_inverse=True)
        dense = np.zeros((len(active), batch_size))
        np.add.at(
            dense,
            (inverse, np.repeat(np.arange(batch_size), np.diff(batch.bounds))),
            batch.values,
        )
        vector_grad = (
            dense @ (errors[:, None] * sums)
            - (np.square(dense) @ errors)[:, None] * model.vectors[active]
        )
        gradient = (
            np.column_stack([dense @ errors, vector_grad])
            + weight_decay * params[active]
        )
        grad_sq_sums[active] += np.square(gradient)
        params[active] -= learning_rate * gradient / np.sqrt(grad_sq_sums[active])
        model.bias -= learning_rate * float(errors.sum())
    return model


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
