"""A factorisation machine for sparse rows (Rendle, "Factorization machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wellmart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

BATCH_ROWS = 64
LEARNING_RATE = 0.1
L2_PENALTY = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in compressed sparse row (CSR) format. Rows must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx = concat_ranges(self.offsets[row_idx], lengths)
        return SparseRows(
            self.features[entry_idx],
            self.values[entry_idx],
            lengths_to_offsets(lengths),
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.offsets[:-1])


@dataclass(frozen=True)
class FactorizationMachine:
    """A logistic model whose pairwise feature interactions are dot products of latent factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's positive-class probability, in time linear in the number of entries.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
        """
        terms = self.factors[rows.features] * rows.values[:, None]
        squares = np.einsum("ij,ij->i", terms, terms)
        interactions = (np.square(rows.sums(terms)).sum(1) - rows.sums(squares)) / 2
        logits = (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )
        return (1 + np.tanh(logits / 2)) / 2


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int,
    seed: int,
) -> FactorizationMachine:
    """Minimise L2-regularised log loss with AdaGrad, starting from the smoothed class prior.

    Unseen features get zero weight. Unless both classes are present, the model predicts the prior.
    """
    n_positives = int(labels.sum())
    bias = np.log((n_positives + 1) / (len(labels) - n_positives + 1))
    parameters = np.zeros((n_features, 1 + rank))
    model = FactorizationMachine(bias, parameters[:, 0], parameters[:, 1:])
    if n_positives in (0, len(labels)):
        return model
    rng = np.random.default_rng(seed)
    seen_features = np.flatnonzero(np.bincount(rows.features))
    model.factors[seen_features] = rng.normal(
        scale=0.01, size=(len(seen_features), rank)
    )
    # Factors interact multiplicatively, so they use a lower learning rate than the linear weights.
    learning_rates = LEARNING_RATE * np.array([1.0] + [0.1] * rank)
    squared_gradients = np.full_like(parameters, 1e-4)
    for _ in range(steps):
        batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
        feature_idx, gradient = _gradient(
            model, rows.take(batch_idx), labels[batch_idx]
        )
        gradient += L2_PENALTY * parameters[feature_idx]
        squared_gradients[feature_idx] += np.square(gradient)
        parameters[feature_idx] -= (
            learning_rates * gradient / np.sqrt(squared_gradients[feature_idx])
        )
    return model


def _gradient(
    model: FactorizationMachine, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's active features and the mean loss gradient for their weights and factors."""
    row_idx = parent_indices(rows.offsets)
    errors = (model.probabilities(rows) - labels)[row_idx] * rows.values / len(labels)
    terms = model.factors[rows.features] * rows.values[:, None]
    other_term_sums = rows.sums(terms)[row_idx] - terms
    feature_idx, inverse = np.unique(rows.features, return_inverse=True)
    columns = [errors, *(errors * other_term_sums.T)]
    return feature_idx, np.column_stack(
        [np.bincount(inverse, column) for column in columns]
    )
