"""A factorization machine (Rendle, 2010) for binary classification on sparse features."""

from dataclasses import dataclass

import numpy as np

from pricemart.llm.arrays import expand_counts, counts_to_offsets

BATCH_ROWS = 64
EPOCHS, MIN_STEPS = 4, 400
LEARNING_RATE = 0.1
# Initial AdaGrad accumulator value. Keeps updates small for rare features, e.g. a word seen once.
INITIAL_CURVATURE = 0.01
WEIGHT_DECAY, FACTOR_DECAY = 1e-4, 2e-3
INITIAL_SPREAD = 0.02


@dataclass(frozen=True)
class SparseRows:
    """CSR-style matrix. Row ``r`` holds the next ``counts[r] > 0`` ``features`` and ``values``."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        row_ids, positions = expand_counts(self.counts[indices])
        entries = counts_to_offsets(self.counts)[indices][row_ids] + positions
        return SparseRows(
            self.counts[indices], self.features[entries], self.values[entries]
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by sparse row. ``terms`` must have one column per stored entry."""
        return np.add.reduceat(terms, counts_to_offsets(self.counts)[:-1], axis=-1)


def log_odds(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the model's logits. ``parameters`` holds a row of weights, then one row per factor.

    The sum of pairwise products is half the difference between the squared sum and the sum of
    squares, so all interactions are computed in time linear in the number of entries.
    """
    return _forward(parameters, rows)[0]


def probability(logits: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit(
    rows: SparseRows, labels: np.ndarray, features: int, rank: int, seed: int
) -> np.ndarray:
    """Minimize log loss with AdaGrad. Parameters of unseen features remain zero."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros((1 + rank, features))
    seen_features = np.flatnonzero(np.bincount(rows.features, minlength=features))
    parameters[1:, seen_features] = rng.normal(
        0, INITIAL_SPREAD, (rank, len(seen_features))
    )
    grad_sq_sum = np.full_like(parameters, INITIAL_CURVATURE)
    decay = np.array([WEIGHT_DECAY] + [FACTOR_DECAY] * rank)[:, None]
    n_batches = -(-len(labels) // BATCH_ROWS)
    for _ in range(max(EPOCHS, MIN_STEPS // n_batches)):
        for batch_indices in np.array_split(rng.permutation(len(labels)), n_batches):
            feature_ids, grad = gradient(
                parameters, rows.take(batch_indices), labels[batch_indices]
            )
            grad += decay * parameters[:, feature_ids]
            grad_sq_sum[:, feature_ids] += grad**2
            parameters[:, feature_ids] -= (
                LEARNING_RATE * grad / np.sqrt(grad_sq_sum[:, feature_ids])
            )
    return parameters


def gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature ids in ``rows`` and the mean log loss gradient for their parameters."""
    logits, terms, row_sums = _forward(parameters, rows)
    errors = np.repeat(probability(logits) - labels, rows.counts) / len(labels)
    term_grads = np.repeat(row_sums, rows.counts, axis=1) - terms
    term_grads[0] = 1
    feature_ids, inverse_indices = np.unique(rows.features, return_inverse=True)
    entry_grads = term_grads * (errors * rows.values)
    return feature_ids, np.array(
        [np.bincount(inverse_indices, grads) for grads in entry_grads]
    )


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.features, axis=1) * rows.values
    row_sums = rows.sums(terms)
    sum_of_squares = rows.sums(np.square(terms[1:]).sum(axis=0))
    return (
        row_sums[0] + (np.square(row_sums[1:]).sum(axis=0) - sum_of_squares) / 2,
        terms,
        row_sums,
    )
