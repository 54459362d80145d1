"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020), fitted on a sample.

The sample's k-NN graph is split into balanced partitions, and a softmax classifier is trained to
predict the partitions of each vector and its neighbours. The classifier extends the partitioning
to vectors outside the sample.
"""

import numpy as np

GRAPH_NEIGHBOURS = 12
BATCH_ROWS = 512
WALK_STEPS, SWAP_PASSES = 30, 12
TRAINING_STEPS, MOMENTUM = 100, 0.9


def fit_router(sample: np.ndarray, n_partitions: int, seed: int) -> np.ndarray:
    """Fit the classifier and return its weights: one column per partition, biases in the last row."""
    neighbours = build_knn_graph(sample)
    sources = np.repeat(np.arange(len(sample)), neighbours.shape[1])
    edges = np.column_stack([sources, neighbours.ravel()])
    labels = partition_graph(
        _normalize_with_bias(sample), edges, n_partitions, np.random.default_rng(seed)
    )
    targets = np.eye(n_partitions)[labels]
    np.add.at(targets, (sources, labels[edges[:, 1]]), 1)
    return _fit_softmax_regression(
        _normalize_with_bias(sample), targets / targets.sum(axis=1, keepdims=True)
    )


def partition_scores(router: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the partition logits for each vector."""
    return _normalize_with_bias(vectors) @ router


def build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each row's nearest neighbours by inner product, excluding itself."""
    k = min(GRAPH_NEIGHBOURS, len(sample) - 1)
    scaled = (sample / np.abs(sample).max()).astype(np.float32)
    neighbours = []
    for start in range(0, len(sample), BATCH_ROWS):
        scores = scaled[start : start + BATCH_ROWS] @ scaled.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbours.append(np.argpartition(-scores, k, axis=1)[:, :k].copy())
    return np.vstack(neighbours)


def partition_graph(
    points: np.ndarray, edges: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into balanced partitions with a small edge cut, using recursive bisection."""
    labels = np.zeros(len(points), int)
    if n_partitions == 1:
        return labels
    n_lower = n_partitions // 2
    projection = points @ rng.normal(size=points.shape[1])
    is_upper = _bisect(
        projection,
        np.vstack([edges, edges[:, ::-1]]),
        len(points) * n_lower // n_partitions,
    )
    for mask, offset, count in (
        (~is_upper, 0, n_lower),
        (is_upper, n_lower, n_partitions - n_lower),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[mask[edges].all(axis=1)]]
        labels[mask] = offset + partition_graph(
            points[mask], subgraph_edges, count, rng
        )
    return labels


def _bisect(values: np.ndarray, edges: np.ndarray, lower_size: int) -> np.ndarray:
    """Smooth the values along the edges, split at a quantile, then swap nodes to reduce the cut."""
    source, target = edges.T
    degrees = np.bincount(source, minlength=len(values))
    for _ in range(WALK_STEPS):
        values = (values + np.bincount(source, values[target], len(values))) / (
            1 + degrees
        )
        values -= values.mean()
    is_upper = np.ones(len(values), bool)
    is_upper[np.argsort(values, kind="stable")[:lower_size]] = False
    for _ in range(SWAP_PASSES):
        gains = (
            2 * np.bincount(source, is_upper[source] != is_upper[target], len(values))
            - degrees
        )
        by_gain = np.argsort(-gains, kind="stable")
        to_upper = by_gain[~is_upper[by_gain]]
        to_lower = by_gain[is_upper[by_gain]]
        n_pairs = min(len(to_upper), len(to_lower))
        # Swaps affect each other's gains, so apply only the best half in each pass.
        n_swaps = (
            np.count_nonzero(gains[to_upper[:n_pairs]] + gains[to_lower[:n_pairs]] > 0)
            // 2
        )
        is_upper[to_upper[:n_swaps]], is_upper[to_lower[:n_swaps]] = True, False
    return is_upper


def _normalize_with_bias(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors and append a bias term. A query's norm doesn't affect its neighbours."""
    normalized = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    return np.column_stack(
        [normalized, np.full(len(vectors), vectors.shape[1] ** -0.5)]
    )


def _fit_softmax_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    weights = np.zeros((inputs.shape[1], targets.shape[1]))
    velocity = np.zeros_like(weights)
    # Precondition with the inverse input covariance so that one step size works for any dataset.
    covariance = inputs.T @ inputs
    preconditioner = np.linalg.inv(
        covariance + 0.01 * covariance.diagonal().mean() * np.eye(len(weights))
    )
    for _ in range(TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        velocity = MOMENTUM * velocity - preconditioner @ (inputs.T @ errors)
        weights += velocity
    return weights
