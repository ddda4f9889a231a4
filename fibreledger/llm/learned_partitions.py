"""Learn locality-preserving partitions from a bounded sample of vectors.

The sample's k-nearest-neighbour (k-NN) graph is split into balanced partitions, and a softmax classifier generalises
them to the whole vector space. See Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 10
MAX_IMBALANCE = 0.05
REFINEMENT_PASSES = 8
TRAINING_STEPS = 200
TRAINING_BATCH_SIZE = 512
LEARNING_RATE = 0.03


@dataclass(frozen=True)
class PartitionRouter:
    """A linear softmax classifier with one ``weights`` column and one ``biases`` entry per partition."""

    centre: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @property
    def n_parts(self) -> int:
        return len(self.biases)

    def best_parts(self, vectors: np.ndarray) -> np.ndarray:
        return self._logits(vectors).argmax(axis=1)

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self._logits(vectors), axis=1, kind="stable")

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.weights + self.biases


def fit_partition_router(sample: np.ndarray, n_parts: int) -> PartitionRouter:
    """Partition the k-NN graph of a sample of distinct vectors and train a classifier on the assignments."""
    if n_parts == 1:
        return PartitionRouter(
            np.zeros(sample.shape[1]), np.zeros((sample.shape[1], 1)), np.zeros(1)
        )
    centre = sample.mean(axis=0)
    scale = (sample - centre).std()
    points = ((sample - centre) / scale).astype(np.float32)
    neighbours = build_knn_graph(points)
    assignments = refine_partitions(
        neighbours, bisect_recursively(points, n_parts), n_parts
    )
    coefficients = _train_softmax(
        points, np.column_stack([assignments, assignments[neighbours]]), n_parts
    )
    return PartitionRouter(centre, coefficients[:-1] / scale, coefficients[-1])


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, excluding the point itself."""
    degree = min(GRAPH_DEGREE, len(points) - 1)
    squared_norms = (points**2).sum(axis=1)
    neighbours = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), TRAINING_BATCH_SIZE):
        distances = (
            squared_norms - 2 * points[start : start + TRAINING_BATCH_SIZE] @ points.T
        )
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbours[start : start + TRAINING_BATCH_SIZE] = np.argpartition(
            distances, degree - 1, axis=1
        )[:, :degree]
    return neighbours


def bisect_recursively(points: np.ndarray, n_parts: int) -> np.ndarray:
    """Build equal-sized initial partitions by recursively bisecting the points along the first principal component."""
    assignments = np.zeros(len(points), np.int64)
    if n_parts > 1:
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.svd(centred, full_matrices=False)[2][0], kind="stable"
        )
        lower, upper = np.split(order, [len(points) * (n_parts // 2) // n_parts])
        assignments[lower] = bisect_recursively(points[lower], n_parts // 2)
        assignments[upper] = n_parts // 2 + bisect_recursively(
            points[upper], n_parts - n_parts // 2
        )
    return assignments


def refine_partitions(
    neighbours: np.ndarray, assignments: np.ndarray, n_parts: int
) -> np.ndarray:
    """Greedily move each point to the partition it has the most edges to, keeping partition sizes near the mean.

    Each move either reduces the edge cut or improves the balance without increasing the cut.
    """
    sources = np.repeat(np.arange(len(assignments)), neighbours.shape[1])
    edge_sources = np.append(sources, neighbours)
    edge_targets = np.append(neighbours, sources)
    adjacency_lists = np.split(
        edge_targets[np.argsort(edge_sources, kind="stable")],
        np.cumsum(np.bincount(edge_sources))[:-1],
    )
    assignments, sizes = assignments.copy(), np.bincount(assignments, minlength=n_parts)
    min_size = math.floor(sizes.mean() * (1 - MAX_IMBALANCE))
    max_size = math.ceil(sizes.mean() * (1 + MAX_IMBALANCE))
    for _ in range(REFINEMENT_PASSES):
        for point, adjacent_points in enumerate(adjacency_lists):
            if sizes[assignments[point]] > min_size:
                sizes[assignments[point]] -= 1
                scores = (
                    np.bincount(assignments[adjacent_points], minlength=n_parts)
                    - sizes / max_size
                )
                assignments[point] = np.where(
                    sizes < max_size, scores, -np.inf
                ).argmax()
                sizes[assignments[point]] += 1
    return assignments


def _train_softmax(
    points: np.ndarray, neighbourhood_labels: np.ndarray, n_parts: int
) -> np.ndarray:
    """Train a softmax classifier with Adam, using the partitions of each point and its neighbours as soft labels.

    The last row of the returned coefficients holds the biases.
    """
    inputs = np.column_stack([points, np.ones(len(points), np.float32)])
    coefficients, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], n_parts), np.float32
    )
    batches = np.random.default_rng(0).integers(
        len(points), size=(TRAINING_STEPS, TRAINING_BATCH_SIZE)
    )
    for step, batch_indices in enumerate(batches):
        logits = inputs[batch_indices] @ coefficients
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (
                np.arange(len(batch_indices))[:, None],
                neighbourhood_labels[batch_indices],
            ),
            1 / neighbourhood_labels.shape[1],
        )
        gradient = inputs[batch_indices].T @ errors
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        coefficients -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return coefficients.astype(np.float64)
