"""Learn a partitioning of the vector space from a sample.

Follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search", 2020: split the sample's k-NN graph into balanced partitions, then train a classifier to
predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallywatch.llm.fitting import minimise

GRAPH_DEGREE = 16
MAX_IMBALANCE = 1.05
NUM_REFINEMENT_PASSES = 8
ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier on L2-normalised vectors; the last row of ``weights`` is the bias."""

    weights: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, num_partitions: int) -> PartitionRouter:
        """Fit a router on ``sample``, which needs distinct rows and at least one per partition."""
        graph = build_knn_graph(sample)
        features = _build_features(sample).astype(np.float32)
        targets = _neighbour_shares(
            graph,
            balanced_partition(graph, features[:, :-1], num_partitions),
            num_partitions,
        )

        def gradient(weights: np.ndarray) -> np.ndarray:
            logits = features @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return features.T @ (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
            )

        initial_weights = np.zeros((features.shape[1], num_partitions), np.float32)
        return cls(
            minimise(
                gradient,
                initial_weights,
                steps=60,
                rate=4 / math.sqrt(features.shape[1]),
            )
        )

    @property
    def dimensions(self) -> int:
        return len(self.weights) - 1

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return _build_features(vectors) @ self.weights


def build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each row's nearest neighbours by inner product, including itself."""
    scaled = (sample / np.abs(sample).max()).astype(np.float32)
    degree, graph = min(GRAPH_DEGREE, len(sample)), []
    for start in range(0, len(sample), ROW_BATCH_SIZE):
        scores = scaled[start : start + ROW_BATCH_SIZE] @ scaled.T
        np.fill_diagonal(scores[:, start:], np.inf)
        graph.append(np.argpartition(scores, -degree, axis=1)[:, -degree:].copy())
    return np.concatenate(graph)


def balanced_partition(
    graph: np.ndarray, unit_vectors: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign nodes to partitions of nearly equal size with a small edge cut.

    Initialises with capacity-constrained k-means, then refines by label propagation: in each pass,
    about half of the nodes may move to their neighbours' most common partition, if it has capacity.
    """
    rng = np.random.default_rng(0)
    capacity = math.ceil(MAX_IMBALANCE * len(graph) / num_partitions)
    centroids = unit_vectors[rng.choice(len(graph), num_partitions, replace=False)]
    for _ in range(NUM_REFINEMENT_PASSES):
        assignments = _assign_with_capacity(
            unit_vectors @ centroids.T, np.full(num_partitions, capacity)
        )
        np.add.at(centroids, assignments, unit_vectors)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + 1e-12
    tie_break = unit_vectors @ centroids.T / (2 * graph.shape[1])
    for _ in range(NUM_REFINEMENT_PASSES):
        can_move = rng.random(len(graph)) < 0.5
        free_capacity = capacity - np.bincount(
            assignments[~can_move], minlength=num_partitions
        )
        assignments[can_move] = _assign_with_capacity(
            _neighbour_shares(graph[can_move], assignments, num_partitions)
            + tie_break[can_move],
            free_capacity,
        )
    return assignments


def _assign_with_capacity(scores: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each row to its highest-scoring partition with free capacity.

    An oversubscribed partition accepts its highest-scoring rows; the rest retry in the next round.
    """
    assignments = np.zeros(len(scores), int)
    pending = np.arange(len(scores))
    while len(pending):
        preferred = np.where(free_capacity > 0, scores[pending], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[pending, preferred], preferred))
        pending = pending[order]
        preferred = preferred[order]
        is_accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < free_capacity[preferred]
        )
        assignments[pending[is_accepted]] = preferred[is_accepted]
        free_capacity = free_capacity - np.bincount(
            preferred[is_accepted], minlength=len(free_capacity)
        )
        pending = pending[~is_accepted]
    return assignments


def _neighbour_shares(
    graph: np.ndarray, assignments: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Return the fraction of each node's neighbours in each partition."""
    fractions = np.zeros((len(graph), num_partitions), np.float32)
    np.add.at(
        fractions,
        (np.arange(len(graph))[:, None], assignments[graph]),
        1 / graph.shape[1],
    )
    return fractions


def _build_features(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.column_stack([unit_vectors, np.ones(len(vectors))])
