"""Gradient-boosted trees for binary classification (Friedman, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallywatch.llm.fitting import sigmoid

NUM_BINS = 32
LEARNING_RATE = 0.4


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees: each level has one split and sets one bit of the leaf index.

    Level ``d`` of tree ``t`` tests whether feature ``features[t, d]`` exceeds ``cuts[t, d]``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 5,
    ) -> BoostedTrees:
        """Fit trees sequentially, each taking a Newton step on the ensemble's logistic loss."""
        num_features = samples.shape[1]
        bin_edges = [_compute_bin_edges(column) for column in samples.T]
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
        )
        flat_bins = bins + np.arange(num_features) * NUM_BINS
        splits_shape = num_trees, depth
        model = cls(
            np.zeros(splits_shape, int),
            np.zeros(splits_shape),
            np.zeros((num_trees, 2**depth)),
        )
        margins = np.zeros(len(samples))
        for tree in range(num_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_ids = np.zeros(len(samples), int)
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    flat_bins, leaf_ids, 2**level, residuals, hessians
                )
                model.features[tree, level] = feature
                model.cuts[tree, level] = bin_edges[feature][split_bin]
                leaf_ids += (bins[:, feature] > split_bin) << level
            resid_sum, hess_sum = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = LEARNING_RATE * resid_sum / (hess_sum + 1)
            margins += model.leaves[tree, leaf_ids]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        bit_weights = 1 << np.arange(self.features.shape[1])
        trees = zip(self.features, self.cuts, self.leaves)
        return sum(
            leaves[(samples[:, features] > thresholds) @ bit_weights]
            for features, thresholds, leaves in trees
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``NUM_BINS`` quantile bins.

    Each distinct value gets its own bin if there are at most ``NUM_BINS`` of them.
    """
    distinct = np.unique(column)
    values = distinct if len(distinct) <= NUM_BINS else column
    return np.quantile(values, np.linspace(0, 1, NUM_BINS), method="nearest")


def _find_best_split(
    flat_bins: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and last left-side bin of the split with the highest total gain."""
    num_features = flat_bins.shape[1]
    hist_indices = (flat_bins + leaf_ids[:, None] * num_features * NUM_BINS).ravel()
    cum_resid, cum_hess = (
        np.bincount(
            hist_indices,
            values.repeat(num_features),
            num_leaves * num_features * NUM_BINS,
        )
        .reshape(num_leaves, num_features, NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = cum_resid**2 / (cum_hess + 1) + (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + 1
    )
    return divmod(int(gains.sum(axis=0).argmax()), NUM_BINS)
