"""Cumulative-link ordinal regression (McCullagh, "Regression models for ordinal data", 1980)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallywatch.llm.fitting import minimise, sigmoid

NUM_ITERATIONS = 400
MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class OrdinalRegression:
    """A proportional-odds model in which a row's score is the sum of its feature ``weights``.

    A row's grade exceeds ``grades[k]`` with probability ``sigmoid(score - thresholds[k])``.
    Features are binary and are passed in sparse COO format, as the pairs
    ``(row_indices[n], feature_indices[n])`` of the nonzero entries.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        row_indices: np.ndarray,
        feature_indices: np.ndarray,
        grades: np.ndarray,
        width: int,
        penalty: float,
    ) -> OrdinalRegression:
        """Fit the model by maximum likelihood, with L1 regularisation of strength ``penalty``.

        Weights are constrained to be non-negative, so adding a feature never lowers a grade.
        """
        classes, ranks, counts = np.unique(
            grades, return_inverse=True, return_counts=True
        )
        if len(classes) < 2:
            return cls(
                np.zeros(width), np.empty(0), classes if len(classes) else np.zeros(1)
            )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            scores = np.bincount(row_indices, params[feature_indices], len(grades))
            cutpoints = np.concatenate([[-np.inf], np.cumsum(params[width:]), [np.inf]])
            prob_above = sigmoid(scores - cutpoints[ranks + 1])
            prob_below = sigmoid(cutpoints[ranks] - scores)
            gap_term = counts / np.expm1(np.diff(cutpoints))
            lower_term, upper_term = (
                np.bincount(ranks, probs) + gap_term
                for probs in (prob_below, prob_above)
            )
            cutpoint_grad = lower_term[1:] - upper_term[:-1]
            weight_grad = (
                np.bincount(
                    feature_indices, (prob_above - prob_below)[row_indices], width
                )
                + penalty
            )
            return np.concatenate([weight_grad, np.cumsum(cutpoint_grad[::-1])[::-1]])

        # Parameter layout: the weights, the first threshold, then the gaps between thresholds.
        cdf = np.cumsum(counts)[:-1] / len(grades)
        initial_params = np.concatenate(
            [np.zeros(width), np.diff(np.log(cdf / (1 - cdf)), prepend=0)]
        )
        lower_bounds = np.concatenate(
            [np.zeros(width), [-np.inf], np.full(len(classes) - 2, MIN_THRESHOLD_GAP)]
        )
        params = minimise(
            compute_gradient,
            initial_params,
            NUM_ITERATIONS,
            rate=0.3,
            lower=lower_bounds,
        )
        return cls(params[:width], np.cumsum(params[width:]), classes)

    def probabilities(
        self, row_indices: np.ndarray, feature_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Return the probability of each grade for each of the ``num_rows`` rows."""
        scores = np.bincount(row_indices, self.weights[feature_indices], num_rows)
        return np.diff(
            sigmoid(self.thresholds - scores[:, None]), prepend=0.0, append=1.0
        )
