"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke, Hooker 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair.
The tables are trained by cyclic boosting: each in turn is updated with a shallow tree that is
fitted on only that table's features and scaled by the learning rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16
LEARNING_RATE = 0.05
RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds, indexed by the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        """Create an all-zero term from all features' bin edges. A main effect has one column."""
        term_edges = tuple(edges[feature] for feature in features)
        table = np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
        return cls(features, term_edges, table.reshape(len(table), -1))

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        index = 0
        for feature, bin_edges in zip(self.features, self.edges):
            index = index * (len(bin_edges) + 1) + np.searchsorted(
                bin_edges, samples[:, feature]
            )
        return index


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier made up of an intercept and a few dozen small lookup tables."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, num_rounds: int, num_pairs: int
    ) -> "AdditiveModel":
        """Boost the main effects, then the ``num_pairs`` feature pairs that best fit residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        logits = np.full(len(labels), intercept)
        features = range(samples.shape[1])

        main_edges = [_edges(column, FEATURE_BINS) for column in samples.T]
        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        _boost(main_effects, samples, labels, logits, num_rounds, depth=2)

        pair_edges = [_edges(column, PAIR_BINS) for column in samples.T]
        interactions = [
            Term.blank(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions.sort(
            key=lambda term: -_split_gains(
                *_histograms(term, term.cells(samples), labels, logits)
            ).max()
        )
        _boost(interactions[:num_pairs], samples, labels, logits, num_rounds, depth=1)
        return cls(intercept, (*main_effects, *interactions[:num_pairs]))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive class probability for each sample."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(samples))
        return _sigmoid(logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint between two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    quantile_idx = np.searchsorted(distinct, quantiles)
    # A value that spans multiple quantiles, such as a frequent 0 or 1, gets an edge on both sides.
    lower_idx = np.union1d(
        quantile_idx, quantile_idx[1:][np.diff(quantile_idx) == 0] - 1
    )
    lower_idx = lower_idx[(lower_idx >= 0) & (lower_idx < len(distinct) - 1)]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
    depth: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``logits`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            update = LEARNING_RATE * _fit_tree(
                *_histograms(term, cells, labels, logits), depth
            )
            term.table[:] += update
            logits += update.take(cells)


def _histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> list[np.ndarray]:
    """Return the per-cell sums of the log-likelihood's gradient and negated Hessian."""
    probs = _sigmoid(logits)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree that splits each feature once per level and return each cell's leaf value."""
    if not depth or gradient.size <= 1:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + RIDGE))
    splits = np.unravel_index(_split_gains(gradient, hessian).argmax(), gradient.shape)
    leaf_values = np.empty(gradient.shape)
    for region in product(
        *[(slice(split + 1), slice(split + 1, None)) for split in splits]
    ):
        leaf_values[region] = _fit_tree(gradient[region], hessian[region], depth - 1)
    return leaf_values


def _split_gains(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the gain from splitting the table into quadrants just after each cell."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:]
        total = top_left[-1, -1]
        return np.stack(
            [top_left, top - top_left, left - top_left, total - top - left + top_left]
        )

    return (sum_quadrants(gradient) ** 2 / (sum_quadrants(hessian) + RIDGE)).sum(axis=0)
