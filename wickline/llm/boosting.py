"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample of labelled rows.

A fitted classifier can score arrays inside a task, or rows in the JVM as a single SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_BINS = 64
_RIDGE = 1.0
_MIN_LEAF_ROWS = 3


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node ``n`` leads to ``2n + 2`` above its threshold, else ``2n + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def values(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), int)
        row_indices = np.arange(len(rows))
        for _ in range(len(self.cuts).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row_indices, self.features[node]] > self.cuts[node])
            )
        return self.leaves[node - len(self.cuts)]

    def sql(self, features: Sequence[str], node: int = 0) -> str:
        if node >= len(self.cuts):
            return _double_literal(self.leaves[node - len(self.cuts)])
        left_sql = self.sql(features, 2 * node + 1)
        if np.isinf(self.cuts[node]):
            return left_sql
        condition = (
            f"{features[self.features[node]]} > {_double_literal(self.cuts[node])}"
        )
        return f"if({condition}, {self.sql(features, 2 * node + 2)}, {left_sql})"


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``rising`` requires each split to be monotonically increasing."""

    n_trees: int
    depth: int
    rate: float = 0.3
    rising: bool = False


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, sampled by quantile and padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> Tree:
    """Fit a tree to one Newton step of the loss, growing it level by level from histograms."""
    node = np.zeros(len(neg_gradient), int)
    row_indices = np.arange(len(neg_gradient))
    split_features = []
    split_thresholds = []
    depth = params.depth
    for level in range(depth):
        histogram_indices = node * _BINS + bins
        left = [
            np.array(
                [
                    np.bincount(indices, weights, _BINS << level)
                    for indices in histogram_indices
                ]
            )
            .reshape(len(bins), -1, _BINS)
            .cumsum(2)
            for weights in (neg_gradient, hessian, None)
        ]
        right = [sums[..., -1:] - sums for sums in left]
        gain = left[0] ** 2 / (left[1] + _RIDGE) + right[0] ** 2 / (right[1] + _RIDGE)
        gain = (gain - gain[..., -1:]) * (
            np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
        )
        if params.rising:
            gain *= right[0] / (right[1] + _RIDGE) > left[0] / (left[1] + _RIDGE)
        gain = gain.transpose(1, 0, 2).reshape(1 << level, -1)
        feature, split_bin = np.divmod(
            np.where(gain.max(1) > 1e-9, gain.argmax(1), _BINS - 1), _BINS
        )
        split_features.append(feature)
        split_thresholds.append(thresholds[feature, split_bin])
        node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
    leaves = np.bincount(node, neg_gradient, 1 << depth) / (
        np.bincount(node, hessian, 1 << depth) + _RIDGE
    )
    return Tree(
        np.concatenate(split_features), np.concatenate(split_thresholds), leaves
    )


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> list[Tree]:
    """Fit trees whose outputs sum to the log-odds of label 1."""
    thresholds = np.array([_candidate_thresholds(column) for column in rows.T])
    bins = np.array(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, rows.T)
        ]
    )
    trees, margin = [], np.zeros(len(labels))
    for _ in range(params.n_trees):
        probability = 1 / (1 + np.exp(-margin))
        neg_gradient = params.rate * (labels - probability)
        hessian = probability * (1 - probability)
        trees.append(_grow_tree(bins, thresholds, neg_gradient, hessian, params))
        margin += trees[-1].values(rows)
    return trees


def isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators, and return its knots and values."""
    distinct, inverse = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, n in zip(
        distinct, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        min_score = score
        while pools and pools[-1][2] * n >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_n = pools.pop()
            positives, n = positives + prev_positives, n + prev_n
        pools.append((min_score, score, positives, n))
    knots = {
        endpoint: positives / n
        for *endpoints, positives, n in pools
        for endpoint in endpoints
    } or {0.0: 0.0}
    return np.array(list(knots)), np.array(list(knots.values()))


@dataclass(frozen=True)
class Classifier:
    """A tree ensemble with a calibration curve that maps its margin to a probability."""

    trees: list[Tree]
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(
            sum(tree.values(rows) for tree in self.trees), self.knots, self.levels
        )

    def margin_sql(self, features: Sequence[str]) -> str:
        """Build SQL for the sum of the tree outputs, given one SQL expression per feature."""
        return " + ".join(tree.sql(features) for tree in self.trees)

    def probability_sql(self, margin: str) -> str:
        """Build SQL for the calibrated probability, given the name of a ``margin_sql`` result."""
        cases = [
            f"WHEN {margin} <= {_double_literal(self.knots[0])} THEN {_double_literal(self.levels[0])}"
        ]
        for (x0, y0), (x1, y1) in pairwise(zip(self.knots, self.levels)):
            segment_sql = f"{_double_literal(y0)} + ({margin} - {_double_literal(x0)}) * {_double_literal((y1 - y0) / (x1 - x0))}"
            cases.append(f"WHEN {margin} < {_double_literal(x1)} THEN {segment_sql}")
        return f"CASE {' '.join(cases)} ELSE {_double_literal(self.levels[-1])} END"


def fit_classifier(
    rows: np.ndarray, labels: np.ndarray, folds: np.ndarray, params: BoostingParams
) -> tuple[Classifier, np.ndarray]:
    """Fit a calibrated classifier and return it with each row's out-of-fold probability.

    The calibration curve is fitted to the out-of-fold margins. The result does not depend on
    row order. If no row has label 1, every probability is 0.
    """
    order = np.lexsort([*rows.T, labels, folds])
    margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        train_indices = order[folds[order] != fold]
        trees = fit_boosted_trees(rows[train_indices], labels[train_indices], params)
        margins[folds == fold] = sum(tree.values(rows[folds == fold]) for tree in trees)
    knots, levels = isotonic_curve(margins, labels)
    classifier = Classifier(
        fit_boosted_trees(rows[order], labels[order], params), knots, levels
    )
    return classifier, np.interp(margins, knots, levels)
