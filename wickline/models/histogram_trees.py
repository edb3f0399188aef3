"""Core steps of histogram boosting: building histograms and growing a tree level from them.

Residuals are quantized to integers using a per-series unit. Partial histograms therefore merge
exactly, and the trees do not depend on how the rows are partitioned.

Trees are complete and stored in level order: the children of node ``n`` are ``2n + 1`` and
``2n + 2``. Splits are scale-invariant, so features need no standardization.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from itertools import pairwise

import numpy as np

from wickline.functions.indicators import FEATURES
from wickline.settings import BoostingParams

SCHEMA = (
    "depth int, rate double, mean_label double, unit double, cuts array<double>, "
    "split_inputs array<bigint>, split_bins array<bigint>, leaves array<bigint>"
)

# Initial residuals are below this scale, so sums over ``MAX_PART_ROWS`` rows are exact as doubles.
_QUANTIZATION_SCALE = 2**28
MAX_PART_ROWS = 2**22

# Up to this many rows, all features are aggregated at once. Larger inputs are processed one
# feature at a time to fit in the CPU cache.
_SMALL_ROW_COUNT = 4096


def _split_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints of adjacent distinct values, reduced to quantiles if there are too many."""
    distinct = np.unique(values)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantiles = np.quantile(
            values, np.arange(1, max_bins) / max_bins, method="lower"
        )
        lower_idx = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=lower_idx[-1])
        )
    return distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2


@dataclass
class TreeEnsemble:
    """A fully or partially trained model for one series. Its fields match ``SCHEMA``."""

    depth: int
    rate: float
    mean_label: float
    unit: float
    cuts: np.ndarray
    split_inputs: np.ndarray
    split_bins: np.ndarray
    leaves: np.ndarray

    n_inputs = len(FEATURES)

    @classmethod
    def start(
        cls,
        features: np.ndarray,
        n_rows: int,
        mean_label: float,
        label_span: float,
        settings: BoostingParams,
    ) -> TreeEnsemble:
        """Create an empty ensemble with bin edges from the quantiles of ``features``."""
        bin_edges = [_split_points(column, settings.bins) for column in features.T]
        n_bins = max(map(len, bin_edges)) + 1
        cuts = [
            np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)
            for edges in bin_edges
        ]
        unit = label_span / min(_QUANTIZATION_SCALE, 2**60 // n_rows) or 1.0
        empty = np.empty(0, np.int64)
        hyperparams = settings.max_depth, settings.learning_rate
        return cls(
            *hyperparams, mean_label, unit, np.concatenate(cuts), empty, empty, empty
        )

    @classmethod
    def of_row(cls, row: Mapping) -> TreeEnsemble:
        *scalars, cuts, feature_ids, bins, leaves = (
            row[field.name] for field in fields(cls)
        )
        node_arrays = (
            np.asarray(values, np.int64) for values in (feature_ids, bins, leaves)
        )
        return cls(*scalars, np.asarray(cuts, float), *node_arrays)

    @property
    def n_trees(self) -> int:
        return len(self.leaves) >> self.depth

    @property
    def histogram_shape(self) -> tuple[int, int, int]:
        """The shape of the next level's histogram: (nodes, features, bins)."""
        n_nodes = len(self.split_bins) % (2**self.depth - 1) + 1
        return int(n_nodes), self.n_inputs, len(self.cuts) // self.n_inputs

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.histogram_shape[-1] - 1)

    @property
    def weight(self) -> float:
        """The shrinkage factor applied to the mean residual of each leaf in the current tree."""
        return self.rate

    def since(self, first_tree: int) -> TreeEnsemble:
        """Return trees from ``first_tree`` onward, for residuals with earlier trees subtracted."""
        splits = slice(first_tree * (2**self.depth - 1), None)
        feature_ids = self.split_inputs[splits]
        bins = self.split_bins[splits]
        leaves = self.leaves[first_tree << self.depth :]
        return replace(self, split_inputs=feature_ids, split_bins=bins, leaves=leaves)

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with shape (features, rows)."""
        cuts = self.cuts.reshape(self.n_inputs, -1)
        return np.array(
            [np.searchsorted(*pair) for pair in zip(cuts, features.T)], self.bin_type
        )

    def targets(self, labels: np.ndarray) -> np.ndarray:
        return np.rint((labels - self.mean_label) / self.unit).astype(np.int64)

    def _descend(
        self, binned: np.ndarray, tree_idx: int, depth: int
    ) -> tuple[np.ndarray, list[int]]:
        """Return each row's node index within the level at ``depth``, and the non-empty nodes.

        Rows that are stored together have similar prices, so most nodes are empty and skipped.
        """
        node_ids = np.zeros(binned.shape[1], np.min_scalar_type(2**depth - 1))
        counts = {0: len(node_ids)}
        for level in range(depth):
            offset = tree_idx * (2**self.depth - 1) + 2**level - 1
            splits = slice(offset, offset + 2**level)
            feature_ids = self.split_inputs[splits].tolist()
            bins = self.split_bins[splits].tolist()
            child_ids, child_counts = node_ids + node_ids, {}
            for node, count in counts.items():
                goes_right = binned[feature_ids[node]] > bins[node]
                if len(counts) > 1:
                    goes_right &= node_ids == node
                if n_right := np.count_nonzero(goes_right):
                    child_ids += goes_right.view(np.uint8)
                    child_counts[2 * node + 1] = n_right
                if n_right < count:
                    child_counts[2 * node] = count - n_right
            node_ids, counts = child_ids, child_counts
        return node_ids, list(counts)

    def outputs(self, binned: np.ndarray, first_tree: int = 0) -> np.ndarray:
        """Sum each row's quantized outputs over the finished trees from ``first_tree`` onward."""
        total = np.zeros(binned.shape[1], np.int64)
        for tree_idx in range(first_tree, self.n_trees):
            leaf_ids, visited = self._descend(binned, tree_idx, self.depth)
            total += self.leaves[tree_idx << self.depth :].take(
                visited if len(visited) == 1 else leaf_ids
            )
        return total

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the next close for each row of ``FEATURES`` values."""
        return self.mean_label + self.unit * self.outputs(self.binned(features))

    def rows_in(
        self, binned: np.ndarray, tree_idx: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows in ``nodes`` and each row's sibling pair index.

        ``nodes`` must contain one node from each sibling pair on a level.
        """
        node_ids, visited = self._descend(binned, tree_idx, len(nodes).bit_length())
        mask = np.zeros(len(node_ids), bool)
        for node in set(visited).intersection(nodes.tolist()):
            mask |= node_ids == node
        row_indices = np.flatnonzero(mask)
        return row_indices, node_ids.take(row_indices) // 2

    def totals(
        self,
        binned: np.ndarray,
        node_ids: np.ndarray,
        n_nodes: int,
        *values: np.ndarray,
    ) -> np.ndarray:
        """Return flattened histograms: row counts first, then sums for each array in ``values``."""
        _, n_features, n_bins = self.histogram_shape
        offsets = n_bins * node_ids.astype(np.intp)
        weights = [None, *(arr.astype(float) for arr in values)]
        if len(node_ids) <= _SMALL_ROW_COUNT:
            cells = (
                n_features * offsets + n_bins * np.arange(n_features)[:, None] + binned
            ).ravel()
            weights[1:] = [np.tile(w, n_features) for w in weights[1:]]
            n_cells = n_nodes * n_features * n_bins
            return np.array([np.bincount(cells, w, n_cells) for w in weights], np.int64)
        histograms = np.empty((len(weights), n_nodes, n_features, n_bins), np.int64)
        for feature_idx, bins in enumerate(binned):
            cells = offsets + bins
            for hist, w in zip(histograms, weights):
                hist[:, feature_idx] = np.bincount(cells, w, n_nodes * n_bins).reshape(
                    -1, n_bins
                )
        return histograms.reshape(len(weights), -1)

    def histogram(self, binned: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Return the row count and residual sum per (node, feature, bin) cell, flattened."""
        n_nodes = self.histogram_shape[0]
        node_ids, _ = self._descend(binned, self.n_trees, n_nodes.bit_length() - 1)
        return self.totals(binned, node_ids, n_nodes, residuals)

    def grow(
        self, counts: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each node to minimize squared error, given the histogram of all rows.

        A node with no positive gain sends all rows left. The last level also sets the leaf values.
        Returns the row counts and residual sums for both children of each split.
        """
        n_nodes, n_features, n_bins = shape = self.histogram_shape
        node_counts = counts.reshape(shape)[:, 0].sum(1)
        node_sums = sums.reshape(shape)[:, 0].sum(1)
        # Only non-empty bins are split candidates. A segment is the bins of one node and feature.
        cells = np.flatnonzero(counts > 0)
        offsets = cells.searchsorted(n_bins * np.arange(n_nodes * n_features + 1))
        per_segment = np.diff(offsets)
        per_node = np.diff(offsets[::n_features])

        def segment_cumsum(values: np.ndarray, node_totals: np.ndarray) -> np.ndarray:
            totals = node_totals.repeat(n_features)
            return values.take(cells).cumsum() - (totals.cumsum() - totals).repeat(
                per_segment
            )

        left_counts = segment_cumsum(counts, node_counts).astype(float)
        left_sums = segment_cumsum(sums, node_sums)
        gains = np.square(
            left_sums
            - left_counts * (node_sums / np.maximum(node_counts, 1)).repeat(per_node)
        )
        count_products = left_counts * (
            node_counts.astype(float).repeat(per_node) - left_counts
        )
        gains /= np.where(count_products > 0, count_products, np.inf)
        best_cell = np.full(n_nodes, n_bins - 1)
        best_counts = node_counts.copy()
        best_sums = node_sums.copy()
        for node, (start, end) in enumerate(pairwise(offsets[::n_features].tolist())):
            if start < end and gains[best := start + gains[start:end].argmax()]:
                best_cell[node] = cells[best] % (n_features * n_bins)
                best_counts[node], best_sums[node] = left_counts[best], left_sums[best]
        self.split_inputs = np.append(self.split_inputs, best_cell // n_bins)
        self.split_bins = np.append(self.split_bins, best_cell % n_bins)
        child_counts = np.column_stack([best_counts, node_counts - best_counts])
        child_sums = np.column_stack([best_sums, node_sums - best_sums])
        if 2 * n_nodes == 2**self.depth:
            leaf_values = self.weight * child_sums / np.maximum(child_counts, 1)
            self.leaves = np.append(self.leaves, leaf_values.astype(np.int64))
        return child_counts, child_sums
