"""Tests for histogram tree traversal on binned features."""

import numpy as np
import pytest

from wickline.models.histogram_trees import TreeEnsemble
from wickline.settings import BoostingParams


class ReadCountingBins:
    """Wrapper around a binned feature matrix that counts feature reads."""

    def __init__(self, binned: np.ndarray):
        self.binned = binned
        self.shape = binned.shape
        self.reads = 0

    def __getitem__(self, feature_index: int) -> np.ndarray:
        self.reads += 1
        return self.binned[feature_index]


@pytest.mark.parametrize("n_rows", [0, 1, 100, 1024])
def test_traversal_skips_empty_nodes(n_rows):
    prices = np.arange(1024.0)
    inputs = np.tile(prices[:, None], TreeEnsemble.n_inputs)
    ensemble = TreeEnsemble.start(
        inputs, len(prices), prices.mean(), np.ptp(prices), BoostingParams()
    )
    while not ensemble.n_trees:
        ensemble.grow(
            *ensemble.histogram(ensemble.binned(inputs), ensemble.targets(prices))
        )
    bins_spy = ReadCountingBins(ensemble.binned(inputs[:n_rows]))
    visited = set()
    leaf_indices = []
    for row_bins in bins_spy.binned.T:
        node = 0
        while node < len(ensemble.split_bins):
            visited.add(node)
            node = (
                2 * node
                + 1
                + int(row_bins[ensemble.split_inputs[node]] > ensemble.split_bins[node])
            )
        leaf_indices.append(node - len(ensemble.split_bins))
    assert ensemble.outputs(bins_spy).tolist() == ensemble.leaves[leaf_indices].tolist()
    assert bins_spy.reads == max(len(visited), 1)
    row_indices, pair_indices = ensemble.rows_in(
        bins_spy.binned, 0, np.arange(1, 32, 2)
    )
    assert list(zip(row_indices, pair_indices)) == [
        (n, leaf // 2) for n, leaf in enumerate(leaf_indices) if leaf % 2
    ]
