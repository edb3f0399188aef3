"""Distributed level-wise training of histogram trees on binned rows cached on the executors."""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from operator import add, itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from wickline.models.histogram_trees import TreeEnsemble

# Launching a task costs about as much as aggregating this many rows.
_MIN_TASK_ROWS = 400_000

# Above this many histograms per level, merge them on the executors before collecting.
_MAX_COLLECTED = 64

# Rows selected from multiple parts are aggregated in batches of up to this size.
_BATCH_ROWS = 65_536

_Part = tuple[str, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HistogramRequest:
    """The histograms a model needs from the next pass: for ``nodes``, or for all rows if None.

    ``trees`` holds the trees not yet subtracted from the residuals, up to the one in progress.
    With ``of_leaves`` it holds one finished tree instead, and only row counts are computed.
    """

    trees: TreeEnsemble
    nodes: np.ndarray | None
    of_leaves: bool = False

    def over(self, parts: Iterable[_Part]) -> np.ndarray:
        if self.nodes is None:
            return sum(
                self.trees.histogram(binned, residuals)
                for _, binned, residuals in parts
            )
        return sum(
            self._total(*map(np.hstack, zip(*batch))) for batch in self._picked(parts)
        )

    def _picked(self, parts: Iterable[_Part]) -> Iterator[list[tuple]]:
        tree_idx = 0 if self.of_leaves else self.trees.n_trees
        batch = []
        n_rows = 0
        for _, binned, residuals in parts:
            row_indices, node_ids = self.trees.rows_in(binned, tree_idx, self.nodes)
            if batch and n_rows + len(row_indices) > _BATCH_ROWS:
                yield batch
                batch, n_rows = [], 0
            batch.append(
                (
                    binned.take(row_indices, axis=1),
                    residuals.take(row_indices),
                    node_ids,
                )
            )
            n_rows += len(row_indices)
        yield batch

    def _total(
        self, binned: np.ndarray, residuals: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        values = [] if self.of_leaves else [residuals - self.trees.outputs(binned)]
        return self.trees.totals(binned, node_ids, len(self.nodes), *values)


class TreeGrower:
    """Grows an ensemble level by level using histogram subtraction.

    Only the smaller child of a node is aggregated; its sibling is the parent minus that child.
    All rows are aggregated just once, for the first root. A tree subtracts the same value from
    every residual in a leaf, so later roots are derived by counting rows in the previous tree's
    smaller leaves. ``sides`` stores the result of ``TreeEnsemble.grow`` for each level.
    """

    def __init__(self, trees: TreeEnsemble):
        self.trees = trees
        self.sides: list[tuple[np.ndarray, np.ndarray]] = []
        self._nodes: np.ndarray | None = None
        self._parents: np.ndarray | None = None

    def tally(self, n_applied: int) -> HistogramRequest:
        """Build the next level's request, for residuals with ``n_applied`` trees subtracted."""
        if self.trees.n_trees and self.trees.histogram_shape[0] == 1:
            return HistogramRequest(
                self.trees.since(self.trees.n_trees - 1), self._nodes, of_leaves=True
            )
        return HistogramRequest(self.trees.since(n_applied), self._nodes)

    def add_level(self, histogram: np.ndarray) -> None:
        """Grow one level from the histogram requested by ``tally``, merged across all parts."""
        n_nodes, n_features, n_bins = self.trees.histogram_shape
        level_hist = smaller_hist = histogram.reshape(
            len(histogram), -1, n_features * n_bins
        )
        if self._nodes is not None:
            level_hist = smaller_hist.repeat(2, axis=1)
            level_hist[:, self._nodes ^ 1] = (
                self._parents[: len(histogram)] - smaller_hist
            )
            if n_nodes == 1:
                output_sums = (
                    self.trees.leaves[-(2**self.trees.depth) :] @ level_hist[0]
                )
                level_hist = self._parents.sum(1, keepdims=True)
                level_hist[1] -= output_sums
        child_counts, child_sums = self.trees.grow(*level_hist)
        self.sides.append((child_counts, child_sums))
        self._nodes, self._parents = (
            2 * np.arange(n_nodes) + child_counts.argmin(1),
            level_hist,
        )


def _unpack(bin_types: Mapping[str, np.dtype], row: Row) -> _Part:
    name, binned, residuals = row
    residuals = np.frombuffer(residuals, np.int64)
    return (
        name,
        np.frombuffer(binned, bin_types[name]).reshape(-1, len(residuals)),
        residuals,
    )


def _update_residuals(recent: Mapping[str, TreeEnsemble], part: _Part) -> _Part:
    name, binned, residuals = part
    return name, binned, residuals - recent[name].outputs(binned)


@cache
def _freeze_worker_gc() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Workers run a full collection after every task. Scanning all imported modules takes longer
    than computing a level's histograms, and a fit runs thousands of tasks.
    """
    gc.collect()
    gc.freeze()


def _total(
    tallies: Mapping[str, HistogramRequest], parts: Iterator[_Part]
) -> Iterator[tuple[str, np.ndarray]]:
    _freeze_worker_gc()
    histograms = {}
    for name, model_parts in groupby(parts, itemgetter(0)):
        histograms[name] = histograms.get(name, 0) + tallies[name].over(model_parts)
    yield from histograms.items()


def _persist(parts: RDD) -> RDD:
    return parts.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def grow_models(
    parts: DataFrame,
    growers: Mapping[str, TreeGrower],
    n_rows: int,
    n_trees: int,
    cache_interval: int,
) -> None:
    """Train models of equal depth, making one pass over all parts per tree level.

    Each row of ``parts`` holds a model name and a serialized chunk of its binned features and
    targets, with ``n_rows`` targets in total. Cached residuals are refreshed every
    ``cache_interval`` trees; tasks apply newer trees on the fly. Only histograms are sent to the
    driver.
    """
    parallelism = parts.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(parallelism, math.ceil(n_rows / _MIN_TASK_ROWS))
    bin_types = {name: grower.trees.bin_type for name, grower in growers.items()}
    (depth,) = {grower.trees.depth for grower in growers.values()}
    cached_rdds, n_applied = [
        _persist(parts.repartition(n_tasks).rdd.map(partial(_unpack, bin_types)))
    ], 0
    try:
        for tree_idx in range(n_trees):
            if tree_idx - n_applied == cache_interval:
                recent = {
                    name: grower.trees.since(n_applied)
                    for name, grower in growers.items()
                }
                cached_rdds.append(
                    _persist(cached_rdds[-1].map(partial(_update_residuals, recent)))
                )
                n_applied = tree_idx
            for _ in range(depth):
                requests = {
                    name: grower.tally(n_applied) for name, grower in growers.items()
                }
                histograms = cached_rdds[-1].mapPartitions(partial(_total, requests))
                if n_tasks * len(growers) > _MAX_COLLECTED:
                    histograms = histograms.reduceByKey(add, min(n_tasks, len(growers)))
                for name, histogram in histograms.reduceByKeyLocally(add).items():
                    growers[name].add_level(histogram)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
