"""Staged evaluation: compute a model's errors at every boosting iteration in a single pass.

Spark ML's ``evaluateEachIteration`` builds a vector per row and traverses the trees once per
metric. Here, each task evaluates each tree once per columnar batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from wickline.models.forecaster import Forecaster
from wickline.storage.workspace import get_scratch_dir, ship_library

_ERROR_SUM_TYPES = {
    "n_trees": "bigint",
    "split": "string",
    "n_rows": "bigint",
    "absolute": "double",
    "squared": "double",
}


class _Tree:
    """A weighted Spark ML tree, built from its saved nodes sorted by ID."""

    def __init__(self, nodes: Sequence[Row], weight: float):
        self._values = weight * np.array([node.prediction for node in nodes])
        self._ids = np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes)))
        self._splits = {
            node.id: (node.leftChild, node.rightChild, *node.split[:2])
            for node in nodes
            if node.leftChild >= 0
        }

    def _leaves(self, features: np.ndarray, node_id: int) -> np.ndarray:
        if node_id not in self._splits:
            return self._ids[node_id]
        left, right, feature_idx, (threshold,) = self._splits[node_id]
        left = self._leaves(features, left)
        right = self._leaves(features, right)
        # Branchless equivalent of ``np.where``.
        return right ^ (left ^ right) * (features[feature_idx] <= threshold).view(
            np.uint8
        )

    def outputs(self, features: np.ndarray) -> np.ndarray:
        return self._values.take(self._leaves(features, 0))


def _extract_trees(spark: SparkSession, model: GBTRegressionModel) -> list[_Tree]:
    """Extract the trees via a scratch directory, as PySpark only exposes nodes in saved models."""
    model_dir = get_scratch_dir(spark).fresh("trees")
    weights = model.treeWeights
    try:
        model.save(model_dir.path)
        nodes = (
            spark.read.parquet(f"{model_dir}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    finally:
        model_dir.remove()
    nodes.sort(key=itemgetter("treeID", "id"))
    return [
        _Tree(list(group), weights[tree_id])
        for tree_id, group in groupby(nodes, itemgetter("treeID"))
    ]


def _sum_errors(
    trees: Sequence[_Tree],
    mean: np.ndarray,
    scale: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_trees = np.arange(1, len(trees) + 1)
    for batch in filter(len, batches):
        splits, *arrays = batch.sort_by("split").columns
        split_names, counts = (
            values.to_pylist() for values in splits.value_counts().flatten()
        )
        offsets = np.cumsum(counts) - counts
        columns = np.array(
            [column.to_numpy(zero_copy_only=False) for column in arrays], float
        )
        features = (columns[:-1] - mean[:, None]) * scale[:, None]
        labels = columns[-1]
        predictions = np.zeros(len(batch))
        sums = np.empty((len(split_names), 2, len(trees)))
        for tree_id, tree in enumerate(trees):
            predictions += tree.outputs(features)
            errors = np.abs(labels - predictions)
            sums[:, 0, tree_id] = np.add.reduceat(errors, offsets)
            sums[:, 1, tree_id] = np.add.reduceat(errors * errors, offsets)
        for split_name, count, split_sums in zip(split_names, counts, sums):
            values = [
                n_trees,
                [split_name] * len(trees),
                [count] * len(trees),
                *split_sums,
            ]
            yield pa.record_batch(values, list(_ERROR_SUM_TYPES))


def error_sums(model: Forecaster, df: DataFrame) -> DataFrame:
    """Return partial row counts and absolute and squared error sums per split and tree count."""
    spark, (assembler, scaler, _) = df.sparkSession, model.stages.stages
    std = scaler.std.toArray()
    scale = 1 / np.where(std == 0, np.inf, std)
    ship_library(spark)
    return df.select("split", *assembler.getInputCols(), "label").mapInArrow(
        partial(
            _sum_errors,
            _extract_trees(spark, model.trees),
            scaler.mean.toArray(),
            scale,
        ),
        ", ".join(map(" ".join, _ERROR_SUM_TYPES.items())),
    )
