"""Gradient-boosted tree training for datasets that are too large for ``GBTRegressor``.

``GBTRegressor`` keeps several objects per row, scans all of them for each level of each tree and
shuffles every task's statistics. This implementation stores only one byte per feature and a
residual for each row. The algorithm is the same: the same bin edges, a first tree with weight 1,
and splits that minimize squared error. The result is a standard Spark ML model that can be saved,
applied and inspected as usual.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.models.growth import TreeGrower, grow_models
from wickline.models.histogram_trees import TreeEnsemble
from wickline.settings import BoostingParams
from wickline.storage.workspace import get_scratch_dir, ship_library

# Approximate sample size for computing bin edges, as in Spark ML. Training still uses all rows.
BINNING_ROWS = 65_536

# Quantize the label range into this many steps so that per-chunk sums are exact as doubles.
_QUANTIZATION_SCALE = 2**35
_PART_ROWS = 65_536
_TREES_PER_COPY = 5

# Prices move in ticks and can fall exactly on a midpoint, where scaling could round either way.
_MIDDLE = 0.5 + 2**-20

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class _PooledTrees(TreeEnsemble):
    n_inputs: int

    @property
    def weight(self) -> float:
        return self.rate if self.n_trees else 1.0


def _to_matrix(columns: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([column.to_numpy() for column in columns.columns], float)


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of roughly equal-frequency bins, padding unused bins with infinity."""
    values, counts = np.unique(column, return_counts=True)
    edge_indices = list(range(len(values) - 1))
    if len(values) > bins:
        edge_indices, cum_counts = [], counts.cumsum()
        for idx, midpoint in enumerate(
            ((cum_counts[:-1] + cum_counts[1:]) / 2).tolist()
        ):
            if midpoint * bins > (len(edge_indices) + 1) * len(column):
                edge_indices.append(idx)
    edges = values[:-1][edge_indices] + np.diff(values)[edge_indices] * _MIDDLE
    return np.pad(edges, (0, bins - len(edges)), constant_values=np.inf)


def _bin(
    trees: TreeEnsemble, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_chunk(matrices: list[np.ndarray]) -> pa.RecordBatch:
        columns = np.hstack(matrices)
        binned = trees.binned(columns[:-1].T)
        targets = trees.targets(columns[-1])
        values = [[""], [binned.tobytes()], [targets.tobytes()]]
        return pa.record_batch(values, ["name", "binned", "targets"])

    buffer, n_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), _PART_ROWS):
            buffer.append(_to_matrix(batch.slice(start, _PART_ROWS)))
            n_rows += buffer[-1].shape[1]
            if n_rows >= _PART_ROWS:
                yield encode_chunk(buffer)
                buffer, n_rows = [], 0
    if buffer:
        yield encode_chunk(buffer)


def _nodes(growth: TreeGrower, tree_id: int, thresholds: np.ndarray) -> Iterator[tuple]:
    """Yield a tree as ``_NODES_SCHEMA`` rows. Impurities are unknown (NaN) and affect no output."""
    trees = growth.trees
    levels = growth.sides[tree_id * trees.depth : (tree_id + 1) * trees.depth]
    counts, sums = (
        np.append(stat[0].sum(), np.concatenate(stat)) for stat in zip(*levels)
    )
    means = trees.unit * sums / np.maximum(counts, 1)
    # In Spark ML, the first tree predicts the label and later trees predict twice the residual.
    values = (2 * means if tree_id else trees.mean_label + means).tolist()
    counts = counts.tolist()
    n_splits, queue = 2**trees.depth - 1, [0]
    for node_id, node in enumerate(queue):
        count = counts[node]
        value = values[node]
        left = 2 * node + 1
        right = 2 * node + 2
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if node < n_splits and counts[right]:
            feature_idx = int(trees.split_inputs[tree_id * n_splits + node])
            threshold = float(
                thresholds[feature_idx, trees.split_bins[tree_id * n_splits + node]]
            )
            gain = (
                counts[left]
                * counts[right]
                * ((values[left] - values[right]) / count) ** 2
            )
            split_fields = (
                gain,
                len(queue),
                len(queue) + 1,
                (feature_idx, [threshold], -1),
            )
            queue += [left, right]
        impurity_stats = [float(count), count * value, math.nan]
        yield tree_id, (node_id, value, math.nan, impurity_stats, count, *split_fields)


def _to_spark_model(
    spark: SparkSession, growth: TreeGrower, thresholds: np.ndarray
) -> GBTRegressionModel:
    """Convert to a Spark ML model via a scratch directory, as Spark only imports saved trees."""
    trees = growth.trees

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        params = {"impurity": "variance", "maxDepth": trees.depth}
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
        }
        stage = {
            "uid": class_name,
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | stage | extra_fields)

    tree_metadata = build_metadata("DecisionTreeRegressionModel")
    tree_ids = range(trees.n_trees)
    nodes = [
        node for tree_id in tree_ids for node in _nodes(growth, tree_id, thresholds)
    ]
    weights = [
        (tree_id, tree_metadata, trees.rate / 2 if tree_id else 1.0)
        for tree_id in tree_ids
    ]
    model_dir = get_scratch_dir(spark).fresh("trees")
    try:
        for name, rows, schema in (
            ("data", nodes, _NODES_SCHEMA),
            ("treesMetadata", weights, "treeID int, metadata string, weights double"),
        ):
            spark.createDataFrame(rows, schema).write.parquet(f"{model_dir}/{name}")
        metadata = build_metadata(
            "GBTRegressionModel", numFeatures=trees.n_inputs, numTrees=trees.n_trees
        )
        (model_dir / "metadata" / "part-00000").create_text(metadata)
        return GBTRegressionModel.load(model_dir.path)
    finally:
        model_dir.remove()


def fit_pooled(
    train_df: DataFrame,
    n_rows: int,
    label_range: Sequence[float],
    scaler: StandardScalerModel,
    settings: BoostingParams,
    row_id: Sequence[str],
    inputs: Sequence[str],
) -> GBTRegressionModel:
    """Fit boosted trees to ``label`` on all rows. The model expects ``inputs`` scaled by ``scaler``.

    Sampling uses a hash of ``row_id`` and all sums are integers, so the splits and leaves
    are deterministic regardless of partitioning or row order.
    """
    spark = train_df.sparkSession
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    min_label, max_label = label_range
    if not np.isfinite([min_label, max_label, *mean]).all():
        raise ValueError("the inputs and labels of train rows must be finite")
    ship_library(spark)
    hash_bucket = F.pmod(
        F.xxhash64(*row_id, *inputs, F.lit(settings.seed)), F.lit(n_rows)
    )
    sample = _to_matrix(
        train_df.filter(hash_bucket < BINNING_ROWS).select(*inputs).toArrow()
    )
    edges = np.array([_bin_edges(column, settings.bins) for column in sample])
    unit = (max_label - min_label) / min(_QUANTIZATION_SCALE, 2**60 // n_rows) or 1.0
    params = (settings.max_depth, settings.learning_rate)
    empty = np.empty((3, 0), np.int64)
    growth = TreeGrower(
        _PooledTrees(*params, min_label, unit, edges.ravel(), *empty, len(inputs))
    )
    binned_df = train_df.select(*inputs, "label").mapInArrow(
        partial(_bin, growth.trees), "name string, binned binary, targets binary"
    )
    grow_models(binned_df, {"": growth}, n_rows, settings.trees, _TREES_PER_COPY)
    scale = 1 / np.where(std > 0, std, 1)
    return _to_spark_model(spark, growth, (edges - mean[:, None]) * scale[:, None])
