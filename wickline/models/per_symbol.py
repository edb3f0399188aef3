"""Per-symbol next-close models, fitted together from mergeable histograms.

Each symbol's training rows are split into parts of bounded size. For each tree level, every part
is aggregated by node, feature and bin, Spark merges the histograms by symbol, and each model grows
one level. A symbol with a single part needs no merge, so it is trained entirely within one task.
Both paths use the same steps and arithmetic, so they produce identical models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions.indicators import FEATURES
from wickline.functions.numbers import integer_divide
from wickline.models.growth import TreeGrower, grow_models
from wickline.models.histogram_trees import MAX_PART_ROWS, SCHEMA, TreeEnsemble
from wickline.operators.features import TRAIN, in_split
from wickline.operators.series import POSITION
from wickline.settings import BoostingParams
from wickline.storage.files import Location
from wickline.storage.table import Table
from wickline.storage.workspace import materialize, ship_library

PART_ROWS = 250_000

# Bin edges come from at most this many evenly spaced rows per symbol. Training uses all rows.
BINNING_ROWS = 65_536

# Maximum number of trees that tasks apply on the fly before the cached residuals are refreshed.
_TREES_PER_COPY = 10

# Maximum number of symbols whose in-progress trees and level histograms are held on the driver.
_SYMBOL_BATCH_SIZE = 128

_FEATURE_COLUMNS = list(FEATURES)
_MODELS_SCHEMA = f"symbol string, {SCHEMA}"
_PARTS_SCHEMA = "symbol string, binned binary, residuals binary"


def _model_row(symbol: str, trees: TreeEnsemble) -> pd.DataFrame:
    return pd.DataFrame([{"symbol": symbol, **vars(trees)}])


def _start(rows: DataFrame, settings: BoostingParams) -> DataFrame:
    def init_model(sample: pd.DataFrame) -> pd.DataFrame:
        first = sample.iloc[0]
        stats = int(first.n_rows), first.mean_label, first.spread
        return _model_row(
            first.symbol,
            TreeEnsemble.start(sample[_FEATURE_COLUMNS].to_numpy(), *stats, settings),
        )

    return rows.groupBy("symbol").applyInPandas(init_model, _MODELS_SCHEMA)


def _bin(rows: pd.DataFrame, trees: TreeEnsemble) -> pd.DataFrame:
    binned = trees.binned(rows[_FEATURE_COLUMNS].to_numpy())
    targets = trees.targets(rows.label.to_numpy())
    return pd.DataFrame([(rows.symbol.iloc[0], binned.tobytes(), targets.tobytes())])


def _fit_local(
    n_trees: int,
    symbol: str,
    trees: TreeEnsemble,
    binned: np.ndarray,
    residuals: np.ndarray,
) -> pd.DataFrame:
    for tree_idx in range(n_trees):
        for _ in range(trees.depth):
            trees.grow(*trees.histogram(binned, residuals))
        residuals = residuals - trees.outputs(binned, tree_idx)
    return _model_row(symbol, trees)


def _repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    Spark would otherwise size partitions by bytes, but the cost here is in the tree computation.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism), *keys
    )


def _apply_with_model(
    rows: DataFrame,
    models: DataFrame,
    func: Callable[..., pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each (symbol, part) group and its model, skipping symbols without one."""

    def apply_to_group(part: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if model.empty
            else func(part, TreeEnsemble.of_row(model.iloc[0]))
        )

    keys = "symbol", "part"
    part_models = rows.select(*keys).distinct().join(models, "symbol")
    left, right = (
        _repartition_by_keys(df, *keys).groupBy(*keys)
        for df in (rows, part_models.toDF(*part_models.columns))
    )
    return left.cogroup(right).applyInPandas(apply_to_group, schema)


def _map_parts(
    parts: DataFrame, func: Callable[..., pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``func`` to the symbol, model, bins and targets of each part joined to its model."""

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (row for batch in batches for row in batch.to_dict("records")):
            trees = TreeEnsemble.of_row(part)
            binned = np.frombuffer(part["binned"], trees.bin_type).reshape(
                len(FEATURES), -1
            )
            residuals = np.frombuffer(part["residuals"], np.int64)
            yield func(part["symbol"], trees, binned, residuals)

    return parts.mapInPandas(map_batches, schema)


def _fit_distributed(
    parts: DataFrame, models: DataFrame, n_trees: int
) -> Iterator[DataFrame]:
    """Train ``models``, which must include ``n_rows``, in batches. Other symbols are ignored."""
    spark = parts.sparkSession
    pending_models = models.toLocalIterator()
    while rows := list(islice(pending_models, _SYMBOL_BATCH_SIZE)):
        growers = {row.symbol: TreeGrower(TreeEnsemble.of_row(row)) for row in rows}
        batch_parts = parts.where(F.col("symbol").isin(*growers))
        grow_models(
            batch_parts,
            growers,
            sum(row.n_rows for row in rows),
            n_trees,
            _TREES_PER_COPY,
        )
        fitted_rows = [
            (
                symbol,
                *[np.asarray(value).tolist() for value in vars(grower.trees).values()],
            )
            for symbol, grower in growers.items()
        ]
        yield materialize(spark.createDataFrame(fitted_rows, _MODELS_SCHEMA))


class SymbolModels:
    """Per-symbol tree ensembles, stored in a table with one row per symbol.

    ``part_rows`` limits how many rows of one symbol a task holds. It never affects the models.
    """

    def __init__(self, root: Location, part_rows: int = PART_ROWS):
        ship_library(root.spark)
        self.table = Table(root / "symbols")
        self._part_rows = min(part_rows, MAX_PART_ROWS)

    def _in_parts(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", integer_divide(F.col(POSITION), self._part_rows))

    def fit(self, rows: DataFrame, settings: BoostingParams = BoostingParams()) -> None:
        """Fit and save one model per symbol. The training rows are scanned three times."""
        train_df = self._in_parts(rows.where(in_split(TRAIN)))
        stats_df = materialize(
            train_df.groupBy("symbol").agg(
                F.count("*").alias("n_rows"),
                F.avg("label").alias("mean_label"),
                (F.max("label") - F.min("label")).alias("spread"),
            )
        )
        stride = F.ceil(F.col("n_rows") / BINNING_ROWS)
        sample_df = train_df.join(stats_df, "symbol").where(
            F.col(POSITION) % stride == 0
        )
        models = materialize(_start(sample_df, settings))
        parts = materialize(_apply_with_model(train_df, models, _bin, _PARTS_SCHEMA))

        multi_part_df = stats_df.where(F.col("n_rows") > self._part_rows)
        single_part_df = _repartition_by_keys(
            parts.join(multi_part_df, "symbol", "anti").join(models, "symbol"), "symbol"
        )
        fitted_df = _map_parts(
            single_part_df, partial(_fit_local, settings.trees), _MODELS_SCHEMA
        )
        multi_part_models = models.join(
            multi_part_df.select("symbol", "n_rows"), "symbol"
        )
        for batch_df in _fit_distributed(parts, multi_part_models, settings.trees):
            fitted_df = fitted_df.union(batch_df)
        self.table.replace(fitted_df)

    def load(self, symbol: str) -> TreeEnsemble:
        """Load the model for ``symbol``, raising ``KeyError`` if there is none."""
        row = self.table.read().where(F.col("symbol") == symbol).first()
        if row is None:
            raise KeyError(symbol)
        return TreeEnsemble.of_row(row)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_price`` and ``mean_label``, dropping rows whose symbol has no model."""

        def score(part: pd.DataFrame, trees: TreeEnsemble) -> pd.DataFrame:
            predicted = trees.predict(part[_FEATURE_COLUMNS].to_numpy())
            return part.assign(predicted_price=predicted, mean_label=trees.mean_label)

        parts = self._in_parts(rows)
        output_cols = dict.fromkeys(
            ("predicted_price", "mean_label"), F.lit(None).cast("double")
        )
        schema = parts.withColumns(output_cols).schema
        return _apply_with_model(parts, self.table.read(), score, schema).drop("part")
