"""Spark ML pipeline that predicts the next close with a scaler and gradient-boosted trees."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS
from wickline.functions.indicators import FEATURES, proxy_indicators
from wickline.functions.signals import FORECAST_COLUMNS, change_pct, trading_signal
from wickline.models.pooled import fit_pooled
from wickline.session import evaluate_once
from wickline.settings import BoostingParams
from wickline.storage.files import Location
from wickline.storage.workspace import checkpoint_root

_RAW = "_raw_inputs"
_SCALED = "_scaled_inputs"
_OUTPUT = "_model_output"

# Above this many training rows, trees are fitted from compact histograms, not by ``GBTRegressor``.
LARGE_FIT_ROWS = 250_000

# Boosting runs one job per tree level, so tasks with fewer rows aren't worth the overhead.
_MIN_TASK_ROWS = 15_000
_DEFAULT_TASKS = 8


class NoTrainingRows(ValueError):
    """Raised when fitting a model on an empty training set."""


def _task_count(n_rows: int) -> int:
    """Return a task count independent of cluster size, as Spark samples split points per task."""
    return min(_DEFAULT_TASKS, math.ceil(n_rows / _MIN_TASK_ROWS))


def _build_regressor(settings: BoostingParams) -> GBTRegressor:
    """Build the regressor, halving the step size because Spark fits trees to twice the residual."""
    return GBTRegressor(
        featuresCol=_SCALED,
        predictionCol=_OUTPUT,
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate / 2,
        maxBins=settings.bins,
        seed=settings.seed,
    )


def _build_moment_matched_rows(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Build three rows with the same feature means and sample standard deviations as ``df``.

    The scaler needs only these statistics, so this avoids assembling a vector for every row.
    Returns ``df`` unchanged if any statistic is not finite.
    """
    columns = [F.coalesce(name, F.lit(math.nan)) for name in inputs]
    moments = [F.array(*map(agg_fn, columns)) for agg_fn in (F.avg, F.stddev_samp)]
    mean, stddev = stats = np.array(df.agg(*moments).first(), float)
    if not np.isfinite(stats).all():
        return df
    values = np.column_stack([mean - stddev, mean, mean + stddev])
    return df.sparkSession.createDataFrame(
        pa.table(list(values), list(inputs))
    ).coalesce(1)


@dataclass(frozen=True)
class Forecaster:
    """A fitted model with its scaler, hyperparameters and training set statistics."""

    stages: PipelineModel
    settings: BoostingParams
    n_train: int
    mean_label: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: BoostingParams = BoostingParams(),
        row_id: Sequence[str] = ("seq",),
        inputs: Sequence[str] = FEATURES,
    ) -> Forecaster:
        """Fit the scaler and trees to ``label`` on all of ``train_df``, scanning it several times.

        Spark picks split points from a seeded sample of each partition. Repartitioning and sorting
        by ``row_id`` makes the model independent of the input's partitioning and row order.
        """
        summary_df = train_df.agg(
            F.count("*"), F.avg("label"), F.min("label"), F.max("label")
        )
        n_train, mean_label, *label_range = summary_df.first()
        if not n_train:
            raise NoTrainingRows("there are no train rows to fit a model on")
        checkpoint_root(train_df.sparkSession)
        assembler = VectorAssembler(
            inputCols=list(inputs), outputCol=_RAW, handleInvalid="keep"
        )
        scaler = StandardScaler(inputCol=_RAW, outputCol=_SCALED, withMean=True)
        if n_train > LARGE_FIT_ROWS:
            scaler_model = scaler.fit(
                assembler.transform(_build_moment_matched_rows(train_df, inputs))
            )
            trees = fit_pooled(
                train_df, n_train, label_range, scaler_model, settings, row_id, inputs
            )
            trees.setFeaturesCol(_SCALED).setPredictionCol(_OUTPUT)
        else:
            partitioned_df = train_df.repartition(_task_count(n_train), *row_id)
            assembled_df = assembler.transform(
                partitioned_df.sortWithinPartitions(*row_id)
            )
            assembled_df = assembled_df.select(_RAW, "label")
            scaler_model = scaler.fit(assembled_df)
            trees = _build_regressor(settings).fit(scaler_model.transform(assembled_df))
        return cls(
            PipelineModel([assembler, scaler_model, trees]),
            settings,
            n_train,
            mean_label,
        )

    @property
    def trees(self) -> GBTRegressionModel:
        return self.stages.stages[-1]

    def scaled(self, df: DataFrame) -> DataFrame:
        """Add the scaled feature vector used by the trees."""
        return PipelineModel(self.stages.stages[:-1]).transform(df)

    def predict(self, df: DataFrame, output_col: str = "predicted_price") -> DataFrame:
        """Add the model's prediction as ``output_col``. Also supports streaming DataFrames."""
        scored_df = evaluate_once(
            self.stages.transform(df), **{output_col: F.col(_OUTPUT)}
        )
        return scored_df.drop(_RAW, _SCALED, _OUTPUT)

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add ``FORECAST_COLUMNS`` to candles with indicators; all null if ``close`` is null."""
        change = change_pct("close", "predicted_price")
        return self.predict(df).withColumns(
            {
                "current_price": F.col("close"),
                "predicted_price": F.when(
                    F.col("close").isNotNull(), F.col("predicted_price")
                ),
                "expected_change_pct": change,
                "trading_signal": trading_signal(change),
            }
        )

    def forecast_alone(self, df: DataFrame, candle: Column) -> DataFrame:
        """Add ``FORECAST_COLUMNS`` computed from one nullable candle struct per row.

        No history is available, so proxies replace the rolling indicators.
        """
        ohlcv_df = df.withColumns({name: candle[name] for name in OHLCV_COLUMNS})
        return self.forecast(ohlcv_df.withColumns(proxy_indicators())).select(
            *df.columns, *FORECAST_COLUMNS
        )

    def write(self, model_dir: Location) -> None:
        """Save the pipeline and its metadata to a new directory."""
        self.stages.save(f"{model_dir}/stages")
        stats = {"n_train": self.n_train, "mean_label": self.mean_label}
        (model_dir / "card.json").create_text(
            json.dumps({**stats, "settings": asdict(self.settings)})
        )

    @classmethod
    def read(cls, model_dir: Location) -> Forecaster:
        meta = json.loads((model_dir / "card.json").read_text())
        stages = PipelineModel.load(f"{model_dir}/stages")
        return cls(
            stages,
            BoostingParams(**meta["settings"]),
            meta["n_train"],
            meta["mean_label"],
        )
