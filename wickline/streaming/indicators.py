"""Rolling indicators over the topic, computed with the same code used for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.indicators import CLOSE_LOOKBACK, INDICATORS
from wickline.functions.signals import FORECAST_COLUMNS
from wickline.models.forecaster import Forecaster
from wickline.operators.features import indicator_series, with_indicators
from wickline.operators.history import latest_candles
from wickline.operators.series import Series
from wickline.session import cached
from wickline.storage.files import Location
from wickline.storage.table import KeyedTable, Table
from wickline.streaming.job import MessageJob


def _with_late_flag(df: DataFrame) -> DataFrame:
    """Flag a candle as ``late`` if its ``ts`` is at or before the max seen so far for its symbol."""
    series = Series.cut(df, order=("is_new", "arrived_at", "message_id"))
    running_max_df = series.with_earlier(
        series.sliced(df), "newest", F.max, F.col("ts")
    )
    is_late = (F.col("ts") <= F.col("newest")).eqNullSafe(True)
    return running_max_df.select(*df.columns, is_late.alias("late"))


class LiveIndicators(MessageJob):
    """Computes the ten indicators for each message, or flags it as late.

    The ``recent`` table stores each symbol's lookback candles. A micro-batch prepends this history
    for the symbols it contains and upserts only those symbols. Unlike a per-key state function,
    this lets a high-volume symbol be processed by multiple tasks.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.rows = Table(folder / "rows")
        self.recent = KeyedTable(folder / "recent", ["symbol"], private=True)

    def output(self, on_time_df: DataFrame, late_df: DataFrame) -> DataFrame:
        """Build a micro-batch's output from its on-time candles (with indicators) and late ones."""
        combined_df = on_time_df.unionByName(late_df, allowMissingColumns=True)
        return combined_df.select(
            "message_id", "symbol", "ts", "close", "late", *INDICATORS
        )

    def process(self, candles: DataFrame, label: str) -> None:
        df = candles.withColumn("is_new", F.lit(True))
        if self.recent.exists():
            history_df = self.recent.read(keys=candles.select("symbol").distinct())
            df = df.unionByName(history_df.withColumn("is_new", F.lit(False)))
        with cached(_with_late_flag(df)) as flagged_df:
            on_time_df = flagged_df.filter(~F.col("late"))
            features = with_indicators(
                on_time_df, indicator_series(on_time_df, order=("ts",))
            )
            self.rows.append(
                self.output(features.filter("is_new"), flagged_df.filter("late")), label
            )
            lookback_df = latest_candles(on_time_df, CLOSE_LOOKBACK, "message_id")
            self.recent.upsert(lookback_df.select(*candles.columns), label)

    def result(self) -> DataFrame:
        return self.rows.read()


class IndicatorForecasts(LiveIndicators):
    """Generates a forecast for each on-time candle from its actual rolling features."""

    def __init__(self, folder: Location, model: Forecaster):
        super().__init__(folder)
        self.model = model

    def output(self, on_time_df: DataFrame, late_df: DataFrame) -> DataFrame:
        forecasts = self.model.forecast(on_time_df)
        return forecasts.select(
            "message_id", "symbol", "ts", "ma_20", "volatility", *FORECAST_COLUMNS
        )
