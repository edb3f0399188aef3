"""Multi-step forecasts, prediction intervals and percentage return forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.indicators import AVERAGE_ROWS
from wickline.functions.numbers import clip, integer_divide
from wickline.functions.signals import change_pct, trading_signal
from wickline.models.forecaster import Forecaster
from wickline.operators.features import (
    TEST,
    TRAIN,
    in_split,
    indicators_from_lookback,
    latest_with_lookback,
    train_count,
)
from wickline.operators.series import LENGTH, POSITION, Series
from wickline.settings import BoostingParams
from wickline.storage.workspace import materialize

# Returns are clipped to this percentage so that bad ticks don't dominate the squared error.
MAX_RETURN_PCT = 5.0

# Source columns for the returns model's features.
RETURN_SOURCES = (
    "close",
    "price_change_pct",
    *(f"ma_{period}" for period in AVERAGE_ROWS),
)


def forecast_recursively(
    model: Forecaster, candles: DataFrame, horizon: int = 10
) -> DataFrame:
    """Forecast ``horizon`` steps per symbol, feeding each prediction back as a synthetic candle.

    Each symbol is one row holding its lookback window, so all steps run in a single stage.
    """
    close = F.col("close")
    predicted = F.col("predicted_price")
    indicators = indicators_from_lookback()
    next_candle = {
        "open": close,
        "high": F.greatest(close, predicted),
        "low": F.least(close, predicted),
        "close": predicted,
        "closes": F.array_prepend("closes", close),
        "volumes": F.array_prepend("volumes", F.col("volume")),
    }
    df = latest_with_lookback(candles).withColumn("current_price", close)
    for _ in range(horizon):
        scored_df = model.predict(df.withColumns(indicators))
        df = scored_df.withColumns(next_candle).select(*df.columns)
    predictions = F.reverse(F.slice(F.array_prepend("closes", close), 1, horizon))
    return df.select(
        "*", F.posexplode(predictions).alias("place", "predicted_price")
    ).select(
        "symbol",
        (F.col("place") + 1).alias("step"),
        F.col("ts").alias("last_ts"),
        "current_price",
        "predicted_price",
        change_pct("current_price", "predicted_price").alias("change_pct"),
    )


def with_prediction_intervals(
    model: Forecaster, df: DataFrame, coverage_pct: int = 90
) -> DataFrame:
    """Calibrate intervals on the first half of each symbol's test rows and apply them to the rest.

    The half-width is an exact order statistic of the absolute errors, which are ranked in slices.
    """
    n_train = train_count(F.col(LENGTH))
    is_calibration = F.col(POSITION) - n_train < integer_divide(
        F.col(LENGTH) - n_train, 2
    )
    phase = F.when(is_calibration, "calibrate").otherwise("evaluate").alias("phase")
    scored_df = materialize(
        model.predict(df.filter(in_split(TEST))).select(
            "seq", "symbol", phase, "label", "predicted_price"
        )
    )
    predicted = F.col("predicted_price")
    errors_df = scored_df.filter(F.col("phase") == "calibrate").select(
        "symbol", "seq", F.abs(predicted - F.col("label")).alias("width")
    )
    ranked_df = Series.cut(errors_df, order=("width", "seq")).numbered(errors_df)
    at_percentile = F.col(POSITION) == integer_divide(
        F.col(LENGTH) * coverage_pct - 1, 100
    )
    widths_df = materialize(ranked_df.filter(at_percentile).select("symbol", "width"))
    half_width = F.when(F.col("phase") == "evaluate", F.col("width"))
    return scored_df.join(widths_df, "symbol", "left").select(
        *scored_df.columns,
        (predicted - half_width).alias("lower_price"),
        (predicted + half_width).alias("upper_price"),
        F.col("label")
        .between(predicted - half_width, predicted + half_width)
        .alias("covered"),
    )


def _relative_features() -> dict[str, Column]:
    """Build clipped percent-change features, comparable across symbols and price levels."""
    changes = {"move": F.col("price_change_pct")} | {
        f"above_ma_{period}": -change_pct("close", f"ma_{period}")
        for period in AVERAGE_ROWS
    }
    return {name: clip(change, MAX_RETURN_PCT) for name, change in changes.items()}


def with_return_target(df: DataFrame) -> DataFrame:
    """Keep labelled rows with a positive close; add the clipped next return as ``target_pct``."""
    target = clip(change_pct("close", "label"), MAX_RETURN_PCT)
    return df.filter(F.col("close") > 0).withColumn("target_pct", target)


def fit_returns(df: DataFrame, settings: BoostingParams) -> Forecaster:
    """Fit a model that predicts ``target_pct`` on the training split."""
    features = _relative_features()
    train_df = df.filter(in_split(TRAIN)).withColumns(
        {**features, "label": F.col("target_pct")}
    )
    return Forecaster.fit(train_df, settings, inputs=list(features))


def forecast_returns(model: Forecaster, df: DataFrame) -> DataFrame:
    """Add ``FORECAST_COLUMNS`` using a model from ``fit_returns``."""
    change = F.col("expected_change_pct")
    return model.predict(
        df.withColumns(_relative_features()), "expected_change_pct"
    ).withColumns(
        {
            "current_price": F.col("close"),
            "predicted_price": F.col("close") * (1 + change / 100),
            "trading_signal": trading_signal(change),
        }
    )
