"""Single-candle forecasts for requests and for groups of candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import (
    STATISTIC_COLUMNS,
    batch_statistics,
    close_in_range,
    latest_candle,
    array_statistics,
    is_ohlcv_finite,
)
from wickline.models.forecaster import Forecaster
from wickline.operators.ingest import SCHEMA_ERROR

# Number of trailing candles per run included in a direct forecast.
DIRECT_FORECAST_CANDLES = 10


def forecast_latest(model: Forecaster, summaries: DataFrame) -> DataFrame:
    """Replace each summary's ``latest`` candle with its ``symbol`` and forecast columns."""
    with_symbol_df = summaries.withColumn("symbol", F.col("latest.symbol"))
    return model.forecast_alone(with_symbol_df, F.col("latest")).drop("latest")


def _is_valid(candle: Column) -> Column:
    return is_ohlcv_finite(candle) & close_in_range(candle)


def answer_requests(model: Forecaster, requests: DataFrame) -> DataFrame:
    """Validate decoded requests and compute statistics and a forecast for the valid ones.

    One invalid candle rejects the whole request. The forecast uses the last candle in the list,
    regardless of its timestamp.
    """
    valid_flags = F.transform(F.when(F.col("well_formed"), F.col("candles")), _is_valid)
    first_invalid_pos = F.col("first_bad")
    status = (
        F.when(~F.col("well_formed"), SCHEMA_ERROR)
        .when(F.size("candles") == 0, "empty")
        .when(first_invalid_pos > 0, "invalid")
        .otherwise("success")
    )
    validated_df = requests.withColumn(
        "first_bad", F.array_position(valid_flags, False)
    ).select(
        "request_id",
        status.alias("status"),
        F.when(first_invalid_pos > 0, first_invalid_pos - 1)
        .cast("int")
        .alias("bad_idx"),
        F.when(status == "success", F.col("candles")).alias("candles"),
    )
    summaries = validated_df.select(
        "request_id",
        "status",
        "bad_idx",
        *array_statistics(F.col("candles")),
        F.element_at("candles", -1).alias("latest"),
    )
    return forecast_latest(model, summaries)


def answer_runs(model: Forecaster, candles: DataFrame) -> DataFrame:
    """Forecast from the trailing candles fetched by each run, provided they are all valid."""
    trailing_df = candles.filter(
        F.col("idx") >= F.col("n_fetched") - DIRECT_FORECAST_CANDLES
    )
    summaries = trailing_df.groupBy("run_id").agg(
        F.bool_and(close_in_range()).alias("valid"),
        *batch_statistics(),
        latest_candle("idx", also=("symbol",)),
    )
    is_valid = F.col("valid")
    validated_df = summaries.select(
        "run_id",
        F.when(is_valid, "success").otherwise("invalid").alias("status"),
        *[
            F.when(is_valid, F.col(name)).alias(name)
            for name in (*STATISTIC_COLUMNS, "latest")
        ],
    )
    return forecast_latest(model, validated_df)
