"""Jobs that forecast with a trained model, for API requests and for the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.candles import STATISTIC_COLUMNS
from wickline.functions.signals import FORECAST_COLUMNS
from wickline.models import horizons
from wickline.models.answers import answer_requests
from wickline.models.forecaster import Forecaster
from wickline.operators.features import indicators_from_lookback, latest_with_lookback
from wickline.operators.history import symbol_statistics
from wickline.plans.trained import (
    load_or_train_history_model,
    history_model_and_rows,
    get_serving_model,
)
from wickline.settings import BoostingParams
from wickline.sources.requests import PREDICT, PREDICT_SINGLE, decode_requests
from wickline.sources.results import build_forecast_responses
from wickline.sources.tables import read_text_table, read_usable_candles
from wickline.storage.files import Location
from wickline.storage.table import Table, json_table
from wickline.storage.workspace import resolve_output_dir


def _write_replies(
    model: Forecaster, requests: DataFrame, folder: Location
) -> DataFrame:
    forecasts = Table(folder / "forecasts").replace(answer_requests(model, requests))
    json_table(folder / "replies").replace(build_forecast_responses(forecasts))
    return forecasts


def request_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Forecast for requests containing a list of candles. Writes ``forecasts`` and ``replies``."""
    model = get_serving_model(spark, data_dir, model_dir, settings)
    requests = decode_requests(
        read_text_table(spark, data_dir, "api_requests"), PREDICT
    )
    return _write_replies(model, requests, resolve_output_dir(spark, output_dir))


def single_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Forecast for single-candle requests. Writes ``forecasts`` and ``replies``."""
    model = get_serving_model(spark, data_dir, model_dir, settings)
    requests = decode_requests(
        read_text_table(spark, data_dir, "api_requests"), PREDICT_SINGLE
    )
    forecasts = _write_replies(model, requests, resolve_output_dir(spark, output_dir))
    return forecasts.select("request_id", "status", "symbol", *FORECAST_COLUMNS)


def forecast_response(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Build client responses for both forecast request types, with rounded values and a message."""
    model = get_serving_model(spark, data_dir, model_dir, settings)
    requests = decode_requests(
        read_text_table(spark, data_dir, "api_requests"), PREDICT, PREDICT_SINGLE
    )
    return build_forecast_responses(answer_requests(model, requests))


def symbol_forecasts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Return each symbol's statistics, with a predicted close and signal from its latest candles."""
    model = load_or_train_history_model(spark, data_dir, model_dir, settings)
    candles = read_usable_candles(spark, data_dir)
    latest = latest_with_lookback(candles).withColumns(indicators_from_lookback())
    forecasts = model.forecast(latest).select("symbol", *FORECAST_COLUMNS)
    joined = symbol_statistics(candles).join(forecasts, "symbol")
    return joined.select("symbol", *STATISTIC_COLUMNS, "latest_ts", *FORECAST_COLUMNS)


def multi_step_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    steps: int = 10,
) -> DataFrame:
    """Recursively forecast ``steps`` candles ahead for each symbol."""
    model = load_or_train_history_model(spark, data_dir, model_dir, settings)
    return horizons.forecast_recursively(
        model, read_usable_candles(spark, data_dir), steps
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    percent: int = 90,
) -> DataFrame:
    """Add prediction intervals to later test forecasts, calibrated per symbol on earlier errors."""
    with history_model_and_rows(spark, data_dir, model_dir, settings) as (model, test):
        return horizons.with_prediction_intervals(model, test, percent)
