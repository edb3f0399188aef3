"""Build and read the forecaster's JSON output: batch result documents and API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.candles import STATISTIC_COLUMNS
from wickline.functions.json_text import json_string, with_parsed_json
from wickline.functions.numbers import round_to_cents
from wickline.functions.times import format_iso, parse_iso
from wickline.session import configure
from wickline.storage.files import Location
from wickline.storage.table import Table, open_table

FILE_PREFIX, FILE_SUFFIX = "batch_", ".json"

# Parse text fields as variants because a string field would coerce any JSON value to text.
DOCUMENT_SCHEMA = """struct<
    batch_id: variant,
    timestamp: string,
    batch_statistics: struct<num_messages: bigint, avg_close: double, avg_volume: double,
                             price_range: double, total_volume: double>,
    prediction: struct<symbol: variant, current_price: double, predicted_price: double,
                       expected_change_pct: double, trading_signal: variant>>"""

_FORECAST_NUMBERS = ("current_price", "predicted_price", "expected_change_pct")


def _round_columns(*names: str) -> list[Column]:
    return [round_to_cents(name).alias(name) for name in names]


def build_result_document(*key_cols: str) -> Column:
    """Build a result document struct from a row's statistics and forecast, with rounded values.

    ``batch_id`` is a hash of ``key_cols``, so it is deterministic across reruns.
    """
    statistics = F.struct("num_messages", *_round_columns(*STATISTIC_COLUMNS[1:]))
    prediction = F.struct(
        "symbol", *_round_columns(*_FORECAST_NUMBERS), "trading_signal"
    )
    return F.struct(
        F.format_string("%016x", F.xxhash64(*key_cols)).alias("batch_id"),
        format_iso(F.current_timestamp()).alias("timestamp"),
        statistics.alias("batch_statistics"),
        prediction.alias("prediction"),
    )


def build_forecast_responses(forecasts_df: DataFrame) -> DataFrame:
    """Build each request's response, rounding prices and percent change but not statistics."""
    status = F.col("status")
    message = (
        F.when(
            status == "success",
            F.format_string("Forecast from %d candle(s)", "num_messages"),
        )
        .when(status == "invalid", F.format_string("Candle %d is invalid", "bad_idx"))
        .when(status == "empty", "The request holds no candles")
        .otherwise("The request breaks the candle schema")
    )
    return forecasts_df.select(
        "request_id",
        "status",
        *_round_columns(*_FORECAST_NUMBERS),
        "trading_signal",
        F.when(status == "success", F.struct(*STATISTIC_COLUMNS)).alias("batch_stats"),
        message.alias("message"),
    )


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``file_text`` with its parsed document fields, values unchanged.

    Files that are not result documents get a rejection ``reason``. Missing or wrongly typed
    fields become null without affecting the rest of the document.
    """
    file_name = F.col("file_name")
    document = F.col("document")
    is_result_file = file_name.startswith(FILE_PREFIX) & file_name.endswith(FILE_SUFFIX)
    parsed_df = with_parsed_json(
        files_df,
        "document",
        F.when(is_result_file, F.col("file_text")),
        DOCUMENT_SCHEMA,
    )
    prediction = document["prediction"]
    reason = F.when(~is_result_file, "other_file_name").when(
        document.isNull(), "not_a_json_object"
    )
    return parsed_df.select(
        *files_df.drop("file_text").columns,
        json_string(document["batch_id"]).alias("batch_id"),
        parse_iso(document["timestamp"]).alias("written_at"),
        "document.batch_statistics.*",
        json_string(prediction["symbol"]).alias("symbol"),
        *[prediction[name].alias(name) for name in _FORECAST_NUMBERS],
        json_string(prediction["trading_signal"]).alias("trading_signal"),
        reason.alias("reason"),
    )


def get_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that contain a result document."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason")


def _as_result_files(files_df: DataFrame, request_id: int, attempt: int) -> DataFrame:
    return files_df.select(
        F.xxhash64(F.lit(request_id), F.lit(attempt), "file_name").alias("file_id"),
        F.lit(request_id).cast("bigint").alias("request_id"),
        F.lit(attempt).alias("attempt"),
        "file_name",
        "file_text",
    )


def read_result_files(
    spark: SparkSession, path: str, request_id: int, attempt: int = 1
) -> DataFrame:
    """Read a directory with one file per document into the ``result_files`` schema."""
    raw_df = configure(spark).read.text(path, wholetext=True)
    files_df = raw_df.select("_metadata.file_name", F.col("value").alias("file_text"))
    return _as_result_files(files_df, request_id, attempt)


def read_written_documents(
    documents_table: Table, request_id: int, attempt: int = 1
) -> DataFrame:
    """Read a forecasting stream's ``documents`` table into the ``result_files`` schema."""
    file_name = F.concat_ws("", F.lit(FILE_PREFIX), "batch_id", F.lit(FILE_SUFFIX))
    file_text = F.when(F.col("batch_id").isNotNull(), F.to_json(F.struct("*")))
    documents_df = documents_table.read().withColumn(
        "timestamp", format_iso(F.try_to_timestamp("timestamp"))
    )
    files_df = documents_df.select(
        file_name.alias("file_name"), file_text.alias("file_text")
    )
    return _as_result_files(files_df, request_id, attempt)


def read_results_folder(
    spark: SparkSession, path: str, request_id: int = 0
) -> DataFrame:
    """Read result documents stored either as a stream's table or as one file per document."""
    table = open_table(Location(configure(spark), path))
    if table.exists():
        return read_written_documents(table, request_id)
    return read_result_files(spark, path, request_id)
