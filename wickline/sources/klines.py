"""Decode exchange responses: JSON arrays of klines (candles encoded as positional arrays)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, is_ohlcv_finite
from wickline.functions.json_text import json_integer, with_parsed_json
from wickline.functions.numbers import has_decimal_notation
from wickline.session import evaluate_once

# Array index of each kline field. Volume is denominated in the quote currency.
OPEN_TIME_SLOT = 0
NUMBER_SLOTS = {"open": 1, "high": 2, "low": 3, "close": 4, "volume": 7}

HTTP_OK = 200
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def display_symbol(exchange_symbol: Column | str) -> Column:
    """Format ``BTCUSDT`` as ``BTC/USDT``. Not idempotent: every USDT gets a leading slash."""
    return F.replace(exchange_symbol, F.lit("USDT"), F.lit("/USDT"))


def _slots(kline: Column) -> Column:
    open_time = json_integer(
        F.try_variant_get(kline, f"$[{OPEN_TIME_SLOT}]", "variant")
    )
    ohlcv_strings = [
        F.try_variant_get(kline, f"$[{index}]", "string").alias(name)
        for name, index in NUMBER_SLOTS.items()
    ]
    return F.struct(open_time.alias("millis"), *ohlcv_strings)


def _cast_fields(slots: Column) -> Column:
    millis = slots["millis"]
    ts = F.when(millis.between(0, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis))
    return F.struct(
        ts.alias("ts"),
        *[slots[name].try_cast("double").alias(name) for name in OHLCV_COLUMNS],
        has_decimal_notation(slots[name] for name in OHLCV_COLUMNS).alias("decimal"),
    )


def _validate_kline(kline: Column) -> Column:
    reason = (
        F.when(kline["decimal"].isNull(), "missing_slot")
        .when(kline["ts"].isNull(), "bad_open_time")
        .when(~(kline["decimal"] & is_ohlcv_finite(kline)), "bad_number")
    )
    candle = F.when(reason.isNull(), kline.dropFields("decimal"))
    return F.struct(candle.alias("candle"), reason.alias("reason"))


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with its decoded ``klines`` and an ``outcome``.

    Each kline has either a ``candle`` (``ts`` and the OHLCV values) or a rejection ``reason``.
    ``klines`` is null unless the status is 200 and the body is a single complete JSON array.
    """
    status = F.col("http_status")
    klines = F.col("klines")
    parsed_df = with_parsed_json(
        responses_df,
        "items",
        F.when(status == HTTP_OK, F.col("body")),
        "array<variant>",
    )
    decoded_klines = F.transform(
        F.transform(F.transform("items", _slots), _cast_fields), _validate_kline
    )
    outcome = (
        F.when(status.isNull(), "no_reply")
        .when(status != HTTP_OK, "http_error")
        .when(klines.isNull(), "bad_body")
        .when(F.size(klines) == 0, "empty")
        .when(F.array_max(klines["reason"]).isNotNull(), "bad_kline")
        .otherwise("ok")
    )
    return (
        evaluate_once(parsed_df, klines=decoded_klines)
        .withColumn("outcome", outcome)
        .drop("body", "items")
    )


def explode_klines(decoded_df: DataFrame) -> DataFrame:
    """Return one row per kline with the response columns, ``idx``, candle fields and ``reason``."""
    response_cols = decoded_df.drop("klines").columns
    exploded_df = decoded_df.select(
        *response_cols, F.posexplode("klines").alias("idx", "kline")
    )
    return exploded_df.select(*response_cols, "idx", "kline.candle.*", "kline.reason")
