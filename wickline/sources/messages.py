"""Encode and decode candle topic messages: one seven-field JSON object per candle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, is_ohlcv_finite
from wickline.functions.json_text import json_string, with_parsed_json
from wickline.functions.times import format_iso, parse_iso
from wickline.session import evaluate_once

# Parse the symbol as a variant because a string field would coerce any JSON value to text.
MESSAGE_SCHEMA = (
    "struct<timestamp: string, symbol: variant, "
    "open: double, high: double, low: double, close: double, volume: double>"
)


def build_message_struct(
    timestamp_text: Column, symbol: Column, candle: Column | None = None
) -> Column:
    """Build the message struct, taking OHLCV values from ``candle`` or, by default, the row."""
    ohlcv_cols = (
        OHLCV_COLUMNS
        if candle is None
        else [candle[name].alias(name) for name in OHLCV_COLUMNS]
    )
    return F.struct(
        timestamp_text.alias("timestamp"), symbol.alias("symbol"), *ohlcv_cols
    )


def encode_messages(candles_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize candles, returning ``passthrough_cols``, ``message_key`` and ``payload``.

    The input must have a ``timestamp_text`` column.
    """
    payload = F.to_json(build_message_struct(F.col("timestamp_text"), F.col("symbol")))
    return candles_df.select(
        *passthrough_cols,
        F.col("symbol").alias("message_key"),
        payload.alias("payload"),
    )


def encode_stored_candles(candles_df: DataFrame) -> DataFrame:
    """Encode stored candles as messages, with ``seq`` and ``timestamp_text`` as extra columns."""
    formatted_df = candles_df.withColumn("timestamp_text", format_iso("ts"))
    return encode_messages(formatted_df, "seq", "timestamp_text")


def decode_payloads(records_df: DataFrame) -> DataFrame:
    """Replace the ``payload`` with ``symbol``, ``ts`` and OHLCV columns, and add an ``ok`` flag.

    Invalid messages keep their payload and get a rejection ``reason`` instead.
    """
    message = F.col("message")
    typed_df = evaluate_once(
        with_parsed_json(records_df, "message", "payload", MESSAGE_SCHEMA),
        symbol=json_string(message["symbol"]),
        ts=parse_iso(message["timestamp"], exact=True),
        **{name: message[name] for name in OHLCV_COLUMNS},
    )
    validated_df = evaluate_once(
        typed_df,
        reason=F.when(message.isNull(), "not_a_json_object")
        .when(F.col("symbol").isNull(), "bad_symbol")
        .when(F.col("ts").isNull(), "bad_timestamp")
        .when(~is_ohlcv_finite(), "bad_number"),
    )
    is_valid = F.col("reason").isNull()
    candle_cols = [
        F.when(is_valid, F.col(name)).alias(name)
        for name in ("symbol", "ts", *OHLCV_COLUMNS)
    ]
    decoded_df = validated_df.select(
        *records_df.columns, is_valid.alias("ok"), *candle_cols, "reason"
    )
    return decoded_df.withColumn("payload", F.when(~is_valid, F.col("payload")))


def message_candles(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation, without their payloads."""
    return decoded_df.filter(F.col("reason").isNull()).drop("ok", "reason", "payload")


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that have a rejection ``reason``."""
    return decoded_df.filter(F.col("reason").isNotNull()).drop("ok")


def decode_unvalidated(records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode ``encode_messages`` output without validation, leaving the timestamp as a string."""
    schema = MESSAGE_SCHEMA.replace("variant", "string")
    parsed_df = evaluate_once(records_df, message=F.from_json("payload", schema))
    return parsed_df.select(*passthrough_cols, "message.*").withColumnRenamed(
        "timestamp", "timestamp_text"
    )
