"""Decode ingest and forecast service requests, which contain one JSON candle or a list of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS
from wickline.functions.json_text import json_string, with_parsed_json
from wickline.functions.numbers import all_of, has_decimal_notation
from wickline.session import evaluate_once

# Service routes and the body field that holds each route's candle list (None for a single candle).
ADD = "/ohlcv/add"
BATCH = "/ohlcv/batch"
PREDICT = "/predict"
PREDICT_SINGLE = "/predict/single"
LIST_FIELDS = {ADD: None, BATCH: "data", PREDICT: "ohlcv_data", PREDICT_SINGLE: None}

CANDLE_FIELDS = ("timestamp_text", "symbol", *OHLCV_COLUMNS)

# Parse text fields as variants so their JSON type can be checked. Numbers may arrive as strings.
_ELEMENT_SCHEMA = (
    "struct<timestamp: variant, symbol: variant, "
    "open: string, high: string, low: string, close: string, volume: string>"
)


def _parse_elements(body: Column, route: str) -> Column:
    if LIST_FIELDS[route]:
        return F.try_variant_get(
            body, f"$.{LIST_FIELDS[route]}", f"array<{_ELEMENT_SCHEMA}>"
        )
    return F.array_compact(F.array(F.try_variant_get(body, "$", _ELEMENT_SCHEMA)))


def _cast_element(element: Column) -> Column:
    candle = F.struct(
        json_string(element["timestamp"]).alias("timestamp_text"),
        json_string(element["symbol"]).alias("symbol"),
        *[element[name].try_cast("double").alias(name) for name in OHLCV_COLUMNS],
    )
    return F.when(
        has_decimal_notation(
            (element[name] for name in OHLCV_COLUMNS), allow_non_finite=True
        ),
        candle,
    )


def _null_if_incomplete(candle: Column) -> Column:
    return F.when(all_of(candle[name].isNotNull() for name in CANDLE_FIELDS), candle)


def decode_requests(requests_df: DataFrame, *routes: str) -> DataFrame:
    """Filter requests to the given routes and add ``candles`` and ``well_formed`` columns.

    ``candles`` has one ``CANDLE_FIELDS`` struct per element, or null where an element violates the
    candle schema. A request is ``well_formed`` if it has the structure its route expects and no
    invalid elements. Only malformed requests keep their ``body``. Arrays are not exploded, so
    validation needs no shuffle.
    """
    route, candles = F.col("route"), F.col("candles")
    parsed_df = with_parsed_json(
        requests_df.filter(route.isin(*routes)), "document", "body", "variant"
    )
    elements = F.coalesce(
        *[F.when(route == r, _parse_elements(F.col("document"), r)) for r in routes]
    )
    decoded_df = evaluate_once(
        parsed_df,
        candles=F.transform(F.transform(elements, _cast_element), _null_if_incomplete),
    )
    expects_list = route.isin([r for r, field in LIST_FIELDS.items() if field])
    has_expected_shape = candles.isNotNull() & (expects_list | (F.size(candles) == 1))
    well_formed = has_expected_shape & F.forall(
        candles, lambda candle: candle.isNotNull()
    )
    validated_df = decoded_df.withColumn("well_formed", well_formed).drop("document")
    return validated_df.withColumn("body", F.when(~F.col("well_formed"), F.col("body")))


def explode_candles(decoded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``candles`` element, with its index and its own ``well_formed`` flag."""
    exploded_df = decoded_df.select("*", F.posexplode("candles").alias("idx", "candle"))
    well_formed = F.col("candle").isNotNull().alias("well_formed")
    return exploded_df.select(
        "request_id", "idx", "route", well_formed, "candle.*", *passthrough_cols
    )
