"""Validate decoded ingest requests and build topic messages, rejections and responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import close_in_range
from wickline.functions.times import SECOND, micros_between, add_micros, window_start
from wickline.sources.messages import encode_messages, build_message_struct
from wickline.sources.requests import explode_candles

SCHEMA_ERROR = "schema_error"
CLOSE_OUT_OF_RANGE = "close_out_of_range"

# How long an upload waits for a result document.
MAX_WAIT = 30 * SECOND


def accepted_messages(decoded: DataFrame, *kept: str) -> DataFrame:
    """Build a topic message for each candle with an in-range close in a well-formed request."""
    candles = explode_candles(decoded.filter("well_formed"), *kept)
    return encode_messages(candles.filter(close_in_range()), "request_id", "idx", *kept)


def _candle_rejection(candle: Column, idx: Column) -> Column:
    payload = F.to_json(
        build_message_struct(candle["timestamp_text"], candle["symbol"], candle)
    )
    rejection = F.struct(
        idx.alias("idx"), candle["symbol"].alias("symbol"), payload.alias("payload")
    )
    return F.when(~close_in_range(candle), rejection)


def find_rejections(decoded: DataFrame) -> DataFrame:
    """Return malformed requests and invalid candles (by ``idx``) with payload and ``reason``."""
    well_formed = F.col("well_formed")
    body = F.col("body")
    null = F.lit(None)
    rejected_request = F.struct(
        null.alias("idx"), null.alias("symbol"), body.alias("payload")
    )
    rejected_candles = F.array_compact(F.transform("candles", _candle_rejection))
    return decoded.select(
        "request_id",
        F.inline(
            F.when(well_formed, rejected_candles).otherwise(F.array(rejected_request))
        ),
        F.when(well_formed, CLOSE_OUT_OF_RANGE).otherwise(SCHEMA_ERROR).alias("reason"),
    )


def single_reports(decoded: DataFrame) -> DataFrame:
    """Build the response for each single-candle request."""
    candle = F.get("candles", 0)
    status = (
        F.when(~F.col("well_formed"), SCHEMA_ERROR)
        .when(close_in_range(candle), "success")
        .otherwise("invalid")
    )
    return decoded.select(
        "request_id",
        status.alias("status"),
        candle["symbol"].alias("symbol"),
        candle["timestamp_text"].alias("timestamp_text"),
    )


def _candle_error(candle: Column, idx: Column) -> Column:
    error = F.struct(idx.alias("idx"), candle["symbol"].alias("symbol"))
    return F.when(~close_in_range(candle), error)


def batch_reports(decoded: DataFrame, *kept: str) -> DataFrame:
    """Build each upload's response, with record counts and candle errors if it is well-formed."""
    candles = F.when(F.col("well_formed"), F.col("candles"))
    validated_df = decoded.withColumn(
        "errors", F.array_compact(F.transform(candles, _candle_error))
    )
    total, failed = (
        F.array_size(items).cast("bigint") for items in (candles, "errors")
    )
    return validated_df.select(
        "request_id",
        F.when(F.col("well_formed"), "completed")
        .otherwise(SCHEMA_ERROR)
        .alias("status"),
        total.alias("total_records"),
        (total - failed).alias("successful"),
        failed.alias("failed"),
        F.when(failed > 0, F.col("errors")).alias("errors"),
        *kept,
    )


def with_results(
    reports: DataFrame, documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each completed upload's counts with the ``fields`` of its documents in file order.

    The join runs before ``collect_list`` to avoid building arrays that would be discarded.
    """
    entry = F.struct("file_name", "file_id", F.struct(*fields).alias("result"))
    sorted_results = F.sort_array(F.collect_list("entry"))["result"]
    return (
        reports.filter(F.col("status") == "completed")
        .join(
            documents.select("request_id", entry.alias("entry")), "request_id", "left"
        )
        .groupBy("request_id", "total_records", "successful", "failed")
        .agg(F.when(F.count("entry") > 0, sorted_results).alias("batch_results"))
    )


def with_next_document(reports: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each report to the first document written within ``MAX_WAIT`` after ``received_at``.

    The range join uses ``MAX_WAIT``-sized time buckets, so each report is compared with only one
    minute of documents.
    """
    document = F.struct("written_at", *documents.drop("written_at").columns).alias(
        "document"
    )
    written_bucket = window_start("written_at", MAX_WAIT)
    buckets = F.explode(
        F.array(written_bucket, add_micros(written_bucket, -MAX_WAIT))
    ).alias("span")
    first_documents = (
        reports.withColumn("span", window_start("received_at", MAX_WAIT))
        .join(documents.select(buckets, document), "span")
        .filter(
            micros_between("received_at", "document.written_at").between(1, MAX_WAIT)
        )
        .groupBy("request_id")
        .agg(F.min("document").alias("document"))
    )
    return reports.join(first_documents, "request_id", "left").select(
        *reports.columns, "document.*"
    )
