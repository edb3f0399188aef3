"""Jobs that validate posted candles, publish them and consume them from the topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS
from wickline.operators import ingest
from wickline.operators.quality import arrival_lags
from wickline.session import cached, run_concurrently, fingerprint
from wickline.sources.messages import (
    decode_payloads,
    message_candles,
    get_rejected_messages,
)
from wickline.sources.requests import (
    ADD,
    BATCH,
    LIST_FIELDS,
    explode_candles,
    decode_requests,
)
from wickline.sources.tables import read_text_table
from wickline.sources.topic import FolderTopic, Topic
from wickline.storage.files import Location
from wickline.storage.table import Table
from wickline.storage.workspace import resolve_output_dir


def request_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all requests into candles, and flag whether each matches the candle schema."""
    return explode_candles(
        decode_requests(read_text_table(spark, data_dir, "api_requests"), *LIST_FIELDS)
    )


def _publish_new(messages: DataFrame, topic: Topic, publish_log: Table) -> None:
    """Publish the messages that are not yet in the publish log.

    The batch fingerprint keeps a retry idempotent if the job fails before the log is updated.
    """
    dedup_keys = ["request_id", "idx", "digest"]
    new_messages = messages.withColumn("digest", F.xxhash64("payload"))
    if publish_log.exists():
        new_messages = new_messages.join(publish_log.read(), dedup_keys, "left_anti")
    new_keys = new_messages.select(*dedup_keys)
    topic.publish(
        new_messages.select(*messages.columns),
        new_keys.agg(fingerprint(new_keys)).first()[0],
    )
    publish_log.append(new_keys)


def _ingest(
    requests: DataFrame,
    build_reports: Callable[[DataFrame], DataFrame],
    folder: Location,
    topic: Topic | None,
) -> DataFrame:
    topic, publish_log = topic or FolderTopic(folder / "topic"), Table(
        folder / "published"
    )
    with cached(requests):
        run_concurrently(
            folder.spark,
            lambda: _publish_new(
                ingest.accepted_messages(requests), topic, publish_log
            ),
            lambda: Table(folder / "quarantine").replace(
                ingest.find_rejections(requests)
            ),
        )
        return Table(folder / "reports").replace(build_reports(requests))


def ingest_single_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish valid candles from single-candle requests. Writes ``reports`` and ``quarantine``."""
    requests = decode_requests(read_text_table(spark, data_dir, "api_requests"), ADD)
    return _ingest(
        requests, ingest.single_reports, resolve_output_dir(spark, output_dir), topic
    )


def ingest_candle_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish valid candles from batch uploads. Writes ``reports`` and ``quarantine``."""
    requests = decode_requests(read_text_table(spark, data_dir, "api_requests"), BATCH)
    return _ingest(
        requests, ingest.batch_reports, resolve_output_dir(spark, output_dir), topic
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests and candles that ingestion would reject, and why, without publishing."""
    requests = decode_requests(
        read_text_table(spark, data_dir, "api_requests"), ADD, BATCH
    )
    return ingest.find_rejections(requests).drop("payload")


def decode_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the topic's messages into typed candles. Writes ``messages`` and ``quarantine``."""
    folder = resolve_output_dir(spark, output_dir)
    decoded = Table(folder / "messages").replace(
        decode_payloads(read_text_table(spark, data_dir, "topic_messages"))
    )
    Table(folder / "quarantine").replace(get_rejected_messages(decoded))
    return decoded.select("message_id", "ok", "symbol", "ts", *OHLCV_COLUMNS, "reason")


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag quantiles for the topic's candles, to help choose a watermark delay."""
    messages = read_text_table(spark, data_dir, "topic_messages")
    return arrival_lags(message_candles(decode_payloads(messages)))
