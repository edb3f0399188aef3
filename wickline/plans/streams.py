"""Streaming jobs that replay the archived tables to completion.

An archive is replayed in arrival order, in at least ``batches`` micro-batches (more for large
archives). To run a job on a live source instead, call ``start`` on its class in
``wickline.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.candles import STATISTIC_COLUMNS
from wickline.functions.signals import FORECAST_COLUMNS
from wickline.operators.ingest import accepted_messages, with_next_document
from wickline.plans.trained import load_or_train_forecaster
from wickline.settings import BoostingParams, CsvFormat
from wickline.sources.messages import decode_unvalidated
from wickline.sources.requests import ADD, BATCH, decode_requests
from wickline.sources.results import (
    parse_documents,
    read_results_folder,
    get_valid_documents,
)
from wickline.sources.tables import read_table, read_text_table
from wickline.sources.topic import ORIGIN_COLUMNS, FolderTopic, Topic
from wickline.storage.files import Location
from wickline.storage.table import Table
from wickline.storage.workspace import materialize, resolve_output_dir
from wickline.streaming import candles, indicators, outcomes, service, windows
from wickline.streaming.job import DEFAULT_TRIGGER, StreamJob
from wickline.streaming.replay import ReplayFeed, assign_batch_number, replay


def _topic_feed(job: StreamJob, data_dir: str, batches: int) -> ReplayFeed:
    records = read_table(job.spark, data_dir, "topic_messages")
    return ReplayFeed(
        records, F.unix_micros("arrived_at"), job.folder / "topic_feed", batches
    )


def _replay_topic(job: StreamJob, data_dir: str, batches: int) -> DataFrame:
    return replay(job, _topic_feed(job, data_dir, batches))


def _request_feed(job: StreamJob, data_dir: str, batches: int) -> ReplayFeed:
    requests = read_table(job.spark, data_dir, "api_requests")
    return ReplayFeed(
        requests, F.unix_micros("received_at"), job.folder / "request_feed", batches
    )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish valid candles from ingest requests as they arrive, and return the topic's messages."""
    folder = resolve_output_dir(spark, output_dir)
    job = service.IngestJob(folder, topic or FolderTopic(folder / "topic"))
    replay(job, _request_feed(job, data_dir, batches))
    return decode_unvalidated(job.topic.read(), *ORIGIN_COLUMNS)


def ingest_forecast_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    csv_path: str | None = None,
    dialect: CsvFormat = CsvFormat(),
    topic: Topic | None = None,
    results_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Run ingestion and forecasting on one topic, and match each upload to the next forecast.

    The forecaster writes one document per ten-second window to ``results_dir``. Each completed
    upload is matched to the first document in the following 30 seconds, even one based on other
    uploads' candles. Writes the matches, with each upload's errors, to ``reports``.
    """
    model, _ = load_or_train_forecaster(
        spark, data_dir, model_dir, settings, csv_path, dialect
    )
    folder = resolve_output_dir(spark, output_dir)
    results = Location(spark, results_dir) if results_dir else folder / "results"
    ingest = service.IngestJob(
        folder / "ingest", topic or FolderTopic(folder / "topic")
    )
    forecaster = windows.BatchForecasts(folder / "forecaster", model, results)
    feed = _request_feed(ingest, data_dir, batches)
    for _ in range(max(1, len(feed))):
        feed.advance()
        ingest.catch_up(feed.stream)
        forecaster.catch_up(ingest.topic.stream())
    documents = get_valid_documents(
        parse_documents(read_results_folder(spark, results.path))
    )
    uploads = ingest.reports.read().filter(F.col("status") == "completed")
    fields = ["written_at", *STATISTIC_COLUMNS, "symbol", *FORECAST_COLUMNS]
    reports = with_next_document(uploads, documents.select(*fields))
    return (
        Table(folder / "reports")
        .replace(reports)
        .drop("status", "errors", "received_at")
    )


def stream_batch_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Aggregate messages per symbol in ten-second arrival-time windows."""
    job = windows.BatchStatistics(resolve_output_dir(spark, output_dir))
    return _replay_topic(job, data_dir, batches)


def stream_window_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Aggregate messages per symbol in hourly event-time windows, with a two-hour watermark."""
    job = windows.HourlyStatistics(resolve_output_dir(spark, output_dir))
    return _replay_topic(job, data_dir, batches)


def stream_sliding_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain per-symbol statistics over 24-hour windows that slide by one hour."""
    job = windows.SlidingStatistics(resolve_output_dir(spark, output_dir))
    return _replay_topic(job, data_dir, batches)


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Sessionize each symbol's messages with a two-hour inactivity gap."""
    return _replay_topic(
        windows.FeedSessions(resolve_output_dir(spark, output_dir)), data_dir, batches
    )


def stream_latest_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain a table of each symbol's latest candle."""
    return _replay_topic(
        candles.LatestCandles(resolve_output_dir(spark, output_dir)), data_dir, batches
    )


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Deduplicate candles, no matter how often or how late duplicates arrive."""
    job = candles.CandleDeduplicator(resolve_output_dir(spark, output_dir))
    return _replay_topic(job, data_dir, batches)


def stream_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Compute rolling indicators for each message, or flag it as late."""
    job = indicators.LiveIndicators(resolve_output_dir(spark, output_dir))
    return _replay_topic(job, data_dir, batches)


def stream_tick_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Build five-minute candles from trades replayed in ``reported_at`` order."""
    folder = resolve_output_dir(spark, output_dir)
    ticks = read_table(spark, data_dir, "ticks")
    feed = ReplayFeed(
        ticks, F.unix_micros("reported_at"), folder / "tick_feed", batches
    )
    return replay(candles.TradeCandles(folder), feed)


def stream_forecast_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Evaluate each result document against the topic's first candle in the following hour."""
    job = outcomes.LiveOutcomes(resolve_output_dir(spark, output_dir))
    files = read_table(spark, data_dir, "result_files")
    file_feed = ReplayFeed(files, F.col("file_id"), job.folder / "file_feed", batches)
    return replay(job, file_feed, _topic_feed(job, data_dir, batches))


def stream_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    batches: int = 2,
) -> DataFrame:
    """Forecast per ten-second arrival-time window, and write a result document for each."""
    model, _ = load_or_train_forecaster(spark, data_dir, model_dir, settings)
    job = windows.BatchForecasts(resolve_output_dir(spark, output_dir), model)
    return _replay_topic(job, data_dir, batches)


def stream_window_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    batches: int = 2,
) -> DataFrame:
    """Forecast per symbol and hourly event-time window, and write a result document for each."""
    model, _ = load_or_train_forecaster(spark, data_dir, model_dir, settings)
    job = windows.HourlyForecasts(resolve_output_dir(spark, output_dir), model)
    return _replay_topic(job, data_dir, batches)


def stream_indicator_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    batches: int = 3,
) -> DataFrame:
    """Forecast for each new candle using the same rolling features as in training."""
    model, _ = load_or_train_forecaster(spark, data_dir, model_dir, settings)
    job = indicators.IndicatorForecasts(resolve_output_dir(spark, output_dir), model)
    return _replay_topic(job, data_dir, batches)


def live_broker_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    topic: Topic | None = None,
    every: str = DEFAULT_TRIGGER,
    batches: int = 3,
) -> DataFrame:
    """Start the live forecaster at the latest offset, then publish the ingest requests' candles.

    Candles are published in request order, one batch per trigger. If no ``topic`` is given, a
    file-backed topic is used instead of a broker.
    """
    model, _ = load_or_train_forecaster(spark, data_dir, model_dir, settings)
    job = service.TriggerForecasts(resolve_output_dir(spark, output_dir), model)
    topic = topic or FolderTopic(job.folder / "topic")
    requests = read_text_table(spark, data_dir, "api_requests")
    batch_number = assign_batch_number(
        requests, requests.count(), F.unix_micros("received_at"), batches
    )
    decoded = decode_requests(requests.withColumn("batch", batch_number), ADD, BATCH)
    messages = materialize(accepted_messages(decoded, "batch"), partition_by="batch")
    (consumer,) = job.start(topic.stream(subscriber=job.folder), every=every)
    try:
        # The consumer must resolve its starting offset before anything is published.
        consumer.processAllAvailable()
        for (batch,) in sorted(messages.select("batch").distinct().collect()) or [(0,)]:
            topic.publish(
                messages.filter(F.col("batch") == batch), f"{job.folder}/{batch}"
            )
            consumer.processAllAvailable()
    finally:
        consumer.stop()
    return job.result()


def serve_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    topic: Topic,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    csv_path: str | None = None,
    dialect: CsvFormat = CsvFormat(),
    every: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Load or train the model, then forecast from a live topic until the job is stopped."""
    model, _ = load_or_train_forecaster(
        spark, data_dir, model_dir, settings, csv_path, dialect
    )
    job = service.TriggerForecasts(resolve_output_dir(spark, output_dir), model)
    (consumer,) = job.start(topic.stream(subscriber=job.folder), every=every)
    consumer.awaitTermination()
    return job.result()
