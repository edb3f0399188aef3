"""The two stages of the live service: ingesting requests into the topic and forecasting from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import batch_statistics, latest_candle
from wickline.models.answers import forecast_latest
from wickline.models.forecaster import Forecaster
from wickline.operators.ingest import accepted_messages, batch_reports, find_rejections
from wickline.session import cached, run_concurrently
from wickline.sources.requests import ADD, BATCH, decode_requests
from wickline.sources.results import build_result_document
from wickline.sources.topic import Topic
from wickline.storage.files import Location
from wickline.storage.table import Table, json_table
from wickline.streaming.job import QuerySpec, MessageJob, StreamJob


class IngestJob(StreamJob):
    """Validates incoming ingest requests and publishes their valid candles.

    A message's arrival time is the time its request was received. Counts and errors for each
    upload are written to ``reports``.
    """

    def __init__(self, folder: Location, topic: Topic):
        super().__init__(folder)
        self.topic = topic
        self.quarantine = Table(folder / "quarantine")
        self.reports = Table(folder / "reports")

    def flows(self, requests: DataFrame) -> list[QuerySpec]:
        return [
            QuerySpec("requests", decode_requests(requests, ADD, BATCH), self._handle)
        ]

    def _handle(self, decoded_df: DataFrame, label: str) -> None:
        messages = accepted_messages(decoded_df, "received_at")
        messages = messages.withColumnRenamed("received_at", "arrived_at")
        reports = batch_reports(
            decoded_df.filter(F.col("route") == BATCH), "received_at"
        )
        with cached(decoded_df):
            self.topic.publish(messages, f"{self.folder}/{label}")
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append(find_rejections(decoded_df), label),
                lambda: self.reports.append(reports, label),
            )

    def result(self) -> DataFrame:
        """Return the rejected records. Accepted candles are published to the topic."""
        return self.quarantine.read()


class TriggerForecasts(MessageJob):
    """Generates one forecast per trigger from the latest candle in the micro-batch.

    Message grouping depends on processing time. Use ``BatchForecasts`` for reproducible
    results.
    """

    def __init__(self, folder: Location, model: Forecaster):
        super().__init__(folder)
        self.model = model
        self.forecasts = Table(folder / "forecasts")
        self.documents = json_table(folder / "documents")

    def process(self, candles: DataFrame, label: str) -> None:
        summary = candles.agg(
            F.lit(label).alias("batch"),
            F.min("arrived_at").alias("batch_start"),
            *batch_statistics(),
            latest_candle("ts", "arrived_at", "message_id", also=("symbol",)),
        ).filter(F.col("num_messages") > 0)
        forecast = self.forecasts.append(forecast_latest(self.model, summary), label)
        if not forecast.isEmpty():
            documents = forecast.select(
                build_result_document("batch", "batch_start").alias("document")
            )
            self.documents.append(documents.select("document.*"), label)

    def result(self) -> DataFrame:
        return self.forecasts.read()
