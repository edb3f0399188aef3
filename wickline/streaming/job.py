"""Base classes for streaming jobs: directory layout, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.session import cached, run_concurrently, configure, with_defaults
from wickline.sources.messages import (
    decode_payloads,
    message_candles,
    get_rejected_messages,
)
from wickline.storage.files import Location
from wickline.storage.table import Table
from wickline.storage.workspace import runs_locally

DEFAULT_TRIGGER = "10 seconds"


@dataclass(frozen=True)
class QuerySpec:
    """A streaming query. ``handle`` receives each micro-batch and a label stable across retries."""

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, str], object]
    output_mode: str = "append"


def _stream_settings(spark: SparkSession) -> dict[str, object]:
    """Use one shuffle partition per core in local mode, not 200, as state stores never coalesce."""
    if runs_locally(spark):
        return {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    return {}


class StreamJob(ABC):
    """A job that keeps its tables and checkpoints in one directory and resumes from it on restart.

    Handlers use the batch label as an idempotency key, so a retried micro-batch applies only the
    missing writes. They update their state last, so the retry computes the same output.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = configure(folder.spark)

    @abstractmethod
    def flows(self, *streams: DataFrame) -> list[QuerySpec]:
        """Return the job's streaming query definitions."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, *streams: DataFrame, every: str | None = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the queries with ``every`` as the trigger interval, or ``availableNow`` if None."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with with_defaults(self.spark, _stream_settings(self.spark)):
            return [self._start(spec, trigger) for spec in self.flows(*streams)]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available input, then stop."""
        queries = self.start(*streams, every=None)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, spec: QuerySpec, trigger: dict) -> StreamingQuery:
        return (
            spec.rows.writeStream.outputMode(spec.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{spec.name}")
            .foreachBatch(
                lambda df, batch_id: spec.handle(df, f"{spec.name}-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )


class MessageJob(StreamJob):
    """A job that decodes each micro-batch of the topic once and quarantines invalid messages."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.quarantine = Table(folder / "quarantine")

    @abstractmethod
    def process(self, candles: DataFrame, label: str) -> None:
        """Process the valid candles of one micro-batch."""

    def judged(self, records: DataFrame) -> DataFrame:
        """Decode and validate records, setting ``reason`` on those to be quarantined."""
        return decode_payloads(records)

    def flows(self, records: DataFrame) -> list[QuerySpec]:
        return [QuerySpec("messages", self.judged(records), self._handle)]

    def _handle(self, decoded_df: DataFrame, label: str) -> None:
        with cached(decoded_df):
            run_concurrently(
                self.spark,
                lambda: self.quarantine.append(
                    get_rejected_messages(decoded_df), label
                ),
                lambda: self.process(message_candles(decoded_df), label),
            )
