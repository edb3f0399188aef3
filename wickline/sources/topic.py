"""Kafka-backed and file-backed implementations of the candle topic.

Both accept rows with a ``message_key`` and a ``payload``, and both expose a stream with the
``topic_messages`` schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.operators.series import SLICE, Series
from wickline.sources.messages import encode_stored_candles
from wickline.sources.tables import SCHEMAS
from wickline.storage.files import Location
from wickline.storage.table import Commit, CommitLog
from wickline.storage.workspace import materialize

DEFAULT_TOPIC = "ohlcv"
FOLDER_PARTITIONS = 3

# Lineage columns linking a posted candle to its request. FolderTopic passes them to consumers.
ORIGIN_COLUMNS = {"request_id": "bigint", "idx": "int"}

# A record ID packs the offset into the high bits and the partition or writer task into these low bits.
_PARTITION_BITS = 16
_TASK_BITS = 22

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a task.
_ROW_BITS = 33


class Topic(Protocol):
    def publish(self, messages_df: DataFrame, label: str | None = None) -> DataFrame:
        """Publish messages and return them. Where supported, ``label`` is an idempotency key."""

    def backfill(self, candles_df: DataFrame) -> DataFrame:
        """Publish stored candles ordered by ``ts`` and ``seq`` per symbol; return the messages."""

    def stream(self, subscriber: Location | None = None) -> DataFrame:
        """Stream all records, or those since the job at ``subscriber`` first subscribed."""

    def read(self) -> DataFrame:
        """Read all published records as a batch."""


class Inbox:
    """A landing directory for a file stream. Each batch is added atomically by a single rename."""

    def __init__(self, root: Location):
        self.root = root
        self._delivered = root / "delivered"

    def holds(self, batch_name: str) -> bool:
        return (self._delivered / batch_name).exists()

    def deliver(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Write a batch, unless one with the same name already exists."""
        staging_dir = self.root.fresh("rows")
        if not self.holds(batch_name or staging_dir.name):
            df.write.parquet(staging_dir.path)
            self.take(staging_dir, batch_name or staging_dir.name)

    def take(self, source_dir: Location, batch_name: str) -> None:
        """Move a directory of Parquet files into the inbox."""
        source_dir.move_to(self._delivered / batch_name)

    def read(self, batch_name: str = "") -> DataFrame:
        """Read the named batch, or all batches by default."""
        path = (self._delivered / batch_name).path
        return self.root.spark.read.parquet(
            path, recursiveFileLookup=True, mergeSchema=not batch_name
        )

    def stream(self, schema: StructType | str) -> DataFrame:
        self._delivered.make_folder()
        reader = self.root.spark.readStream.schema(schema)
        return reader.parquet(self._delivered.path, recursiveFileLookup=True)


class FolderTopic:
    """A topic backed by Parquet files. Extra input columns are stored with the messages.

    ``arrived_at`` defaults to the current time. A commit log reserves each batch's ID range before
    the batch becomes visible, so IDs are unique and increase across batches.
    """

    def __init__(self, root: Location):
        self._inbox = Inbox(root)
        self._log = CommitLog(root)

    def _next_id(self) -> int:
        return self._log.facts().get("next_id", 0)

    def _deliver(
        self, messages_df: DataFrame, id_offset: Column, batch_name: str | None
    ) -> DataFrame:
        version = len(self._log)
        first_id = self._next_id()
        staging_dir = self._inbox.root.fresh("rows")
        batch_name = batch_name or staging_dir.name
        if not self._inbox.holds(batch_name):
            has_arrival_time = "arrived_at" in messages_df.columns
            metadata_cols = {
                "message_id": first_id + id_offset,
                "partition_no": F.pmod(F.hash("message_key"), F.lit(FOLDER_PARTITIONS)),
                "arrived_at": (
                    F.col("arrived_at") if has_arrival_time else F.current_timestamp()
                ),
            }
            messages_df.withColumns(metadata_cols).write.parquet(staging_dir.path)
            ids_df = staging_dir.spark.read.schema("message_id bigint").parquet(
                staging_dir.path
            )
            next_id = ids_df.agg(F.max("message_id") + 1).first()[0] or first_id
            self._log.add(
                Commit(batch_name, replaces=False, facts={"next_id": next_id}), version
            )
            self._inbox.take(staging_dir, batch_name)
        return self._inbox.read(batch_name)

    def publish(self, messages_df: DataFrame, label: str | None = None) -> DataFrame:
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        id_offset = F.shiftleft(row_index, _TASK_BITS) + F.spark_partition_id()
        return self._deliver(
            messages_df, id_offset, label and sha256(label.encode()).hexdigest()
        )

    def backfill(self, candles_df: DataFrame) -> DataFrame:
        """Publish stored candles. The messages share an arrival time, so IDs define their order."""
        ordered_df = encode_stored_candles(candles_df.orderBy("symbol", "ts", "seq"))
        return self._deliver(ordered_df, F.monotonically_increasing_id(), None)

    def stream(self, subscriber: Location | None = None) -> DataFrame:
        origin_fields = (
            f"{name} {data_type}" for name, data_type in ORIGIN_COLUMNS.items()
        )
        records_df = self._inbox.stream(
            ", ".join([SCHEMAS["topic_messages"], *origin_fields])
        )
        if subscriber is None:
            return records_df
        start_id_file = subscriber / "first_message_id"
        if not start_id_file.exists():
            start_id_file.create_text(str(self._next_id()))
        return records_df.filter(F.col("message_id") >= int(start_id_file.read_text()))

    def read(self) -> DataFrame:
        return self._inbox.read()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_messages`` schema."""
    return records_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's Kafka connector, ``spark-sql-kafka-0-10``.

    Delivery is at least once: a retried task resends its messages. ``options`` are passed to the
    connector, for example ``kafka.acks``, ``maxOffsetsPerTrigger`` or ``minPartitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._name = name
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, messages_df: DataFrame, label: str | None = None) -> DataFrame:
        records_df = messages_df.select("message_key", "payload").toDF("key", "value")
        records_df.write.format("kafka").options(
            topic=self._name, **self._options
        ).save()
        return messages_df

    def backfill(self, candles_df: DataFrame) -> DataFrame:
        """Publish long series slice by slice, as per-key ordering needs one producer at a time."""
        sliced_df = materialize(
            Series.cut(candles_df).sliced(candles_df), partition_by=SLICE
        )
        max_slice_id = sliced_df.agg(F.max(SLICE)).first()[0] or 0
        for slice_id in range(max_slice_id + 1):
            batch_df = sliced_df.filter(F.col(SLICE) == slice_id).repartition("symbol")
            self.publish(
                encode_stored_candles(batch_df.sortWithinPartitions("ts", "seq"))
            )
        return encode_stored_candles(sliced_df)

    def stream(self, subscriber: Location | None = None) -> DataFrame:
        starting_offsets = "latest" if subscriber else "earliest"
        options = {
            "subscribe": self._name,
            "startingOffsets": starting_offsets,
            **self._options,
        }
        return from_kafka_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def read(self) -> DataFrame:
        reader = self._spark.read.format("kafka").options(
            subscribe=self._name, **self._options
        )
        null_origin_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in ORIGIN_COLUMNS.items()
        }
        return from_kafka_records(reader.load()).withColumns(null_origin_cols)
