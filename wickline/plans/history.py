"""Jobs that load, validate, compact and export the stored candle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.candles import close_in_range, validation_status
from wickline.operators import history, quality
from wickline.operators.incremental import read_overlapping_rows
from wickline.operators.ingest import CLOSE_OUT_OF_RANGE
from wickline.session import cached, run_concurrently
from wickline.settings import CsvFormat, CandleLimits
from wickline.sources.history_csv import (
    CsvExport,
    parse_history,
    quarantine_invalid_lines,
)
from wickline.sources.messages import decode_payloads, get_rejected_messages
from wickline.sources.tables import read_table, read_text_table, read_usable_candles
from wickline.sources.topic import FolderTopic, Topic
from wickline.storage.table import KeyedTable, Table
from wickline.storage.workspace import resolve_output_dir


def load_history_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    dialect: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read the CSV history, or the files at ``csv_path``. Writes ``lines`` and ``quarantine``."""
    folder = resolve_output_dir(spark, output_dir)
    parsed = Table(folder / "lines").replace(
        parse_history(spark, data_dir, csv_path, dialect)
    )
    return quarantine_invalid_lines(parsed, folder)


def export_history_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dialect: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Export the usable candles to ``csv`` by symbol, and return the exported rows."""
    export = CsvExport(resolve_output_dir(spark, output_dir) / "csv", dialect)
    return export.write(
        read_usable_candles(spark, data_dir).filter(F.col("symbol") != "")
    )


def validate_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: CandleLimits = CandleLimits(),
) -> DataFrame:
    """Validate each stored candle, and write it to ``accepted`` or ``quarantine``."""
    folder = resolve_output_dir(spark, output_dir)
    validated = read_table(spark, data_dir, "candles").withColumn(
        "verdict", validation_status(limits)
    )
    is_valid = F.col("verdict") == "ok"
    run_concurrently(
        spark,
        lambda: Table(folder / "accepted").replace(
            validated.filter(is_valid).drop("verdict")
        ),
        lambda: Table(folder / "quarantine").replace(validated.filter(~is_valid)),
    )
    return validated.select("seq", "symbol", "ts", "verdict")


def compact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the usable candles into ``history``, keeping the last loaded version of each."""
    table = Table(resolve_output_dir(spark, output_dir) / "history")
    return table.replace(history.compact_versions(read_usable_candles(spark, data_dir)))


def merge_topic_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's valid candles into ``history``, seeded from stored candles on first run.

    Only candles that have a message are written. The ``action`` column records the outcome of
    each candle's last merge. Messages that cannot be merged go to ``quarantine``.
    """
    folder = resolve_output_dir(spark, output_dir)
    table = KeyedTable(folder / "history", ["symbol", "ts"], time="ts")
    if not table.exists():
        stored = history.latest_versions(read_usable_candles(spark, data_dir))
        table.replace(stored.drop("seq").withColumn("action", F.lit("kept")))
    decoded = decode_payloads(read_text_table(spark, data_dir, "topic_messages"))
    reason = F.coalesce("reason", F.when(~close_in_range(), CLOSE_OUT_OF_RANGE))
    with cached(decoded.withColumn("reason", reason)) as messages:
        Table(folder / "quarantine").replace(get_rejected_messages(messages))
        valid = messages.filter(F.col("reason").isNull())
        table.upsert(history.merge_changes(read_overlapping_rows(table, valid), valid))
    return table.read()


def replay_history_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish the usable candles in timestamp order per symbol, to backfill a consumer."""
    topic = topic or FolderTopic(resolve_output_dir(spark, output_dir) / "topic")
    published = topic.backfill(read_usable_candles(spark, data_dir))
    return published.select("seq", "message_key", "timestamp_text", "payload")


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the stored candles by type, symbol and day."""
    return quality.count_daily_quality_issues(read_table(spark, data_dir, "candles"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in the history, with the fetches needed to backfill them."""
    return quality.find_gaps(read_usable_candles(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid closes that deviate by more than 25% from the median of the previous five."""
    return quality.find_spikes(read_usable_candles(spark, data_dir))


def distinct_candle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and candles per day, week and month."""
    return quality.distinct_counts(read_table(spark, data_dir, "candles"))
