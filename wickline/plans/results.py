"""Jobs that store the forecaster's result documents and evaluate their forecasts.

Documents are read from the ``result_files`` table, or from ``results_dir`` if it is given. That
directory holds either a forecasting stream's ``documents`` output or one file per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import outcomes
from wickline.operators.ingest import batch_reports, with_results
from wickline.sources.requests import BATCH, decode_requests
from wickline.sources.results import (
    parse_documents,
    read_results_folder,
    get_valid_documents,
)
from wickline.sources.tables import read_text_table, read_usable_candles
from wickline.storage.table import KeyedTable, Table
from wickline.storage.workspace import materialize, resolve_output_dir

_SUMMARY_FIELDS = ("batch_id", "symbol", "predicted_price", "trading_signal")


def _read_result_files(
    spark: SparkSession, data_dir: str, results_dir: str | None, request_id: int = 0
) -> DataFrame:
    if results_dir:
        return read_results_folder(spark, results_dir, request_id)
    return read_text_table(spark, data_dir, "result_files")


def _load_documents(
    spark: SparkSession, data_dir: str, results_dir: str | None
) -> DataFrame:
    return get_valid_documents(
        parse_documents(_read_result_files(spark, data_dir, results_dir))
    )


def read_result_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Flatten result files into rows. Writes all to ``files`` and unparsable ones to ``skipped``."""
    folder = resolve_output_dir(spark, output_dir)
    parsed = Table(folder / "files").replace(
        parse_documents(_read_result_files(spark, data_dir, results_dir))
    )
    parse_statuses = parsed.select("file_id", "request_id", "file_name", "reason")
    Table(folder / "skipped").replace(
        parse_statuses.filter(F.col("reason").isNotNull())
    )
    return get_valid_documents(parsed).drop("file_name")


def replace_run_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert result files into ``results`` in attempt order; a rerun replaces its request's rows.

    Unparsable files are stored but never returned, so an attempt with only unparsable files
    still clears the request's earlier results.
    """
    table = KeyedTable(
        resolve_output_dir(spark, output_dir) / "results", ["request_id"]
    )
    columns = [
        "file_id",
        "request_id",
        "attempt",
        "file_name",
        *_SUMMARY_FIELDS,
        "reason",
    ]
    parsed = parse_documents(read_text_table(spark, data_dir, "result_files")).select(
        *columns
    )
    files = materialize(parsed, partition_by="attempt").select(*columns)
    for (attempt,) in sorted(files.select("attempt").distinct().collect()):
        table.upsert(files.filter(F.col("attempt") == attempt))
    return get_valid_documents(table.read() if table.exists() else files)


def attach_batch_results(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    request_id: int = 0,
) -> DataFrame:
    """Join each completed upload's report with the documents from its latest attempt.

    Documents read from ``results_dir`` are attributed to the upload with the given ``request_id``.
    """
    uploads = decode_requests(read_text_table(spark, data_dir, "api_requests"), BATCH)
    files = _read_result_files(spark, data_dir, results_dir, request_id)
    last_attempts = files.groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    documents = get_valid_documents(parse_documents(files)).join(
        last_attempts, ["request_id", "attempt"]
    )
    return with_results(batch_reports(uploads), documents, _SUMMARY_FIELDS)


def forecast_outcomes(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compare each stored forecast with the next candle for its symbol."""
    documents = _load_documents(spark, data_dir, results_dir)
    return outcomes.with_outcomes(documents, read_usable_candles(spark, data_dir))


def signal_hit_rates(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of issued signals against hindsight signals."""
    return outcomes.hit_rates(forecast_outcomes(spark, data_dir, results_dir))


def signal_threshold_sweep(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Evaluate signal thresholds from 0.1% to 2% on the stored forecasts."""
    return outcomes.threshold_sweep(forecast_outcomes(spark, data_dir, results_dir))


def signal_streaks(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the start and end of each streak of identical signals, per symbol."""
    return outcomes.find_signal_streaks(_load_documents(spark, data_dir, results_dir))


def signal_returns(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Backtest the stored signals against buy-and-hold for each symbol."""
    return outcomes.strategy_returns(_load_documents(spark, data_dir, results_dir))
