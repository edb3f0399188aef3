"""Jobs for the collector, which fetches candles from the exchange in runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.candles import (
    OHLCV_COLUMNS,
    batch_statistics,
    close_in_range,
    latest_candle,
)
from wickline.functions.times import format_iso
from wickline.models.answers import answer_runs, forecast_latest
from wickline.models.forecaster import Forecaster
from wickline.operators import collector
from wickline.operators.ingest import CLOSE_OUT_OF_RANGE
from wickline.operators.serving import serve_pairs
from wickline.plans.trained import get_serving_model, load_or_train_forecaster
from wickline.session import run_concurrently, fingerprint
from wickline.settings import BoostingParams
from wickline.sources.exchange import fetch_responses
from wickline.sources.klines import decode_responses, display_symbol, explode_klines
from wickline.sources.messages import decode_payloads, encode_messages, message_candles
from wickline.sources.results import build_result_document
from wickline.sources.tables import (
    read_catalog,
    read_table,
    read_text_table,
    read_usable_candles,
)
from wickline.sources.topic import FolderTopic, Topic
from wickline.storage.files import Location
from wickline.storage.table import KeyedTable, Table
from wickline.storage.workspace import materialize, resolve_output_dir


class InvalidRun(ValueError):
    """The collector was started with an unknown interval or a limit out of range."""


def list_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers in the collector's catalog."""
    return read_catalog(spark, data_dir)


def check_fetch_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to each run's interval and limit, and validate them."""
    runs = collector.validate_runs(read_table(spark, data_dir, "fetch_runs"))
    return runs.select("run_id", "interval_code", "candle_limit", "status")


def resolve_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the exchange and display symbols for each run's tickers."""
    runs = read_table(spark, data_dir, "fetch_runs")
    return collector.explode_run_pairs(runs, list_pairs(spark, data_dir)).select(
        "run_id", "pair_idx", "ticker", "listed", "exchange_symbol", "display_symbol"
    )


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fetch requests for each catalog pair with its stored history."""
    return collector.catalog_coverage(
        list_pairs(spark, data_dir),
        read_table(spark, data_dir, "fetch_runs"),
        read_usable_candles(spark, data_dir),
    )


def serve_fetch_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed candles requested by each valid run from the stored history."""
    runs = read_table(spark, data_dir, "fetch_runs")
    pairs = collector.pairs_to_fetch(runs, list_pairs(spark, data_dir))
    return serve_pairs(pairs, read_usable_candles(spark, data_dir))


def decode_klines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each kline in the exchange responses into a candle.

    Writes all rows to ``klines``, and invalid rows with their rejection reason to ``quarantine``.
    """
    folder = resolve_output_dir(spark, output_dir)
    decoded = explode_klines(
        decode_responses(read_text_table(spark, data_dir, "kline_responses"))
    )
    symbol = display_symbol("exchange_symbol").alias("symbol")
    is_valid = F.isnull("reason").alias("ok")
    klines = Table(folder / "klines").replace(
        decoded.select(
            "response_id", "idx", symbol, is_valid, "ts", *OHLCV_COLUMNS, "reason"
        )
    )
    Table(folder / "quarantine").replace(
        klines.filter(~F.col("ok")).select("response_id", "idx", "symbol", "reason")
    )
    return klines.drop("reason")


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each exchange response is usable, with the failure reason if it is not."""
    return decode_responses(read_text_table(spark, data_dir, "kline_responses")).select(
        "response_id",
        "run_id",
        "exchange_symbol",
        "outcome",
        F.array_size("klines").alias("n_klines"),
        F.array_size(F.array_compact("klines.reason")).alias("n_bad"),
        F.array_min("klines.candle.ts").alias("first_ts"),
        F.array_max("klines.candle.ts").alias("last_ts"),
    )


def upsert_fetched_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid responses into ``candles`` by fetch date; closed candles replace open ones.

    Each daily batch is merged into the files that overlap it in time. The latest fetch of a candle
    takes precedence regardless of load order, so loads are idempotent and can be reordered.
    """
    table = KeyedTable(
        resolve_output_dir(spark, output_dir) / "candles",
        key=collector.KLINE_KEY,
        precedence=("fetched_at", "response_id"),
        time="ts",
    )
    responses = decode_responses(read_text_table(spark, data_dir, "kline_responses"))
    latest = collector.latest_klines(responses, F.to_date("fetched_at").alias("day"))
    daily_klines = materialize(latest, partition_by="day")
    for (day,) in sorted(daily_klines.select("day").distinct().collect()):
        table.upsert(daily_klines.filter(F.col("day") == day).drop("day"))
        table.compact()
    return table.read() if table.exists() else daily_klines.drop("day")


class CollectorPass:
    """A single collector pass over a table of runs and their exchange responses.

    The constructor writes runs with invalid settings to ``refused_runs`` and pairs that returned
    no candles to ``empty_pairs``, each with a reason. The methods send the candles downstream.
    """

    def __init__(
        self,
        runs: DataFrame,
        catalog: DataFrame,
        responses: DataFrame,
        folder: Location,
    ):
        self.folder = folder
        self.runs = collector.validate_runs(runs)
        pairs = collector.pairs_to_fetch(runs, catalog)
        self.fetched, _ = run_concurrently(
            folder.spark,
            lambda: materialize(
                collector.with_candle_offsets(
                    collector.join_latest_replies(pairs, responses)
                )
            ),
            lambda: self._write(
                "refused_runs", self.runs.filter(F.col("status") != "ok")
            ),
        )
        empty_pairs = self.fetched.filter(F.col("outcome") != "ok")
        self._write("empty_pairs", empty_pairs.drop("candles", "offset", "n_fetched"))
        self.candles = collector.explode_run_candles(self.fetched)

    @classmethod
    def of_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        direct: bool | None = None,
    ) -> CollectorPass:
        """Create a pass from the stored runs, optionally filtered by ``direct_mode``."""
        runs = read_table(spark, data_dir, "fetch_runs")
        return cls(
            runs if direct is None else runs.filter(F.col("direct_mode") == direct),
            list_pairs(spark, data_dir),
            read_table(spark, data_dir, "kline_responses"),
            resolve_output_dir(spark, output_dir),
        )

    def upload(self) -> DataFrame:
        """Write each run's request body to ``uploads``, and return the candles."""
        self._write("uploads", collector.build_upload_bodies(self.fetched))
        return self.candles.drop("n_fetched")

    def publish(self, topic: Topic) -> DataFrame:
        """Publish valid candles and return their messages. Invalid candles go to ``quarantine``."""
        valid = self.candles.filter(close_in_range()).withColumn(
            "timestamp_text", format_iso("ts")
        )
        invalid = self.candles.filter(~close_in_range()).drop("n_fetched")
        reason, (batch_fingerprint,) = (
            F.lit(CLOSE_OUT_OF_RANGE),
            valid.agg(fingerprint(valid)).first(),
        )
        messages, _ = run_concurrently(
            self.folder.spark,
            lambda: topic.publish(
                encode_messages(valid, "run_id", "idx"), batch_fingerprint
            ),
            lambda: self._write("quarantine", invalid.withColumn("reason", reason)),
        )
        return messages

    def forecast_directly(self, model: Forecaster) -> DataFrame:
        """Write and return ``forecasts``. Unsuccessful runs go to ``runs_without_forecast``."""
        forecasts = self._write("forecasts", answer_runs(model, self.candles))
        statuses = forecasts.select("run_id", F.col("status").alias("answer"))
        reason = F.coalesce(
            F.nullif("status", F.lit("ok")), "answer", F.lit("no_candles")
        )
        runs = self.runs.join(statuses, "run_id", "left").select(
            "run_id", reason.alias("reason")
        )
        self._write("runs_without_forecast", runs.filter(F.col("reason") != "success"))
        return forecasts

    def forecast_through_topic(
        self, model: Forecaster, topic: Topic | None = None
    ) -> DataFrame:
        """Publish the candles, forecast from the messages, and write and return ``reports``.

        Upserts each run's document into ``results``, setting it to null if the run produced no
        forecast. Runs outside this pass are left unchanged.
        """
        messages = self.publish(topic or FolderTopic(self.folder / "topic"))
        batches = (
            message_candles(decode_payloads(messages))
            .groupBy("run_id")
            .agg(*batch_statistics(), latest_candle("ts", "idx", also=("symbol",)))
        )
        counts = self.candles.groupBy("run_id").agg(
            F.count("*").alias("total_records"),
            F.count_if(close_in_range()).alias("successful"),
            F.count_if(~close_in_range()).alias("failed"),
        )
        forecasts = forecast_latest(model, batches)
        reports = self._write("reports", counts.join(forecasts, "run_id", "left"))
        document = F.when(
            F.col("successful") > 0, F.to_json(build_result_document("run_id"))
        )
        KeyedTable(self.folder / "results", ["run_id"]).upsert(
            self.runs.join(reports, "run_id", "left").select(
                "run_id", document.alias("document")
            )
        )
        return reports

    def _write(self, table_name: str, df: DataFrame) -> DataFrame:
        return Table(self.folder / table_name).replace(df)


def collect_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each valid run's candles from the exchange responses, and write its upload body."""
    return CollectorPass.of_tables(spark, data_dir, output_dir).upload()


def collect_direct_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Forecast for each run in direct mode from its last ten candles, bypassing the topic."""
    model = get_serving_model(spark, data_dir, model_dir, settings)
    return CollectorPass.of_tables(
        spark, data_dir, output_dir, direct=True
    ).forecast_directly(model)


def collect_ingest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    topic: Topic | None = None,
) -> DataFrame:
    """Publish each non-direct run's fetched candles to the topic, and forecast from them."""
    model, _ = load_or_train_forecaster(spark, data_dir, model_dir, settings)
    collector_pass = CollectorPass.of_tables(spark, data_dir, output_dir, direct=False)
    return collector_pass.forecast_through_topic(model, topic)


def collect_pairs(
    spark: SparkSession,
    data_dir: str,
    run_id: int,
    pairs: Sequence[str] = (),
    interval: str | None = None,
    limit: int | None = None,
    direct: bool = False,
    endpoint: str | None = None,
    topic: Topic | None = None,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the collector once for the given pairs, interval and limit.

    Responses are fetched from the exchange's kline ``endpoint`` and appended to ``replies``. With
    no endpoint, the stored responses for ``run_id`` are used. A ``direct`` run forecasts without
    publishing. Other runs publish their candles to ``topic``, if given, then produce a forecast
    if ``model_dir`` is set, or write the upload body otherwise.
    """
    folder = resolve_output_dir(spark, output_dir)
    catalog = list_pairs(spark, data_dir)
    run = collector.create_single_run(spark, run_id, pairs, interval, limit, direct)
    status = collector.validate_runs(run).first().status
    if status != "ok":
        raise InvalidRun(f"{status}: interval {interval!r}, limit {limit!r}")
    model = (
        get_serving_model(spark, data_dir, model_dir, BoostingParams())
        if model_dir or direct
        else None
    )
    if endpoint:
        fetched = fetch_responses(collector.pairs_to_fetch(run, catalog), endpoint)
        responses = Table(folder / "replies").append(fetched)
    else:
        responses = read_table(spark, data_dir, "kline_responses").filter(
            F.col("run_id") == run_id
        )
    collector_pass = CollectorPass(run, catalog, responses, folder)
    if direct:
        return collector_pass.forecast_directly(model)
    if model:
        return collector_pass.forecast_through_topic(model, topic)
    if topic:
        collector_pass.publish(topic)
    return collector_pass.upload()
