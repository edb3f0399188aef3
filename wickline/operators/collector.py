"""Collector transformations: resolve each run's trading pairs and parse responses into candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, latest_candle
from wickline.functions.times import INTERVALS, format_iso
from wickline.operators.series import preceding_frame
from wickline.sources.klines import decode_responses, display_symbol, explode_klines
from wickline.sources.messages import build_message_struct
from wickline.storage.workspace import materialize

# Default run parameters and the maximum number of candles per fetch.
DEFAULT_TICKER = "BTC"
DEFAULT_INTERVAL = "1h"
DEFAULT_CANDLE_LIMIT = 10
MAX_CANDLE_LIMIT = 1000

KLINE_KEY = ("exchange_symbol", "interval_code", "ts")


def create_single_run(
    spark: SparkSession,
    run_id: int,
    tickers: Sequence[str] = (),
    interval: str | None = None,
    limit: int | None = None,
    direct: bool = False,
) -> DataFrame:
    """Create a one-row DataFrame with the ``fetch_runs`` schema for a run starting now."""
    return spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.current_timestamp().alias("started_at"),
        F.lit(list(tickers)).cast("array<string>").alias("tickers"),
        F.lit(interval).cast("string").alias("interval_code"),
        F.lit(limit).cast("int").alias("candle_limit"),
        F.lit(direct).alias("direct_mode"),
    )


def validate_runs(runs: DataFrame) -> DataFrame:
    """Fill in each run's default interval and limit, and add a validation ``status``."""
    defaults = {"interval_code": DEFAULT_INTERVAL, "candle_limit": DEFAULT_CANDLE_LIMIT}
    status = (
        F.when(~F.col("interval_code").isin(*INTERVALS), "bad_interval")
        .when(~F.col("candle_limit").between(1, MAX_CANDLE_LIMIT), "bad_limit")
        .otherwise("ok")
    )
    return runs.fillna(defaults).withColumn("status", status)


def explode_run_pairs(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode runs to one row per ticker. A ticker that isn't ``listed`` is used as the symbol."""
    tickers = F.when(F.size("tickers") > 0, F.col("tickers")).otherwise(
        F.lit([DEFAULT_TICKER])
    )
    requested_df = (
        runs.select("*", F.posexplode(tickers).alias("pair_idx", "ticker"))
        .filter(F.col("ticker").isNotNull())
        .withColumn("ticker", F.upper("ticker"))
        .drop("tickers")
    )
    symbol_lookup = catalog.select("ticker", "exchange_symbol", "display_symbol")
    return requested_df.join(symbol_lookup, "ticker", "left").withColumns(
        {
            "listed": F.col("exchange_symbol").isNotNull(),
            "exchange_symbol": F.coalesce("exchange_symbol", "ticker"),
            "display_symbol": F.coalesce("display_symbol", display_symbol("ticker")),
        }
    )


def pairs_to_fetch(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the trading pairs for runs that pass validation."""
    return explode_run_pairs(
        validate_runs(runs).filter(F.col("status") == "ok").drop("status"), catalog
    )


def join_latest_replies(pairs: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each pair to its latest response's ``outcome`` and, when ``ok``, its ``candles``."""
    join_keys = ["run_id", "exchange_symbol"]
    latest_df = (
        responses.join(
            materialize(pairs.select("run_id").distinct()), "run_id", "left_semi"
        )
        .groupBy(*join_keys)
        .agg(F.max_by(F.struct("http_status", "body"), "response_id").alias("reply"))
        .select(*join_keys, "reply.*")
    )
    decoded = decode_responses(
        pairs.select(*join_keys, "pair_idx").join(latest_df, join_keys, "left")
    )
    return decoded.select(
        "run_id",
        "pair_idx",
        "exchange_symbol",
        display_symbol("exchange_symbol").alias("symbol"),
        "outcome",
        F.when(F.col("outcome") == "ok", F.col("klines.candle")).alias("candles"),
    )


def latest_klines(decoded: DataFrame, *keys: Column) -> DataFrame:
    """Return the last fetched kline per ``KLINE_KEY`` and ``keys`` from successful responses."""
    klines = explode_klines(decoded.filter(F.col("outcome") == "ok"))
    latest_df = klines.groupBy(*KLINE_KEY, *keys).agg(
        latest_candle("fetched_at", "response_id", "idx")
    )
    fields = [
        f"latest.{name}" for name in (*OHLCV_COLUMNS, "response_id", "fetched_at")
    ]
    return latest_df.select("*", *fields).drop("latest")


def with_candle_offsets(fetched_df: DataFrame) -> DataFrame:
    """Add each pair's starting ``offset`` within its run and the run's total ``n_fetched``.

    Offsets are a running sum of per-pair candle counts, computed before exploding the arrays.
    """
    run_window = Window.partitionBy("run_id")
    count = F.sum(F.array_size("candles"))
    return fetched_df.withColumns(
        {
            "offset": F.coalesce(
                count.over(preceding_frame(run_window.orderBy("pair_idx"))), F.lit(0)
            ),
            "n_fetched": count.over(run_window),
        }
    )


def explode_run_candles(pairs_with_offsets: DataFrame) -> DataFrame:
    """Explode ``with_candle_offsets`` output to one row per candle, with its ``idx`` in the run."""
    exploded_df = pairs_with_offsets.select(
        "*", F.posexplode("candles").alias("place", "candle")
    )
    idx = (F.col("offset") + F.col("place")).cast("int").alias("idx")
    return exploded_df.select(
        "run_id", idx, "pair_idx", "symbol", "candle.*", "n_fetched"
    )


def build_upload_bodies(fetched_df: DataFrame) -> DataFrame:
    """Build the JSON ``body`` of a batch upload for each run that has candles.

    The body size is bounded by the run's parameters: one response per requested ticker.
    """
    messages = F.transform(
        "candles",
        lambda candle: build_message_struct(
            format_iso(candle["ts"]), F.col("symbol"), candle
        ),
    )
    pairs = F.sort_array(
        F.collect_list(F.struct("pair_idx", messages.alias("candles")))
    )
    body = F.to_json(F.struct(F.flatten(pairs["candles"]).alias("data")))
    return (
        fetched_df.filter(F.col("candles").isNotNull())
        .groupBy("run_id")
        .agg(body.alias("body"))
    )


def catalog_coverage(
    catalog: DataFrame, runs: DataFrame, candles: DataFrame
) -> DataFrame:
    """Return the run count, stored candle count and stored time range for each catalog pair."""
    run_counts = (
        explode_run_pairs(runs, catalog)
        .groupBy("exchange_symbol")
        .agg(F.count_distinct("run_id").alias("n_runs"))
    )
    candle_stats = candles.groupBy(F.col("symbol").alias("display_symbol")).agg(
        F.count("*").alias("n_candles"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        catalog.join(run_counts, "exchange_symbol", "left")
        .join(candle_stats, "display_symbol", "left")
        .fillna(0, ["n_runs", "n_candles"])
        .select(
            "ticker",
            "coin_name",
            "display_symbol",
            "n_runs",
            "n_candles",
            "first_ts",
            "last_ts",
        )
    )
