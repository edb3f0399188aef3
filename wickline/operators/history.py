"""Deduplicate and query candle history, which may hold several versions per symbol and timestamp."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, batch_statistics, latest_candle
from wickline.functions.numbers import all_of
from wickline.functions.times import bucket_start
from wickline.operators.series import SLICE, Series
from wickline.storage.workspace import materialize


def latest_versions(
    candles: DataFrame,
    n_partitions: int | None = None,
    max_slice_rows: int | None = None,
) -> DataFrame:
    """Deduplicate candles by symbol and timestamp, keeping the highest ``seq``.

    The output consists of time-ordered, single-symbol slices, so a downstream aggregation by time
    bucket reduces rows before its shuffle. If ``n_partitions`` is set, the output has that many
    partitions and keeps the ``SLICE`` column that identifies each symbol's slices. Set
    ``max_slice_rows`` to use smaller slices than the default.
    """
    series = replace(Series.cut(candles, most_rows=max_slice_rows), tasks=n_partitions)
    df = series.with_neighbours(candles, {"_next_ts": F.lead("ts")})
    latest_df = df.filter(~F.col("ts").eqNullSafe(F.col("_next_ts"))).drop("_next_ts")
    return latest_df if n_partitions else latest_df.drop(SLICE)


def compact_versions(candles: DataFrame) -> DataFrame:
    """Deduplicate like ``latest_versions`` and add each candle's version count."""
    return candles.groupBy("symbol", "ts").agg(
        F.max("seq").alias("seq"),
        *[F.max_by(name, "seq").alias(name) for name in OHLCV_COLUMNS],
        F.count("*").alias("n_versions"),
    )


def latest_candles(
    candles: DataFrame, limit: int, tie_breaker: str = "seq"
) -> DataFrame:
    """Return each symbol's latest ``limit`` candles, ranked by ``recency`` (1 is the newest).

    Spark applies the limit in every task before the shuffle, so skewed symbols are not a problem.
    """
    newest_first = Window.partitionBy("symbol").orderBy(
        F.desc("ts"), F.desc(tie_breaker)
    )
    ranked_df = candles.withColumn("recency", F.row_number().over(newest_first))
    return ranked_df.filter(F.col("recency") <= limit)


def filter_latest_hours(candles: DataFrame, n_hours: int) -> DataFrame:
    """Keep the candles in each symbol's latest ``n_hours`` non-empty hours.

    These include its latest ``n_hours`` timestamps and are found without sorting the full history.
    """
    hours = candles.select("symbol", bucket_start("ts", "1h").alias("ts")).distinct()
    cutoffs = (
        latest_candles(hours, n_hours, "ts")
        .groupBy("symbol")
        .agg(F.min("ts").alias("_since"))
    )
    joined_df = candles.join(materialize(cutoffs), "symbol")
    return joined_df.filter(F.col("ts") >= F.col("_since")).drop("_since")


def symbol_statistics(candles: DataFrame) -> DataFrame:
    """Return each symbol's batch statistics with the timestamp and close of its latest candle."""
    return candles.groupBy("symbol").agg(
        *batch_statistics(),
        F.max("ts").alias("latest_ts"),
        F.max_by("close", F.struct("ts", "seq")).alias("latest_close"),
    )


def merge_changes(stored_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the latest message per symbol and time with its upsert ``action`` on ``stored_df``."""
    incoming_df = messages.groupBy("symbol", "ts").agg(
        latest_candle("arrived_at", "message_id")
    )
    existing_df = stored_df.select(
        "symbol", "ts", F.struct(*OHLCV_COLUMNS).alias("stored")
    )
    new, old = F.col("latest"), F.col("stored")
    action = (
        F.when(old.isNull(), "inserted")
        .when(all_of(new[name] == old[name] for name in OHLCV_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return incoming_df.join(existing_df, ["symbol", "ts"], "left").select(
        "symbol",
        "ts",
        *[new[name].alias(name) for name in OHLCV_COLUMNS],
        action.alias("action"),
    )
