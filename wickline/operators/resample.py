"""Aggregate trades into candles and resample candles to coarser intervals."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.candles import PRICE_COLUMNS
from wickline.functions.numbers import all_of, is_finite, integer_divide
from wickline.functions.times import INTERVALS, bucket_start, micros_between, add_micros
from wickline.operators.history import latest_versions
from wickline.operators.series import SLICE

# Target number of candles per task. A task holds all its buckets in memory, several per candle,
# so partitions are sized by row count instead of Spark's default of compressed input size.
TASK_CANDLES = 131_072

# Slices are hash partitioned, so keep them small. With task-sized slices, collisions would make
# the largest partition several times the target size.
_SLICES_PER_TASK = 16

_BUCKET_KEY = ("symbol", "interval_code", "bucket_start")


def _ohlcv_aggregates(
    order: str = "ts", count_expr: Column | None = None
) -> list[Column]:
    return [
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
        (F.count("*") if count_expr is None else count_expr).alias("n_candles"),
    ]


def resample(candles: DataFrame, interval: str) -> DataFrame:
    """Aggregate the latest valid candle versions to one candle per symbol and non-empty bucket."""
    bucket = bucket_start("ts", interval).alias("bucket_start")
    return latest_versions(candles).groupBy("symbol", bucket).agg(*_ohlcv_aggregates())


def in_buckets(candles: DataFrame, intervals: Iterable[str]) -> DataFrame:
    """Explode each candle into one row per interval with ``interval_code`` and ``bucket_start``."""
    buckets = [
        F.struct(
            F.lit(code).alias("interval_code"),
            bucket_start("ts", code).alias("bucket_start"),
        )
        for code in intervals
    ]
    return candles.select("*", F.inline(F.array(*buckets)))


def count_resample_tasks(candles: DataFrame) -> int:
    """Return the number of tasks needed to resample in bounded memory. Triggers a count action."""
    default_parallelism = candles.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, math.ceil(candles.count() / TASK_CANDLES))


def slice_evenly(candles: DataFrame, tasks: int) -> DataFrame:
    """Return the latest candle versions in slices small enough to balance across tasks."""
    return latest_versions(candles, tasks, math.ceil(TASK_CANDLES / _SLICES_PER_TASK))


def merge_buckets(bucketed: DataFrame, tasks: int) -> DataFrame:
    """Aggregate sliced ``in_buckets`` output to one candle per symbol, interval and bucket.

    Each slice is pre-aggregated, so only one row per slice and bucket is shuffled.
    """
    partial_aggs = (
        bucketed.groupBy(*_BUCKET_KEY, SLICE)
        .agg(*_ohlcv_aggregates())
        .repartition(tasks, *_BUCKET_KEY)
    )
    return partial_aggs.groupBy(*_BUCKET_KEY).agg(
        *_ohlcv_aggregates(SLICE, F.sum("n_candles"))
    )


def resample_all(candles: DataFrame, intervals: Iterable[str] = INTERVALS) -> DataFrame:
    """Resample candles to several intervals at once. See ``resample``."""
    tasks = count_resample_tasks(candles)
    return merge_buckets(in_buckets(slice_evenly(candles, tasks), intervals), tasks)


def fill_gaps(buckets: DataFrame, interval: str, max_gap: int) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap`` buckets with flat candles at the previous close.

    Window partitions hold one row per bucket, so their size is bounded even for skewed symbols.
    """
    interval_us = INTERVALS[interval]
    next_start = F.lead("bucket_start").over(
        Window.partitionBy("symbol").orderBy("bucket_start")
    )
    num_missing = (
        integer_divide(micros_between("bucket_start", next_start), interval_us) - 1
    )
    num_to_fill = F.when(F.col("empty") <= max_gap, F.col("empty")).otherwise(0)
    exploded = buckets.withColumn("empty", num_missing).withColumn(
        "step", F.explode(F.sequence(F.lit(0), num_to_fill))
    )
    is_filled = F.col("step") > 0
    return exploded.select(
        "symbol",
        add_micros("bucket_start", F.col("step") * interval_us).alias("ts"),
        *[
            F.when(is_filled, F.col("close")).otherwise(F.col(name)).alias(name)
            for name in PRICE_COLUMNS
        ],
        F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Return distinct trades with a symbol, a timestamp and finite, positive price and quantity."""
    has_keys = F.col("symbol").isNotNull() & F.col("traded_at").isNotNull()
    has_valid_amounts = all_of(
        is_finite(name) & (F.col(name) > 0) for name in ("price", "quantity")
    )
    valid_trades = ticks.filter(has_keys & has_valid_amounts)
    return valid_trades.select(
        "trade_id", "symbol", "traded_at", "price", "quantity"
    ).distinct()


def trade_totals(trades: DataFrame, interval: str) -> DataFrame:
    """Pre-aggregate trades per symbol and bucket for incremental ``merge_trade_totals`` calls."""
    trade = F.struct("traded_at", "trade_id", "price")
    return merge_trade_totals(
        trades.select(
            "symbol",
            bucket_start("traded_at", interval).alias("ts"),
            trade.alias("first_trade"),
            trade.alias("last_trade"),
            F.col("price").alias("high"),
            F.col("price").alias("low"),
            (F.col("price") * F.col("quantity")).alias("volume"),
            F.lit(1).alias("n_trades"),
        )
    )


def merge_trade_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates per symbol and bucket. They must cover disjoint sets of trades."""
    return totals.groupBy("ts", "symbol").agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("n_trades").alias("n_trades"),
    )


def trade_candles(totals: DataFrame) -> DataFrame:
    """Convert trade totals to candles, with volume in the quote currency."""
    return totals.select(
        "symbol",
        "ts",
        F.col("first_trade.price").alias("open"),
        "high",
        "low",
        F.col("last_trade.price").alias("close"),
        "volume",
        "n_trades",
    )
