"""Data quality and completeness reports for the candle history and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, is_valid_candle
from wickline.functions.numbers import all_of, integer_divide
from wickline.functions.statistics import named_percentiles
from wickline.functions.times import DAY, SECOND, bucket_start, micros_between
from wickline.operators.collector import MAX_CANDLE_LIMIT
from wickline.operators.resample import in_buckets
from wickline.operators.series import SLICE, Series

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _drop_null_keys(candles: DataFrame) -> DataFrame:
    return candles.filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull())


def count_daily_quality_issues(
    candles: DataFrame, late_threshold_us: int = DAY
) -> DataFrame:
    """Count invalid, duplicate, late, zero-volume and conflicting candles per symbol and day."""
    is_valid = F.col("usable")
    valid_values = [F.when(is_valid, F.col(name)) for name in OHLCV_COLUMNS]
    timestamp_stats = (
        _drop_null_keys(candles)
        .withColumn("usable", is_valid_candle())
        .groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~is_valid).alias("unusable"),
            F.count_if(micros_between("ts", "loaded_at") > late_threshold_us).alias(
                "late"
            ),
            F.count_if(is_valid & (F.col("volume") == 0)).alias("zero_volume"),
            all_of(F.min(value) == F.max(value) for value in valid_values).alias(
                "agreed"
            ),
        )
    )
    return timestamp_stats.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.sum("rows").alias("n_rows"),
        F.sum("unusable").alias("n_unusable"),
        F.sum(F.col("rows") - 1).alias("n_repeats"),
        F.sum("late").alias("n_late"),
        F.sum("zero_volume").alias("n_zero_volume"),
        F.count_if(~F.col("agreed")).alias("n_conflicts"),
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Find gaps in each symbol's history, relative to its most frequent candle interval.

    The interval is replicated to each of the symbol's slices to avoid reshuffling the candles.
    """
    timestamps = candles.select("symbol", "ts", "seq")
    series = Series.cut(timestamps)
    time_deltas = (
        series.with_neighbours(timestamps, {"after_ts": F.lag("ts")})
        .withColumn("distance", micros_between("after_ts", "ts"))
        .filter(F.col("distance") > 0)
    )
    expected_intervals = (
        time_deltas.groupBy("symbol", "distance")
        .agg(F.count("*").alias("count"), F.max(SLICE).alias("last_slice"))
        .groupBy("symbol")
        .agg(
            F.min_by("distance", F.struct(-F.col("count"), "distance")).alias(
                "step_us"
            ),
            F.explode(F.sequence(F.lit(0), F.max("last_slice"))).alias(SLICE),
        )
    )
    num_missing = integer_divide(F.col("distance"), F.col("step_us")) - 1
    return (
        time_deltas.join(expected_intervals, series.slice_keys)
        .filter(num_missing > 0)
        .select(
            "symbol",
            "after_ts",
            F.col("ts").alias("before_ts"),
            "step_us",
            num_missing.alias("n_missing"),
            (integer_divide(num_missing - 1, MAX_CANDLE_LIMIT) + 1).alias("n_fetches"),
        )
    )


def find_spikes(
    candles: DataFrame, lookback: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Find closes whose relative deviation from the rolling median exceeds ``tolerance``.

    The median covers the previous ``lookback`` closes. ``lookback`` should be odd, so that the
    median is one of the closes.
    """
    lag_exprs = {
        f"_close_{offset}": F.lag("close", offset) for offset in range(1, lookback + 1)
    }
    lagged = Series.cut(candles, lookback=lookback).with_neighbours(candles, lag_exprs)
    median = F.col("median_close")
    return (
        lagged.filter(F.col(f"_close_{lookback}").isNotNull())
        .withColumn("median_close", F.sort_array(F.array(*lag_exprs))[lookback // 2])
        .filter(F.abs(F.col("close") - median) > tolerance * F.abs(median))
        .select("seq", "symbol", "ts", "close", "median_close")
    )


def distinct_counts(candles: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols and candles per day, week and month.

    Each task pre-aggregates its rows into daily HyperLogLog sketches, which are then merged into
    weekly and monthly counts.
    """
    daily_sketches = (
        _drop_null_keys(candles)
        .groupBy(bucket_start("ts", "1d").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", "ts"), _SKETCH_BITS).alias("candles"),
        )
    )
    periods = in_buckets(
        daily_sketches.withColumnRenamed("day", "ts"), ("1d", "1w", "1M")
    )
    return periods.groupBy(
        "interval_code", F.to_date("bucket_start").alias("period_start")
    ).agg(
        F.sum("rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("n_symbols"),
        F.hll_sketch_estimate(F.hll_union_agg("candles")).alias("n_candles"),
    )


def arrival_lags(messages: DataFrame) -> DataFrame:
    """Compute percentiles of the event-to-arrival lag in seconds, per day and partition."""
    lag_seconds = micros_between("ts", "arrived_at") / SECOND
    return messages.groupBy(F.to_date("arrived_at").alias("day"), "partition_no").agg(
        F.count("*").alias("n_messages"),
        *named_percentiles(lag_seconds, (50, 90, 99)),
        F.max(lag_seconds).alias("max_lag"),
    )
