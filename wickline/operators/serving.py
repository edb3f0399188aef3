"""Serve the collector's fetch requests from stored history instead of the exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS
from wickline.functions.times import INTERVALS, bucket_start, add_micros
from wickline.operators.asof import MATCH, last_until
from wickline.operators.resample import (
    count_resample_tasks,
    slice_evenly,
    in_buckets,
    merge_buckets,
)
from wickline.storage.workspace import materialize

_SERIES_KEY = ["symbol", "interval_code"]


def _resample_requested(candles: DataFrame, requested_series: DataFrame) -> DataFrame:
    """Resample only the requested symbols and intervals, and number their buckets.

    Window partitions hold one row per bucket, so their size is bounded even for skewed symbols.
    """
    requested_candles = candles.join(requested_series, "symbol", "left_semi")
    tasks = count_resample_tasks(requested_candles)
    bucketed = in_buckets(slice_evenly(requested_candles, tasks), INTERVALS)
    buckets = merge_buckets(
        bucketed.join(requested_series, _SERIES_KEY, "left_semi"), tasks
    )
    window = Window.partitionBy(*_SERIES_KEY).orderBy("bucket_start")
    return buckets.repartition(tasks, *_SERIES_KEY).withColumn(
        "bucket_no", F.row_number().over(window)
    )


def serve_pairs(pairs: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the latest ``candle_limit`` closed candles as of ``started_at`` for each pair.

    An as-of join finds the number of the last closed bucket. The preceding buckets are then
    fetched with an equi-join, which avoids generating rows that would be discarded.
    """
    current_bucket_start = F.coalesce(
        *[
            F.when(F.col("interval_code") == code, bucket_start("started_at", code))
            for code in INTERVALS
        ]
    )
    requests = materialize(
        pairs.select(
            "run_id",
            "pair_idx",
            F.col("display_symbol").alias("symbol"),
            "interval_code",
            "candle_limit",
            add_micros(current_bucket_start, -1).alias("until"),
        )
    )
    requested_series = materialize(requests.select(*_SERIES_KEY).distinct())
    buckets = materialize(_resample_requested(candles, requested_series))
    matched = last_until(
        requests, buckets, _SERIES_KEY, "until", F.struct("bucket_start", "bucket_no")
    )
    last_bucket_no = F.col(MATCH)["bucket_no"]
    first_bucket_no = F.greatest(last_bucket_no - F.col("candle_limit") + 1, F.lit(1))
    return (
        matched.withColumn(
            "bucket_no", F.explode(F.sequence(first_bucket_no, last_bucket_no))
        )
        .join(buckets, [*_SERIES_KEY, "bucket_no"])
        .select("run_id", "pair_idx", "bucket_start", *_SERIES_KEY, *OHLCV_COLUMNS)
    )
