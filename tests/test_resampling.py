"""Tests that resampling scales its task count with input size to keep per-task memory bounded."""

from pyspark.sql import functions as F

from tests.building import timestamp_at, make_candle
from tests.comparing import assert_same_rows, sql_rows
from wickline.operators import resample, serving
from wickline.operators.series import SLICE_ROWS_SETTING
from wickline.plans import collector, market
from wickline.session import with_defaults


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_served_buckets_are_numbered_across_multiple_tasks(
    spark, odd_data, monkeypatch
):
    captured_buckets = []
    original_last_until = serving.last_until

    def spy_last_until(requests_df, buckets_df, *args):
        captured_buckets.append(buckets_df)
        return original_last_until(requests_df, buckets_df, *args)

    monkeypatch.setattr(serving, "last_until", spy_last_until)
    served_df = collector.serve_fetch_specs(spark, odd_data)
    assert_same_rows(served_df, sql_rows(odd_data, "serve_fetch_specs"))
    (buckets_df,) = captured_buckets
    assert len(buckets_df.inputFiles()) > 1


def test_bucket_count_per_task_is_bounded(spark, tables, tiny_slices, monkeypatch):
    monkeypatch.setattr(resample, "TASK_CANDLES", 25)
    data = tables(
        candles=[
            make_candle(n, timestamp_at(7 * (n % 500)), 10.0 + n % 13)
            for n in range(600)
        ]
    )
    buckets_df = market.resample_candles(spark, data)
    assert_same_rows(buckets_df, sql_rows(data, "resample_candles"))
    assert max_partition_rows(buckets_df) <= 9 * 25


def test_hot_symbol_slices_do_not_cause_partition_skew(spark, tables, monkeypatch):
    max_partition_sizes = []
    original_in_buckets = resample.in_buckets

    def spy_in_buckets(candles, intervals):
        max_partition_sizes.append(max_partition_rows(candles))
        return original_in_buckets(candles, intervals)

    monkeypatch.setattr(resample, "in_buckets", spy_in_buckets)
    monkeypatch.setattr(resample, "TASK_CANDLES", 256)
    data = tables(
        candles=[
            make_candle(n, timestamp_at(n), 10.0 + n % 13) for n in range(40 * 256)
        ]
    )
    with with_defaults(spark, {SLICE_ROWS_SETTING: 256}):
        market.resample_candles(spark, data)
    assert 256 <= max_partition_sizes[0] < 2 * 256
