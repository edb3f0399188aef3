"""Test column expressions against hand-calculated values or Python reference results."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.building import timestamp_at, make_candle
from tests.comparing import collect_rows, collect_sorted_values
from wickline.functions.indicators import INDICATORS
from wickline.functions.numbers import round_to_cents
from wickline.functions.signals import change_pct, trading_signal
from wickline.functions.times import bucket_start, format_iso, parse_iso
from wickline.plans import features, history
from wickline.settings import CandleLimits


def evaluate(spark, expression, schema, rows):
    result_df = spark.createDataFrame(rows, schema).select(expression.alias("result"))
    return [row["result"] for row in collect_rows(result_df)]


def test_rounding_matches_python_at_and_near_midpoints(spark):
    rng = random.Random(1)
    bounds = [10**digits for digits in range(1, 18)] * 600
    midpoints = [(rng.randrange(-bound, bound) + 0.5) / 100 for bound in bounds]
    neighbours = [
        math.nextafter(x, direction)
        for x in midpoints
        for direction in (-math.inf, math.inf)
    ]
    values = [
        2.675,
        2.665,
        0.125,
        0.375,
        1.005,
        1e-300,
        1e308,
        math.inf,
        *midpoints,
        *neighbours,
    ]
    rounded = evaluate(spark, round_to_cents("x"), "x double", [(x,) for x in values])
    assert rounded == [round(x, 2) for x in values]


def test_signal_thresholds_are_exclusive(spark):
    cases = {
        (100.0, 101.5): "STRONG BUY",
        (100.0, 101.0): "BUY",
        (1000.0, 1003.0): "HOLD",
        (1000.0, 997.0): "HOLD",
        (100.0, 99.0): "SELL",
        (100.0, 98.5): "STRONG SELL",
        (100.0, math.nan): "HOLD",
        (0.0, 1.0): None,
        (1.0, None): None,
    }
    signal = trading_signal(change_pct("now", "then"))
    assert evaluate(spark, signal, "now double, then double", list(cases)) == list(
        cases.values()
    )


def test_parses_only_valid_iso_timestamps(spark):
    cases = {
        "2024-02-29T10:00:00": datetime(2024, 2, 29, 10),
        "2024-02-29 10:00:00.25Z": datetime(2024, 2, 29, 10, 0, 0, 250_000),
        "2024-03-01T01:00:00+05:30": datetime(2024, 2, 29, 19, 30),
        "2024-03-01T01:00:00.000001-01:00": datetime(2024, 3, 1, 2, 0, 0, 1),
    }
    invalid = [
        "2023-02-29T10:00:00",
        "2024-03-01T24:00:00",
        "2024-03-01T10:00:60",
        "2024-03-01",
    ]
    invalid += [
        "2024-3-1T10:00:00",
        "2024-03-01T10:00",
        "2024-03-01T10:00:00\n",
        "now",
        "",
        None,
    ]
    cases |= dict.fromkeys(
        [*invalid, "2024-03-01T10:00:00.1234567", "0000-01-01T00:00:00"]
    )
    parsed = evaluate(
        spark, parse_iso(F.col("t"), exact=True), "t string", [(t,) for t in cases]
    )
    assert parsed == list(cases.values())


def test_format_iso_includes_fractional_seconds_only_when_nonzero(spark):
    texts = [
        "2024-03-01T10:00:00",
        "2024-03-01T10:00:00.500000",
        "1969-12-31T23:59:59.000001",
    ]
    formatted = format_iso(parse_iso(F.col("t")))
    assert evaluate(spark, formatted, "t string", [(text,) for text in texts]) == texts


@pytest.mark.parametrize(
    ("interval", "time", "start"),
    [
        ("15m", "2024-03-03T23:44:59.999999", datetime(2024, 3, 3, 23, 30)),
        ("4h", "2024-03-03T20:00:00", datetime(2024, 3, 3, 20)),
        ("1d", "1969-12-31T12:00:00", datetime(1969, 12, 31)),
        ("1w", "2024-03-03T23:59:59", datetime(2024, 2, 26)),
        ("1M", "2024-02-29T23:59:59", datetime(2024, 2, 1)),
    ],
)
def test_bucket_starts(spark, interval, time, start):
    bucket = bucket_start(parse_iso(F.col("t")), interval)
    assert evaluate(spark, bucket, "t string", [(time,)]) == [start]


def test_validation_reports_first_failed_rule_and_respects_limits(spark, tables):
    cases = [
        ({"low": 10.0, "high": 10.0, "symbol": ""}, "ok"),
        ({"open": 50.0, "volume": 0.0}, "ok"),
        ({"symbol": None, "high": math.nan}, "missing_field"),
        ({"high": math.nan}, "not_finite"),
        ({"high": 9.99, "volume": -1.0}, "close_out_of_range"),
        ({"open": 50.01, "volume": -1.0}, "price_out_of_bounds"),
        ({"volume": -1.0}, "negative_volume"),
    ]
    data = tables(
        candles=[
            make_candle(n, timestamp_at(), **overrides)
            for n, (overrides, _) in enumerate(cases)
        ]
    )
    validated_df = history.validate_history(
        spark, data, limits=CandleLimits(max_price=50.0)
    )
    assert collect_sorted_values(validated_df, "seq", "verdict") == [
        (n, case[1]) for n, case in enumerate(cases)
    ]


def test_indicators_labels_and_split_match_hand_calculated_values(spark, tables):
    series = [
        (99, 101, 98, 100, 10),
        (100, 103, 99, 102, 20),
        (102, 104, 100, 101, 0),
        (101, 106, 101, 105, 0),
        (105, 107, 103, 104, 30),
        (104, 110, 104, 110, 15),
    ]
    data = tables(
        candles=[
            (9 - n, "A", timestamp_at(n), *row, timestamp_at())
            for n, row in enumerate(series)
        ]
    )
    rows = collect_rows(features.training_set(spark, data).orderBy("ts"))
    expected = [
        (0, 0, 100, 100, 100, 0, 3, 1, 10, 0),
        (2, 2, 101, 101, 101, 1.414214, 4, 2, 15, 100),
        (-1, -0.980392, 101, 101, 101, 1, 4, 1, 10, -100),
        (4, 3.960396, 102, 102, 102, 2.160247, 5, 4, 7.5, 0),
        (-1, -0.952381, 102.4, 102.4, 102.4, 2.073644, 4, 1, 12, 0),
    ]
    for row, indicators in zip(rows, expected, strict=True):
        assert [row[name] for name in INDICATORS] == pytest.approx(indicators, abs=1e-6)
    assert [row["label"] for row in rows] == [102, 101, 105, 104, 110]
    assert [row["split"] for row in rows] == ["train"] * 4 + ["test"]


def test_constant_prices_after_spike_have_no_floating_point_drift(spark, tables):
    closes = [1e9] + [0.1] * 25
    data = tables(
        candles=[
            make_candle(n, timestamp_at(n), close) for n, close in enumerate(closes)
        ]
    )
    last_row_df = features.technical_features(spark, data).filter("seq = 25")
    assert collect_sorted_values(last_row_df, "volatility", "ma_5", "ma_20") == [
        (0.0, 0.1, 0.1)
    ]
