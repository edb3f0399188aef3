"""Tests of ties and boundary conditions against hand-computed results."""

import json
from datetime import date, datetime

import pytest

from tests.building import timestamp_at, make_candle, make_result_document, make_message
from tests.comparing import collect_sorted_values
from wickline.plans import collector, features, history, market, results, streams

CATALOG = [("BTC", "BTCUSDT", "BTC/USDT", "Bitcoin")]
OHLCV_COLUMNS = "open", "high", "low", "close", "volume"


def make_series(closes, symbol="A", first_seq=0, minutes=60) -> list[tuple]:
    return [
        make_candle(first_seq + n, timestamp_at(n * minutes), float(c), symbol)
        for n, c in enumerate(closes)
    ]


def forecast(
    file_id: int, written_at, current: float, predicted: float, signal: str
) -> tuple:
    document = json.loads(make_result_document(written_at, current, signal))
    document["prediction"]["predicted_price"] = predicted
    return file_id, 1, 1, "batch_a.json", json.dumps(document)


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_buckets_are_left_closed_and_weeks_begin_on_monday(spark, tables):
    closes = {
        1: (timestamp_at(microseconds=-1), 5.0),
        2: (timestamp_at(), 99.0),
        3: (timestamp_at(), 10.0),
    }
    closes |= {
        4: (timestamp_at(days=4, microseconds=-1), 20.0),
        5: (timestamp_at(days=4), 15.0),
    }
    data_dir = tables(candles=[make_candle(seq, *row) for seq, row in closes.items()])
    resampled_df = market.resample_candles(spark, data_dir).filter(
        "interval_code IN ('1w', '1M')"
    )
    assert collect_sorted_values(
        resampled_df, "interval_code", "bucket_start", *OHLCV_COLUMNS, "n_candles"
    ) == [
        ("1M", datetime(2024, 2, 1), 5, 21, 4, 20, 15, 3),
        ("1M", datetime(2024, 3, 1), 15, 16, 14, 15, 5, 1),
        ("1w", datetime(2024, 2, 19), 5, 6, 4, 5, 5, 1),
        ("1w", datetime(2024, 2, 26), 10, 21, 9, 15, 15, 3),
    ]


def test_fetch_run_includes_buckets_ending_at_or_before_its_start(spark, tables):
    start_times = {
        1: timestamp_at(hours=3),
        2: timestamp_at(hours=3, microseconds=-1),
        3: timestamp_at(59),
    }
    runs = [(n, start, ["btc"], "1h", 2, False) for n, start in start_times.items()]
    data_dir = tables(
        pair_catalog=CATALOG,
        fetch_runs=runs,
        candles=make_series([7, 8, 9, 6], "BTC/USDT"),
    )
    fetched_rows = collect_sorted_values(
        collector.serve_fetch_specs(spark, data_dir), "run_id", "bucket_start", "close"
    )
    assert fetched_rows == [
        (1, timestamp_at(60), 8),
        (1, timestamp_at(120), 9),
        (2, timestamp_at(), 7),
        (2, timestamp_at(60), 8),
    ]
    coverage_df = collector.pair_coverage(spark, data_dir)
    assert collect_sorted_values(coverage_df, "n_runs", "n_candles", "last_ts") == [
        (3, 4, timestamp_at(180))
    ]


def test_ticks_are_deduplicated_and_timestamp_ties_break_by_trade_id(spark, tables):
    trades = [
        (2, timestamp_at(), 4.0),
        (1, timestamp_at(), 3.0),
        (1, timestamp_at(), 3.0),
        (9, timestamp_at(0.5), 0.0),
        (3, timestamp_at(1), 7.0),
    ]
    data_dir = tables(
        ticks=[
            (trade_id, "A", ts, price, 2.0, timestamp_at(9))
            for trade_id, ts, price in trades
        ]
    )
    assert collect_sorted_values(
        market.ticks_to_candles(spark, data_dir), "ts", *OHLCV_COLUMNS, "n_trades"
    ) == [
        (timestamp_at(), 3, 4, 3, 4, 14, 2),
        (timestamp_at(1), 7, 7, 7, 7, 14, 1),
    ]


def test_gap_detection_uses_smaller_step_when_modes_tie(spark, tables):
    minutes = [0, 1, 2, 2, 4, 6, 7.9, 1008.9, 2010.9]
    data_dir = tables(
        candles=[
            make_candle(seq, timestamp_at(minute)) for seq, minute in enumerate(minutes)
        ]
    )
    gaps_df = history.candle_gaps(spark, data_dir)
    assert collect_sorted_values(
        gaps_df, "after_ts", "step_us", "n_missing", "n_fetches"
    ) == [
        (timestamp_at(2), 60_000_000, 1, 1),
        (timestamp_at(4), 60_000_000, 1, 1),
        (timestamp_at(7.9), 60_000_000, 1000, 1),
        (timestamp_at(1008.9), 60_000_000, 1001, 2),
    ]


def test_forward_fills_gaps_of_at_most_24_hours(spark, tables):
    data_dir = tables(
        candles=[make_candle(n, timestamp_at(hours=n), 10.0 + n) for n in (0, 25, 51)]
    )
    assert collect_sorted_values(
        market.fill_hourly_gaps(spark, data_dir), "ts", "high", "volume", "filled"
    ) == [
        (timestamp_at(), 11, 5, False),
        *[(timestamp_at(hours=n), 10, 0, True) for n in range(1, 25)],
        (timestamp_at(hours=25), 36, 5, False),
        (timestamp_at(hours=51), 62, 5, False),
    ]


def test_top_movers_breaks_ties_by_symbol_and_limits_to_ten(spark, tables):
    closes = {"z": 16.0, "a": 12.0, "B": 4.0, "zero": 0.0} | dict.fromkeys(
        "cdefghij", 10.0
    )
    rows = [
        make_candle(n, timestamp_at(), close, s, open=8.0)
        for n, (s, close) in enumerate(closes.items())
    ]
    movers_df = market.top_movers(spark, tables(candles=rows))
    assert collect_sorted_values(movers_df, "place", "symbol", "change_pct") == [
        (1, "z", 100),
        (2, "B", -50),
        (3, "a", 50),
        *[(rank, symbol, 25) for rank, symbol in enumerate("cdefghi", 4)],
    ]


def test_correlation_requires_24_overlapping_returns(spark, tables):
    # The benchmark's returns alternate between 1 and -1/2, those of "opposite" between -3/4 and 3.
    closes = {
        "BTC/USDT": [1, 2] * 13,
        "opposite": [4, 1] * 12 + [4],
        "short": [1, 2] * 12,
    }
    closes["flat"] = [3] * 26
    rows = [
        row
        for n, symbol in enumerate(closes)
        for row in make_series(closes[symbol], symbol, 100 * n)
    ]
    correlations_df = market.return_correlations(
        spark, tables(pair_catalog=CATALOG, candles=rows)
    )
    assert collect_sorted_values(
        correlations_df, "symbol", "n_hours", "correlation", "beta"
    ) == approx_rows([("flat", 25, None, 0), ("opposite", 24, -1, -2.5)])


def test_crossovers_ignore_equal_averages_and_initial_direction(spark, tables):
    data_dir = tables(candles=make_series([10, 10, 10, 10, 10, 16, 4, 2, 27]))
    crossovers = collect_sorted_values(
        market.ma_crossovers(spark, data_dir), "seq", "direction", "ma_5", "ma_20"
    )
    assert crossovers == approx_rows([(7, "down", 8.4, 9), (8, "up", 11.8, 11)])


def test_exponential_averages_break_timestamp_ties_by_load_order(spark, tables):
    data_dir = tables(candles=make_series([3, 6, 10], minutes=0)[::-1])
    ema_df = market.exponential_averages(spark, data_dir)
    assert collect_sorted_values(
        ema_df, "seq", "ema_5", "ema_10", "ema_20"
    ) == approx_rows(
        [(0, 3, 3, 3), (1, 4, 39 / 11, 23 / 7), (2, 6, 571 / 121, 577 / 147)]
    )


def test_single_label_r2_is_one_only_for_exact_prediction(spark, tables):
    errors_df = features.baseline_errors(
        spark, tables(candles=make_series([2, 4, 6, 8, 10, 10]))
    )
    filtered_df = errors_df.filter("baseline IN ('close', 'ma_5')")
    assert collect_sorted_values(
        filtered_df, "split", "baseline", "n_rows", "mae", "r2"
    ) == approx_rows(
        [
            ("test", "close", 1, 0, 1),
            ("test", "ma_5", 1, 4, 0),
            ("train", "close", 4, 2, 1 - 16 / 20),
            ("train", "ma_5", 4, 3.5, 1 - 54 / 20),
        ]
    )


def test_close_exactly_25_percent_from_median_is_not_a_spike(spark, tables):
    spikes_df = history.price_spikes(
        spark, tables(candles=make_series([8, 8, 99, 8, 8, 10, 5.9]))
    )
    assert collect_sorted_values(spikes_df, "seq", "median_close") == [(6, 8)]


def test_load_is_late_only_when_delay_exceeds_one_day(spark, tables):
    rows = [
        make_candle(1, timestamp_at(), loaded_at=timestamp_at(days=1)),
        make_candle(2, timestamp_at(), volume=0.0),
    ]
    rows += [
        make_candle(
            3, timestamp_at(1), low=11.0, loaded_at=timestamp_at(1, days=1, seconds=1)
        ),
        make_candle(4, timestamp_at(1)),
    ]
    report_df = history.daily_quality_report(spark, tables(candles=rows))
    assert collect_sorted_values(report_df, *report_df.columns) == [
        ("A", date(2024, 2, 26), 4, 1, 2, 1, 1, 1)
    ]


def test_sliding_window_excludes_message_at_window_end(spark, tables):
    rows = [
        make_message(1, timestamp_at(), timestamp_at(microseconds=-1), close=20.0),
        make_message(2, timestamp_at(1), timestamp_at()),
    ]
    windows_df = streams.stream_sliding_stats(spark, tables(topic_messages=rows))
    assert collect_sorted_values(
        windows_df, "window_start", "avg_close", "price_range"
    ) == [
        (timestamp_at(hours=-24), 20, 2),
        *[(timestamp_at(hours=n), 15, 12) for n in range(-23, 0)],
        (timestamp_at(), 10, 2),
    ]


@pytest.fixture
def judged_data(tables) -> str:
    """Create candles, plus forecasts made at, just before, days before and after their timestamps."""
    closes = [
        (timestamp_at(), 7.0),
        (timestamp_at(30), 50.0),
        (timestamp_at(30), 101.0),
        (timestamp_at(hours=5), 99.5),
    ]
    closes += [(timestamp_at(days=9), 90.0), (timestamp_at(days=9, seconds=1), 7.0)]
    files = [
        forecast(1, timestamp_at(), 100.0, 101.0, "BUY"),
        forecast(2, timestamp_at(30, seconds=-1), 100.0, 100.5, "BUY"),
        forecast(3, timestamp_at(30), 100.0, 100.5, "BUY"),
        forecast(4, timestamp_at(hours=5), 100.0, 99.5, "SELL"),
        forecast(5, timestamp_at(hours=5), 0.0, 1.0, "HOLD"),
        forecast(6, timestamp_at(days=10), 100.0, 100.0, "HOLD"),
    ]
    return tables(
        candles=[make_candle(n, *row) for n, row in enumerate(closes)],
        result_files=files,
    )


def test_forecast_outcome_uses_latest_version_of_next_candle(spark, judged_data):
    outcomes_df = results.forecast_outcomes(spark, judged_data)
    assert collect_sorted_values(
        outcomes_df, "file_id", "actual_ts", "abs_error", "actual_signal"
    ) == [
        (1, timestamp_at(30), 0, "BUY"),
        (2, timestamp_at(30), 0.5, "BUY"),
        (3, timestamp_at(hours=5), 1, "SELL"),
        (4, timestamp_at(days=9), 9.5, "STRONG SELL"),
        (5, timestamp_at(days=9), 89, None),
        (6, None, None, None),
    ]


def test_hit_rates(spark, judged_data):
    rates_df = results.signal_hit_rates(spark, judged_data)
    assert collect_sorted_values(rates_df, *rates_df.columns) == [
        ("BUY", "BUY", 2, 2 / 3, 0.25, 1),
        ("BUY", "SELL", 1, 1 / 3, 1, 0.5),
        ("SELL", "STRONG SELL", 1, 1, 9.5, 10),
    ]


def test_change_equal_to_threshold_does_not_trigger_signal(spark, judged_data):
    sweep_df = results.signal_threshold_sweep(spark, judged_data)
    assert collect_sorted_values(
        sweep_df.filter("threshold_bp IN (40, 50, 100)"), *sweep_df.columns
    ) == [
        (40, 3, 1, 3, 0.75),
        (50, 1, 0, 1, 1),
        (100, 0, 0, 0, None),
    ]


def test_signals_break_timestamp_ties_by_file_id(spark, tables):
    quotes = [
        (0, 10, "BUY"),
        (1, 20, "BUY"),
        (1, 5, "SELL"),
        (1, 40, "HOLD"),
        (2, 30, "BUY"),
    ]
    files = [
        forecast(n, timestamp_at(m), price, price, signal)
        for n, (m, price, signal) in enumerate(quotes)
    ]
    data_dir = tables(result_files=files[::-1])
    streaks_df = results.signal_streaks(spark, data_dir)
    returns_df = results.signal_returns(spark, data_dir)
    assert collect_sorted_values(streaks_df, *streaks_df.columns[1:]) == [
        (1, "BUY", None, timestamp_at(0), timestamp_at(1), 2),
        (2, "SELL", "BUY", timestamp_at(1), timestamp_at(1), 1),
        (3, "HOLD", "SELL", timestamp_at(1), timestamp_at(1), 1),
        (4, "BUY", "HOLD", timestamp_at(2), timestamp_at(2), 1),
    ]
    assert collect_sorted_values(returns_df, *returns_df.columns[1:]) == approx_rows(
        [(5, 2, 0.5, 3, 0.25)]
    )
