"""Tests for the collector's fetching, outcome tracking and candle storage."""

import json
from io import BytesIO
from urllib.error import HTTPError

import pytest

from tests.building import timestamp_at, make_kline, make_candle_payload
from tests.comparing import collect_sorted_values
from wickline.operators.collector import pairs_to_fetch, create_single_run
from wickline.plans import collector
from wickline.sources.exchange import fetch_responses
from wickline.sources.topic import FolderTopic
from wickline.storage.table import Table

CATALOG = [("BTC", "BTCUSDT", "BTC/USDT", "Made-up coin")]


def make_kline_response(
    response_id,
    run_id,
    symbol,
    klines,
    status=200,
    fetched_at=timestamp_at(),
    interval="1h",
):
    return response_id, run_id, symbol, interval, fetched_at, status, json.dumps(klines)


@pytest.fixture
def data(tables):
    return tables(
        pair_catalog=CATALOG,
        fetch_runs=[
            (
                1,
                timestamp_at(),
                ["btc", "bad", None, "gone", "late", "BTC"],
                None,
                None,
                False,
            ),
            (2, timestamp_at(), None, "1H", None, False),
            (3, timestamp_at(), [], None, 1001, False),
        ],
        kline_responses=[
            make_kline_response(1, 1, "BTCUSDT", [make_kline(close=1.0)]),
            make_kline_response(
                2,
                1,
                "BTCUSDT",
                [make_kline(timestamp_at(60), 12.0), make_kline(timestamp_at(), 11.0)],
            ),
            make_kline_response(3, 1, "BAD", [make_kline(), make_kline(open="n/a")]),
            make_kline_response(4, 1, "LATE", [make_kline()]),
            make_kline_response(5, 1, "LATE", [make_kline()], status=429),
            make_kline_response(6, 2, "BTCUSDT", [make_kline()]),
        ],
    )


def test_collect_candles_records_outcome_of_every_run_and_pair(spark, data, out):
    candles_df = collector.collect_candles(spark, data, out.path)
    assert collect_sorted_values(candles_df, "run_id", "idx", "pair_idx", "close") == [
        (1, 0, 0, 12),
        (1, 1, 0, 11),
        (1, 2, 5, 12),
        (1, 3, 5, 11),
    ]
    rejected_runs = collect_sorted_values(
        Table(out / "refused_runs").read(), "run_id", "status"
    )
    assert rejected_runs == [(2, "bad_interval"), (3, "bad_limit")]
    empty_pairs = collect_sorted_values(
        Table(out / "empty_pairs").read(), "pair_idx", "outcome"
    )
    assert empty_pairs == [(1, "bad_kline"), (3, "no_reply"), (4, "http_error")]
    ((run_id, body),) = collect_sorted_values(
        Table(out / "uploads").read(), "run_id", "body"
    )
    payloads = [
        make_candle_payload(timestamp_at(60), 12.0, symbol="BTC/USDT"),
        make_candle_payload(timestamp_at(), 11.0, symbol="BTC/USDT"),
    ]
    assert (run_id, json.loads(body)) == (1, {"data": payloads * 2})


def test_collect_pairs_builds_single_run_from_arguments(spark, data, out):
    topic = FolderTopic(out)
    candles_df = collector.collect_pairs(
        spark, data, 1, ["Btc"], interval="4h", limit=2, topic=topic
    )
    assert collect_sorted_values(topic.read(), "idx", "message_key") == [
        (0, "BTC/USDT"),
        (1, "BTC/USDT"),
    ]
    assert collect_sorted_values(candles_df, "idx", "close") == [(0, 12), (1, 11)]
    with pytest.raises(collector.InvalidRun, match="bad_limit"):
        collector.collect_pairs(spark, data, run_id=1, limit=0)


def test_run_with_model_forecasts_from_shared_topic(spark, data, out, serving_dir):
    topic = FolderTopic(out / "shared")
    for _ in range(2):
        report_df = collector.collect_pairs(
            spark,
            data,
            1,
            ["btc"],
            topic=topic,
            output_dir=out.path,
            model_dir=serving_dir,
        )
        assert report_df.first().num_messages == topic.read().count() == 2
    assert not (out / "topic").exists()


def test_uses_default_catalog_when_table_is_missing(spark, tmp_path):
    catalog_df = collector.list_pairs(spark, str(tmp_path))
    pairs_df = pairs_to_fetch(create_single_run(spark, 1, ["eth", "avax"]), catalog_df)
    assert collect_sorted_values(pairs_df, "exchange_symbol", "listed") == [
        ("AVAX", False),
        ("ETHUSDT", True),
    ]


def test_unknown_tickers_pass_through_in_upper_case(spark, tables):
    tickers = ["avaxusdt", "AVAX", "USDTTRY", " btc", "straße", "ı"]
    data_dir = tables(
        pair_catalog=CATALOG,
        fetch_runs=[(1, timestamp_at(), tickers, None, None, True)],
    )
    pairs = collect_sorted_values(
        collector.resolve_pairs(spark, data_dir), "pair_idx", "display_symbol"
    )
    assert pairs == list(
        enumerate(["AVAX/USDT", "AVAX", "/USDTTRY", " BTC", "STRASSE", "I"])
    )


def test_failed_fetch_is_recorded_without_aborting_other_fetches(spark, data):
    def fake_urlopen(url, timeout):
        if "SLOW" in url:
            raise TimeoutError
        if "NONE" in url:
            raise HTTPError(url, 400, "no such pair", None, None)
        response = BytesIO(url.encode())
        response.status = 200
        return response

    run_df = create_single_run(spark, 7, ["slow", "btc", "none", "BTC"], limit=3)
    pairs_df = pairs_to_fetch(run_df, collector.list_pairs(spark, data))
    responses_df = fetch_responses(
        pairs_df, "https://example.invalid/klines", open_url=fake_urlopen
    )
    assert collect_sorted_values(
        responses_df, "exchange_symbol", "http_status", "body"
    ) == [
        (
            "BTCUSDT",
            200,
            "https://example.invalid/klines?symbol=BTCUSDT&interval=1h&limit=3",
        ),
        ("NONE", 400, None),
        ("SLOW", None, None),
    ]


def test_upsert_does_not_overwrite_newer_fetch_with_older(spark, tables, out):
    def upsert_and_collect(*responses):
        candles_df = collector.upsert_fetched_candles(
            spark, tables(kline_responses=responses), out.path
        )
        return collect_sorted_values(candles_df, "interval_code", "ts", "close")

    newer = make_kline_response(
        1,
        1,
        "A",
        [make_kline(timestamp_at(), 2.0), make_kline(timestamp_at(), 3.0)],
        fetched_at=timestamp_at(days=2),
    )
    older = make_kline_response(
        2,
        1,
        "A",
        [make_kline(timestamp_at(), 1.0), make_kline(timestamp_at(60), 4.0)],
        fetched_at=timestamp_at(days=1),
    )
    monthly = make_kline_response(
        3, 1, "A", [make_kline(timestamp_at(), 5.0)], interval="1M"
    )
    assert upsert_and_collect(newer) == [("1h", timestamp_at(), 3)]
    expected = [
        ("1M", timestamp_at(), 5),
        ("1h", timestamp_at(), 3),
        ("1h", timestamp_at(60), 4),
    ]
    assert upsert_and_collect(older, monthly) == expected
    assert upsert_and_collect(older, newer) == expected
    assert len(Table(out / "candles").folders()) == 1
    assert Table(out / "candles").read().count() == len(expected)
