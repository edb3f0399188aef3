"""Test forecasts for API requests and collector runs using a saved model."""

import json

import pytest

from tests.building import (
    timestamp_at,
    make_kline,
    lone_features,
    make_ohlcv,
    make_candle_payload,
)
from tests.comparing import collect_rows, collect_sorted_values
from wickline.functions.candles import STATISTIC_COLUMNS
from wickline.plans import collector, forecasts
from wickline.storage.table import KeyedTable, Table, json_table


def make_requests(route, *bodies):
    return [
        (n, timestamp_at(), route, json.dumps(body)) for n, body in enumerate(bodies)
    ]


def test_request_is_fully_rejected_or_forecast_from_last_candle(
    spark, tables, out, serving_dir, predict
):
    last_candle = make_candle_payload(timestamp_at(), 12.675, symbol="B", volume=2.0)
    batches = [
        [make_candle_payload(timestamp_at(5), 20.0), last_candle],
        [make_candle_payload(close=0.0)],
        [
            make_candle_payload(),
            make_candle_payload(volume="Infinity"),
            make_candle_payload(high=1.0),
        ],
        [],
        [make_candle_payload(high=1.0), {"symbol": "A"}],
        None,
    ]
    data = tables(
        api_requests=make_requests(
            "/predict", *[{"ohlcv_data": batch} for batch in batches]
        )
    )
    forecasts_df = forecasts.request_forecast(spark, data, out.path, serving_dir)
    valid, zero_close, *rejected = collect_rows(forecasts_df.orderBy("request_id"))
    (price,) = predict([lone_features(last_candle)])
    change = (price - 12.675) / 12.675 * 100
    assert [valid[name] for name in STATISTIC_COLUMNS] == pytest.approx(
        [2, 16.3375, 3.5, 9.325, 7]
    )
    assert valid["symbol"] == "B"
    assert (valid["predicted_price"], valid["expected_change_pct"]) == (price, change)
    assert (
        zero_close["predicted_price"]
        and zero_close["expected_change_pct"] is zero_close["trading_signal"] is None
    )
    assert [(row.pop("status"), row.pop("bad_idx")) for row in rejected] == [
        ("invalid", 1),
        ("empty", None),
        ("schema_error", None),
        ("schema_error", None),
    ]
    assert all(value is None for row in rejected for value in list(row.values())[1:])
    response, *others = collect_rows(
        json_table(out / "replies").read().orderBy("request_id")
    )
    assert len(others) == 5 and response["message"] == "Forecast from 2 candle(s)"
    assert response["batch_stats"] == {name: valid[name] for name in STATISTIC_COLUMNS}
    for name in ("current_price", "predicted_price", "expected_change_pct"):
        assert response[name] == round(valid[name], 2)


def test_single_candle_forecast(spark, tables, serving_dir, predict):
    bodies = [
        make_candle_payload(close=15.0),
        make_candle_payload(open="NaN"),
        [make_candle_payload()],
        {"ohlcv_data": [make_candle_payload()]},
    ]
    data = tables(api_requests=make_requests("/predict/single", *bodies))
    forecasts_df = forecasts.single_forecast(spark, data, model_dir=serving_dir)
    assert collect_sorted_values(
        forecasts_df, "request_id", "status", "predicted_price"
    ) == [
        (0, "success", *predict([lone_features(bodies[0])])),
        (1, "invalid", None),
        (2, "schema_error", None),
        (3, "schema_error", None),
    ]


def test_responses_cover_both_routes_and_include_error_messages(
    spark, tables, serving_dir
):
    single_request = (
        9,
        timestamp_at(),
        "/predict/single",
        json.dumps(make_candle_payload(close=2.675)),
    )
    bodies = [
        {"ohlcv_data": [make_candle_payload(), make_candle_payload(high=1.0)]},
        {"ohlcv_data": []},
        {},
    ]
    data = tables(api_requests=[*make_requests("/predict", *bodies), single_request])
    responses_df = forecasts.forecast_response(spark, data, serving_dir)
    assert collect_sorted_values(
        responses_df, "request_id", "current_price", "message"
    ) == [
        (0, None, "Candle 1 is invalid"),
        (1, None, "The request holds no candles"),
        (2, None, "The request breaks the candle schema"),
        (9, 2.67, "Forecast from 1 candle(s)"),
    ]


def make_fetch_run_tables(direct: bool, **klines_by_run: list) -> dict:
    runs = {
        int(name.removeprefix("run")): klines for name, klines in klines_by_run.items()
    }
    return {
        "fetch_runs": [
            (run_id, timestamp_at(), ["ausdt"], None, None, direct) for run_id in runs
        ],
        "kline_responses": [
            (run_id, run_id, "AUSDT", "1h", timestamp_at(), 200, json.dumps(klines))
            for run_id, klines in runs.items()
        ],
    }


def test_direct_run_uses_last_ten_candles(spark, tables, out, serving_dir, predict):
    valid_klines = [make_kline(timestamp_at(-n), 10.0 + n) for n in range(10)]
    invalid_kline = make_kline(high=1.0)
    data = tables(
        **make_fetch_run_tables(
            True,
            run1=[invalid_kline, *valid_klines],
            run2=[invalid_kline, *valid_klines[:9]],
            run3=[],
        )
    )
    forecasts_df = collector.collect_direct_forecast(spark, data, out.path, serving_dir)
    assert collect_sorted_values(
        forecasts_df, "run_id", "status", "avg_close", "symbol", "predicted_price"
    ) == [
        (1, "success", 14.5, "A/USDT", *predict([lone_features(make_ohlcv(19.0))])),
        (2, "invalid", None, None, None),
    ]
    missing = collect_sorted_values(
        Table(out / "runs_without_forecast").read(), "run_id", "reason"
    )
    assert missing == [(2, "invalid"), (3, "no_candles")]


def test_end_to_end_pipeline_and_partial_rerun(
    spark, tables, out, serving_dir, predict
):
    def run_pipeline(**klines_by_run):
        data = tables(**make_fetch_run_tables(False, **klines_by_run))
        reports_df = collector.collect_ingest_forecast(
            spark, data, out.path, serving_dir
        )
        stored_df = KeyedTable(out / "results", ["run_id"]).read()
        return reports_df, dict(collect_sorted_values(stored_df, "run_id", "document"))

    invalid_kline = make_kline(timestamp_at(99), high=1.0)
    reports_df, documents = run_pipeline(
        run1=[
            make_kline(timestamp_at(5), 11.0),
            make_kline(timestamp_at(5), 12.126),
            make_kline(timestamp_at(), 20.0),
            invalid_kline,
        ],
        run2=[make_kline()],
        run3=[invalid_kline],
    )
    prices = predict([lone_features(make_ohlcv(close)) for close in (12.126, 10.0)])
    assert collect_sorted_values(
        reports_df, "run_id", "successful", "failed", "predicted_price"
    ) == [
        (1, 3, 1, prices[0]),
        (2, 1, 0, prices[1]),
        (3, 0, 1, None),
    ]
    assert collect_sorted_values(Table(out / "quarantine").read(), "run_id", "idx") == [
        (1, 3),
        (3, 0),
    ]
    assert json.loads(documents[1])["prediction"]["current_price"] == 12.13
    assert documents[2] and documents[3] is None
    assert run_pipeline(run2=[])[1] == documents | {2: None}
