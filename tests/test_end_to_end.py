"""End-to-end tests for jobs that chain collection, ingestion, training and forecasting."""

import json
from pathlib import Path

import pytest

from tests.building import (
    timestamp_at,
    make_candle,
    csv_text,
    make_kline,
    lone_features,
    make_wave_series,
    make_candle_payload,
)
from tests.comparing import collect_sorted_values
from wickline.functions.indicators import FEATURES
from wickline.models.forecaster import NoTrainingRows
from wickline.models.store import ModelStore
from wickline.plans import results, streams, training
from wickline.settings import BoostingParams, CsvFormat
from wickline.sources import history_csv
from wickline.sources.topic import FolderTopic
from wickline.storage.table import Table, open_table

FAST_BOOSTING = BoostingParams(trees=2)


def test_ingest_forecast_report_builds_reports_and_documents_from_csv_and_uploads(
    spark, tables, tmp_path, out
):
    history_path = tmp_path / "history.csv"
    history_path.write_text(csv_text(make_wave_series(80, 15.0)).replace(",", ";"))
    uploads = {
        7: (
            timestamp_at(seconds=1),
            [
                make_candle_payload(close=14.0),
                make_candle_payload(close=16.0),
                make_candle_payload(high=1.0),
            ],
        ),
        2: (timestamp_at(seconds=9), [make_candle_payload(close=12.0)]),
        3: (timestamp_at(seconds=10), []),
        4: (timestamp_at(seconds=20), []),
        5: (
            timestamp_at(seconds=40),
            [
                make_candle_payload(timestamp="made-up junk"),
                make_candle_payload(close=15.004),
            ],
        ),
        6: (timestamp_at(seconds=41), [None]),
    }
    requests = [
        (n, ts, "/ohlcv/batch", json.dumps({"data": candles}))
        for n, (ts, candles) in uploads.items()
    ]
    data_dir = tables(
        api_requests=requests, candles=[make_candle(1, timestamp_at(seconds=30), 17.0)]
    )
    topic = FolderTopic(out / "shared")
    results_dir = out / "answers"
    model_dir = (out / "model").path

    def run_pipeline():
        dialect = CsvFormat(delimiter=";")
        return streams.ingest_forecast_report(
            spark,
            data_dir,
            out.path,
            model_dir,
            FAST_BOOSTING,
            str(history_path),
            dialect,
            topic,
            results_dir.path,
            6,
        )

    columns = (
        "request_id",
        "successful",
        "failed",
        "written_at",
        "avg_close",
        "current_price",
    )
    assert collect_sorted_values(report_df := run_pipeline(), *columns) == [
        (2, 1, 0, timestamp_at(seconds=10), 14, 16),
        (3, 0, 0, None, None, None),
        (4, 0, 0, timestamp_at(seconds=50), 15, 15),
        (5, 2, 0, timestamp_at(seconds=50), 15, 15),
        (7, 2, 1, timestamp_at(seconds=10), 14, 16),
    ]
    feature_rows = [
        [
            float(lone_features(make_candle_payload(close=16.0))[name])
            for name in FEATURES
        ]
    ]
    scored_df = (
        ModelStore(out / "model")
        .load()
        .predict(spark.createDataFrame(feature_rows, FEATURES))
    )
    predicted_price = report_df.filter("request_id = 7").first().predicted_price
    assert predicted_price == round(scored_df.first().predicted_price, 2)

    (Path(open_table(results_dir).folders()[-1]) / "made-up-damage.json").write_text(
        '{"batch_id":'
    )
    assert collect_sorted_values(
        run_pipeline(), *report_df.columns
    ) == collect_sorted_values(report_df, *report_df.columns)
    assert topic.read().count() == 5
    assert Table(out / "reports").read().filter(
        "errors IS NOT NULL"
    ).first().errors == [(2, "A")]
    outcomes_df = results.forecast_outcomes(
        spark, data_dir, results_dir=results_dir.path
    )
    assert collect_sorted_values(outcomes_df, "current_price", "actual_close") == [
        (15, None),
        (16, 17),
    ]


@pytest.mark.parametrize("dialect", [CsvFormat(), CsvFormat("utf-16", ".", "'")])
def test_fetch_and_train_builds_initial_model_from_responses(
    spark, tables, out, monkeypatch, dialect
):
    monkeypatch.setattr(history_csv, "MAX_LINES_PER_FILE", 4)
    rising_klines = [make_kline(timestamp_at(n), 10.0 + n) for n in range(11)]
    fetches = [
        ("A,'B\"", "1m", 200, [*rising_klines[:7], make_kline(timestamp_at(7), 99.0)]),
        (
            "A,'B\"",
            "1m",
            200,
            [*rising_klines[5:], make_kline(timestamp_at(11), high=1.0)],
        ),
        (
            "A,'B\"",
            "1M",
            200,
            [make_kline(timestamp_at(), 20.0), make_kline(timestamp_at(days=4), 24.0)],
        ),
        ("LONE", "1m", 200, rising_klines[:1]),
        ("DOWN", "1m", 500, rising_klines),
    ]
    responses = [
        (n, 1, symbol, interval, timestamp_at(n), status, json.dumps(klines))
        for n, (symbol, interval, status, klines) in enumerate(fetches)
    ]
    data_dir = tables(kline_responses=responses)
    model_dir = (out / "model").path
    report_df = training.fetch_and_train(
        spark, data_dir, out.path, model_dir, FAST_BOOSTING, dialect
    )
    assert collect_sorted_values(
        report_df, "split", "n_series", "n_rows", "mean_mae", "naive_mae"
    ) == [
        ("test", 2, 3, 6.5, 2),
        ("train", 1, 8, 2, 1),
    ]
    assert ModelStore(out / "model").load().mean_label == 14.5
    assert collect_sorted_values(Table(out / "unusable_replies").read(), "reason") == [
        ("http_error",)
    ]
    assert collect_sorted_values(Table(out / "failed_candles").read(), "ts") == [
        (timestamp_at(11),)
    ]


def test_fetch_and_train_without_responses_raises_and_saves_no_model(
    spark, tables, out
):
    with pytest.raises(NoTrainingRows):
        training.fetch_and_train(spark, tables(), model_dir=out.path)
    assert not out.exists()
