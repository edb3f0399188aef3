"""Tests for the command-line interface."""

import pytest

from tests.building import timestamp_at, make_candle
from tests.comparing import collect_sorted_values
from wickline.cli import build_parser, jobs, main, open_topic
from wickline.sources.topic import FolderTopic, KafkaTopic


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_options_override_settings_and_save_result(spark, tables, out):
    data_dir = tables(
        candles=[
            make_candle(1, timestamp_at(), 10.0),
            make_candle(2, timestamp_at(), 30.0),
        ]
    )
    command = [
        "validate_history",
        "--data-dir",
        data_dir,
        "--max-price",
        "20",
        "--save",
        out.path,
    ]
    assert main(command) == 0
    verdicts = collect_sorted_values(spark.read.parquet(out.path), "seq", "verdict")
    assert verdicts == [(1, "ok"), (2, "price_out_of_bounds")]


def test_topic_accepts_directory_or_kafka_url(spark, tables, out, capsys):
    data_dir = tables(candles=[make_candle(1, timestamp_at(), symbol="MADE/UP")])
    assert (
        main(["replay_history_to_topic", "--data-dir", data_dir, "--topic", out.path])
        == 0
    )
    assert "MADE/UP" in capsys.readouterr().out
    assert FolderTopic(out).read().count() == 1
    assert isinstance(
        open_topic(spark, "kafka://made-up.invalid:9092/candles"), KafkaTopic
    )


def test_missing_model_is_reported_without_traceback(tables, out, capsys):
    assert (
        main(["request_forecast", "--data-dir", tables(), "--model-dir", out.path]) == 1
    )
    assert "train one first" in capsys.readouterr().err
