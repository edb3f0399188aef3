"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    timestamp_at,
    make_result_document,
    lone_features,
    make_message,
    make_candle_payload,
)
from tests.comparing import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_concurrently,
    sql_rows,
    collect_sorted_values,
)
from wickline.cli import jobs
from wickline.functions.candles import STATISTIC_COLUMNS
from wickline.models.forecaster import NoTrainingRows
from wickline.models.store import ModelStore
from wickline.plans import sql, streams
from wickline.sources.results import parse_documents, read_written_documents
from wickline.sources.tables import SCHEMAS, read_table
from wickline.sources.topic import FolderTopic, Inbox
from wickline.storage.files import Location
from wickline.storage.table import Table, open_table
from wickline.streaming.candles import CandleDeduplicator
from wickline.streaming.indicators import LiveIndicators
from wickline.streaming.outcomes import LiveOutcomes
from wickline.streaming.replay import ArchiveChanged
from wickline.streaming.windows import (
    BatchForecasts,
    BatchStatistics,
    FeedSessions,
    HourlyStatistics,
)

JOBS = {
    n: job for n, job in jobs().items() if n in sql.names() and n.startswith("stream_")
}


@pytest.fixture(scope="module")
def stopping_once(spark):
    """Yield a runner that fails a job once its second batch commits to a table, then restarts it."""
    original_create_text = Location.create_text
    failing_dirs = set()

    def create_text_with_failure(file: Location, text: str) -> None:
        original_create_text(file, text)
        is_target_commit = any(
            Path(file.path).match(f"{job_dir}/*/_commits/*")
            for job_dir in list(failing_dirs)
        )
        if is_target_commit and (json.loads(text)["label"] or "").endswith("-1"):
            raise ConnectionError("made-up loss of the machine")

    def run_with_restart(job, data_dir: str, output_dir: str, **options):
        failing_dirs.add(output_dir)
        with pytest.raises(StreamingQueryException, match="made-up loss"):
            job(spark, data_dir, output_dir, **options)
        failing_dirs.remove(output_dir)
        return job(spark, data_dir, output_dir, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", create_text_with_failure)
        yield run_with_restart


@pytest.fixture(scope="module")
def hard_data(small_data, odd_data):
    """Return a function that selects the edge-case dataset if it contains the job's input."""
    return lambda name: small_data if name == "stream_ingest" else odd_data


@pytest.fixture(scope="module")
def uncut_results(request, spark, small_data):
    return run_concurrently(
        request, lambda name: JOBS[name](spark, small_data, batches=1)
    )


@pytest.fixture(scope="module")
def resumed_results(request, hard_data, stopping_once, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("resumed")

    def run_job(name: str):
        return stopping_once(
            JOBS[name], hard_data(name), str(output_root / name), batches=3
        )

    return run_concurrently(request, run_job)


@pytest.fixture
def inbox(spark, tables, out):
    """Return a factory that creates a table's input stream and a function to send rows to it."""

    def open_inbox(name: str):
        def send(*rows):
            source.deliver(read_table(spark, tables(**{name: rows}), name))

        source = Inbox(out / name)
        return source.stream(SCHEMAS[name]), send

    return open_inbox


@pytest.mark.parametrize("name", JOBS)
def test_single_batch_matches_sql(uncut_results, small_data, name):
    assert_same_rows(uncut_results[name].result(), sql_rows(small_data, name))


@pytest.mark.parametrize("name", JOBS)
def test_three_batches_with_restart_match_sql(resumed_results, hard_data, name):
    assert_same_rows(resumed_results[name].result(), sql_rows(hard_data(name), name))


def test_indicators_for_sliced_series_match_sql(spark, odd_data, tiny_slices):
    result_df = streams.stream_indicators(spark, odd_data, batches=2)
    assert_same_rows(result_df, sql_rows(odd_data, "stream_indicators"))


@pytest.mark.parametrize(
    "name", ["stream_ingest", "stream_indicators", "stream_window_stats"]
)
def test_empty_archive_returns_no_rows(spark, tables, name):
    assert JOBS[name](spark, tables()).isEmpty()


def test_completed_replay_is_idempotent_and_rejects_changed_archive(spark, tables, out):
    def replay_latest_candles(*rows):
        latest_df = streams.stream_latest_candles(
            spark, tables(topic_messages=rows), out.path
        )
        return collect_sorted_values(latest_df, "message_id", "n_messages")

    message = make_message(1, timestamp_at(), timestamp_at())
    assert replay_latest_candles(message) == replay_latest_candles(message) == [(1, 1)]
    for changed_archive in [
        message,
        make_message(2, timestamp_at(1), timestamp_at(1)),
    ], [make_message(1, timestamp_at(), timestamp_at(), close=11.0)]:
        with pytest.raises(ArchiveChanged):
            replay_latest_candles(*changed_archive)


def test_gap_of_exactly_two_hours_extends_session(spark, tables):
    arrivals = [
        timestamp_at(),
        timestamp_at(hours=2),
        timestamp_at(hours=4),
        timestamp_at(hours=6, microseconds=1),
    ]
    data = tables(
        topic_messages=[
            make_message(n, time, timestamp_at()) for n, time in enumerate(arrivals)
        ]
    )
    sessions_df = streams.stream_feed_sessions(spark, data)
    assert collect_sorted_values(sessions_df, "first_arrival", "n_messages") == [
        (timestamp_at(), 3),
        (arrivals[3], 1),
    ]


def test_late_future_and_malformed_messages_are_quarantined(spark, tables, out):
    arrivals = [
        timestamp_at(59),
        timestamp_at(59, hours=2),
        timestamp_at(59, hours=2, microseconds=1),
        timestamp_at(days=-9),
    ]
    rows = [
        make_message(n, arrival, timestamp_at(59)) for n, arrival in enumerate(arrivals)
    ]
    data = tables(topic_messages=[*rows, (4, 0, timestamp_at(), None)])
    windows_df = streams.stream_window_stats(spark, data, out.path)
    assert collect_sorted_values(windows_df, "window_start", "num_messages") == [
        (timestamp_at(), 2)
    ]
    assert collect_sorted_values(
        Table(out / "quarantine").read(), "message_id", "reason"
    ) == [
        (2, "too_late"),
        (3, "ahead_of_time"),
        (4, "not_a_json_object"),
    ]


@pytest.mark.parametrize(
    ("kind", "column", "idle", "corrected"),
    [
        (BatchStatistics, "num_messages", [1, 1], [1, 1, 2]),
        (HourlyStatistics, "num_messages", [1, 1], [1, 1, 2]),
        (BatchForecasts, "num_messages", [1, 1], [1, 1, 2]),
        (FeedSessions, "n_messages", [1, 1], [4]),
    ],
)
def test_live_job_emits_immediately_and_counts_out_of_order_messages(
    spark, inbox, out, serving_dir, capsys, kind, column, idle, corrected
):
    model_args = (
        [ModelStore(Location(spark, serving_dir)).load()]
        if kind is BatchForecasts
        else []
    )
    job, (stream, send) = kind(out, *model_args), inbox("topic_messages")
    (query,) = job.start(stream, every="0.1 seconds")

    def send_and_collect_counts(*rows) -> list[int]:
        send(*rows)
        query.processAllAvailable()
        return [count for (count,) in collect_sorted_values(job.result(), column)]

    try:
        assert (
            send_and_collect_counts(
                make_message(1, timestamp_at(), timestamp_at()),
                make_message(2, timestamp_at(230), timestamp_at(230)),
            )
            == idle
        )
        late_messages = make_message(3, timestamp_at(), timestamp_at()), make_message(
            4, timestamp_at(115), timestamp_at(115)
        )
        assert (
            send_and_collect_counts(
                *late_messages, (5, 0, timestamp_at(), '{"heartbeat":true}')
            )
            == corrected
        )
        query.explain()
    finally:
        query.stop()
    assert capsys.readouterr().out.count("from_json(") == 1
    assert collect_sorted_values(job.quarantine.read(), "payload") == [
        ('{"heartbeat":true}',)
    ]
    if model_args:
        assert_one_document_per_row(collect_rows(job.result()), out)


def test_recent_candles_are_rewritten_only_for_symbols_in_batch(spark, inbox, out):
    job, (stream, send) = LiveIndicators(out), inbox("topic_messages")
    for batch in (
        [
            make_message(1, timestamp_at(), timestamp_at(), close=10.0),
            make_message(2, timestamp_at(), timestamp_at(), symbol="B", close=30.0),
        ],
        [make_message(3, timestamp_at(1), timestamp_at(1), close=20.0)],
        [make_message(4, timestamp_at(2), timestamp_at(2), symbol="B", close=40.0)],
    ):
        send(*batch)
        job.catch_up(stream)
    assert collect_sorted_values(
        spark.read.parquet(job.recent.folders()[-1]), "message_id"
    ) == [(2,), (4,)]
    assert collect_sorted_values(job.result(), "message_id", "ma_5") == [
        (1, 10),
        (2, 30),
        (3, 15),
        (4, 35),
    ]


def test_duplicates_are_dropped_a_year_later_and_after_compaction(inbox, out):
    job, (stream, send) = CandleDeduplicator(out), inbox("topic_messages")
    for days in (range(20), range(20, 40)):
        send(
            *[
                make_message(day, timestamp_at(days=day), timestamp_at(days=day * day))
                for day in days
            ]
        )
        job.catch_up(stream)
    job.candles.compact()
    resent_at = timestamp_at(days=400)
    reformatted_duplicate = make_message(
        100,
        resent_at,
        timestamp_at(),
        timestamp="2024-02-26 01:00:00+01:00",
        close=10,
        more=1,
    )
    duplicates = [
        make_message(200 + day, resent_at, timestamp_at(days=day * day))
        for day in range(40)
    ]
    send(
        reformatted_duplicate,
        make_message(101, resent_at, timestamp_at(), volume=6.0),
        *duplicates,
    )
    job.catch_up(stream)
    assert collect_sorted_values(job.result(), "message_id") == [
        (n,) for n in (*range(40), 101)
    ]


def test_forecast_is_joined_to_outcome_regardless_of_arrival_order(inbox, out):
    job = LiveOutcomes(out)
    (file_stream, send_file), (message_stream, send_messages) = inbox(
        "result_files"
    ), inbox("topic_messages")

    def process_and_collect_outcomes():
        job.catch_up(file_stream, message_stream)
        return collect_sorted_values(job.result(), "file_id", "message_id")

    send_file((1, 1, 1, "batch_a.json", make_result_document(timestamp_at())))
    send_messages(
        make_message(1, timestamp_at(), timestamp_at()),
        make_message(2, timestamp_at(61), timestamp_at(60, microseconds=1)),
    )
    assert process_and_collect_outcomes() == [(1, None)]
    send_messages(make_message(3, timestamp_at(days=1), timestamp_at(60)))
    assert process_and_collect_outcomes() == [(1, 3)]
    send_file((2, 1, 1, "batch_b.json", make_result_document(timestamp_at(-1))))
    send_messages(
        make_message(4, timestamp_at(days=30), timestamp_at(1)),
        make_message(5, timestamp_at(days=30), timestamp_at(2)),
    )
    assert process_and_collect_outcomes() == [(1, 4), (2, 1)]


def assert_forecasts_latest(
    rows: list[dict], groups: dict, keys: list[str], predict
) -> None:
    assert len(rows) == len(groups)
    message_groups = [groups[tuple(row[key] for key in keys)] for row in rows]
    latest_messages = [
        max(group, key=lambda m: (m["ts"], m["message_id"])) for group in message_groups
    ]
    assert [(r["num_messages"], r["symbol"], r["current_price"]) for r in rows] == [
        (len(group), latest["symbol"], latest["close"])
        for group, latest in zip(message_groups, latest_messages)
    ]
    assert [row["predicted_price"] for row in rows] == predict(
        list(map(lone_features, latest_messages))
    )


def assert_one_document_per_row(rows: list[dict], out) -> None:
    table = open_table(out / "documents")
    parsed_df = parse_documents(read_written_documents(table, request_id=1))
    table.compact()
    folders = table.folders()
    files = [file for folder in folders for file in Path(folder).glob("*.json")]
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len({document["batch_id"] for document in documents}) == len(rows)
    assert list(documents[0]) == [
        "batch_id",
        "timestamp",
        "batch_statistics",
        "prediction",
    ]
    actual = [
        document["batch_statistics"] | document["prediction"] for document in documents
    ]
    expected = [
        {
            name: round(r[name], 2) if isinstance(r[name], float) else r[name]
            for name in actual[0]
        }
        for r in rows
    ]
    assert set(STATISTIC_COLUMNS) < set(actual[0])
    assert_same_rows(actual, expected)
    assert_same_rows(parsed_df.dropna(subset="written_at").select(*actual[0]), expected)


def test_emits_one_forecast_per_ten_second_window(
    odd_data, out, serving_dir, stopping_once, predict
):
    forecasts_df = stopping_once(
        streams.stream_forecast, odd_data, out.path, model_dir=serving_dir
    )
    rows = collect_rows(forecasts_df)
    messages = [
        m
        | {
            "batch_start": m["arrived_at"]
            - (m["arrived_at"] - timestamp_at()) % timedelta(seconds=10)
        }
        for m in sql_rows(odd_data, "message_candles")
    ]
    assert_forecasts_latest(
        rows, group_rows(messages, "batch_start"), ["batch_start"], predict
    )
    assert_one_document_per_row(rows, out)


def test_emits_one_forecast_per_symbol_and_hour(
    spark, odd_data, out, serving_dir, predict
):
    rows = collect_rows(
        streams.stream_window_forecast(spark, odd_data, out.path, serving_dir)
    )
    messages = [
        m | {"window_start": m["ts"].replace(minute=0)}
        for m in sql_rows(odd_data, "message_candles")
        if m["ts"] <= m["arrived_at"] <= m["ts"] + timedelta(hours=2)
    ]
    keys = ["symbol", "window_start"]
    assert_forecasts_latest(rows, group_rows(messages, *keys), keys, predict)
    assert_one_document_per_row(rows, out)


def test_live_indicator_forecasts_match_batch_scoring(
    spark, odd_data, serving_dir, predict
):
    candles_by_id = {m["message_id"]: m for m in sql_rows(odd_data, "message_candles")}
    on_time_rows = [
        row for row in sql_rows(odd_data, "stream_indicators") if not row["late"]
    ]
    predicted_prices = predict(
        [candles_by_id[row["message_id"]] | row for row in on_time_rows]
    )
    forecasts_df = streams.stream_indicator_forecast(
        spark, odd_data, model_dir=serving_dir
    )
    expected = sorted(
        zip((row["message_id"] for row in on_time_rows), predicted_prices)
    )
    assert (
        collect_sorted_values(forecasts_df, "message_id", "predicted_price") == expected
    )


def test_live_forecast_emits_per_trigger_and_skips_preexisting_messages(
    spark, tables, out, serving_dir, predict
):
    candles = [
        make_candle_payload(timestamp_at(2), 15.0, symbol="B"),
        make_candle_payload(timestamp_at(1)),
        make_candle_payload(high=1.0),
        make_candle_payload(timestamp=""),
    ]
    batch_request = 1, timestamp_at(), "/ohlcv/batch", json.dumps({"data": candles})
    data = tables(
        api_requests=[
            batch_request,
            (2, timestamp_at(1), "/ohlcv/add", json.dumps(make_candle_payload())),
        ]
    )
    topic = FolderTopic(out / "shared")
    preexisting_messages = [("OLD", json.dumps(make_candle_payload(symbol="OLD")))]
    topic.publish(
        spark.createDataFrame(preexisting_messages, ["message_key", "payload"])
    )
    forecasts_df = streams.live_broker_forecast(
        spark, data, out.path, serving_dir, topic=topic, every="0.2 seconds"
    )
    predicted_prices = predict(
        [lone_features(make_candle_payload()), lone_features(candles[0])]
    )
    expected = [(1, "A", predicted_prices[0]), (2, "B", predicted_prices[1])]
    assert (
        collect_sorted_values(forecasts_df, "num_messages", "symbol", "predicted_price")
        == expected
    )
    assert_one_document_per_row(collect_rows(forecasts_df), out)


def test_stream_does_not_start_if_training_fails(spark, tables, out):
    with pytest.raises(NoTrainingRows):
        streams.stream_forecast(spark, tables(), out.path)
    assert not out.exists()
