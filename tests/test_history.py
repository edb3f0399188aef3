"""Test the persisted output and idempotency of history and feature jobs."""

import csv
import json
from pathlib import Path

import pytest

from tests.building import (
    EDGE_CASE_SYMBOLS,
    timestamp_at,
    make_candle,
    make_result_document,
    make_message,
)
from tests.comparing import (
    assert_same_rows,
    group_rows,
    group_into_series,
    collect_rows,
    sql_rows,
    collect_sorted_values,
)
from wickline.functions.candles import OHLCV_COLUMNS
from wickline.plans import features, history, results
from wickline.settings import CsvFormat
from wickline.sources.history_csv import HEADER, CsvExport
from wickline.sources.tables import read_table
from wickline.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from wickline.storage.table import Table


def test_union_of_accepted_and_quarantined_candles_equals_input(spark, odd_data, out):
    history.validate_history(spark, odd_data, out.path)
    quarantined_df = Table(out / "quarantine").read()
    assert ("ok",) not in collect_sorted_values(quarantined_df, "verdict")
    combined_df = (
        Table(out / "accepted").read().unionByName(quarantined_df.drop("verdict"))
    )
    assert_same_rows(combined_df, read_table(spark, odd_data, "candles"))


@pytest.mark.parametrize("dialect", [CsvFormat(), CsvFormat(delimiter=";", quote="'")])
def test_csv_export_is_partitioned_by_symbol_and_sorted(spark, tables, out, dialect):
    symbols = [*EDGE_CASE_SYMBOLS[1:], "HOT/USDT", "a\nb", "a\r\nb", "it's;", "\\", " "]
    symbols += ["null", "#", '""']
    rows = [
        make_candle(
            9 * n + k, timestamp_at(microseconds=-(k // 2)), 0.1 + 1e-7 * k, symbol
        )
        for n, symbol in enumerate(symbols)
        for k in range(4)
    ]
    history.export_history_csv(
        spark, tables(candles=[make_candle(0, timestamp_at())]), out.path, dialect
    )
    data = tables(candles=rows)
    expected = sql_rows(data, "export_history_csv")
    assert_same_rows(
        history.export_history_csv(spark, data, out.path, dialect), expected
    )
    export = CsvExport(out / "csv", dialect)
    assert_same_rows(export.read(), expected)
    (folder,) = export.table.folders()
    assert len(list(Path(folder).glob("pair=*"))) == len(symbols)
    for file in Path(folder).rglob("*.csv"):
        with file.open(newline="", encoding=dialect.encoding) as stream:
            header, *lines = csv.reader(
                stream, delimiter=dialect.delimiter, quotechar=dialect.quote
            )
        assert tuple(header) == HEADER and len({line[1] for line in lines}) == 1
        assert lines == sorted(lines, key=lambda line: (line[0], float(line[5])))


def assert_backfilled_in_order(messages: list[dict], data: str) -> None:
    messages_by_key = group_rows(messages, "message_key")
    candles_by_symbol = group_into_series(sql_rows(data, "usable_candles"))
    assert len(messages_by_key) == len(candles_by_symbol)
    for symbol, candles in candles_by_symbol.items():
        assert [
            (m["seq"], json.loads(m["payload"])) for m in messages_by_key[symbol,]
        ] == [
            (
                c["seq"],
                {"timestamp": c["ts"].isoformat(), **{n: c[n] for n in HEADER[1:]}},
            )
            for c in candles
        ]


def test_backfill_preserves_order_per_symbol(spark, odd_data, out):
    result_df = history.replay_history_to_topic(spark, odd_data, out.path)
    published_df = FolderTopic(out / "topic").read()
    assert_backfilled_in_order(
        collect_rows(published_df.orderBy("message_id")), odd_data
    )
    assert_same_rows(result_df, published_df.select(*result_df.columns))


def test_kafka_backfill_publishes_in_ordered_batches(
    spark, odd_data, tiny_slices, monkeypatch
):
    batches = []
    topic = KafkaTopic(spark, "made-up.invalid:9092")
    monkeypatch.setattr(
        topic, "publish", lambda messages: batches.append(collect_rows(messages))
    )
    history.replay_history_to_topic(spark, odd_data, topic=topic)
    assert len(batches) > 5
    assert_backfilled_in_order([row for batch in batches for row in batch], odd_data)


def test_kafka_message_ids_increase_within_partition(spark):
    records_df = spark.sql(
        "SELECT *, current_timestamp() AS timestamp, encode('ż', 'utf-8') AS value "
        "FROM VALUES (2, 7L), (0, 8L), (0, 7L) AS positions(partition, offset)"
    )
    rows = collect_sorted_values(
        from_kafka_records(records_df), "message_id", "partition_no", "payload"
    )
    assert len({row[0] for row in rows}) == 3
    assert [row[1:] for row in rows] == [(0, "ż"), (2, "ż"), (0, "ż")]


def test_repeated_merge_leaves_ohlcv_values_unchanged(spark, tables, out):
    data = tables(
        candles=[make_candle(n, timestamp_at(n)) for n in range(3)],
        topic_messages=[
            make_message(1, timestamp_at(9), timestamp_at(1)),
            make_message(2, timestamp_at(9), timestamp_at(2), close=12.0),
            make_message(3, timestamp_at(8), timestamp_at(2), close=13.0),
            make_message(4, timestamp_at(9), timestamp_at(3)),
            make_message(5, timestamp_at(9), timestamp_at(0), high=1.0),
            (6, 0, timestamp_at(9), "made-up junk"),
        ],
    )
    first_df = history.merge_topic_into_history(spark, data, out.path)
    assert [
        row[1:] for row in collect_sorted_values(first_df, "ts", "close", "action")
    ] == [
        (10, "kept"),
        (10, "unchanged"),
        (12, "updated"),
        (10, "inserted"),
    ]
    quarantined = collect_sorted_values(
        Table(out / "quarantine").read(), "message_id", "reason"
    )
    assert quarantined == [(5, "close_out_of_range"), (6, "not_a_json_object")]
    second_df = history.merge_topic_into_history(spark, data, out.path)
    assert collect_sorted_values(
        second_df, "ts", *OHLCV_COLUMNS
    ) == collect_sorted_values(first_df, "ts", *OHLCV_COLUMNS)


def test_feature_refresh_is_idempotent(spark, odd_data, out):
    first_result = collect_rows(features.refresh_features(spark, odd_data, out.path))
    assert_same_rows(features.refresh_features(spark, odd_data, out.path), first_result)


def test_refresh_after_ten_day_gap_is_complete_and_rewrites_only_affected_rows(
    spark, tables, out
):
    def refresh(rows: list[tuple]) -> list[int]:
        data = tables(candles=rows)
        stored_df = features.refresh_features(spark, data, out.path).drop("refreshed")
        assert_same_rows(
            stored_df,
            features.technical_features(spark, data).select(*stored_df.columns),
        )
        written_df = spark.read.parquet(Table(out / "features").folders()[-1])
        return [seq for (seq,) in collect_sorted_values(written_df, "seq")]

    daily = [
        make_candle(
            n, timestamp_at(days=n), 10.0 + n * n % 7, loaded_at=timestamp_at(days=n)
        )
        for n in range(20)
    ]
    assert refresh(daily[:10]) == [7, 8, 9]
    late_candle = make_candle(
        99, timestamp_at(days=7.5), loaded_at=timestamp_at(days=10)
    )
    assert refresh([*daily, late_candle]) == [*range(8, 20), 99]
    backdated_candle = make_candle(
        100, timestamp_at(days=2.5), loaded_at=timestamp_at(days=3)
    )
    assert refresh([*daily, late_candle, backdated_candle]) == [17, 18, 19]


def test_training_set_is_partitioned_by_split_and_scaling_params_are_saved(
    spark, tables, out
):
    data = tables(candles=[make_candle(n, timestamp_at(n), 10.0 + n) for n in range(6)])
    features.training_set(spark, data, out.path)
    (folder,) = Table(out / "training_set").folders()
    assert collect_sorted_values(spark.read.parquet(f"{folder}/split=test"), "seq") == [
        (4,)
    ]
    features.standardize_features(spark, data, out.path)
    scaling = {
        row["feature"]: row for row in collect_rows(Table(out / "scaling").read())
    }
    assert len(scaling) == 14
    assert (scaling["open"]["mean"], scaling["open"]["deviation"]) == pytest.approx(
        (11.5, 1.25**0.5)
    )
    assert (scaling["volume"]["mean"], scaling["volume"]["deviation"]) == (5, 1)


def test_rerun_replaces_only_its_own_results_even_when_empty(spark, tables, out):
    def replace_results(*files):
        stored_df = results.replace_run_results(
            spark, tables(result_files=files), out.path
        )
        return collect_sorted_values(stored_df, "file_id", "request_id")

    document = make_result_document(timestamp_at())
    assert (
        len(replace_results(*[(n, n, 1, "batch_a.json", document) for n in (1, 2, 3)]))
        == 3
    )
    rerun_files = [
        (4, 1, 2, "batch_a.json", document),
        (5, 2, 2, "batch_a.json", document[:9]),
    ]
    assert (
        replace_results(*rerun_files)
        == replace_results(*rerun_files)
        == [(3, 3), (4, 1)]
    )
