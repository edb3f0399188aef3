"""Tests for JSON and CSV decoding. The malformed inputs are synthetic test data."""

import csv
import json
import math
from collections.abc import Iterator
from contextlib import suppress

from tests.building import (
    START,
    timestamp_at,
    csv_text,
    make_result_document,
    make_kline,
    make_wave_series,
    make_candle_payload,
)
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    sql_rows,
    collect_sorted_values,
)
from wickline.functions.candles import OHLCV_COLUMNS
from wickline.plans import collector, history, ingest, results
from wickline.session import with_defaults
from wickline.settings import CsvFormat
from wickline.sources.results import (
    parse_documents,
    read_result_files,
    get_valid_documents,
)
from wickline.sources.tables import read_table
from wickline.storage.table import Table


def omit_field(fields: dict, name: str) -> dict:
    return {key: value for key, value in fields.items() if key != name}


def malformed_json_variants(text: str) -> list[str]:
    """Return every truncation of a JSON string, plus variants with a prefix, a suffix or single quotes."""
    suffixes = [" x", "}", "]", ",", ",1", text, ",null]", ",{}]", ",null] junk"]
    extended = [
        text + suffix
        for suffix in [*suffixes, ",1]", ",[1]]", ',{"_seal":1}]', ",[", ',"']
    ]
    truncated = [text[:end] for end in range(len(text))]
    return [*truncated, *extended, "x" + text, text.replace('"', "'")]


def test_decoded_sample_messages_match_sql_reference(spark, medium_data):
    decoded_df = ingest.decode_messages(spark, medium_data)
    valid_df = decoded_df.filter("ok").drop("ok", "reason")
    expected = sql_rows(medium_data, "message_candles")
    assert_same_rows(
        valid_df, [{name: row[name] for name in valid_df.columns} for row in expected]
    )
    for row in collect_rows(decoded_df.filter("not ok")):
        assert row["reason"] and all(
            row[name] is None for name in ("symbol", "ts", *OHLCV_COLUMNS)
        )


def test_quarantines_messages_with_invalid_json_types(spark, tables, out):
    cases = [
        (make_candle_payload(symbol="", volume=3), None),
        (
            {"extra": {"close": "x"}, **dict(reversed(make_candle_payload().items()))},
            None,
        ),
        (make_candle_payload(symbol=5), "bad_symbol"),
        (make_candle_payload(symbol=["A"]), "bad_symbol"),
        (make_candle_payload(timestamp=1709251200), "bad_timestamp"),
        (make_candle_payload(open="10.0"), "bad_number"),
        (make_candle_payload(open="NaN"), "bad_number"),
        (make_candle_payload(open=True), "bad_number"),
        (make_candle_payload(open=[1.0]), "bad_number"),
        (make_candle_payload(volume=math.inf), "bad_number"),
        (omit_field(make_candle_payload(Close=1.0), "close"), "bad_number"),
        ([make_candle_payload()], "not_a_json_object"),
        (json.dumps(make_candle_payload()), "not_a_json_object"),
        (None, "not_a_json_object"),
    ]
    rows = [
        (n, 0, timestamp_at(), json.dumps(payload))
        for n, (payload, _) in enumerate(cases)
    ]
    decoded_df = ingest.decode_messages(spark, tables(topic_messages=rows), out.path)
    assert collect_sorted_values(decoded_df, "message_id", "reason") == [
        (n, c[1]) for n, c in enumerate(cases)
    ]
    quarantined = collect_sorted_values(
        Table(out / "quarantine").read(), "message_id", "payload"
    )
    assert quarantined == [(n, payload) for n, _, _, payload in rows[2:]]


def test_all_decoders_reject_malformed_json(spark, tables):
    nested_json = json.dumps(make_candle_payload(note={"tags": ["a", {"b": None}]}))
    upload_json = json.dumps(
        {"data": [make_candle_payload(), make_candle_payload()], "more": [[1]]}
    )
    data_dir = tables(
        topic_messages=[
            (n, 0, timestamp_at(), text)
            for n, text in enumerate(malformed_json_variants(nested_json))
        ],
        api_requests=[
            (n, timestamp_at(), "/ohlcv/batch", text)
            for n, text in enumerate(malformed_json_variants(upload_json))
        ],
        kline_responses=[
            (n, 1, "A", "1h", timestamp_at(), 200, text)
            for n, text in enumerate(
                malformed_json_variants(json.dumps([make_kline(), make_kline()]))
            )
        ],
        result_files=[
            (n, 1, 1, "batch_a.json", t)
            for n, t in enumerate(
                malformed_json_variants(make_result_document(timestamp_at()))
            )
        ],
    )
    assert set(
        collect_sorted_values(ingest.decode_messages(spark, data_dir), "ok")
    ) == {(False,)}
    assert ingest.request_candles(spark, data_dir).isEmpty()
    assert set(
        collect_sorted_values(collector.fetch_outcomes(spark, data_dir), "outcome")
    ) == {("bad_body",)}
    assert results.read_result_documents(spark, data_dir).isEmpty()


def test_request_elements_accept_numeric_strings(spark, tables):
    valid_values = ["10.5", "-1e-3", "+.5", 7, 1e-7, "Infinity", "-Infinity", math.inf]
    invalid_values = [
        "",
        "1,5",
        "1f",
        "0x1p3",
        "nan",
        "--",
        "1e",
        "1NaN",
        None,
        True,
        [1],
        {"a": 1},
    ]
    elements = [
        make_candle_payload(open=value) for value in valid_values + invalid_values
    ]
    elements += [
        None,
        3,
        [make_candle_payload()],
        json.dumps(make_candle_payload()),
        make_candle_payload(symbol=1),
        make_candle_payload(timestamp=None),
    ]
    data_dir = tables(
        api_requests=[
            (1, timestamp_at(), "/predict", json.dumps({"ohlcv_data": elements}))
        ]
    )
    rows = collect_sorted_values(
        ingest.request_candles(spark, data_dir), "idx", "well_formed", "open", "symbol"
    )
    expected = [(True, float(value), "A") for value in valid_values]
    expected += [(False, None, None)] * (len(elements) - len(valid_values))
    assert rows == [(idx, *row) for idx, row in enumerate(expected)]


def test_each_route_expects_its_own_envelope(spark, tables):
    bodies = [
        make_candle_payload(),
        {"data": [make_candle_payload()] * 2},
        {"ohlcv_data": [make_candle_payload()] * 3},
        [make_candle_payload()],
        {"data": {}},
    ]
    routes = ["/ohlcv/add", "/predict/single", "/ohlcv/batch", "/predict", "/Predict"]
    requests = [
        (10 * route_idx + body_idx, timestamp_at(), route, json.dumps(body))
        for route_idx, route in enumerate(routes)
        for body_idx, body in enumerate(bodies)
    ]
    candles_df = ingest.request_candles(spark, tables(api_requests=requests))
    expected_single = [
        (route_offset + body_idx, body_idx == 0)
        for route_offset in (0, 10)
        for body_idx in (0, 1, 2, 4)
    ]
    expected_batch = [(21, True)] * 2 + [(32, True)] * 3
    assert (
        collect_sorted_values(candles_df, "request_id", "well_formed")
        == expected_single + expected_batch
    )


def test_duplicate_json_keys_use_last_value(spark, tables):
    text = '{"close": 1, ' + json.dumps(make_candle_payload(close=7.0))[1:]
    data_dir = tables(
        api_requests=[(1, timestamp_at(), "/ohlcv/add", text)],
        topic_messages=[(1, 0, timestamp_at(), text)],
    )
    assert collect_sorted_values(ingest.request_candles(spark, data_dir), "close") == [
        (7.0,)
    ]
    assert collect_sorted_values(ingest.decode_messages(spark, data_dir), "close") == [
        (7.0,)
    ]


def test_quarantines_invalid_klines_without_affecting_valid_ones(spark, tables, out):
    open_time_ms, *rest = make_kline(volume=700.0)
    cases = [
        ([open_time_ms, *rest], None),
        ([open_time_ms, 10, 11, 9, 10, {"any": "thing"}, None, 7e2, "spare"], None),
        ([open_time_ms, *rest[:5]], "missing_slot"),
        ({"0": open_time_ms}, "missing_slot"),
        (None, "missing_slot"),
        ([str(open_time_ms), *rest], "bad_open_time"),
        ([open_time_ms + 0.0, *rest], "bad_open_time"),
        ([-1, *rest], "bad_open_time"),
        ([2**62, *rest], "bad_open_time"),
        (make_kline(open="n/a"), "bad_number"),
        (make_kline(open="1e999"), "bad_number"),
        ([open_time_ms, math.nan, *rest[1:]], "bad_number"),
    ]
    body = json.dumps([element for element, _ in cases])
    data_dir = tables(
        kline_responses=[(1, 1, "USDTAUSDT", "1h", timestamp_at(), 200, body)]
    )
    decoded_df = collector.decode_klines(spark, data_dir, out.path)
    rows = collect_sorted_values(decoded_df, "idx", "symbol", "ts", *OHLCV_COLUMNS)
    assert rows[:2] == [
        (idx, "/USDTA/USDT", START, 10, 11, 9, 10, 700) for idx in (0, 1)
    ]
    assert all(row[2:] == (None,) * 6 for row in rows[2:])
    reasons = collect_sorted_values(Table(out / "quarantine").read(), "idx", "reason")
    assert reasons == [(idx, reason) for idx, (_, reason) in enumerate(cases) if reason]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tables, out):
    first_file_lines = [
        '\ufeff"volume",symbol,close,low,high,open,timestamp',
        '5,"A,""b""", 4 ,3,2,"1",2024-02-26 01:00:00.1234567+01:00',
        "",
        "5,,4,3,2,1,soon",
        "5,A,4,3,2,1",
        "5,A,4,3,2,1,,",
        "5,A,NaN,3,2,1,",
        '5,A,"4,0",3,2,1,',
        '5," A ",4,3,2,1e0,""',
    ]
    texts = ["\r\n".join(first_file_lines), "open,high,low,close,volume\n1,2,3,4,5\n"]
    texts += ["Open,high,low,close,volume\n1,2,3,4,5", "", None]
    data_dir = tables(
        history_files=[(n, "a.csv", text) for n, text in enumerate(texts)]
    )
    history_df = history.load_history_csv(spark, data_dir, out.path)
    assert collect_sorted_values(history_df, "file_id", "line_no", "symbol", "ts") == [
        (0, 2, 'A,"b"', timestamp_at(microseconds=123_456)),
        (0, 4, None, None),
        (0, 9, " A ", None),
        (1, 2, None, None),
    ]
    assert set(collect_sorted_values(history_df, *OHLCV_COLUMNS)) == {(1, 2, 3, 4, 5)}
    assert collect_sorted_values(
        Table(out / "quarantine").read(), "file_id", "line_no", "reason"
    ) == [
        (0, 5, "wrong_field_count"),
        (0, 6, "wrong_field_count"),
        (0, 7, "bad_number"),
        (0, 8, "bad_number"),
        (2, 1, "missing_column"),
        (3, 1, "missing_column"),
        (4, 1, "no_text"),
    ]


def test_reads_csv_from_disk_with_custom_dialect(spark, tables, tmp_path):
    text = "symbol|open|high|low|close|volume\n'É|''x'''|1|2|3|4|5\nB|1|2|3|4|6\n"
    (tmp_path / "prices.csv").write_text(text, encoding="iso-8859-1")
    dialect = CsvFormat(encoding="iso-8859-1", delimiter="|", quote="'")
    history_df = history.load_history_csv(
        spark, tables(), csv_path=str(tmp_path), dialect=dialect
    )
    assert collect_sorted_values(history_df, "line_no", "symbol", "volume") == [
        (2, "É|'x'", 5),
        (3, "B", 6),
    ]


def test_csv_split_across_partitions_preserves_header_and_line_numbers(
    spark, tables, out
):
    text = "\ufeff" + csv_text(make_wave_series(300)).replace(
        "52.0\n", "52.0\r\n\n"
    ).replace(",53.0", "")
    (out / "long.csv").create_text(text)
    data_dir = tables(history_files=[(1, "long.csv", text)])
    with with_defaults(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        disk_df = history.load_history_csv(spark, data_dir, csv_path=out.path)
    assert disk_df.count() > 250
    table_df = history.load_history_csv(spark, data_dir)
    assert_same_rows(disk_df.drop("file_id"), table_df.drop("file_id"))


def test_invalid_document_field_does_not_affect_other_fields(spark, tables):
    documents = [
        {
            "batch_id": 7,
            "batch_statistics": [1],
            "prediction": {"symbol": " A ", "x": {}},
        },
        {
            "timestamp": "2024-02-26T02:00:00+02:00",
            "batch_statistics": {"num_messages": "many", "avg_close": 2},
            "prediction": {
                "current_price": {"symbol": "B"},
                "symbol": 1,
                "predicted_price": 3.5,
            },
        },
    ]
    files = [
        (n, 1, 1, "batch_.json", json.dumps(fields))
        for n, fields in enumerate(documents)
    ]
    rows = collect_rows(
        results.read_result_documents(spark, tables(result_files=files)).sort("file_id")
    )
    populated_fields = [
        {name: value for name, value in list(row.items())[3:] if value} for row in rows
    ]
    assert populated_fields == [
        {"symbol": " A "},
        {"written_at": START, "avg_close": 2.0, "predicted_price": 3.5},
    ]


def test_reads_valid_result_files_from_disk(spark, tmp_path):
    (tmp_path / "batch_1.json").write_text(make_result_document(timestamp_at(), 12.5))
    (tmp_path / "batch_2.json").write_text(make_result_document(timestamp_at())[:-1])
    (tmp_path / "summary.json").write_text(make_result_document(timestamp_at()))
    documents_df = get_valid_documents(
        parse_documents(read_result_files(spark, str(tmp_path), request_id=4))
    )
    assert collect_sorted_values(
        documents_df, "request_id", "file_name", "current_price"
    ) == [(4, "batch_1.json", 12.5)]


def parse_valid_csv_candles(text: str) -> Iterator[tuple]:
    """Yield valid candle rows from CSV text, using Python's csv module as the reference parser."""
    header, *lines = [
        next(csv.reader([line]), []) for line in text.lstrip("\ufeff").split("\n")
    ]
    for line_no, cells in enumerate(lines, 2):
        with suppress(KeyError, ValueError):
            fields = dict(zip(header, cells, strict=True))
            values = [float(fields[name]) for name in OHLCV_COLUMNS]
            if all(map(math.isfinite, values)):
                yield line_no, fields.get("symbol") or None, *values


def test_sample_csv_parsing_matches_python_csv_reader(spark, large_data):
    files = collect_sorted_values(
        read_table(spark, large_data, "history_files"), "file_id", "file_text"
    )
    expected = [
        (file_id, *line)
        for file_id, text in files
        for line in parse_valid_csv_candles(text or "")
    ]
    history_df = history.load_history_csv(spark, large_data)
    assert (
        collect_sorted_values(
            history_df, "file_id", "line_no", "symbol", *OHLCV_COLUMNS
        )
        == expected
    )
