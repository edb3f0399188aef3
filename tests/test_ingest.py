"""Test the responses, published messages and quarantined records of ingest jobs."""

import json
import math

from tests.building import timestamp_at, make_candle_payload
from tests.comparing import collect_rows, collect_sorted_values
from wickline.plans import ingest
from wickline.sources.topic import FolderTopic
from wickline.storage.table import Table


def make_requests(route, *bodies):
    return [
        (n, timestamp_at(), route, json.dumps(body)) for n, body in enumerate(bodies)
    ]


def test_publishes_valid_candles_unless_batch_is_malformed(spark, tables, out):
    valid = [
        make_candle_payload(low=10.0),
        make_candle_payload(high=10.0),
        make_candle_payload(open=99.0, volume=-1.0, timestamp="junk"),
    ]
    invalid = [
        make_candle_payload(high=9.99, symbol="B"),
        make_candle_payload(high="NaN", symbol="C"),
    ]
    bodies = [
        {"data": invalid[:1] + valid + invalid[1:]},
        {"data": []},
        {"data": [make_candle_payload(), None]},
    ]
    data = tables(api_requests=make_requests("/ohlcv/batch", *bodies))
    reports_df = ingest.ingest_candle_batches(spark, data, out.path)
    errors = [{"idx": 0, "symbol": "B"}, {"idx": 4, "symbol": "C"}]
    assert collect_sorted_values(reports_df, *reports_df.columns) == [
        (0, "completed", 5, 3, 2, errors),
        (1, "completed", 0, 0, 0, None),
        (2, "schema_error", None, None, None, None),
    ]
    published = collect_rows(FolderTopic(out / "topic").read().orderBy("idx"))
    assert [json.loads(row["payload"]) for row in published] == valid
    quarantined = collect_sorted_values(
        Table(out / "quarantine").read(), "request_id", "idx", "symbol", "reason"
    )
    assert quarantined == [
        (0, 0, "B", "close_out_of_range"),
        (0, 4, "C", "close_out_of_range"),
        (2, None, None, "schema_error"),
    ]


def test_single_candles_get_a_response_and_are_published_or_quarantined(
    spark, tables, out
):
    bodies = [
        make_candle_payload(open="NaN"),
        make_candle_payload(close=math.nan),
        make_candle_payload(low=11.0),
        {"symbol": "A"},
        "candle",
    ]
    data = tables(api_requests=make_requests("/ohlcv/add", *bodies))
    reports_df = ingest.ingest_single_candles(spark, data, out.path)
    assert collect_sorted_values(reports_df, "request_id", "status", "symbol") == [
        (0, "success", "A"),
        (1, "invalid", "A"),
        (2, "invalid", "A"),
        (3, "schema_error", None),
        (4, "schema_error", None),
    ]
    assert collect_sorted_values(
        FolderTopic(out / "topic").read(), "request_id", "message_key"
    ) == [(0, "A")]
    quarantined = collect_sorted_values(
        Table(out / "quarantine").read(), "request_id", "payload"
    )
    assert [request_id for request_id, _ in quarantined] == [1, 2, 3, 4]
    assert quarantined[-1] == (4, '"candle"')


def test_reruns_publish_accepted_candles_exactly_once_with_increasing_ids(
    spark, tables, out
):
    topic = FolderTopic(out / "shared")
    bodies = [{"data": [make_candle_payload(), make_candle_payload()]}] * 2
    for folder, n_uploads in ("a", 1), ("a", 1), ("b", 1), ("a", 2):
        data = tables(api_requests=make_requests("/ohlcv/batch", *bodies[:n_uploads]))
        ingest.ingest_candle_batches(spark, data, f"{out}/{folder}", topic)
    published = collect_sorted_values(topic.read(), "message_id", "request_id", "idx")
    assert [row[1:] for row in published] == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert len({row[0] for row in published}) == 4
