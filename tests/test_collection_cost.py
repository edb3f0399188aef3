"""Tests that collected candles are cheap to read, since the collector reads them several times."""

import json

from tests.building import timestamp_at, make_kline
from tests.comparing import collect_sorted_values
from wickline.plans.collector import CollectorPass
from wickline.storage.table import Table


def test_reading_collected_candles_does_not_shuffle_to_reindex(
    spark, tables, out, capsys
):
    responses = [
        (
            n,
            1,
            symbol,
            "1h",
            timestamp_at(),
            200,
            json.dumps([make_kline(timestamp_at(hours=h)) for h in range(n_klines)]),
        )
        for n, (symbol, n_klines) in enumerate(
            {"CUSDT": 1, "BUSDT": 0, "AUSDT": 2}.items()
        )
    ]
    runs = [(1, timestamp_at(), ["ausdt", "busdt", "cusdt"], None, None, False)]
    data_dir = tables(fetch_runs=runs, kline_responses=responses)
    candles_df = CollectorPass.of_tables(spark, data_dir, out.path).candles
    candles_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted_values(candles_df, "idx", "pair_idx", "n_fetched") == [
        (0, 0, 3),
        (1, 0, 3),
        (2, 2, 3),
    ]
    empty_pairs = Table(out / "empty_pairs").read().collect()
    assert empty_pairs == [(1, 1, "BUSDT", "B/USDT", "empty")]
