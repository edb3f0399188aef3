"""Check approximate aggregations against exact results, within their stated error bounds."""

from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests.building import timestamp_at, make_candle
from tests.comparing import group_rows, group_into_series, collect_rows, sql_rows
from wickline.plans import features, history, ingest, market
from wickline.sources.tables import read_table


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request) -> str:
    if request.param == "odd_data":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(request.param)


def assert_quantile(estimate: float, values, quantile: float) -> None:
    """Assert that the estimate is one of the n values, within 0.001 n + 1 of the target rank."""
    values = np.asarray(values)
    epsilon = 1e-9 * abs(estimate)
    min_rank = (values < estimate - epsilon).sum() + 1
    max_rank = (values <= estimate + epsilon).sum()
    rank_tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def test_return_quantiles(spark, data):
    changes = {
        symbol: [
            (curr["close"] / prev["close"] - 1) * 100
            for prev, curr in pairwise(rows)
            if prev["close"]
        ]
        for symbol, rows in group_into_series(sql_rows(data, "usable_candles")).items()
    }
    rows = collect_rows(market.return_quantiles(spark, data))
    counts = {symbol: len(values) for symbol, values in changes.items() if values}
    assert {row["symbol"]: row["n_changes"] for row in rows} == counts
    for row in rows:
        for percentile in (1, 5, 50, 95, 99):
            assert_quantile(
                row[f"p{percentile:02d}"], changes[row["symbol"]], percentile / 100
            )


def test_arrival_lag_quantiles(spark, data):
    messages = [
        m | {"day": m["arrived_at"].date()} for m in sql_rows(data, "message_candles")
    ]
    groups = group_rows(messages, "day", "partition_no")
    rows = collect_rows(ingest.arrival_lag_quantiles(spark, data))
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row["day"], row["partition_no"]]
        lags = [(m["arrived_at"] - m["ts"]).total_seconds() for m in group]
        assert (row["n_messages"], row["max_lag"]) == (len(lags), max(lags))
        for percentile in (50, 90, 99):
            assert_quantile(row[f"p{percentile}"], lags, percentile / 100)


def test_distinct_candle_counts(spark, data):
    keys_by_period = {}
    for row in collect_rows(
        read_table(spark, data, "candles").dropna(subset=["symbol", "ts"])
    ):
        day = row["ts"].date()
        period_starts = {
            "1d": day,
            "1w": day - timedelta(day.weekday()),
            "1M": day.replace(day=1),
        }
        for period in period_starts.items():
            keys_by_period.setdefault(period, []).append((row["symbol"], row["ts"]))
    rows = collect_rows(history.distinct_candle_counts(spark, data))
    assert len(rows) == len(keys_by_period)
    for row in rows:
        keys = keys_by_period[row["interval_code"], row["period_start"]]
        assert row["n_rows"] == len(keys)
        assert row["n_symbols"] == pytest.approx(len(dict(keys)), rel=0.05)
        assert row["n_candles"] == pytest.approx(len(set(keys)), rel=0.05)


def assert_clustered(regimes: pd.DataFrame, n_clusters: int) -> None:
    points = regimes[["move_pct", "volatility_pct"]].to_numpy()
    centroids = regimes.groupby("regime")[["centre_move", "centre_volatility"]].first()
    assert list(centroids.index) == list(range(n_clusters))
    assert centroids.values.tolist() == sorted(centroids.values.tolist())
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), regimes["regime"]]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    means = regimes.groupby("regime")[["move_pct", "volatility_pct"]].mean()
    assert np.abs(means.to_numpy() - centroids.to_numpy()).max() <= 0.01
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize(
    ("closes", "count"),
    [([5.0] * 9, 1), ([5.0] * 9 + [6.0], 2), ([1e6 + n * n for n in range(9)], 5)],
    ids=["one point", "two points", "points within one cell"],
)
def test_regime_count_drops_only_with_too_few_distinct_points(
    spark, tables, closes, count
):
    data = tables(
        candles=[
            make_candle(n, timestamp_at(n), close) for n, close in enumerate(closes)
        ]
    )
    assert_clustered(
        pd.DataFrame(collect_rows(market.market_regimes(spark, data))), count
    )


@pytest.mark.parametrize(
    "job",
    [
        features.feature_drift,
        features.feature_percentiles,
        features.standardize_features,
        market.market_regimes,
    ],
)
def test_insufficient_data_returns_empty_result(spark, tables, job):
    candles_without_train_split = [
        make_candle(n, timestamp_at(n), close=-1.0) for n in range(2)
    ]
    assert job(spark, tables(candles=candles_without_train_split)).isEmpty()
