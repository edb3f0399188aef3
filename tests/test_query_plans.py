"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from wickline.plans import collector, features, history, ingest, market, results


@pytest.fixture
def plan_of(spark, odd_data, capsys):
    def explain(job) -> str:
        job(spark, odd_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (collector.fetch_outcomes, 0),
        (ingest.request_candles, 0),
        (features.proxy_features, 0),
        (features.technical_features, 1),
        (history.price_spikes, 1),
        (market.symbol_stats, 1),
        (market.resample_candles, 2),
    ],
)
def test_shuffle_count(plan_of, tiny_slices, job, shuffles):
    assert plan_of(job).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "job", [features.technical_features, history.price_spikes, market.hindsight_signals]
)
def test_long_series_is_partitioned_by_slice(plan_of, tiny_slices, job):
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, _slice#\d+", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        collector.serve_fetch_specs,
        market.return_correlations,
        results.forecast_outcomes,
    ],
)
def test_uses_equi_joins_without_python_udfs(plan_of, tiny_slices, job):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [collector.fetch_outcomes, ingest.request_candles, ingest.arrival_lag_quantiles],
)
def test_json_is_parsed_once(plan_of, job):
    assert plan_of(job).count("from_json(") == 1


def test_recent_candles_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(market.recent_candles))


def test_scans_prune_columns_and_push_down_route_filter(plan_of):
    assert "loaded_at" not in plan_of(features.technical_features)
    assert "PushedFilters: [In(route" in plan_of(ingest.request_candles)
