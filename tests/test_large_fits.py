"""Test training on large tables, lowering the row threshold so small inputs use that code path."""

import gc
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import GBTRegressor

from tests.building import (
    timestamp_at,
    make_candle,
    csv_text,
    make_kline,
    make_wave_series,
    make_candle_payload,
    write_tables,
)
from tests.comparing import collect_rows, collect_sorted_values
from tests.test_forecasts import make_fetch_run_tables
from wickline.functions.indicators import FEATURES
from wickline.models import forecaster, growth, pooled
from wickline.models.forecaster import Forecaster
from wickline.models.histogram_trees import TreeEnsemble
from wickline.models.store import ModelStore
from wickline.plans import collector, forecasts, trained, training
from wickline.settings import BoostingParams
from wickline.storage import workspace

FAST_BOOSTING = BoostingParams(trees=2)
FEATURE_COLUMNS = ["smooth", "stepped", "constant"]


@pytest.fixture
def count_as_large(monkeypatch):
    def force_large_fit() -> None:
        monkeypatch.setattr(forecaster, "LARGE_FIT_ROWS", 0)
        monkeypatch.setattr(GBTRegressor, "fit", None)

    return force_large_fit


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=3001)
    discrete = rng.integers(0, 5, 3001).astype(float)
    label = 100 + np.sin(continuous) * discrete + rng.normal(size=3001)
    pdf = pd.DataFrame(
        {"smooth": continuous, "stepped": discrete, "constant": 1.0, "label": label}
    )
    return spark.createDataFrame(pdf.assign(seq=pdf.index))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    series = {"A": make_wave_series(300), "B": make_wave_series(160, 1000.0)}
    rows = [
        (symbol, n, row)
        for symbol, rows in series.items()
        for n, row in enumerate(rows)
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        candles=[
            make_candle(seq, timestamp_at(n), symbol=s, **row)
            for seq, (s, n, row) in enumerate(rows)
        ],
        history_files=[(1, "a.csv", csv_text(make_wave_series(600)))],
        api_requests=[
            (
                1,
                timestamp_at(),
                "/predict",
                json.dumps({"ohlcv_data": [make_candle_payload()]}),
            )
        ],
        **make_fetch_run_tables(
            False,
            run1=[make_kline(timestamp_at(hours=n), 10.0 + n % 9) for n in range(40)],
        ),
    )


def collect_predictions(model: Forecaster, df) -> list[float]:
    return [
        price
        for _, price in collect_sorted_values(
            model.predict(df), "seq", "predicted_price"
        )
    ]


def test_large_fit_matches_spark_ml(examples, count_as_large, out):
    settings = BoostingParams(trees=7, max_depth=3)
    expected = Forecaster.fit(examples, settings, inputs=FEATURE_COLUMNS)
    count_as_large()
    ModelStore(out).save(Forecaster.fit(examples, settings, inputs=FEATURE_COLUMNS))
    model = ModelStore(out).load()
    assert collect_predictions(model, examples) == pytest.approx(
        collect_predictions(expected, examples), abs=1e-7
    )
    importances = [
        fitted.trees.featureImportances.toArray() for fitted in (model, expected)
    ]
    assert importances[0] == pytest.approx(importances[1])


def test_large_fit_is_independent_of_partitioning(
    examples, count_as_large, monkeypatch
):
    count_as_large()
    monkeypatch.setattr(pooled, "BINNING_ROWS", 500)
    settings = BoostingParams(trees=2, max_depth=2)
    expected = Forecaster.fit(examples.coalesce(1), settings, inputs=FEATURE_COLUMNS)
    monkeypatch.setattr(growth, "_MIN_TASK_ROWS", 1000)
    monkeypatch.setattr(growth, "_MAX_COLLECTED", 0)
    model = Forecaster.fit(
        examples.repartition(5, "label"), settings, inputs=FEATURE_COLUMNS
    )
    assert collect_predictions(model, examples) == collect_predictions(
        expected, examples
    )


@pytest.mark.parametrize("depth", [1, 5])
def test_only_first_root_node_aggregates_all_rows(depth, monkeypatch):
    inputs = (
        np.random.default_rng(0).normal(size=(12_000, TreeEnsemble.n_inputs)).round(1)
    )
    labels = np.sin(inputs[:, 0]) * inputs[:, 1] + inputs[:, 2]
    init_args = (
        inputs,
        len(labels),
        labels.mean(),
        np.ptp(labels),
        BoostingParams(max_depth=depth),
    )
    expected = TreeEnsemble.start(*init_args)
    grower = growth.TreeGrower(TreeEnsemble.start(*init_args))
    binned = expected.binned(inputs)
    targets = expected.targets(labels)
    while expected.n_trees < 4:
        expected.grow(*expected.histogram(binned, targets - expected.outputs(binned)))
    rows_per_level = []
    original_totals = TreeEnsemble.totals

    def totals_spy(trees, binned, *args):
        rows_per_level[-1] += binned.shape[1]
        return original_totals(trees, binned, *args)

    monkeypatch.setattr(TreeEnsemble, "totals", totals_spy)
    monkeypatch.setattr(growth, "_BATCH_ROWS", 5000)
    partitions = [("", binned[:, n::7], targets[n::7]) for n in range(7)]
    while grower.trees.n_trees < 4:
        rows_per_level.append(0)
        grower.add_level(grower.tally(0).over(partitions))
    assert (
        rows_per_level[0] == len(labels) and max(rows_per_level[1:]) <= len(labels) / 2
    )
    for name in ("split_inputs", "split_bins", "leaves"):
        assert np.array_equal(getattr(grower.trees, name), getattr(expected, name))


def test_worker_freezes_gc_only_once(spark):
    def get_gc_state_per_level(_):
        for _ in range(2):
            live_objects = [[] for _ in range(1000)]
            live_objects += growth._total({}, iter([]))
            yield gc.get_freeze_count(), any(
                obj is live_objects for obj in gc.get_objects()
            )

    workspace.ship_library(spark)
    gc_state_rdd = spark.sparkContext.parallelize([0], 1).flatMap(
        get_gc_state_per_level
    )
    (n_frozen, _), (_, new_objects_are_tracked) = gc_state_rdd.collect()
    assert n_frozen > 10_000 and new_objects_are_tracked


def test_large_fit_computes_scaler_stats_from_all_rows_without_per_row_vectors(
    examples, count_as_large, monkeypatch
):
    vector_counts = []
    original_fit = StandardScaler.fit

    def fit_spy(scaler, df):
        vector_counts.append(df.count())
        return original_fit(scaler, df)

    count_as_large()
    monkeypatch.setattr(StandardScaler, "fit", fit_spy)
    scaler = Forecaster.fit(
        examples, BoostingParams(1, 1), inputs=FEATURE_COLUMNS
    ).stages.stages[1]
    inputs = examples.toPandas()[FEATURE_COLUMNS]
    assert scaler.mean.toArray() == pytest.approx(inputs.mean().to_numpy(), rel=1e-12)
    assert scaler.std.toArray() == pytest.approx(inputs.std().to_numpy(), rel=1e-12)
    assert vector_counts == [3]


def test_large_fit_rejects_null_features(examples, count_as_large):
    count_as_large()
    with pytest.raises(ValueError, match="finite"):
        Forecaster.fit(
            examples.replace(4.0, None, "stepped"),
            FAST_BOOSTING,
            inputs=FEATURE_COLUMNS,
        )


def test_hyperparameter_tuning_on_large_history(spark, data, count_as_large, out):
    count_as_large()
    rows = collect_rows(training.tune_model(spark, data, out.path, FAST_BOOSTING))
    (best,) = [row for row in rows if row["best"]]
    assert best["valid_mae"] == min(row["valid_mae"] for row in rows)
    assert best["test_mae"] < ModelStore(out).load().mean_label / 10


def test_walk_forward_validation_on_large_history(spark, data, count_as_large):
    count_as_large()
    folds = collect_rows(
        training.run_walk_forward_validation(spark, data, FAST_BOOSTING)
    )
    assert [row["n_train"] for row in folds] == [92, 184, 276, 368]
    assert all(row["mae"] < row["mean_mae"] / 2 for row in folds)


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (training.retrain_and_promote, "mae"),
        (forecasts.forecast_intervals, "predicted_price"),
        (training.proxy_vs_history_error, "proxy_mae"),
        (training.feature_importance, "importance"),
        (collector.collect_ingest_forecast, "predicted_price"),
        (training.score_history, "predicted_price"),
        (training.boosting_curve, "rmse"),
        (forecasts.multi_step_forecast, "predicted_price"),
        (forecasts.request_forecast, "predicted_price"),
        (forecasts.symbol_forecasts, "predicted_price"),
        (training.fetch_and_train, "mae"),
        (training.return_forecast, "expected_change_pct"),
    ],
)
def test_jobs_train_on_large_tables(spark, data, count_as_large, job, output):
    count_as_large()
    rows = collect_rows(job(spark, data, settings=BoostingParams(trees=2, max_depth=2)))
    outputs = np.array([row[output] for row in rows], float)
    assert np.isfinite(outputs).all() and outputs.any()


@pytest.fixture
def derivations(monkeypatch) -> list:
    """Record each call that reads the stored candles to compute features."""
    calls = []
    original_read = trained.read_usable_candles
    monkeypatch.setattr(
        trained,
        "read_usable_candles",
        lambda *args: calls.append(args) or original_read(*args),
    )
    return calls


def test_retraining_computes_features_once(spark, data, derivations, out):
    report_df = training.retrain_and_promote(
        spark, data, out.path, BoostingParams(1, 1)
    )
    assert [row["n_test"] for row in collect_rows(report_df)] == [92, 92] and len(
        derivations
    ) == 1


def test_new_model_evaluation_reuses_materialized_features(spark, data, out):
    args = spark, data, out.path, BoostingParams(1, 1)
    with trained.history_model_and_rows(*args) as (model, test_df):
        assert not any("candles" in file for file in test_df.inputFiles())
        expected = collect_predictions(model, test_df)
    with trained.history_model_and_rows(*args) as (loaded_model, test_df):
        assert (
            len(expected) == 92
            and collect_predictions(loaded_model, test_df) == expected
        )


def test_forecast_intervals_compute_features_once(spark, data, derivations, out):
    intervals_df = forecasts.forecast_intervals(
        spark, data, out.path, BoostingParams(1, 1)
    )
    assert len(collect_rows(intervals_df)) == 92 and len(derivations) == 1


def test_proxy_vs_history_error_computes_features_once(spark, data, derivations, out):
    report_df = training.proxy_vs_history_error(
        spark, data, out.path, BoostingParams(1, 1)
    )
    assert collect_sorted_values(report_df, "symbol", "n_rows") == [
        ("A", 60),
        ("B", 32),
    ]
    assert len(derivations) == 1


@pytest.fixture
def copied_columns(monkeypatch) -> list[set[str]]:
    """Record the columns of each DataFrame that a job materializes to scratch storage."""
    column_sets, original_copy = [], workspace._copy

    def copy_spy(df, *args):
        column_sets.append(set(df.columns))
        return original_copy(df, *args)

    monkeypatch.setattr(workspace, "_copy", copy_spy)
    return column_sets


def test_standalone_training_materializes_only_required_columns(
    spark, data, copied_columns, out
):
    training.feature_importance(spark, data, out.path, BoostingParams(1, 1))
    assert copied_columns == [{"seq", "label", *FEATURES}]


def test_scoring_materializes_only_required_columns(spark, data, copied_columns, out):
    scores_df = training.score_history(
        spark, data, None, out.path, BoostingParams(1, 1)
    )
    assert len(collect_rows(scores_df)) == 458
    assert copied_columns == [{"seq", "symbol", "split", "close", "label", *FEATURES}]


def test_boosting_curve_computes_features_once(spark, data, derivations, out):
    curve_df = training.boosting_curve(spark, data, out.path, BoostingParams(1, 1))
    assert collect_sorted_values(curve_df, "split", "n_rows") == [
        ("test", 92),
        ("train", 366),
    ]
    assert len(derivations) == 1


def test_return_forecast_materializes_only_required_features(
    spark, data, copied_columns, out
):
    assert (
        len(
            collect_rows(
                training.return_forecast(spark, data, out.path, BoostingParams(1, 1))
            )
        )
        == 458
    )
    (columns,) = copied_columns
    assert columns & set(FEATURES) == {"price_change_pct", "ma_5", "ma_10", "ma_20"}


def test_serving_model_training_materializes_only_required_columns(
    spark, data, copied_columns, out
):
    model, _ = trained.load_or_train_forecaster(
        spark, data, out.path, BoostingParams(1, 1)
    )
    assert model.n_train == 479
    assert copied_columns == [{"file_id", "line_no", "split", "label", *FEATURES}]


def test_large_fit_scans_input_four_times(spark, examples, count_as_large):
    count_as_large()
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = examples.rdd.map(lambda row: rows_read.add(1) or row).toDF(
        examples.schema
    )
    assert (
        Forecaster.fit(instrumented_df, FAST_BOOSTING, inputs=FEATURE_COLUMNS).n_train
        == 3001
    )
    assert rows_read.value == 4 * 3001
