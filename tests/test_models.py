"""Tests for model training, persistence and evaluation. Small ensembles keep the tests fast."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import (
    timestamp_at,
    make_candle,
    csv_text,
    make_wave_series,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    sql_rows,
    collect_sorted_values,
)
from wickline.functions.indicators import FEATURES
from wickline.models import per_symbol
from wickline.models.forecaster import Forecaster, NoTrainingRows
from wickline.models.histogram_trees import TreeEnsemble
from wickline.models.per_symbol import SymbolModels
from wickline.models.store import ModelStore, ModelUnavailable
from wickline.plans import features, forecasts, training
from wickline.plans.trained import load_labelled_history, load_or_train_forecaster
from wickline.settings import BoostingParams
from wickline.storage.files import Location
from wickline.storage.table import CommitLog, Table
from wickline.storage.workspace import checkpoint_root

FAST_BOOSTING = BoostingParams(trees=3)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    """Write learnable series at three price levels, plus series too short to train on or label."""
    series = {
        "A": make_wave_series(300),
        "B": make_wave_series(160, 1000.0),
        "": make_wave_series(40, 20.0),
    }
    series |= {
        "TWO": make_wave_series(2),
        "ONE": make_wave_series(1),
        "ZERO": [*make_wave_series(8, 5.0), {"close": 0.0}],
    }
    rows = [
        (symbol, n, row)
        for symbol, candles in series.items()
        for n, row in enumerate(candles)
    ]
    return write_tables(
        tmp_path_factory.mktemp("learnable"),
        candles=[
            make_candle(seq, timestamp_at(n), symbol=s, **row)
            for seq, (s, n, row) in enumerate(rows)
        ],
        history_files=[
            (1, "a.csv", csv_text(make_wave_series(600))),
            (2, "b.csv", csv_text(make_wave_series(2))),
        ],
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def scores(spark, data, model_dir) -> pd.DataFrame:
    """Train and save a model, then return the labelled rows with predictions, sorted by time."""
    scored = collect_rows(
        training.score_history(spark, data, None, model_dir, FAST_BOOSTING)
    )
    labelled = pd.DataFrame(sql_rows(data, "training_set"))
    assert len(scored) == len(labelled)
    merged = labelled.merge(
        pd.DataFrame(scored), on=["seq", "symbol", "split", "label"]
    )
    return merged.assign(error=abs(merged.predicted_price - merged.label)).sort_values(
        ["ts", "seq"]
    )


@pytest.fixture(scope="module")
def model(spark, scores, model_dir) -> Forecaster:
    return ModelStore(Location(spark, model_dir)).load()


def test_default_boosting_params():
    assert BoostingParams() == BoostingParams(
        trees=100, max_depth=5, learning_rate=0.1, seed=42
    )


def test_train_from_csv_beats_mean_baseline_on_test_split(spark, data, out):
    report = training.train_from_csv(
        spark, data, out.path, f"{out}/model", FAST_BOOSTING
    )
    train_metrics, test_metrics = collect_rows(report.orderBy(F.desc("split")))
    labels = np.array([row["close"] for row in make_wave_series(600)[1:480]])
    assert (train_metrics["n_rows"], test_metrics["n_rows"]) == (479, 121)
    assert train_metrics["mean_mae"] == pytest.approx(
        np.abs(labels - labels.mean()).mean()
    )
    assert (
        test_metrics["mae"] < test_metrics["mean_mae"] / 5 and test_metrics["r2"] > 0.95
    )
    assert_same_rows(Table(out / "report").read(), report)
    assert ModelStore(out / "model").load().settings == FAST_BOOSTING


def test_empty_training_split_raises_and_saves_no_model(spark, tables, out):
    data = tables(history_files=[(1, "a.csv", csv_text(make_wave_series(2)))])
    with pytest.raises(NoTrainingRows):
        training.train_from_csv(spark, data, model_dir=out.path)
    with pytest.raises(ModelUnavailable):
        ModelStore(out).load()


def test_load_or_train_loads_valid_model_and_retrains_corrupt_model(
    spark, data, out, monkeypatch
):
    params = BoostingParams(trees=1, max_depth=2)
    assert load_or_train_forecaster(spark, data, out.path, params)[1] == "trained"
    with monkeypatch.context() as patch:
        patch.delattr(Forecaster, "fit")
        assert load_or_train_forecaster(spark, data, out.path, params)[1] == "loaded"
    (scaler_file,) = Path(ModelStore(out).serving_folder().path).rglob(
        "*Scaler*/data/*.parquet"
    )
    scaler_file.write_text("made-up damage")
    assert load_or_train_forecaster(spark, data, out.path, params)[1] == "trained"
    assert ModelStore(out).load().n_train == 479


def test_promotes_only_strictly_better_model(spark, data, out):
    def retrain_and_get_serving_candidate():
        rows = collect_rows(
            training.retrain_and_promote(spark, data, out.path, FAST_BOOSTING)
        )
        (serving_row,) = [row for row in rows if row["serving"]]
        assert serving_row["mae"] == min(row["mae"] for row in rows)
        assert ModelStore(out).load().n_train == serving_row["n_train"]
        return serving_row["candidate"]

    assert retrain_and_get_serving_candidate() == "retrained"
    assert len(CommitLog(out)) == 2
    assert retrain_and_get_serving_candidate() == "current"


def test_return_model_beats_zero_change_baseline(spark, data, out):
    predictions = pd.DataFrame(
        collect_rows(training.return_forecast(spark, data, out.path, FAST_BOOSTING))
    )
    assert predictions.target_pct.between(-5, 5).all()
    growth_factor = 1 + predictions.expected_change_pct / 100
    assert np.allclose(
        predictions.predicted_price, predictions.current_price * growth_factor
    )
    for _, split in predictions.groupby("split"):
        abs_errors = abs(split.expected_change_pct - split.target_pct)
        assert abs_errors.mean() < abs(split.target_pct).mean()
    assert (
        ModelStore(out / "returns").load().n_train
        == (predictions.split == "train").sum()
    )


def test_per_symbol_trees_are_independent_of_partitioning(
    spark, data, out, monkeypatch
):
    monkeypatch.setattr(per_symbol, "_TREES_PER_COPY", 2)
    monkeypatch.setattr(per_symbol, "BINNING_ROWS", 100)
    params = BoostingParams(trees=3, max_depth=2, learning_rate=0.5)
    unpartitioned_df = training.train_per_symbol_models(
        spark, data, f"{out}/whole", params
    )
    partitioned_df = training.train_per_symbol_models(
        spark, data, f"{out}/split", params, part_rows=50
    )
    assert_same_rows(partitioned_df, unpartitioned_df)
    tree_columns = "symbol", "cuts", "split_inputs", "split_bins", "leaves"
    models = [SymbolModels(out / name).table.read() for name in ("whole", "split")]
    assert collect_sorted_values(models[0], *tree_columns) == collect_sorted_values(
        models[1], *tree_columns
    )


def test_partitioned_symbol_runs_one_job_per_tree_level(spark, data, out):
    labelled_df = load_labelled_history(spark, data)
    sc = spark.sparkContext

    def count_jobs(n_trees: int) -> int:
        job_group = f"divided-{n_trees}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            SymbolModels(out / job_group, part_rows=200).fit(
                labelled_df, BoostingParams(n_trees, max_depth=2)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    extra_levels = 2 * 5
    assert extra_levels / 2 < count_jobs(6) - count_jobs(1) < 2 * extra_levels


def test_training_cleans_up_checkpoint_files(spark, data, out):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(checkpoint_root(spark).removeprefix("file:")).rglob("part-*"))

    files_before = list_checkpoint_files()
    training.train_from_csv(spark, data, out.path, f"{out}/model", FAST_BOOSTING)
    assert list_checkpoint_files() <= files_before


def fit_exhaustive_tree(
    inputs: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return the fitted values."""

    def squared_error(left_mask: np.ndarray) -> float:
        return sum(targets[mask].var() * mask.sum() for mask in (left_mask, ~left_mask))

    splits = [
        column <= value for column in inputs.T for value in np.unique(column)[:-1]
    ]
    fitted = np.full(len(targets), targets.mean())
    if depth and splits:
        left_mask = min(splits, key=squared_error)
        for mask in (left_mask, ~left_mask):
            fitted[mask] = fit_exhaustive_tree(inputs[mask], targets[mask], depth - 1)
    return fitted


def fit_boosted_trees(
    inputs: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> np.ndarray:
    """Fit boosted trees from histograms summed over two partitions and return the fitted values."""
    inputs = np.pad(inputs, [(0, 0), (0, len(FEATURES) - inputs.shape[1])])
    ensemble = TreeEnsemble.start(
        inputs, len(labels), labels.mean(), np.ptp(labels), params
    )
    binned = ensemble.binned(inputs)
    while ensemble.n_trees < params.trees:
        residuals = ensemble.targets(labels) - ensemble.outputs(binned)
        ensemble.grow(
            *np.sum(
                [ensemble.histogram(binned[:, n::2], residuals[n::2]) for n in (0, 1)],
                0,
            )
        )
    return ensemble.predict(inputs)


def test_histogram_trees_match_exhaustive_boosting():
    rng = np.random.default_rng(0)
    inputs = np.column_stack([rng.normal(size=80), rng.integers(0, 4, 80), np.ones(80)])
    labels = np.sin(inputs[:, 0]) * inputs[:, 1] + rng.normal(size=80)
    expected = np.full(80, labels.mean())
    for _ in range(6):
        expected += 0.3 * fit_exhaustive_tree(inputs, labels - expected, depth=3)
    fitted = fit_boosted_trees(
        inputs, labels, BoostingParams(trees=6, max_depth=3, learning_rate=0.3)
    )
    assert fitted == pytest.approx(expected, abs=1e-6)


def test_histogram_trees_handle_single_row():
    assert fit_boosted_trees(
        np.ones((1, 2)), np.array([7.0]), BoostingParams(trees=2, bins=4)
    ).tolist() == [7.0]
