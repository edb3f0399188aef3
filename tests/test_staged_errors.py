"""Tests that per-iteration boosting errors match Spark ML's evaluateEachIteration."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import collect_sorted_values
from wickline.models import forecaster
from wickline.models.evaluation import errors_by_tree
from wickline.models.forecaster import Forecaster
from wickline.operators.features import TEST, TRAIN, in_split
from wickline.settings import BoostingParams


@pytest.mark.parametrize(
    ("large_fit_rows", "swing"), [(0, 1.0), (1000, 1.0), (1000, 0.0)]
)
def test_errors_by_tree_matches_spark_ml_in_single_pass(
    spark, out, monkeypatch, large_fit_rows, swing
):
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=500)
    discrete = rng.integers(0, 5, 500).astype(float)
    inputs = pd.DataFrame({"smooth": continuous, "stepped": discrete, "constant": 1.0})
    label = 100 + swing * (np.sin(continuous) * discrete + rng.normal(size=500))
    split = np.where(inputs.index % 5, TRAIN, TEST)
    df = spark.createDataFrame(
        inputs.assign(seq=inputs.index, label=label, split=split)
    )
    monkeypatch.setattr(forecaster, "LARGE_FIT_ROWS", large_fit_rows)
    model = Forecaster.fit(
        df.where(in_split(TRAIN)), BoostingParams(3, 3), inputs=list(inputs)
    )
    model.write(out)
    model, expected = Forecaster.read(out), []
    for split_name, n_rows in ((TEST, 100), (TRAIN, 400)):
        scaled_df = model.scaled(df.where(in_split(split_name)))
        mae = model.trees.evaluateEachIteration(scaled_df, "absolute")
        mse = model.trees.evaluateEachIteration(scaled_df, "squared")
        for n_trees, errors in enumerate(zip(mae, np.sqrt(mse)), 1):
            expected.append(
                (
                    split_name,
                    n_trees,
                    n_rows,
                    *[pytest.approx(e, rel=1e-12) for e in errors],
                )
            )
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = df.rdd.map(lambda row: rows_read.add(1) or row).toDF(df.schema)
    errors_df = errors_by_tree(model, instrumented_df)
    assert (
        collect_sorted_values(errors_df, "split", "n_trees", "n_rows", "mae", "rmse")
        == expected
    )
    assert rows_read.value == 500
