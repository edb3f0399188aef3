from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import (
    SMALL_SLICE_CONF,
    csv_text,
    edge_case_tables,
    make_wave_series,
    write_tables,
)
from tests.comparing import collect_sorted_values
from wickline.functions.indicators import FEATURES
from wickline.models.store import ModelStore
from wickline.plans.trained import load_or_train_forecaster
from wickline.session import APPLICATION_SETTINGS, configure, with_defaults
from wickline.settings import BoostingParams
from wickline.storage.files import Location

# The suite runs thousands of jobs on a few rows each, so fixed overhead dominates the runtime.
TEST_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=APPLICATION_SETTINGS | TEST_SPARK_CONF)
    )
    session = configure(builder.getOrCreate())
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that writes input tables (empty if omitted) and returns their directory."""
    return lambda **rows: write_tables(tmp_path / "tables", **rows)


@pytest.fixture
def out(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    with with_defaults(spark, SMALL_SLICE_CONF):
        yield


@pytest.fixture(scope="session")
def serving_dir(spark, tmp_path_factory) -> str:
    """Train a small model on prices from 5 to 25 and return its directory."""
    files = [
        (base_price, "a.csv", csv_text(make_wave_series(60, base_price)))
        for base_price in range(5, 26, 5)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("csv"), history_files=files)
    model_dir = str(tmp_path_factory.mktemp("serving"))
    load_or_train_forecaster(spark, data_dir, model_dir, BoostingParams(trees=2))
    return model_dir


@pytest.fixture(scope="session")
def predict(spark, serving_dir):
    """Provide a function that scores feature dictionaries with the model in ``serving_dir``."""
    model = ModelStore(Location(spark, serving_dir)).load()

    def predict_prices(rows: list[dict]) -> list[float]:
        indexed_rows = [
            (n, *[float(row[name]) for name in FEATURES]) for n, row in enumerate(rows)
        ]
        scored = model.predict(spark.createDataFrame(indexed_rows, ["n", *FEATURES]))
        return [
            price for _, price in collect_sorted_values(scored, "n", "predicted_price")
        ]

    return predict_prices
