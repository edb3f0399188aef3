"""Jobs that build and profile model features from the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, is_valid_candle
from wickline.functions.indicators import FEATURES, INDICATORS, proxy_indicators
from wickline.functions.times import HOUR
from wickline.operators import profiles
from wickline.operators.features import (
    TRAIN,
    recompute_affected_indicators,
    in_split,
    with_indicators,
)
from wickline.plans.trained import load_labelled_history
from wickline.session import with_defaults
from wickline.sources.tables import read_table, read_usable_candles
from wickline.storage.table import KeyedTable, Table
from wickline.storage.workspace import materialize, resolve_output_dir

_KEY_COLUMNS = ("seq", "symbol", "ts")


def technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes, moving averages, volatility and spreads for each usable candle."""
    features = with_indicators(read_usable_candles(spark, data_dir))
    return features.select(*_KEY_COLUMNS, *OHLCV_COLUMNS, *INDICATORS)


def proxy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proxy features each usable candle would get in a single-candle request."""
    features = read_usable_candles(spark, data_dir).withColumns(proxy_indicators())
    return features.select(*_KEY_COLUMNS, *FEATURES)


def training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write features and next-close labels to ``training_set``, partitioned by split."""
    labelled = load_labelled_history(spark, data_dir).select(
        *_KEY_COLUMNS, "close", *FEATURES, "label", "split"
    )
    table = Table(resolve_output_dir(spark, output_dir) / "training_set")
    # One concurrent writer per split lets tasks skip sorting by the partition column.
    with with_defaults(spark, {"spark.sql.maxConcurrentOutputFileWriters": 4}):
        return table.replace(labelled, partition_by="split")


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the features using train split statistics, which are written to ``scaling``."""
    features = materialize(
        load_labelled_history(spark, data_dir).select("seq", "split", *FEATURES)
    )
    table = Table(resolve_output_dir(spark, output_dir) / "scaling")
    return profiles.standardize(
        features,
        table.replace(profiles.compute_scaling_stats(features.filter(in_split(TRAIN)))),
    )


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_hours: int = 72,
) -> DataFrame:
    """Incrementally update ``features`` with the candles loaded since its last update.

    The first run builds the table without the last ``new_hours`` of loads, then upserts those.
    An update rewrites only new rows and rows whose windows contain one, and marks them as
    ``refreshed``. The table is fully rebuilt if candles have since been backdated or deleted.
    """

    def select_output(df: DataFrame, refreshed: bool) -> DataFrame:
        return df.select(
            *_KEY_COLUMNS, "close", *INDICATORS, F.lit(refreshed).alias("refreshed")
        )

    def is_within_watermark(metadata: dict) -> Column:
        return F.col("loaded_at") <= F.timestamp_micros(
            F.lit(metadata.get("loaded_until", 0))
        )

    def build_metadata(loaded_until: int) -> dict:
        metadata = {"loaded_until": loaded_until}
        return metadata | {
            "n_candles": candles.filter(is_within_watermark(metadata)).count()
        }

    candles = read_table(spark, data_dir, "candles")
    usable = candles.filter(is_valid_candle())
    max_loaded_at = candles.agg(F.unix_micros(F.max("loaded_at"))).first()[0] or 0
    table = KeyedTable(
        resolve_output_dir(spark, output_dir) / "features", ["seq"], time="ts"
    )
    if not table.facts() or table.facts() != build_metadata(
        table.facts()["loaded_until"]
    ):
        metadata = build_metadata(max_loaded_at - new_hours * HOUR)
        table.replace(
            select_output(
                with_indicators(usable.filter(is_within_watermark(metadata))), False
            ),
            facts=metadata,
        )
    if table.facts()["loaded_until"] < max_loaded_at:
        affected = recompute_affected_indicators(
            usable, ~is_within_watermark(table.facts())
        )
        table.upsert(select_output(affected, True), facts=build_metadata(max_loaded_at))
    return table.read()


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the close and its moving averages as baseline forecasts."""
    return profiles.baseline_report(load_labelled_history(spark, data_dir))


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for each feature."""
    return profiles.proxy_distances(
        with_indicators(read_usable_candles(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the train and test splits."""
    return profiles.measure_drift(load_labelled_history(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the features and the label on the train split."""
    train = load_labelled_history(spark, data_dir).filter(in_split(TRAIN))
    return profiles.correlations(train, (*FEATURES, "label"))


def feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's percentiles on the train split, as a reference for live inputs."""
    return profiles.percentiles(
        load_labelled_history(spark, data_dir).filter(in_split(TRAIN))
    )
