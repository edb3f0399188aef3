"""Feature profiling statistics, each computed in a single pass with mergeable aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.indicators import FEATURES, proxy_indicators
from wickline.functions.numbers import clip
from wickline.functions.statistics import (
    is_constant,
    mean_absolute_error,
    quantiles,
    r_squared,
)
from wickline.operators.features import TEST, TRAIN, in_split

BASELINES = ("close", "ma_5", "ma_10", "ma_20")

# Number of quantiles used to approximate a distribution, accurate to within 0.3 percent.
_DISTRIBUTION_STEPS = 400


def _aggregate_per_column(
    df: DataFrame,
    build_aggregates: Callable[[str], dict[str, Column]],
    keys: Sequence[str] = (),
    columns: Sequence[str] = FEATURES,
    title: str = "feature",
) -> DataFrame:
    """Return the column name, ``n_rows`` and aggregates for each non-empty group and column.

    All columns are aggregated in wide format; only the small result is unpivoted.
    """
    column_stats = [
        F.struct(
            F.lit(column).alias(title),
            F.count("*").alias("n_rows"),
            *[expr.alias(name) for name, expr in build_aggregates(column).items()],
        )
        for column in columns
    ]
    wide = df.groupBy(*keys).agg(F.array(*column_stats).alias("results"))
    return wide.select(*keys, F.inline("results")).filter(F.col("n_rows") > 0)


def compute_scaling_stats(train: DataFrame) -> DataFrame:
    """Compute each feature's mean and population standard deviation (1 if it is constant)."""
    return _aggregate_per_column(
        train,
        lambda name: {
            "mean": F.when(is_constant(name), F.min(name)).otherwise(F.avg(name)),
            "deviation": F.when(is_constant(name), 1.0).otherwise(F.stddev_pop(name)),
        },
    )


def standardize(df: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    """Standardize the features using the 14 rows from ``compute_scaling_stats``.

    Returns an empty DataFrame if ``scaling_stats`` is empty.
    """
    scaled_cols = {
        stats.feature: F.try_divide(
            F.col(stats.feature) - stats.mean, F.lit(stats.deviation)
        )
        for stats in scaling_stats.collect()
    }
    return df.withColumns(scaled_cols) if scaled_cols else df.filter(F.lit(False))


def baseline_report(df: DataFrame) -> DataFrame:
    """Compute MAE and R-squared of the ``BASELINES`` against the label, per symbol and split."""
    return _aggregate_per_column(
        df,
        lambda name: {"mae": mean_absolute_error(name), "r2": r_squared(name)},
        keys=("symbol", "split"),
        columns=BASELINES,
        title="baseline",
    )


def proxy_distances(df: DataFrame) -> DataFrame:
    """Measure the absolute difference between each rolling feature and its single-candle proxy."""
    proxies = proxy_indicators()

    def build_diff_aggregates(name: str) -> dict[str, Column]:
        abs_diff = F.abs(F.col(name) - proxies.get(name, F.col(name)))
        return {
            "mean_abs_value": F.avg(F.abs(name)),
            "mean_abs_diff": F.avg(abs_diff),
            "max_abs_diff": F.max(abs_diff),
        }

    return _aggregate_per_column(df, build_diff_aggregates)


def percentiles(df: DataFrame) -> DataFrame:
    """Compute approximate percentiles 1 to 99 for each feature."""
    probs = [percent / 100 for percent in range(1, 100)]
    feature_quantiles = _aggregate_per_column(
        df, lambda name: {"cuts": quantiles(name, probs)}
    )
    exploded = feature_quantiles.select(
        "*", F.posexplode("cuts").alias("place", "cut_value")
    )
    return exploded.select(
        "feature", (F.col("place") + 1).alias("pct"), "n_rows", "cut_value"
    )


def measure_drift(df: DataFrame) -> DataFrame:
    """Compare each feature's train and test splits by mean and Kolmogorov-Smirnov distance.

    The distance is approximated from evenly spaced quantiles of each split instead of all values.
    """
    probs = [step / _DISTRIBUTION_STEPS for step in range(1, _DISTRIBUTION_STEPS + 1)]
    split_stats = _aggregate_per_column(
        df,
        lambda name: {"mean": F.avg(name), "steps": quantiles(name, probs)},
        keys=("split",),
    )
    # The default RANGE frame includes ties, matching the definition of a CDF.
    cdf_window = Window.partitionBy("feature").orderBy("value")
    cdf_diff = F.sum(F.when(in_split(TRAIN), 1).otherwise(-1)).over(cdf_window)
    cdf_steps = split_stats.withColumn("value", F.explode("steps")).withColumn(
        "lead", cdf_diff
    )

    def get_split_stat(split: str, name: str) -> Column:
        return F.max(F.when(in_split(split), F.col(name)))

    report = cdf_steps.groupBy("feature").agg(
        get_split_stat(TRAIN, "n_rows").alias("n_train"),
        get_split_stat(TEST, "n_rows").alias("n_test"),
        get_split_stat(TRAIN, "mean").alias("train_mean"),
        get_split_stat(TEST, "mean").alias("test_mean"),
        (F.max(F.abs("lead")) / _DISTRIBUTION_STEPS).alias("ks_distance"),
    )
    return report.dropna(subset=["n_train", "n_test"])


def _co_moments(df: DataFrame) -> DataFrame:
    """Compute the count, means, min/max and co-moments per partition and pair of columns.

    ``a`` and ``b`` hold the column indices. One matrix product per Arrow batch replaces over a
    hundred SQL aggregates, too many for efficient Spark code generation. Batches are merged with
    the parallel update formula of Chan, Golub and LeVeque (1979).
    """
    num_cols = len(df.columns)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, mean, moments = 0, np.zeros(num_cols), np.zeros((num_cols, num_cols))
        mins, maxs = np.full(num_cols, np.inf), np.full(num_cols, -np.inf)
        for batch in filter(len, batches):
            values = np.stack([column.to_numpy() for column in batch.columns])
            batch_mean = values.mean(axis=1)
            weight = len(batch) / (count + len(batch))
            centred = values - batch_mean[:, None]
            delta = batch_mean - mean
            moments += centred @ centred.T + np.outer(delta, delta) * count * weight
            count, mean = count + len(batch), mean + delta * weight
            mins, maxs = np.fmin(mins, values.min(axis=1)), np.fmax(
                maxs, values.max(axis=1)
            )
        if count:
            a, b = np.triu_indices(num_cols, 1)
            stats = [
                (idx, mean[idx], moments[idx, idx], mins[idx], maxs[idx])
                for idx in (a, b)
            ]
            columns = [np.full(len(a), count), moments[a, b], *stats[0], *stats[1]]
            yield pa.record_batch(columns, names=list(map(str, range(len(columns)))))

    ddl_template = "{0} bigint, mean_{0} double, moment_{0} double, least_{0} double, most_{0} double"
    schema = f"n bigint, moment_ab double, {ddl_template.format('a')}, {ddl_template.format('b')}"
    return df.mapInArrow(summarize_partition, schema)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations; the result is null if either column is constant."""
    names = sorted(columns)
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    mean_deltas = {
        f"shift_{x}": F.col(f"mean_{x}")
        - F.sum(n * F.col(f"mean_{x}")).over(pair_window) / F.sum(n).over(pair_window)
        for x in "ab"
    }

    def pool_moments(moment_col: str, x: str, y: str) -> Column:
        return F.sum(F.col(moment_col) + n * F.col(f"shift_{x}") * F.col(f"shift_{y}"))

    def centred_norm(x: str) -> Column:
        return F.when(
            F.min(f"least_{x}") < F.max(f"most_{x}"),
            F.sqrt(pool_moments(f"moment_{x}", x, x)),
        )

    correlation = F.try_divide(
        pool_moments("moment_ab", "a", "b"), centred_norm("a") * centred_norm("b")
    )
    pair_stats = (
        _co_moments(df.select(*names))
        .withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(F.sum(n).alias("n_rows"), clip(correlation, 1.0).alias("correlation"))
    )
    pairs = df.sparkSession.createDataFrame(
        [(*a, *b) for a, b in combinations(enumerate(names), 2)],
        "a bigint, column_a string, b bigint, column_b string",
    )
    return (
        pairs.join(pair_stats, ["a", "b"], "left").drop("a", "b").fillna(0, ["n_rows"])
    )
