"""Model evaluation, feature importance and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.indicators import FEATURES, proxy_indicators
from wickline.functions.numbers import integer_divide
from wickline.functions.signals import change_pct, trading_signal
from wickline.functions.statistics import mean_absolute_error, r_squared
from wickline.models.forecaster import Forecaster
from wickline.models.staged import error_sums
from wickline.operators.features import TEST, TRAIN, in_split, train_count
from wickline.operators.series import LENGTH, POSITION
from wickline.session import run_concurrently
from wickline.settings import BoostingParams


def error_report(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute error metrics per group, with ``mean_label`` and ``close`` as baselines."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        mean_absolute_error("mean_label").alias("mean_mae"),
        mean_absolute_error("close").alias("naive_mae"),
        mean_absolute_error("predicted_price").alias("mae"),
        r_squared("predicted_price").alias("r2"),
    )


def model_errors(model: Forecaster, df: DataFrame, *keys: str) -> DataFrame:
    """Score labelled rows with the model and return their ``error_report``."""
    scored_df = model.predict(df).withColumn("mean_label", F.lit(model.mean_label))
    return error_report(scored_df, *keys)


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, report: acc.unionByName(report), reports)


def feature_importances(spark: SparkSession, model: Forecaster) -> DataFrame:
    """Return each feature's importance (its share of the total split gain) and its rank."""
    importances = model.trees.featureImportances.toArray().tolist()
    ranking = sorted(range(len(FEATURES)), key=lambda idx: (-importances[idx], idx))
    return spark.createDataFrame(
        [
            (FEATURES[idx], idx, importances[idx], rank)
            for rank, idx in enumerate(ranking, 1)
        ],
        "feature string, feature_idx int, importance double, place int",
    )


def errors_by_tree(model: Forecaster, df: DataFrame) -> DataFrame:
    """Compute MAE and RMSE for each dataset split after every boosting iteration."""
    sums_df = error_sums(model, df)
    n_rows = F.sum("n_rows")
    curves_df = sums_df.groupBy("n_trees", "split").agg(
        n_rows, F.sum("absolute") / n_rows, F.sqrt(F.sum("squared") / n_rows)
    )
    return df.sparkSession.createDataFrame(
        sorted(curves_df.collect(), key=lambda row: (row.split, row.n_trees)),
        "n_trees int, split string, n_rows bigint, mae double, rmse double",
    )


def compare_proxy_forecasts(model: Forecaster, df: DataFrame) -> DataFrame:
    """Compare forecasts from single-candle proxies and from rolling features, per symbol."""
    history_df = model.predict(df, "from_history")
    scored_df = model.predict(history_df.withColumns(proxy_indicators()), "from_proxy")
    history_signal = trading_signal(change_pct("close", "from_history"))
    proxy_signal = trading_signal(change_pct("close", "from_proxy"))
    return scored_df.groupBy("symbol").agg(
        F.count("*").alias("n_rows"),
        mean_absolute_error("close").alias("naive_mae"),
        mean_absolute_error("from_history").alias("history_mae"),
        mean_absolute_error("from_proxy").alias("proxy_mae"),
        F.avg(F.abs(F.col("from_history") - F.col("from_proxy"))).alias("mean_abs_gap"),
        F.count_if(history_signal != proxy_signal).alias("n_signal_changes"),
    )


def walk_forward(
    df: DataFrame, settings: BoostingParams, n_folds: int = 4
) -> DataFrame:
    """Run walk-forward validation with an expanding training window.

    Each series is split into ``n_folds + 1`` blocks. Each fold tests on one block after training
    on all earlier ones. Folds run concurrently, as one fit leaves the cluster idle between jobs.
    """
    spark = df.sparkSession
    block = integer_divide(F.col(POSITION) * (n_folds + 1), F.col(LENGTH))

    def evaluate_fold(fold: int) -> tuple:
        model = Forecaster.fit(df.filter(block < fold), settings)
        return (
            fold,
            model.n_train,
            *model_errors(model, df.filter(block == fold)).first(),
        )

    test_folds = df.filter(block > 0).select(block).distinct().collect()
    return spark.createDataFrame(
        run_concurrently(
            spark, *[partial(evaluate_fold, fold) for (fold,) in sorted(test_folds)]
        ),
        "fold int, n_train bigint, n_test bigint, mean_mae double, naive_mae double, mae double, "
        "r2 double",
    )


def tune(
    df: DataFrame, candidates: Sequence[BoostingParams]
) -> tuple[DataFrame, Forecaster]:
    """Select hyperparameters by validation MAE and refit on the full training set.

    The end of each series' training rows is held out for validation. Ties go to the first
    candidate, and test rows are used only after selection. Returns a report with one row per
    candidate, and the refitted model.
    """
    spark = df.sparkSession
    train_df = df.filter(in_split(TRAIN))
    is_fit_row = F.col(POSITION) < train_count(train_count(F.col(LENGTH)))

    def evaluate(settings: BoostingParams) -> tuple:
        model = Forecaster.fit(train_df.filter(is_fit_row), settings)
        metrics = model_errors(model, train_df.filter(~is_fit_row)).first()
        return model.n_train, metrics.n_rows, metrics.naive_mae, metrics.mae

    results = run_concurrently(
        spark, *[partial(evaluate, settings) for settings in candidates]
    )
    best = min(range(len(candidates)), key=lambda idx: results[idx][-1])
    model = Forecaster.fit(train_df, candidates[best])
    test_mae = model_errors(model, df.filter(in_split(TEST))).first().mae
    report = spark.createDataFrame(
        [
            (
                c.max_depth,
                c.learning_rate,
                *result,
                i == best,
                test_mae if i == best else None,
            )
            for i, (c, result) in enumerate(zip(candidates, results))
        ],
        "max_depth int, learning_rate double, n_fit bigint, n_valid bigint, naive_mae double, "
        "valid_mae double, best boolean, test_mae double",
    )
    return report, model
