"""Jobs that train, compare and inspect models."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.candles import close_in_range
from wickline.functions.indicators import FEATURES
from wickline.functions.signals import FORECAST_COLUMNS
from wickline.models import evaluation, horizons
from wickline.models.forecaster import Forecaster
from wickline.models.per_symbol import PART_ROWS, SymbolModels
from wickline.models.store import ModelStore
from wickline.operators.collector import KLINE_KEY, latest_klines
from wickline.operators.features import TEST, TRAIN, in_split
from wickline.operators.ingest import CLOSE_OUT_OF_RANGE
from wickline.operators.series import LENGTH, POSITION
from wickline.plans.trained import (
    csv_rows,
    fit_csv_rows,
    load_or_train_history_model,
    history_model_and_rows,
    load_labelled_history,
    get_model_store,
    load_or_train_forecaster,
)
from wickline.session import cached, run_concurrently
from wickline.settings import BoostingParams, CsvFormat
from wickline.sources.history_csv import CsvExport
from wickline.sources.klines import decode_responses, display_symbol
from wickline.sources.tables import read_text_table, table_path
from wickline.storage.files import Location
from wickline.storage.table import Table
from wickline.storage.workspace import WorkingCopy, materialize, resolve_output_dir

DEPTH_GRID = (3, 5)
LEARNING_RATE_GRID = (0.1, 0.3)


def _train_on_csv(
    folder: Location,
    data_dir: str,
    model_dir: str | None,
    settings: BoostingParams,
    csv_path: str | None,
    dialect: CsvFormat,
    count_series: bool = False,
) -> DataFrame:
    spark = folder.spark
    source = csv_path or table_path(data_dir, "history_files")
    with csv_rows(spark, data_dir, folder, csv_path, dialect) as rows:
        model = fit_csv_rows(rows, settings)
        metrics = evaluation.model_errors(model, rows, "split")
        if count_series:
            series_counts = rows.groupBy("split").agg(
                F.count_distinct("file_id").alias("n_series")
            )
            metrics = series_counts.join(metrics, "split")
        _, report = run_concurrently(
            spark,
            lambda: get_model_store(spark, model_dir, source, settings).save(model),
            lambda: Table(folder / "report").replace(metrics),
        )
    return report


def train_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    csv_path: str | None = None,
    dialect: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Train and save the serving model on the CSV history, or on the files at ``csv_path``.

    Writes per-split error metrics to ``report``, and invalid files and lines to ``quarantine``.
    """
    folder = resolve_output_dir(spark, output_dir)
    return _train_on_csv(folder, data_dir, model_dir, settings, csv_path, dialect)


def fetch_and_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    dialect: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Train the initial model for a new installation using only the exchange responses.

    Exports one series of candles per pair and interval to ``csv``, and trains on those files.
    Rejected responses and candles are written to ``unusable_replies`` and ``failed_candles``.
    """
    folder = resolve_output_dir(spark, output_dir)
    with cached(
        decode_responses(read_text_table(spark, data_dir, "kline_responses"))
    ) as responses:
        rejected = responses.filter(F.col("outcome") != "ok").withColumnRenamed(
            "outcome", "reason"
        )
        Table(folder / "unusable_replies").replace(rejected.drop("klines"))
        candles = materialize(latest_klines(responses))
    invalid_candles = candles.filter(~close_in_range()).withColumn(
        "reason", F.lit(CLOSE_OUT_OF_RANGE)
    )
    Table(folder / "failed_candles").replace(invalid_candles)
    export_columns = {
        "symbol": display_symbol("exchange_symbol"),
        "seq": F.col("response_id"),
    }
    valid_candles = candles.filter(close_in_range()).withColumns(export_columns)
    path = (
        CsvExport(folder / "csv", dialect)
        .save(valid_candles, series=KLINE_KEY[:-1])
        .path
    )
    dialect = replace(dialect, series_per_folder=True)
    return _train_on_csv(
        folder, data_dir, model_dir, settings, path, dialect, count_series=True
    )


def score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train and save a model on the stored history, and write its forecasts to ``scores``."""
    store = get_model_store(spark, model_dir, table_path(data_dir, "candles"), settings)
    with WorkingCopy() as working_copy:
        rows = working_copy.replace(
            load_labelled_history(spark, data_dir).drop("ts", POSITION, LENGTH)
        )
        store.save(Forecaster.fit(rows.filter(in_split(TRAIN)), settings))
        scores = (
            store.load()
            .forecast(rows)
            .select("seq", "symbol", "split", "label", *FORECAST_COLUMNS)
        )
        return Table(resolve_output_dir(spark, output_dir) / "scores").replace(scores)


def return_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train a model to predict the next percent change, a target independent of price level.

    It is saved under ``returns`` so that it cannot be mistaken for a price model.
    """
    columns = ["seq", "symbol", "split", "label", *horizons.RETURN_SOURCES]
    rows = horizons.with_return_target(
        materialize(load_labelled_history(spark, data_dir).select(*columns))
    )
    model = horizons.fit_returns(rows, settings)
    ModelStore(resolve_output_dir(spark, model_dir) / "returns").save(model)
    return horizons.forecast_returns(model, rows).select(
        "seq",
        "symbol",
        "split",
        "current_price",
        "target_pct",
        "expected_change_pct",
        "predicted_price",
        "trading_signal",
    )


def train_per_symbol_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Train and save one model per symbol, and report each model's error metrics."""
    columns = ["symbol", POSITION, "split", "close", "label", *FEATURES]
    rows = materialize(load_labelled_history(spark, data_dir).select(*columns))
    models = SymbolModels(resolve_output_dir(spark, model_dir), part_rows)
    models.fit(rows, settings)
    return evaluation.error_report(models.predict(rows), "symbol", "split")


def run_walk_forward_validation(
    spark: SparkSession, data_dir: str, settings: BoostingParams = BoostingParams()
) -> DataFrame:
    """Run four-fold walk-forward validation, training each fold on the preceding periods."""
    rows = load_labelled_history(spark, data_dir).drop("symbol", "ts", "split")
    with WorkingCopy() as working_copy:
        return evaluation.walk_forward(working_copy.replace(rows), settings)


def tune_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Grid-search tree depth and learning rate on the validation set, and save the best model."""
    candidates = [
        replace(settings, max_depth=depth, learning_rate=rate)
        for depth, rate in product(DEPTH_GRID, LEARNING_RATE_GRID)
    ]
    report, best_model = evaluation.tune(
        materialize(load_labelled_history(spark, data_dir)), candidates
    )
    ModelStore(resolve_output_dir(spark, model_dir)).save(best_model)
    return report


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Retrain on the stored history, and promote the model if it has a lower test MAE.

    If there is no serving model yet, the CSV history model is installed first as the baseline.
    The store keeps both versions regardless of the outcome.
    """
    store = ModelStore(resolve_output_dir(spark, model_dir))
    history = history_model_and_rows(spark, data_dir, None, settings, reread=True)

    def get_initial_model() -> Forecaster:
        return load_or_train_forecaster(spark, data_dir, None, settings)[0]

    with ExitStack() as stack:
        (current, _), (retrained, test_rows) = run_concurrently(
            spark,
            lambda: store.load_or_train(get_initial_model),
            lambda: stack.enter_context(history),
        )
        version, old_metrics, new_metrics = run_concurrently(
            spark,
            lambda: store.stage(retrained),
            evaluation.model_errors(current, test_rows).first,
            evaluation.model_errors(retrained, test_rows).first,
        )
    promoted = new_metrics.mae < old_metrics.mae
    if promoted:
        store.promote(version)
    return spark.createDataFrame(
        [
            (
                "current",
                current.n_train,
                old_metrics.n_rows,
                old_metrics.naive_mae,
                old_metrics.mae,
                not promoted,
            ),
            (
                "retrained",
                retrained.n_train,
                old_metrics.n_rows,
                old_metrics.naive_mae,
                new_metrics.mae,
                promoted,
            ),
        ],
        "candidate string, n_train bigint, n_test bigint, naive_mae double, mae double, "
        "serving boolean",
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Rank the stored-history model's features by gain."""
    return evaluation.feature_importances(
        spark, load_or_train_history_model(spark, data_dir, model_dir, settings)
    )


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Report the stored-history model's train and test errors after each boosting iteration."""
    splits = TRAIN, TEST
    history = history_model_and_rows(
        spark, data_dir, model_dir, settings, splits, reread=True
    )
    with history as (model, rows):
        return evaluation.errors_by_tree(model, rows)


def proxy_vs_history_error(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Compare test errors between single-candle proxy features and historical features."""
    with history_model_and_rows(spark, data_dir, model_dir, settings) as (
        model,
        test_rows,
    ):
        return materialize(evaluation.compare_proxy_forecasts(model, test_rows))
