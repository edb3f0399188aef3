"""The two models that jobs share: one trained on the CSV history, one on the stored candles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.indicators import CLOSE_LOOKBACK, FEATURES
from wickline.models.forecaster import Forecaster
from wickline.models.store import LOADED, ModelStore
from wickline.operators.features import TEST, TRAIN, in_split, build_labelled_rows
from wickline.operators.series import Series
from wickline.session import cached
from wickline.settings import BoostingParams, CsvFormat
from wickline.sources.history_csv import parse_history, quarantine_invalid_lines
from wickline.sources.tables import read_usable_candles, table_path
from wickline.storage.files import Location
from wickline.storage.workspace import WorkingCopy, resolve_output_dir, get_scratch_dir

_CSV_ROW_KEY = ("file_id", "line_no")


def get_model_store(
    spark: SparkSession, model_dir: str | None, source: str, settings: BoostingParams
) -> ModelStore:
    """Return the store in ``model_dir``, or a scratch store keyed by source and settings."""
    if model_dir:
        return ModelStore(Location(spark, model_dir))
    cache_key = f"{Location(spark, source).fingerprint()} {settings}"
    return ModelStore(
        get_scratch_dir(spark) / f"models-{sha256(cache_key.encode()).hexdigest()}"
    )


@contextmanager
def csv_rows(
    spark: SparkSession,
    data_dir: str,
    folder: Location,
    csv_path: str | None = None,
    dialect: CsvFormat = CsvFormat(),
    only_to_fit: bool = False,
) -> Iterator[DataFrame]:
    """Yield the labelled CSV history, materialized for the duration of a ``with`` block.

    Each file is one series, ordered by line number. With ``only_to_fit``, only the rows and
    columns that ``fit_csv_rows`` reads are computed and materialized.
    """
    parsed = parse_history(spark, data_dir, csv_path, dialect).drop("symbol", "ts")
    with WorkingCopy() as working_copy:
        with cached(parsed):
            valid_lines = quarantine_invalid_lines(parsed, folder)
            series = Series.cut(
                valid_lines, ("file_id",), ("line_no",), lookback=CLOSE_LOOKBACK
            )
            rows = build_labelled_rows(valid_lines, series)
            if only_to_fit:
                rows = rows.filter(in_split(TRAIN)).select(
                    *_CSV_ROW_KEY, *FEATURES, "label", "split"
                )
            rows = working_copy.replace(rows)
        yield rows


def fit_csv_rows(rows: DataFrame, settings: BoostingParams) -> Forecaster:
    return Forecaster.fit(rows.filter(in_split(TRAIN)), settings, row_id=_CSV_ROW_KEY)


def load_or_train_forecaster(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: BoostingParams = BoostingParams(),
    csv_path: str | None = None,
    dialect: CsvFormat = CsvFormat(),
) -> tuple[Forecaster, str]:
    """Load the serving model or, if none can be loaded, train one on the CSV history and save it.

    If given, ``csv_path`` is the file or folder to train on. Returns the model and its origin,
    ``loaded`` or ``trained``. Jobs call this before starting a stream, so they fail fast on a
    training error.
    """

    def train() -> Forecaster:
        folder = resolve_output_dir(spark, model_dir) / "input"
        with csv_rows(
            spark, data_dir, folder, csv_path, dialect, only_to_fit=True
        ) as rows:
            return fit_csv_rows(rows, settings)

    source = csv_path or table_path(data_dir, "history_files")
    return get_model_store(spark, model_dir, source, settings).load_or_train(train)


def get_serving_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, settings: BoostingParams
) -> Forecaster:
    """Return the serving model. If ``model_dir`` is given, it must already contain a model."""
    if model_dir:
        return ModelStore(Location(spark, model_dir)).load()
    return load_or_train_forecaster(spark, data_dir, settings=settings)[0]


def load_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled rows from the stored candle history."""
    return build_labelled_rows(read_usable_candles(spark, data_dir))


def load_or_train_history_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, settings: BoostingParams
) -> Forecaster:
    """Load the stored-history model or, if none can be loaded, train and save one."""

    def train() -> Forecaster:
        with WorkingCopy() as working_copy:
            rows = load_labelled_history(spark, data_dir).filter(in_split(TRAIN))
            return Forecaster.fit(
                working_copy.replace(rows.select("seq", *FEATURES, "label")), settings
            )

    store = get_model_store(spark, model_dir, table_path(data_dir, "candles"), settings)
    return store.load_or_train(train)[0]


@contextmanager
def history_model_and_rows(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings: BoostingParams,
    splits: Sequence[str] = (TEST,),
    reread: bool = False,
) -> Iterator[tuple[Forecaster, DataFrame]]:
    """Yield the stored-history model and the labelled rows in ``splits`` for a ``with`` block.

    If the model needs training, the rows are materialized once and shared with the caller.
    Otherwise they are materialized only if ``reread`` indicates that the caller will reuse them.
    """
    rows = load_labelled_history(spark, data_dir).drop("ts")
    store = get_model_store(spark, model_dir, table_path(data_dir, "candles"), settings)
    with WorkingCopy() as working_copy:

        def train() -> Forecaster:
            nonlocal rows
            rows = working_copy.replace(rows)
            return Forecaster.fit(rows.filter(in_split(TRAIN)), settings)

        model, origin = store.load_or_train(train)
        split_rows = rows.filter(rows["split"].isin(*splits))
        yield model, (
            working_copy.replace(split_rows)
            if reread and origin == LOADED
            else split_rows
        )
