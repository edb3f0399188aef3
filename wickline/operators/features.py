"""Rolling features, labels and the chronological train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.indicators import (
    CLOSE_LOOKBACK,
    VOLUME_LOOKBACK,
    rolling_indicators,
)
from wickline.functions.numbers import integer_divide
from wickline.functions.times import bucket_start
from wickline.operators.history import latest_candles
from wickline.operators.series import LENGTH, POSITION, SLICE, Series, cumulative_frame
from wickline.storage.workspace import materialize

TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 80

_CLOSE_LAG_COLUMNS = [f"_close_{lag}" for lag in range(1, CLOSE_LOOKBACK + 1)]
_VOLUME_LAG_COLUMNS = [f"_volume_{lag}" for lag in range(1, VOLUME_LOOKBACK + 1)]
_SEEN = "_seen"


def _lag_columns() -> dict[str, Column]:
    """Build close and volume lags, which cost half as much as sliding window aggregates."""
    return {
        **{name: F.lag("close", lag) for lag, name in enumerate(_CLOSE_LAG_COLUMNS, 1)},
        **{
            name: F.lag("volume", lag)
            for lag, name in enumerate(_VOLUME_LAG_COLUMNS, 1)
        },
        _SEEN: F.row_number(),
    }


def _indicators_from_lags(df: DataFrame) -> DataFrame:
    closes = [F.col(name) for name in _CLOSE_LAG_COLUMNS]
    volumes = [F.col(name) for name in _VOLUME_LAG_COLUMNS]
    indicators = rolling_indicators(closes, volumes, F.col(_SEEN))
    return df.withColumns(indicators).drop(
        *_CLOSE_LAG_COLUMNS, *_VOLUME_LAG_COLUMNS, _SEEN
    )


def indicator_series(
    candles: DataFrame, order: tuple[str, ...] = ("ts", "seq")
) -> Series:
    """Slice each symbol's candles with enough overlap to cover the indicator lookback."""
    return Series.cut(candles, order=order, lookback=CLOSE_LOOKBACK)


def with_indicators(candles: DataFrame, series: Series | None = None) -> DataFrame:
    """Add the ten indicators to valid candles, by default per symbol in ``ts``, ``seq`` order."""
    series = series or indicator_series(candles)
    return _indicators_from_lags(series.with_neighbours(candles, _lag_columns()))


def train_count(n_rows: Column) -> Column:
    """Return the training set size for a series with ``n_rows`` labelled rows."""
    return integer_divide(n_rows * TRAIN_PERCENT, 100)


def in_split(split: str) -> Column:
    return F.col("split") == split


def build_labelled_rows(candles: DataFrame, series: Series | None = None) -> DataFrame:
    """Add indicators, the next close as ``label`` and a ``split``, dropping unlabelled candles.

    Each series is split chronologically into train and test rows to prevent look-ahead leakage.
    ``POSITION`` and ``LENGTH`` refer to the labelled rows of the series.
    """
    series = series or indicator_series(candles)
    numbered_df = series.numbered(candles, {**_lag_columns(), "label": F.lead("close")})
    is_train = F.col(POSITION) < train_count(F.col(LENGTH))
    return (
        _indicators_from_lags(numbered_df.filter(F.col("label").isNotNull()))
        .withColumn(LENGTH, F.col(LENGTH) - 1)
        .withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))
        .drop(SLICE)
    )


def latest_with_lookback(candles: DataFrame) -> DataFrame:
    """Return each symbol's latest candle with prior ``closes`` and ``volumes``, newest first."""
    recent_df = latest_candles(candles, CLOSE_LOOKBACK + 1)
    candle = F.struct("recency", *candles.drop("symbol").columns)
    grouped_df = recent_df.groupBy("symbol").agg(
        F.sort_array(F.collect_list(candle)).alias("recent")
    )
    lookback = F.slice("recent", 2, CLOSE_LOOKBACK)
    return grouped_df.select(
        "symbol",
        F.inline(F.slice("recent", 1, 1)),
        lookback["close"].alias("closes"),
        lookback["volume"].alias("volumes"),
    ).drop("recency")


def indicators_from_lookback() -> dict[str, Column]:
    """Build indicator expressions over the lookback arrays from ``latest_with_lookback``."""
    return rolling_indicators(
        [F.get("closes", idx) for idx in range(CLOSE_LOOKBACK)],
        [F.get("volumes", idx) for idx in range(VOLUME_LOOKBACK)],
        F.size("closes") + 1,
    )


def _filter_near_new_rows(candles: DataFrame) -> DataFrame:
    """Keep the candles in hourly buckets that are within one lookback window of a new candle.

    The search uses hourly row counts, so its size per symbol is bounded by the time range.
    """
    candles = candles.withColumn("hour", bucket_start("ts", "1h"))
    hours = candles.groupBy("symbol", "hour").agg(
        F.count("*").alias("rows"), F.bool_or("is_new").alias("has_new")
    )
    for flag_name, sort_order in (("after_new", F.asc), ("before_new", F.desc)):
        window = cumulative_frame(
            Window.partitionBy("symbol").orderBy(sort_order("hour"))
        )
        hours = hours.withColumn("passed", F.sum("rows").over(window))
        cum_rows_at_last_new = F.max(F.when(F.col("has_new"), F.col("passed"))).over(
            window
        )
        rows_between = F.col("passed") - F.col("rows") - cum_rows_at_last_new
        hours = hours.withColumn(flag_name, rows_between < CLOSE_LOOKBACK)
    nearby_hours = hours.filter(F.col("after_new") | F.col("before_new")).select(
        "symbol", "hour"
    )
    return candles.join(
        materialize(nearby_hours), nearby_hours.columns, "left_semi"
    ).drop("hour")


def recompute_affected_indicators(candles: DataFrame, is_new: Column) -> DataFrame:
    """Recompute indicators for new candles and those with a new candle in their lookback window.

    Only time ranges around new candles are sorted and processed. Where skipped hours separate
    two ranges, the boundary rows only provide lookback context and are not returned.
    """
    context_df = _filter_near_new_rows(candles.withColumn("is_new", is_new))
    flags = {
        f"_new_{lag}": F.lag("is_new", lag) for lag in range(1, CLOSE_LOOKBACK + 1)
    }
    lags_df = indicator_series(context_df).with_neighbours(
        context_df, {**_lag_columns(), **flags}
    )
    affected_df = lags_df.filter(F.greatest("is_new", *flags)).drop(
        "is_new", SLICE, *flags
    )
    return _indicators_from_lags(affected_df)
