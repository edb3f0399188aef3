"""Evaluate stored forecasts and backtest their signals against actual market prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import all_of, is_finite
from wickline.functions.signals import (
    BUY_SIGNALS,
    SELL_SIGNALS,
    change_pct,
    trading_signal,
)
from wickline.operators.asof import MATCH, first_after, find_candidate_events
from wickline.operators.series import SLICE, Series, preceding_frame, cumulative_frame
from wickline.storage.workspace import materialize

_FORECAST_ORDER = ("written_at", "file_id")


def filter_complete_forecasts(documents: DataFrame, *required_cols: str) -> DataFrame:
    """Keep documents with non-null ``symbol``, ``written_at`` and ``required_cols``."""
    columns = ("symbol", "written_at", *required_cols)
    return documents.filter(all_of(F.col(name).isNotNull() for name in columns))


def _absolute_error(price_col: str) -> Column:
    return F.abs(F.col(price_col) - F.col("actual_close"))


def with_outcomes(documents: DataFrame, candles: DataFrame) -> DataFrame:
    """Join each forecast to the latest version of its symbol's next candle.

    This is a forward as-of join with no limit on the time gap.
    """
    price_cols = ("current_price", "predicted_price")
    columns = ["file_id", "symbol", "written_at", *price_cols, "trading_signal"]
    forecasts = materialize(
        filter_complete_forecasts(documents, *price_cols).select(*columns)
    )
    latest_version_first = F.struct("ts", F.bitwise_not("seq").alias("age"), "close")
    events = find_candidate_events(
        forecasts, candles, ["symbol"], "written_at", latest_version_first
    )
    matched = first_after(forecasts, events, ["symbol"], "written_at", F.col("event"))
    actual_change = change_pct("current_price", "actual_close")
    return matched.select(
        *columns,
        F.col(MATCH)["ts"].alias("actual_ts"),
        F.col(MATCH)["close"].alias("actual_close"),
    ).withColumns(
        {
            "abs_error": _absolute_error("predicted_price"),
            "actual_change_pct": actual_change,
            "actual_signal": trading_signal(actual_change),
        }
    )


def hit_rates(outcomes: DataFrame) -> DataFrame:
    """Build a confusion matrix of predicted and actual signals, normalized per predicted signal."""
    confusion_matrix = (
        outcomes.dropna(subset=["trading_signal", "actual_signal"])
        .groupBy("trading_signal", "actual_signal")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(_absolute_error("predicted_price")).alias("mae"),
            F.avg(_absolute_error("current_price")).alias("naive_mae"),
        )
    )
    share = F.expr("n_forecasts / sum(n_forecasts) over (partition by trading_signal)")
    return confusion_matrix.select(
        "trading_signal",
        "actual_signal",
        "n_forecasts",
        share.alias("share"),
        "mae",
        "naive_mae",
    )


def threshold_sweep(
    outcomes: DataFrame, thresholds_bp: range = range(10, 201, 10)
) -> DataFrame:
    """Compute signal counts and the directional hit rate for each threshold in basis points."""
    predicted = F.col("expected")
    actual = F.col("actual_change_pct")
    changes = outcomes.filter(actual.isNotNull()).select(
        actual, change_pct("current_price", "predicted_price").alias("expected")
    )
    same_direction = ((predicted > 0) & (actual > 0)) | ((predicted < 0) & (actual < 0))
    counts = [
        F.struct(
            F.lit(threshold_bp).alias("threshold_bp"),
            F.count_if(predicted > threshold_bp / 100).alias("n_buy"),
            F.count_if(predicted < -threshold_bp / 100).alias("n_sell"),
            F.count_if(same_direction & (F.abs(predicted) > threshold_bp / 100)).alias(
                "n_right"
            ),
        )
        for threshold_bp in thresholds_bp
    ]
    return (
        changes.filter(~F.isnan(predicted))
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn(
            "hit_rate", F.try_divide("n_right", F.col("n_buy") + F.col("n_sell"))
        )
    )


def find_signal_streaks(documents: DataFrame) -> DataFrame:
    """Find runs of consecutive forecasts with the same signal for each symbol."""
    signals = materialize(
        filter_complete_forecasts(documents, "trading_signal").select(
            "symbol", *_FORECAST_ORDER, "trading_signal"
        )
    )
    series = Series.cut(signals, order=_FORECAST_ORDER)
    df = series.with_neighbours(signals, {"previous": F.lag("trading_signal")})
    is_streak_start = ~F.col("trading_signal").eqNullSafe(F.col("previous"))
    df = series.with_earlier(df, "begun", F.sum, is_streak_start.cast("bigint"))
    streak_no = F.coalesce("begun", F.lit(0)) + is_streak_start.cast("bigint")
    return df.groupBy("symbol", streak_no.alias("streak_no"), "trading_signal").agg(
        F.max(F.when(is_streak_start, F.col("previous"))).alias("previous_signal"),
        F.min("written_at").alias("started_at"),
        F.max("written_at").alias("ended_at"),
        F.count("*").alias("n_forecasts"),
    )


def _slice_returns(quotes: DataFrame, series: Series) -> DataFrame:
    """Summarize cumulative log returns and drawdown per slice, starting each slice at 0."""
    signal = F.col("trading_signal")
    log_equity = F.col("level")
    is_buy = signal.isin(*BUY_SIGNALS)
    trade_order = F.when(
        is_buy | signal.isin(*SELL_SIGNALS),
        F.struct(*_FORECAST_ORDER, is_buy.alias("buys")),
    )
    df = series.with_neighbours(quotes, {"previous_price": F.lag("current_price")})
    df = series.with_earlier(df, "last_order", F.max, trade_order)
    was_long = F.col("last_order.buys").eqNullSafe(True)
    log_return = F.when(
        was_long, F.log(F.col("current_price") / F.col("previous_price"))
    ).otherwise(0.0)
    running_window = cumulative_frame(series.within_slice)
    sort_key = F.struct(*_FORECAST_ORDER)
    return (
        df.withColumn("level", F.sum(log_return).over(running_window))
        .withColumn("fall", log_equity - F.max(log_equity).over(running_window))
        .groupBy(*series.slice_keys)
        .agg(
            F.count("*").alias("forecasts"),
            F.count_if(is_buy & ~was_long).alias("entries"),
            F.min_by("current_price", sort_key).alias("first_price"),
            F.max_by("current_price", sort_key).alias("last_price"),
            F.max_by(log_equity, sort_key).alias("growth"),
            F.max(log_equity).alias("top"),
            F.min(log_equity).alias("bottom"),
            F.min("fall").alias("fall"),
        )
    )


def strategy_returns(documents: DataFrame) -> DataFrame:
    """Backtest each symbol's signals and compare the final equity with buy-and-hold.

    The maximum drawdown is either within one slice or from an earlier peak to a slice's trough.
    """
    valid_forecasts = filter_complete_forecasts(documents).filter(
        is_finite("current_price") & (F.col("current_price") > 0)
    )
    quotes = materialize(
        valid_forecasts.select(
            "symbol", *_FORECAST_ORDER, "current_price", "trading_signal"
        )
    )
    series = Series.cut(quotes, order=_FORECAST_ORDER)
    preceding_window = preceding_frame(series.across_slices)
    start_log_equity = F.col("start")
    slice_stats = (
        _slice_returns(quotes, series)
        .withColumn(
            "start", F.coalesce(F.sum("growth").over(preceding_window), F.lit(0.0))
        )
        .withColumn(
            "peak", F.max(start_log_equity + F.col("top")).over(preceding_window)
        )
    )
    max_log_drawdown = F.min(
        F.least("fall", start_log_equity + F.col("bottom") - F.col("peak"))
    )
    return slice_stats.groupBy("symbol").agg(
        F.sum("forecasts").alias("n_forecasts"),
        F.sum("entries").alias("n_entries"),
        F.exp(F.sum("growth")).alias("final_equity"),
        (F.max_by("last_price", SLICE) / F.min_by("first_price", SLICE)).alias(
            "hold_equity"
        ),
        F.exp(max_log_drawdown).alias("worst_ratio"),
    )
