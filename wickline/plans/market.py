"""Market analytics jobs: resampled candles, returns, trends and regimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS
from wickline.models.regimes import assign_regimes
from wickline.operators import history, market, resample, trends
from wickline.operators.collector import DEFAULT_CANDLE_LIMIT
from wickline.operators.features import with_indicators
from wickline.sources.tables import read_catalog, read_table, read_usable_candles


def symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and the latest candle for each symbol."""
    return history.symbol_statistics(read_usable_candles(spark, data_dir))


def recent_candles(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_CANDLE_LIMIT
) -> DataFrame:
    """Return each symbol's latest candles, deduplicated to the last loaded version."""
    candidates = history.filter_latest_hours(
        read_usable_candles(spark, data_dir), limit
    )
    latest = history.latest_candles(history.compact_versions(candidates), limit)
    return latest.select("symbol", "recency", "ts", *OHLCV_COLUMNS)


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history to each of the nine intervals, from one minute to one month."""
    return resample.resample_all(read_usable_candles(spark, data_dir))


def ticks_to_candles(
    spark: SparkSession, data_dir: str, interval: str = "1m"
) -> DataFrame:
    """Deduplicate redelivered trades and aggregate them into candles."""
    trades = resample.deduplicate_trades(read_table(spark, data_dir, "ticks"))
    return resample.trade_candles(resample.trade_totals(trades, interval))


def fill_hourly_gaps(
    spark: SparkSession, data_dir: str, longest_gap: int = 24
) -> DataFrame:
    """Resample hourly and fill short gaps with flat candles, so row offsets correspond to hours."""
    hourly_candles = resample.resample(read_usable_candles(spark, data_dir), "1h")
    return resample.fill_gaps(hourly_candles, "1h", longest_gap)


def top_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the symbols with the largest price changes on each day."""
    return market.daily_movers(read_usable_candles(spark, data_dir), places)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol's hourly returns with those of every catalog pair."""
    benchmarks = read_catalog(spark, data_dir).select(
        F.col("display_symbol").alias("symbol")
    )
    return market.benchmark_correlations(
        read_usable_candles(spark, data_dir), benchmarks
    )


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quantiles of each symbol's candle-to-candle returns with the signal thresholds."""
    return market.change_quantiles(read_usable_candles(spark, data_dir))


def hindsight_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candle with the signal that would have been correct in hindsight."""
    return market.perfect_signals(read_usable_candles(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candles at which the fast moving average crosses the slow one."""
    return trends.crossovers(read_usable_candles(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs of each symbol's closes over spans of 5, 10 and 20 candles."""
    return trends.with_exponential_averages(read_usable_candles(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str, regimes: int = 5) -> DataFrame:
    """Cluster all candles into regimes by price movement and rolling volatility."""
    return assign_regimes(
        with_indicators(read_usable_candles(spark, data_dir)), regimes
    )
