"""Price change analytics: returns, top movers and correlations between symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.indicators import growth_pct
from wickline.functions.numbers import round_to_cents
from wickline.functions.signals import change_pct, trading_signal
from wickline.functions.statistics import is_constant, named_percentiles
from wickline.functions.times import HOUR, micros_between
from wickline.operators.resample import resample
from wickline.operators.series import Series
from wickline.storage.workspace import materialize


def daily_movers(candles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` symbols by absolute open-to-close percent change."""
    daily_candles = (
        resample(candles, "1d")
        .filter((F.col("open") > 0) & (F.col("close") > 0))
        .withColumns(
            {
                "day": F.to_date("bucket_start"),
                "change_pct": change_pct("open", "close"),
            }
        )
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.abs("change_pct").desc(), "symbol"
    )
    return (
        daily_candles.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("day", "place", "symbol", "open", "close", "volume", "change_pct")
    )


def hourly_returns(candles: DataFrame) -> DataFrame:
    """Compute the simple return (``gain``) between consecutive hours with positive closes.

    Window partitions hold one row per hour, so their size is bounded even for skewed symbols.
    """
    window = Window.partitionBy("symbol").orderBy("hour")
    hourly_closes = (
        resample(candles, "1h")
        .filter(F.col("close") > 0)
        .select("symbol", F.col("bucket_start").alias("hour"), "close")
        .withColumn("previous", F.lag(F.struct("hour", "close")).over(window))
    )
    return hourly_closes.filter(micros_between("previous.hour", "hour") == HOUR).select(
        "symbol", "hour", (F.col("close") / F.col("previous.close") - 1).alias("gain")
    )


def benchmark_correlations(
    candles: DataFrame, benchmarks: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the correlation and beta of hourly returns against each benchmark ``symbol``.

    Each return joins to one row per benchmark, which avoids an all-pairs join of symbols.
    """
    returns = materialize(hourly_returns(candles))
    benchmark_returns = returns.join(benchmarks, "symbol", "left_semi").select(
        F.col("symbol").alias("benchmark_symbol"), "hour", F.col("gain").alias("lead")
    )
    covariance = F.when(~is_constant("lead"), F.covar_pop("gain", "lead"))
    correlation = F.try_divide(covariance, F.stddev_pop("gain") * F.stddev_pop("lead"))
    return (
        returns.join(benchmark_returns, "hour")
        .filter(F.col("symbol") != F.col("benchmark_symbol"))
        .groupBy("symbol", "benchmark_symbol")
        .agg(
            F.count("*").alias("n_hours"),
            F.when(~is_constant("gain"), correlation).alias("correlation"),
            F.try_divide(covariance, F.var_pop("lead")).alias("beta"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def change_quantiles(candles: DataFrame) -> DataFrame:
    """Compute quantiles of close-to-close percent changes per symbol."""
    lagged = Series.cut(candles).with_neighbours(candles, {"previous": F.lag("close")})
    changes = lagged.select(
        "symbol", growth_pct(F.col("previous"), F.col("close")).alias("change")
    )
    return (
        changes.filter(F.col("change").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_changes"),
            *named_percentiles(F.col("change"), (1, 5, 50, 95, 99)),
        )
    )


def perfect_signals(candles: DataFrame) -> DataFrame:
    """Derive perfect-foresight signals from the next close, rounding numbers as in responses."""
    with_next_close = (
        Series.cut(candles)
        .with_neighbours(candles, {"next_close": F.lead("close")})
        .filter(F.col("next_close").isNotNull())
        .withColumn("change", change_pct("close", "next_close"))
    )
    return with_next_close.select(
        "seq",
        "symbol",
        "ts",
        round_to_cents("close").alias("current_price"),
        round_to_cents("next_close").alias("next_price"),
        round_to_cents("change").alias("change_pct"),
        trading_signal(F.col("change")).alias("trading_signal"),
    )
