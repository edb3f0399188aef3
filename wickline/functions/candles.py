"""Candle validation rules and batch statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numbers import all_of, is_finite
from wickline.settings import CandleLimits

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
STATISTIC_COLUMNS = (
    "num_messages",
    "avg_close",
    "avg_volume",
    "price_range",
    "total_volume",
)


def _field(candle: Column | None, name: str) -> Column:
    return F.col(name) if candle is None else candle[name]


def close_in_range(candle: Column | None = None) -> Column:
    """Check ``low <= close <= high`` on a candle struct or, by default, the row. NaN is rejected.

    Spark sorts NaN above every number, so a NaN can pass the comparison only if ``high`` is NaN.
    """
    low, close, high = (_field(candle, name) for name in ("low", "close", "high"))
    return close.between(low, high) & ~F.isnan(high)


def is_ohlcv_finite(candle: Column | None = None) -> Column:
    """Check that all OHLCV values of a struct or, by default, the row are non-null and finite."""
    return all_of(is_finite(_field(candle, name)) for name in OHLCV_COLUMNS).eqNullSafe(
        True
    )


def is_valid_candle() -> Column:
    """Check that the row has a symbol, a timestamp, finite OHLCV values and a close in range."""
    has_key = F.col("symbol").isNotNull() & F.col("ts").isNotNull()
    return has_key & is_ohlcv_finite() & close_in_range()


def validation_status(limits: CandleLimits) -> Column:
    """Return the first validation rule that the row fails, or ``ok``."""
    is_complete = all_of(
        F.col(name).isNotNull() for name in ("symbol", "ts", *OHLCV_COLUMNS)
    )
    in_bounds = (F.least(*PRICE_COLUMNS) >= limits.min_price) & (
        F.greatest(*PRICE_COLUMNS) <= limits.max_price
    )
    return (
        F.when(~is_complete, "missing_field")
        .when(~is_ohlcv_finite(), "not_finite")
        .when(~close_in_range(), "close_out_of_range")
        .when(~in_bounds, "price_out_of_bounds")
        .when(F.col("volume") < limits.min_volume, "negative_volume")
        .otherwise("ok")
    )


def batch_statistics() -> list[Column]:
    """Return aggregate expressions for the ``STATISTIC_COLUMNS`` of a group of candle rows."""
    return [
        F.count("close").alias("num_messages"),
        F.avg("close").alias("avg_close"),
        F.avg("volume").alias("avg_volume"),
        (F.max("high") - F.min("low")).alias("price_range"),
        F.sum("volume").alias("total_volume"),
    ]


def array_statistics(candles: Column) -> list[Column]:
    """Compute ``STATISTIC_COLUMNS`` from a non-empty array of candle structs, without a shuffle."""
    count = F.array_size(candles).cast("bigint")
    close_sum, volume_sum = (
        F.aggregate(candles[name], F.lit(0.0), lambda acc, x: acc + x)
        for name in ("close", "volume")
    )
    return [
        count.alias("num_messages"),
        (close_sum / count).alias("avg_close"),
        (volume_sum / count).alias("avg_volume"),
        (F.array_max(candles["high"]) - F.array_min(candles["low"])).alias(
            "price_range"
        ),
        volume_sum.alias("total_volume"),
    ]


def latest_candle(*order_by: str, also: tuple[str, ...] = ()) -> Column:
    """Return an aggregate named ``latest`` that selects the last row by ``order_by``.

    The result is a struct of the ``order_by``, OHLCV and ``also`` columns.
    """
    return F.max(F.struct(*order_by, *OHLCV_COLUMNS, *also)).alias("latest")
