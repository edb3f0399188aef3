"""Column expressions for technical indicators.

They take a candle's lagged closes and volumes as plain columns, so history tables, streams and
multi-step forecasts all compute the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numbers import sum_columns

# Derived columns, and the model's features in input order. The close is not a feature.
INDICATORS = (
    "price_change",
    "price_change_pct",
    "ma_5",
    "ma_10",
    "ma_20",
    "volatility",
    "hl_spread",
    "oc_spread",
    "volume_ma",
    "volume_change",
)
FEATURES = ("open", "high", "low", "volume", *INDICATORS)

# Window sizes in rows, including the current row.
AVERAGE_ROWS = (5, 10, 20)
VOLATILITY_ROWS = 5
VOLUME_ROWS = 5

CLOSE_LOOKBACK = max(AVERAGE_ROWS) - 1
VOLUME_LOOKBACK = VOLUME_ROWS - 1


def growth_pct(previous: Column, current: Column) -> Column:
    """Return ``(current / previous - 1) * 100``, or null if ``previous`` is null or zero."""
    return (F.try_divide(current, previous) - 1) * 100


def _deltas_from_current(current: Column, lagged: Sequence[Column]) -> list[Column]:
    """Subtract ``current`` from each lagged value, so a constant series sums without rounding error."""
    zero = F.lit(0.0)
    return [F.coalesce(value - current, zero) for value in lagged]


def _rolling_mean(
    current: Column, deltas: Sequence[Column], row_count: Column, window_size: int
) -> Column:
    return current + sum_columns(deltas[: window_size - 1]) / F.least(
        row_count, F.lit(window_size)
    )


def _rolling_stddev(
    deltas: Sequence[Column], row_count: Column, window_size: int
) -> Column:
    deltas, count = deltas[: window_size - 1], F.least(row_count, F.lit(window_size))
    delta_sum = sum_columns(deltas)
    sum_of_squares = (
        sum_columns(delta * delta for delta in deltas) - delta_sum * delta_sum / count
    )
    return F.when(count > 1, F.sqrt(sum_of_squares / (count - 1))).otherwise(0.0)


def _spreads() -> dict[str, Column]:
    return {
        "hl_spread": F.col("high") - F.col("low"),
        "oc_spread": F.abs(F.col("close") - F.col("open")),
    }


def rolling_indicators(
    lagged_closes: Sequence[Column], lagged_volumes: Sequence[Column], row_count: Column
) -> dict[str, Column]:
    """Compute the ``INDICATORS`` for a candle row.

    Lagged values are ordered newest first and are null before the start of the series.
    ``row_count`` is the running count of candles; it may be capped at the longest window size.
    """
    close = F.col("close")
    volume = F.col("volume")
    zero = F.lit(0.0)
    deltas = _deltas_from_current(close, lagged_closes)
    return {
        "price_change": F.coalesce(close - lagged_closes[0], zero),
        "price_change_pct": F.coalesce(growth_pct(lagged_closes[0], close), zero),
        **{
            f"ma_{size}": _rolling_mean(close, deltas, row_count, size)
            for size in AVERAGE_ROWS
        },
        "volatility": _rolling_stddev(deltas, row_count, VOLATILITY_ROWS),
        **_spreads(),
        "volume_ma": _rolling_mean(
            volume, _deltas_from_current(volume, lagged_volumes), row_count, VOLUME_ROWS
        ),
        "volume_change": F.coalesce(growth_pct(lagged_volumes[0], volume), zero),
    }


def proxy_indicators() -> dict[str, Column]:
    """Compute the ``INDICATORS`` without history: averages equal current values and changes are 0."""
    return {
        **dict.fromkeys(INDICATORS, F.lit(0.0)),
        **{f"ma_{size}": F.col("close") for size in AVERAGE_ROWS},
        **_spreads(),
        "volume_ma": F.col("volume"),
    }
