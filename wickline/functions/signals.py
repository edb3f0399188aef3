"""Column expressions that derive trading signals from predicted prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Percent change thresholds that a forecast must exceed for regular and strong signals.
SIGNAL_PCT = 0.3
STRONG_SIGNAL_PCT = 1.0

BUY_SIGNALS = ("STRONG BUY", "BUY")
SELL_SIGNALS = ("STRONG SELL", "SELL")
FORECAST_COLUMNS = (
    "current_price",
    "predicted_price",
    "expected_change_pct",
    "trading_signal",
)


def change_pct(from_col: str, to_col: str) -> Column:
    """Return the percent change between two price columns, or null if ``from_col`` is zero.

    The order of operations matters: ``(101 / 100 - 1) * 100`` exceeds 1 and would flip a signal.
    """
    return F.try_divide(F.col(to_col) - F.col(from_col), F.col(from_col)) * 100


def trading_signal(change: Column) -> Column:
    """Map a percent change to a signal. Thresholds are exclusive; null stays null and NaN is HOLD."""
    side = F.when(change > 0, "BUY").otherwise("SELL")
    magnitude = F.abs(F.nanvl(change, F.lit(0.0)))
    return (
        F.when(magnitude > STRONG_SIGNAL_PCT, F.concat(F.lit("STRONG "), side))
        .when(magnitude > SIGNAL_PCT, side)
        .when(magnitude.isNotNull(), "HOLD")
    )
