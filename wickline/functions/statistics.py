"""Aggregates for approximate quantiles and forecast error metrics against the ``label`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An approximate quantile is an input value with a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Errors up to this fraction of the label are treated as floating-point noise.
ERROR_TOLERANCE = 1e-12


def quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles, using a mergeable sketch of bounded size."""
    probability_array = F.expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    return F.percentile_approx(value, probability_array, QUANTILE_ACCURACY)


def named_percentiles(value: Column, percents: Sequence[int]) -> list[Column]:
    """Return one column per percentile, such as ``p05``. Spark computes them from a single sketch."""
    estimates = quantiles(value, [percent / 100 for percent in percents])
    return [estimates[i].alias(f"p{percent:02d}") for i, percent in enumerate(percents)]


def is_constant(value: Column | str) -> Column:
    """Check that the group has one distinct value. A variance check would be prone to rounding error."""
    return F.min(value) == F.max(value)


def absolute_error(prediction_col: str) -> Column:
    """Return each row's absolute prediction error, treating floating-point noise as 0."""
    error = F.abs(F.col(prediction_col) - F.col("label"))
    return F.when(error <= ERROR_TOLERANCE * F.abs("label"), 0.0).otherwise(error)


def mean_absolute_error(prediction_col: str) -> Column:
    return F.avg(absolute_error(prediction_col))


def r_squared(prediction_col: str) -> Column:
    """Return ``1 - SSE / SST``, which may be negative. For constant labels: 1 if perfect, else 0."""
    error = absolute_error(prediction_col)
    return F.when(is_constant("label"), (F.max(error) == 0).cast("double")).otherwise(
        1 - F.try_divide(F.avg(error * error), F.var_pop("label"))
    )
