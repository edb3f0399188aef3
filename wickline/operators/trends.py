"""Trend indicators that depend on a symbol's full history rather than a fixed lookback window."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.indicators import AVERAGE_ROWS
from wickline.operators.features import indicator_series, with_indicators
from wickline.operators.series import SLICE, Series
from wickline.session import evaluate_once
from wickline.storage.workspace import materialize

# Averages within this fraction of the slow MA count as equal, so rounding can't cause a crossover.
LEVEL_TOLERANCE = 1e-9


def crossovers(candles: DataFrame) -> DataFrame:
    """Return the candles where the 5-row moving average crosses the 20-row moving average."""
    series = indicator_series(candles)
    ma_diff = F.col("ma_5") - F.col("ma_20")
    tolerance = LEVEL_TOLERANCE * F.abs("ma_20")
    direction = F.col("direction")
    previous = F.col("previous")
    columns = ["seq", "symbol", "ts", "direction", "close", "ma_5", "ma_20"]
    direction_expr = F.when(ma_diff > tolerance, "up").when(
        -ma_diff > tolerance, "down"
    )
    transitions = (
        evaluate_once(with_indicators(candles, series), direction=direction_expr)
        .where(direction.isNotNull())
        .select(
            *columns,
            SLICE,
            F.lag(direction).over(series.within_slice).alias("previous"),
        )
        .where(~direction.eqNullSafe(previous))
    )
    if series.is_cut:
        # lag() is null on a slice's first row, so use the last transition from earlier slices.
        transition = F.struct("ts", "seq", "direction")
        transitions = series.with_earlier(
            materialize(transitions), "last_turn", F.max, transition
        )
        transitions = transitions.withColumn("previous", F.col("last_turn.direction"))
    return transitions.where(direction != previous).select(*columns)


def _slice_ema_coefficients(alpha: float) -> Column:
    """Aggregate a slice into coefficients that map its initial EMA ``a`` to ``kept * a + added``."""
    decay = F.pow(F.lit(1 - alpha), F.col("age"))
    return F.struct(
        F.pow(F.lit(1 - alpha), F.count("*")).alias("kept"),
        F.sum(alpha * decay * F.col("close")).alias("added"),
    )


def _initial_slice_emas(
    sliced: DataFrame, series: Series, alphas: dict[str, float]
) -> DataFrame:
    """Compute each slice's initial EMAs from the coefficients of the preceding slices."""
    newest_first = Window.partitionBy(*series.slice_keys).orderBy(
        *map(F.desc, series.order)
    )
    summaries = (
        sliced.withColumn("age", F.row_number().over(newest_first) - 1)
        .groupBy(*series.slice_keys)
        .agg(
            F.max_by("close", "age").alias("first_close"),
            *[
                _slice_ema_coefficients(alpha).alias(name)
                for name, alpha in alphas.items()
            ],
        )
    )

    def propagate_emas(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values(SLICE)
        for name in alphas:
            emas = [slices["first_close"].iloc[0]]
            for coefficients in slices[name]:
                emas.append(coefficients["kept"] * emas[-1] + coefficients["added"])
            slices[name] = emas[:-1]
        return slices.drop(columns="first_close")

    schema = sliced.select(
        *series.slice_keys, *[F.col("close").alias(n) for n in alphas]
    ).schema
    return summaries.groupBy(*series.keys).applyInPandas(propagate_emas, schema)


def with_exponential_averages(
    candles: DataFrame, spans: tuple[int, ...] = AVERAGE_ROWS
) -> DataFrame:
    """Return each close with an ``ema_N`` column per span, computed over the full series.

    The EMA recurrence is linear, so each slice's initial values can be derived from aggregates
    of the preceding slices. Each slice is then processed independently in pandas, because Spark
    has no recursive window function.
    """
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    closes = candles.select("seq", "symbol", "ts", "close")
    series = Series.cut(closes)
    sliced = series.sliced(closes)
    if series.is_cut:
        initial_emas = _initial_slice_emas(
            series.of_long_series(sliced), series, alphas
        )
        sliced = sliced.unionByName(initial_emas, allowMissingColumns=True)

    def compute_slice_emas(pdf: pd.DataFrame) -> pd.DataFrame:
        is_seed = pdf["close"].isna()
        seed_row = pdf[is_seed]
        pdf = pdf[~is_seed].sort_values(["ts", "seq"])
        for name, alpha in alphas.items():
            initial_ema = seed_row[name] if len(seed_row) else pdf["close"].iloc[:1]
            ema = (
                pd.concat([initial_ema, pdf["close"]])
                .ewm(alpha=alpha, adjust=False)
                .mean()
            )
            pdf[name] = ema.to_numpy()[1:]
        return pdf.drop(columns=SLICE)

    schema = closes.withColumns(dict.fromkeys(alphas, F.col("close"))).schema
    # Fill nulls in seq, or pandas would cast the 64-bit integers to floats and lose precision.
    return (
        sliced.fillna(0, ["seq"])
        .groupBy(*series.slice_keys)
        .applyInPandas(compute_slice_emas, schema)
    )
