"""Settings that jobs accept as arguments, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CandleLimits:
    """Inclusive bounds on the prices and the volume of a stored candle."""

    min_price: float = 0.00001
    max_price: float = 1_000_000.0
    min_volume: float = 0.0


@dataclass(frozen=True)
class CsvFormat:
    """The dialect of history CSV files.

    Each file is one series. With ``series_per_folder``, a folder's files form a single series,
    concatenated in file name order, and must have the same header.
    """

    encoding: str = "utf-8"
    delimiter: str = ","
    quote: str = '"'
    series_per_folder: bool = False


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. ``bins`` limits the split candidates per feature."""

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = 42
    bins: int = 256
