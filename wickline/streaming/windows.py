"""Windowed aggregations over the topic, updated incrementally with each micro-batch.

There is no watermark. Each window's row is up to date after every micro-batch, so an idle topic
never delays output, and an arbitrarily late message updates only the row for its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, STATISTIC_COLUMNS
from wickline.functions.signals import FORECAST_COLUMNS
from wickline.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    add_micros,
    window_start,
)
from wickline.models.answers import forecast_latest
from wickline.models.forecaster import Forecaster
from wickline.operators.incremental import union_stored_totals
from wickline.operators.series import cumulative_frame
from wickline.session import cached, run_concurrently
from wickline.sources.messages import decode_payloads
from wickline.sources.results import build_result_document
from wickline.sources.topic import ORIGIN_COLUMNS
from wickline.storage.files import Location
from wickline.storage.table import JSON_LINES, KeyedTable
from wickline.streaming.job import MessageJob

BATCH_SPAN = 10 * SECOND
MAX_CANDLE_DELAY = 2 * HOUR
SESSION_GAP = 2 * HOUR

# Merge functions for a window's partial aggregates. A single message is also a partial aggregate.
_MERGE_AGGREGATES = {
    "num_messages": F.sum,
    "close": F.sum,
    "volume": F.sum,
    "high": F.max,
    "low": F.min,
    "latest": F.max,
    "first_arrival": F.min,
    "last_arrival": F.max,
    "first_ts": F.min,
    "last_ts": F.max,
}


def _build_statistics_columns() -> dict[str, Column]:
    return {
        "avg_close": F.col("close") / F.col("num_messages"),
        "avg_volume": F.col("volume") / F.col("num_messages"),
        "price_range": F.col("high") - F.col("low"),
        "total_volume": F.col("volume"),
    }


class WindowJob(MessageJob):
    """Maintains windowed aggregates in ``totals``, grouped by ``key``.

    The last key column is the start of a window of length ``span`` over the ``clock`` column.
    """

    key: tuple[str, ...] = ("symbol", "window_start")
    clock, span = "ts", HOUR

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.totals = KeyedTable(folder / "totals", self.key, time=self.key[-1])

    def measures(self, candles: DataFrame) -> list[Column | str]:
        """Return the columns to aggregate per window, in addition to the message count.

        The latest candle is chosen by timestamp. Ties are broken by request and position within
        the request, if the topic provides them, and then by message ID.
        """
        origin_cols = [name for name in ORIGIN_COLUMNS if name in candles.columns]
        latest = F.struct(
            "ts", *origin_cols, "message_id", *OHLCV_COLUMNS, "symbol"
        ).alias("latest")
        return ["close", "volume", "high", "low", latest]

    def merged(self, totals: DataFrame) -> DataFrame:
        agg_cols = totals.drop(*self.key).columns
        return totals.groupBy(*self.key).agg(
            *[_MERGE_AGGREGATES[name](name).alias(name) for name in agg_cols]
        )

    def batch_totals(self, candles: DataFrame) -> DataFrame:
        windowed_df = candles.withColumn(
            self.key[-1], window_start(self.clock, self.span)
        )
        message_count = F.lit(1).alias("num_messages")
        return self.merged(
            windowed_df.select(*self.key, message_count, *self.measures(candles))
        )

    def process(self, candles: DataFrame, label: str) -> None:
        with cached(self.batch_totals(candles)) as totals:
            updates_df = self.totals.upsert(
                self.merged(union_stored_totals(totals, self.totals)), label
            )
        self.follow_up(updates_df, label)

    def follow_up(self, updates_df: DataFrame, label: str) -> None:
        """Hook called with the new aggregates of the windows updated by a micro-batch."""

    def summaries(self, *extra_cols: Column) -> DataFrame:
        return (
            self.totals.read()
            .withColumns(_build_statistics_columns())
            .select(*self.key, *STATISTIC_COLUMNS, *extra_cols)
        )


class BatchStatistics(WindowJob):
    """Statistics and the latest candle per symbol and ten-second arrival-time window."""

    key, clock, span = ("symbol", "batch_start"), "arrived_at", BATCH_SPAN

    def result(self) -> DataFrame:
        latest_cols = [
            F.col(f"latest.{name}").alias(f"latest_{name}") for name in ("ts", "close")
        ]
        summaries = self.summaries(*latest_cols)
        return summaries.select("batch_start", *summaries.drop("batch_start").columns)


class HourlyStatistics(WindowJob):
    """Statistics per symbol and hourly event-time window, using only on-time messages."""

    def judged(self, records: DataFrame) -> DataFrame:
        delay = micros_between("ts", "arrived_at")
        delay_reason = F.when(delay < 0, "ahead_of_time").when(
            delay > MAX_CANDLE_DELAY, "too_late"
        )
        return decode_payloads(records).withColumn(
            "reason", F.coalesce("reason", delay_reason)
        )

    def result(self) -> DataFrame:
        return self.summaries(F.col("latest.close").alias("latest_close"))


class SlidingStatistics(WindowJob):
    """Statistics per symbol over multi-hour sliding windows with a one-hour slide."""

    def __init__(self, folder: Location, hours: int = 24):
        super().__init__(folder)
        self.hours = hours

    def measures(self, candles: DataFrame) -> list[Column | str]:
        return ["close", "volume", "high", "low"]

    def batch_totals(self, candles: DataFrame) -> DataFrame:
        """Pre-aggregate by hour so that only hourly totals are exploded into the windows."""
        hour_offsets = F.explode(F.sequence(F.lit(0), F.lit(self.hours - 1)))
        exploded_df = super().batch_totals(candles).withColumn("age", hour_offsets)
        start = add_micros("window_start", F.col("age") * -HOUR)
        return exploded_df.withColumn("window_start", start).drop("age")

    def result(self) -> DataFrame:
        return self.summaries()


class FeedSessions(WindowJob):
    """Sessionizes each symbol's messages by arrival time.

    Messages in a tumbling window as long as the session gap always share a session, so sessions
    are built by merging those windows. Their number per symbol is bounded by elapsed time.
    """

    clock, span = "arrived_at", SESSION_GAP

    def measures(self, candles: DataFrame) -> list[Column | str]:
        time_cols = {"arrival": "arrived_at", "ts": "ts"}
        return [
            F.col(time_cols[name]).alias(f"{prefix}_{name}")
            for name in time_cols
            for prefix in ("first", "last")
        ]

    def result(self) -> DataFrame:
        window_spec = Window.partitionBy("symbol").orderBy("window_start")
        gap = micros_between(F.lag("last_arrival").over(window_spec), "first_arrival")
        session_start = F.when(
            F.coalesce(gap > SESSION_GAP, F.lit(True)), F.col("window_start")
        )
        df = self.totals.read().withColumn("opens", session_start)
        df = df.withColumn(
            "window_start", F.max("opens").over(cumulative_frame(window_spec))
        )
        message_count = F.col("num_messages").alias("n_messages")
        return self.merged(df.drop("opens")).select(
            "symbol",
            "first_arrival",
            "last_arrival",
            message_count,
            "first_ts",
            "last_ts",
        )


class ForecastJob(WindowJob):
    """Upserts one forecast per window into ``windows`` and its result document into ``documents``.

    Each document is timestamped with the end of its window, so reruns write identical documents.
    """

    def __init__(
        self, folder: Location, model: Forecaster, results: Location | None = None
    ):
        super().__init__(folder)
        self.model = model
        self.windows = KeyedTable(folder / "windows", self.key, time=self.key[-1])
        self.documents = KeyedTable(
            results or folder / "documents",
            ["batch_id"],
            time="timestamp",
            **JSON_LINES,
        )

    def follow_up(self, updates_df: DataFrame, label: str) -> None:
        summaries = updates_df.withColumns(_build_statistics_columns()).select(
            *self.key, *STATISTIC_COLUMNS, "latest"
        )
        document = build_result_document(*self.key).withField(
            "timestamp", add_micros(self.key[-1], self.span)
        )
        with cached(forecast_latest(self.model, summaries)) as forecasts:
            documents = forecasts.select(document.alias("document")).select(
                "document.*"
            )
            run_concurrently(
                self.spark,
                lambda: self.windows.upsert(forecasts, label),
                lambda: self.documents.upsert(documents, label),
            )

    def result(self) -> DataFrame:
        columns = dict.fromkeys(
            [*self.key, *STATISTIC_COLUMNS, "symbol", *FORECAST_COLUMNS]
        )
        return self.windows.read().select(*columns)


class BatchForecasts(ForecastJob):
    """One forecast per ten-second arrival-time window, from the latest candle of any symbol."""

    key, clock, span = ("batch_start",), "arrived_at", BATCH_SPAN


class HourlyForecasts(ForecastJob, HourlyStatistics):
    """One forecast per symbol and hourly event-time window, from its latest on-time candle."""
