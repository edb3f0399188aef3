"""Streaming jobs that maintain candle tables from input that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.candles import OHLCV_COLUMNS, latest_candle
from wickline.operators.incremental import filter_new_rows, union_stored_totals
from wickline.operators.resample import (
    deduplicate_trades,
    merge_trade_totals,
    trade_candles,
    trade_totals,
)
from wickline.session import cached
from wickline.sources.messages import decode_payloads, message_candles
from wickline.storage.files import Location
from wickline.storage.table import KeyedTable, Table
from wickline.streaming.job import QuerySpec, MessageJob, StreamJob


class LatestCandles(StreamJob):
    """Maintains a table of the latest candle and message count per symbol."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.candles = KeyedTable(folder / "candles", ["symbol"])

    def flows(self, records: DataFrame) -> list[QuerySpec]:
        per_symbol_df = (
            message_candles(decode_payloads(records))
            .groupBy("symbol")
            .agg(
                latest_candle("ts", "arrived_at", "message_id"),
                F.count("*").alias("n_messages"),
            )
        )
        fields = [f"latest.{name}" for name in ("message_id", "ts", *OHLCV_COLUMNS)]
        updates_df = per_symbol_df.select("symbol", *fields, "n_messages")
        return [
            QuerySpec("candles", updates_df, self.candles.upsert, output_mode="update")
        ]

    def result(self) -> DataFrame:
        return self.candles.read()


class CandleDeduplicator(MessageJob):
    """Keeps the first message for each candle, using the output table as deduplication state."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.candles = Table(folder / "candles", time="ts")

    def process(self, candles: DataFrame, label: str) -> None:
        dedup_keys = ["symbol", "ts", *OHLCV_COLUMNS]
        deduplicated_df = (
            candles.groupBy(*dedup_keys)
            .agg(F.min(F.struct("arrived_at", "message_id")).alias("first"))
            .select("first.message_id", "first.arrived_at", *dedup_keys)
        )
        self.candles.append(
            filter_new_rows(deduplicated_df, self.candles, dedup_keys), label
        )

    def result(self) -> DataFrame:
        return self.candles.read()


class TradeCandles(StreamJob):
    """Aggregates a stream of trades into candles, updating them when late trades arrive."""

    def __init__(self, folder: Location, interval: str = "5m"):
        super().__init__(folder)
        self.interval = interval
        self.totals = KeyedTable(folder / "totals", ["symbol", "ts"], time="ts")
        self.counted = Table(folder / "counted_trades", time="traded_at", private=True)

    def flows(self, ticks: DataFrame) -> list[QuerySpec]:
        return [QuerySpec("trades", ticks, self._handle)]

    def _handle(self, ticks: DataFrame, label: str) -> None:
        with cached(
            filter_new_rows(deduplicate_trades(ticks), self.counted, ["trade_id"])
        ) as new_df:
            totals = union_stored_totals(
                trade_totals(new_df, self.interval), self.totals
            )
            self.totals.upsert(merge_trade_totals(totals), label)
            self.counted.append(new_df.select("trade_id", "traded_at"), label)

    def result(self) -> DataFrame:
        return trade_candles(self.totals.read())
