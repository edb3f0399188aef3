"""Join a stream of forecasts to subsequent candles from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import HOUR, micros_between
from wickline.operators.asof import MATCH, first_after
from wickline.operators.outcomes import filter_complete_forecasts
from wickline.session import cached
from wickline.sources.messages import decode_payloads, message_candles
from wickline.sources.results import parse_documents, get_valid_documents
from wickline.storage.files import Location
from wickline.storage.spans import TimeSpans
from wickline.storage.table import KeyedTable, Table
from wickline.streaming.job import QuerySpec, StreamJob

_FORECAST_COLUMNS = ("file_id", "symbol", "written_at", "predicted_price")
_CANDLE_COLUMNS = ("ts", "arrived_at", "message_id", "close")


class LiveOutcomes(StreamJob):
    """Matches each forecast to its symbol's first subsequent candle within ``horizon``.

    Either side may arrive first or arbitrarily late, so both are stored in tables. Each
    micro-batch runs an as-of join for its new forecasts and any stored forecasts its candles could
    match. A stream-stream join would instead pair every forecast with an hour of candles.
    """

    def __init__(self, folder: Location, horizon: int = HOUR):
        super().__init__(folder)
        self.horizon = horizon
        self.forecasts = KeyedTable(
            folder / "forecasts", ["file_id"], time="written_at"
        )
        self.candles = Table(folder / "candles", time="ts", private=True)

    def flows(self, files: DataFrame, records: DataFrame) -> list[QuerySpec]:
        forecasts = filter_complete_forecasts(
            get_valid_documents(parse_documents(files)), "predicted_price"
        ).select(*_FORECAST_COLUMNS)
        candles = message_candles(decode_payloads(records)).select(
            "symbol", *_CANDLE_COLUMNS
        )
        combined_df = forecasts.unionByName(candles, allowMissingColumns=True)
        return [QuerySpec("outcomes", combined_df, self._handle)]

    def _handle(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            is_forecast = F.col("file_id").isNotNull()
            candles = batch_df.filter(~is_forecast).select("symbol", *_CANDLE_COLUMNS)
            self.candles.append(candles, label)
            forecasts = batch_df.filter(is_forecast).select(*_FORECAST_COLUMNS)
            if self.forecasts.exists():
                affected_spans = TimeSpans.of(candles, "ts").widened(
                    earlier=self.horizon
                )
                forecasts = forecasts.unionByName(
                    self.forecasts.read(affected_spans).drop(MATCH)
                )
            with cached(forecasts):
                self.forecasts.upsert(self._settled(forecasts), label)

    def _settled(self, forecasts: DataFrame) -> DataFrame:
        horizon_spans = TimeSpans.of(forecasts, "written_at").widened(
            later=self.horizon
        )
        candles = self.candles.read(horizon_spans).join(
            forecasts, "symbol", "left_semi"
        )
        matched_df = first_after(
            forecasts, candles, ["symbol"], "written_at", F.struct(*_CANDLE_COLUMNS)
        )
        within_horizon = (
            micros_between("written_at", F.col(MATCH)["ts"]) <= self.horizon
        )
        return matched_df.withColumn(MATCH, F.when(within_horizon, F.col(MATCH)))

    def result(self) -> DataFrame:
        outcome = F.col(MATCH)
        return self.forecasts.read().select(
            *_FORECAST_COLUMNS,
            outcome["message_id"].alias("message_id"),
            outcome["ts"].alias("actual_ts"),
            outcome["close"].alias("actual_close"),
            F.abs(F.col("predicted_price") - outcome["close"]).alias("abs_error"),
        )
