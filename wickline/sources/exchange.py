"""Fetch klines from an exchange's REST API on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMEOUT_SECONDS = 5


def fetch_responses(
    pairs: DataFrame,
    endpoint: str,
    max_connections: int = 4,
    open_url: Callable = urlopen,
) -> DataFrame:
    """Call ``endpoint`` once per run and pair, returning rows in the ``kline_responses`` schema.

    ``max_connections`` caps concurrent requests, since exchanges enforce rate limits. Failed
    requests also produce a row. Each evaluation refetches, so materialize the result first.
    """

    def request_klines(
        symbol: str, interval: str, limit: int
    ) -> tuple[int | None, str | None]:
        query = urlencode({"symbol": symbol, "interval": interval, "limit": limit})
        try:
            with open_url(f"{endpoint}?{query}", timeout=TIMEOUT_SECONDS) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run_id, symbol, interval, limit in batch.itertuples(index=False):
                response = request_klines(symbol, interval, limit)
                yield pd.DataFrame(
                    [(run_id, symbol, interval, pd.Timestamp.now("UTC"), *response)]
                )

    requests = pairs.select(
        "run_id", "exchange_symbol", "interval_code", "candle_limit"
    ).distinct()
    responses = requests.repartition(max_connections).mapInPandas(
        fetch_partition,
        "run_id bigint, exchange_symbol string, interval_code string, fetched_at timestamp, "
        "http_status int, body string",
    )
    return responses.select(
        F.xxhash64("run_id", "exchange_symbol").alias("response_id"), "*"
    )
