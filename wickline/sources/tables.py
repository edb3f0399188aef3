"""Read the landed input tables, each a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.candles import OHLCV_COLUMNS, is_valid_candle
from wickline.session import configure, estimate_size_bytes
from wickline.storage.files import Location

SCHEMAS = {
    "pair_catalog": (
        "ticker string, exchange_symbol string, display_symbol string, coin_name string"
    ),
    "fetch_runs": (
        "run_id bigint, started_at timestamp, tickers array<string>, interval_code string, "
        "candle_limit int, direct_mode boolean"
    ),
    "kline_responses": (
        "response_id bigint, run_id bigint, exchange_symbol string, interval_code string, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "api_requests": "request_id bigint, received_at timestamp, route string, body string",
    "topic_messages": "message_id bigint, partition_no int, arrived_at timestamp, payload string",
    "history_files": "file_id bigint, file_name string, file_text string",
    "candles": (
        "seq bigint, symbol string, ts timestamp, open double, high double, low double, "
        "close double, volume double, loaded_at timestamp"
    ),
    "ticks": (
        "trade_id bigint, symbol string, traded_at timestamp, price double, quantity double, "
        "reported_at timestamp"
    ),
    "result_files": (
        "file_id bigint, request_id bigint, attempt int, file_name string, file_text string"
    ),
}

# Fallback tickers and coin names, used by the collector when there is no catalog table.
COMMON_COINS = {
    "BTC": "Bitcoin",
    "ETH": "Ethereum",
    "XRP": "Ripple",
    "BNB": "Binance Coin",
    "ADA": "Cardano",
    "SOL": "Solana",
    "DOGE": "Dogecoin",
    "LTC": "Litecoin",
    "DOT": "Polkadot",
    "LINK": "Chainlink",
    "UNI": "Uniswap",
    "MATIC": "Polygon",
}

_MIN_TASK_BYTES = 256 * 1024
_ROW_GROUP_BYTES = 32 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Timezone-naive timestamps are read as UTC."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across cores by its first (ID) column. Large tables are unchanged.

    A table with only a few row groups would otherwise be parsed by only a few tasks.
    """
    size_bytes = estimate_size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    if num_partitions > 1 and size_bytes < parallelism * _ROW_GROUP_BYTES:
        return df.repartition(num_partitions, df.columns[0])
    return df


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw JSON or CSV, repartitioning it if small since parsing dominates cost."""
    return spread(read_table(spark, data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pair_catalog`` table, falling back to the USDT pairs of ``COMMON_COINS``."""
    if Location(spark, table_path(data_dir, "pair_catalog")).exists():
        return read_table(spark, data_dir, "pair_catalog")
    pairs = [
        (ticker, f"{ticker}USDT", f"{ticker}/USDT", name)
        for ticker, name in COMMON_COINS.items()
    ]
    return configure(spark).createDataFrame(pairs, SCHEMAS["pair_catalog"])


def read_usable_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid stored candles for analysis and modeling, without deduplicating them."""
    candles_df = read_table(spark, data_dir, "candles")
    return candles_df.filter(is_valid_candle()).select(
        "seq", "symbol", "ts", *OHLCV_COLUMNS
    )
