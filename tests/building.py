"""Builders for small test tables. All symbols, prices and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.functions.candles import OHLCV_COLUMNS
from wickline.operators.series import SLICE_ROWS_SETTING
from wickline.sources.tables import SCHEMAS

START = datetime(2024, 2, 26)
EDGE_CASE_SYMBOLS = (
    "",
    " HOT/USDT",
    "hot/usdt",
    'A,"b"',
    "ŻØ／USDT",
    "\U0001f680",
    "L" * 300,
)

# Forces jobs to slice even short test series, as they would slice long ones on a cluster.
SMALL_SLICE_CONF = {SLICE_ROWS_SETTING: 25}


def timestamp_at(minutes: float = 0, **offsets: float) -> datetime:
    return START + timedelta(minutes=minutes, **offsets)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(
            StructType.fromDDL(ddl.replace("timestamp", "timestamp_ntz"))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_ohlcv(close: float = 10.0, **overrides) -> dict:
    """Build consistent OHLCV values from a close price, with optional field overrides."""
    defaults = {
        "open": close,
        "high": close + 1,
        "low": close - 1,
        "close": close,
        "volume": 5.0,
    }
    return defaults | overrides


def make_candle(
    seq: int, ts: datetime | None, close: float = 10.0, symbol="A", **overrides
) -> tuple:
    """Build a row for the ``candles`` table."""
    values = make_ohlcv(close, **overrides)
    return (
        seq,
        symbol,
        ts,
        *[values[name] for name in OHLCV_COLUMNS],
        values.get("loaded_at", timestamp_at()),
    )


def make_candle_payload(ts: datetime = START, close: float = 10.0, **overrides) -> dict:
    """Build the candle payload used in POST requests and published messages."""
    return {"timestamp": ts.isoformat(), "symbol": "A", **make_ohlcv(close)} | overrides


def make_message(
    message_id: int, arrived_at: datetime, ts: datetime, **overrides
) -> tuple:
    """Build a row for the ``topic_messages`` table."""
    return (
        message_id,
        message_id % 3,
        arrived_at,
        json.dumps(make_candle_payload(ts, **overrides)),
    )


def make_kline(ts: datetime = START, close: float = 10.0, **overrides) -> list:
    values = {
        name: str(value) for name, value in make_ohlcv(close, **overrides).items()
    }
    millis = int(ts.replace(tzinfo=UTC).timestamp() * 1000)
    return [
        millis,
        *[values[name] for name in OHLCV_COLUMNS[:4]],
        "7",
        millis + 1,
        values["volume"],
    ]


def make_result_document(
    written_at: datetime, price: float = 10.0, signal="HOLD", symbol="A"
) -> str:
    """Build the JSON content of a result file."""
    prediction = {
        "symbol": symbol,
        "current_price": price,
        "predicted_price": price * {"BUY": 1.006, "SELL": 0.985}.get(signal, 1.0),
        "trading_signal": signal,
    }
    fields = {
        "batch_id": "0a",
        "timestamp": written_at.isoformat(),
        "prediction": prediction,
    }
    return json.dumps(fields | {"batch_statistics": {"num_messages": 2}}, indent=2)


def lone_features(values: dict) -> dict:
    """Return the model features for a candle with no history."""
    return {
        **values,
        **dict.fromkeys(
            ("price_change", "price_change_pct", "volatility", "volume_change"), 0
        ),
        **dict.fromkeys(("ma_5", "ma_10", "ma_20"), values["close"]),
        "hl_spread": values["high"] - values["low"],
        "oc_spread": abs(values["close"] - values["open"]),
        "volume_ma": values["volume"],
    }


def make_wave_series(length: int, base_price: float = 100.0) -> list[dict]:
    """Build a sinusoidal OHLCV series whose next close is predictable from its features."""
    closes = [base_price * (1 + 0.1 * math.sin(n / 8)) for n in range(length)]
    return [
        make_ohlcv(
            close,
            open=open_price,
            high=max(open_price, close) + 1,
            low=min(open_price, close) - 1,
        )
        | {"volume": 50.0 + n % 7}
        for n, (open_price, close) in enumerate(zip([base_price, *closes], closes))
    ]


def csv_text(rows: list[dict]) -> str:
    return "\n".join(
        [
            ",".join(OHLCV_COLUMNS),
            *[",".join(str(r[n]) for n in OHLCV_COLUMNS) for r in rows],
        ]
    )


def _edge_case_candles(rng: random.Random) -> list[tuple]:
    """Build candles with a hot key, duplicate timestamps, flat prices, gaps and invalid values."""
    timestamps = [
        timestamp_at(20 * n + (3000 if n > 200 else 0) + (90 if n > 120 else 0))
        for n in range(260)
    ]
    keys = [
        ("HOT/USDT", ts)
        for ts in timestamps
        + [timestamp_at(1000)] * 90
        + [timestamp_at(40, microseconds=1)]
    ]
    keys += [("BTC/USDT", timestamp_at(hours=n)) for n in range(70) if n != 40]
    keys += [("FLAT", timestamp_at(hours=n)) for n in range(30)]
    keys += [
        (symbol, timestamp_at(rng.randrange(9000))) for symbol in EDGE_CASE_SYMBOLS * 2
    ]
    keys += [
        ("LONE", timestamp_at(days=-70)),
        (None, timestamp_at()),
        ("HOT/USDT", None),
    ]
    anomalies = [
        {"high": math.nan},
        {"volume": math.inf},
        {"open": None},
        {"low": 99.0},
    ]
    anomalies += [
        {"volume": 0.0},
        {"volume": -1.0},
        {"open": 2e6},
        {"loaded_at": timestamp_at(days=9)},
    ]
    rows = []
    for seq, (symbol, ts) in zip(rng.sample(range(-(2**61), 2**61), len(keys)), keys):
        close = (
            rng.choice([0.0, -3.0, 80.0])
            if rng.random() < 0.03
            else rng.randint(80, 90) / 4
        )
        anomaly = rng.choice(anomalies) if rng.random() < 0.1 else {}
        rows.append(
            make_candle(seq, ts, 0.1 if symbol == "FLAT" else close, symbol, **anomaly)
        )
    return rows


def _edge_case_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for n, message_id in enumerate(rng.sample(range(10**6), 240)):
        arrived_at = timestamp_at(n // 2 * 5 + (400 if n > 150 else 0))
        ts = arrived_at - timedelta(
            minutes=rng.choice([0, 0, 1, 2, 5, 5, 120, 121, 3000, -1])
        )
        symbol = rng.choice(["HOT/USDT"] * 12 + list(EDGE_CASE_SYMBOLS))
        high = rng.choice([30.0] * 9 + [1.0])
        rows.append(
            make_message(
                message_id, arrived_at, ts, symbol=symbol, close=n % 4 * 7.0, high=high
            )
        )
    redelivered = [
        (-n, 0, timestamp_at(days=2), row[3]) for n, row in enumerate(rows[:20], 1)
    ]
    malformed = [
        None,
        "",
        "ping",
        rows[0][3][:-9],
        json.dumps(make_candle_payload(close=math.nan)),
    ]
    return (
        rows
        + redelivered
        + [
            (-100 - n, 1, timestamp_at(n * 99), text)
            for n, text in enumerate(malformed)
        ]
    )


def _edge_case_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    for trade_id in rng.sample(range(10**6), 150):
        traded_at = timestamp_at(seconds=rng.randrange(60) * 20)
        price = rng.choice([None, math.nan, 0.0, -1.0] + [rng.randint(8, 99) / 4] * 20)
        symbol = rng.choice(["HOT/USDT"] * 5 + [None, ""])
        rows.append(
            (
                trade_id,
                symbol,
                traded_at,
                price,
                0.5,
                timestamp_at(rng.randrange(20, 500)),
            )
        )
    return rows + rows[:30] + rows[3:4] * 60


def _edge_case_results(rng: random.Random) -> list[tuple]:
    signals = ["HOLD"] * 4 + [
        "BUY",
        "BUY",
        "SELL",
        "STRONG BUY",
        "STRONG SELL",
        None,
        "buy",
    ]
    texts = [
        make_result_document(
            timestamp_at(rng.randrange(150) * 10),
            rng.choice([0.0] + [rng.randint(80, 90) / 4] * 15),
            rng.choice(signals),
            rng.choice(["HOT/USDT"] * 8 + ["BTC/USDT", "NONE", None, ""]),
        )
        for _ in range(160)
    ]
    texts += [
        make_result_document(timestamp_at(2000 + n), 21.0 + n % 5, "HOLD", "HOT/USDT")
        for n in range(60)
    ]
    texts += [
        make_result_document(timestamp_at(days=40), symbol="HOT/USDT"),
        None,
        "",
        "[]",
        "{}",
        texts[0][:-3],
    ]
    file_names = ["batch_b.json", "batch_a.json"] * 6 + [
        "batch_a.json.tmp",
        "BATCH_A.JSON",
    ]
    return [
        (
            file_id,
            rng.randrange(40),
            rng.choice([1, 1, 2, 5]),
            rng.choice(file_names),
            text,
        )
        for file_id, text in zip(rng.sample(range(10**6), len(texts)), texts)
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build small, skewed tables with many ties, duplicates, nulls and boundary values."""
    rng = random.Random(7)
    intervals = [None, "1m", "15m", "4h", "1d", "1w", "1M", "2h", ""]
    tickers = [None, [], [None], ["hot", "HOT", None, "btc"], ["hotusdt"], [" hot"]]
    runs = [
        (
            n,
            timestamp_at(hours=rng.choice([-1, 4, 24, 96, 168, 900])),
            rng.choice(tickers),
            interval,
            limit,
            True,
        )
        for n, (interval, limit) in enumerate(
            (c, k) for c in intervals for k in (None, 0, 1, 3, 1000)
        )
    ]
    return {
        "pair_catalog": [
            (t, f"{t}USDT", f"{t}/USDT", t.title()) for t in ("BTC", "HOT", "NEW")
        ],
        "fetch_runs": runs,
        "candles": _edge_case_candles(rng),
        "topic_messages": _edge_case_messages(rng),
        "ticks": _edge_case_ticks(rng),
        "result_files": _edge_case_results(rng),
    }
