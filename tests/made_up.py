"""Small test tables. All prices, responses and log lines are synthetic, including corrupt ones."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from assayer.sources.tables import SCHEMAS

START_TIME = datetime(2026, 3, 28, 23, 20)
HOT_SERIES_ID = 2**60 + 1

# Rows per series. Series 6 is not in `feeds`, and feed 9 has no rows.
_SERIES_LENGTHS = {
    HOT_SERIES_ID: 420,
    2: 150,
    3: 130,
    4: 110,
    5: 45,
    6: 40,
    7: 15,
    -8: 1,
}
_BASE_TOKEN_PRICES = {
    "velocity-token": 860,
    "gold-token": 155,
    "silver-token": 39,
    "dollar-token": 1,
}
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]

_POLL_KEY_FIELDS = [
    ("series_id", pa.int64()),
    ("seq", pa.int64()),
    ("ts", pa.timestamp("us")),
]
_BOOK_LEVELS_TYPE = pa.list_(
    pa.struct([("price", pa.float64()), ("qty", pa.float64())])
)
_RESPONSE_FIELDS = [*_POLL_KEY_FIELDS, ("status", pa.int32()), ("body", pa.string())]
_LINE_FIELDS = [("line_no", pa.int64()), ("raw_line", pa.string())]


def _make_fields(data_type: pa.DataType, names: str) -> list:
    return [(name, data_type) for name in names.split()]


TABLE_FIELDS = {
    "ticks": [*_POLL_KEY_FIELDS, ("price", pa.float64())],
    "quote_polls": _RESPONSE_FIELDS,
    "index_polls": _RESPONSE_FIELDS,
    "book_snapshots": _POLL_KEY_FIELDS + _make_fields(_BOOK_LEVELS_TYPE, "bids asks"),
    "feeds": _POLL_KEY_FIELDS[:1]
    + _make_fields(pa.string(), "asset provider")
    + _make_fields(pa.int32(), "poll_seconds utc_offset_minutes"),
    "accounts": _make_fields(pa.int64(), "account_id series_id")
    + _make_fields(pa.float64(), "opening_cash opening_units risk"),
    "order_requests": _make_fields(pa.int64(), "account_id seq")
    + _make_fields(pa.string(), "signal")
    + _make_fields(pa.float64(), "price atr cash units risk"),
    "strategy_settings": _make_fields(pa.int64(), "setting_id")
    + _make_fields(pa.int32(), "atr_period lookback")
    + _make_fields(pa.float64(), "rsi_long rsi_short risk"),
    "ratio_archive": _POLL_KEY_FIELDS[:1] + _LINE_FIELDS,
    "portfolio_archive": _make_fields(pa.int64(), "account_id") + _LINE_FIELDS,
}


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from the rows, using the named table's schema."""
    schema = pa.schema(TABLE_FIELDS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from the rows, using the named table's schema."""
    return spark.createDataFrame(table(name, rows), SCHEMAS[name])


def write_parquet_file(path: Path, name: str, rows: list[tuple]) -> str:
    """Write rows of the named table to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(name, rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to `data_dir` and return its path. Unspecified tables are empty."""
    for name in TABLE_FIELDS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_minute_rows(values: list, series_id: int = 1) -> list[tuple]:
    """Build poll rows one minute apart. Each value is a price or a tuple of non-key columns."""
    payloads = (value if isinstance(value, tuple) else (value,) for value in values)
    return [
        (series_id, seq, START_TIME + timedelta(minutes=seq), *payload)
        for seq, payload in enumerate(payloads, start=1)
    ]


def _generate_event_times(rng: random.Random, series_id: int, length: int):
    """Yield (series_id, seq, ts) with timestamp ties, short and day-long gaps, and late events."""
    ts, seq = START_TIME, 0
    for i in range(length):
        seq += rng.choice([1, 1, 1, 7])
        ts += timedelta(seconds=rng.choice([0, 15, 30, 60, 60, 60, 59.999999, 300]))
        if i == length // 2:
            ts = max(ts, START_TIME + timedelta(days=1, minutes=30))
        delay = rng.choice([1, 600, 601, 90_000]) if i and rng.random() < 0.04 else 0
        yield series_id, seq, max(ts - timedelta(seconds=delay), START_TIME)


def _walk(rng: random.Random, price: float, length: int, volatility: float = 0.002):
    """Yield a random walk of prices with trends, reversals and periodic flat intervals."""
    drift = 0.0
    for i in range(length):
        drift = 0.8 * drift + rng.gauss(0, volatility)
        if i % 130 < 105:
            price *= 1 + 0.4 * drift + rng.gauss(0, volatility)
        yield round(price, 4)


def _generate_poll_rows(
    rng: random.Random, generate_payloads, share: int = 1
) -> list[tuple]:
    rows = []
    for series_id, length in _SERIES_LENGTHS.items():
        length = math.ceil(length / share)
        events = zip(
            _generate_event_times(rng, series_id, length),
            generate_payloads(rng, length),
        )
        rows += [(*key, *payload) for key, payload in events]
    return _add_duplicates(rng, rows)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 20) + [rows[20]] * 40
    rng.shuffle(rows)
    return rows


def _generate_prices(rng: random.Random, length: int):
    for price in _walk(rng, 155.0, length):
        is_anomaly = rng.random() < 0.03
        yield (
            (
                rng.choice([*_EDGE_CASE_NUMBERS, price * 31.1, 155.14])
                if is_anomaly
                else price
            ),
        )


def _make_http_response(rng: random.Random, poll_index: int, payload: dict) -> tuple:
    if poll_index < 6 or 50 <= poll_index < 75:
        return rng.choice([(None, None), (503, "<html>paused</html>"), (500, "{}")])
    body = json.dumps(payload, ensure_ascii=False)
    edge_cases = [
        (429, "{}"),
        (404, body),
        (203, body),
        (200, ""),
        (200, body[:-3]),
        (200, f"[{body}]"),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.06 else (200, body)


def _maybe_corrupt_value(rng: random.Random, price: float):
    edge_cases = [None, f" {price} ", "n/a", "NaN", True, 0, -price, 4e-5, [price]]
    return rng.choice(edge_cases) if rng.random() < 0.02 else price


def _generate_quote_responses(rng: random.Random, length: int):
    token_prices = zip(
        *(_walk(rng, base_price, length) for base_price in _BASE_TOKEN_PRICES.values())
    )
    for i, prices in enumerate(token_prices):
        payload = {
            key: {
                "usd": _maybe_corrupt_value(rng, price),
                "usd_24h_change": rng.choice([1.5, -2, None, "3"]),
            }
            for key, price in zip(_BASE_TOKEN_PRICES, prices)
            if rng.random() > 0.03
        }
        if rng.random() < 0.1:
            payload[rng.choice(["méta", "a `b`(1,2)", "a `b`(3,4)"])] = {
                "x y": [1],
                "z": {"n": 1},
            }
        yield _make_http_response(rng, i, payload)


def _generate_rate_responses(rng: random.Random, length: int):
    for i, rate in enumerate(_walk(rng, 4820.0, length)):
        yield _make_http_response(
            rng, i, {"bpi": {"USD": {"rate_float": _maybe_corrupt_value(rng, rate)}}}
        )


def _generate_order_books(rng: random.Random, length: int):
    def make_book_side(best_price: float, step: float):
        levels = [
            {
                "price": round(best_price + step * rng.randrange(4)),
                "qty": rng.choice([0.5, 8.0, 30.0]),
            }
            for _ in range(rng.randrange(6))
        ]
        levels += [
            {"price": rng.choice(_EDGE_CASE_NUMBERS), "qty": 1.0},
            {"price": best_price, "qty": None},
        ]
        return (
            rng.sample(levels, len(levels))
            if rng.random() > 0.1
            else rng.choice([None, []])
        )

    for price in _walk(rng, 155.0, length):
        yield make_book_side(price - 0.5, -1), make_book_side(price + 0.5, 1)


def _generate_archive_rows(
    rng: random.Random, owner_ids: list[int], tz_suffix: str, generate_records
) -> list[tuple]:
    rows = []
    for owner_id in owner_ids:
        for line_no, record in enumerate(generate_records(rng, 90), start=1):
            ts = START_TIME + timedelta(
                seconds=90 * line_no + rng.choice([0, 0, 45, 90, 0.25])
            )
            line = json.dumps({"timestamp": ts.isoformat() + tz_suffix, **record})
            edge_cases = [
                "",
                line[:40],
                line + line,
                line.replace("-03-2", "-02-3"),
                f" {line} ",
            ]
            edge_cases.append(
                json.dumps(
                    {
                        "timestamp": ts.isoformat() + tz_suffix,
                        **dict.fromkeys(record, "1"),
                    }
                )
            )
            rows.append(
                (
                    owner_id,
                    line_no,
                    rng.choice(edge_cases) if rng.random() < 0.15 else line,
                )
            )
    return _add_duplicates(rng, rows)


def _generate_ratio_records(rng: random.Random, length: int):
    for price in _walk(rng, 155.0, length):
        kvt, kau, kag = (860.0, price, 39.0) if rng.random() > 0.1 else (0, 0, 0)
        yield {
            "kvt_usd": kvt,
            "kau_usd": kau,
            "kag_usd": kag + (rng.random() < 0.05),
            "c1usd_usd": 0.9999,
            "kvt_kau_ratio": round(kvt / kau, 6) if kau else 0,
            "kvt_kag_ratio": round(kvt / kag, 6) if kag else 0,
        }


def _generate_portfolio_records(rng: random.Random, length: int):
    cash, units = 5000.0, 3.0
    for i, price in enumerate(_walk(rng, 155.0, length)):
        signal = rng.choice([None, None, None, "BUY", "SELL", "SELL", "buy"])
        units_delta = {"BUY": 1, "SELL": -1}.get(signal, 0)
        cash = cash - units_delta * price + (rng.random() < 0.05)
        units = units + units_delta
        yield {
            "c1usd": cash,
            "kau_grams": units,
            "kau_price": price,
            "signal": signal,
            "portfolio_value": cash + units * price + (rng.random() < 0.05),
            "atr": 0.0 if i % 35 < 14 else 0.2,
        }


def _generate_orders(rng: random.Random) -> list[tuple]:
    def sample_number(*typical_values: float):
        return rng.choice(_EDGE_CASE_NUMBERS if rng.random() < 0.12 else typical_values)

    signals = ["BUY", "SELL"] * 8 + [None, "buy", " SELL"]
    column_values = [(100.0,), (2.0, 0.5, 0.25), (5000.0,), (50.0, 1.0), (0.005,)]
    rows = [
        (seq % 3, seq, rng.choice(signals), *(sample_number(*v) for v in column_values))
        for seq in range(300)
    ]
    return _add_duplicates(rng, [*rows, (9, 1, "BUY", 0.0, 1.0, -5.0, 1.0, 0.1)])


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all tables, skewed so one series holds nearly half of each poll table."""
    rng = random.Random(seed)
    typical_params = [
        (None, None, None),
        (5000.0, 50.0, 1e-4),
        (800.0, 0.0, 5e-4),
        (0.0, 5.0, 0.5),
    ]
    edge_case_params = [
        (-100.0, 5.0, 1e-4),
        (500.0, -2.0, 1e-4),
        (math.nan, math.inf, -1e-4),
        (9.0, 9.0, 0.0),
    ]
    accounts = [(HOT_SERIES_ID, *p) for p in typical_params + edge_case_params] + [
        (s, *p) for s in (2, 3, 6, -8, 9) for p in typical_params
    ]
    return {
        "ticks": _generate_poll_rows(rng, _generate_prices),
        "quote_polls": _generate_poll_rows(rng, _generate_quote_responses),
        "index_polls": _generate_poll_rows(rng, _generate_rate_responses),
        "book_snapshots": _generate_poll_rows(rng, _generate_order_books, share=3),
        "feeds": [
            (HOT_SERIES_ID, "kau", "north", 60, 120),
            (2, "kau", "north", None, None),
            (3, "kau", "north", 15, -330),
            (4, "kag", "north", 0, 0),
            (5, "kau", "süd", -5, 0),
            (7, "kvt", None, 300, 0),
            (-8, "kvt", "unknown", 60, 0),
            (9, "c1usd", "süd", 60, 60),
        ],
        "accounts": [
            (account_id, *fields) for account_id, fields in enumerate(accounts, start=1)
        ],
        "order_requests": _generate_orders(rng),
        "strategy_settings": [
            (1, 14, 8, 60.0, 40.0, 0.005),
            (2, 1, 1, 50.0, 50.0, 1e-5),
            (3, 7, 30, 70.0, 30.0, 1e-4),
            (4, 100, 8, 60.0, 40.0, 0.005),
            (5, 14, 0, 60.0, 40.0, 0.005),
            (6, 14, 8, math.nan, 40.0, 0.005),
        ],
        "ratio_archive": _generate_archive_rows(
            rng, [HOT_SERIES_ID, 2, 6], "+00:00", _generate_ratio_records
        ),
        "portfolio_archive": _generate_archive_rows(
            rng, [1, 9, 17, 404], "", _generate_portfolio_records
        ),
    }


EDGE_CASE_TABLES = generate_edge_case_tables(seed=7)
