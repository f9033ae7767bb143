"""Generate small, fully synthetic versions of all input tables with many edge cases.

Histories cover many days, most with only a few candles, so that window frames span several
chunks. Prices move in whole ticks, so that ties are common. Receive timestamps are not monotonic.
"""

import random
from datetime import timedelta

from tests.builders import (
    DAY,
    at,
    candle,
    message,
    candle_log_row,
    trade,
    trade_payload,
    write,
)
from wickline.sources.tables import INPUT_TABLES

SYMBOLS = ["HOT"] * 6 + [
    "AAA",
    "AAA",
    "B/USD",
    "B/USD",
    "aaa",
    " AAA",
    "ＡAA",
    "",
    None,
]
EDGE_CASE_NUMBERS = [None, float("nan"), float("inf"), float("-inf"), 0.0, -3.0, 1e6]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "17",
    "null",
    '{"symbol": "HO',
    "{'a': 1}",
    "{} {}",
    "{}",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    1741485600,
    "2025-03-09",
    "2025-02-30T10:00:00.5",
    "2025-03-09T02:10:00+00:00",
    "2025-03-09T02:10:00",
    "2025-03-09 02:10:00.250",
    "2025-03-08T21:10:00.999999999-05:00",
    "2025-03-09T07:40:00.5+05:30",
]


def _inject_edge_cases(rng, row, **edge_cases):
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.03
    }


def _generate_feed(rng):
    rows, second, price = [], 0.0, 100.0
    for seq in range(-50, 5_000, 3):
        second += rng.choice(
            [0, 0.0004, 0.25, 0.5, 1, 1, 2, 10] * 30 + [300, 301, DAY / 3]
        )
        price += rng.choice([-0.25, 0, 0.25])
        lag = rng.choice([0] * 20 + [0.5, 1, 11, 400, DAY])
        row = trade(
            seq, second - lag, price, symbol=rng.choice(SYMBOLS), size=rng.randint(0, 5)
        )
        row["exchange"] = rng.choice(["V1", "v1", "", None])
        row["received_at"] = at(second - rng.choice([0] * 30 + [700]))
        if rows and rng.random() < 0.1:
            original = rng.choice(rows[-20:])
            delay = timedelta(
                seconds=rng.choice([0, 1, 599, 600, 600.000001, 1_100, -600, -601])
            )
            row = original | dict(seq=seq, received_at=original["received_at"] + delay)
        edge_cases = dict(
            price=EDGE_CASE_NUMBERS,
            size=EDGE_CASE_NUMBERS,
            trade_time=[None],
            trade_id=[None],
        )
        rows.append(_inject_edge_cases(rng, row, **edge_cases))
    return rows


def _generate_trade_log(rng):
    rows = []
    for i in range(900):
        symbol = rng.choice(SYMBOLS)
        fields = dict(
            symbol=symbol, price=100 + rng.randint(-4, 4) / 4, size=rng.randint(1, 9)
        )
        fields = _inject_edge_cases(
            rng,
            fields,
            price=["1.5", None, 0],
            size=["2", None],
            timestamp=EDGE_CASE_TIMESTAMPS,
        )
        fields = _inject_edge_cases(
            rng, fields, symbol=[17, True], origin=[{"price": 0}, [1, "}"]]
        )
        row = message(i // 2, trade_payload(i * 1.5, **fields), log_partition=i % 2)
        row = _inject_edge_cases(
            rng, row | dict(msg_key=symbol), msg_value=MALFORMED_PAYLOADS, topic=["Raw"]
        )
        if rows and rng.random() < 0.1:
            row |= {name: rows[-1][name] for name in ("msg_key", "msg_value")}
        rows.append(row)
    return rows


def _generate_reports(rng, log):
    rows = []
    for entry in log:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            row = entry | dict(
                reported_at=at(30 * entry["log_offset"] + rng.randint(0, 1))
            )
            edge_cases = dict(
                log_partition=[None], log_offset=[None, 9_999], msg_key=[None, "é"]
            )
            rows.append(
                _inject_edge_cases(
                    rng, row, error_text=["timeout", "Timeout", ""], **edge_cases
                )
            )
    return rows


def _candles(rng, count, second):
    rows, closes = [], dict.fromkeys(SYMBOLS, 100.0)
    for seq in range(count):
        second += rng.choice([0, 10, 10, 10, 20, 50] * 4 + [290, 3_600, DAY])
        symbol = rng.choice(SYMBOLS)
        close = closes[symbol] = closes[symbol] + rng.choice(
            [-0.5, -0.25, 0, 0, 0, 0.25, 0.5]
        )
        lag = rng.choice([0] * 30 + [10, 60, 0.25, 7_200])
        row = candle(seq, second - lag, close, symbol=symbol)
        row |= dict(
            volume=rng.choice([10.0, 10.0, 12.0, 30.0]), stored_at=at(second + 12)
        )
        row["high_price"] += rng.choice([0, 0.25, -0.25])
        if rows and rng.random() < 0.05:
            row = rng.choice(rows[-9:]) | dict(seq=seq)
        edge_cases = dict(
            window_start=[None], window_end=[None, at(0)], trade_count=[None, 0]
        )
        rows.append(
            _inject_edge_cases(
                rng,
                row,
                close_price=EDGE_CASE_NUMBERS[:5],
                volume=EDGE_CASE_NUMBERS,
                **edge_cases,
            )
        )
    return rows, second


def _generate_correlated_symbols():
    """Generate per-minute candles spanning midnight for eight symbols with different market betas."""
    rng, rows = random.Random(1), []
    for minute in range(40):
        market_factor = rng.gauss(0, 1)
        for symbol_index in rng.sample(range(8), 7):
            close = 100 + market_factor * (symbol_index - 1) + rng.gauss(0, 1)
            second = DAY - 8_400 + 60 * minute
            rows.append(
                candle(10_000 + len(rows), second, close, symbol=f"PEER{symbol_index}")
            )
    return rows


def _generate_candle_log(rng, candles):
    edge_cases = dict(
        msg_value=MALFORMED_PAYLOADS,
        poll_error=["partition_eof", "PARTITION_EOF", ""],
        log_partition=[None],
        log_offset=[None],
    )
    rows = (
        candle_log_row(row["seq"], row, polled_at=at(400 * row["seq"]))
        for row in candles
    )
    return [_inject_edge_cases(rng, row, **edge_cases) for row in rows]


def write_edge_case_tables(output_dir, seed=7):
    """Write all input tables as Parquet, with rows in random order."""
    rng = random.Random(seed)
    log = _generate_trade_log(rng)
    archive, end_second = _candles(rng, 1_200, 0)
    restated = [row | dict(seq=i - 30) for i, row in enumerate(archive[-30:])]
    restated[::2] = [row | dict(volume=99.0) for row in restated[::2]]
    subscriptions = [("HOT", "stock")] * 2 + [
        ("HOT", "crypto"),
        ("B/USD", "crypto"),
        ("AAA", "stock"),
    ]
    subscriptions += [
        ("", "stock"),
        ("aaa", "Stock"),
        (None, "stock"),
        (" AAA", None),
        ("IDLE", "stock"),
    ]
    tables = {
        "subscriptions": [
            dict(symbol=symbol, feed_mode=mode) for symbol, mode in subscriptions
        ],
        "feed_trades": _generate_feed(rng),
        "trade_log": log,
        "delivery_reports": _generate_reports(rng, log),
        "candle_archive": archive
        + rng.sample(archive, 50)
        + _generate_correlated_symbols(),
        "candle_log": _generate_candle_log(
            rng, restated + _candles(rng, 700, end_second - 60)[0]
        ),
    }
    for name, rows in tables.items():
        write(
            output_dir / f"{name}.parquet",
            rng.sample(rows, len(rows)),
            INPUT_TABLES[name],
        )
