"""Tests for encoding and strict decoding of trade and candle logs. Bad payloads are synthetic."""

import json
import math
import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    at,
    candle,
    message,
    candle_log_row,
    table,
    trade,
    trade_payload,
)
from tests.comparing import assert_same_rows, run_sql
from wickline import schemas
from wickline.operators.audits import profile_json_fields
from wickline.operators.candle_messages import validate_polls, encode_candles
from wickline.operators.trade_messages import (
    compare_time_parsers,
    decode_trades,
    encode_trades,
)
from wickline.plans import inputs_sql, messages, streams
from wickline.sources.logs import CANDLES, TRADES, FileLog, KafkaLog, open_log

EDGE_CASE_PAYLOADS = [
    '{"price": 1.5} trailing',
    '{"price": 1.5}{"price": 2}',
    '{"price": 1.5}, {"price": 2}',
    '{"price": 1.5}]',
    '{"price": 1.5}}',
    '{"price": 1.5}, "only": 2',
    ' \n{"price" : 1.5,\t"symbol":"A}"}\r\n',
    '{"price": 1.5,}',
    '{"price": NaN}',
    '{"price": "NaN", "size": "Infinity"}',
    '{"price": 1e999, "size": 1e-999}',
    '{"price": 01}',
    '{"price": .5}',
    '{"price": "1.5", "size": 2}',
    '{"price": "", "size": true, "symbol": "A"}',
    '{"price": 1, "price": 2}',
    '{"price": 1, "price": "x"}',
    '{"price": "x", "price": 3}',
    '{"price": 1, "price": null}',
    '{"price": {"a": {"b": 1, "b": 2}}, "size": [1], "symbol": "A"}',
    '{"Price": 1, "origin": {"price": 2}, "sprice": 3}',
    '{"pr\\u0069ce": 4, "symbol": "\\u00e9\\n\\"\\\\"}',
    '{"symbol": "line\nbreak"}',
    '{"symbol": "bad \\q escape", "price": 1}',
    '{"symbol": [1, "a"], "price": 123456789012345678901234567890}',
    '{"symbol": false, "size": -0.0, "_corrupt_payload": "x"}',
    '{"note": "' + "\\\\x\\n" * 20_000 + '", "price": "1"}',
    json.dumps({f"field_{i}": i for i in range(20_000)}),
    '[{"price": 1}]',
    '﻿{"price": 1}',
    '{"price": 1 /* remark */}',
    '{"": 1}',
    "{}",
    "",
    None,
]


def strict_object(text):
    """Parse a payload with Python's json module; return None unless it is one valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def number(value):
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:")
    )


@pytest.fixture(scope="module")
def payloads():
    """Return the edge cases plus copies of a valid message with up to three characters fuzzed."""
    rng = random.Random(11)
    fuzzed = []
    for _ in range(3_000):
        characters = list(trade_payload(1.5, 99.25, tags=["a", {"b": None}]))
        for _ in range(rng.randint(1, 3)):
            characters[rng.randrange(len(characters))] = rng.choice(
                [*'{}[]",:\\ -.e0', ""]
            )
        fuzzed.append("".join(characters))
    return EDGE_CASE_PAYLOADS + fuzzed


@pytest.fixture(scope="module")
def log(spark, payloads):
    return table(
        spark, [message(*entry) for entry in enumerate(payloads)], schemas.TRADE_LOG
    )


def test_decode_trades_matches_strict_json_parser(log, payloads):
    expected = [
        (
            offset,
            text(fields.get("symbol")),
            *map(number, map(fields.get, ("price", "size"))),
        )
        for offset, fields in enumerate(map(strict_object, payloads))
        if fields is not None
    ]
    assert_same_rows(
        decode_trades(log).select("log_offset", "symbol", "price", "size"), expected
    )


def test_nested_values_preserve_number_formatting(spark):
    cases = {
        "[1.50, 1e2, -0]": "[1.50,1e2,-0]",
        '{"s": [2E+3, true, null], "": "7.10"}': '{"s":[2E+3,true,null],"":"7.10"}',
        r'["s\" 1.0", "", "\\", 0.10]': r'["s\" 1.0","","\\",0.10]',
        r'"[\"s\", \"1.0\"]"': '["s", "1.0"]',
    }
    rows = [
        message(offset, f'{{"symbol": {value}}}') for offset, value in enumerate(cases)
    ]
    decoded = decode_trades(table(spark, rows, schemas.TRADE_LOG))
    assert_same_rows(
        decoded.select("log_offset", "symbol"), list(enumerate(cases.values()))
    )


def test_string_fields_preserve_number_formatting(spark):
    literals = ["1741485600.421", "1741485600421", "1.50", "-1e2", "0.00003", "1e999"]
    rows = [
        message(i, f'{{"timestamp": {literal}}}') for i, literal in enumerate(literals)
    ]
    decoded = decode_trades(table(spark, rows, schemas.TRADE_LOG))
    assert_same_rows(decoded.select("log_offset", "time_text"), enumerate(literals))


def test_field_profile_matches_strict_json_parser(log, payloads):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
    }
    json_types |= {dict: "object", type(None): "null"}
    objects = [fields for fields in map(strict_object, payloads) if fields is not None]
    counts = Counter(
        (name, json_types[type(value)])
        for obj in objects
        for name, value in obj.items()
    )
    expected = [
        ("log", *field, count, count / len(objects)) for field, count in counts.items()
    ]
    assert_same_rows(profile_json_fields(log=log), expected)


def test_compare_time_parsers_reports_both_results(spark):
    cases = {
        "2025-03-09T02:00:07.250999+00:00": (at(7.25), at(7.25), "same"),
        "2025-03-09T02:00:07.999999999Z": (at(7.999), at(7.999), "same"),
        "2025-03-09T02:00:07": (at(7), at(7), "same"),
        "2025-03-09T02:00:07.500-00:30": (at(7.5), at(1807.5), "differs"),
        "2025-03-09T07:30:07+05:30": (None, at(7), "iso_only"),
        "2025-03-09T02:00:07.5Z": (None, at(7.5), "iso_only"),
        "2025-03-09 02:00:07.250": (at(7.25), None, "cut_only"),
        "2025-03-09T02:00:07.1234567890": (at(7.123), None, "cut_only"),
        "2025-03-09T02:00:07.123+0000": (at(7.123), None, "cut_only"),
    }
    invalid = [
        "2025-02-30T02:00:07",
        "2025-03-09T24:00:00",
        "2025-03-09T02:00:60",
        "2025-03-09",
    ]
    invalid += [
        "2025-03-09T02:00:07.",
        "2025-03-09T02:00:07\n",
        " 2025-03-09T02:00:07",
        "",
    ]
    invalid += [
        "2025-03-09T02:00:071",
        "2025-3-9T02:00:07",
        "２025-03-09T02:00:07",
        None,
    ]
    cases |= dict.fromkeys(invalid, (None, None, "unreadable"))
    rows = [
        message(i, trade_payload(0, timestamp=timestamp))
        for i, timestamp in enumerate(cases)
    ]
    comparison = compare_time_parsers(
        decode_trades(table(spark, rows, schemas.TRADE_LOG))
    )
    assert_same_rows(
        comparison, [(0, i, *expected) for i, expected in enumerate(cases.values())]
    )


def test_candle_fields_require_correct_json_type(spark):
    cases = [
        (dict(symbol="7203"), ("candle", None, "7203", 1)),
        (dict(symbol="true"), ("candle", None, "true", 1)),
        (dict(symbol=7203), ("missing_field", "symbol", None, 1)),
        (dict(symbol=True), ("missing_field", "symbol", None, 1)),
        (dict(symbol={"a": 1}, volume=None), ("missing_field", "symbol", None, 1)),
        (dict(low_price="1", volume=None), ("missing_field", "low_price", "AAA", 1)),
        (dict(trade_count=3.0), ("candle", None, "AAA", None)),
        (dict(trade_count="3"), ("candle", None, "AAA", None)),
        (dict(trade_count=2**63), ("candle", None, "AAA", None)),
        (dict(trade_count=-(2**63), symbol="-"), ("candle", None, "-", -(2**63))),
    ]
    rows = [
        candle_log_row(seq, candle(seq, 0, **fields))
        for seq, (fields, _) in enumerate(cases)
    ]
    validated = validate_polls(table(spark, rows, schemas.CANDLE_LOG))
    assert_same_rows(
        validated.select("seq", "outcome", "detail", "symbol", "trade_count"),
        [(seq, *expected) for seq, (_, expected) in enumerate(cases)],
    )


@pytest.mark.parametrize(
    ("publish", "mode"),
    [(streams.ingest_trades_job, "stock"), (messages.trade_encode, "crypto")],
)
def test_published_trades_match_subscribed_feed(spark, odd_dir, publish, mode):
    _, trades = run_sql(
        odd_dir,
        f"""WITH {inputs_sql.TRADES}
            SELECT seq, symbol, trade_time, price, size, exchange, received_at FROM trades
            WHERE symbol IN (SELECT symbol FROM subscriptions WHERE feed_mode = '{mode}')""",
    )
    published = sorted(publish(spark, odd_dir).collect())
    assert len(published) == len(trades) > 0
    for row, (seq, symbol, time, price, size, exchange, received) in zip(
        published, sorted(trades)
    ):
        timestamp = time.replace(tzinfo=timezone.utc).isoformat()
        fields = dict(
            symbol=symbol,
            timestamp=timestamp,
            price=price,
            size=size,
            exchange=exchange,
        )
        fields["ingestion_time"] = received.isoformat()
        assert json.loads(row.msg_value) == fields
        assert tuple(row) == (seq, symbol, row.msg_value, *fields.values())


def test_prices_round_trip_without_precision_loss(spark):
    rng = random.Random(5)
    prices = [5e-324, 1.7976931348623157e308, 0.00003, 0.1 + 0.2, -1e23]
    prices += [rng.random() * 10.0 ** rng.randint(-12, 12) for _ in range(500)]
    feed = table(
        spark,
        [trade(i, 0, price) for i, price in enumerate(prices)],
        schemas.FEED_TRADES,
    )
    assert [
        row.price for row in sorted(decode_trades(encode_trades(feed)).collect())
    ] == prices


def test_republished_candles_match_stored_values(spark, odd_dir):
    columns = ["seq", "symbol", *schemas.CANDLE_VALUES]
    statement = f"WITH {inputs_sql.CANDLES} SELECT {', '.join(columns)} FROM candles"
    _, stored = run_sql(odd_dir, statement)
    published = messages.candle_encode(spark, odd_dir)
    assert_same_rows(published.select(*columns), stored)
    assert {tuple(json.loads(row.msg_value)) for row in published.collect()} == {
        schemas.CANDLE_COLUMNS
    }


def test_window_timestamps_are_truncated_to_milliseconds(spark):
    suffixes = {10: "10", 10.25: "10.25", 10.0009: "10", 9.999999: "09.999"}
    rows = [candle(seq, second) for seq, second in enumerate(suffixes)]
    encoded = sorted(
        encode_candles(table(spark, rows, schemas.CANDLE_ARCHIVE)).collect()
    )
    starts = [json.loads(row.msg_value)["window_start"] for row in encoded]
    assert starts == [f"2025-03-09T02:00:{suffix}" for suffix in suffixes.values()]


def test_trade_encode_rejects_unknown_mode(spark, odd_dir):
    with pytest.raises(ValueError, match="mode"):
        messages.trade_encode(spark, odd_dir, mode="Stock")


def test_open_log_selects_backend_from_uri(spark):
    assert open_log(spark, "/logs/trades", TRADES) == FileLog(
        spark, "/logs/trades", TRADES
    )
    assert open_log(spark, "kafka://a:1,b:2", TRADES) == KafkaLog(
        spark, "a:1,b:2", TRADES
    )
    assert open_log(spark, "kafka://a:1/bars", CANDLES).topic.name == "bars"


def test_kafka_round_trip_preserves_per_symbol_order(spark):
    rows = [trade(seq, 0, symbol="AÉ"[seq % 2]) for seq in range(50, 0, -1)]
    sent = encode_trades(
        table(spark, rows, schemas.FEED_TRADES).withColumn("price", col("seq"))
    )
    records = KafkaLog.to_records(sent).selectExpr(
        "*",
        "'raw' topic",
        "0 partition",
        "0L offset",
        "timestamp_seconds(60) timestamp",
    )
    entries = KafkaLog(spark, "unused:1", TRADES).from_records(records)
    assert entries.columns == schemas.get_column_names(schemas.TRADE_LOG)
    received = decode_trades(entries).collect()
    assert [row.price for row in received if row.msg_key == "É"] == list(
        range(1, 50, 2)
    )
    assert {row.log_time for row in received} == {datetime(1970, 1, 1, 0, 1)}


def test_kafka_candle_records_have_null_key_and_unique_seq(spark):
    sent = encode_candles(table(spark, [candle(1, 0)], schemas.CANDLE_ARCHIVE))
    partition_offsets = (
        "inline(array((0, 0L), (1, 0L), (0, 1L))) AS (partition, offset)"
    )
    records = KafkaLog.to_records(sent).selectExpr(
        "*", "'processed' topic", partition_offsets, "timestamp_seconds(60) timestamp"
    )
    assert {row.key for row in records.collect()} == {None}
    entries = KafkaLog(spark, "unused:1", CANDLES).from_records(records)
    assert len({row.seq for row in entries.collect()}) == 3
