"""Encoding, decoding and validation of trade log messages, for batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.numbers import finite_or_null, packed_sort_key
from wickline.functions.payloads import NUMBER, STRING, TEXT, json_object, with_payload
from wickline.functions.times import (
    format_micros,
    from_micros,
    parse_cut_time,
    parse_iso_time,
)
from wickline.schemas import CHECKED_TRADE, LOG_POSITION, get_column_names

MESSAGE_SCHEMA = {
    "symbol": TEXT,
    "timestamp": TEXT,
    "price": NUMBER,
    "size": NUMBER,
    "exchange": TEXT,
    "ingestion_time": TEXT,
}

TRADE_FIELDS = ("symbol", "price", "size", "exchange", "time_text", "ingestion_time")

# Sort key for the arrival order of trade log messages.
LOG_ORDER = packed_sort_key("log_offset", "log_partition", minor_bits=32)

TIME_PARSERS = {"cut": parse_cut_time, "iso": parse_iso_time}

# Conditions that exclude a message from candle aggregation; the first match sets the reason.
REJECTION_RULES = {
    "no_payload": "msg_value IS NULL",
    "malformed": "NOT is_object",
    "no_symbol": "symbol IS NULL",
    "bad_price": "price IS NULL",
    "bad_time": "trade_time IS NULL",
}

_JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"


def encode_trades(trades: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize trades as JSON messages keyed by symbol, passing ``extra_columns`` through."""
    payload = json_object(
        symbol="symbol",
        timestamp=f"{format_micros('trade_time')} || '+00:00'",
        price="double(price)",
        size="double(size)",
        exchange="exchange",
        ingestion_time=format_micros("received_at"),
    )
    return trades.select(
        "seq", *aliased_columns(msg_key="symbol", msg_value=payload), *extra_columns
    )


def _with_fields(messages: DataFrame) -> DataFrame:
    return with_expressions(
        with_payload(messages, MESSAGE_SCHEMA),
        is_object="payload IS NOT NULL",
        symbol="payload.symbol",
        price=finite_or_null("payload.price"),
        size=finite_or_null("payload.size"),
        exchange="payload.exchange",
        time_text="payload.timestamp",
        ingestion_time="payload.ingestion_time",
    ).drop("payload")


def decode_trades(messages: DataFrame) -> DataFrame:
    """Parse ``TRADE_FIELDS`` from JSON objects and drop other messages. Invalid fields are null."""
    return _with_fields(messages).where("is_object").drop("is_object")


def decode_published_trades(log: DataFrame) -> DataFrame:
    """Return file log messages with their decoded fields; the offset is the feed's ``seq``."""
    fields = ("symbol", "time_text", "price", "size", "exchange", "ingestion_time")
    return decode_trades(log).selectExpr(
        "log_offset AS seq", "msg_key", "msg_value", *fields
    )


def validate_trades(messages: DataFrame, time_reading: str = "cut") -> DataFrame:
    """Validate messages and return one ``schemas.CHECKED_TRADE`` row for each.

    Only rejected messages retain their raw key and payload.
    """
    if time_reading not in TIME_PARSERS:
        raise ValueError(f"time reading must be one of {tuple(TIME_PARSERS)}")
    parsed = with_expressions(
        _with_fields(messages), trade_time=TIME_PARSERS[time_reading]("time_text")
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return with_expressions(
        with_expressions(parsed, reason=f"CASE {when_clauses} END"),
        msg_key="IF(reason IS NULL, NULL, msg_key)",
        msg_value="IF(reason IS NULL, NULL, msg_value)",
        status="IF(reason IS NULL, 'accepted', 'rejected')",
    ).select(*get_column_names(CHECKED_TRADE))


def get_accepted_trades(validated: DataFrame) -> DataFrame:
    """Return accepted messages as typed trades, ready for candle aggregation."""
    return validated.where("status = 'accepted'").drop("reason", "msg_value", "status")


def get_rejected_trades(validated: DataFrame) -> DataFrame:
    """Return rejected messages with their rejection reason and raw payload."""
    return validated.where("status = 'rejected'").select(
        *LOG_POSITION, "reason", "msg_value"
    )


def repair_trades(rejected: DataFrame) -> DataFrame:
    """Rewrite recoverable rejected messages so that they pass the candle job's validation.

    A missing symbol falls back to the message key, quoted numbers are cast, and timestamps are
    parsed with either parser or as epoch milliseconds. Output timestamps are in UTC and always
    include milliseconds, so that both parsers return the same value.
    """

    def coerce_number(name: str) -> str:
        numeric_text = (
            rf"IF(payload.{name} RLIKE r'\A{_JSON_NUMBER}\z', payload.{name}, NULL)"
        )
        return f"coalesce({name}, {finite_or_null(f'double({numeric_text})')})"

    epoch_time = from_micros(
        r"1000 * bigint(IF(time_text RLIKE r'\A\d{13}\z', time_text, NULL))"
    )
    time_candidates = (
        parse_iso_time("time_text"),
        parse_cut_time("time_text"),
        epoch_time,
    )
    repaired = with_expressions(
        with_payload(decode_trades(rejected), {"price": STRING, "size": STRING}),
        symbol="coalesce(symbol, msg_key)",
        price=coerce_number("price"),
        size=coerce_number("size"),
        trade_time=f"coalesce({', '.join(time_candidates)})",
    ).where(
        "symbol IS NOT NULL AND price IS NOT NULL AND year(trade_time) BETWEEN 1 AND 9999"
    )
    payload = json_object(
        **{name: name for name in MESSAGE_SCHEMA}
        | {
            "timestamp": f"left({format_micros('trade_time')} || '.000', 23) || '+00:00'"
        }
    )
    return repaired.select(
        *LOG_POSITION, *aliased_columns(msg_key="symbol", msg_value=payload)
    )


def compare_time_parsers(trades: DataFrame) -> DataFrame:
    """Parse each decoded trade's timestamp with both parsers and compare the results."""
    parsed_times = trades.select(
        *LOG_POSITION,
        *aliased_columns(
            cut_time=parse_cut_time("time_text"), iso_time=parse_iso_time("time_text")
        ),
    )
    return with_expressions(
        parsed_times,
        verdict="""CASE WHEN cut_time = iso_time THEN 'same'
                        WHEN cut_time != iso_time THEN 'differs'
                        WHEN cut_time IS NOT NULL THEN 'cut_only'
                        WHEN iso_time IS NOT NULL THEN 'iso_only'
                        ELSE 'unreadable' END""",
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by key and payload, keeping the first and counting occurrences.

    Partial aggregation collapses heavily duplicated messages before the shuffle. Spark uses a
    sort-based aggregate here, so the grouping key starts with a hash to avoid most payload
    comparisons.
    """
    first_occurrence = "min(struct(log_offset, log_partition, topic, log_time))"
    return (
        messages.where("msg_value IS NOT NULL")
        .groupBy(
            *aliased_columns(fingerprint="xxhash64(msg_key, msg_value)"),
            "msg_key",
            "msg_value",
        )
        .agg(
            *aliased_columns(
                first=first_occurrence, copies="count(*)", last_logged="max(log_time)"
            )
        )
        .select("first.*", "msg_key", "msg_value", "copies", "last_logged")
    )
