"""Encoding, decoding and validation of candle log messages, for batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.numbers import finite_or_null
from wickline.functions.payloads import (
    INTEGER,
    NUMBER,
    STRING,
    TEXT,
    json_object,
    with_payload,
)
from wickline.functions.times import (
    HOUR,
    format_millis,
    parse_window_time,
    period_start,
)
from wickline.schemas import CANDLE_COLUMNS, CANDLE_VALUES, OHLCV

MESSAGE_SCHEMA = {
    "symbol": STRING,
    "window_start": TEXT,
    "window_end": TEXT,
    **dict.fromkeys(OHLCV, NUMBER),
    "trade_count": INTEGER,
}

# Arrival order of polls. The log position breaks ties between duplicate ``seq`` values.
POLL_ORDER = ("seq", "log_offset", "log_partition")

# Reported when a poll reaches the end of a partition; it does not indicate a failure.
END_OF_PARTITION = "partition_eof"

_REQUIRED_FIELDS = ("symbol", *OHLCV)


def encode_candles(candles: DataFrame) -> DataFrame:
    """Serialize candles as JSON messages with a null key, preserving ``seq``."""
    payload = json_object(
        symbol="symbol",
        window_start=format_millis("window_start"),
        window_end=format_millis("window_end"),
        **{name: name for name in CANDLE_VALUES},
    )
    return candles.select(
        "seq", *aliased_columns(msg_key="string(NULL)", msg_value=payload)
    )


def validate_polls(polls: DataFrame) -> DataFrame:
    """Parse each poll's candle fields and add an ``outcome``, which is 'candle' if it is valid.

    The other outcomes are 'partition_end', 'transport_error', 'no_payload', 'malformed' and
    'missing_field'. ``detail`` names the transport error or the first missing field.
    """
    parsed = with_expressions(
        with_payload(polls, MESSAGE_SCHEMA),
        symbol="payload.symbol",
        start_text="payload.window_start",
        end_text="payload.window_end",
        window_start=parse_window_time("payload.window_start"),
        window_end=parse_window_time("payload.window_end"),
        **{name: finite_or_null(f"payload.{name}") for name in OHLCV},
        trade_count="payload.trade_count",
    )
    first_missing = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in _REQUIRED_FIELDS
    )
    parsed = with_expressions(
        parsed,
        detail=f"coalesce(poll_error, CASE WHEN payload IS NULL THEN NULL {first_missing} END)",
    )
    return with_expressions(
        parsed,
        outcome=f"""CASE WHEN poll_error = '{END_OF_PARTITION}' THEN 'partition_end'
                         WHEN poll_error IS NOT NULL THEN 'transport_error'
                         WHEN msg_value IS NULL THEN 'no_payload'
                         WHEN payload IS NULL THEN 'malformed'
                         WHEN detail IS NOT NULL THEN 'missing_field'
                         ELSE 'candle' END""",
    ).drop("payload")


def get_valid_candles(validated_polls: DataFrame) -> DataFrame:
    """Return the valid candles from validated polls, with the ``POLL_ORDER`` columns."""
    return validated_polls.where("outcome = 'candle'").select(
        *POLL_ORDER, *CANDLE_COLUMNS
    )


def get_rejected_polls(validated_polls: DataFrame) -> DataFrame:
    """Return the transport errors and invalid messages, each with its rejection reason."""
    return validated_polls.where(
        "outcome NOT IN ('candle', 'partition_end')"
    ).selectExpr("seq", "outcome AS reason", "detail", "msg_value")


def decode_candles(polls: DataFrame) -> DataFrame:
    """Decode a candle log into typed candles with their ``seq``, dropping all other polls."""
    return get_valid_candles(validate_polls(polls)).select("seq", *CANDLE_COLUMNS)


def compute_hourly_poll_metrics(polls: DataFrame) -> DataFrame:
    """Compute poll outcome counts and the highest offset for each hour and partition."""
    metrics = aliased_columns(
        polls="count(*)",
        candles="count_if(outcome = 'candle')",
        skipped="count_if(outcome != 'candle' AND poll_error IS NULL)",
        partition_ends="count_if(outcome = 'partition_end')",
        transport_errors="count_if(outcome = 'transport_error')",
        last_offset="max(log_offset)",
    )
    hour = period_start("polled_at", HOUR).alias("hour_start")
    return validate_polls(polls).groupBy(hour, "log_partition").agg(*metrics)
