"""Schemas for all input and output tables. All timestamps are UTC, stored as ``timestamp_ntz``."""

from pyspark.sql.types import StructType

SUBSCRIPTIONS = "symbol string, feed_mode string"

FEED_TRADES = """
    seq bigint, symbol string, trade_time timestamp_ntz, price double, size double,
    exchange string, trade_id bigint, conditions array<string>, received_at timestamp_ntz"""

TRADE_LOG = """
    log_offset bigint, log_partition int, topic string, msg_key string, msg_value string,
    log_time timestamp_ntz"""

DELIVERY_REPORTS = """
    reported_at timestamp_ntz, topic string, msg_key string, log_partition int,
    log_offset bigint, error_text string"""

CANDLE_LOG = """
    seq bigint, topic string, log_partition int, log_offset bigint, msg_value string,
    poll_error string, polled_at timestamp_ntz"""

CANDLE = """
    symbol string, window_start timestamp_ntz, window_end timestamp_ntz, open_price double,
    high_price double, low_price double, close_price double, volume double, trade_count bigint"""

CANDLE_ARCHIVE = f"seq bigint, {CANDLE}, stored_at timestamp_ntz"

# A partial candle tracks which trades set its open and close, so more trades can be merged in.
PARTIAL_CANDLE = f"{CANDLE}, first_seq bigint, last_seq bigint, last_time timestamp_ntz"

SIGNAL = "symbol string, window_start timestamp_ntz, signal string, confidence double"

SIGNAL_RECORD = f"""
    {SIGNAL}, wait_reason string, reasons array<string>,
    indicators struct<
        sma_short: double, sma_long: double, momentum: double, rsi: double, price_position: double>,
    current_price double, processed_at timestamp_ntz"""

CHECKED_TRADE = """
    log_partition int, log_offset bigint, log_time timestamp_ntz, symbol string, price double,
    size double, exchange string, trade_time timestamp_ntz, ingestion_time string, reason string,
    msg_key string, msg_value string, status string"""

REJECTED_TRADE = """
    log_partition int, log_offset bigint, log_time timestamp_ntz, reason string, msg_key string,
    msg_value string"""

REJECTED_CANDLE = "seq bigint, reason string, detail string, msg_value string"

CANDLE_KEY = ("symbol", "window_start")
PRICES = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICES, "volume")
CANDLE_VALUES = (*OHLCV, "trade_count")
CANDLE_COLUMNS = (*CANDLE_KEY, "window_end", *CANDLE_VALUES)
SIGNAL_COLUMNS = (*CANDLE_KEY, "signal", "confidence")
LOG_POSITION = ("log_partition", "log_offset")


def get_column_names(schema: str) -> list[str]:
    """Return the top-level column names of a DDL schema."""
    return StructType.fromDDL(schema).fieldNames()
