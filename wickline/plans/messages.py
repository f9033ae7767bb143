"""Queries on the trade and candle logs: encoding, decoding, quarantine and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.quarantine import read_quarantine, replay_quarantine
from wickline.jobs.validation import validate_trade_log
from wickline.operators import audits, candle_messages, sketches, trade_messages
from wickline.operators.lateness import compute_partition_stalls
from wickline.operators.subscriptions import filter_subscribed
from wickline.plans.inputs import feed_trades, load_candles
from wickline.schemas import CANDLE_VALUES, LOG_POSITION
from wickline.sources.files import materialize, new_scratch_path
from wickline.sources.logs import CANDLES, TRADES, FileLog
from wickline.sources.tables import read_table


def trade_encode(spark: SparkSession, data_dir: str, mode: str = "crypto") -> DataFrame:
    """Republish the stored feed of one mode as a trade log of keyed JSON messages."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    trades = filter_subscribed(feed_trades(spark, data_dir), subscriptions, mode)
    log = FileLog(spark, new_scratch_path(spark, "trade-log"), TRADES)
    log.append(trade_messages.encode_trades(trades))
    return trade_messages.decode_published_trades(log.read())


def trade_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the trade log's JSON objects into typed trades."""
    trades = trade_messages.decode_trades(read_table(spark, data_dir, "trade_log"))
    return trades.select(*LOG_POSITION, *trade_messages.TRADE_FIELDS)


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live job's timestamp parser with full ISO-8601 parsing for each trade."""
    return trade_messages.compare_time_parsers(trade_decode(spark, data_dir))


def misread_time_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List live and correct values of candles altered, added or lost by misparsed timestamps."""
    return audits.find_misparsed_time_candles(trade_decode(spark, data_dir))


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the trade log and return the rejected messages with their rejection reasons."""
    log = read_table(spark, data_dir, "trade_log")
    return validate_trade_log(log, new_scratch_path(spark, "validated-trades")).rejected


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined trades that have an unambiguous fix and publish them to a retry log."""
    folder = new_scratch_path(spark, "quarantine")
    validate_trade_log(read_table(spark, data_dir, "trade_log"), f"{folder}/checked")
    return replay_quarantine(
        read_quarantine(spark, f"{folder}/checked"), f"{folder}/replay"
    )


def partition_watermark_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each candle would be delayed if the slowest partition set the watermark."""
    return compute_partition_stalls(read_table(spark, data_dir, "trade_log"))


def trade_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated trade log and count the copies of each message."""
    deduplicated = trade_messages.deduplicate_messages(
        read_table(spark, data_dir, "trade_log")
    )
    materialized = materialize(deduplicated, "cleaned-trade-log")
    return materialized.select(*LOG_POSITION, "msg_key", "copies", "last_logged")


def candle_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored candles as a candle log, so that consumers can replay history."""
    log = FileLog(spark, new_scratch_path(spark, "candle-log"), CANDLES)
    log.append(candle_messages.encode_candles(load_candles(spark, data_dir)))
    return candle_messages.validate_polls(log.read()).select(
        "symbol", "start_text", "end_text", *CANDLE_VALUES, "msg_value", "seq"
    )


def candle_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the candle log into typed candles, skipping failed polls and invalid messages."""
    return candle_messages.decode_candles(read_table(spark, data_dir, "candle_log"))


def candle_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the candle log's transport errors and invalid messages, with reasons."""
    validated = candle_messages.validate_polls(
        read_table(spark, data_dir, "candle_log")
    )
    return materialize(
        candle_messages.get_rejected_polls(validated), "rejected-candles"
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON field names and types in both logs to detect schema drift."""
    return audits.profile_json_fields(
        trade_log=read_table(spark, data_dir, "trade_log"),
        candle_log=read_table(spark, data_dir, "candle_log"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed deliveries for each topic, partition and hour."""
    return audits.summarize_hourly_deliveries(
        read_table(spark, data_dir, "delivery_reports")
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acknowledged messages missing from the log, and logged messages never acknowledged."""
    return audits.find_unmatched_deliveries(
        read_table(spark, data_dir, "delivery_reports"),
        read_table(spark, data_dir, "trade_log"),
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys make up 1% or more of each partition of the trade log."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "trade_log"))
