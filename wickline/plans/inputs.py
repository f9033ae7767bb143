"""Loaders for the cleaned inputs shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.candles import filter_valid_trades
from wickline.operators.history import deduplicate_keep_first
from wickline.operators.indicators import compute_indicator_history
from wickline.sources.tables import read_table


def feed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trades from the feed, including replayed and late trades."""
    return filter_valid_trades(read_table(spark, data_dir, "feed_trades"))


def load_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first valid archived candle for each symbol and window."""
    return deduplicate_keep_first(read_table(spark, data_dir, "candle_archive"))


def load_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored candles that have a full lookback window, with their indicators."""
    return compute_indicator_history(load_candles(spark, data_dir))
