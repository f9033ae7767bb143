"""Trade feed queries: candle aggregations, late trades and feed health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.candle_store import DailyLoader
from wickline.operators import candles, lateness, outliers, sketches, subscriptions
from wickline.plans.inputs import feed_trades
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES
from wickline.settings import CANDLE_SECONDS
from wickline.sources.files import new_scratch_path
from wickline.sources.tables import read_table


def candles_10s(
    spark: SparkSession, data_dir: str, width: int = CANDLE_SECONDS
) -> DataFrame:
    """Aggregate trades into candles (default 10 seconds), with open and close by arrival order."""
    return candles.build_candles(feed_trades(spark, data_dir), width)


def candles_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles with open and close by event time, flagging differences from arrival order."""
    return candles.build_event_time_candles(feed_trades(spark, data_dir))


def trade_count_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 100-trade tick candles, giving liquid and illiquid symbols the same sample size."""
    return candles.build_tick_candles(read_table(spark, data_dir, "feed_trades"))


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily candle, VWAP and change from its previous trading day."""
    return candles.compute_daily_summary(feed_trades(spark, data_dir))


def exchange_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's share of hourly volume per symbol."""
    return candles.compute_exchange_shares(feed_trades(spark, data_dir))


def candle_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a candle table from daily incremental loads; late trades update existing candles."""
    loader = DailyLoader(spark, new_scratch_path(spark, "loaded-candles"))
    loader.catch_up(read_table(spark, data_dir, "feed_trades"))
    return loader.table.read().select(*CANDLE_KEY, *CANDLE_VALUES, "loads", "last_load")


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades that arrived after their window closed, with their lateness."""
    return lateness.late_trades(read_table(spark, data_dir, "feed_trades"))


def late_candle_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the complete candle for each window in which the watermark drops a trade."""
    return lateness.compute_corrected_candles(
        read_table(spark, data_dir, "feed_trades")
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped trades and affected candles for each of eight watermark delays."""
    return lateness.compare_watermark_delays(read_table(spark, data_dir, "feed_trades"))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile subscriptions against the symbols observed in the feed."""
    return subscriptions.compute_coverage(
        read_table(spark, data_dir, "subscriptions"),
        read_table(spark, data_dir, "feed_trades"),
    )


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers that distort highs and lows, including those masked by larger ones."""
    return outliers.find_outlier_trades(read_table(spark, data_dir, "feed_trades"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ingestion latency per exchange and day."""
    return sketches.estimate_latency_quantiles(
        read_table(spark, data_dir, "feed_trades")
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and trade counts per hour and per day."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "feed_trades"))
