"""Candle history queries: table maintenance, indicators and screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.candle_store import CandleStore
from wickline.operators import audits, history, indicators, screens, sketches
from wickline.operators.candle_messages import decode_candles
from wickline.operators.correlation import find_correlated_peers
from wickline.plans.inputs import load_candles, load_indicators
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES
from wickline.sources.files import materialize, new_scratch_path
from wickline.sources.stores import write_partitioned
from wickline.sources.tables import read_table


def candle_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated candles from the candle log into the candle store."""
    store = CandleStore(spark, new_scratch_path(spark, "candle-store"))
    store.rebuild(read_table(spark, data_dir, "candle_archive"))
    outcomes = store.upsert(decode_candles(read_table(spark, data_dir, "candle_log")))
    merged = store.table.read().join(outcomes, list(CANDLE_KEY), "left")
    return merged.selectExpr(
        *CANDLE_KEY, *CANDLE_VALUES, "coalesce(outcome, 'kept') AS outcome"
    )


def candle_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit archived candles for invalid values or windows, duplicates and out-of-order rows."""
    return audits.find_candle_violations(read_table(spark, data_dir, "candle_archive"))


def candle_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of each symbol's last ten candles for bootstrapping a signal service."""
    snapshot = materialize(
        history.build_frame_snapshot(load_candles(spark, data_dir)), "frames"
    )
    return history.explode_snapshot(snapshot).drop(
        "window_end", "open_price", "trade_count"
    )


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write minute, hour and day candle rollups, partitioned by width and date."""
    rollups = history.roll_up(load_candles(spark, data_dir))
    path = new_scratch_path(spark, "wider-candles")
    write_partitioned(
        rollups, path, width_seconds="width_seconds", date="to_date(period_start)"
    )
    return spark.read.schema(rollups.schema).parquet(path).select(*rollups.columns)


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in each candle series by forward-filling the close price."""
    return history.fill_gaps(load_candles(spark, data_dir))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded indicators over a rolling ten-candle window per symbol."""
    indicator_history = load_indicators(spark, data_dir)
    return indicator_history.select(*CANDLE_KEY, "close_price", *indicators.INDICATORS)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short and long exponential moving averages over each symbol's full history."""
    return indicators.compute_emas(load_candles(spark, data_dir))


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's smoothed RSI to cross-check the simple RSI used by the signal rules."""
    return indicators.smoothed_rsi(load_candles(spark, data_dir))


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate momentum and RSI quantiles per symbol to assess the fixed signal thresholds."""
    return sketches.estimate_indicator_ranges(load_indicators(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles where the short SMA crosses the long SMA."""
    return screens.find_crossovers(load_indicators(spark, data_dir))


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top ten gainers and losers by momentum."""
    return screens.rank_hourly_movers(load_indicators(spark, data_dir))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily volume surges per symbol, broken down by momentum direction."""
    return screens.count_daily_surges(load_indicators(spark, data_dir))


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive candles in which a symbol is oversold or overbought."""
    return screens.find_rsi_episodes(load_indicators(spark, data_dir))


def range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles that close outside the high-low range of the previous ten candles."""
    return screens.find_breakouts(load_candles(spark, data_dir))


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most positively correlated peers by one-minute returns."""
    return find_correlated_peers(load_candles(spark, data_dir))
