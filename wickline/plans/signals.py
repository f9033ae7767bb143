"""Batch queries that generate and evaluate trading signals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.times import HOUR, seconds
from wickline.jobs.backfill import backfill_trade_log
from wickline.jobs.signal_store import SignalStore
from wickline.jobs.tuning import tune_thresholds
from wickline.operators import evaluation, report, screens, signals
from wickline.operators.candle_messages import decode_candles
from wickline.plans.inputs import feed_trades, load_candles, load_indicators
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES, SIGNAL_RECORD, get_column_names
from wickline.session import cached
from wickline.settings import CANDLE_SECONDS, FRAME_SIZE
from wickline.sources.files import (
    materialize,
    scratch_folder,
    new_scratch_path,
    write_table,
)
from wickline.sources.tables import read_table


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.signal_history(load_candles(spark, data_dir))


def signals_backfill(
    spark: SparkSession, data_dir: str, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Backfill a BUY, SELL, HOLD or WAIT signal and its confidence for every stored candle."""
    store = SignalStore(spark, new_scratch_path(spark, "signal-store"), frame_size)
    store.rebuild(load_candles(spark, data_dir))
    return store.table.read()


def signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's rule flags and its bullish and bearish scores."""
    scores = signals.with_scores(load_indicators(spark, data_dir))
    return scores.select(
        *CANDLE_KEY, *signals.RULE_NAMES, "bullish_points", "bearish_points"
    )


def signal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full record of every signal: decision, reasons, indicators and price."""
    records = signals.with_record(_load_signals(spark, data_dir))
    materialized = materialize(
        records.select(*get_column_names(SIGNAL_RECORD)), "signal-records"
    )
    return signals.flatten_records(materialized, *CANDLE_KEY)


def signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report for every stored candle and return one row per report line."""
    reports = report.with_report(signals.with_record(_load_signals(spark, data_dir)))
    reports = materialize(reports.select(*CANDLE_KEY, "lines"), "report-lines")
    report.format_report_text(reports).write.text(new_scratch_path(spark, "report"))
    return report.report_lines(reports)


def trade_log_backfill_job(
    spark: SparkSession,
    data_dir: str,
    width: int = CANDLE_SECONDS,
    frame_size: int = FRAME_SIZE,
    first_date: date = date.min,
    last_date: date = date.max,
) -> DataFrame:
    """Backfill candles and signals from the trade log, including trades the live job drops."""
    log = read_table(spark, data_dir, "trade_log")
    output_dir = new_scratch_path(spark, "backfill")
    tables = backfill_trade_log(
        log, output_dir, width, frame_size, first_date, last_date
    )
    joined = tables.candles.read().join(tables.signals.read(), list(CANDLE_KEY), "left")
    return joined.select(*CANDLE_KEY, *CANDLE_VALUES, "signal", "confidence")


def signal_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored signals affected by candles over an hour late and return the changes."""
    store = SignalStore(spark, new_scratch_path(spark, "signal-store"))
    is_late = f"stored_at > window_start + {seconds(HOUR)}"
    with cached(load_candles(spark, data_dir)) as candles:
        store.rebuild(candles.where(f"NOT ({is_late})"))
        return store.repair(candles, changed=candles.where(is_late))


def threshold_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune thresholds per symbol and day, and score them against the defaults."""
    return tune_thresholds(
        load_candles(spark, data_dir), new_scratch_path(spark, "tuning")
    ).daily


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribed symbols by signal for each market and minute."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return screens.compute_minute_breadth(_load_signals(spark, data_dir), subscriptions)


def signal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive signals per symbol to measure signal stability."""
    return evaluation.transitions(load_candles(spark, data_dir))


def signal_order_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrect live signals caused by duplicate or out-of-order candles."""
    delivered = decode_candles(read_table(spark, data_dir, "candle_log"))
    return evaluation.find_order_mismatches(materialize(delivered, "delivered-candles"))


def multi_width_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each BUY or SELL against the same rules on one-minute candles."""
    return evaluation.join_minute_signals(load_candles(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate signals by their forward returns at horizons of 1, 6 and 30 candles."""
    return evaluation.compute_forward_returns(load_candles(spark, data_dir))


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's hit rate at predicting the next price move, per symbol."""
    return evaluation.compute_hit_rates(load_candles(spark, data_dir))


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry BUY with its exit SELL and compute the round-trip return."""
    return evaluation.match_round_trips(_load_signals(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize round trips per symbol: wins, losses, compounded return and maximum drawdown."""
    with scratch_folder(spark, "trips") as folder:
        round_trips = write_table(
            signal_round_trips(spark, data_dir), f"{folder}/trips"
        )
        return materialize(evaluation.backtest(round_trips), "backtest")


def stale_frame_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the BUY and SELL signals whose lookback frame spans a long gap between candles."""
    return evaluation.find_stale_signals(load_candles(spark, data_dir))


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare signals and subsequent price moves for frames of 5, 10, 20 and 50 candles."""
    return evaluation.compare_frame_sizes(load_candles(spark, data_dir))


def signal_next_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first trade at which each BUY or SELL could have executed, and the slippage."""
    return evaluation.find_next_trades(feed_trades(spark, data_dir))
