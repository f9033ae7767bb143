"""Rebuild the candle and signal tables from the retained trade log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from wickline import schemas
from wickline.functions import filter_without_pushdown
from wickline.functions.times import MICROS_PER_SECOND, truncate_time
from wickline.operators.candles import validate_width, build_candles
from wickline.operators.history import get_latest_candles
from wickline.operators.indicators import validate_frame_size
from wickline.operators.signals import signal_history
from wickline.operators.trade_messages import (
    LOG_ORDER,
    get_accepted_trades,
    validate_trades,
)
from wickline.session import cached
from wickline.settings import CANDLE_SECONDS, FRAME_SIZE
from wickline.sources.files import scratch_folder, write_table
from wickline.sources.stores import PartitionedTable


@dataclass(frozen=True)
class BackfillTables:
    """Output tables of a backfill. Rejected messages are partitioned by log date."""

    candles: PartitionedTable
    signals: PartitionedTable
    rejected: PartitionedTable


def backfill_trade_log(
    log: DataFrame,
    output_dir: str,
    width: int = CANDLE_SECONDS,
    frame_size: int = FRAME_SIZE,
    first_date: date = date.min,
    last_date: date = date.max,
) -> BackfillTables:
    """Overwrite the candle, signal and rejected-message partitions in the date range.

    Unlike the live job, this parses full ISO-8601 timestamps and keeps late trades. Partitions in
    the range that receive no rows are cleared; those outside it are untouched. An open-ended bound
    only clears dates the log spans, so history older than the log's retention is preserved.

    Lookback windows extend before the range, so a date's signals do not depend on the range chosen.
    The whole log is scanned for late trades, but only the last ``frame_size - 1`` earlier candles
    per symbol are evaluated. A candle with a null volume gets a null signal.
    """
    validate_frame_size(frame_size)
    if first_date > last_date:
        raise ValueError(f"the range from {first_date} to {last_date} is empty")
    spark = log.sparkSession
    log_date_sql = "to_date(log_time)"
    window_date_sql = f"to_date({truncate_time('trade_time', str(validate_width(width) * MICROS_PER_SECOND))})"
    tables = BackfillTables(
        PartitionedTable(spark, f"{output_dir}/candles", schemas.CANDLE),
        PartitionedTable(spark, f"{output_dir}/signals", schemas.SIGNAL),
        PartitionedTable(
            spark,
            f"{output_dir}/rejected",
            schemas.REJECTED_TRADE,
            partition_sql=log_date_sql,
        ),
    )
    date_range = _resolve_date_range(log, first_date, last_date)
    validated_df = validate_trades(log, time_reading="iso")
    in_range = f"BETWEEN DATE '{first_date}' AND DATE '{last_date}'"
    in_range_df = filter_without_pushdown(
        validated_df,
        f"IF(reason IS NULL, {window_date_sql}, {log_date_sql}) {in_range}",
    )
    with scratch_folder(spark, "backfill") as staging_dir:
        staged_df = write_table(in_range_df, f"{staging_dir}/messages", "status")
        rejected_df = staged_df.where("status = 'rejected'")
        rejected_df = rejected_df.select(
            *schemas.get_column_names(schemas.REJECTED_TRADE)
        )
        tables.rejected.replace_dates(rejected_df, *date_range)
        with cached(
            build_candles(get_accepted_trades(staged_df), width, LOG_ORDER)
        ) as candles:
            tables.candles.replace_dates(candles, *date_range)
            if first_date > date.min:
                is_before_range = (
                    f"reason IS NULL AND {window_date_sql} < DATE '{first_date}'"
                )
                prior_trades_df = filter_without_pushdown(validated_df, is_before_range)
                prior_candles_df = build_candles(
                    prior_trades_df, width, LOG_ORDER
                ).where("volume IS NOT NULL")
                candles = candles.union(
                    get_latest_candles(prior_candles_df, frame_size - 1)[
                        candles.columns
                    ]
                )
            signals_df = _signals(candles, frame_size).where(
                f"to_date(window_start) {in_range}"
            )
            tables.signals.replace_dates(signals_df, *date_range)
    return tables


def _resolve_date_range(
    log: DataFrame, first_date: date, last_date: date
) -> tuple[date, date]:
    """Return the date range, replacing open-ended bounds with the log's first or last date."""
    min_log_date, max_log_date = log.selectExpr(
        "to_date(min(log_time))", "to_date(max(log_time))"
    ).first()
    return (
        first_date if first_date > date.min else min_log_date or date.max,
        last_date if last_date < date.max else max_log_date or date.min,
    )


def _signals(candles: DataFrame, frame_size: int) -> DataFrame:
    signals_df = signal_history(candles.where("volume IS NOT NULL"), frame_size)
    null_volume_df = candles.where("volume IS NULL").select(*schemas.CANDLE_KEY)
    return signals_df.select(*schemas.SIGNAL_COLUMNS).unionByName(
        null_volume_df, allowMissingColumns=True
    )
