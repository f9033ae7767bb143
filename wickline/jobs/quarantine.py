"""Repair and replay quarantined trade messages."""

from __future__ import annotations

import json
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import with_expressions
from wickline.functions.times import parse_cut_time
from wickline.operators.series import build_arrival_series, with_preceding_aggregates
from wickline.operators.trade_messages import decode_trades, repair_trades
from wickline.schemas import LOG_POSITION, REJECTED_TRADE, TRADE_LOG, get_column_names
from wickline.sources.files import HadoopPath, scratch_folder, write_table
from wickline.sources.logs import TRADES, FileLog

logger = logging.getLogger(__name__)

# A trade log with each message's original partition and offset added. Consumers can ignore both.
RETRIES = replace(
    TRADES, schema=f"{TRADE_LOG}, origin_partition int, origin_offset bigint"
)
_ORIGIN_COLUMNS = ("origin_partition AS log_partition", "origin_offset AS log_offset")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected messages written by a validation run, candle service or backfill."""
    messages_df = spark.read.schema(f"{REJECTED_TRADE}, status string").parquet(path)
    return messages_df.where("NOT status <=> 'accepted'").select(
        *get_column_names(REJECTED_TRADE)
    )


def replay_quarantine(quarantine_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish repairable messages to ``retry_log`` and return each message's ``outcome``.

    The outcome is 'replayed', with the published trade fields, or 'kept'. Unrepairable messages are
    written unchanged to ``kept``, and counts by reason and outcome to ``counts.json``. Retry log
    entries store their original partition and offset, so a repeated or resumed run publishes no
    duplicates.
    """
    spark = quarantine_df.sparkSession
    retry_log = FileLog(spark, f"{output_dir}/retry_log", RETRIES)
    retry_log.create()
    pending_df = quarantine_df.join(
        retry_log.read().selectExpr(*_ORIGIN_COLUMNS), list(LOG_POSITION), "left_anti"
    )
    with scratch_folder(spark, "mended") as staging_dir:
        _publish(
            write_table(repair_trades(pending_df), f"{staging_dir}/messages"), retry_log
        )
    trade_columns = ("symbol", "price", "size", "exchange", "event_time")
    published_df = with_expressions(
        decode_trades(retry_log.read()), event_time=parse_cut_time("time_text")
    )
    outcomes_df = with_expressions(
        quarantine_df.join(
            published_df.selectExpr(*_ORIGIN_COLUMNS, *trade_columns),
            list(LOG_POSITION),
            "left",
        ),
        outcome="IF(symbol IS NULL, 'kept', 'replayed')",
    )
    unrepairable_df = outcomes_df.where("outcome = 'kept'").select(
        *quarantine_df.columns
    )
    write_table(unrepairable_df, f"{output_dir}/kept", "reason", replace=True)
    counts_df = outcomes_df.groupBy("reason", "outcome").count()
    counts = [row.asDict() for row in sorted(counts_df.collect())]
    HadoopPath(spark, f"{output_dir}/counts.json").write_line(json.dumps(counts))
    logger.info("quarantine replayed: %s", counts)
    return outcomes_df.select(*LOG_POSITION, "reason", "outcome", *trade_columns)


def _publish(repaired_df: DataFrame, retry_log: FileLog) -> None:
    """Append the messages in their original order, starting at the log's next offset."""
    next_offset = (
        retry_log.read().selectExpr("coalesce(max(log_offset) + 1, 0)").first()[0]
    )
    arrival_series = build_arrival_series(
        repaired_df, order=("log_offset", "log_partition")
    )
    sequenced_df = with_expressions(
        with_preceding_aggregates(repaired_df, arrival_series, earlier=("sum", "1")),
        seq=f"{next_offset} + earlier",
        origin_partition="log_partition",
        origin_offset="log_offset",
    )
    retry_log.append(sequenced_df)
