"""Sinks for the signal service's evaluated candles. All writes to storage are idempotent."""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import with_expressions, aliased_columns
from wickline.operators.report import format_report_text, with_report
from wickline.operators.signals import IS_ACTION
from wickline.schemas import SIGNAL, SIGNAL_RECORD
from wickline.sources.stores import AppendTable, PartitionedTable


class TableSink:
    """Appends the columns in ``schema`` to a table. Subclasses can enrich or filter the rows."""

    schema = f"""
        seq bigint, {SIGNAL}, close_price double, candles_seen bigint, frame_length int,
        from_archive int"""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, self.schema)

    def __call__(self, judged: DataFrame, batch_id: int) -> None:
        self.table.append(self.rows(judged), batch_id)

    def rows(self, judged: DataFrame) -> DataFrame:
        """Return the rows to append for the evaluated candles."""
        return judged


class RecordSink(TableSink):
    """Appends the full record of every signal, with reasons and indicators."""

    schema = f"""
        seq bigint, {SIGNAL_RECORD}, window_end timestamp_ntz, close_price double, volume double,
        trade_count bigint"""
    needs_record = True


class AlertSink(TableSink):
    """Appends an alert whenever a symbol's signal changes to BUY or SELL."""

    schema = """
        symbol string, window_start timestamp_ntz, seq bigint, previous_signal string,
        signal string, confidence double, close_price double"""

    def rows(self, judged: DataFrame) -> DataFrame:
        return judged.where(f"{IS_ACTION} AND signal != previous_signal")


class ReportSink:
    """Writes the human-readable report as UTF-8 text, one directory per micro-batch."""

    needs_record = True

    def __init__(self, path: str):
        self.path = path

    def __call__(self, judged: DataFrame, batch_id: int) -> None:
        text = format_report_text(with_report(judged))
        text.write.mode("overwrite").text(f"{self.path}/batch={batch_id}")


class ConsoleSink:
    """Prints the human-readable report for every candle in log order.

    Reports are fetched one partition at a time, so a large backlog is slow but fits in memory.
    """

    needs_record = True

    def __init__(self, console: TextIO | None = None):
        self.console = console or sys.stdout

    def __call__(self, judged: DataFrame, batch_id: int) -> None:
        reports = with_report(judged).orderBy("seq", "symbol")
        for (text,) in format_report_text(reports).toLocalIterator():
            print(text, file=self.console)
        self.console.flush()


class BoardSink:
    """Maintains one row per symbol with its current signal and how long it has been unchanged.

    The merge keeps the row with the highest ``candles_seen``, so replays cannot revert newer data.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 4):
        self.table = PartitionedTable(
            spark,
            path,
            f"""{SIGNAL}, close_price double, streak bigint, since_window timestamp_ntz,
                candles_seen bigint, since_candle bigint""",
            partition="bucket",
            partition_sql=f"pmod(hash(symbol), {num_buckets:d})",
        )

    def __call__(self, judged: DataFrame, batch_id: int) -> None:
        signal_changed = "NOT signal <=> previous_signal"
        with_transitions = with_expressions(
            judged,
            since_window=f"IF({signal_changed}, window_start, NULL)",
            since_candle=f"IF({signal_changed}, candles_seen, NULL)",
        )
        self.table.merge(self._standing(with_transitions), self._combine)

    def _combine(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return self._standing(existing.unionByName(changes))

    @staticmethod
    def _standing(signals: DataFrame) -> DataFrame:
        value_columns = ("window_start", "close_price", "signal", "confidence")
        return signals.groupBy("symbol").agg(
            *aliased_columns(
                **{name: f"max_by({name}, candles_seen)" for name in value_columns},
                streak="max(candles_seen) - max(since_candle) + 1",
                since_window="max_by(since_window, since_candle)",
                candles_seen="max(candles_seen)",
                since_candle="max(since_candle)",
            )
        )
