"""Stage 1: ingest the trade feed into the trade log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import now
from wickline.operators.audits import (
    summarize_hourly_deliveries,
    find_unmatched_deliveries,
)
from wickline.operators.candles import IS_VALID_TRADE, filter_valid_trades
from wickline.operators.report import format_trade_lines
from wickline.operators.subscriptions import check_mode, filter_subscribed
from wickline.operators.trade_messages import encode_trades
from wickline.schemas import DELIVERY_REPORTS, get_column_names
from wickline.settings import DEFAULT_MODE
from wickline.sources.files import write_table
from wickline.sources.logs import MessageLog
from wickline.streaming.service import Service

# Default maximum message size accepted by a Kafka broker.
MAX_MESSAGE_BYTES = 1 << 20

_REPORT_SCHEMA = f"seq bigint, {DELIVERY_REPORTS}"


class IngestService(Service):
    """Publishes valid trades for a mode's subscribed symbols as keyed JSON messages.

    ``feed`` is any stream with the columns of ``schemas.FEED_TRADES``. Rows are counted as
    ``received``, ``unusable`` and ``published``; the remainder are for unsubscribed symbols. If
    ``echo_path`` is set, a human-readable line is also written for every published trade.
    """

    def __init__(
        self,
        feed: DataFrame,
        subscriptions: DataFrame,
        trade_log: MessageLog,
        state_dir: str,
        mode: str = DEFAULT_MODE,
        echo_path: str | None = None,
    ):
        super().__init__(feed.sparkSession, state_dir)
        self.feed = feed
        self.subscriptions = subscriptions
        self.trade_log = trade_log
        self.mode = check_mode(mode)
        self.echo_path = echo_path

    def writers(self) -> dict[str, DataStreamWriter]:
        invalid_count = f"count_if({IS_VALID_TRADE} IS NOT TRUE)"
        feed = self.feed.drop("trade_id", "conditions")
        observed = feed.observe(
            "feed", *aliased_columns(received="count(*)", unusable=invalid_count)
        )
        messages = self._sendable(observed).observe(
            "log", *aliased_columns(published="count(*)")
        )
        writers = {"ingest": self.trade_log.writer(messages)}
        if self.echo_path:
            published = self._sendable(feed, "symbol", "price", "size")
            writers["echo"] = _create_text_writer(
                format_trade_lines(published), self.echo_path
            )
        return writers

    def _sendable(self, feed: DataFrame, *extra_columns: str) -> DataFrame:
        return encode_trades(
            filter_subscribed(filter_valid_trades(feed), self.subscriptions, self.mode),
            *extra_columns,
        )


class DeliveryReconciliation(NamedTuple):
    """Hourly delivery metrics, and the offsets found only in the reports or only in the log."""

    hourly: DataFrame
    findings: DataFrame


class ReportingIngestService(IngestService):
    """An ingest service that also writes exactly one delivery report per message.

    A message is acknowledged by reading it back from the log, so its report has the actual offset
    and is never written before it. Messages larger than ``max_message_bytes`` are skipped and
    reported as errors without stopping the service. Adds ``acknowledged`` and ``failed`` counts.
    """

    def __init__(
        self,
        *args,
        reports_path: str,
        max_message_bytes: int = MAX_MESSAGE_BYTES,
        **kwargs,
    ):
        super().__init__(*args, **kwargs)
        self.reports_path = reports_path
        self._fits = f"octet_length(msg_value) <= {max_message_bytes:d}"

    def writers(self) -> dict[str, DataStreamWriter]:
        self.trade_log.create()
        acknowledged = with_expressions(
            self.trade_log.stream("earliest", self.state_dir), seq="log_offset"
        )
        oversized = with_expressions(
            super()._sendable(self.feed).where(f"NOT ({self._fits})"),
            topic=f"'{self.trade_log.topic.name}'",
            error_text="'message too large'",
        )
        deliveries = acknowledged.unionByName(oversized, allowMissingColumns=True)
        reports = with_expressions(deliveries, reported_at=now()).select(
            *get_column_names(_REPORT_SCHEMA)
        )
        metrics = aliased_columns(
            acknowledged="count(log_offset)", failed="count(error_text)"
        )
        writer = reports.observe("reports", *metrics).writeStream.option(
            "path", self.reports_path
        )
        return super().writers() | {"reports": writer.format("parquet")}

    def reports(self) -> DataFrame:
        """Read all delivery reports. For a file-based log, ``seq`` matches the source feed row."""
        return self.spark.read.schema(_REPORT_SCHEMA).parquet(self.reports_path)

    def account(self, path: str) -> DeliveryReconciliation:
        """Write an hourly delivery summary and a report-to-log reconciliation to a new directory."""
        reports = self.reports()
        return DeliveryReconciliation(
            write_table(summarize_hourly_deliveries(reports), f"{path}/hourly"),
            write_table(
                find_unmatched_deliveries(reports, self.trade_log.read()),
                f"{path}/findings",
            ),
        )

    def _sendable(self, feed: DataFrame, *extra_columns: str) -> DataFrame:
        return super()._sendable(feed, *extra_columns).where(self._fits)


class TradeTextService(Service):
    """Writes each streamed trade as a formatted line, to text files and to a table with ``seq``."""

    def __init__(self, trades: DataFrame, output_path: str, state_dir: str):
        super().__init__(trades.sparkSession, state_dir)
        self.output_path = output_path
        self._lines = format_trade_lines(trades)

    def writers(self) -> dict[str, DataStreamWriter]:
        table_writer = self._lines.writeStream.option(
            "path", f"{self.output_path}/table"
        )
        text_writer = _create_text_writer(self._lines, f"{self.output_path}/text")
        return {"table": table_writer.format("parquet"), "text": text_writer}

    def lines(self) -> DataFrame:
        """Read the table of all lines written so far."""
        return self.spark.read.schema(self._lines.schema).parquet(
            f"{self.output_path}/table"
        )


def _create_text_writer(lines: DataFrame, path: str) -> DataStreamWriter:
    return lines.select("line_text").writeStream.format("text").option("path", path)
