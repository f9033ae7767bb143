"""Input monitoring services: per-symbol feed gaps and candle log poll metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lead
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions import aliased_columns
from wickline.functions.times import (
    MINUTE,
    from_micros,
    period_start,
    seconds,
    to_micros,
)
from wickline.operators.candle_messages import compute_hourly_poll_metrics
from wickline.session import cached
from wickline.sources.logs import MessageLog
from wickline.sources.stores import BatchStateStore, PartitionedTable
from wickline.streaming.service import Service


class SilenceService(Service):
    """Maintains a table of per-symbol feed gaps longer than ``gap_threshold`` seconds.

    A gap is recorded while still open, and ``resumed_at`` is set when the symbol resumes. The
    current time is the feed's maximum ``received_at``, and rows must arrive in that column's order.
    """

    def __init__(
        self,
        feed: DataFrame,
        output_path: str,
        state_dir: str,
        gap_threshold: int = 5 * MINUTE,
    ):
        super().__init__(feed.sparkSession, state_dir)
        self.feed = feed
        self.patience = gap_threshold
        self.table = PartitionedTable(
            self.spark,
            output_path,
            "symbol string, silent_from timestamp_ntz, resumed_at timestamp_ntz",
            partition_sql="to_date(silent_from)",
        )
        self._last_signs = BatchStateStore(
            self.spark,
            f"{state_dir}/last_signs",
            "symbol string, last_sign timestamp_ntz",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        events = self.feed.select("symbol", "received_at")
        return {"silences": events.writeStream.foreachBatch(self.process)}

    def process(self, feed: DataFrame, batch_id: int) -> None:
        """Upsert the gaps that were closed or newly detected in this micro-batch."""
        max_time_sql = to_micros("max(last_sign)")
        threshold = seconds(self.patience)
        previous_state = self._last_signs.before(batch_id)
        # A gap cannot fit inside a time bucket as wide as the threshold, so only each bucket's
        # first and last events matter. This reduces even the busiest symbol to a few hundred rows
        # a day. Null symbols are filtered out last, because they also advance the feed time.
        buckets = (
            feed.groupBy(
                "symbol", period_start("received_at", self.patience).alias("period")
            )
            .agg(
                *aliased_columns(
                    first_sign="min(received_at)", last_sign="max(received_at)"
                )
            )
            .drop("period")
            .unionByName(previous_state.selectExpr("*", "last_sign AS first_sign"))
        )
        window = Window.partitionBy("symbol").orderBy("first_sign", "last_sign")
        with cached(
            buckets.withColumn("resumed_at", lead("first_sign").over(window))
        ) as buckets:
            previous_time = from_micros(
                previous_state.selectExpr(max_time_sql).first()[0]
            )
            current_time = from_micros(buckets.selectExpr(max_time_sql).first()[0])
            gap_closed = f"resumed_at > last_sign + {threshold}"
            gap_opened = f"""resumed_at IS NULL AND {current_time} > last_sign + {threshold}
                            AND ({previous_time} > last_sign + {threshold}) IS NOT TRUE"""
            gaps = buckets.where(
                f"symbol IS NOT NULL AND ({gap_closed} OR {gap_opened})"
            )
            changes = gaps.selectExpr(
                "symbol", "last_sign AS silent_from", "resumed_at"
            )
            self.table.upsert(changes, ["symbol", "silent_from"])
            self._last_signs.hand_on(buckets.where("resumed_at IS NULL"), batch_id)


class PollMetricsService(Service):
    """Maintains a table of running hourly poll metrics for the candle log.

    The aggregation has no watermark, so every poll is counted. Its state grows by one row per
    hour and partition.
    """

    def __init__(self, candle_log: MessageLog, output_path: str, state_dir: str):
        super().__init__(candle_log.spark, state_dir)
        self.candle_log = candle_log
        self.table = PartitionedTable(
            self.spark,
            output_path,
            """hour_start timestamp_ntz, log_partition int, polls bigint, candles bigint,
               skipped bigint, partition_ends bigint, transport_errors bigint,
               last_offset bigint""",
            partition_sql="to_date(hour_start)",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        metrics = compute_hourly_poll_metrics(
            self.candle_log.stream("earliest", self.state_dir)
        )
        return {
            "figures": metrics.writeStream.outputMode("update").foreachBatch(
                self.process
            )
        }

    def process(self, metrics: DataFrame, batch_id: int) -> None:
        """Upsert the totals updated by this micro-batch. The write is idempotent."""
        self.table.upsert(metrics, ["hour_start", "log_partition"])
