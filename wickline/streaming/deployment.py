"""Wire the three streaming stages together through the trade log and the candle log."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.trade_messages import get_accepted_trades
from wickline.schemas import CHECKED_TRADE
from wickline.settings import (
    CANDLE_SECONDS,
    DEFAULT_MODE,
    FRAME_SIZE,
    WATERMARK_SECONDS,
)
from wickline.sources.logs import CANDLES, TRADES, open_log
from wickline.sources.stores import read_existing
from wickline.streaming.candles import CandleService
from wickline.streaming.ingest import IngestService
from wickline.streaming.monitor import (
    Backlog,
    compute_signal_latencies,
    get_stage_status,
    get_backlog,
)
from wickline.streaming.service import (
    TRIGGER_SECONDS,
    read_batch_metrics,
    running,
    run_services,
)
from wickline.streaming.signals import SignalService, Sink
from wickline.streaming.sinks import RecordSink, ReportSink


class Deployment:
    """The ingest, candle and signal stages for one feed mode, with all files under ``root``.

    Each stage has its own state directory and resumes independently of the others. The logs are
    also directories under ``root``, unless ``brokers`` specifies a Kafka cluster. Kafka may deliver
    duplicate or out-of-order candles, so the signal stage then sorts them and drops stale ones.
    """

    def __init__(
        self,
        feed: DataFrame,
        subscriptions: DataFrame,
        root: str,
        *,
        mode: str = DEFAULT_MODE,
        width: int = CANDLE_SECONDS,
        delay: int = WATERMARK_SECONDS,
        frame_size: int = FRAME_SIZE,
        brokers: str | None = None,
        extra_sinks: Sequence[Sink] = (),
    ):
        spark = feed.sparkSession
        kafka_uri = brokers and f"kafka://{brokers}"
        self.trade_log = open_log(spark, kafka_uri or f"{root}/trade_log", TRADES)
        self.candle_log = open_log(spark, kafka_uri or f"{root}/candle_log", CANDLES)
        self.records = RecordSink(spark, f"{root}/signals")
        self.ingest = IngestService(
            feed, subscriptions, self.trade_log, f"{root}/state/ingest", mode
        )
        self.candles = CandleService(
            self.trade_log,
            self.candle_log,
            f"{root}/checked_trades",
            f"{root}/state/candles",
            width,
            delay,
        )
        self.signals = SignalService(
            self.candle_log,
            [self.records, ReportSink(f"{root}/report"), *extra_sinks],
            f"{root}/rejected_candles",
            f"{root}/state/signals",
            frame_size=frame_size,
            start="earliest",
            ignore_stale=bool(brokers),
            by_window=bool(brokers),
        )
        self.stages = (self.ingest, self.candles, self.signals)

    def drain(self) -> None:
        """Process the feed's backlog through all stages, then stop."""
        self._create_logs()
        for stage in self.stages:
            stage.drain()

    def serve(self, stop_event: Event, interval: float = TRIGGER_SECONDS) -> None:
        """Run all stages concurrently until ``stop_event`` is set."""
        self._create_logs()
        run_services(self.stages, stop_event, interval)

    def running(
        self, interval: float = TRIGGER_SECONDS
    ) -> AbstractContextManager[None]:
        """Return a context manager that runs all stages concurrently and stops them on exit."""
        self._create_logs()
        return running(self.stages, interval)

    def _create_logs(self) -> None:
        self.trade_log.create()
        self.candle_log.create()


def get_deployment_health(
    spark: SparkSession,
    root: str,
    feed_path: str | None = None,
    width: int = CANDLE_SECONDS,
    delay: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Return one row per stage, running or not, with throughput, backlog and signal latency.

    This only reads files, so any process can monitor a deployment. The ingest backlog is available
    only if ``feed_path`` points to that stage's input directory.
    """
    stage_inputs = {
        "ingest": (feed_path, "ingest"),
        "validate": (f"{root}/trade_log", "candles"),
        "candles": (f"{root}/checked_trades", "candles"),
        "signals": (f"{root}/candle_log", "signals"),
    }
    backlogs = {
        stage: (
            get_backlog(spark, path, f"{root}/state/{service}/{stage}")
            if path
            else Backlog()
        )
        for stage, (path, service) in stage_inputs.items()
    }
    trades = get_accepted_trades(
        read_existing(spark, CHECKED_TRADE, f"{root}/checked_trades")
    )
    records = RecordSink(spark, f"{root}/signals").table.read(with_batch=True)
    status = get_stage_status(read_batch_metrics(spark, f"{root}/state/*"), backlogs)
    return status.join(
        compute_signal_latencies(trades, records, width, delay), "stage", "left"
    )
