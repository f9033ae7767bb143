"""Queries that run a streaming service over a stored table and return its output.

The three pipeline stages, the full deployment and the poll metrics read their table in place, as
one backlog. For the other services, the table is replayed in parts, with a restart after each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import with_expressions
from wickline.models import direction
from wickline.operators.audits import classify_deliveries
from wickline.operators.candle_messages import validate_polls
from wickline.operators.candles import filter_valid_trades
from wickline.operators.signals import flatten_records
from wickline.operators.subscriptions import filter_subscribed
from wickline.operators.trade_messages import decode_published_trades
from wickline.plans.inputs import load_candles
from wickline.schemas import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_VALUES, FEED_TRADES
from wickline.settings import DEFAULT_MODE, FEED_MODES, FRAME_SIZE
from wickline.sources.files import materialize, scratch_folder, new_scratch_path
from wickline.sources.logs import CANDLES, TRADES, FileLog
from wickline.sources.tables import read_table, stream_files, get_table_path
from wickline.streaming import sinks
from wickline.streaming.candles import (
    CandleService,
    ChartCandleService,
    FeedCandleService,
    StrictCandleService,
)
from wickline.streaming.dedup import TradeDedupService
from wickline.streaming.deployment import Deployment, get_deployment_health
from wickline.streaming.health import PollMetricsService, SilenceService
from wickline.streaming.ingest import (
    TradeTextService,
    IngestService,
    ReportingIngestService,
)
from wickline.streaming.replay import replay, split_by_range
from wickline.streaming.service import Service
from wickline.streaming.signals import SignalService, Sink

_FeedService = TypeVar("_FeedService", bound=Service)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, get_table_path(data_dir, "feed_trades"), FEED_TRADES)


def _split_feed(
    spark: SparkSession, data_dir: str, order: str, count: int
) -> list[DataFrame]:
    return split_by_range(
        read_table(spark, data_dir, "feed_trades").drop("conditions"), order, count
    )


def _replay_feed(
    spark: SparkSession, parts: Iterable[DataFrame], service_type: type[_FeedService]
) -> _FeedService:
    """Replay parts of the feed through a new `service_type` instance and return the service."""
    folder = new_scratch_path(spark, service_type.__name__)
    with scratch_folder(spark, "inbox") as input_dir:
        feed = stream_files(spark, input_dir, FEED_TRADES)
        service = service_type(feed, f"{folder}/output", f"{folder}/state")
        replay(parts, input_dir, service)
    return service


def _replay_polls(
    spark: SparkSession, parts: Iterable[DataFrame], sink: Sink, **options
) -> None:
    """Replay parts of the candle log through a new signal service with `sink` and `options`."""
    folder = new_scratch_path(spark, "signal-service")
    with scratch_folder(spark, "inbox") as input_dir:
        log = FileLog(spark, input_dir, CANDLES)
        service = SignalService(
            log, [sink], f"{folder}/quarantine", f"{folder}/state", **options
        )
        replay(parts, input_dir, service)


def _replay_fresh_candles(
    spark: SparkSession,
    data_dir: str,
    sink: sinks.TableSink | sinks.BoardSink,
    parts: int = 2,
    **options,
) -> DataFrame:
    """Replay the whole candle log, ignoring stale candles, and return the sink's table."""
    poll_parts = split_by_range(read_table(spark, data_dir, "candle_log"), "seq", parts)
    _replay_polls(
        spark, poll_parts, sink, start="earliest", ignore_stale=True, **options
    )
    return sink.table.read()


def ingest_trades_job(
    spark: SparkSession, data_dir: str, mode: str = DEFAULT_MODE
) -> DataFrame:
    """Run the ingestion service: publish a mode's subscribed trades to a trade log."""
    folder = new_scratch_path(spark, "ingest")
    log = FileLog(spark, f"{folder}/trade_log", TRADES)
    subscriptions = read_table(spark, data_dir, "subscriptions")
    feed = _read_feed_stream(spark, data_dir)
    IngestService(feed, subscriptions, log, f"{folder}/state", mode).drain()
    return decode_published_trades(log.read())


def ingest_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion with per-message delivery reports and reconcile them with the trade log."""
    folder = new_scratch_path(spark, "ingest")
    log = FileLog(spark, f"{folder}/trade_log", TRADES)
    subscriptions = read_table(spark, data_dir, "subscriptions")
    with scratch_folder(spark, "inbox") as input_dir:
        feed = stream_files(spark, input_dir, FEED_TRADES)
        service = ReportingIngestService(
            feed,
            subscriptions,
            log,
            f"{folder}/state",
            reports_path=f"{folder}/reports",
        )
        replay(_split_feed(spark, data_dir, "seq", 2), input_dir, service)
    return classify_deliveries(
        service.reports(), service.account(f"{folder}/account").findings
    )


def trade_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a human-readable line for every trade that ingestion publishes in either mode."""
    folder = new_scratch_path(spark, "echo")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    trades = filter_subscribed(
        filter_valid_trades(_read_feed_stream(spark, data_dir)),
        subscriptions,
        *FEED_MODES,
    )
    service = TradeTextService(trades, f"{folder}/lines", f"{folder}/state")
    service.drain()
    return service.lines()


def aggregate_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candle service: aggregate the trade log into a log of closed candles."""
    folder = new_scratch_path(spark, "candle-service")
    trade_log = FileLog(spark, get_table_path(data_dir, "trade_log"), TRADES)
    candle_log = FileLog(spark, f"{folder}/candle_log", CANDLES)
    CandleService(
        trade_log, candle_log, f"{folder}/checked_trades", f"{folder}/state"
    ).drain()
    return validate_polls(candle_log.read()).select(*CANDLE_COLUMNS)


def generate_signals_job(
    spark: SparkSession, data_dir: str, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Run the signal service: write a record and a report for every candle in the candle log."""
    folder = new_scratch_path(spark, "signal-service")
    record_sink = sinks.RecordSink(spark, f"{folder}/signals")
    SignalService(
        FileLog(spark, get_table_path(data_dir, "candle_log"), CANDLES),
        [record_sink, sinks.ReportSink(f"{folder}/report")],
        f"{folder}/quarantine",
        f"{folder}/state",
        frame_size=frame_size,
        start="earliest",
    ).drain()
    return flatten_records(record_sink.table.read(), "seq", *CANDLE_KEY)


def feed_to_signals_job(
    spark: SparkSession, data_dir: str, mode: str = DEFAULT_MODE
) -> DataFrame:
    """Run the deployment end to end, from the feed through the trade and candle logs to signals."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    root = new_scratch_path(spark, "deployment")
    deployment = Deployment(
        _read_feed_stream(spark, data_dir), subscriptions, root, mode=mode
    )
    deployment.drain()
    return deployment.records.table.read().select(
        *CANDLE_KEY, "close_price", "volume", "trade_count", "signal", "confidence"
    )


def stream_signal_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each deployment stage's backlog and throughput, and the close-to-signal latency."""
    root = new_scratch_path(spark, "deployment")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    parts = _split_feed(spark, data_dir, "seq", 2)
    snapshots = []
    with scratch_folder(spark, "inbox") as input_dir:
        deployment = Deployment(
            stream_files(spark, input_dir, FEED_TRADES), subscriptions, root
        )

        def snapshot_health(stage_action: Callable[[Service], None]) -> None:
            for stage in deployment.stages:
                stage_action(stage)
            health = with_expressions(
                get_deployment_health(spark, root, input_dir),
                reading=f"{len(snapshots) + 1}",
            )
            snapshots.append(materialize(health, "health"))

        with deployment.running():
            for part in parts:
                part.write.mode("append").parquet(input_dir)
                snapshot_health(stage_action=Service.check)
            snapshot_health(stage_action=Service.catch_up)
    return reduce(DataFrame.union, snapshots)


def stream_candles_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the candle stream while windows are open, without data loss or duplicates."""
    parts = _split_feed(spark, data_dir, "trade_time", 2)
    return _replay_feed(spark, parts, FeedCandleService).candles()


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live candles, dropping and counting late trades whose window has closed."""
    parts = _split_feed(spark, data_dir, "seq", 3)
    return _replay_feed(spark, parts, StrictCandleService).table.read()


def stream_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain up-to-date one-minute chart candles, including partial and revised candles."""
    parts = _split_feed(spark, data_dir, "seq", 3)
    candles = _replay_feed(spark, parts, ChartCandleService).table.read()
    return candles.select(*CANDLE_KEY, *CANDLE_VALUES)


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades that the feed replays after a reconnect."""
    parts = _split_feed(spark, data_dir, "seq", 2)
    return (
        _replay_feed(spark, parts, TradeDedupService).table.read().drop("received_at")
    )


def stream_idle_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when a symbol's feed is idle for over five minutes, and when it resumes."""
    parts = _split_feed(spark, data_dir, "received_at", 2)
    return _replay_feed(spark, parts, SilenceService).table.read()


def stream_poll_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of candles, skipped messages and errors from candle log polls."""
    folder = new_scratch_path(spark, "poll-metrics")
    log = FileLog(spark, get_table_path(data_dir, "candle_log"), CANDLES)
    service = PollMetricsService(log, f"{folder}/figures", f"{folder}/state")
    service.drain()
    return service.table.read()


def stream_signals_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate signals across restarts, ignoring duplicate and late candles."""
    sink = sinks.TableSink(spark, new_scratch_path(spark, "signals"))
    return _replay_fresh_candles(spark, data_dir, sink).select(
        *CANDLE_KEY, "seq", "close_price", "candles_seen", "signal", "confidence"
    )


def stream_signals_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a new consumer after the candle log's first day and warm up from that offset."""
    polls = read_table(spark, data_dir, "candle_log")
    daily_max = (
        polls.selectExpr("to_date(polled_at) AS day", "seq").groupBy("day").max("seq")
    )
    cutoff = (
        daily_max.toDF("day", "seq")
        .selectExpr("coalesce(min_by(seq, day), 0)")
        .first()[0]
    )
    parts = [polls.where(f"seq <= {cutoff}"), polls.where(f"seq > {cutoff}")]
    sink = sinks.TableSink(spark, new_scratch_path(spark, "signals"))
    _replay_polls(spark, parts, sink, start="latest")
    return sink.table.read().selectExpr(
        "seq", *CANDLE_KEY, "frame_length AS frame_size", "signal", "confidence"
    )


def stream_signals_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the signal stream with the stored candles, so that known symbols skip the warm-up."""
    sink = sinks.TableSink(spark, new_scratch_path(spark, "signals"))
    signals = _replay_fresh_candles(
        spark, data_dir, sink, history=load_candles(spark, data_dir)
    )
    return signals.select(*CANDLE_KEY, "seq", "from_archive", "signal", "confidence")


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert only when a symbol's signal changes to BUY or SELL."""
    sink = sinks.AlertSink(spark, new_scratch_path(spark, "alerts"))
    return _replay_fresh_candles(spark, data_dir, sink)


def stream_signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each symbol's latest signal and how long it has been unchanged."""
    sink = sinks.BoardSink(spark, new_scratch_path(spark, "board"))
    return _replay_fresh_candles(spark, data_dir, sink, parts=3).select(
        *CANDLE_KEY, "close_price", "signal", "confidence", "streak", "since_window"
    )


def stream_learned_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live candles with a direction model trained on the stored candles."""
    folder = new_scratch_path(spark, "live-direction")
    model_path = f"{folder}/model.json"
    direction.train(
        direction.build_direction_examples(load_candles(spark, data_dir)), model_path
    )
    sink = direction.DirectionSink(spark, model_path, f"{folder}/scores")
    return _replay_fresh_candles(spark, data_dir, sink, features=direction.FEATURES)
