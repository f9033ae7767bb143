"""Command-line interface to run services, maintain stored tables, or run a named query."""

from __future__ import annotations

import argparse
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import date
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas, settings
from wickline.jobs.backfill import backfill_trade_log
from wickline.jobs.candle_store import CandleStore, DailyLoader
from wickline.jobs.quarantine import read_quarantine, replay_quarantine
from wickline.jobs.signal_store import SignalStore
from wickline.jobs.tuning import tune_thresholds
from wickline.models import direction
from wickline.operators.candle_messages import decode_candles
from wickline.operators.history import deduplicate_keep_first
from wickline.operators.subscriptions import default_subscriptions
from wickline.plans.catalog import QUERIES
from wickline.session import create_spark_session
from wickline.sources.logs import (
    CANDLES,
    START_POSITIONS,
    TRADES,
    MessageLog,
    Topic,
    open_log,
)
from wickline.sources.tables import stream_files
from wickline.streaming import sinks
from wickline.streaming.candles import (
    CandleService,
    ChartCandleService,
    StrictCandleService,
)
from wickline.streaming.dedup import TradeDedupService
from wickline.streaming.deployment import Deployment, get_deployment_health
from wickline.streaming.health import PollMetricsService, SilenceService
from wickline.streaming.ingest import IngestService, ReportingIngestService
from wickline.streaming.service import TRIGGER_SECONDS, Service
from wickline.streaming.signals import SignalService

logger = logging.getLogger(__name__)

Handler = Callable[[SparkSession, argparse.Namespace], None]


def _min_value_parser(min_value: int, value_type: type = int) -> Callable[[str], float]:
    def number(text: str) -> float:
        if value_type(text) < min_value:
            raise argparse.ArgumentTypeError(f"must be at least {min_value}")
        return value_type(text)

    return number


_LOG_HELP = "a folder, or kafka://host:port[/topic]"

OPTIONS = {
    "feed": dict(required=True, help="folder of Parquet files with feed trades"),
    "watched-feed": dict(
        help="the deployment's feed folder, to show what waits there too"
    ),
    "archive": dict(required=True, help="table of candles as they were landed"),
    "trade-log": dict(required=True, help=_LOG_HELP),
    "candle-log": dict(required=True, help=_LOG_HELP),
    "output": dict(required=True, help="folder for the command's tables and its state"),
    "subscriptions": dict(
        help="table of symbols by feed mode; default: the built-in lists"
    ),
    "brokers": dict(help="keep both logs on this Kafka cluster instead of in folders"),
    "mode": dict(choices=settings.FEED_MODES, default=settings.DEFAULT_MODE),
    "width": dict(
        type=_min_value_parser(1),
        default=settings.CANDLE_SECONDS,
        help="seconds per candle",
    ),
    "delay": dict(
        type=_min_value_parser(0),
        default=settings.WATERMARK_SECONDS,
        help="watermark seconds",
    ),
    "frame-size": dict(
        type=_min_value_parser(settings.SHORT_FRAME_SIZE),
        default=settings.FRAME_SIZE,
        help="candles that a signal is judged on",
    ),
    "start": dict(
        choices=START_POSITIONS, default="latest", help="where a new consumer begins"
    ),
    "ignore-stale": dict(
        action="store_true", help="skip candles that come again or too late"
    ),
    "history": dict(
        help="table of landed candles that fills the frames on the first start"
    ),
    "model": dict(help="also score each candle with this model from the train command"),
    "echo": dict(
        action="store_true", help="also write a readable line for every trade"
    ),
    "reports": dict(
        action="store_true", help="also write a delivery report for every send"
    ),
    "quarantine": dict(
        required=True, help="checked_trades of a service or rejected of a backfill"
    ),
    "alerts": dict(
        action="store_true", help="also append an alert when a signal turns"
    ),
    "board": dict(action="store_true", help="also keep a table of the current signals"),
    "console": dict(action="store_true", help="also print the report on every candle"),
    "drain": dict(action="store_true", help="work off the backlog and stop"),
    "interval": dict(
        type=_min_value_parser(0, float),
        default=TRIGGER_SECONDS,
        help="seconds between micro-batches",
    ),
    "first-date": dict(
        type=date.fromisoformat, default=date.min, help="default: the earliest"
    ),
    "last-date": dict(
        type=date.fromisoformat, default=date.max, help="default: the latest"
    ),
    "name": dict(
        required=True, choices=QUERIES, metavar="NAME", help="see the list command"
    ),
    "data": dict(
        required=True, help="folder with the input tables, each as NAME.parquet"
    ),
    "save": dict(
        help="write the result as a new Parquet table instead of showing its first rows"
    ),
}
_SERVICE_OPTIONS = "output drain interval"

COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def command(name: str, options: str) -> Callable[[Handler], Handler]:
    """Register the decorated function as a subcommand that accepts the named ``OPTIONS``."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options.split()
        return handler

    return register


def _run_service(service: Service | Deployment, args: argparse.Namespace) -> None:
    """Drain the backlog, or run until SIGINT or SIGTERM and then shut down gracefully."""
    if args.drain:
        service.drain()
        return
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    service.serve(stop_event, args.interval)


def _read_feed_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_files(spark, args.feed, schemas.FEED_TRADES)


def _read_subscriptions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.subscriptions is None:
        return default_subscriptions(spark)
    return spark.read.schema(schemas.SUBSCRIPTIONS).parquet(args.subscriptions)


def _open_input_log(spark: SparkSession, address: str, topic: Topic) -> MessageLog:
    """Open an input log, creating it if missing so that stages can start in any order."""
    log = open_log(spark, address, topic)
    log.create()
    return log


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CANDLE_ARCHIVE).parquet(path)


@command(
    "run",
    f"feed subscriptions mode width delay frame-size brokers console {_SERVICE_OPTIONS}",
)
def _deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all three pipeline stages: ingest, candles and signals."""
    deployment = Deployment(
        _read_feed_stream(spark, args),
        _read_subscriptions(spark, args),
        args.output,
        mode=args.mode,
        width=args.width,
        delay=args.delay,
        frame_size=args.frame_size,
        brokers=args.brokers,
        extra_sinks=[sinks.ConsoleSink()] if args.console else [],
    )
    _run_service(deployment, args)


@command("health", "output watched-feed width delay")
def _health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show signal latency and per-stage backlog and throughput for the run command."""
    health_df = get_deployment_health(
        spark, args.output, args.watched_feed, args.width, args.delay
    )
    health_df.show(truncate=False)


@command("ingest", f"feed subscriptions trade-log mode echo reports {_SERVICE_OPTIONS}")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the subscribed symbols' trades to the trade log."""
    output_dir = args.output
    log = open_log(spark, args.trade_log, TRADES)
    common_args = (
        _read_feed_stream(spark, args),
        _read_subscriptions(spark, args),
        log,
        f"{output_dir}/state",
        args.mode,
    )
    echo_path = f"{output_dir}/echo" if args.echo else None
    if args.reports:
        _run_service(
            ReportingIngestService(
                *common_args, echo_path, reports_path=f"{output_dir}/reports"
            ),
            args,
        )
    else:
        _run_service(IngestService(*common_args, echo_path), args)


@command("candles", f"trade-log candle-log width delay {_SERVICE_OPTIONS}")
def _candles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate the trade log into candles and publish them to the candle log."""
    service = CandleService(
        _open_input_log(spark, args.trade_log, TRADES),
        open_log(spark, args.candle_log, CANDLES),
        f"{args.output}/checked_trades",
        f"{args.output}/state",
        args.width,
        args.delay,
    )
    _run_service(service, args)


@command(
    "signals",
    f"candle-log frame-size start ignore-stale history model alerts board console {_SERVICE_OPTIONS}",
)
def _signals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a signal for every candle in the candle log."""
    output_dir = args.output
    output_sinks = [
        sinks.RecordSink(spark, f"{output_dir}/signals"),
        sinks.ReportSink(f"{output_dir}/report"),
    ]
    if args.alerts:
        output_sinks.append(sinks.AlertSink(spark, f"{output_dir}/alerts"))
    if args.board:
        output_sinks.append(sinks.BoardSink(spark, f"{output_dir}/board"))
    if args.console:
        output_sinks.append(sinks.ConsoleSink())
    if args.model:
        if args.frame_size != settings.FRAME_SIZE:
            raise SystemExit(
                f"the direction model needs frames of {settings.FRAME_SIZE} candles"
            )
        output_sinks.append(
            direction.DirectionSink(spark, args.model, f"{output_dir}/scores")
        )
    service = SignalService(
        _open_input_log(spark, args.candle_log, CANDLES),
        output_sinks,
        f"{output_dir}/rejected_candles",
        f"{output_dir}/state",
        frame_size=args.frame_size,
        start=args.start,
        ignore_stale=args.ignore_stale,
        history=(
            deduplicate_keep_first(_read_archive(spark, args.history))
            if args.history
            else None
        ),
        features=direction.FEATURES if args.model else None,
    )
    _run_service(service, args)


@command("strict-candles", f"feed width delay {_SERVICE_OPTIONS}")
def _strict_candles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate the feed into finalized candles, advancing the watermark on every trade."""
    paths = f"{args.output}/candles", f"{args.output}/state"
    _run_service(
        StrictCandleService(
            _read_feed_stream(spark, args), *paths, args.width, args.delay
        ),
        args,
    )


@command("chart-candles", f"feed {_SERVICE_OPTIONS}")
def _chart_candles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one-minute candles up to date, including in-progress and revised candles."""
    paths = f"{args.output}/candles", f"{args.output}/state"
    _run_service(ChartCandleService(_read_feed_stream(spark, args), *paths), args)


@command("dedup", f"feed {_SERVICE_OPTIONS}")
def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a deduplicated copy of the feed, dropping replayed trades."""
    paths = f"{args.output}/trades", f"{args.output}/state"
    _run_service(TradeDedupService(_read_feed_stream(spark, args), *paths), args)


@command("silences", f"feed {_SERVICE_OPTIONS}")
def _silences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the start and end of feed gaps for each symbol."""
    paths = f"{args.output}/silences", f"{args.output}/state"
    _run_service(SilenceService(_read_feed_stream(spark, args), *paths), args)


@command("poll-metrics", f"candle-log {_SERVICE_OPTIONS}")
def _poll_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain hourly delivery metrics for the candle log."""
    log = _open_input_log(spark, args.candle_log, CANDLES)
    _run_service(
        PollMetricsService(log, f"{args.output}/figures", f"{args.output}/state"), args
    )


@command("backfill", "trade-log output width frame-size first-date last-date")
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild candle and signal tables from the retained trade log."""
    log_df = open_log(spark, args.trade_log, TRADES).read()
    backfill_trade_log(
        log_df,
        args.output,
        args.width,
        args.frame_size,
        args.first_date,
        args.last_date,
    )


@command("load", "feed output width last-date")
def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the feed's completed days into a candle table."""
    feed_df = spark.read.schema(schemas.FEED_TRADES).parquet(args.feed)
    last_day = min(args.last_date, DailyLoader.last_finished_day())
    DailyLoader(spark, args.output, args.width).catch_up(feed_df, last_day)


@command("store", "archive output frame-size")
def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the deduplicated candle history and its signals from the candle archive."""
    candle_store = CandleStore(spark, f"{args.output}/candles")
    candle_store.rebuild(_read_archive(spark, args.archive))
    SignalStore(spark, f"{args.output}/signals", args.frame_size).rebuild(
        candle_store.table.read()
    )


@command("upsert", "candle-log output frame-size")
def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the candle log into the stored history and recompute the affected signals."""
    candle_store = CandleStore(spark, f"{args.output}/candles")
    outcomes_df = candle_store.upsert(
        decode_candles(open_log(spark, args.candle_log, CANDLES).read())
    )
    signal_store = SignalStore(spark, f"{args.output}/signals", args.frame_size)
    changes_df = signal_store.repair(candle_store.table.read(), changed=outcomes_df)
    logger.info("%d signals added or changed", changes_df.count())


@command("mend", "quarantine output")
def _mend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined trades where possible and publish them to a retry log."""
    replay_quarantine(read_quarantine(spark, args.quarantine), args.output)


@command("tune", "archive output")
def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune each symbol's rule thresholds on its candle history."""
    tune_thresholds(
        deduplicate_keep_first(_read_archive(spark, args.archive)), args.output
    )


@command("train", "archive output")
def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the direction model and evaluate it on the latest dates."""
    direction.train_and_evaluate(
        deduplicate_keep_first(_read_archive(spark, args.archive)), args.output
    )


@command("query", "name data save")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a directory of input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments before starting Spark, then run the command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    handler(create_spark_session(f"wickline {args.command}"), args)
