"""Tests for streaming services: late data, restarts, batch replays and continuous operation."""

import io
import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from itertools import product
from threading import Event
from unittest.mock import patch

import pytest

from tests.builders import (
    at,
    candle,
    write_stream_file,
    message,
    candle_log_row,
    table,
    trade,
    trade_payload,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from wickline.operators import series
from wickline.operators.candle_messages import decode_candles
from wickline.operators.candles import build_candles
from wickline.operators.replays import get_dedup_candidates
from wickline.operators.trade_messages import get_rejected_trades
from wickline.plans.streams import stream_signal_latency
from wickline.schemas import (
    CANDLE_ARCHIVE,
    CANDLE_LOG,
    FEED_TRADES,
    SUBSCRIPTIONS,
    TRADE_LOG,
)
from wickline.sources.logs import CANDLES, TRADES, FileLog
from wickline.sources.tables import stream_files
from wickline.streaming import dedup, sinks
from wickline.streaming.candles import (
    CandleService,
    ChartCandleService,
    FeedCandleService,
    StrictCandleService,
)
from wickline.streaming.dedup import TradeDedupService
from wickline.streaming.deployment import Deployment, get_deployment_health
from wickline.streaming.health import PollMetricsService, SilenceService
from wickline.streaming.ingest import IngestService
from wickline.streaming.monitor import Backlog, get_stage_status
from wickline.streaming.service import BATCH_METRICS_SCHEMA, read_batch_metrics
from wickline.streaming.signals import SignalService


class ServiceHarness:
    """Manage input, output and state directories. Each run creates a new service to simulate a restart."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.output = str(base_dir / "output")
        self.state = str(base_dir / "state")

    def feed(self):
        return stream_files(self.spark, str(self.inbox), FEED_TRADES)

    def log(self, topic):
        return FileLog(self.spark, str(self.inbox), topic)

    def run_on_trades(self, service_cls, *rows):
        if rows:
            write_stream_file(self.inbox, rows, FEED_TRADES)
        service = service_cls(self.feed(), self.output, self.state)
        service.drain()
        return service

    def run_on_candles(self, outputs, *candles, start="earliest", **options):
        if candles:
            write_stream_file(
                self.inbox,
                [candle_log_row(row["seq"], row) for row in candles],
                CANDLE_LOG,
            )
        paths = str(self.folder / "quarantine"), self.state
        service = SignalService(
            self.log(CANDLES), outputs, *paths, start=start, **options
        )
        service.drain()
        return service

    def lose_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between a batch's writes and its commit."""
        (commits_dir,) = self.folder.glob("state/*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def bench(spark, tmp_path):
    return ServiceHarness(spark, tmp_path)


@pytest.fixture
def subscriptions(spark):
    return table(spark, [dict(symbol="AAA", feed_mode="stock")], SUBSCRIPTIONS)


def make_rising_candles(seqs):
    return [candle(seq, 10 * seq, 100.0 + seq) for seq in seqs]


def test_ingestion_counts_rows_and_resumes_from_checkpoint(spark, bench, subscriptions):
    log = FileLog(spark, bench.output, TRADES)
    write_stream_file(
        bench.inbox,
        [trade(1, 0), trade(2, 1, None), trade(3, 2, symbol="ZZZ")],
        FEED_TRADES,
    )
    counts = IngestService(bench.feed(), subscriptions, log, bench.state).drain()
    assert counts == {"received": 3, "unusable": 1, "published": 1}

    bench.lose_last_commit()
    write_stream_file(bench.inbox, [trade(4, 3)], FEED_TRADES)
    IngestService(bench.feed(), subscriptions, log, bench.state).drain()
    assert_same_rows(
        log.read().select("log_offset", "msg_key"), [(1, "AAA"), (4, "AAA")]
    )


def test_ingestion_rejects_unknown_mode_before_writing(spark, bench, subscriptions):
    with pytest.raises(ValueError, match="mode"):
        IngestService(
            bench.feed(), subscriptions, bench.log(TRADES), bench.state, mode="bonds"
        )
    assert list(bench.folder.rglob("*")) == [bench.inbox]


def test_candle_service_restores_open_windows_and_counts_each_late_trade(spark, bench):
    candle_log = FileLog(spark, bench.output, CANDLES)

    def run_service(*messages):
        write_stream_file(
            bench.inbox, [message(*entry) for entry in messages], TRADE_LOG
        )
        validated_path = str(bench.folder / "checked")
        service = CandleService(
            bench.log(TRADES), candle_log, validated_path, bench.state
        )
        service.drain()
        return service

    run_service((1, trade_payload(1, 1.0)), (2, trade_payload(11, 2.0)), (3, None))
    late_messages = [(offset, trade_payload(2, 9.0)) for offset in (4, 5, 6)]
    service = run_service(
        *late_messages, (7, trade_payload(10, 3.0)), (8, trade_payload(21, 4.0))
    )

    assert (service.counts["dropped_late"], service.counts["published"]) == (3, 1)
    assert_same_rows(
        get_rejected_trades(service.checked()), [(0, 3, "no_payload", None)]
    )
    assert_same_rows(
        decode_candles(candle_log.read()).select(
            "window_start", "open_price", "close_price"
        ),
        [(at(0), 1.0, 1.0), (at(10), 2.0, 3.0)],
    )


def test_candle_offsets_are_unique_across_restarts(spark, bench):
    candle_log = FileLog(spark, bench.output, CANDLES)
    validated_path = str(bench.folder / "checked")
    for start_offset, windows in ((0, [0, 1, 2]), (1_000, [2, 3, 4])):
        trades = product(windows, range(40))
        payloads = (
            trade_payload(10 * window + 5, symbol=f"S{n}") for window, n in trades
        )
        write_stream_file(
            bench.inbox,
            [message(*entry) for entry in enumerate(payloads, start_offset)],
            TRADE_LOG,
        )
        CandleService(
            bench.log(TRADES), candle_log, validated_path, bench.state
        ).drain()
    entries = sorted(candle_log.read().collect())
    assert len(entries) == len({entry.seq for entry in entries}) == 160
    assert len({(entry.log_partition, entry.log_offset) for entry in entries}) == 160
    window_starts = [json.loads(entry.msg_value)["window_start"] for entry in entries]
    assert window_starts == sorted(window_starts)


def test_open_windows_use_rocksdb_state_store(bench):
    metrics = set()

    class InstrumentedCandleService(FeedCandleService):
        def batch_counts(self, progress):
            metrics.update(
                *(state["customMetrics"] for state in progress["stateOperators"])
            )
            return super().batch_counts(progress)

    bench.run_on_trades(InstrumentedCandleService, trade(1, 3))
    assert "rocksdbPutCount" in metrics and list(bench.folder.rglob("*.changelog"))


def test_open_window_aggregates_trades_across_restarts(bench):
    assert (
        bench.run_on_trades(FeedCandleService, trade(1, 3), trade(2, 10.999))
        .candles()
        .isEmpty()
    )
    service = bench.run_on_trades(FeedCandleService, trade(3, 9), trade(4, 11))
    assert_same_rows(
        service.candles().select("window_start", "trade_count"), [(at(0), 2)]
    )


@pytest.mark.parametrize("width", [10, 11])
def test_streaming_candles_match_batch_including_pre_epoch_timestamps(
    spark, bench, width
):
    pre_epoch_times = [datetime(1969, 12, 31, 23, 59, 59), datetime(1900, 1, 1)]
    closed_window_trades = [
        trade(1, 5),
        *(trade(2 + i, 0, trade_time=ts) for i, ts in enumerate(pre_epoch_times)),
    ]
    service = bench.run_on_trades(
        partial(FeedCandleService, width=width), *closed_window_trades, trade(9, 60)
    )
    assert_same_rows(
        service.candles(),
        build_candles(table(spark, closed_window_trades, FEED_TRADES), width),
    )


def test_strict_candles_drop_late_trades_within_and_across_batches(bench):
    first_run = bench.run_on_trades(
        StrictCandleService, trade(1, 1), trade(2, 11), trade(3, 2)
    )
    assert first_run.counts == {"kept": 2, "dropped_late": 1}
    assert (
        read_batch_metrics(bench.spark, bench.state).first().counts == first_run.counts
    )
    bench.run_on_trades(StrictCandleService, trade(4, 3), trade(5, 12), trade(6, 21))
    bench.lose_last_commit()
    replay_run = bench.run_on_trades(StrictCandleService)
    assert replay_run.counts == {"kept": 2, "dropped_late": 1}
    candles_df = replay_run.table.read().select("window_start", "trade_count")
    assert_same_rows(candles_df, [(at(0), 1), (at(10), 2)])


def test_chart_candles_merge_out_of_order_batches_idempotently(bench):
    columns = ("open_price", "close_price", "trade_count")
    service = bench.run_on_trades(ChartCandleService, trade(5, 1, 5.0))
    assert_same_rows(service.table.read().select(*columns), [(5.0, 5.0, 1)])
    bench.run_on_trades(ChartCandleService, trade(2, 59, 2.0))
    bench.lose_last_commit()
    service = bench.run_on_trades(ChartCandleService)
    assert_same_rows(service.table.read().select(*columns), [(2.0, 5.0, 2)])


def test_duplicate_trade_refreshes_dedup_ttl(bench):
    def make_duplicate(seq, received_seconds):
        return trade(
            seq, 0, trade_id=7, exchange=None, received_at=at(received_seconds)
        )

    bench.run_on_trades(
        TradeDedupService, make_duplicate(1, 3_100), make_duplicate(2, 3_599)
    )
    bench.run_on_trades(
        TradeDedupService, make_duplicate(3, 4_199), make_duplicate(4, 4_799.5)
    )
    bench.lose_last_commit()
    service = bench.run_on_trades(TradeDedupService)
    assert service.counts == {"replays": 1}
    assert_same_rows(service.table.read().select("seq"), [(1,), (4,)])


def test_late_trade_rewrites_only_its_15_minute_chart_partition(spark, bench):
    def list_output_files():
        return {
            path for path in (bench.folder / "output").rglob("[!.]*") if path.is_file()
        }

    bench.run_on_trades(ChartCandleService, *(trade(n, 60 * n) for n in range(1_440)))
    files_before = list_output_files()
    service = bench.run_on_trades(ChartCandleService, trade(1_440, 600))
    staged_and_published_df = spark.read.parquet(
        *map(str, list_output_files() - files_before)
    )
    assert staged_and_published_df.count() == 2 * 15 and len(
        list_output_files()
    ) <= len(files_before)
    assert service.table.read().groupBy().sum("trade_count").first()[0] == 1_441


def test_dedup_loads_state_only_for_batch_keys_and_compacts_state(
    spark, bench, monkeypatch
):
    monkeypatch.setattr(dedup, "RECENT_BATCHES", 2)
    bench.run_on_trades(TradeDedupService, *(trade(n, n) for n in range(3_600)))
    bench.run_on_trades(TradeDedupService, trade(4_001, 3_501, trade_id=3_501))
    bench.run_on_trades(TradeDedupService, trade(4_002, 3_502, trade_id=3_502))
    bench.lose_last_commit()
    service = bench.run_on_trades(TradeDedupService)
    assert service.counts == {"replays": 1} and service.table.read().count() == 3_600

    candidates_df = get_dedup_candidates(
        table(spark, [trade(4_003, 3_503, trade_id=3_503)], FEED_TRADES)
    )
    assert_same_rows(service.recall(candidates_df, 3).select("seq"), [(3_503,)])
    assert len(list(bench.folder.glob("state/slots/slot=*/*.parquet"))) == 6
    assert len(list(bench.folder.glob("state/recent/*"))) == 2


def test_feed_gap_is_recorded_while_open_and_closed_when_trades_resume(bench):
    bench.run_on_trades(SilenceService, trade(1, 0), trade(2, 300, symbol=None))
    service = bench.run_on_trades(SilenceService, trade(3, 301, symbol=None))
    assert_same_rows(service.table.read(), [("AAA", at(0), None)])
    bench.run_on_trades(SilenceService, trade(4, 400))
    bench.lose_last_commit()
    assert_same_rows(
        bench.run_on_trades(SilenceService).table.read(), [("AAA", at(0), at(400))]
    )


def test_poll_metrics_do_not_double_count_replayed_rows(bench):
    def run_service():
        service = PollMetricsService(bench.log(CANDLES), bench.output, bench.state)
        service.drain()
        return service.table.read()

    write_stream_file(
        bench.inbox, [candle_log_row(1, candle(1, 0), log_partition=None)], CANDLE_LOG
    )
    assert_same_rows(run_service(), [(at(0), None, 1, 1, 0, 0, 0, 1)])
    write_stream_file(
        bench.inbox, [candle_log_row(2, None, log_partition=None)], CANDLE_LOG
    )
    run_service()
    bench.lose_last_commit()
    assert_same_rows(run_service(), [(at(0), None, 2, 1, 1, 0, 0, 2)])


def test_signal_sinks_are_idempotent_on_batch_replay(spark, bench):
    table_sink = sinks.TableSink(spark, f"{bench.output}/signals")
    alert_sink = sinks.AlertSink(spark, f"{bench.output}/alerts")
    latest_sink = sinks.BoardSink(spark, f"{bench.output}/board")
    outputs = [
        table_sink,
        alert_sink,
        latest_sink,
        sinks.ReportSink(f"{bench.output}/report"),
    ]
    options = dict(frame_size=3, ignore_stale=True)

    bench.run_on_candles(outputs, *make_rising_candles([1, 2]), **options)
    bench.run_on_candles(
        outputs, *make_rising_candles([3, 4]), candle(5, 10), **options
    )
    bench.lose_last_commit()
    service = bench.run_on_candles(outputs, *make_rising_candles([6]), **options)

    assert (service.counts["judged"], service.counts["ignored"]) == (3, 1)
    assert_same_rows(
        table_sink.table.read().select("seq", "candles_seen", "signal"),
        [(1, 1, "WAIT"), (2, 2, "WAIT"), (3, 3, "BUY"), (4, 4, "BUY"), (6, 5, "BUY")],
    )
    assert_same_rows(
        alert_sink.table.read().select("seq", "previous_signal"), [(3, "WAIT")]
    )
    assert_same_rows(
        latest_sink.table.read().select("streak", "since_window"), [(3, at(30))]
    )
    assert (
        spark.read.text(f"{bench.output}/report").where("value LIKE '📥%'").count() == 5
    )


def test_frame_state_survives_batch_with_only_poll_errors(spark, bench):
    console = io.StringIO()
    outputs = [sinks.ConsoleSink(console=console)]
    bench.run_on_candles(outputs, *make_rising_candles([1, 2]), frame_size=3)
    errors = [
        candle_log_row(3, None, poll_error="partition_eof"),
        candle_log_row(4, None, poll_error="timeout"),
    ]
    write_stream_file(bench.inbox, errors, CANDLE_LOG)
    service = bench.run_on_candles(outputs, frame_size=3)
    assert_same_rows(
        service.quarantine.read(), [(4, "transport_error", "timeout", None)]
    )
    bench.run_on_candles(outputs, *make_rising_candles([5]), frame_size=3)
    lines = console.getvalue().splitlines()
    signals = [line.split()[1] for line in lines if "Confidence" in line]
    assert signals == ["WAIT", "WAIT", "BUY"]


def test_console_sink_prints_every_candle_in_order(bench):
    console = io.StringIO()
    bench.run_on_candles(
        [sinks.ConsoleSink(console)], *make_rising_candles(range(100, 0, -1))
    )
    closes = [
        line.split()[6] for line in console.getvalue().splitlines() if line[:1] == "📥"
    ]
    assert closes == [f"C:{close}.0000" for close in range(101, 201)]


def test_consumer_started_at_latest_resumes_from_checkpoint(spark, bench):
    table_sink = sinks.TableSink(spark, bench.output)
    for seqs in ([1, 2], [3], [4]):
        bench.run_on_candles([table_sink], *make_rising_candles(seqs), start="latest")
    assert_same_rows(
        table_sink.table.read().select("seq", "frame_length"), [(3, 1), (4, 2)]
    )


def test_by_window_mode_orders_and_deduplicates_candles(spark, bench):
    table_sink = sinks.TableSink(spark, bench.output)
    for start_seq, window_starts in ((1, [20, 0, 10, 0]), (5, [40, 20, 30])):
        batch_rows = [candle(*entry) for entry in enumerate(window_starts, start_seq)]
        bench.run_on_candles(
            [table_sink], *batch_rows, ignore_stale=True, by_window=True
        )
    processed_df = table_sink.table.read().select("candles_seen", "seq")
    assert_same_rows(processed_df, enumerate([2, 3, 1, 7, 5], 1))


def test_warm_start_loads_history_only_on_first_run(spark, bench):
    table_sink = sinks.TableSink(spark, bench.output)
    for archived_seqs, live_seq in (([1, 2], 3), (range(1, 9), 4), ([], 5)):
        history_df = table(spark, make_rising_candles(archived_seqs), CANDLE_ARCHIVE)
        bench.run_on_candles(
            [table_sink],
            *make_rising_candles([live_seq]),
            history=history_df,
            frame_size=3,
        )
    assert_same_rows(
        table_sink.table.read().select("seq", "from_archive", "signal"),
        [(3, 2, "BUY"), (4, 1, "BUY"), (5, 0, "BUY")],
    )


@pytest.mark.parametrize(
    "name",
    [
        "generate_signals_job",
        "stream_signals_warm_start",
        "stream_signal_board",
        "stream_trade_dedup",
    ],
)
def test_chunking_large_batches_preserves_results(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(series, "SMALL_BATCH", 0)
    assert assert_matches_sql(spark, odd_dir, name) > 0


def test_running_deployment_emits_signals_and_flushes_on_shutdown(
    spark, bench, subscriptions
):
    deployment = Deployment(bench.feed(), subscriptions, bench.output, frame_size=3)
    trades = [trade(seq, 10 * seq + 1.5, 100.0 + seq) for seq in range(6)]
    stop_event = Event()
    with ThreadPoolExecutor(1) as pool:
        serve_future = pool.submit(deployment.serve, stop_event, 0.2)
        try:
            write_stream_file(bench.inbox, trades[:4], FEED_TRADES)
            deadline = time.monotonic() + 120
            while deployment.signals.counts["judged"] < 3:
                assert not serve_future.done() and time.monotonic() < deadline
                time.sleep(0.1)
            write_stream_file(bench.inbox, trades[4:], FEED_TRADES)
        finally:
            stop_event.set()
            serve_future.result()
    signals = deployment.records.table.read().orderBy("window_start").collect()
    assert [row.signal for row in signals] == ["WAIT", "WAIT", "BUY", "BUY", "BUY"]
    assert (
        get_deployment_health(spark, bench.output)
        .groupBy()
        .sum("timed_signals")
        .first()[0]
        == 3
    )
    assert not spark.streams.active


def test_finish_closes_windows_without_restarting_aggregation_query(
    spark, bench, subscriptions
):
    deployment = Deployment(bench.feed(), subscriptions, bench.output)
    candle_service = deployment.candles
    with deployment.running(0.2), patch.object(
        candle_service, "_start", wraps=candle_service._start
    ) as start_spy:
        write_stream_file(
            bench.inbox, [trade(seq, 10 * seq + 1.5) for seq in range(4)], FEED_TRADES
        )
        for stage in deployment.stages:
            stage.finish()
        assert not spark.streams.active
    assert [call.args[0] for call in start_spy.call_args_list] == ["validate"]
    assert (
        candle_service.counts["published"] == deployment.signals.counts["judged"] == 3
    )


def test_health_metrics_reconcile_across_stages(spark, odd_dir):
    metrics = stream_signal_latency(spark, odd_dir).collect()
    stages = ["ingest", "validate", "candles", "signals"]
    assert_same_rows(
        ((row.reading, row.stage) for row in metrics), product([1, 2, 3], stages)
    )
    latest_by_stage = {row.stage: row for row in metrics if row.reading == 3}
    for upstream, downstream in zip(stages, stages[1:]):
        assert (
            latest_by_stage[upstream].rows_out
            == latest_by_stage[downstream].rows_in
            > 0
        )
    assert {(row.backlog, row.backlog_age_s) for row in latest_by_stage.values()} == {
        (0, None)
    }
    signal_metrics = latest_by_stage["signals"]
    assert (
        0
        < signal_metrics.latency_p50_s
        <= signal_metrics.latency_p95_s
        <= signal_metrics.latency_max_s
        < 600
    )


def test_stopped_stage_reports_backlog(spark, bench, subscriptions):
    root = f"{bench.output}/with space"
    deployment = Deployment(bench.feed(), subscriptions, root)

    def publish_trades(seqs, *active_stages):
        write_stream_file(
            bench.inbox, [trade(seq, 10 * seq + 1.5) for seq in seqs], FEED_TRADES
        )
        for stage in active_stages:
            stage.drain()

    start_time = time.time()
    publish_trades(range(5), deployment.ingest, deployment.candles)
    publish_trades(range(5, 1_005), deployment.ingest)
    publish_trades(range(1_005, 1_008))
    health = {
        row.stage: row
        for row in get_deployment_health(spark, root, str(bench.inbox)).collect()
    }
    backlogs = {stage: row.backlog for stage, row in health.items()}
    assert backlogs == {"ingest": 3, "validate": 1_000, "candles": 0, "signals": 4}
    backlog_ages = [
        health[stage].backlog_age_s for stage in ("ingest", "validate", "signals")
    ]
    assert (
        0
        < backlog_ages[0]
        < backlog_ages[1]
        < backlog_ages[2]
        < time.time() - start_time
    )


def test_backlog_falls_back_to_batch_metrics_without_source_files(spark):
    batch_metrics = [
        dict(
            stage="ingest", batch_id=0, seconds=2.0, rows_in=10, counts={"published": 9}
        ),
        dict(
            stage="validate", batch_id=0, seconds=1.0, rows_in=4, counts={"accepted": 3}
        ),
    ]
    unknown_backlogs = dict.fromkeys(["ingest", "validate", "candles"], Backlog())
    status_df = get_stage_status(
        table(spark, batch_metrics, BATCH_METRICS_SCHEMA), unknown_backlogs
    )
    assert_same_rows(
        status_df.select("stage", "rows_per_second", "backlog"),
        [("ingest", 5.0, None), ("validate", 4.0, 5), ("candles", None, 3)],
    )
