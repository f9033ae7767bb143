"""Test ingestion delivery reports and quarantine replay."""

import json
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import at, write_stream_file, message, table, trade, trade_payload
from tests.comparing import assert_same_rows
from wickline.jobs.quarantine import read_quarantine, replay_quarantine
from wickline.jobs.validation import validate_trade_log
from wickline.operators.audits import classify_deliveries
from wickline.operators.trade_messages import (
    validate_trades,
    compare_time_parsers,
    decode_trades,
)
from wickline.plans.streams import ingest_delivery_job, ingest_trades_job
from wickline.schemas import FEED_TRADES, SUBSCRIPTIONS, TRADE_LOG
from wickline.sources.logs import TRADES, FileLog
from wickline.sources.tables import stream_files
from wickline.streaming.ingest import IngestService, ReportingIngestService


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a helper that writes feed rows and processes them with a new service of the given type."""

    def run(service_type, rows, **options):
        write_stream_file(tmp_path / "feed", rows, FEED_TRADES)
        service = service_type(
            stream_files(spark, str(tmp_path / "feed"), FEED_TRADES),
            table(spark, [dict(symbol="AAA", feed_mode="stock")], SUBSCRIPTIONS),
            FileLog(spark, str(tmp_path / "log"), TRADES),
            str(tmp_path / "state"),
            **options,
        )
        service.drain()
        return service

    return run


def test_every_published_trade_is_reported_as_delivered(spark, odd_dir):
    reported_df = ingest_delivery_job(spark, odd_dir).select(
        "seq", "msg_key", "finding"
    )
    published_df = ingest_trades_job(spark, odd_dir).selectExpr(
        "seq", "msg_key", "'delivered'"
    )
    assert_same_rows(reported_df, published_df)


def test_reports_distinguish_failed_lost_and_delivered_messages(ingest, tmp_path):
    options = dict(reports_path=str(tmp_path / "reports"), max_message_bytes=500)
    ingest(
        ReportingIngestService,
        [trade(1, 0), trade(2, 1, exchange="x" * 500)],
        **options,
    )
    # Simulate a crash after the first batches wrote their output but before they committed.
    for commit in tmp_path.glob("state/*/commits/*"):
        commit.unlink()
    service = ingest(ReportingIngestService, [trade(3, 2), trade(4, 3)], **options)
    for file in (tmp_path / "log").glob("*.parquet"):
        pq.write_table(pq.read_table(file).filter(pc.field("log_offset") != 3), file)
        file.with_name(f".{file.name}.crc").unlink()

    hourly_df, findings_df = service.account(str(tmp_path / "account"))
    assert hourly_df.groupBy().sum("delivered", "failed").first() == (3, 1)
    assert_same_rows(
        classify_deliveries(service.reports(), findings_df).drop(
            "msg_key", "topic", "log_partition"
        ),
        [
            (1, 1, None, "delivered"),
            (2, None, "message too large", "failed"),
            (3, 3, None, "lost"),
            (4, 4, None, "delivered"),
        ],
    )


def test_echo_uses_shortest_float_representation(spark, ingest, tmp_path):
    prices_and_sizes = [
        (41.07, 25e6),
        (3.25e-5, 1e16),
        (-0.0, 0.0001),
        (2e23, -4e-5),
        (None, 1.0),
    ]
    rows = [
        trade(seq, 0, price, size=size)
        for seq, (price, size) in enumerate(prices_and_sizes)
    ]
    ingest(IngestService, rows, echo_path=str(tmp_path / "echo"))
    assert {line for (line,) in spark.read.text(str(tmp_path / "echo")).collect()} == {
        "Trade: AAA $41.07 x 25000000.0",
        "Trade: AAA $3.25e-05 x 1e+16",
        "Trade: AAA $-0.0 x 0.0001",
        "Trade: AAA $2e+23 x -4e-05",
    }


def test_repaired_messages_are_accepted_and_published_once(spark, tmp_path):
    # These invalid payloads are synthetic.
    payloads = [
        trade_payload(0.5, symbol=None),
        trade_payload(1.5, price="1.5e1", size="2"),
        trade_payload(0, timestamp="2025-03-09T03:00:02+01:00"),
        trade_payload(0.5, price=" 15"),
        "{",
        trade_payload(0, timestamp=1_000_000_000_123),
    ]

    def validate_and_replay(count):
        log_df = table(
            spark, [message(*entry) for entry in enumerate(payloads[:count])], TRADE_LOG
        )
        validate_trade_log(log_df, str(tmp_path / "checked"))
        return replay_quarantine(
            read_quarantine(spark, str(tmp_path / "checked")), str(tmp_path)
        )

    validate_and_replay(4)
    time_from_epoch_ms = datetime(2001, 9, 9, 1, 46, 40, 123_000)
    assert_same_rows(
        validate_and_replay(6).drop("log_partition", "exchange"),
        [
            (0, "no_symbol", "replayed", "AAA", 100.0, 1.0, at(0.5)),
            (1, "bad_price", "replayed", "AAA", 15.0, 2.0, at(1.5)),
            (2, "bad_time", "replayed", "AAA", 100.0, 1.0, at(2)),
            (3, "bad_price", "kept", None, None, None, None),
            (4, "malformed", "kept", None, None, None, None),
            (5, "bad_time", "replayed", "AAA", 100.0, 1.0, time_from_epoch_ms),
        ],
    )
    retries_df = FileLog(spark, str(tmp_path / "retry_log"), TRADES).read()
    expected_statuses = [(offset, "accepted") for offset in range(4)]
    assert_same_rows(
        validate_trades(retries_df).select("log_offset", "status"), expected_statuses
    )
    assert (
        compare_time_parsers(decode_trades(retries_df))
        .where("verdict = 'same'")
        .count()
        == 4
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "kept")).select("msg_value")
    assert_same_rows(quarantined_df, [(payloads[3],), (payloads[4],)])
    counts = json.loads((tmp_path / "counts.json").read_text())
    assert {"reason": "bad_time", "outcome": "replayed", "count": 2} in counts
