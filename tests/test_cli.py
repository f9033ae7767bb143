"""Test CLI commands end to end, from argument parsing to output tables."""

import pytest

from tests.builders import write_stream_file, trade
from tests.comparing import assert_same_rows, run_sql
from wickline.cli import main
from wickline.plans import feed_sql, history_sql, signals_sql, streams_sql
from wickline.plans.catalog import QUERIES
from wickline.schemas import FEED_TRADES


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` and ``{out}`` to the input and output directories."""
    return lambda line: main(
        [arg.format(data=odd_dir, out=tmp_path) for arg in line.split()]
    )


def assert_table_matches_sql(spark, path, data_dir, statement):
    """Assert that the table matches the SQL result on their shared columns."""
    actual_df = spark.read.parquet(str(path))
    columns = [
        name for name in run_sql(data_dir, statement)[0] if name in actual_df.columns
    ]
    _, expected = run_sql(data_dir, f"SELECT {', '.join(columns)} FROM ({statement})")
    assert_same_rows(actual_df.select(*columns), expected)


FEED_ARGS = "--feed {data}/feed_trades.parquet --output {out}"
CANDLE_LOG_ARGS = "--candle-log {data}/candle_log.parquet --output {out}"


@pytest.mark.parametrize(
    ("line", "folder", "statement"),
    [
        (
            f"strict-candles {FEED_ARGS} --drain",
            "candles",
            streams_sql.STREAM_LATE_DROP,
        ),
        (
            f"chart-candles {FEED_ARGS} --drain",
            "candles",
            streams_sql.STREAM_LIVE_CANDLES,
        ),
        (f"dedup {FEED_ARGS} --drain", "trades", streams_sql.STREAM_TRADE_DEDUP),
        (f"silences {FEED_ARGS} --drain", "silences", streams_sql.STREAM_IDLE_SYMBOLS),
        (
            f"poll-metrics {CANDLE_LOG_ARGS} --drain",
            "figures",
            streams_sql.STREAM_POLL_METRICS,
        ),
        (f"load {FEED_ARGS}", "", feed_sql.CANDLE_INCREMENTAL_LOAD),
        (
            "backfill --trade-log {data}/trade_log.parquet --output {out}",
            "signals",
            signals_sql.TRADE_LOG_BACKFILL_JOB,
        ),
        (
            "tune --archive {data}/candle_archive.parquet --output {out}",
            "daily",
            signals_sql.THRESHOLD_TUNING_JOB,
        ),
        (
            "query --name candles_10s --data {data} --save {out}/new",
            "new",
            feed_sql.CANDLES_10S,
        ),
    ],
    ids=lambda value: (value.split() or [""])[0],
)
def test_command_writes_expected_table(
    spark, run, odd_dir, tmp_path, line, folder, statement
):
    run(line)
    assert_table_matches_sql(spark, tmp_path / folder, odd_dir, statement)


def test_running_stages_separately_matches_full_pipeline(spark, run, odd_dir, tmp_path):
    run(
        """ingest --feed {data}/feed_trades.parquet --subscriptions {data}/subscriptions.parquet
           --trade-log {out}/trades --output {out}/ingest --drain"""
    )
    run(
        "candles --trade-log {out}/trades --candle-log {out}/candles --output {out}/fold --drain"
    )
    run(
        "signals --candle-log {out}/candles --start earliest --output {out}/judge --drain"
    )
    assert_table_matches_sql(
        spark, tmp_path / "judge/signals", odd_dir, streams_sql.FEED_TO_SIGNALS_JOB
    )


def test_pipeline_subscribes_to_built_in_symbols_by_default(run, tmp_path, capsys):
    rows = [
        trade(1, 0.5, symbol="BTC/USD"),
        trade(2, 0.5),
        trade(3, 11.5, symbol="ETH/USD"),
    ]
    write_stream_file(tmp_path / "feed", rows, FEED_TRADES)
    run("run --feed {out}/feed --mode crypto --output {out}/live --console --drain")
    assert [line[:9] for line in capsys.readouterr().out.split("\n\n")] == [
        "📥 BTC/USD",
        "",
    ]
    run("health --output {out}/live")
    assert "|validate" in capsys.readouterr().out


def test_signals_command_writes_alerts_board_and_model_scores(
    spark, run, odd_dir, tmp_path
):
    run("train --archive {data}/candle_archive.parquet --output {out}")
    options = "--start earliest --ignore-stale --alerts --board --model {out}/model.json --drain"
    run(f"signals {CANDLE_LOG_ARGS} {options}")
    assert_table_matches_sql(
        spark, tmp_path / "alerts", odd_dir, streams_sql.STREAM_SIGNAL_ALERTS
    )
    assert_table_matches_sql(
        spark, tmp_path / "board", odd_dir, streams_sql.STREAM_SIGNAL_BOARD
    )
    full_frames_sql = (
        f"FROM ({streams_sql.STREAM_SIGNALS_RESTART}) WHERE candles_seen >= 10"
    )
    assert_table_matches_sql(spark, tmp_path / "scores", odd_dir, full_frames_sql)


def test_upsert_keeps_candles_and_signals_in_sync(spark, run, odd_dir, tmp_path):
    run("store --archive {data}/candle_archive.parquet --output {out}")
    run(f"upsert {CANDLE_LOG_ARGS}")
    for folder in ("candles", "signals"):
        assert_table_matches_sql(
            spark, tmp_path / folder, odd_dir, history_sql.CANDLE_STORE_UPSERT
        )


def test_backfill_quarantine_can_be_replayed(spark, run, tmp_path):
    run("backfill --trade-log {data}/trade_log.parquet --output {out}")
    run("mend --quarantine {out}/rejected --output {out}/mended")
    rejected_count, remaining_count, replayed_count = (
        spark.read.parquet(str(tmp_path / folder)).count()
        for folder in ("rejected", "mended/kept", "mended/retry_log")
    )
    assert rejected_count == remaining_count + replayed_count and replayed_count > 0


def test_list_prints_all_query_names(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize("option", ["--mode bonds", "--frame-size 2", "--width 0"])
def test_invalid_arguments_exit_without_writing_output(run, tmp_path, option):
    with pytest.raises(SystemExit):
        run(f"run {FEED_ARGS} {option}")
    assert not list(tmp_path.iterdir())
