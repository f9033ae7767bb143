"""Tests that batch jobs are idempotent and recover from interruptions."""

from datetime import timedelta

import pytest

from tests.builders import DAY, START, at, candle, message, table, trade, trade_payload
from tests.comparing import assert_same_rows
from wickline import schemas
from wickline.jobs import backfill
from wickline.jobs.backfill import backfill_trade_log
from wickline.jobs.candle_store import CandleStore, DailyLoader
from wickline.jobs.signal_store import SignalStore, get_surrounding_candles
from wickline.jobs.validation import validate_trade_log
from wickline.operators.outliers import find_outlier_trades
from wickline.plans.inputs import load_candles
from wickline.plans.signals import signals_backfill
from wickline.sources import stores
from wickline.sources.files import HadoopPath, materialize, scratch_folder

DAYS = [START.date() + timedelta(days=day) for day in range(3)]


def list_parquet_files(directory):
    return {path.name for path in directory.rglob("*.parquet")}


@pytest.fixture
def fail_while_publishing(monkeypatch):
    """Simulate a worst-case failure: the next overwrite empties its partitions, then raises."""

    def inject_failure():
        def truncate_and_fail(df, path, overwrite, **partitions):
            monkeypatch.undo()
            for partition_path in stores.get_partition_paths(
                path, "date", df.selectExpr(partitions["date"])
            ):
                df.limit(0).write.mode("overwrite").parquet(partition_path)
            raise OSError("interrupted")

        monkeypatch.setattr(stores, "write_partitioned", truncate_and_fail)

    return inject_failure


def test_validation_accepts_or_rejects_every_message(spark, tmp_path):
    # The invalid payloads are synthetic.
    payloads = [trade_payload(0.5), trade_payload(1.5, size="x"), None, "{", "{}"]
    payloads += [trade_payload(0.5, price="1"), trade_payload(0, timestamp="soon")]
    log = table(
        spark, [message(*entry) for entry in enumerate(payloads)], schemas.TRADE_LOG
    )
    validated = validate_trade_log(log, str(tmp_path))
    reasons = ["no_payload", "malformed", "no_symbol", "bad_price", "bad_time"]
    assert validated.counts == {"accepted": 2, **dict.fromkeys(reasons, 1)}
    assert_same_rows(
        validated.rejected.select("reason", "msg_value"), zip(reasons, payloads[2:])
    )
    accepted = validated.accepted.select("trade_time", "size")
    assert_same_rows(accepted, [(at(0.5), 1.0), (at(1.5), None)])


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    def make_log(price):
        seconds = [day * DAY + 10 * step for day in range(3) for step in range(2)]
        rows = [
            message(i, trade_payload(second, price + i))
            for i, second in enumerate(seconds)
        ]
        return table(spark, rows, schemas.TRADE_LOG)

    backfill_trade_log(make_log(100), str(tmp_path), frame_size=3)
    tables = backfill_trade_log(make_log(200), str(tmp_path), 10, 3, DAYS[1], DAYS[1])
    closes = [row.close_price for row in sorted(tables.candles.read().collect())]
    assert closes == [100, 101, 202, 203, 104, 105]
    signals = [row.signal for row in sorted(tables.signals.read().collect())]
    assert signals == ["WAIT", "WAIT", "BUY", "BUY", "BUY", "BUY"]


def make_daily_log(spark, days):
    """Build a log with one trade and one synthetic malformed message per day."""
    entries = [
        (day, payload) for day in days for payload in (trade_payload(day * DAY), "{")
    ]
    rows = [
        message(i, payload, log_time=at(day * DAY))
        for i, (day, payload) in enumerate(entries)
    ]
    return table(spark, rows, schemas.TRADE_LOG)


@pytest.mark.parametrize(
    ("retained", "dates", "left"),
    [
        ([2], DAYS[1:], [0, 2, 3, 4]),
        ([1, 3], [], [0, 1, 3, 4]),
        ([], [], [0, 1, 2, 3, 4]),
    ],
)
def test_rerun_clears_only_partitions_in_its_date_range(
    spark, tmp_path, retained, dates, left
):
    backfill_trade_log(make_daily_log(spark, range(5)), str(tmp_path))
    tables = backfill_trade_log(
        make_daily_log(spark, retained), str(tmp_path), 10, 10, *dates
    )
    expected = [(at(day * DAY),) for day in left]
    assert_same_rows(tables.candles.read().select("window_start"), expected)
    assert_same_rows(tables.signals.read().select("window_start"), expected)
    assert_same_rows(tables.rejected.read().select("log_time"), expected)


def test_single_day_backfill_processes_only_required_rows(spark, tmp_path, monkeypatch):
    row_counts = {}

    def spy_on(name, func):
        def counting_wrapper(df, *args):
            row_counts[name] = df.count()
            return func(df, *args)

        monkeypatch.setattr(backfill, name, counting_wrapper)

    spy_on("write_table", backfill.write_table)
    spy_on("signal_history", backfill.signal_history)
    backfill_trade_log(
        make_daily_log(spark, range(-20, 20)), str(tmp_path), 10, 3, DAYS[0], DAYS[0]
    )
    assert row_counts == {"write_table": 2, "signal_history": 3}


def test_backfill_leaves_no_stale_signal_on_a_date_without_volume(spark, tmp_path):
    for size in (1.0, None):
        log = table(spark, [message(0, trade_payload(0, size=size))], schemas.TRADE_LOG)
        tables = backfill_trade_log(log, str(tmp_path))
    assert_same_rows(tables.signals.read(), [("AAA", at(0), None, None)])


def test_upsert_recovers_from_interruption_and_skips_unchanged_partitions(
    spark, tmp_path, fail_while_publishing
):
    store = CandleStore(spark, str(tmp_path))
    existing = [candle(1, 0), candle(2, DAY), candle(3, DAY + 10)]
    store.rebuild(table(spark, existing, schemas.CANDLE_ARCHIVE))
    original_files = list_parquet_files(tmp_path / f"date={DAYS[0]}")
    incoming = [
        candle(4, 0),
        candle(5, DAY, 5.0),
        candle(6, DAY, 6.0),
        candle(7, 2 * DAY, 7.0),
    ]
    updates = table(spark, incoming, schemas.CANDLE_ARCHIVE)

    fail_while_publishing()
    with pytest.raises(OSError, match="interrupted"):
        store.upsert(updates)
    outcomes = store.upsert(updates)

    assert [row.close_price for row in sorted(store.table.read().collect())] == [
        100,
        6,
        100,
        7,
    ]
    assert {row.outcome for row in outcomes.collect()} == {"unchanged"}
    assert list_parquet_files(tmp_path / f"date={DAYS[0]}") == original_files


def test_daily_load_is_idempotent_when_repeated_or_interrupted(
    spark, tmp_path, fail_while_publishing
):
    rows = [
        trade(5, 0, 5.0),
        trade(2, 1, 2.0, received_at=at(DAY)),
        trade(9, 2 * DAY, 9.0),
    ]
    feed = table(spark, rows, schemas.FEED_TRADES)
    loader = DailyLoader(spark, str(tmp_path))
    assert loader.catch_up(feed, last_day=DAYS[0]) == DAYS[:1]
    loader.load(feed, DAYS[0])

    fail_while_publishing()
    with pytest.raises(OSError, match="interrupted"):
        loader.catch_up(feed)
    assert DailyLoader(spark, str(tmp_path)).catch_up(feed) == DAYS[1:]
    assert loader.catch_up(feed) == []

    columns = ("open_price", "close_price", "trade_count", "loads", "last_load")
    assert_same_rows(
        loader.table.read().select(*columns),
        [(2.0, 5.0, 2, 2, DAYS[1]), (9.0, 9.0, 1, 1, DAYS[2])],
    )


def test_repair_matches_full_backfill_and_is_idempotent(spark, odd_dir, tmp_path):
    candles = load_candles(spark, odd_dir)
    store = SignalStore(spark, str(tmp_path))
    store.rebuild(candles)
    store.rebuild(candles.where("volume != 12"))
    assert store.repair(candles).where("old_signal IS NOT NULL").count() > 0
    assert_same_rows(store.table.read(), signals_backfill(spark, odd_dir))
    assert store.repair(candles).isEmpty()


def test_incremental_repair_reads_lookback_from_earlier_dates(spark, odd_dir, tmp_path):
    candles = load_candles(spark, odd_dir)
    since = DAYS[0] + timedelta(days=20)
    store = SignalStore(spark, str(tmp_path))
    store.rebuild(
        candles.where(f"volume != 12 OR to_date(window_start) < DATE '{since}'")
    )
    store.repair(
        candles, candles.where(f"volume = 12 AND window_start >= DATE '{since}'")
    )
    assert_same_rows(store.table.read(), signals_backfill(spark, odd_dir))


def test_late_candle_before_midnight_affects_next_nine_of_same_symbol_only(
    spark, tmp_path
):
    midnight = DAY - 2 * 3_600
    starts = [
        midnight + day * DAY + 10 * step for day in range(-3, 5) for step in range(12)
    ]
    rows = [
        candle(0, start, symbol=symbol)
        for start in starts
        for symbol in ("AAA", "OTHER")
    ]
    late_candle = table(spark, [candle(0, midnight - 10, 50.0)], schemas.CANDLE_ARCHIVE)
    candles = table(spark, rows, schemas.CANDLE_ARCHIVE).union(late_candle)
    store = SignalStore(spark, str(tmp_path))
    # Store an incorrect signal for every candle so each recomputed row appears as a change.
    store.table.replace(
        candles.selectExpr("symbol", "window_start", "'' signal", "0D confidence")
    )

    expected = [("AAA", at(midnight + 10 * step)) for step in range(-1, 9)]
    assert_same_rows(
        store.repair(candles, late_candle).select("symbol", "window_start"), expected
    )
    assert get_surrounding_candles(candles, late_candle, 10).count() == 3 * 12 + 1


def test_rebuild_rejects_directory_with_unrelated_files(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        SignalStore(spark, str(tmp_path)).rebuild(load_candles(spark, odd_dir))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_folder_deletes_only_its_own_data_on_failure(spark):
    unrelated_df = materialize(spark.range(3), "neighbour")
    with pytest.raises(OSError, match="interrupted"), scratch_folder(
        spark, "scratch"
    ) as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        raise OSError("interrupted")
    assert not HadoopPath(spark, folder).exists() and unrelated_df.count() == 3


def test_upsert_replaces_entire_row_when_values_are_unchanged(spark, tmp_path):
    store = CandleStore(spark, str(tmp_path))
    store.rebuild(table(spark, [candle(1, 0, window_end=None)], schemas.CANDLE_ARCHIVE))
    outcomes = store.upsert(table(spark, [candle(2, 0)], schemas.CANDLE_ARCHIVE))
    assert_same_rows(outcomes, [("AAA", at(0), "unchanged")])
    assert store.table.read().first().window_end == at(10)


def test_clipping_iterates_until_no_outliers_remain(spark):
    prices = [100.0] * 40 + [10.0**power for power in range(3, 9)]
    feed = table(
        spark,
        [trade(i, i, price) for i, price in enumerate(prices)],
        schemas.FEED_TRADES,
    )
    expected = [(10.0**power, 9 - power) for power in range(3, 9)]
    assert_same_rows(find_outlier_trades(feed).select("price", "removed_in"), expected)
