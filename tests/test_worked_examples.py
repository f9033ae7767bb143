"""Boundary-condition tests with hand-calculated expected results."""

import pytest

from tests.builders import DAY, START, at, candle, message, table, trade, trade_payload
from tests.comparing import assert_same_rows
from wickline.jobs.tuning import tune_thresholds
from wickline.operators import (
    audits,
    candles,
    evaluation,
    history,
    indicators,
    lateness,
    screens,
)
from wickline.operators.correlation import find_correlated_peers
from wickline.operators.trade_messages import decode_trades
from wickline.schemas import CANDLE_ARCHIVE, CANDLE_VALUES, FEED_TRADES, TRADE_LOG


@pytest.fixture
def feed(spark):
    return lambda *rows: table(spark, rows, FEED_TRADES)


@pytest.fixture
def archive(spark):
    return lambda *rows: table(spark, rows, CANDLE_ARCHIVE)


def series(closes, window_starts=None, **fields):
    """Build candles with the given close prices, in consecutive windows by default."""
    window_starts = window_starts or range(0, 10 * len(closes), 10)
    return [
        candle(n, *values, **fields)
        for n, values in enumerate(zip(window_starts, closes))
    ]


def test_builds_candles_by_arrival_order_and_event_time(feed):
    arrivals = [(5, 10, 1), (0, 12, 2), (9.999, 9, 3), (3, 11, 4), (10, 50, 5)]
    trades_df = feed(
        *(trade(n, *rest, size=size) for n, (*rest, size) in enumerate(arrivals))
    )
    assert_same_rows(
        candles.build_candles(trades_df).select("window_end", *CANDLE_VALUES),
        [
            (at(10), 10.0, 12.0, 9.0, 11.0, 10.0, 4),
            (at(20), 50.0, 50.0, 50.0, 50.0, 5.0, 1),
        ],
    )
    event_time_df = candles.build_event_time_candles(trades_df).where("trade_count = 4")
    assert_same_rows(
        event_time_df, [("AAA", at(0), 12.0, 12.0, 9.0, 9.0, 10.0, 4, True, True)]
    )


def test_daily_summary_computes_vwap_and_change_from_previous_trading_day(feed):
    trades_df = feed(
        trade(1, 0, 10, size=3), trade(2, 9, 20, size=1), trade(3, 3 * DAY, 25, size=0)
    )
    daily_df = candles.compute_daily_summary(trades_df).select(
        "close_price", "vwap", "change_pct"
    )
    assert_same_rows(daily_df, [(20.0, 12.5, None), (25.0, None, 25.0)])


def test_trade_is_late_once_max_event_time_is_one_second_past_window_end(feed):
    trades_df = feed(
        trade(1, 10.999999), trade(2, 9), trade(3, 11), trade(4, 9), trade(5, 10)
    )
    assert_same_rows(
        lateness.late_trades(trades_df), [(4, "AAA", at(9), at(10), at(10), 0)]
    )


def test_fills_gap_of_exactly_five_minutes(archive):
    grid_df = history.fill_gaps(archive(*series([7, 8, 9], [0, 300, 610])))
    filled_df = grid_df.where("filled").select("window_start", *CANDLE_VALUES)
    assert_same_rows(
        filled_df, [(at(10 * n), 7.0, 7.0, 7.0, 7.0, 0.0, 0) for n in range(1, 30)]
    )


def test_rollup_aggregates_candles_within_each_minute(archive):
    candles_df = archive(*series([5, 9, 2, 4, 100], [0, 10, 30, 50, 60]))
    rollup_df = history.roll_up(candles_df, [60]).select(
        "period_start", *CANDLE_VALUES, "candles"
    )
    assert_same_rows(
        rollup_df.where("candles > 1"), [(at(0), 5.0, 9.0, 2.0, 4.0, 40.0, 4, 4)]
    )


def test_detects_each_candle_violation_type(archive):
    candles_df = archive(
        candle(1, 0),
        candle(2, 20, open_price=101.0),
        candle(3, 30, volume=0.0),
        candle(4, 41),
        candle(5, 41),
        candle(6, 0, 99.0),
        candle(7, 10, low_price=None),
    )
    expected = [
        (2, "price_order"),
        (3, "not_positive"),
        (4, "bad_window"),
        (5, "bad_window"),
    ]
    expected += [
        (5, "redelivered"),
        (6, "restated"),
        (6, "out_of_order"),
        (7, "incomplete"),
    ]
    assert_same_rows(
        audits.find_candle_violations(candles_df).select("seq", "fault"), expected
    )


def test_wilder_rsi_seeds_with_simple_averages_then_smooths(archive):
    # Average gain and loss start at 1 and 0.5, and become 2 and 0.25 after a rise of 3.
    rsi_df = indicators.smoothed_rsi(archive(*series([10, 12, 11, 14])), frame_size=3)
    assert_same_rows(rsi_df, [("AAA", at(20), 200 / 3), ("AAA", at(30), 800 / 9)])


def test_emas_are_seeded_with_first_close(archive):
    emas_df = indicators.compute_emas(archive(*series([11, 22], [0, DAY])))
    assert_same_rows(
        emas_df.select("ema_short", "ema_long"), [(11.0, 11.0), (16.5, 13.0)]
    )


def test_close_on_range_boundary_is_not_a_breakout(archive):
    breakouts_df = screens.find_breakouts(
        archive(*series([5, 7, 7, 8, 6])), range_size=2
    ).drop("symbol")
    assert_same_rows(
        breakouts_df, [(at(30), "up", 8.0, 7.0, 7.0), (at(40), "down", 6.0, 8.0, 7.0)]
    )


def test_matches_next_trade_between_1_and_61_seconds_after_window_end(feed):
    next_trade_times = {
        "PROMPT": [30.999999, 31],
        "PATIENT": [91],
        "MISSED": [91.000001],
    }
    rows = [
        trade(n, time, 100 + n, symbol=symbol)
        for symbol, times in next_trade_times.items()
        for n, time in enumerate([1, 11, 21, *times])
    ]
    next_trades_df = evaluation.find_next_trades(feed(*rows), frame_size=3).where(
        "close_price = 102"
    )
    assert_same_rows(
        next_trades_df.select("symbol", "signal", "next_time", "move_pct"),
        [
            ("PROMPT", "BUY", at(31), 200 / 102),
            ("PATIENT", "BUY", at(91), 100 / 102),
            ("MISSED", "BUY", None, None),
        ],
    )


def test_minute_signal_join_includes_minute_ending_at_window_end(archive):
    joined_df = evaluation.join_minute_signals(
        archive(*series(range(100, 119))), frame_size=3
    )
    by_window_start = {row.window_start: row[2:] for row in joined_df.collect()}
    assert by_window_start[at(40)] == ("BUY", None, None, False)
    assert by_window_start[at(160)] == ("BUY", at(60), "WAIT", False)
    assert (
        by_window_start[at(170)]
        == by_window_start[at(180)]
        == ("BUY", at(120), "BUY", True)
    )


def test_frame_is_stale_only_when_gap_exceeds_five_minutes(archive):
    candles_df = archive(*series([100, 101, 102, 103], [0, 10, 310, 611]))
    stale_df = evaluation.find_stale_signals(candles_df, frame_size=3)
    assert_same_rows(stale_df, [("AAA", at(611), "BUY", 0.8, 601.0, 301.0)])


def test_backtest_computes_compound_return_and_drawdown(spark):
    signal_prices = [
        ("SELL", 1),
        ("BUY", 100),
        ("BUY", 90),
        ("SELL", 110),
        ("BUY", 50),
        ("HOLD", 1),
    ]
    signal_prices += [("SELL", 40), ("BUY", 20), ("SELL", 21), ("BUY", 5)]
    signals_df = spark.createDataFrame(
        [
            ("AAA", at(n * DAY / 2), signal, float(price))
            for n, (signal, price) in enumerate(signal_prices)
        ],
        "symbol string, window_start timestamp_ntz, signal string, close_price double",
    )
    round_trips_df = evaluation.match_round_trips(signals_df)
    assert_same_rows(
        round_trips_df.select("return_pct"), [(10.0,), (-20.0,), (5.0,), (None,)]
    )
    assert_same_rows(
        evaluation.backtest(round_trips_df), [("AAA", 3, 2, 1, 5, -7.6, 20.0)]
    )


def test_misparsed_timestamps_cause_distorted_phantom_and_missing_candles(spark):
    timestamps = [
        "02:00:01.500000+00:00",
        "03:00:02.500000+01:00",
        "02:00:15+00:00",
        "02:00:25.500Z",
    ]
    payloads = (
        trade_payload(0, n, timestamp=f"2025-03-09T{ts}")
        for n, ts in enumerate(timestamps, 1)
    )
    log_df = table(spark, [message(*entry) for entry in enumerate(payloads)], TRADE_LOG)
    assert_same_rows(
        audits.find_misparsed_time_candles(decode_trades(log_df)).drop("symbol"),
        [
            (at(0), "distorted", 1, 1.0, 1.0, 2, 2.0, 2.0),
            (at(3_600), "phantom", 1, 2.0, 1.0, 0, None, None),
            (at(10), "missing", 0, None, None, 1, 3.0, 1.0),
        ],
    )


def test_slowest_partition_delays_window_close(spark):
    entries = [(1, 0, 5, "A"), (2, 0, 11, "A"), (3, 1, 10.999, "B")]
    entries += [(7, 1, 21, "B"), (8, 1, 1, "C")]
    rows = [
        message(
            log_time, trade_payload(event_time, symbol=symbol), log_partition=partition
        )
        for log_time, partition, event_time, symbol in entries
    ]
    assert_same_rows(
        lateness.compute_partition_stalls(table(spark, rows, TRADE_LOG)),
        [
            ("A", at(0), at(2), at(7), 5_000_000, 1),
            ("A", at(10), at(7), None, None, 0),
            ("B", at(10), at(7), None, None, 0),
            ("B", at(20), None, None, None, 0),
        ],
    )


def test_threshold_tuning_uses_only_prior_days(archive, tmp_path):
    # A steady rise of 0.18% per frame is both oversold and bullish, so every candidate emits BUY.
    # An equal decline emits SELL only at the lowest momentum threshold, which outweighs oversold RSI.
    falling_closes = [100 - 0.02 * step for step in range(15)]
    window_starts = [*range(0, 120, 10), DAY, DAY + 10, DAY + 20]
    rows = series(falling_closes, window_starts) + series(
        falling_closes[::-1], window_starts, symbol="UP"
    )
    daily_df, best_thresholds_df = tune_thresholds(archive(*rows), str(tmp_path))
    first_day = START.date()
    second_day = at(DAY).date()
    assert_same_rows(
        daily_df,
        [
            ("AAA", first_day, 0.5, 30, 1.2, 2, 0, 0),
            ("AAA", second_day, 0.1, 20, 1.2, 3, 3, 0),
            ("UP", first_day, 0.5, 30, 1.2, 2, 2, 2),
            ("UP", second_day, 0.5, 30, 1.2, 3, 3, 3),
        ],
    )
    assert_same_rows(
        best_thresholds_df,
        [("AAA", second_day, 0.1, 20, 1.2, 5), ("UP", second_day, 0.5, 30, 1.2, 5)],
    )


def test_peers_require_min_overlap_nonzero_variance_and_positive_correlation(archive):
    # Log2 returns are (1, 0, -1) for BASE and (1, -1, 0) for HALF, giving a correlation of 0.5.
    closes_by_symbol = {
        "BASE": [1, 2, 2, 1],
        "TWIN": [5, 20, 20, 5],
        "HALF": [1, 2, 1, 1],
        "MIRROR": [2, 1, 1, 2],
        "STEADY": [1, 3, 9, 27],
        "BRIEF": [1, 2, 2],
    }
    minute_starts = range(0, 240, 60)
    rows = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in series(closes, minute_starts, symbol=symbol)
    ]
    assert_same_rows(
        find_correlated_peers(archive(*rows), peers=1, min_shared=3),
        [
            ("BASE", 1, "TWIN", 3, 1.0),
            ("TWIN", 1, "BASE", 3, 1.0),
            ("HALF", 1, "BASE", 3, 0.5),
        ],
    )
