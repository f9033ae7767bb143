"""Evaluation of signal accuracy and stability against subsequent market data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import expr, lag, lead

from wickline.functions import (
    with_expressions,
    filter_without_pushdown,
    aliased_columns,
)
from wickline.functions.numbers import packed_sort_key, percent_change
from wickline.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
    seconds,
    to_micros,
)
from wickline.operators.candles import build_candles
from wickline.operators.history import deduplicate_keep_first, roll_up
from wickline.operators.indicators import (
    TREND_INPUTS,
    with_trend_indicators,
    with_frame,
)
from wickline.operators.series import (
    CANDLE_SERIES,
    SeriesSpec,
    build_arrival_series,
    with_preceding_aggregates,
    apply_sliding_window,
)
from wickline.operators.signals import (
    IS_ACTION,
    RULE_NAMES,
    RULES,
    signal_history,
    with_decision,
    with_scores,
    with_signal,
)
from wickline.schemas import CANDLE_KEY, OHLCV, SIGNAL_COLUMNS
from wickline.settings import CANDLE_SECONDS, FRAME_SIZE, WATERMARK_SECONDS

_TRADE_COLUMNS = ("trade_time", "seq", "price")


def _build_signals_with_leads(
    candles: DataFrame, frame_size: int, **lead_specs: tuple[str, int]
) -> DataFrame:
    """Build the signal history with a lead column for each ``name=(column, offset)``."""

    def compute_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        leads = {name: lead(*spec).over(window) for name, spec in lead_specs.items()}
        return with_signal(df, window, frame_size).withColumns(leads)

    max_offset = max(offset for _, offset in lead_specs.values())
    return apply_sliding_window(
        candles, CANDLE_SERIES, compute_signals, before=frame_size - 1, after=max_offset
    )


def transitions(candles: DataFrame, frame_size: int = FRAME_SIZE) -> DataFrame:
    """Compute each symbol's signal transition counts and shares, including self-transitions."""
    counts = (
        _build_signals_with_leads(candles, frame_size, to_signal=("signal", 1))
        .where("to_signal IS NOT NULL")
        .groupBy("symbol", *aliased_columns(from_signal="signal"), "to_signal")
        .agg(*aliased_columns(transitions="count(*)"))
    )
    outgoing_total = "sum(transitions) OVER (PARTITION BY symbol, from_signal)"
    return with_expressions(counts, transition_share=f"transitions / {outgoing_total}")


def compute_forward_returns(
    candles: DataFrame,
    horizons: Sequence[int] = (1, 6, 30),
    frame_size: int = FRAME_SIZE,
) -> DataFrame:
    """Summarize forward returns by signal, confidence and horizon (measured in candles)."""
    lead_specs = {
        f"close_{horizon:d}": ("close_price", horizon) for horizon in horizons
    }
    stack_args = ", ".join(
        f"{horizon}, {name}" for name, (_, horizon) in lead_specs.items()
    )
    pairs = (
        _build_signals_with_leads(candles, frame_size, **lead_specs)
        .where("warm AND close_price > 0")
        .selectExpr("*", "int(rint(100 * confidence)) AS confidence_pct")
        .selectExpr(
            "*", f"stack({len(lead_specs)}, {stack_args}) AS (horizon, later_close)"
        )
        .where("later_close > 0")
    )
    return pairs.groupBy("signal", "confidence_pct", "horizon").agg(
        *aliased_columns(
            pairs="count(*)",
            rises="count_if(later_close > close_price)",
            falls="count_if(later_close < close_price)",
            mean_return=f"avg({percent_change('close_price', 'later_close')})",
        )
    )


def compute_hit_rates(candles: DataFrame, frame_size: int = FRAME_SIZE) -> DataFrame:
    """Compute how often the next close moved in the predicted direction, per symbol and rule."""
    stack_args = ", ".join(f"'{rule.name}', {rule.side}, {rule.name}" for rule in RULES)
    outcomes = (
        _build_signals_with_leads(candles, frame_size, next_close=("close_price", 1))
        .where("warm AND next_close IS NOT NULL")
        .groupBy(
            "symbol",
            *RULE_NAMES,
            *aliased_columns(move="sign(next_close - close_price)"),
        )
        .agg(*aliased_columns(candles="count(*)"))
    )
    counts = (
        outcomes.selectExpr(
            "*", f"stack({len(RULES)}, {stack_args}) AS (rule_name, side, holds)"
        )
        .where("holds")
        .groupBy("symbol", "rule_name")
        .agg(
            *aliased_columns(
                fired="sum(candles)",
                hits="sum(IF(move = side, candles, 0))",
                misses="sum(IF(move = -side, candles, 0))",
            )
        )
    )
    return with_expressions(counts, hit_rate="try_divide(hits, hits + misses)")


def compare_frame_sizes(
    candles: DataFrame, frame_sizes: Sequence[int] = (5, 10, 20, 50)
) -> DataFrame:
    """Count signals and next-candle price moves per symbol and frame size, using a single sort."""
    signal_columns = {size: f"signal_{size:d}" for size in frame_sizes}

    def compute_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumn("next_close", lead("close_price").over(window))
        signals = with_frame(df, window, max(frame_sizes), *TREND_INPUTS)
        for size, name in signal_columns.items():
            signals = with_decision(with_scores(with_trend_indicators(signals, size)))
            signals = signals.withColumnRenamed("signal", name)
        return signals.select(*df.columns, *signal_columns.values())

    stack_args = ", ".join(f"{size}, {name}" for size, name in signal_columns.items())
    return (
        apply_sliding_window(
            candles,
            CANDLE_SERIES,
            compute_signals,
            before=max(frame_sizes) - 1,
            after=1,
        )
        .selectExpr(
            "*", f"stack({len(signal_columns)}, {stack_args}) AS (window_size, signal)"
        )
        .groupBy("window_size", "symbol", "signal")
        .agg(
            *aliased_columns(
                candles="count(*)",
                next_rises="count_if(next_close > close_price)",
                next_falls="count_if(next_close < close_price)",
            )
        )
    )


def match_round_trips(signals: DataFrame) -> DataFrame:
    """Match each BUY that opens a position with the SELL that closes it, if there is one yet."""
    # The rows after one SELL, up to and including the next, contain at most one round trip.
    sessionized = with_preceding_aggregates(
        signals,
        CANDLE_SERIES,
        place=("sum", "1"),
        last_sell=("max", "IF(signal = 'SELL', window_start, NULL)"),
    )
    buy_filter = "FILTER (WHERE signal = 'BUY')"
    sell_filter = "FILTER (WHERE signal = 'SELL')"
    aggregates = aliased_columns(
        entry_window=f"min(window_start) {buy_filter}",
        entry_price=f"min_by(close_price, window_start) {buy_filter}",
        exit_window=f"min(window_start) {sell_filter}",
        exit_price=f"min(close_price) {sell_filter}",
        candles_held=f"min(place) {sell_filter} - min(place) {buy_filter}",
    )
    round_trips = (
        sessionized.where(IS_ACTION).groupBy("symbol", "last_sell").agg(*aggregates)
    )
    positions = round_trips.where("entry_window IS NOT NULL").drop("last_sell")
    return with_expressions(
        positions, return_pct=percent_change("entry_price", "exit_price")
    )


def backtest(round_trips: DataFrame) -> DataFrame:
    """Summarize each symbol's closed round trips, assuming full reinvestment and no fees.

    Maximum drawdown is the largest peak-to-trough decline, measured at the end of each round trip.
    Round trips with a non-positive price have no return to compound and are excluded.
    """
    series = SeriesSpec(
        ("symbol",), ("entry_window",), "entry_date", "to_date(entry_window)"
    )
    valid_trips = round_trips.where("entry_price > 0 AND exit_price > 0")
    valid_trips = with_expressions(
        valid_trips, growth="ln(exit_price) - ln(entry_price)"
    )
    equity_curve = with_expressions(
        with_preceding_aggregates(valid_trips, series, stake=("sum", "growth")),
        equity="stake + growth",
    )
    metrics = aliased_columns(
        trips="count(*)",
        wins="count_if(exit_price > entry_price)",
        losses="count_if(exit_price < entry_price)",
        candles_held="sum(candles_held)",
        total_return_pct="100 * expm1(sum(growth))",
        max_drawdown_pct="100 * (1 - exp(min(equity - greatest(peak, equity, 0))))",
    )
    return (
        with_preceding_aggregates(equity_curve, series, peak=("max", "equity"))
        .groupBy("symbol")
        .agg(*metrics)
    )


def find_stale_signals(
    candles: DataFrame, max_gap_seconds: int = 5 * MINUTE, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Find BUY and SELL signals whose frame spans a gap longer than ``max_gap_seconds``.

    Frames are row-based, so the rules mistake an overnight gap or trading halt for a recent move.
    """

    def compute_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumn("previous_start", lag("window_start").over(window))
        gap_us = micros_between("previous_start", "window_start")
        gap_window = window.rowsBetween(2 - frame_size, 0)
        durations = {
            "frame_seconds": expr(f"sum({gap_us})").over(gap_window)
            / MICROS_PER_SECOND,
            "pause_seconds": expr(f"max({gap_us})").over(gap_window)
            / MICROS_PER_SECOND,
        }
        return with_signal(df.withColumns(durations), window, frame_size)

    signals = apply_sliding_window(
        candles, CANDLE_SERIES, compute_signals, before=frame_size - 1
    )
    actions = filter_without_pushdown(
        signals.where(f"pause_seconds > {max_gap_seconds:d}"), IS_ACTION
    )
    return actions.select(*SIGNAL_COLUMNS, "frame_seconds", "pause_seconds")


def join_minute_signals(candles: DataFrame, frame_size: int = FRAME_SIZE) -> DataFrame:
    """Join each BUY or SELL to the signal of the symbol's latest completed one-minute candle.

    That candle is either the one containing the signal or the preceding one, so this as-of join
    reduces to an equi-join on the signal's minute.
    """

    def compute_signals(df: DataFrame, window: WindowSpec) -> DataFrame:
        signals = with_signal(df, window, frame_size)
        signals = with_expressions(
            signals, own="struct(window_start AS minute_start, signal AS minute_signal)"
        )
        return signals.withColumn("previous", lag("own").over(window))

    minute_candles = roll_up(candles, [MINUTE]).withColumnRenamed(
        "period_start", "window_start"
    )
    minute_signals = apply_sliding_window(
        minute_candles, CANDLE_SERIES, compute_signals, before=frame_size
    ).selectExpr("symbol", "window_start AS minute", "own", "previous")
    actions = filter_without_pushdown(
        signal_history(candles, frame_size), IS_ACTION
    ).select(
        *CANDLE_KEY, "signal", period_start("window_start", MINUTE).alias("minute")
    )
    is_minute_complete = (
        f"minute + {seconds(MINUTE)} <= window_start + {seconds(CANDLE_SECONDS)}"
    )
    joined = actions.join(minute_signals, ["symbol", "minute"])
    joined = with_expressions(joined, known=f"IF({is_minute_complete}, own, previous)")
    return joined.selectExpr(
        *CANDLE_KEY, "signal", "known.*", "signal <=> known.minute_signal AS confirmed"
    )


def find_next_trades(
    trades: DataFrame, max_wait_seconds: int = MINUTE, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Find the first trade within ``max_wait_seconds`` after each BUY or SELL is emitted.

    A signal is emitted one watermark delay after its window ends, which falls within the next
    window. Each candle records its first trade and its first trade after that delay, so looking
    two candles ahead is enough and avoids joining trades to signals.
    """
    delay = seconds(WATERMARK_SECONDS)

    def build_first_trade_expr(condition: str) -> str:
        fields = (
            f"min_by({name}, turn) FILTER (WHERE {condition}) AS {name}"
            for name in _TRADE_COLUMNS
        )
        return f"IF(any({condition}), struct({', '.join(fields)}), NULL)"

    candles = build_candles(
        with_expressions(
            trades, turn=packed_sort_key(to_micros("trade_time"), "seq", minor_bits=64)
        ),
        first_trade=build_first_trade_expr("true"),
        delayed_trade=build_first_trade_expr(f"trade_time >= window_start + {delay}"),
    )
    signals = _build_signals_with_leads(
        candles,
        frame_size,
        next_first=("first_trade", 1),
        next_delayed=("delayed_trade", 1),
        second_first=("first_trade", 2),
    )
    with_next_trade = with_expressions(
        filter_without_pushdown(signals, IS_ACTION),
        trade=f"""IF(next_first.trade_time >= window_end + {delay},
                     next_first, coalesce(next_delayed, second_first))""",
    )
    is_within_deadline = (
        f"trade.trade_time <= window_end + {delay} + {seconds(max_wait_seconds)}"
    )
    return with_expressions(
        with_next_trade, trade=f"IF({is_within_deadline}, trade, NULL)"
    ).select(
        *CANDLE_KEY,
        "signal",
        "close_price",
        *aliased_columns(
            next_seq="trade.seq",
            next_time="trade.trade_time",
            next_price="trade.price",
            move_pct=percent_change("close_price", "trade.price"),
        ),
    )


def find_order_mismatches(
    delivered: DataFrame, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Find first deliveries whose live signal differs from that of a deduplicated, sorted log.

    ``delivered`` holds the candles as received, including duplicates; ``seq`` is the arrival order.
    """
    live_signals = signal_history(
        delivered, frame_size, build_arrival_series(delivered, ["symbol"])
    ).selectExpr(
        "seq",
        *CANDLE_KEY,
        *OHLCV,
        "signal AS live_signal",
        "confidence AS live_confidence",
    )
    ordered_signals = signal_history(deduplicate_keep_first(live_signals), frame_size)
    return filter_without_pushdown(
        ordered_signals, "signal != live_signal OR confidence != live_confidence"
    ).selectExpr(
        *CANDLE_KEY,
        "seq",
        "live_signal",
        "live_confidence",
        "signal AS ordered_signal",
        "confidence AS ordered_confidence",
    )
