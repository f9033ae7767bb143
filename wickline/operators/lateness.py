"""Watermark analysis: identify late trades and measure their impact on candles.

The event clock is the maximum trade time seen so far across all symbols. A trade is late if, when
it arrives, the clock is already past the end of its window by at least the watermark delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wickline.functions import (
    with_expressions,
    filter_without_pushdown,
    aliased_columns,
)
from wickline.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    truncate_time,
    from_micros,
    micros_between,
    seconds,
    to_micros,
)
from wickline.operators.candles import build_candles, filter_valid_trades, with_window
from wickline.operators.series import (
    SeriesSpec,
    build_arrival_series,
    with_preceding_aggregates,
)
from wickline.operators.trade_messages import validate_trades
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES
from wickline.session import cached
from wickline.settings import CANDLE_SECONDS, WATERMARK_SECONDS
from wickline.sources.files import materialize

CANDIDATE_DELAYS = (0, 1, 2, 5, 10, 30, 60, 300)


def with_event_clock(
    feed: DataFrame, width: int = CANDLE_SECONDS, initial_clock_us: int | None = None
) -> DataFrame:
    """Return valid trades with their window, the event ``clock`` on arrival and ``overdue_us``.

    ``overdue_us`` is how far the clock was past the window's end. ``initial_clock_us`` is the
    clock's value before this part of the feed.
    """
    trades = with_preceding_aggregates(
        filter_valid_trades(feed),
        build_arrival_series(feed),
        clock=("max", "trade_time"),
    )
    clock_sql = f"greatest(clock, {from_micros(initial_clock_us)})"
    trades = with_expressions(with_window(trades, width), clock=clock_sql)
    return with_expressions(trades, overdue_us=micros_between("window_end", "clock"))


def is_late(delay: int = WATERMARK_SECONDS) -> str:
    """Return a null-safe SQL predicate for ``with_event_clock`` rows whose window had closed."""
    return f"coalesce(overdue_us >= {delay * MICROS_PER_SECOND:d}, false)"


def late_trades(
    feed: DataFrame, width: int = CANDLE_SECONDS, delay: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return late trades with the watermark on arrival and how far it was past their window."""
    lateness_columns = aliased_columns(
        watermark_time=f"clock - {seconds(delay)}",
        missed_by_us=f"overdue_us - {delay * MICROS_PER_SECOND}",
    )
    late_df = with_event_clock(feed, width).where(is_late(delay))
    return late_df.select(
        "seq", "symbol", "trade_time", "window_end", *lateness_columns
    )


def compute_corrected_candles(
    feed: DataFrame, width: int = CANDLE_SECONDS, delay: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return the complete candle of each window with late trades, plus its live close and volume."""
    candles = build_candles(
        with_expressions(with_event_clock(feed, width), late=is_late(delay)),
        width,
        late_trades="count_if(late)",
        live_close="max_by(price, seq) FILTER (WHERE NOT late)",
        live_volume="sum(size) FILTER (WHERE NOT late)",
    )
    return candles.where("late_trades > 0").select(
        *CANDLE_KEY, "late_trades", *CANDLE_VALUES, "live_close", "live_volume"
    )


def compare_watermark_delays(
    feed: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    width: int = CANDLE_SECONDS,
) -> DataFrame:
    """Count the late trades and affected candles for each watermark delay in a single pass."""
    late_count_exprs = {
        f"late_{delay:d}": f"count_if({is_late(delay)})" for delay in delays
    }
    # Null the keys of trades that are on time under every delay, so each task sums them into one row.
    group_key_exprs = {
        key: f"IF({is_late(min(delays))}, {key}, NULL)" for key in CANDLE_KEY
    }
    window_counts_df = (
        with_expressions(with_event_clock(feed, width), **group_key_exprs)
        .groupBy(*CANDLE_KEY)
        .agg(*aliased_columns(trades="count(*)", **late_count_exprs))
    )
    delay_metrics_sql = ", ".join(
        f"""named_struct('delay_seconds', {delay}, 'trades', coalesce(sum(trades), 0),
                         'late_trades', coalesce(sum(late_{delay}), 0),
                         'harmed_candles', count_if(late_{delay} > 0))"""
        for delay in delays
    )
    return window_counts_df.selectExpr(
        f"array({delay_metrics_sql}) AS costs"
    ).selectExpr("inline(costs)")


def compute_partition_stalls(
    trade_log: DataFrame, width: int = CANDLE_SECONDS, delay: int = WATERMARK_SECONDS
) -> DataFrame:
    """Compute each candle's stall time if the watermark were the minimum across log partitions.

    A partition closes a window when it first logs a trade ``delay`` seconds past its end. A candle
    stalls from the first close (``first_pass``) until the slowest partition (``holding_partition``)
    closes it at ``released_at``, which is null if that never happens. Candles whose trades all
    arrive after ``released_at`` would never be emitted and are excluded.
    """
    width_us = str(width * MICROS_PER_SECOND)
    partition_ids = [
        partition_id
        for (partition_id,) in trade_log.select("log_partition").distinct().collect()
    ]
    window_bounds = aliased_columns(
        window_end=f"{truncate_time('trade_time', width_us)} + {seconds(width)}",
        passed_end=truncate_time(f"(trade_time - {seconds(delay)})", width_us),
    )
    trades = filter_without_pushdown(validate_trades(trade_log), "reason IS NULL")
    grouped = trades.groupBy("symbol", "log_partition", *window_bounds)
    with cached(grouped.agg(*aliased_columns(logged="min(log_time)"))) as arrivals:
        candles = arrivals.groupBy("symbol", "window_end").agg(
            *aliased_columns(logged="min(logged)")
        )
        stalls = candles.join(
            _compute_window_close_times(arrivals, partition_ids), "window_end"
        )
        stalls = stalls.where(
            "released_at IS NULL OR logged <= released_at"
        ).selectExpr(
            "symbol",
            f"window_end - {seconds(width)} AS window_start",
            "first_pass",
            "released_at",
            f"{micros_between('first_pass', 'released_at')} AS stall_us",
            "holding_partition",
        )
        return materialize(stalls, "stalls")


def _compute_window_close_times(
    arrivals: DataFrame, partition_ids: Sequence[int]
) -> DataFrame:
    """Return each window's first and last close time across partitions, and the slowest partition."""
    watermarks_df = arrivals.groupBy(
        "log_partition", *aliased_columns(window_end="passed_end")
    ).agg(*aliased_columns(logged="min(logged)", is_window="false"))
    windows_df = with_expressions(
        arrivals.select("window_end").distinct(),
        log_partition=f"explode(CAST(array({', '.join(map(str, partition_ids))}) AS ARRAY<INT>))",
        is_window="true",
    )
    # In descending event-time order, a window closes at the minimum log time of the preceding rows.
    events_df = watermarks_df.unionByName(windows_df, allowMissingColumns=True)
    day_chunk_sql = f"age DIV {DAY * MICROS_PER_SECOND}"
    close_times_df = with_preceding_aggregates(
        with_expressions(events_df, age=f"-{to_micros('window_end')}"),
        SeriesSpec(("log_partition",), ("age", "is_window"), "days", day_chunk_sql),
        passed=("min", "logged"),
    )
    aggregates = aliased_columns(
        first_pass="min(passed)",
        released_at="IF(count(passed) = count(*), max(passed), NULL)",
        holding_partition="max_by(log_partition, (passed IS NULL, passed, -bigint(log_partition)))",
    )
    return close_times_df.where("is_window").groupBy("window_end").agg(*aggregates)
