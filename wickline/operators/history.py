"""Operations on stored candle history: deduplication, snapshots, rollups and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead, row_number

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.numbers import all_finite
from wickline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    truncate_time,
    micros_between,
    seconds,
)
from wickline.operators.candles import validate_width, build_rollup_aggregates
from wickline.operators.series import CANDLE_SERIES, apply_sliding_window
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES, OHLCV, PRICES
from wickline.settings import CANDLE_SECONDS, FRAME_SIZE


def deduplicate_keep_first(candles: DataFrame) -> DataFrame:
    """Return the first valid candle to arrive for each symbol and window."""
    return _deduplicate_candles(candles, "min_by")


def deduplicate_keep_last(candles: DataFrame) -> DataFrame:
    """Return the last valid candle to arrive for each symbol and window."""
    return _deduplicate_candles(candles, "max_by")


def _deduplicate_candles(candles: DataFrame, agg_function: str) -> DataFrame:
    # Aggregating each column separately keeps this a hash aggregation and allows column pruning.
    aggregates = {
        name: f"{agg_function}({name}, seq)"
        for name in candles.columns
        if name not in CANDLE_KEY
    }
    valid_candles = candles.where(
        f"symbol IS NOT NULL AND window_start IS NOT NULL AND {all_finite(*OHLCV)}"
    )
    return valid_candles.groupBy(*CANDLE_KEY).agg(*aliased_columns(**aggregates))


def get_latest_candles(
    candles: DataFrame, frame_size: int = FRAME_SIZE, order: str = "window_start"
) -> DataFrame:
    """Return the latest ``frame_size`` candles for each symbol.

    ``slot`` numbers them from the oldest, and ``warm`` is true if the frame is full. Spark applies
    the limit in each task before the shuffle, so the full history is never shuffled.
    """
    symbol_window = Window.partitionBy("symbol")
    ranked = candles.withColumn(
        "age", row_number().over(symbol_window.orderBy(desc(order)))
    )
    latest = ranked.where(f"age <= {frame_size:d}").withColumn(
        "held", F.max("age").over(symbol_window)
    )
    return with_expressions(
        latest, slot="held - age + 1", warm=f"held = {frame_size:d}"
    ).drop("age", "held")


def build_frame_snapshot(candles: DataFrame, frame_size: int = FRAME_SIZE) -> DataFrame:
    """Build one record per symbol, with its latest ``candles`` as a sorted array."""
    candle_struct = (
        f"struct(slot, window_start, window_end, {', '.join(CANDLE_VALUES)})"
    )
    grouped = get_latest_candles(candles, frame_size).groupBy("symbol", "warm")
    return grouped.agg(
        *aliased_columns(candles=f"sort_array(collect_list({candle_struct}))")
    )


def explode_snapshot(snapshot: DataFrame) -> DataFrame:
    """Explode a snapshot into one row per candle, for a signal service to load as its history."""
    return snapshot.selectExpr("symbol", "inline(candles)", "warm")


def roll_up(
    candles: DataFrame, widths: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Roll up cleaned candles into epoch-aligned periods of each width, based on their start time.

    Every width must divide a day evenly. Each period then falls within one chunk of a symbol's
    history, so a single shuffle serves all widths.
    """
    if any(DAY % validate_width(width) for width in widths):
        raise ValueError(f"widths must divide a day: {widths}")
    exploded = with_expressions(
        CANDLE_SERIES.place(candles),
        width_seconds=f"explode(array({', '.join(map(str, widths))}))",
    )
    period = truncate_time("window_start", f"width_seconds * {MICROS_PER_SECOND}L")
    return (
        exploded.groupBy(
            "width_seconds",
            *CANDLE_SERIES.chunk_keys,
            *aliased_columns(period_start=period),
        )
        .agg(
            *build_rollup_aggregates("window_start", "window_start"),
            *aliased_columns(candles="count(*)"),
        )
        .drop(CANDLE_SERIES.chunk)
    )


def fill_gaps(
    candles: DataFrame, max_gap_seconds: int = 5 * MINUTE, width: int = CANDLE_SECONDS
) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap_seconds`` with flat candles at the previous close."""

    def with_next_start(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_start", lead("window_start").over(window))

    candles_with_next = apply_sliding_window(
        candles, CANDLE_SERIES, with_next_start, before=0, after=1
    )
    gap_us = micros_between("window_start", "next_start")
    num_missing = f"({gap_us} - 1) DIV {validate_width(width) * MICROS_PER_SECOND}"
    steps = f"sequence(0L, IF({gap_us} <= {max_gap_seconds * MICROS_PER_SECOND}, {num_missing}, 0L))"
    return with_expressions(candles_with_next, step=f"explode({steps})").select(
        "symbol",
        *aliased_columns(
            window_start=f"window_start + step * {seconds(width)}",
            **{price: f"IF(step = 0, {price}, close_price)" for price in PRICES},
            volume="IF(step = 0, volume, 0)",
            trade_count="IF(step = 0, trade_count, 0)",
            filled="step > 0",
        ),
    )
