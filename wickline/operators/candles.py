"""Aggregation of trades into OHLCV candles.

All aggregates use fixed-width values and are partially computed before the shuffle, so a hot
symbol or window reaches the reducers as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, try_divide, window

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.numbers import all_finite, packed_sort_key, percent_change
from wickline.functions.times import HOUR, period_start, to_micros
from wickline.operators.series import build_arrival_series, with_preceding_aggregates
from wickline.schemas import CANDLE_KEY, CANDLE_VALUES, PRICES
from wickline.settings import CANDLE_SECONDS

# A feed row is valid if it can be published and aggregated into a candle.
IS_VALID_TRADE = (
    f"(symbol IS NOT NULL AND trade_time IS NOT NULL AND {all_finite('price', 'size')})"
)

WINDOW_KEY = (*CANDLE_KEY, "window_end")


def filter_valid_trades(feed: DataFrame) -> DataFrame:
    """Keep the feed rows with a symbol, a timestamp and a finite price and size."""
    return feed.where(IS_VALID_TRADE)


def validate_width(width: int) -> int:
    """Return the candle width if it is a positive number of seconds."""
    if width < 1:
        raise ValueError(f"a candle must be at least one second wide, not {width}")
    return width


def with_window(trades: DataFrame, width: int = CANDLE_SECONDS) -> DataFrame:
    """Add the bounds of each trade's epoch-aligned tumbling window; the end is exclusive."""
    windowed = trades.withColumn(
        "window", window("trade_time", f"{validate_width(width)} seconds")
    )
    return with_expressions(
        windowed, window_start="window.start", window_end="window.end"
    ).drop("window")


def build_candle_aggregates(order: str = "seq") -> list[Column]:
    """Build the candle aggregates over trades. ``order`` determines the open and the close."""
    return aliased_columns(
        open_price=f"min_by(price, {order})",
        high_price="max(price)",
        low_price="min(price)",
        close_price=f"max_by(price, {order})",
        volume="sum(size)",
        trade_count="count(*)",
    )


def build_rollup_aggregates(open_order: str, close_order: str) -> list[Column]:
    """Build the aggregates that merge candles, given the sort keys for the open and the close."""
    return aliased_columns(
        open_price=f"min_by(open_price, {open_order})",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price=f"max_by(close_price, {close_order})",
        volume="sum(volume)",
        trade_count="sum(coalesce(trade_count, 0))",
    )


def build_candles(
    trades: DataFrame, width: int = CANDLE_SECONDS, order: str = "seq", **extra: str
) -> DataFrame:
    """Build one candle per symbol and non-empty window, with any ``extra`` aggregates."""
    grouped = with_window(trades, width).groupBy(*WINDOW_KEY)
    return grouped.agg(*build_candle_aggregates(order), *aliased_columns(**extra))


def to_partial_candles(
    windowed_trades: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Convert each windowed trade to a single-trade ``schemas.PARTIAL_CANDLE``."""
    values = aliased_columns(
        **dict.fromkeys(PRICES, "price"),
        volume="size",
        trade_count="1L",
        first_seq="seq",
        last_seq="seq",
        last_time="trade_time",
    )
    return windowed_trades.select(*WINDOW_KEY, *values, *passthrough_columns)


def merge_partials(
    *parts: DataFrame, apart: Sequence[str] = (), **extra: str
) -> DataFrame:
    """Merge the partial candles of each window. The merge is commutative and associative.

    ``apart`` lists additional grouping columns, and ``extra`` adds aggregates.
    """
    metadata_aggregates = aliased_columns(
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
        last_time="max(last_time)",
        **extra,
    )
    grouped = reduce(DataFrame.unionByName, parts).groupBy(*WINDOW_KEY, *apart)
    return grouped.agg(
        *build_rollup_aggregates("first_seq", "last_seq"), *metadata_aggregates
    )


def build_event_time_candles(
    trades: DataFrame, width: int = CANDLE_SECONDS
) -> DataFrame:
    """Build candles in event-time order, flagging opens and closes that differ in arrival order."""
    candles = build_candles(
        with_expressions(trades, time_us=to_micros("trade_time")),
        width,
        order=packed_sort_key("time_us - pmod(time_us, 1000)", "seq", minor_bits=64),
        first_arrived="min_by(price, seq)",
        last_arrived="max_by(price, seq)",
    )
    flags = aliased_columns(
        open_differs="open_price != first_arrived",
        close_differs="close_price != last_arrived",
    )
    return candles.select(*CANDLE_KEY, *CANDLE_VALUES, *flags)


def build_tick_candles(feed: DataFrame, trades_per_candle: int = 100) -> DataFrame:
    """Build candles with a fixed number of valid trades each, grouped in arrival order."""
    if trades_per_candle < 1:
        raise ValueError("a candle needs at least one trade")
    series = build_arrival_series(feed, ["symbol"])
    numbered = with_preceding_aggregates(
        filter_valid_trades(feed), series, earlier=("sum", "1")
    )
    return (
        with_expressions(numbered, candle_no=f"earlier DIV {trades_per_candle:d} + 1")
        .groupBy("symbol", "candle_no")
        .agg(
            *aliased_columns(first_time="min(trade_time)", last_time="max(trade_time)"),
            *build_candle_aggregates(),
        )
    )


def compute_daily_summary(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily candles, with VWAP and percent change from the previous close."""
    daily = (
        with_expressions(trades, trade_date="to_date(trade_time)")
        .groupBy("symbol", "trade_date")
        .agg(
            *build_candle_aggregates(),
            *aliased_columns(vwap="try_divide(sum(price * size), sum(size))"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    daily = daily.withColumn("previous", lag("close_price").over(symbol_window))
    return with_expressions(
        daily, change_pct=percent_change("previous", "close_price")
    ).drop("previous")


def compute_exchange_shares(trades: DataFrame) -> DataFrame:
    """Compute each exchange's trade count, volume and volume share per symbol and hour."""
    exchange_totals = trades.groupBy(
        "symbol", period_start("trade_time", HOUR).alias("hour_start"), "exchange"
    ).agg(*aliased_columns(trade_count="count(*)", volume="sum(size)"))
    hourly_volume = F.sum("volume").over(Window.partitionBy("symbol", "hour_start"))
    return exchange_totals.withColumn(
        "volume_share", try_divide("volume", hourly_volume)
    )
