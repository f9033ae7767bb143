"""Market screens: crossovers, top movers, volume surges, RSI extremes, breakouts and breadth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import HOUR, MINUTE, period_start
from wickline.operators.joins import lookup_join
from wickline.operators.series import (
    CANDLE_SERIES,
    with_preceding_aggregates,
    apply_sliding_window,
)
from wickline.operators.signals import with_scores
from wickline.operators.subscriptions import get_distinct_subscriptions
from wickline.schemas import CANDLE_KEY
from wickline.settings import FRAME_SIZE

# Momentum values that match to this many decimal places are treated as ties.
_RANK_DECIMALS = 8


def find_crossovers(indicators: DataFrame) -> DataFrame:
    """Return candles where the short SMA crosses the long SMA, ignoring rows where they are equal."""
    trending_df = with_scores(indicators).where("sma_bullish OR sma_bearish")
    trending_df = with_preceding_aggregates(
        trending_df,
        CANDLE_SERIES,
        previous=("max", "struct(window_start, sma_bullish)"),
    )
    return trending_df.where("previous.sma_bullish != sma_bullish").selectExpr(
        *CANDLE_KEY,
        "IF(sma_bullish, 'bullish', 'bearish') AS direction",
        "close_price",
        "sma_short",
        "sma_long",
    )


def _get_last_per_period(df: DataFrame, width: int, *columns: str) -> DataFrame:
    """Return the latest ``columns`` per symbol and ``period``. ``width`` must divide a day evenly."""
    period = period_start("window_start", width).alias("period")
    latest_exprs = {name: f"max_by({name}, window_start)" for name in columns}
    return (
        CANDLE_SERIES.cut(df)
        .groupBy(*CANDLE_SERIES.chunk_keys, period)
        .agg(*aliased_columns(**latest_exprs))
    )


def rank_hourly_movers(indicators: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers and losers of each hour, ranked by end-of-hour momentum."""
    latest_df = _get_last_per_period(
        indicators, HOUR, "window_start", "momentum"
    ).where("momentum != 0")
    movers_df = with_expressions(
        latest_df,
        hour_start="period",
        side="IF(momentum > 0, 'gainer', 'loser')",
        strength=f"round(abs(momentum), {_RANK_DECIMALS})",
    )
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        desc("strength"), "symbol"
    )
    return (
        movers_df.withColumn("place", row_number().over(rank_window))
        .where(f"place <= {top_n:d}")
        .select("hour_start", "side", "place", *CANDLE_KEY, "momentum")
    )


def count_daily_surges(indicators: DataFrame) -> DataFrame:
    """Count volume surges per symbol and day, split by price direction."""
    aggregates = aliased_columns(
        candles="count(*)",
        surges="count_if(surge)",
        rising_surges="count_if(surge AND momentum > 0)",
        falling_surges="count_if(surge AND momentum < 0)",
        peak_ratio="max(IF(volume_long > 0, try_divide(volume_short, volume_long), NULL))",
    )
    daily_df = (
        CANDLE_SERIES.cut(indicators)
        .groupBy(*CANDLE_SERIES.chunk_keys)
        .agg(*aggregates)
    )
    return daily_df.withColumnRenamed(CANDLE_SERIES.chunk, "trade_date")


def find_rsi_episodes(indicators: DataFrame) -> DataFrame:
    """Return each run of consecutive oversold or overbought candles, with its most extreme RSI."""
    # Gaps and islands: a run is keyed by the latest preceding candle outside its RSI zone.
    scored_df = with_preceding_aggregates(
        with_scores(indicators),
        CANDLE_SERIES,
        not_oversold=("max", "IF(rsi_oversold, NULL, window_start)"),
        not_overbought=("max", "IF(rsi_overbought, NULL, window_start)"),
    )
    extremes_df = with_expressions(
        scored_df.where("rsi_oversold OR rsi_overbought"),
        run="IF(rsi_oversold, not_oversold, not_overbought)",
    )
    aggregates = aliased_columns(
        first_window="min(window_start)",
        last_window="max(window_start)",
        rsi_zone="IF(rsi_oversold, 'oversold', 'overbought')",
        candles="count(*)",
        extreme_rsi="IF(rsi_oversold, min(rsi), max(rsi))",
    )
    episodes_df = extremes_df.groupBy("symbol", "rsi_oversold", "run").agg(*aggregates)
    return episodes_df.drop("rsi_oversold", "run")


def find_breakouts(candles: DataFrame, range_size: int = FRAME_SIZE) -> DataFrame:
    """Return clean candles that close outside the range of the previous ``range_size`` candles."""

    def with_range(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rowsBetween(-range_size, -1)
        return df.withColumns(
            {
                "place": row_number().over(window),
                "range_high": F.max("high_price").over(lookback_window),
                "range_low": F.min("low_price").over(lookback_window),
            }
        )

    ranges_df = apply_sliding_window(
        candles, CANDLE_SERIES, with_range, before=range_size
    )
    return ranges_df.where(
        f"place > {range_size:d} AND (close_price > range_high OR close_price < range_low)"
    ).selectExpr(
        *CANDLE_KEY,
        "IF(close_price > range_high, 'up', 'down') AS direction",
        "close_price",
        "range_high",
        "range_low",
    )


def compute_minute_breadth(signals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute market breadth per feed mode and minute from each subscribed symbol's last signal."""
    latest_df = with_expressions(
        _get_last_per_period(signals, MINUTE, "signal"), minute_start="period"
    )
    signal_counts = aliased_columns(
        buys="count_if(signal = 'BUY')",
        sells="count_if(signal = 'SELL')",
        holds="count_if(signal = 'HOLD')",
        waits="count_if(signal = 'WAIT')",
    )
    minute_counts_df = (
        lookup_join(latest_df, get_distinct_subscriptions(subscriptions), ["symbol"])
        .groupBy("feed_mode", "minute_start")
        .agg(*signal_counts)
    )
    return with_expressions(
        minute_counts_df, breadth="try_divide(buys - sells, buys + sells + holds)"
    )
