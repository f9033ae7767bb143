"""Symbol subscriptions for each feed mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import with_expressions, aliased_columns
from wickline.operators.joins import lookup_join
from wickline.schemas import SUBSCRIPTIONS
from wickline.settings import DEFAULT_SYMBOLS, FEED_MODES


def check_mode(mode: str) -> str:
    """Return ``mode``, raising ``ValueError`` if it is not a valid feed mode."""
    if mode not in FEED_MODES:
        raise ValueError(f"mode must be one of {FEED_MODES}, not {mode!r}")
    return mode


def default_subscriptions(spark: SparkSession) -> DataFrame:
    """Create a subscriptions DataFrame from the default symbol lists."""
    rows = [
        (symbol, mode)
        for mode, symbols in DEFAULT_SYMBOLS.items()
        for symbol in symbols
    ]
    return spark.createDataFrame(rows, SUBSCRIPTIONS)


def get_distinct_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return distinct valid (symbol, feed_mode) pairs, without normalizing case or whitespace."""
    is_valid = subscriptions.symbol.isNotNull() & subscriptions.feed_mode.isin(
        *FEED_MODES
    )
    return subscriptions.where(is_valid).select("symbol", "feed_mode").distinct()


def filter_subscribed(
    df: DataFrame, subscriptions: DataFrame, *modes: str
) -> DataFrame:
    """Filter a batch or streaming DataFrame to symbols subscribed in any of ``modes``."""
    subscribed = get_distinct_subscriptions(subscriptions)
    symbols = subscribed.where(
        subscribed.feed_mode.isin(*map(check_mode, modes))
    ).select("symbol")
    return lookup_join(df, symbols.distinct(), ["symbol"])


def compute_coverage(subscriptions: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each subscribed or traded symbol as 'active', 'silent' or 'unsubscribed'."""
    mode_flags = {f"in_{mode}": f"any(feed_mode = '{mode}')" for mode in FEED_MODES}
    subscribed = (
        get_distinct_subscriptions(subscriptions)
        .groupBy("symbol")
        .agg(*aliased_columns(**mode_flags))
    )
    feed_stats = (
        feed.where("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(*aliased_columns(feed_rows="count(*)", last_received="max(received_at)"))
    )
    joined = subscribed.join(feed_stats, "symbol", "full").fillna(False).fillna(0)
    return with_expressions(
        joined,
        coverage=f"""CASE WHEN NOT ({' OR '.join(mode_flags)}) THEN 'unsubscribed'
                          WHEN feed_rows > 0 THEN 'active' ELSE 'silent' END""",
    )
