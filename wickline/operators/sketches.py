"""Approximate aggregations using mergeable sketches: single pass, bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    truncate_time,
    micros_between,
    period_start,
)

# The relative rank error of an approximate quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A theta sketch is exact up to 2 ** 14 distinct values, with a 0.8% standard error above that.
THETA_LOG_ENTRIES = 14

# A frequent-items sketch of this size has a count error below 0.05% of its input rows.
TRACKED_KEYS = 10_000


def _quantile(column: str, probability: float, probabilities: tuple[float, ...]) -> str:
    """Build SQL for one quantile. Spark reuses one sketch for identical ``probabilities``."""
    probabilities_sql = ", ".join(f"{p}D" for p in probabilities)
    quantiles_expr = (
        f"percentile_approx({column}, array({probabilities_sql}), {QUANTILE_ACCURACY})"
    )
    return f"{quantiles_expr}[{probabilities.index(probability)}]"


def estimate_latency_quantiles(feed: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 and max ingestion latency per exchange and day."""
    probabilities = (0.5, 0.95, 0.99)
    quantiles = {
        f"p{100 * p:.0f}_ms": _quantile("latency", p, probabilities)
        for p in probabilities
    }
    latencies = with_expressions(
        feed.where("trade_time IS NOT NULL"),
        received_date="to_date(received_at)",
        latency=f"{micros_between('trade_time', 'received_at')} / 1000",
    )
    return latencies.groupBy("exchange", "received_date").agg(
        *aliased_columns(trades="count(*)", max_ms="max(latency)", **quantiles)
    )


def estimate_indicator_ranges(indicators: DataFrame) -> DataFrame:
    """Estimate the 10th and 90th percentiles of momentum and RSI per symbol."""
    probabilities = (0.1, 0.9)
    quantiles = {
        f"{name}_p{100 * p:.0f}": _quantile(name, p, probabilities)
        for name in ("momentum", "rsi")
        for p in probabilities
    }
    valid_indicators = indicators.where("momentum IS NOT NULL")
    return valid_indicators.groupBy("symbol").agg(
        *aliased_columns(candles="count(*)", **quantiles)
    )


def estimate_distinct_counts(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and trades per hour and per day.

    Daily estimates are computed by merging the hourly sketches.
    """
    trade_hash = "IF(trade_id IS NULL, NULL, xxhash64(symbol, exchange IS NULL, exchange, trade_id))"
    hourly_sketches = (
        feed.where("symbol IS NOT NULL AND trade_time IS NOT NULL")
        .groupBy(period_start("trade_time", HOUR).alias("hour_start"))
        .agg(
            *aliased_columns(
                feed_rows="count(*)",
                symbols=f"theta_sketch_agg(xxhash64(symbol), {THETA_LOG_ENTRIES})",
                trades=f"theta_sketch_agg({trade_hash}, {THETA_LOG_ENTRIES})",
            )
        )
    )
    day_start = truncate_time("hour_start", str(DAY * MICROS_PER_SECOND))
    periods_expr = (
        f"stack(2, 'hour', hour_start, 'day', {day_start}) AS (grain, period_start)"
    )
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {THETA_LOG_ENTRIES}))"
        for name in ("symbols", "trades")
    }
    return (
        hourly_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(*aliased_columns(feed_rows="sum(feed_rows)", **estimates))
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of a log partition's messages.

    The result may also include keys slightly below ``min_share``.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    partition_stats = (
        log.where("msg_key IS NOT NULL")
        .groupBy("log_partition")
        .agg(
            *aliased_columns(
                partition_messages="count(*)",
                leaders=f"approx_top_k(msg_key, {top_k}, {max(TRACKED_KEYS, 50 * top_k)})",
            )
        )
    )
    return (
        partition_stats.selectExpr("*", "inline(leaders) AS (msg_key, messages)")
        .where(f"messages >= {threshold}D * partition_messages")
        .select("log_partition", "msg_key", "partition_messages", "messages")
    )
