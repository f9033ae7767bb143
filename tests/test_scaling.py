"""Tests for physical plan properties that determine how queries scale on large, skewed input."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from wickline.operators.history import deduplicate_keep_first
from wickline.operators.lateness import with_event_clock
from wickline.operators.signals import signal_history
from wickline.plans import feed, history, messages, signals


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_candles_use_partial_aggregation_one_shuffle_and_pruned_scan(spark, sample_dir):
    plan = get_executed_plan(feed.candles_10s(spark, sample_dir))
    assert (
        plan.count("Exchange ") == 1 and "partial_min_by" in plan and "Sort" not in plan
    )
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.sub(r"#\w+", "", scanned_columns) == "seq,symbol,trade_time,price,size"
    assert "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize(
    "query",
    [
        history.rolling_indicators,
        history.sma_crossovers,
        history.rsi_extreme_episodes,
        signals.signal_round_trips,
        signals.window_size_sweep,
        signals.signal_next_trade,
        feed.approx_distinct_trades,
    ],
)
def test_input_is_scanned_once_and_nothing_is_broadcast(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan


def test_rolling_indicators_shuffle_candles_and_boundary_rows_once_each(
    spark, sample_dir
):
    plan = get_executed_plan(history.rolling_indicators(spark, sample_dir))
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(symbol#\d+, window_date", plan))
        == 2
    )


def test_next_trade_lookup_avoids_sort_aggregate(spark, sample_dir):
    assert "SortAggregate" not in get_executed_plan(
        signals.signal_next_trade(spark, sample_dir)
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, sample_dir):
    plan = get_executed_plan(messages.candle_decode(spark, sample_dir))
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


def test_single_symbol_is_distributed_across_partitions(spark):
    archive = spark.range(200_000).selectExpr(
        "id AS seq",
        "'ONLY' AS symbol",
        "TIMESTAMP_NTZ '2025-01-01' + INTERVAL '1' MINUTE * id AS window_start",
        *(
            f"double(id % 7) AS {price}_price"
            for price in ("open", "high", "low", "close")
        ),
        "1D AS volume",
    )
    assert (
        max_partition_fraction(signal_history(deduplicate_keep_first(archive))) < 0.25
    )


def test_global_event_clock_is_distributed_across_partitions(spark):
    trades = spark.range(1_500_000).selectExpr(
        "id AS seq",
        "'ONLY' AS symbol",
        "TIMESTAMP_NTZ '2025-01-01' + INTERVAL '1' SECOND * pmod(hash(id), 86400) AS trade_time",
        "1D AS price",
        "1D AS size",
    )
    assert (
        max_partition_fraction(with_event_clock(trades).where("overdue_us > 0")) < 0.34
    )
