"""Test sketch-based approximate aggregates against exact results."""

import math
from collections import defaultdict

import pytest

from tests.builders import table, trade
from tests.comparing import run_sql
from wickline.operators.sketches import estimate_distinct_counts, find_heavy_hitters
from wickline.plans import feed, history, history_sql, messages
from wickline.schemas import FEED_TRADES


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, slack):
    ranked = sorted(values)
    low, high = (
        ranked[math.ceil(len(ranked) * (quantile + offset)) - 1]
        for offset in (-slack, slack)
    )
    assert low - 1e-9 * abs(low) <= estimate <= high + 1e-9 * abs(high)


def test_latency_quantiles(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT exchange, received_at::DATE,
                  list((epoch_us(received_at) - epoch_us(trade_time)) / 1000)
           FROM feed_trades WHERE trade_time IS NOT NULL GROUP BY ALL""",
    )
    exact = {(exchange, day): latencies for exchange, day, latencies in groups}
    for row in feed.approx_latency_quantiles(spark, data_dir).collect():
        latencies = exact.pop((row.exchange, row.received_date))
        assert (row.trades, row.max_ms) == (len(latencies), max(latencies))
        for percentile in (50, 95, 99):
            assert_near_quantile(
                row[f"p{percentile}_ms"], latencies, percentile / 100, slack=0.005
            )
    assert not exact


def test_indicator_quantiles(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT symbol, list(momentum), list(rsi) FROM ({history_sql.ROLLING_INDICATORS})
            WHERE momentum IS NOT NULL GROUP BY symbol""",
    )
    exact = {
        symbol: dict(momentum=momentum, rsi=rsi) for symbol, momentum, rsi in groups
    }
    for row in history.approx_indicator_quantiles(spark, data_dir).collect():
        for name, values in exact.pop(row.symbol).items():
            assert row.candles == len(values)
            for percentile in (10, 90):
                assert_near_quantile(
                    row[f"{name}_p{percentile}"], values, percentile / 100, slack=0.02
                )
    assert not exact


def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT grain, date_trunc(grain, trade_time), count(*), count(DISTINCT symbol),
                  count(DISTINCT (symbol, exchange, trade_id)) FILTER (trade_id IS NOT NULL)
           FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM feed_trades)
           WHERE symbol IS NOT NULL AND trade_time IS NOT NULL GROUP BY 1, 2""",
    )
    assert sorted(feed.approx_distinct_trades(spark, data_dir).collect()) == sorted(
        exact
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    trades_df = spark.range(400_000).selectExpr(
        "string(id % 50000) AS symbol",
        "string(NULL) AS exchange",
        "id AS trade_id",
        "TIMESTAMP_NTZ '2025-01-06' + INTERVAL '1' HOUR * (id % 2) AS trade_time",
    )
    replayed_df = trades_df.union(trades_df.where("trade_id % 3 = 0")).repartition(5)
    baseline, with_duplicates = (
        sorted(estimate_distinct_counts(df).drop("feed_rows").collect())
        for df in (trades_df, replayed_df)
    )
    assert baseline == with_duplicates
    assert (baseline[0].symbols, baseline[0].trades) == pytest.approx(
        (50_000, 400_000), rel=0.05
    )


def test_period_with_only_null_trade_ids_has_zero_distinct_trades(spark):
    counts_df = estimate_distinct_counts(
        table(spark, [trade(1, 0, trade_id=None)], FEED_TRADES)
    )
    assert {row[2:] for row in counts_df.collect()} == {(1, 1, 0)}


def test_heavy_hitter_counts_are_within_error_bounds(spark, data_dir):
    _, counts = run_sql(
        data_dir,
        "SELECT log_partition, msg_key, count(*) FROM trade_log WHERE msg_key NOTNULL GROUP BY ALL",
    )
    totals = defaultdict(int)
    for partition, _, count in counts:
        totals[partition] += count
    heavy_hitters = {
        row[:2]: row for row in messages.approx_heavy_symbols(spark, data_dir).collect()
    }
    for partition, key, count in counts:
        if row := heavy_hitters.pop((partition, key), None):
            assert row.partition_messages == totals[partition] <= 200 * count
            assert abs(row.messages - count) <= 0.005 * totals[partition]
        else:
            assert count < 0.01 * totals[partition]
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = spark.range(300_000).selectExpr(
        "0 AS log_partition",
        "IF(id % 100 = 0, 'heavy', IF(id % 250 = 1, 'light', string(id))) AS msg_key",
    )
    (row,) = find_heavy_hitters(log_df).collect()
    assert row.msg_key == "heavy" and row.messages == pytest.approx(3_000, abs=150)
