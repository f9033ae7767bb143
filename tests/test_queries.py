"""Tests for each named query against its reference SQL and on empty tables."""

import pytest

from tests.comparing import QUERIES_WITH_SQL, assert_matches_sql
from wickline.operators.lateness import CANDIDATE_DELAYS
from wickline.plans.catalog import QUERIES


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    assert assert_matches_sql(spark, odd_dir, name) > 0


@pytest.mark.parametrize(
    "name",
    ["candles_10s", "signal_report", "trade_log_backfill_job", "generate_signals_job"],
)
def test_query_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert assert_matches_sql(spark, sample_dir, name) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    expected = len(CANDIDATE_DELAYS) if name == "watermark_delay_sweep" else 0
    result = QUERIES[name](spark, empty_dir)
    if name == "stream_signal_latency":
        result = result.where("rows_in > 0")
    assert len(result.collect()) == expected
