"""Tests that chunked series operations match a single unchunked window per key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, row_number

from tests.comparing import assert_same_rows
from wickline.operators.joins import lookup_join
from wickline.operators.recurrence import recurrence
from wickline.operators.series import (
    SeriesSpec,
    build_arrival_series,
    with_preceding_aggregates,
    apply_sliding_window,
)
from wickline.session import setting

SERIES = SeriesSpec(("key",), ("position",), "chunk", "position DIV 100")


def unchunked_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def values():
    """Generate keyed rows with empty chunks, single-row chunks and chunks larger than any frame."""
    rng = random.Random(3)
    return [
        (key, 100 * chunk + offset, rng.uniform(-5, 5))
        for key, num_chunks in (("long", 40), ("short", 3), ("", 1))
        for chunk in range(num_chunks)
        for offset in range(rng.choice([0, 1, 1, 2, 3, 9, 10, 70]))
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return spark.createDataFrame(values, "key string, position bigint, value double")


@pytest.mark.parametrize(("before", "after"), [(9, 0), (0, 1), (1, 0), (3, 30), (9, 1)])
def test_sliding_window_matches_unchunked_window(rows, before, after):
    def collect_positions(df, window):
        window_frame = window.rowsBetween(-before, after)
        return df.withColumn("seen", collect_list("position").over(window_frame))

    chunked = apply_sliding_window(rows, SERIES, collect_positions, before, after).drop(
        "chunk"
    )
    assert_same_rows(chunked, collect_positions(rows, unchunked_window()))


@pytest.mark.parametrize("series", [SERIES, SeriesSpec(("key",), ("position",))])
def test_preceding_aggregates_include_all_earlier_rows(rows, series):
    preceding_window = unchunked_window().rowsBetween(Window.unboundedPreceding, -1)
    sparse_expr = "IF(value > 4.5, value, NULL)"
    expected = rows.select(
        "key",
        "position",
        F.max("value").over(preceding_window),
        expr(f"min({sparse_expr})").over(preceding_window),
        row_number().over(unchunked_window()) - 1,
    )
    result = with_preceding_aggregates(
        rows, series, top=("max", "value"), low=("min", sparse_expr), count=("sum", "1")
    )
    assert_same_rows(result.select("key", "position", "top", "low", "count"), expected)


@pytest.mark.parametrize("arrow_rows", ["1", "7", "10000"])
def test_recurrence_matches_sequential_loop(spark, rows, values, arrow_rows):
    expected, levels = [], {}
    for key, position, value in values:
        levels[key] = (0.5 if value < 0 else 0.999) * levels.get(key, 0.0) + value
        expected.append((key, position, levels[key]))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", arrow_rows):
        result = recurrence(rows, SERIES, level=("IF(value < 0, 0.5, 0.999)", "value"))
        assert_same_rows(result.select("key", "position", "level"), expected)


def test_arrival_chunks_are_balanced_and_ordered_with_skewed_seq(spark):
    df = spark.range(-20_000, 40_000).selectExpr(
        "IF(id < 30000, id, id * id * id * id) AS seq"
    )
    series = build_arrival_series(df)
    chunks = (
        series.cut(df).groupBy(series.chunk).agg(F.min("seq"), F.max("seq"), count("*"))
    )
    chunks = sorted(chunks.collect())
    assert all(
        previous[2] < current[1] for previous, current in zip(chunks, chunks[1:])
    )
    assert max(chunk[3] for chunk in chunks) < 60_000 / 16


def test_chunk_count_scales_with_shuffle_partitions(spark):
    df = spark.range(200_000).toDF("seq")
    with setting(spark, "spark.sql.shuffle.partitions", "20000"):
        series = build_arrival_series(df)
    result = with_preceding_aggregates(df, series, earlier=("sum", "1"))
    stats = result.selectExpr(
        f"count(DISTINCT {series.chunk})", "every(earlier = seq)"
    ).first()
    assert stats[0] > 60_000 and stats[1]


def test_lookup_join_salts_table_too_large_to_broadcast(spark, rows):
    labels = spark.createDataFrame(
        [("long", 1), ("long", 2), ("", 3)], "key string, label int"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        salted = lookup_join(rows, labels, ["key"], broadcast_bytes=1)
        assert_same_rows(salted, rows.join(labels, "key"))
        assert "Broadcast" not in salted._jdf.queryExecution().executedPlan().toString()
