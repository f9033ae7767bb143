"""Deployment monitoring: per-stage backlog and throughput, and signal latency."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    from_micros,
    micros_between,
    period_start,
    seconds,
    to_micros,
)
from wickline.operators.series import SeriesSpec, with_preceding_aggregates
from wickline.sources.files import HadoopPath

# Maps each streaming query in a deployment to its downstream consumer.
NEXT_STAGE = {"ingest": "validate", "validate": "candles", "candles": "signals"}

_OUTPUT_COUNTS = ("published", "accepted", "judged")
_QUARANTINE = "/status=rejected/"


class Backlog(NamedTuple):
    """A stage's pending row count and the oldest pending row's arrival time; None if unknown."""

    rows: int | None = None
    since_us: int | None = None


def get_backlog(spark: SparkSession, path: str, checkpoint: str) -> Backlog:
    """Return the backlog in the files under ``path`` that the stream has not yet committed.

    This does not rely on stage-reported counts, so it stays accurate if a stage hangs or crashes.
    """
    if not HadoopPath(spark, path).exists():
        return Backlog()
    # Any schema works for listing files and counting rows.
    reader = spark.read.schema("seq bigint")
    files = [
        (file,) for file in reader.parquet(path).inputFiles() if _QUARANTINE not in file
    ]
    commits = [
        int(n)
        for n in HadoopPath(spark, f"{checkpoint}/commits").children()
        if n.isdigit()
    ]
    if files and commits:
        source_log = spark.read.schema("path string, batchId bigint").json(
            f"{checkpoint}/sources/0"
        )
        committed = source_log.where(
            f"batchId <= {_read_source_offset(spark, checkpoint, max(commits))}"
        )
        files = (
            spark.createDataFrame(files, "path string")
            .join(committed, "path", "anti")
            .collect()
        )
    if not files:
        return Backlog(0)
    pending = reader.parquet(*(unquote(file) for (file,) in files))
    oldest_mtime_sql = "unix_micros(min(_metadata.file_modification_time))"
    return Backlog(*pending.selectExpr("count(*)", oldest_mtime_sql).first())


def _read_source_offset(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Return a micro-batch's file source offset, which only advances for batches with new files."""
    lines = (
        HadoopPath(spark, f"{checkpoint}/offsets/{batch_id}").read_bytes().splitlines()
    )
    return json.loads(lines[-1])["logOffset"]


def get_stage_status(
    batch_metrics: DataFrame, backlogs: Mapping[str, Backlog]
) -> DataFrame:
    """Return each stage's cumulative counts, throughput while active, backlog and backlog age.

    If the backlog is unknown, as on Kafka, it is estimated as the upstream stage's reported output
    rows minus this stage's reported input rows.
    """
    output_counts = ", ".join(f"counts['{name}']" for name in _OUTPUT_COUNTS)
    totals = batch_metrics.groupBy("stage").agg(
        *aliased_columns(
            batches="count(*)",
            rows_in="sum(rows_in)",
            rows_out=f"sum(coalesce({output_counts}, 0))",
            rows_per_second="try_divide(sum(rows_in), sum(seconds))",
            last_batch_at="max(started_at)",
        )
    )
    stage_pairs = ", ".join(
        f"'{stage}', '{consumer}'" for stage, consumer in NEXT_STAGE.items()
    )
    upstream_counts = totals.selectExpr(
        f"map({stage_pairs})[stage] AS stage", "rows_out AS offered"
    )
    stages = batch_metrics.sparkSession.createDataFrame(
        [(stage, *backlog) for stage, backlog in backlogs.items()],
        "stage string, waiting bigint, since_us bigint",
    )
    now_us = time.time_ns() // 1000
    backlog_columns = aliased_columns(
        observed_at=from_micros(now_us),
        backlog="coalesce(waiting, IF(offered < rows_in, 0, offered - rows_in))",
        backlog_age_s=f"({now_us} - since_us) / {MICROS_PER_SECOND}",
    )
    status = stages.join(totals, "stage", "left").fillna(
        0, ["batches", "rows_in", "rows_out"]
    )
    return status.join(upstream_counts, "stage", "left").select(
        *totals.columns, *backlog_columns
    )


def compute_signal_latencies(
    trades: DataFrame, records: DataFrame, width: int, delay: int
) -> DataFrame:
    """Summarize wall-clock seconds from window close to signal, as one row for the signal stage.

    A window closes when the first trade at least ``delay`` seconds past its end is appended to the
    trade log. Measuring from that point works for both replayed and live feeds. WAIT signals have
    no processing time and are excluded.
    """
    close_events = (
        with_expressions(trades, watermark=f"trade_time - {seconds(delay)}")
        .groupBy(period_start("watermark", width).alias("window_end"))
        .agg(*aliased_columns(logged_at="min(log_time)"))
    )
    signal_counts = (
        records.where("processed_at IS NOT NULL")
        .groupBy("window_end", "batch", "processed_at")
        .agg(*aliased_columns(signals="count(*)"))
    )
    # In descending event time, a window's close time is the minimum log time of the preceding rows.
    events = close_events.unionByName(signal_counts, allowMissingColumns=True)
    events = with_expressions(events, age=f"-{to_micros('window_end')}")
    descending_series = SeriesSpec(
        (), ("age", "batch"), "days", f"age DIV {DAY * MICROS_PER_SECOND}"
    )
    closed_windows = with_preceding_aggregates(
        events, descending_series, closed_at=("min", "logged_at")
    ).where("signals > 0")
    latency = f"{micros_between('closed_at', 'processed_at')} / {MICROS_PER_SECOND}"
    return (
        with_expressions(closed_windows, latency=latency, stage="'signals'")
        .groupBy("stage")
        .agg(
            *aliased_columns(
                timed_signals="sum(signals)",
                latency_p50_s="percentile(latency, 0.5, signals)",
                latency_p95_s="percentile(latency, 0.95, signals)",
                latency_max_s="max(latency)",
            )
        )
    )
