"""Base streaming service: state directory, run-once and long-running modes, and batch metrics."""

from __future__ import annotations

import json
import logging
import time
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wickline.session import SHUFFLE_PARTITIONS, get_shuffle_partitions, setting
from wickline.sources.files import HadoopPath

logger = logging.getLogger(__name__)

TRIGGER_SECONDS = 1.0
_POLL_INTERVAL_SECONDS = 0.25

# Store open windows in RocksDB unless the session overrides this. A backlog is processed as one
# batch, so its windows may not fit on the heap. Only the changelog is written to the checkpoint.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCH_METRICS_SCHEMA = """
    stage string, batch_id bigint, started_at timestamp_ntz, seconds double, rows_in bigint,
    counts map<string, bigint>"""


class Service(ABC):
    """One or more streaming queries that checkpoint under ``state_dir``.

    The state directory and the service's outputs must be kept or replaced together. The directory
    also holds a journal of per-batch metrics; ``counts`` holds the totals for the current run.
    """

    # Names of the queries that read only the output of an upstream query in the same service.
    fed: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.counts: Counter[str] = Counter()
        self._queries: dict[str, StreamingQuery] = {}
        self._last_batch: dict[str, int] = {}
        self._tallies: dict[int, Mapping[str, int]] = {}

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the writers by query name, upstream first, with no trigger or checkpoint set."""

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named query's offsets and operator state."""
        return f"{self.state_dir}/{name}"

    def tally(self, batch_id: int, counts: Mapping[str, int]) -> None:
        """Record counts from a ``foreachBatch`` function, to be reported once the batch commits."""
        self._tallies[batch_id] = counts

    def batch_counts(self, progress: dict) -> Counter[str]:
        """Combine the recorded counts and observed metrics for the micro-batch in ``progress``."""
        counts = Counter(self._tallies.pop(progress["batchId"], {}))
        for metrics in progress.get("observedMetrics", {}).values():
            counts.update(metrics)
        return counts

    def drain(self) -> Counter[str]:
        """Process all available input, one query at a time, and return the cumulative counts."""
        try:
            for name, writer in self.writers().items():
                self._start(name, writer.trigger(availableNow=True)).awaitTermination()
        finally:
            self.stop()
        return self.counts

    def serve(self, stop_event: Event, interval: float = TRIGGER_SECONDS) -> None:
        """Run until ``stop_event`` is set, then process the input already received."""
        run_services([self], stop_event, interval)

    def start(self, interval: float = TRIGGER_SECONDS) -> None:
        """Start all queries with a processing-time trigger of ``interval`` seconds."""
        for name, writer in self.writers().items():
            self._start(
                name,
                writer.trigger(processingTime=f"{interval * 1000:.0f} milliseconds"),
            )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config, and its first start fixes the state partition count.
        conf = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_SETTINGS.items()
        }
        conf[SHUFFLE_PARTITIONS] = str(get_shuffle_partitions(self.spark))
        HadoopPath(self.spark, f"{self.state_dir}/journal").create_folder()
        with ExitStack() as stack:
            for key, value in conf.items():
                stack.enter_context(setting(self.spark, key, value))
            self._queries[name] = writer.start(checkpointLocation=self.checkpoint(name))
        return self._queries[name]

    def check(self) -> None:
        """Record the progress of the running queries and re-raise any query failure."""
        self._read_progress()
        for query in self._queries.values():
            if error := query.exception():
                raise error

    def catch_up(self) -> None:
        """Block until the running queries have processed all available input."""
        for query in self._queries.values():
            query.processAllAvailable()
        self.check()

    def finish(self) -> None:
        """Shut down gracefully: process the input already received, then stop the queries.

        External input may never pause, so queries that read it are stopped and then drained. The
        downstream queries in ``fed`` keep running instead: Spark closes windows in an extra batch,
        which a restart would defer until new input arrives.
        """
        for name, writer in self.writers().items():
            if name in self.fed:
                self._queries[name].processAllAvailable()
            else:
                self._queries[name].stop()
                self._read_progress()
                self._start(name, writer.trigger(availableNow=True)).awaitTermination()
        self.stop()

    def stop(self) -> None:
        """Stop the queries. An interrupted micro-batch is reprocessed on the next start."""
        for query in self._queries.values():
            query.stop()
        self._read_progress()
        self._queries.clear()

    def _read_progress(self) -> None:
        for name, query in self._queries.items():
            for progress in _get_progress_after(query, self._last_batch.get(name, -1)):
                self._last_batch[name] = progress.batchId
                self._report(name, json.loads(progress.json))

    def _report(self, name: str, progress: dict) -> None:
        batch_id = progress["batchId"]
        counts = self.batch_counts(progress)
        entry = {
            "stage": name,
            "batch_id": batch_id,
            "started_at": progress["timestamp"].removesuffix("Z"),
            "seconds": progress["durationMs"]["triggerExecution"] / 1000,
            "rows_in": progress["numInputRows"],
            "counts": counts,
        }
        file = HadoopPath(
            self.spark, f"{self.state_dir}/journal/{name}-{batch_id}.json"
        )
        file.write_line(json.dumps(entry))
        self.counts.update(counts)
        logger.info(
            "%s batch %d, %.1f s: %s", name, batch_id, entry["seconds"], dict(counts)
        )


def read_batch_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read a service's per-batch timings and counts. ``state_dir`` may be a glob pattern."""
    return spark.read.schema(BATCH_METRICS_SCHEMA).json(f"{state_dir}/journal").dropna()


def _get_progress_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return progress after ``batch_id``, using the slow ``recentProgress`` only to fill a gap."""

    def has_run(progress: StreamingQueryProgress) -> bool:
        return "addBatch" in progress.durationMs

    latest = query.lastProgress
    if latest is None:
        return []
    reports = query.recentProgress if latest.batchId > batch_id + 1 else [latest]
    return [
        report for report in reports if report.batchId > batch_id and has_run(report)
    ]


@contextmanager
def running(
    services: Sequence[Service], interval: float = TRIGGER_SECONDS
) -> Iterator[None]:
    """Run the services concurrently within a ``with`` block and stop them on exit."""
    try:
        for service in services:
            service.start(interval)
        yield
    finally:
        for service in services:
            service.stop()


def run_services(
    services: Sequence[Service], stop_event: Event, interval: float
) -> None:
    """Run the services until ``stop_event`` is set, then shut them down gracefully in order."""
    with running(services, interval):
        # Polling takes no lock, so a signal handler can safely set the event at any time.
        while not stop_event.is_set():
            time.sleep(_POLL_INTERVAL_SECONDS)
            for service in services:
                service.check()
        for service in services:
            service.finish()
