"""A common interface for the message logs between pipeline stages, backed by Parquet or Kafka.

Producers supply ``seq``, ``msg_key`` and ``msg_value``. Consumers receive the columns of
``schemas.TRADE_LOG`` or ``schemas.CANDLE_LOG``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamWriter

from wickline import schemas
from wickline.functions import with_expressions
from wickline.functions.times import from_instant, now
from wickline.settings import LOG_PARTITIONS
from wickline.sources.files import HadoopPath
from wickline.sources.tables import stream_files

START_POSITIONS = ("earliest", "latest")
_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class Topic:
    """A log's default name, schema and position column, which increases in arrival order."""

    name: str
    schema: str
    position: str


TRADES = Topic("raw", schemas.TRADE_LOG, "log_offset")
CANDLES = Topic("processed", schemas.CANDLE_LOG, "seq")


class MessageLog(Protocol):
    """Interface that pipeline stages use to read and write a message log."""

    spark: SparkSession
    topic: Topic

    def create(self) -> None:
        """Initialize the log so consumers can start before the first message is published."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, start: str, state_dir: str) -> DataFrame:
        """Stream messages from ``start``, which only applies to a consumer's first run."""

    def append(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


def open_log(spark: SparkSession, uri: str, topic: Topic) -> MessageLog:
    """Open the log at a directory path or at ``kafka://host:port[,host:port...][/topic]``."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FileLog(spark, uri, topic)
    brokers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaLog(
        spark, brokers, Topic(name or topic.name, topic.schema, topic.position)
    )


def validate_start_position(start: str) -> str:
    """Return ``start``, or raise ``ValueError`` if it is not in ``START_POSITIONS``."""
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")
    return start


@dataclass(frozen=True)
class FileLog:
    """A log backed by a Parquet directory. Streaming writes are exactly-once via Spark's file sink.

    The producer's ``seq`` is used as the offset, which preserves per-key ordering across any
    number of write tasks, so a hot key does not have to go through a single task.
    """

    spark: SparkSession
    path: str
    topic: Topic

    def create(self) -> None:
        log_dir = HadoopPath(self.spark, self.path)
        if not log_dir.exists():
            log_dir.create_folder()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.topic.schema).parquet(self.path)

    def stream(self, start: str, state_dir: str) -> DataFrame:
        messages = stream_files(self.spark, self.path, self.topic.schema)
        offset_file = HadoopPath(self.spark, f"{state_dir}/start_position")
        offset = offset_file.read_line()
        if offset is None:
            offset = (
                self._end_position()
                if validate_start_position(start) == "latest"
                else ""
            )
            offset_file.write_line(offset)
        return (
            messages.where(f"{self.topic.position} > {int(offset)}")
            if offset
            else messages
        )

    def append(self, messages: DataFrame) -> None:
        if HadoopPath(self.spark, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"a stream writes {self.path}; its readers would miss other files"
            )
        self._entries(messages).write.mode("append").parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._entries(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _end_position(self) -> str:
        return (
            self.read().selectExpr(f"string(max({self.topic.position}))").first()[0]
            or ""
        )

    def _entries(self, messages: DataFrame) -> DataFrame:
        entries = with_expressions(
            messages,
            topic=f"'{self.topic.name}'",
            log_partition=f"pmod(hash(coalesce(msg_key, msg_value)), {LOG_PARTITIONS})",
            log_offset="seq",
            log_time=now(),
            poll_error="string(NULL)",
            polled_at=now(),
        )
        return entries.select(*schemas.get_column_names(self.topic.schema))


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires ``spark-sql-kafka``; writes are at-least-once."""

    spark: SparkSession
    brokers: str
    topic: Topic

    def create(self) -> None:
        """Do nothing; topics are provisioned by the Kafka administrator."""

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self._source_options())
        return self.from_records(reader.load())

    def stream(self, start: str, state_dir: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self._source_options())
        return self.from_records(
            reader.option("startingOffsets", validate_start_position(start)).load()
        )

    def append(self, messages: DataFrame) -> None:
        writer = (
            self.to_records(messages)
            .write.format("kafka")
            .option("topic", self.topic.name)
        )
        writer.option("kafka.bootstrap.servers", self.brokers).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(lambda batch, _: self.append(batch))

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to log entries, with ``seq`` ordered by offset, then partition."""
        entries = with_expressions(
            records,
            seq=f"offset * {_MAX_KAFKA_PARTITIONS} + partition",
            log_partition="partition",
            log_offset="offset",
            msg_key="string(key)",
            msg_value="string(value)",
            log_time=from_instant("timestamp"),
            poll_error="string(NULL)",
            polled_at=now(),
        )
        return entries.select(*schemas.get_column_names(self.topic.schema))

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records. Null keys stay null and are spread across all tasks.

        Kafka only guarantees ordering within a partition and assigns offsets on arrival, so each
        key must be sent by a single task to stay in order. The sort can spill to disk, but a hot
        key is limited to the throughput of one partition.
        """
        records = with_expressions(
            messages, key="binary(msg_key)", value="binary(msg_value)"
        )
        by_key = records.repartition(coalesce("key", "value"))
        return by_key.sortWithinPartitions("seq").select("key", "value")

    def _source_options(self) -> dict[str, str]:
        # Spark splits a skewed partition's offset range across tasks to reach ``minPartitions``.
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic.name,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
