"""Plain Parquet tables with idempotent writes, so jobs and streams can retry after a failure.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import with_expressions
from wickline.schemas import get_column_names
from wickline.session import cached, setting
from wickline.sources.files import HadoopPath, validate_overwrite_path
from wickline.sources.tables import create_empty_df

_UNNAMED_STEP = "-"
_NUMBERED_STEP = "#"


def write_partitioned(
    df: DataFrame, path: str, overwrite_mode: str = "static", **partitions: str
) -> None:
    """Write a Parquet table partitioned by the named SQL expressions in ``partitions``.

    'static' mode overwrites the whole table; 'dynamic' overwrites only the partitions in ``df``.
    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    if overwrite_mode == "static":
        validate_overwrite_path(df.sparkSession, path, next(iter(partitions)))
    writer = (
        with_expressions(df, **partitions)
        .hint("rebalance", *partitions)
        .write.mode("overwrite")
    )
    writer = writer.option("partitionOverwriteMode", overwrite_mode)
    # Creating a file has a fixed cost, so keep small partitions in separate tasks.
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    ):
        writer.parquet(path, partitionBy=list(partitions))


def get_partition_paths(path: str, partition: str, values: DataFrame) -> list[str]:
    """Return the path for each distinct partition value, whether or not it exists.

    Reading these paths directly avoids listing the files of other partitions. Only one value
    per partition is collected to the driver.
    """
    distinct_values = (
        values.toDF("value").distinct().selectExpr("string(value)").collect()
    )
    return [f"{path}/{partition}={value}" for (value,) in distinct_values]


def read_existing(
    spark: SparkSession, schema: str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet data from the given paths, skipping any that do not exist."""
    existing_paths = [path for path in paths if HadoopPath(spark, path).exists()]
    if not existing_paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(*existing_paths)


class PartitionedTable:
    """A partitioned table (by date by default), updated by overwriting individual partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str = "date",
        partition_sql: str = "to_date(window_start)",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = partition
        self._partition_sql = partition_sql
        self._staged_path = f"{path}/_merge/rows"
        self._pending = HadoopPath(spark, f"{path}/_merge/pending")
        self._last_number = HadoopPath(spark, f"{path}/_merge/last_number")

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        return read_existing(self.spark, self.schema, self.path).drop(self._partition)

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        return read_existing(self.spark, self.schema, *self._folders(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, "static")

    def replace_dates(self, df: DataFrame, first: date, last: date) -> None:
        """Overwrite the partitions in ``df`` and truncate any others from ``first`` to ``last``."""
        self.recover()
        lower, upper = (f"{self._partition}={day}" for day in (first, last))
        names = HadoopPath(self.spark, self.path).children()
        existing_paths = {
            f"{self.path}/{name}" for name in names if lower <= name <= upper
        }
        stale_paths = existing_paths - set(self._folders(df)) if existing_paths else ()
        self._write(df, "dynamic")
        for stale_path in stale_paths:
            create_empty_df(self.spark, self.schema).write.mode("overwrite").parquet(
                stale_path
            )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes``, matching existing rows on ``keys`` with null-safe equality."""

        def apply_upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
            join_condition = [existing[key].eqNullSafe(changes[key]) for key in keys]
            return existing.join(changes, join_condition, "left_anti").unionByName(
                changes
            )

        self.merge(changes, apply_upsert)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        step: str | int | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        The result is fully staged before any partition is overwritten, so an interrupted merge
        loses no data: the next merge completes it first. ``step`` is an idempotency key. Each step
        is recorded and applied only once, which makes additive merges safe to retry. Integer
        steps must be increasing, and only the latest one is recorded.
        """
        self.recover()
        if isinstance(step, int):
            if step <= self.last_numbered_step():
                return
            step = f"{_NUMBERED_STEP}{step}"
        elif step is not None and self._step_marker(step).exists():
            return
        with cached(changes):
            partition_paths = self._folders(changes)
            if not partition_paths:
                return
            merged = merge_fn(
                read_existing(self.spark, self.schema, *partition_paths), changes
            )
            merged.write.mode("overwrite").parquet(self._staged_path)
        self._pending.write_line(step or _UNNAMED_STEP)
        self.recover()

    def applied_steps(self) -> set[str]:
        """Return the step names of committed merges."""
        return HadoopPath(self.spark, f"{self.path}/_merge/steps").children()

    def last_numbered_step(self) -> int:
        """Return the latest committed integer step, or -1 if there is none."""
        return int(self._last_number.read_line() or -1)

    def recover(self) -> None:
        """Commit the staged rows of the pending merge, if any."""
        step = self._pending.read_line()
        if not step:
            return
        self._write(
            self.spark.read.schema(self.schema).parquet(self._staged_path), "dynamic"
        )
        if step.startswith(_NUMBERED_STEP):
            self._last_number.write_line(step.removeprefix(_NUMBERED_STEP))
        elif step != _UNNAMED_STEP:
            self._step_marker(step).write_line("")
        self._pending.write_line("")

    def _folders(self, df: DataFrame) -> list[str]:
        return get_partition_paths(
            self.path, self._partition, df.selectExpr(self._partition_sql)
        )

    def _step_marker(self, step: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_merge/steps/{step}")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        write_partitioned(
            df, self.path, overwrite_mode, **{self._partition: self._partition_sql}
        )


class AppendTable:
    """A streaming sink partitioned by micro-batch. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._columns = get_column_names(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Select the table's columns from ``df`` and write them to this micro-batch's partition."""
        df.select(*self._columns).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self, with_batch: bool = False) -> DataFrame:
        """Read all micro-batches written so far, optionally including the ``batch`` column."""
        df = read_existing(self.spark, f"{self.schema}, batch bigint", self.path)
        return df if with_batch else df.drop("batch")


class BatchStateStore:
    """State persisted from one micro-batch to the next.

    Writes alternate between two directories. Spark only retries the latest batch after a failure,
    and a batch never writes to the directory it reads, so a retry sees the same input state.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._empty = create_empty_df(spark, schema)

    def before(self, batch_id: int) -> DataFrame:
        """Return the previous batch's state, or an empty DataFrame for the first batch."""
        if batch_id == 0:
            return self._empty
        return self.spark.read.schema(self._empty.schema).parquet(
            self._folder(batch_id - 1)
        )

    def hand_on(self, df: DataFrame, batch_id: int) -> None:
        """Save ``df`` as the state for the next batch."""
        df.select(*self._empty.columns).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"
