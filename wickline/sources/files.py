"""Directory and marker file utilities for any file system configured in Spark."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Prefixes of the metadata entries that Spark and this library write next to a table's partitions.
_METADATA_PREFIXES = ("_SUCCESS", "_temporary", ".spark-staging", "_merge", "_counts")


class HadoopPath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def children(self) -> set[str]:
        """Return the names of the directory's direct children, or an empty set if it is missing."""
        if not self.exists():
            return set()
        return {
            status.getPath().getName() for status in self._files.listStatus(self._path)
        }

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_line(self) -> str | None:
        """Return the line written by ``write_line``, or ``None`` if it is missing or incomplete."""
        text = self.read_bytes().decode() if self.exists() else ""
        return text[:-1] if text.endswith("\n") else None

    def write_line(self, line: str) -> None:
        self.write_bytes(f"{line}\n".encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _remove(self) -> None:
        self._files.delete(self._path, True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory and delete it on exit."""
    path = new_scratch_path(spark, label)
    scratch_dir = HadoopPath(spark, path)
    scratch_dir.create_folder()
    try:
        yield path
    finally:
        scratch_dir._remove()


def validate_overwrite_path(spark: SparkSession, path: str, partition_col: str) -> None:
    """Raise if the path contains anything other than a table partitioned by ``partition_col``."""
    allowed = (f"{partition_col}=", *_METADATA_PREFIXES)
    unexpected = sorted(
        name
        for name in HadoopPath(spark, path).children()
        if not name.startswith(allowed)
    )
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is no part of the table"
        )


def write_table(
    rows: DataFrame, path: str, *partition_by: str, replace: bool = False
) -> DataFrame:
    """Write rows to a new Parquet table and return a DataFrame that reads from it.

    If ``replace`` is set, overwrite an existing table with the same partitioning.
    """
    if replace:
        validate_overwrite_path(rows.sparkSession, path, partition_by[0])
    writer = rows.write.mode("overwrite" if replace else "error")
    writer.option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory so it survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))
