"""Readers that load the input tables with explicit schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.sources.files import HadoopPath

INPUT_TABLES = {
    "subscriptions": schemas.SUBSCRIPTIONS,
    "feed_trades": schemas.FEED_TRADES,
    "trade_log": schemas.TRADE_LOG,
    "delivery_reports": schemas.DELIVERY_REPORTS,
    "candle_archive": schemas.CANDLE_ARCHIVE,
    "candle_log": schemas.CANDLE_LOG,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` from ``data_dir``."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet file or directory. Each micro-batch reads all new files."""
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return spark.readStream.schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
