"""SparkSession helpers. The library works with any session, regardless of its time zone."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_COALESCE_CACHED_PARTITIONS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

RECOMMENDED_SETTINGS = {
    # The JIT compiler skips methods over 8,000 bytes, which the generated code for long frames
    # can exceed. This limit makes Spark split that code up instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A micro-batch generates more classes than Spark caches by default, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_spark_session(app_name: str) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_SETTINGS``; ``spark-submit`` sets the rest."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    configured = spark.conf.get(_ADAPTIVE_PARTITIONS, None) or spark.conf.get(
        SHUFFLE_PARTITIONS, None
    )
    return int(configured or spark.sparkContext.defaultParallelism)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until exit. Lineage is preserved, so lost partitions can be recomputed.

    Small shuffle partitions are coalesced first to avoid writing many small files.
    """
    with setting(rows.sparkSession, _COALESCE_CACHED_PARTITIONS, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
