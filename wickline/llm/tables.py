"""Shared DataFrame helpers for materialization, join keys, sampling and prefix scans."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from wickline.llm.blocks import temp_column_name, sanitized_text
from wickline.operators.joins import lookup_join
from wickline.session import setting
from wickline.sources.files import scratch_folder, new_scratch_path, write_table
from wickline.sources.tables import get_table_path

# Writes a DataFrame to shared storage and reads it back.
Store = Callable[..., DataFrame]

LAST_ID = 2**63 - 1
DOCUMENT_KEY = ["id", "version"]
_MOST_BUCKETS = 100_000
# Each id sets four bits in a 64-bit Bloom filter cell, for a false positive rate of about 0.5%.
_IDS_PER_CELL = 4
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24
_MOST_CELLS = 1 << 20
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CODEC = "spark.sql.parquet.compression.codec"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def _write(df: DataFrame, path: str, shards: int | None) -> DataFrame:
    """Write a table and read it back, cleaning up the shuffle files that are no longer needed."""
    spark = df.sparkSession
    name = f"wickline{temp_column_name()}"
    with setting(spark, _RELEASE_SHUFFLES, "true"), setting(spark, _CODEC, "zstd"):
        if not shards:
            return write_table(df, path)
        writer = df.write.bucketBy(min(shards, _MOST_BUCKETS), "shard")
        writer.saveAsTable(name, "parquet", path=path)
    table = spark.table(name)
    # Safe to drop: the plan retains the bucket spec, and an external table's files are not deleted.
    spark.sql(f"DROP TABLE {name}")
    return table


def materialize_table(
    df: DataFrame, label: str, shards: int | None = None
) -> DataFrame:
    """Materialize a DataFrame to storage so that it outlives the call and survives executor loss.

    If ``shards`` is set, the table is bucketed by its ``shard`` column, so it can be cogrouped on
    that column without being shuffled.
    """
    return _write(df, new_scratch_path(df.sparkSession, label), shards)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes intermediate tables, which are deleted on exit.

    Besides truncating lineage, materializing an aggregate before joining it back enables Spark's
    skew join optimization, which only applies when both sides are shuffled for that join.
    """
    counter = itertools.count()
    with scratch_folder(spark, label) as folder:
        yield lambda df, shards=None: _write(df, f"{folder}/{next(counter)}", shards)


def document_join_key() -> Column:
    """Return ``doc_id`` as a non-null join key, with null ids sorting last."""
    return coalesce(col("doc_id").cast("long"), lit(LAST_ID)).alias("id")


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``id``, ``version`` and ``text``. The version hash distinguishes texts sharing an id."""
    return documents.select(
        document_join_key(),
        xxhash64(sanitized_text()).alias("version"),
        sanitized_text(),
    )


def attach(documents: DataFrame, annotations: DataFrame, column: str) -> DataFrame:
    """Left join ``column`` from ``annotations``, which must be unique on ``DOCUMENT_KEY``."""
    id_col = temp_column_name()
    version_col = temp_column_name()
    value_col = temp_column_name()
    lookup = annotations.select(*DOCUMENT_KEY, column).toDF(
        id_col, version_col, value_col
    )
    keyed = documents.withColumns(
        {id_col: document_join_key(), version_col: xxhash64(sanitized_text())}
    )
    joined = keyed.join(lookup, [id_col, version_col], "left")
    return joined.withColumn(column, col(value_col)).drop(
        id_col, version_col, value_col
    )


def possibly_among(
    documents: DataFrame, among: DataFrame, most_cells: int = _MOST_CELLS
) -> DataFrame:
    """Prefilter documents with a Bloom filter of the ``doc_id`` values in ``among``.

    The filter is broadcast to avoid shuffling the documents. It admits false positives, more so
    when ``among`` outgrows the ``most_cells`` size limit, so an exact join must follow.
    """
    num_cells = min(among.count() // _IDS_PER_CELL + 1, most_cells)
    hash_sql = "xxhash64(try_cast(doc_id AS long))"
    cell_col = temp_column_name()
    bitmap_col = temp_column_name()
    cell = expr(f"pmod({hash_sql} >> {_CELL_SHIFT}, {num_cells})")
    mask = expr(
        " | ".join(f"shiftleft(1L, int(({hash_sql} >> {n}) & 63))" for n in _BIT_SHIFTS)
    )
    bloom_filter = among.groupBy(cell.alias(cell_col)).agg(
        bit_or(mask).alias(bitmap_col)
    )
    might_contain = (cell == col(cell_col)) & (mask.bitwiseAND(col(bitmap_col)) == mask)
    return documents.join(broadcast(bloom_filter), might_contain, "semi")


def sample_training_texts(
    documents: DataFrame, sample_bytes: int, among: DataFrame | None = None
) -> DataFrame:
    """Sample distinct labelled texts deterministically by text hash, as ``lang`` and ``text``.

    Each language gets an equal quota of ``sample_bytes``. Texts are never truncated, so a
    language's last text may exceed the quota. A language within its quota is included in full.

    ``among`` restricts the sample to that table's ``doc_id`` values. Unlike joining beforehand,
    this shuffles only the sampled texts.
    """

    def filter_eligible(df: DataFrame) -> DataFrame:
        return (
            df
            if among is None
            else df.join(among.select("doc_id").distinct(), "doc_id")
        )

    labelled = documents.select("doc_id", col("lang").cast("string"), sanitized_text())
    labelled = labelled.where("lang IS NOT NULL AND text != ''").withColumns(
        {"draw": xxhash64("text") / 2.0**64 + 0.5, "bytes": octet_length("text")}
    )
    quota = lit(sample_bytes) / count("*").over(Window.partitionBy(lit(0)))
    language_stats = (
        filter_eligible(labelled)
        .groupBy("lang")
        .agg(F.sum("bytes").alias("total"), F.min("draw").alias("lowest"))
        .withColumn("share", quota)
    )
    # Downsample to about twice the quota first, so the exact cutoff below is cheap to compute.
    sampled = lookup_join(
        labelled, materialize_table(language_stats, "languages"), ["lang"]
    )
    sampled = filter_eligible(
        sampled.where("draw <= greatest(lowest, 2 * share / total)")
    )
    sampled = sampled.drop("doc_id").distinct()
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("draw", "text")
    )
    within_quota = cumulative_bytes - col("bytes") < col("share")
    return sampled.withColumn("fits", within_quota).where("fits").select("lang", "text")


# Maps each scan kind to its aggregate function and a function that merges two partial results.
_SCANS = {
    "sum": (F.sum, lambda left, right: left + right),
    "max": (F.max, greatest),
    "xor": (bit_xor, lambda left, right: left.bitwiseXOR(right)),
}


def with_prefix_scans(
    df: DataFrame,
    series_col: str,
    order: Sequence[str | Column],
    **scans: tuple[str, str],
) -> DataFrame:
    """Add an exclusive prefix sum, max or xor per series for each ``name=(kind, column)``.

    Scans start at zero. The input needs a ``chunk`` column that splits each series into short
    ranges and increases with ``order``. Chunks are scanned independently and only their totals
    are combined, so a long series is distributed across many tasks.
    """

    def exclusive_scan(window: Window, kind: str, column: str) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(_SCANS[kind][0](column).over(preceding), lit(0))

    chunk_totals = df.groupBy(series_col, "chunk").agg(
        *(_SCANS[kind][0](column).alias(name) for name, (kind, column) in scans.items())
    )
    series_window = Window.partitionBy(series_col).orderBy("chunk")
    chunk_prefixes = chunk_totals.withColumns(
        {
            name: exclusive_scan(series_window, kind, name)
            for name, (kind, _) in scans.items()
        }
    )
    chunk_window = Window.partitionBy(series_col, "chunk").orderBy(*order)
    return df.join(chunk_prefixes, [series_col, "chunk"]).withColumns(
        {
            name: _SCANS[kind][1](col(name), exclusive_scan(chunk_window, kind, column))
            for name, (kind, column) in scans.items()
        }
    )
