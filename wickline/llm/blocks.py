"""Apply vectorized functions to DataFrames in blocks of bounded size.

Spark sizes Arrow batches by row count, but memory usage depends on the amount of text, so batches
are split and merged into blocks of roughly equal size. An oversized text produces a larger block.
"""

from __future__ import annotations

import functools
import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.llm.arrays import sizes_to_offsets
from wickline.sources.files import HadoopPath, new_scratch_path

BLOCK_SIZE = 1 << 20
_ROW_OVERHEAD = 16
_ARCHIVE = "wickline-tasks.zip"

# Takes a block and returns the output columns, keyed by name.
BlockFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def map_blocks(
    df: DataFrame,
    func: BlockFunction,
    schema: str,
    *,
    weigh: str | None = "text",
    size: int = BLOCK_SIZE,
    together: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each block, producing any number of rows with the given schema.

    A block holds about ``size`` bytes or list elements of the ``weigh`` column, or ``size`` rows
    if ``weigh`` is None. If ``together`` is set, rows are first repartitioned by that column and
    its groups are never split across blocks, so each group must be small.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _rebatch(batches, weigh, size)
        for block in _align_blocks_to_groups(blocks, together) if together else blocks:
            yield _to_record_batch(func(block), arrow_schema)

    distribute_library(df.sparkSession)
    if together:
        df = df.repartition(together).sortWithinPartitions(together)
    return df.mapInArrow(process_batches, schema)


def map_groups(
    dfs: Sequence[DataFrame],
    key: str,
    func: Callable[..., Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` per key to one DataFrame or a cogroup of two. Group sizes must be bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_groups(*groups: pa.Table) -> pa.Table:
        _freeze_imports()
        return pa.Table.from_batches([_to_record_batch(func(*groups), arrow_schema)])

    distribute_library(dfs[0].sparkSession)
    first, *rest = (df.groupBy(key) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda left, right: process_groups(left, right), schema
        )
    return first.applyInArrow(lambda group: process_groups(group), schema)


def annotate_blocks(
    df: DataFrame,
    func: BlockFunction,
    schema: str,
    *inputs: Column,
    size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns of the same name.

    Only ``inputs`` are sent to the Python worker, in blocks sized by the first input column.
    ``func`` must return one row per input row.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _rebatch(map(pa.RecordBatch.from_struct_array, structs), 0, size):
            yield _to_record_batch(func(block), arrow_schema).to_struct_array()

    distribute_library(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    df = df.withColumn(result_col, udf(struct(*inputs)))
    return df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it even if it is not installed."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("wickline", resources.files("wickline"))]
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE}"
    HadoopPath(spark, path).write_bytes(buffer.getvalue())
    sc.addPyFile(path)


@functools.cache
def _freeze_imports() -> None:
    """Freeze live objects once per worker so post-task GC does not scan imported modules."""
    gc.collect()
    gc.freeze()


def _to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _estimate_row_sizes(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy() + _ROW_OVERHEAD


def _rebatch(
    batches: Iterable[pa.RecordBatch], weigh: str | int | None, size: int
) -> Iterator[pa.RecordBatch]:
    pending, remaining = [], size
    for batch in batches:
        offsets = sizes_to_offsets(
            np.ones(len(batch), int)
            if weigh is None
            else _estimate_row_sizes(batch[weigh])
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], size
    if pending:
        yield pa.concat_batches(pending)


def _align_blocks_to_groups(
    blocks: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Carry the last group of each sorted block into the next block so no group is split."""
    carryover = []
    for block in blocks:
        block = pa.concat_batches([*carryover, block])
        keys = block[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        carryover = [block.slice(last_group_start)]
        if last_group_start:
            yield block.slice(0, last_group_start)
    yield from carryover
