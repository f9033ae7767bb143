"""Skew-tolerant window operations that split each key's ordered rows across tasks.

A window partitioned by symbol alone sends the busiest symbol's history to a single task. Here each
key's rows are split into ordered chunks, each chunk is its own window partition, and data needed
from other chunks is supplied separately:

* ``apply_sliding_window`` replicates chunk boundary rows, for frames, ``lag`` and ``lead``;
* ``with_preceding_aggregates`` joins in per-chunk aggregates, for running maxima, minima and counts.

Both return exactly the same result as a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import collect_set, expr, isnull, lag, lead

from wickline.functions import with_expressions, aliased_columns
from wickline.session import get_shuffle_partitions

CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 65_536
SMALL_BATCH = 50_000
_PROBES_PER_CHUNK = 32

# SQL templates that merge the aggregate within a row's chunk with that of the preceding chunks.
_COMBINE = {
    "max": "greatest({}, {})",
    "min": "least({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys, sort order and chunking of an ordered series.

    ``keys`` must be non-null and ``order`` unique within a key. ``chunk_sql`` must be non-null and
    non-decreasing in that order; its value is stored in the column named by ``chunk``. Without a
    chunk, each key is a single window partition, which suits only input known to be small.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunk: str | None = None
    chunk_sql: str | None = None

    @property
    def chunk_keys(self) -> list[str]:
        """The columns that identify one chunk of one key."""
        return [*self.keys, self.chunk] if self.chunk else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the rows of one chunk."""
        return Window.partitionBy(*self.chunk_keys).orderBy(*self.order)

    @property
    def chunk_order(self) -> WindowSpec:
        """The ordered window over the chunks of one key, for DataFrames with one row per chunk."""
        return Window.partitionBy(*self.keys).orderBy(self.chunk)

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the chunk column if missing. An existing one is kept to preserve partitioning."""
        if self.chunk is None or self.chunk in df.columns:
            return df
        return with_expressions(df, **{self.chunk: self.chunk_sql})

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition by the chunk keys.

        The partition count is fixed, so a union of the results needs no further shuffle.
        """
        return self.cut(df).repartition(
            get_shuffle_partitions(df.sparkSession), *self.chunk_keys
        )

    def attach(self, df: DataFrame, chunks_df: DataFrame) -> DataFrame:
        """Left-join the per-chunk columns of ``chunks_df`` onto each row.

        The join uses the same partitioning as the window, so it adds no extra shuffle of ``df``.
        """
        return df.join(chunks_df.hint("shuffle_hash"), self.chunk_keys, "left")


# One row per symbol and window. Chunking by date caps each chunk at 8,640 ten-second candles.
CANDLE_SERIES = SeriesSpec(
    ("symbol",), ("window_start",), "window_date", "to_date(window_start)"
)


def build_arrival_series(
    df: DataFrame, keys: Sequence[str] = (), order: Sequence[str] = ("seq",)
) -> SeriesSpec:
    """Build an arrival-order series, split into similar-sized chunks on the first order column.

    Chunk bounds are estimated from that column alone. They affect only how work is distributed,
    never the result, and are literals in the plan, so a retried task uses the same bounds.
    """
    num_chunks = min(
        CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_CHUNKS
    )
    bounds = _estimate_chunk_bounds(df, order[0], num_chunks)
    return SeriesSpec(
        tuple(keys), tuple(order), "arrival_chunk", _chunk_index_sql(order[0], bounds)
    )


def build_micro_batch_series(
    df: DataFrame, size: int, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> SeriesSpec:
    """Build an arrival-order series for a batch of ``size`` rows. Small batches skip chunking."""
    if size <= SMALL_BATCH:
        return SeriesSpec(tuple(keys), tuple(order))
    return build_arrival_series(df, keys, order)


def _estimate_chunk_bounds(
    df: DataFrame, order_column: str, num_chunks: int
) -> list[int]:
    """Return ascending bounds that split the rows into about ``num_chunks`` similar-sized chunks.

    As in a range partitioner, the bounds come from a fixed number of samples per chunk.
    """
    row_count = max(df.count(), 1)
    sample_size = min(num_chunks * _PROBES_PER_CHUNK, row_count)
    step = max(sample_size // num_chunks, 1)
    sample_df = df.select(order_column).sample(sample_size / row_count, seed=0)
    bounds_sql = f"filter(sort_array(collect_list({order_column})), (cut, i) -> (i + 1) % {step} = 0)"
    return sample_df.selectExpr(bounds_sql).first()[0]


def _chunk_index_sql(value: str, bounds: Sequence[int]) -> str:
    """Return SQL that counts the bounds below ``value`` by binary search. Null maps to chunk 0."""
    bounds = bounds or [0]
    # One string literal keeps thousands of bounds in one plan node; Catalyst folds it to an array.
    bounds_sql = f"CAST(split('{' '.join(map(str, bounds))}', ' ') AS ARRAY<BIGINT>)"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    search_step_sql = (
        f"IF(get({bounds_sql}, passed + stride - 1) < {value}, passed + stride, passed)"
    )
    return f"coalesce(aggregate(array({strides}), 0, (passed, stride) -> {search_step_sql}), 0)"


def apply_sliding_window(
    df: DataFrame,
    series: SeriesSpec,
    transform: WindowTransform,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Apply window functions that read at most ``before`` preceding and ``after`` following rows.

    ``transform`` takes a DataFrame and a window spec, and adds columns. The result has the chunk
    column and is partitioned by ``series.chunk_keys``, so grouping by those needs no shuffle.
    """
    if series.chunk is None:
        return transform(df, series.window)
    partitioned_df = series.place(df)
    overlap_df = series.place(
        _replicate_boundary_rows(partitioned_df, series, before, after)
    )
    padded_df = with_expressions(partitioned_df, is_own="true").unionByName(
        with_expressions(overlap_df, is_own="false")
    )
    return transform(padded_df, series.window).where("is_own").drop("is_own")


def _replicate_boundary_rows(
    df: DataFrame, series: SeriesSpec, before: int, after: int
) -> DataFrame:
    """Return a copy of each row for every other chunk whose window frames include it.

    Only boundary rows can lie between such a row and that chunk, so row offsets are measured over
    the boundary rows alone. A key has at most ``before + after`` of them per chunk.
    """
    window, chunk_column = series.window, series.chunk
    near_end = isnull(lead(chunk_column, before).over(window))
    near_start = isnull(lag(chunk_column, after).over(window))
    boundary_df = df.withColumn("at_edge", near_end | near_start).where("at_edge")
    overlap_window = (
        Window.partitionBy(*series.keys)
        .orderBy(*series.order)
        .rowsBetween(-after, before)
    )
    boundary_df = boundary_df.withColumn(
        "reached", collect_set(chunk_column).over(overlap_window)
    )
    replicated_df = with_expressions(
        boundary_df, **{chunk_column: f"explode(array_remove(reached, {chunk_column}))"}
    )
    return replicated_df.drop("at_edge", "reached")


def with_preceding_aggregates(
    df: DataFrame,
    series: SeriesSpec,
    source_df: DataFrame | None = None,
    /,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over all preceding rows of the key, given as ``name=("max", "price")``.

    Supports ``max``, ``min`` and ``sum``, which return null, null and 0 when no rows precede.
    Per-chunk aggregates need a separate pass; pass ``source_df`` if it yields the same rows as
    ``df`` and is cheaper to compute.
    """
    agg_exprs = {name: f"{func}({value})" for name, (func, value) in aggregates.items()}
    carry_in_exprs = {
        f"{name}_carried": f"{func}({name})" for name, (func, _) in aggregates.items()
    }
    if series.chunk is None:
        df = with_expressions(df, **dict.fromkeys(carry_in_exprs, "NULL"))
    else:
        df = series.cut(df)
        source_df = df if source_df is None else series.cut(source_df)
        chunks_df = source_df.groupBy(*series.chunk_keys).agg(
            *aliased_columns(**agg_exprs)
        )
        df = series.attach(
            df,
            _aggregate_preceding_rows(
                chunks_df, series.chunk_order, carry_in_exprs
            ).drop(*aggregates),
        )
    merged_exprs = {
        name: _COMBINE[func].format(name, f"{name}_carried")
        for name, (func, _) in aggregates.items()
    }
    return with_expressions(
        _aggregate_preceding_rows(df, series.window, agg_exprs), **merged_exprs
    ).drop(*carry_in_exprs)


def _aggregate_preceding_rows(
    df: DataFrame, window: WindowSpec, aggregates: dict[str, str]
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: expr(sql).over(preceding_window) for name, sql in aggregates.items()}
    )
