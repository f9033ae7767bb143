"""Linear recurrences over a key's full history, computed chunk by chunk.

Exponential smoothing has the form ``y = decay * previous y + step``, which no window function
can express. Consecutive updates compose into a single update of the same form, so each chunk is
first solved with an initial value of zero. The chunks' last rows are then solved as a short series
to get each chunk's carry-in value, which is scaled by each row's cumulative decay and added to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import isnull, lag, lead, row_number

from wickline.functions import with_expressions
from wickline.operators.series import SeriesSpec
from wickline.sources.files import materialize


def recurrence(
    df: DataFrame, series: SeriesSpec, **terms: tuple[str, str]
) -> DataFrame:
    """Add a recurrence column for each ``name=(decay, step)``, with an initial value of 0 per key."""
    names = list(terms)
    decays = {f"{name}_decay": f"double({decay})" for name, (decay, _) in terms.items()}
    steps = {name: f"double({step})" for name, (_, step) in terms.items()}
    df = with_expressions(series.cut(df), **decays, **steps)
    df = df.withColumn("ends_chunk", isnull(lead(series.chunk).over(series.window)))
    partial_df = materialize(
        _compose_recurrence(df, series.window, names), "recurrence"
    )

    chunks_df = partial_df.where("ends_chunk").select(
        *series.chunk_keys, *decays, *names
    )
    carry_in_exprs = {
        f"{name}_inflow": lag(name, 1, 0.0).over(series.chunk_order) for name in names
    }
    chunks_df = _compose_recurrence(chunks_df, series.chunk_order, names).withColumns(
        carry_in_exprs
    )

    joined_df = series.attach(
        partial_df, chunks_df.select(*series.chunk_keys, *carry_in_exprs)
    )
    result_df = with_expressions(
        joined_df, **{name: f"{name} + {name}_decay * {name}_inflow" for name in names}
    )
    return result_df.drop("ends_chunk", *decays, *carry_in_exprs)


def _compose_recurrence(
    df: DataFrame, window: WindowSpec, names: Sequence[str]
) -> DataFrame:
    """Replace each decay and step with its cumulative value, using a prefix scan over the window.

    Relies on the window operator emitting rows in window order, which the Arrow batches preserve.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = dict.fromkeys(names, (1.0, 0.0))
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            # Index 0 holds the state carried over from earlier batches.
            row_numbers = np.append(0, columns["row_no"].to_numpy())
            for name in names:
                decay = np.append(carry[name][0], columns[f"{name}_decay"].to_numpy())
                step = np.append(carry[name][1], columns[name].to_numpy())
                # Hillis-Steele scan: each pass doubles the number of rows an element covers.
                stride = 1
                while (
                    indices := np.flatnonzero(row_numbers[stride:] > stride) + stride
                ).size:
                    step[indices] += decay[indices] * step[indices - stride]
                    decay[indices] *= decay[indices - stride]
                    stride *= 2
                carry[name] = (decay[-1], step[-1])
                columns.update({f"{name}_decay": decay[1:], name: step[1:]})
            yield pa.RecordBatch.from_pydict(columns, schema=batch.schema)

    numbered_df = df.withColumn("row_no", row_number().over(window))
    return numbered_df.mapInArrow(scan_partition, numbered_df.schema).drop("row_no")
