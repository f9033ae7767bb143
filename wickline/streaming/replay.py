"""Replay a stored table through a service to simulate a live stream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from wickline.functions.times import from_micros, to_micros
from wickline.streaming.deployment import Deployment
from wickline.streaming.service import Service

# Replay batches are equal in size to within a relative error of about 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 32


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split on an integer or timestamp column into up to ``num_batches`` ranges, nulls first."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampNTZType)
    bounds = _compute_quantiles(
        df, to_micros(column) if is_timestamp else column, num_batches
    )
    batches = []
    for bound in map(from_micros if is_timestamp else str, bounds):
        batches.append(df.where(f"{column} IS NULL OR {column} <= {bound}"))
        df = df.where(f"{column} > {bound}")
    return [*batches, df]


def _compute_quantiles(df: DataFrame, expr: str, num_batches: int) -> list[int]:
    if num_batches < 2:
        return []
    probabilities = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
    quantiles = df.selectExpr(
        f"percentile_approx({expr}, array({probabilities}), {_QUANTILE_ACCURACY * num_batches})"
    )
    return sorted(set(quantiles.first()[0] or ()))


def replay(
    batches: Iterable[DataFrame], input_path: str, service: Service | Deployment
) -> None:
    """Append each batch to the service's input directory and drain the service.

    The service stops after every batch and resumes from its saved state for the next.
    """
    for batch in batches:
        batch.write.mode("append").parquet(input_path)
        service.drain()
