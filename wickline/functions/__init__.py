"""Scalar expressions built as Spark SQL strings.

Each helper takes column names or SQL and returns SQL, so expressions compose, read like plain
arithmetic, and need only one JVM call when a micro-batch builds its query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column for each SQL expression."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown.

    Catalyst pushes a regular filter down by inlining a column's expression at every reference,
    which can make the generated method too large for the JIT compiler. A generator blocks this.
    """
    flagged_df = with_expressions(df, is_kept=f"explode(array({condition}))")
    return flagged_df.where("is_kept").drop("is_kept")


def aliased_columns(**expressions: str) -> list[Column]:
    """Return an aliased column for each SQL expression, for use in ``select`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
