"""Comparison, division and rounding helpers that tolerate floating-point error."""

from __future__ import annotations

RELATIVE_TOLERANCE = 1e-9
HALF_TOLERANCE = 1e-6


def all_finite(*values: str) -> str:
    """Check that no value is NaN or infinite. Nulls follow SQL three-valued logic."""
    checks = (
        f"{value} > double('-inf') AND {value} < double('inf')" for value in values
    )
    return f"({' AND '.join(checks)})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({all_finite(value)}, {value}, NULL)"


def above(left: str, right: str) -> str:
    """Check that ``left`` exceeds ``right`` by more than the relative tolerance.

    The short and long moving averages of a constant price are mathematically equal, but rarely
    equal as doubles.
    """
    return f"(({left}) - ({right}) > {RELATIVE_TOLERANCE} * greatest(abs({left}), abs({right})))"


def over_limit(value: str, limit: float) -> str:
    """Compare like ``above``, but against a constant limit with a precomputed tolerance."""
    return f"({value} > {limit + RELATIVE_TOLERANCE * abs(limit)!r}D)"


def under_limit(value: str, limit: float) -> str:
    """Check that the value is below a constant limit by more than the relative tolerance."""
    return f"({value} < {limit - RELATIVE_TOLERANCE * abs(limit)!r}D)"


def packed_sort_key(major: str, minor: str, minor_bits: int) -> str:
    """Pack two integers into one numeric key that sorts by ``major``, then ``minor``.

    Ordering ``min_by`` by a struct would force a sort aggregate instead of a hash aggregate.
    """
    return f"(CAST({major} AS DECIMAL(19, 0)) * {1 << minor_bits} + {minor})"


def percent_change(start: str, end: str) -> str:
    """Return the percent change from ``start`` to ``end``, or null if ``start`` is 0."""
    return f"try_divide(100 * ({end} - {start}), {start})"


def clip(value: str, lower_bound: float, upper_bound: float) -> str:
    """Clamp the value to the given range. Null maps to the lower bound."""
    return f"least(greatest({value}, {lower_bound}D), {upper_bound}D)"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even, treating values within floating-point error of a midpoint as ties.

    The value is first quantized to a fine grid that includes the midpoints. A negative value that
    rounds to zero keeps its sign.
    """
    steps = round(1 / (2 * HALF_TOLERANCE))
    quantized = f"rint({value} * 1e{decimals} * {steps}) / {steps}"
    return f"IF(abs({value}) < 1e15, rint({quantized}) / 1e{decimals}, {value})"
