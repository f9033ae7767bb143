"""Template-based string formatting for columns."""

from __future__ import annotations

from string import Formatter


def format_fixed_point(value: str, decimals: int) -> str:
    """Format an already rounded number with exactly ``decimals`` places and no exponent.

    Casting through a decimal is several times faster than ``format_string``, but decimals cannot
    represent negative zero or very large values.
    """
    decimal_string = f"string(try_cast({value} AS DECIMAL(18, {decimals})))"
    return f"coalesce(IF({value} != 0, {decimal_string}, NULL), format_string('%.{decimals}f', {value}))"


def format_template(template: str, **values: str) -> str:
    """Build SQL from a ``str.format``-style template with ``{name}`` or ``{name:.2f}`` fields.

    Each field refers to the column of that name, unless ``values`` provides an expression for it.
    """
    parts = []
    for literal, name, spec, _ in Formatter().parse(template):
        if literal:
            parts.append(f"'{literal}'")
        if name:
            value = values.get(name, name)
            parts.append(
                format_fixed_point(value, int(spec.strip(".f")))
                if spec
                else f"string({value})"
            )
    return f"concat({', '.join(parts)})"
