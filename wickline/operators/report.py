"""Human-readable output: a report for each candle and a line for each published trade."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wickline.functions import with_expressions
from wickline.functions.numbers import round_half_even
from wickline.functions.text import format_template, format_fixed_point
from wickline.schemas import CANDLE_KEY, PRICES

# Report line templates and signal icons.
CANDLE_LINE = (
    "📥 {symbol} | O:{open_price:.4f} H:{high_price:.4f} L:{low_price:.4f} C:{close_price:.4f}"
    " | Vol:{volume:.2f}"
)
SIGNAL_LINE = "   {icon} {signal} | Confidence: {percent}%"
REASON_PREFIX = "      → "
INDICATOR_LINE = (
    "      📈 RSI:{rsi:.1f} | Momentum:{momentum}% | SMA:{sma_short:.4f}/{sma_long:.4f}"
)
ICONS = {"BUY": "🟢", "SELL": "🔴", "HOLD": "🟡", "WAIT": "⏳"}
TRADE_LINE = "Trade: {symbol} ${price} x {size}"

_CANDLE_DECIMALS = {**dict.fromkeys(PRICES, 4), "volume": 2}


def with_report(records: DataFrame) -> DataFrame:
    """Add ``lines``, the report on a candle and its signal record, ending in an empty line."""
    rounded_exprs = {
        name: round_half_even(name, decimals)
        for name, decimals in _CANDLE_DECIMALS.items()
    }
    candle_sql = format_template(CANDLE_LINE, **rounded_exprs)

    icons_sql = ", ".join(f"'{signal}', '{icon}'" for signal, icon in ICONS.items())
    signal_sql = format_template(
        SIGNAL_LINE,
        icon=f"map({icons_sql})[signal]",
        percent="int(rint(100 * confidence))",
    )

    indicator_fields = {
        name: f"indicators.{name}" for name in ("rsi", "sma_short", "sma_long")
    }
    trimmed_momentum_sql = (
        f"regexp_replace({format_fixed_point('indicators.momentum', 2)}, '0$', '')"
    )
    momentum_sql = f"IF(indicators.momentum IS NULL, 'n/a', {trimmed_momentum_sql})"
    indicators_sql = format_template(
        INDICATOR_LINE, momentum=momentum_sql, **indicator_fields
    )

    details_sql = f"transform(reasons, reason -> '{REASON_PREFIX}' || reason) || array({indicators_sql})"
    return with_expressions(
        records,
        lines=f"array({candle_sql}, {signal_sql}) || IF(signal = 'WAIT', array(), {details_sql}) || array('')",
    )


def format_report_text(reports: DataFrame) -> DataFrame:
    """Concatenate each candle's report lines so that they stay together in a text file."""
    return reports.selectExpr(r"array_join(lines, '\n') AS value")


def report_lines(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per line, numbered from 1 within each candle."""
    lines = reports.selectExpr(*CANDLE_KEY, "posexplode(lines) AS (line_no, line_text)")
    return with_expressions(lines, line_no="line_no + 1")


def format_trade_lines(trades: DataFrame) -> DataFrame:
    """Return ``seq`` and ``line_text``, with numbers in their shortest round-trip representation.

    Java 17 prints an extra digit for some doubles, so they are formatted in Python.
    """
    repr_udf = arrow_udf(
        lambda values: pa.array(map(repr, values.to_pylist()), "string"), "string"
    )
    formatted_df = trades.withColumns(
        {"price": repr_udf("price"), "size": repr_udf("size")}
    )
    return formatted_df.selectExpr("seq", f"{format_template(TRADE_LINE)} AS line_text")
