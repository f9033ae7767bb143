"""Arithmetic, parsing and formatting for UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert these through the session time
zone, which shifts them around daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import window

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_ZONE = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"

# Lengths of 2025-02-20T14:31:07 and of the same timestamp with 3 and 6 fractional digits.
_SECONDS_LENGTH = 19
_MILLIS_LENGTH = 23
_MICROS_LENGTH = 26


def seconds(count: int) -> str:
    """Return an interval literal of ``count`` seconds."""
    return f"INTERVAL '{count:d}' SECOND"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"((({end}) - ({start})) DIV {_MICROSECOND})"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(_EPOCH, timestamp)


def from_micros(micros: str | int | None) -> str:
    """Convert epoch microseconds to a timestamp; ``None`` maps to null."""
    if micros is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    return f"({_EPOCH} + {_MICROSECOND} * ({micros}))"


def from_instant(instant: str) -> str:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_micros(f"unix_micros({instant})")


def now() -> str:
    """Return the processing time, which is the micro-batch timestamp in a streaming query."""
    return from_instant("current_timestamp()")


def period_start(time_col: str, width: int) -> Column:
    """Return the start of the timestamp's epoch-aligned tumbling window of ``width`` seconds.

    Spark allows one such column per ``select`` or ``groupBy`` and drops rows with null timestamps.
    """
    return window(time_col, f"{width:d} seconds").getField("start")


def _parse_if_matches(text: str, pattern: str) -> str:
    return (
        rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )


def parse_cut_time(text: str) -> str:
    """Parse a trade timestamp as the live job does: truncate the text to milliseconds, assume UTC.

    A zone offset after the milliseconds is discarded, and a whole-second timestamp followed by an
    offset parses to null.
    """
    truncated = f"replace(substr({text}, 1, {_MILLIS_LENGTH}), 'T', ' ')"
    return _parse_if_matches(truncated, rf"{_DATE} {_TIME_OF_DAY}(\.\d+)?")


def parse_iso_time(text: str) -> str:
    """Parse an ISO-8601 timestamp, applying its zone offset and truncating to milliseconds."""
    pattern = (
        rf"\A({_DATE}T{_TIME_OF_DAY}(?:\.\d{{1,3}}+|(?!\d)))\d{{0,6}}(?:{_ZONE})?\z"
    )
    local_time = f"try_cast(regexp_extract({text}, r'{pattern}', 1) AS TIMESTAMP_NTZ)"
    has_offset = f"substr({text}, -6, 1) IN ('+', '-')"
    offset = f"try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)"
    return f"({local_time} - IF({has_offset}, {offset}, INTERVAL '0' MINUTE))"


def parse_window_time(text: str) -> str:
    """Parse a candle message's window bound: ISO-8601, no zone, up to microsecond precision."""
    return _parse_if_matches(text, rf"{_DATE}T{_TIME_OF_DAY}(\.\d{{1,6}})?")


def _format_iso(timestamp: str) -> str:
    return f"replace(CAST({timestamp} AS STRING), ' ', 'T')"


def format_micros(timestamp: str) -> str:
    """Format as ISO-8601 without a zone, with six fractional digits or none for whole seconds."""
    text = _format_iso(timestamp)
    return f"IF(length({text}) > {_SECONDS_LENGTH}, rpad({text}, {_MICROS_LENGTH}, '0'), {text})"


def format_millis(timestamp: str) -> str:
    """Format as ISO-8601 without a zone, truncated to milliseconds with no trailing zeros."""
    return _format_iso(truncate_time(timestamp, "1000"))


def truncate_time(timestamp: str, micros: str) -> str:
    """Round a timestamp down to a multiple of ``micros`` microseconds since the epoch."""
    return f"({timestamp} - {_MICROSECOND} * pmod({to_micros(timestamp)}, {micros}))"
