"""Technical indicators over each symbol's latest candles.

Frames are row-based, not time-based: a window without trades has no candle and is not counted.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import lag, row_number

from wickline.functions import with_expressions
from wickline.functions.numbers import above, percent_change
from wickline.operators.recurrence import recurrence
from wickline.operators.series import CANDLE_SERIES, apply_sliding_window
from wickline.schemas import CANDLE_KEY
from wickline.settings import FRAME_SIZE, SHORT_FRAME_SIZE

# Recent volume surges when it exceeds the frame's mean volume by this factor.
SURGE_FACTOR = 1.2

# The market is flat when smoothed gains plus losses are at most this fraction of the price.
_FLAT_MARKET_EPSILON = 1e-12

TREND_INPUTS = ("close_price", "volume")

INDICATORS = (
    "sma_short",
    "sma_long",
    "volume_short",
    "volume_long",
    "surge",
    "momentum",
    "rsi",
    "price_position",
)


def validate_frame_size(frame_size: int) -> int:
    """Return the frame size, or raise ``ValueError`` if it is too small for the short averages."""
    if frame_size < SHORT_FRAME_SIZE:
        raise ValueError(
            f"a frame needs at least {SHORT_FRAME_SIZE} candles, not {frame_size}"
        )
    return frame_size


def frame_columns(column: str, frame_size: int = FRAME_SIZE) -> list[str]:
    """Return the ``with_frame`` lag column names, oldest first, followed by ``column`` itself."""
    return [*(f"{column}_{offset}" for offset in range(frame_size - 1, 0, -1)), column]


def with_frame(
    candles: DataFrame, window: WindowSpec, frame_size: int, *columns: str
) -> DataFrame:
    """Add each candle's row number (``place``) and the lagged values of ``columns`` in its frame.

    Spark recomputes a sliding aggregate for every row, outside whole-stage codegen. Lags cost a
    third as much and leave the arithmetic to one projection; unused ones are pruned. Lags before
    the first candle default to 0, so that arithmetic needs no null checks.
    """
    lags = {
        f"{column}_{offset}": lag(column, offset, 0.0).over(window)
        for column in columns
        for offset in range(1, validate_frame_size(frame_size))
    }
    filled_df = with_expressions(
        candles, **{column: f"coalesce({column}, 0)" for column in columns}
    )
    return filled_df.withColumns({"place": row_number().over(window), **lags})


def frame_mean(column: str, frame_size: int = FRAME_SIZE) -> str:
    """Return SQL for the mean of a column over the last ``frame_size`` candles."""
    return f"(({' + '.join(frame_columns(column, frame_size))}) / {frame_size:d})"


def frame_moves(frame_size: int = FRAME_SIZE) -> list[str]:
    """Return SQL for each close-to-close price change in the frame, from oldest to newest."""
    close_columns = frame_columns("close_price", frame_size)
    return [
        f"({current} - {previous})" for previous, current in pairwise(close_columns)
    ]


def with_trend_indicators(
    lagged_df: DataFrame, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Add indicators from lagged closes and volumes. They are valid only where ``warm`` is true.

    The RSI is unsmoothed: gains as a percentage of total movement. It is 0 for a frame with no
    losses, so a steady rise reads as oversold; ``smoothed_rsi`` has the textbook behaviour.
    """
    price_changes = frame_moves(validate_frame_size(frame_size))
    # Half of abs(x) + x is exactly greatest(x, 0), but generates far less code.
    totals_df = with_expressions(
        lagged_df,
        sma_short=frame_mean("close_price", SHORT_FRAME_SIZE),
        sma_long=frame_mean("close_price", frame_size),
        volume_short=frame_mean("volume", SHORT_FRAME_SIZE),
        volume_long=frame_mean("volume", frame_size),
        gains=" + ".join(
            f"0.5D * (abs{change} + {change})" for change in price_changes
        ),
        losses=" + ".join(
            f"0.5D * (abs{change} - {change})" for change in price_changes
        ),
    )
    return with_expressions(
        totals_df,
        frame_size=f"{frame_size:d}",
        frame_length=f"least(place, {frame_size:d})",
        warm=f"place >= {frame_size:d}",
        surge=above("volume_short", f"{SURGE_FACTOR}D * volume_long"),
        momentum=percent_change(
            frame_columns("close_price", frame_size)[0], "close_price"
        ),
        rsi="IF(losses > 0, try_divide(100 * gains, gains + losses), 0)",
    )


def with_indicators(
    candles: DataFrame,
    window: WindowSpec,
    frame_size: int = FRAME_SIZE,
    **features: str,
) -> DataFrame:
    """Add ``INDICATORS``, the frame's length and any ``features``.

    Features are SQL expressions over the candle, its ``frame_columns``, its indicators, and the
    frame's ``gains`` and ``losses``.
    """
    lagged_df = with_expressions(
        with_frame(
            candles, window, frame_size, *TREND_INPUTS, "high_price", "low_price"
        ),
        top=f"greatest({', '.join(frame_columns('high_price', frame_size))})",
        bottom=f"least({', '.join(frame_columns('low_price', frame_size))})",
    )
    indicators_df = with_expressions(
        with_trend_indicators(lagged_df, frame_size),
        price_position="IF(top > bottom, try_divide(close_price - bottom, top - bottom), 0.5D)",
    )
    output_columns = (
        *candles.columns,
        "frame_size",
        "frame_length",
        "warm",
        *INDICATORS,
    )
    return indicators_df.selectExpr(
        *output_columns, *(f"{sql} AS `{name}`" for name, sql in features.items())
    )


def compute_indicator_history(
    candles: DataFrame, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Compute indicators for clean candles and keep the rows that have a full frame."""

    def add_indicators(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_indicators(df, window, frame_size)

    lookback = validate_frame_size(frame_size) - 1
    return apply_sliding_window(
        candles, CANDLE_SERIES, add_indicators, before=lookback
    ).where("warm")


def _get_numbered_closes(candles: DataFrame, reach: int) -> DataFrame:
    """Return each close, the previous close and a row number (``place``) exact up to ``reach``."""

    def add_row_number_and_lag(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "place": row_number().over(window),
                "previous": lag("close_price").over(window),
            }
        )

    return apply_sliding_window(
        candles.select(*CANDLE_KEY, "close_price"),
        CANDLE_SERIES,
        add_row_number_and_lag,
        reach,
    )


def compute_emas(candles: DataFrame) -> DataFrame:
    """Compute the short and long exponential moving averages, seeded with the first close."""

    def build_ema_terms(span: int) -> tuple[str, str]:
        alpha = 2 / (span + 1)
        return f"{1 - alpha}D", f"IF(place = 1, 1, {alpha}D) * close_price"

    return recurrence(
        _get_numbered_closes(candles, reach=1).drop("previous"),
        CANDLE_SERIES,
        ema_short=build_ema_terms(SHORT_FRAME_SIZE),
        ema_long=build_ema_terms(FRAME_SIZE),
    ).select(*CANDLE_KEY, "ema_short", "ema_long")


def smoothed_rsi(candles: DataFrame, frame_size: int = FRAME_SIZE) -> DataFrame:
    """Compute Wilder's smoothed RSI, seeded with the mean gain and loss of the first frame."""
    rsi_period = validate_frame_size(frame_size) - 1
    decay = f"IF(place <= {frame_size:d}, 1, {(rsi_period - 1) / rsi_period}D)"
    smoothed_df = recurrence(
        _get_numbered_closes(candles, reach=frame_size),
        CANDLE_SERIES,
        gain=(decay, f"greatest(close_price - previous, 0) / {rsi_period}"),
        loss=(decay, f"greatest(previous - close_price, 0) / {rsi_period}"),
    )
    is_flat_market = f"gain + loss <= {_FLAT_MARKET_EPSILON} * abs(close_price)"
    return smoothed_df.where(f"place >= {frame_size:d}").selectExpr(
        *CANDLE_KEY,
        f"IF({is_flat_market}, 50, try_divide(100 * gain, gain + loss)) AS smoothed_rsi",
    )
