"""Rules that turn indicators into BUY, SELL, HOLD or WAIT, shared by batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, WindowSpec

from wickline.functions import with_expressions
from wickline.functions.numbers import above, over_limit, round_half_even, under_limit
from wickline.functions.text import format_template
from wickline.functions.times import now
from wickline.operators.indicators import validate_frame_size, with_indicators
from wickline.operators.series import CANDLE_SERIES, SeriesSpec, apply_sliding_window
from wickline.settings import FRAME_SIZE

# Rule thresholds, and the parameters that convert points to a confidence percentage.
MOMENTUM_PCT = 0.5
RSI_OVERSOLD = 30
RSI_OVERBOUGHT = 70
MIN_ACTION_POINTS = 2
BASE_CONFIDENCE = 50
CONFIDENCE_PER_POINT = 15
MAX_CONFIDENCE = 95

BULLISH = 1
BEARISH = -1


@dataclass(frozen=True)
class Rule:
    """A SQL condition that scores one bullish or bearish point, and its reason template."""

    name: str
    side: int
    condition: str
    reason: str


# The rules, in the order in which a signal lists its reasons.
RULES = (
    Rule(
        "sma_bullish", BULLISH, above("sma_short", "sma_long"), "SMA crossover bullish"
    ),
    Rule(
        "momentum_up",
        BULLISH,
        over_limit("momentum", MOMENTUM_PCT),
        "Positive momentum ({momentum:.2f}%)",
    ),
    Rule(
        "rsi_oversold",
        BULLISH,
        under_limit("rsi", RSI_OVERSOLD),
        "RSI oversold ({rsi:.1f})",
    ),
    Rule("volume_up", BULLISH, "surge AND momentum > 0", "Volume confirming uptrend"),
    Rule(
        "sma_bearish", BEARISH, above("sma_long", "sma_short"), "SMA crossover bearish"
    ),
    Rule(
        "momentum_down",
        BEARISH,
        under_limit("momentum", -MOMENTUM_PCT),
        "Negative momentum ({momentum:.2f}%)",
    ),
    Rule(
        "rsi_overbought",
        BEARISH,
        over_limit("rsi", RSI_OVERBOUGHT),
        "RSI overbought ({rsi:.1f})",
    ),
    Rule(
        "volume_down", BEARISH, "surge AND momentum < 0", "Volume confirming downtrend"
    ),
)
NO_TREND_REASON = "No clear trend detected"
WAIT_REASON = "Collecting data ({frame_length}/{frame_size})"

# The indicators included in a signal record, and the decimal places each is rounded to.
RECORD_DECIMALS = {
    "sma_short": 4,
    "sma_long": 4,
    "momentum": 2,
    "rsi": 1,
    "price_position": 2,
}

RULE_NAMES = tuple(rule.name for rule in RULES)
IS_ACTION = "signal IN ('BUY', 'SELL')"


def with_scores(indicators: DataFrame) -> DataFrame:
    """Add a flag per rule and the bullish and bearish point totals. Null conditions count as false."""
    conditions = {rule.name: f"coalesce({rule.condition}, false)" for rule in RULES}
    flagged_df = with_expressions(indicators, **conditions)

    def build_points_sql(side: int) -> str:
        return " + ".join(f"int({rule.name})" for rule in RULES if rule.side == side)

    return with_expressions(
        flagged_df,
        bullish_points=build_points_sql(BULLISH),
        bearish_points=build_points_sql(BEARISH),
    )


def decide(bullish_points: int, bearish_points: int) -> tuple[str, float]:
    """Return the signal and confidence of the leading side, or HOLD on a tie or too few points."""
    max_points = max(bullish_points, bearish_points)
    if max_points < MIN_ACTION_POINTS or bullish_points == bearish_points:
        return "HOLD", BASE_CONFIDENCE / 100
    confidence_pct = min(
        BASE_CONFIDENCE + CONFIDENCE_PER_POINT * max_points, MAX_CONFIDENCE
    )
    return "BUY" if max_points == bullish_points else "SELL", confidence_pct / 100


def with_decision(scores: DataFrame) -> DataFrame:
    """Add ``signal`` and ``confidence`` from a lookup table precomputed for all possible scores."""
    point_range = range(len(RULES) + 1)
    signals, confidences = zip(
        *(decide(*score) for score in product(point_range, point_range))
    )
    index_sql = f"{len(point_range)} * bullish_points + bearish_points"
    return with_expressions(
        scores,
        signal=f"IF(warm, array{signals}[{index_sql}], 'WAIT')",
        confidence=f"IF(warm, CAST(array{confidences} AS ARRAY<DOUBLE>)[{index_sql}], 0)",
    )


def with_signal(
    candles: DataFrame,
    window: WindowSpec,
    frame_size: int = FRAME_SIZE,
    **features: str,
) -> DataFrame:
    """Add indicators, scores, the decision and any ``features`` to candles in ``window`` order."""
    return with_decision(
        with_scores(with_indicators(candles, window, frame_size, **features))
    )


def signal_history(
    candles: DataFrame,
    frame_size: int = FRAME_SIZE,
    series: SeriesSpec = CANDLE_SERIES,
    **features: str,
) -> DataFrame:
    """Apply ``with_signal`` to every candle in ``series`` order (``window_start`` by default)."""

    def add_signal(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_signal(df, window, frame_size, **features)

    return apply_sliding_window(
        candles, series, add_signal, before=validate_frame_size(frame_size) - 1
    )


def with_record(signals: DataFrame) -> DataFrame:
    """Add the remaining ``schemas.SIGNAL_RECORD`` columns. WAIT rows populate only ``wait_reason``."""
    rounded_fields_sql = ", ".join(
        f"'{name}', {round_half_even(name, decimals)}"
        for name, decimals in RECORD_DECIMALS.items()
    )
    records = with_expressions(
        signals,
        wait_reason=f"IF(warm, NULL, {format_template(WAIT_REASON)})",
        indicators=f"IF(warm, named_struct({rounded_fields_sql}), NULL)",
        current_price="IF(warm, close_price, NULL)",
        processed_at=f"IF(warm, {now()}, NULL)",
    )
    indicator_fields = {name: f"indicators.{name}" for name in RECORD_DECIMALS}
    reasons_sql = ", ".join(
        f"IF({rule.name}, {format_template(rule.reason, **indicator_fields)}, NULL)"
        for rule in RULES
    )
    return with_expressions(
        records,
        reasons=f"""CASE WHEN NOT warm THEN NULL
                         WHEN bullish_points + bearish_points = 0 THEN array('{NO_TREND_REASON}')
                         ELSE array_compact(array({reasons_sql})) END""",
    )


def flatten_records(records: DataFrame, *leading_columns: str) -> DataFrame:
    """Flatten signal records, placing ``leading_columns`` first and omitting ``processed_at``."""
    return records.selectExpr(
        *leading_columns,
        "signal",
        "confidence",
        "wait_reason",
        "array_join(reasons, '; ') AS reasons",
        "indicators.*",
        "current_price",
    )
