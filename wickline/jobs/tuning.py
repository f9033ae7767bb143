"""Walk-forward tuning of the rule thresholds for each symbol.

A signal scores 1 if the next close moves in the predicted direction and -1 if it moves against it.
Each day uses the candidate thresholds with the highest cumulative score over all prior days, so
the resulting scores measure out-of-sample performance.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, signum, to_date

from wickline.functions import aliased_columns
from wickline.functions.numbers import above, over_limit, under_limit
from wickline.operators.indicators import SURGE_FACTOR, with_indicators
from wickline.operators.series import CANDLE_SERIES, apply_sliding_window
from wickline.operators.signals import MOMENTUM_PCT, MIN_ACTION_POINTS, RSI_OVERSOLD
from wickline.session import cached
from wickline.settings import FRAME_SIZE
from wickline.sources.stores import PartitionedTable

MOMENTUM_LIMITS = (0.1, 0.25, 0.5, 1.0)
RSI_LIMITS = (20, 30, 40)
SURGE_FACTORS = (1.2, 1.5, 2.0)

_THRESHOLDS_SCHEMA = """
    symbol string, trade_date date, momentum_limit double, rsi_limit int, surge_factor double"""
_DAILY_SCHEMA = (
    f"{_THRESHOLDS_SCHEMA}, examples bigint, tuned_score bigint, default_score bigint"
)


class Thresholds(NamedTuple):
    """Thresholds for the bullish rules. The bearish rules are symmetric."""

    momentum_limit: float = MOMENTUM_PCT
    rsi_limit: int = RSI_OVERSOLD
    surge_factor: float = SURGE_FACTOR

    def votes(self) -> tuple[str, ...]:
        """Return one SQL expression per rule pair: 1 if bullish, -1 if bearish, otherwise 0."""
        momentum = self.momentum_limit
        rsi = self.rsi_limit
        if momentum < 0 or rsi > 50:
            raise ValueError(f"{self} would let a rule and its opposite hold together")
        surge = above("volume_short", f"{self.surge_factor}D * volume_long")
        rule_pairs = (
            (above("sma_short", "sma_long"), above("sma_long", "sma_short")),
            (over_limit("momentum", momentum), under_limit("momentum", -momentum)),
            (under_limit("rsi", rsi), over_limit("rsi", 100 - rsi)),
            (f"{surge} AND momentum > 0", f"{surge} AND momentum < 0"),
        )
        return tuple(
            f"CASE WHEN {up} THEN 1 WHEN {down} THEN -1 ELSE 0 END"
            for up, down in rule_pairs
        )


class TuningResult(NamedTuple):
    """Daily selected thresholds and scores, and each symbol's best as of its latest date."""

    daily: DataFrame
    best: DataFrame


def tune_thresholds(
    candles: DataFrame,
    output_dir: str,
    momentum_limits: Sequence[float] = MOMENTUM_LIMITS,
    rsi_limits: Sequence[int] = RSI_LIMITS,
    surge_factors: Sequence[float] = SURGE_FACTORS,
) -> TuningResult:
    """Grid-search the thresholds on cleaned candles and write the ``daily`` and ``best`` tables.

    The default thresholds are always included and win ties. Other ties go to the lower thresholds.
    """
    grid = {
        Thresholds(*limits)
        for limits in product(momentum_limits, rsi_limits, surge_factors)
    }
    candidates = [Thresholds(), *sorted(grid - {Thresholds()})]
    daily, best = (
        PartitionedTable(
            candles.sparkSession, f"{output_dir}/{name}", schema, "date", "trade_date"
        )
        for name, schema in (
            ("daily", _DAILY_SCHEMA),
            ("best", f"{_THRESHOLDS_SCHEMA}, total_score bigint"),
        )
    )
    running_window = Window.partitionBy("symbol", "candidate").orderBy("trade_date")
    totals = _compute_daily_scores(candles, candidates).withColumn(
        "total", F.sum("score").over(running_window)
    )
    prior_sort_key, total_sort_key = (
        f"({score}) * {len(candidates)} - candidate"
        for score in ("total - score", "total")
    )
    daily_aggs = aliased_columns(
        chosen=f"max_by(candidate, {prior_sort_key})",
        examples="max(examples)",
        tuned_score=f"max_by(score, {prior_sort_key})",
        default_score="min_by(score, candidate)",
        leader=f"max_by(candidate, {total_sort_key})",
        total_score="max(total)",
    )
    limit_cols = {
        name: lit([cast(value) for value in values])[col("chosen")]
        for name, cast, values in zip(
            Thresholds._fields, (float, int, float), zip(*candidates)
        )
    }
    latest_aggs = aliased_columns(
        trade_date="max(trade_date)",
        chosen="max_by(leader, trade_date)",
        total_score="max_by(total_score, trade_date)",
    )
    with cached(totals.groupBy("symbol", "trade_date").agg(*daily_aggs)) as daily_df:
        daily.replace(
            daily_df.withColumns(limit_cols).drop("chosen", "leader", "total_score")
        )
        best.replace(
            daily_df.groupBy("symbol")
            .agg(*latest_aggs)
            .withColumns(limit_cols)
            .drop("chosen")
        )
    return TuningResult(daily.read(), best.read())


def _compute_daily_scores(
    candles: DataFrame, candidates: Sequence[Thresholds]
) -> DataFrame:
    """Compute each candidate's ``score`` per symbol and day, using the date of the next candle.

    Examples with identical votes are pre-aggregated before exploding to one row per candidate.
    """

    def with_labels_and_indicators(df: DataFrame, window: WindowSpec) -> DataFrame:
        price_change = lead("close_price").over(window) - col("close_price")
        label_cols = {
            "trade_date": to_date(lead("window_start").over(window)),
            "move": signum(price_change).cast("long"),
        }
        return with_indicators(df.withColumns(label_cols), window)

    vote_exprs = dict.fromkeys(
        vote for candidate in candidates for vote in candidate.votes()
    )
    vote_aliases = {expr: f"vote_{index}" for index, expr in enumerate(vote_exprs)}

    def build_action_sql(candidate: Thresholds) -> str:
        votes = [vote_aliases[expr] for expr in candidate.votes()]
        bullish, bearish = (
            " + ".join(f"int({vote} = {side})" for vote in votes) for side in (1, -1)
        )
        return f"IF(greatest({bullish}, {bearish}) >= {MIN_ACTION_POINTS}, int(sign({' + '.join(votes)})), 0)"

    examples = apply_sliding_window(
        candles,
        CANDLE_SERIES,
        with_labels_and_indicators,
        before=FRAME_SIZE - 1,
        after=1,
    )
    return (
        examples.where("warm AND trade_date IS NOT NULL")
        .groupBy(
            "symbol",
            "trade_date",
            *aliased_columns(**{name: sql for sql, name in vote_aliases.items()}),
        )
        .agg(*aliased_columns(examples="count(*)", moves="sum(move)"))
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(build_action_sql, candidates))}))"
        )
        .groupBy("symbol", "trade_date", *aliased_columns(candidate="pos"))
        .agg(*aliased_columns(examples="sum(examples)", score="sum(col * moves)"))
    )
