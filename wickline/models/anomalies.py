"""Detect anomalous candles against per-symbol baseline profiles.

A profile holds the median and spread of each feature. Both are quantile-based, so they are robust
to outliers in the history. Each symbol's profile is blended with the pooled profile of all symbols,
weighted by its candle count, so sparse and unseen symbols can also be scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import lag

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.times import MINUTE, seconds
from wickline.models.examples import split_cutoff_sql
from wickline.operators.indicators import frame_columns
from wickline.operators.joins import lookup_join
from wickline.operators.series import CANDLE_SERIES, apply_sliding_window
from wickline.operators.signals import IS_ACTION, with_signal
from wickline.schemas import CANDLE_KEY
from wickline.settings import FRAME_SIZE
from wickline.sources.files import materialize, write_table

# A candle is anomalous when any feature's absolute robust z-score exceeds this value.
THRESHOLD = 5.0

# Weight of the pooled prior, as an equivalent number of the symbol's own candles.
POOLED_WEIGHT = 5

# The distance from the 10% to the 90% quantile of a normal distribution, in standard deviations.
_NORMAL_DECILE_RANGE = 2.563

# Lower bound on the spread for nearly flat symbols, on the log scale that the features use.
_MIN_SPREAD = 0.5


def _relative_difference(left: str, right: str) -> str:
    return f"coalesce(try_divide({left} - {right}, greatest(abs({left}), abs({right}))), 0)"


def _log_distance(left: str, right: str) -> str:
    """Return SQL for the log relative price gap, treating a few basis points as negligible."""
    return f"ln(0.001D + abs({_relative_difference(left, right)}))"


def _log_excess(price: str, upper_bound: str) -> str:
    """Return SQL for a price's log relative excess over a bound, so any violation scores high."""
    return f"ln(1e-12 + greatest({_relative_difference(price, upper_bound)}, 0))"


# Unavailable features are null and never anomalous. After a time gap, any price is plausible.
_HAS_RECENT_PREVIOUS = f"window_start <= previous_start + {seconds(5 * MINUTE)}"
_PREVIOUS_CLOSE = frame_columns("close_price")[-2]
FEATURES = {
    "range": _log_distance("high_price", "low_price"),
    "inversion": _log_excess("low_price", "high_price"),
    "overshoot": f"""greatest(
        {_log_excess("greatest(open_price, close_price)", "greatest(high_price, low_price)")},
        {_log_excess("least(high_price, low_price)", "least(open_price, close_price)")})""",
    "body": _log_distance("close_price", "open_price"),
    "jump": f"IF({_HAS_RECENT_PREVIOUS}, {_log_distance('close_price', _PREVIOUS_CLOSE)}, NULL)",
    "size": "ln(greatest(volume, 1e-12))",
    "trades": "ln(IF(trade_count < 1, 1e-3, trade_count))",
}


def candle_traits(candles: DataFrame) -> DataFrame:
    """Compute each clean candle's ``FEATURES`` and its signal before anomaly suppression."""

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = df.withColumn("previous_start", lag("window_start").over(window))
        return with_signal(df, window, **FEATURES)

    features_df = apply_sliding_window(
        candles, CANDLE_SERIES, add_features, before=FRAME_SIZE - 1
    )
    return features_df.select(*CANDLE_KEY, "signal", *FEATURES)


def fit_profiles(features_df: DataFrame) -> DataFrame:
    """Compute each feature's count, median and spread per symbol, and pooled under a null symbol."""
    aggregations = {}
    for name in FEATURES:
        deciles = f"percentile_approx(`{name}`, array(0.1D, 0.5D, 0.9D), 1000)"
        spread = f"({deciles}[2] - {deciles}[0]) / {_NORMAL_DECILE_RANGE}D"
        aggregations[f"{name}_count"] = f"count(`{name}`)"
        aggregations[f"{name}_usual"] = f"{deciles}[1]"
        aggregations[f"{name}_spread"] = f"greatest({spread}, {_MIN_SPREAD}D)"
    return features_df.rollup("symbol").agg(*aliased_columns(**aggregations))


def flag_anomalies(
    features_df: DataFrame, profiles: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag anomalies, reporting each candle's top-scoring feature as ``trait`` with its ``score``.

    ``guarded_signal`` is the signal with BUY or SELL replaced by HOLD for anomalous candles.
    """
    pooled = profiles.where("symbol IS NULL").first()

    def shrink_to_prior(feature: str, statistic: str) -> str:
        symbol_stat = f"{feature}_{statistic}"
        prior = pooled and pooled[f"{feature}_{statistic}"]
        prior = "double(NULL)" if prior is None else f"double('{prior}')"
        weight = f"{feature}_count / ({feature}_count + {POOLED_WEIGHT})"
        return f"({prior} + coalesce({weight} * ({symbol_stat} - {prior}), 0))"

    scores = ", ".join(
        f"""struct(abs(`{name}` - {shrink_to_prior(name, "usual")}) / {shrink_to_prior(name, "spread")} AS score,
                   '{name}' AS trait)"""
        for name in FEATURES
    )
    scored = with_expressions(
        lookup_join(features_df, profiles, ["symbol"], "left"),
        worst=f"greatest({scores})",
    )
    return with_expressions(
        scored, is_anomaly=f"worst.score > {threshold}D"
    ).selectExpr(
        *CANDLE_KEY,
        "worst.trait",
        "worst.score",
        "is_anomaly",
        "signal",
        f"IF(is_anomaly AND {IS_ACTION}, 'HOLD', signal) AS guarded_signal",
    )


def fit_and_flag_anomalies(candles: DataFrame, profiles_path: str) -> DataFrame:
    """Fit and save profiles on earlier dates, then score all candles. Later dates are ``held_out``.

    If the history covers a single date, all of it is used for fitting and nothing is held out.
    """
    features_df = materialize(candle_traits(candles), "candle-traits")
    is_held_out = f"window_start >= {split_cutoff_sql(features_df)}"
    if features_df.where(f"NOT {is_held_out}").isEmpty():
        is_held_out = "false"
    profiles = write_table(
        fit_profiles(features_df.where(f"NOT {is_held_out}")), profiles_path
    )
    return with_expressions(flag_anomalies(features_df, profiles), held_out=is_held_out)
