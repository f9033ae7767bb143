"""Regression model that forecasts the next candle's volume.

The target is the log ratio of the next volume to the current one. The features are also log ratios
within the frame, so one model serves all symbols regardless of their volume scale.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from wickline.functions import with_expressions
from wickline.functions.numbers import clip
from wickline.models.examples import build_examples, split_by_date
from wickline.models.linear import LinearModel
from wickline.operators.indicators import frame_columns
from wickline.schemas import CANDLE_KEY

# Log ratios are clipped to this bound so that a single outlier cannot dominate the fit.
_LOG_BOUND = 6


def _log_ratio(numerator: str, denominator: str) -> str:
    return clip(
        f"coalesce(ln({numerator}) - ln({denominator}), 0)", -_LOG_BOUND, _LOG_BOUND
    )


_VOLUMES = frame_columns("volume")
_LAG_RATIOS = {f"{name}_ratio": _log_ratio(name, "volume") for name in _VOLUMES[:-1]}

# Every feature is bounded, non-null, and computed only from the candle's own frame.
FEATURES = {**_LAG_RATIOS, "mean_ratio": _log_ratio("volume_long", "volume")}


def train(examples: DataFrame, model_path: str) -> LinearModel:
    """Fit a ridge regression in one pass over the examples, and save it."""
    estimator = LinearRegression(solver="normal", regParam=0.001)
    label_expr = _log_ratio("next_volume", "volume")
    model = LinearModel.fit(estimator, examples, list(FEATURES), label_expr)
    model.save(examples.sparkSession, model_path)
    return model


def with_forecast(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add a positive, finite ``forecast`` to rows that have the features and a positive volume."""
    return with_expressions(
        df, forecast=clip(f"volume * exp({model.margin})", 1e-300, 1e300)
    )


def train_and_test(candles: DataFrame, model_path: str) -> DataFrame:
    """Train on the earlier dates and return the forecasts for the held-out ones."""
    examples = build_examples(candles, **FEATURES)
    split = split_by_date(examples).where("volume > 0 AND next_volume > 0")
    forecasts = with_forecast(split.test, train(split.train, model_path))
    return forecasts.select(*CANDLE_KEY, "volume", "next_volume", "forecast")
