"""Predict the probability that a symbol's next close is higher, given that the price changes."""

from __future__ import annotations

import json
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.numbers import clip
from wickline.models.examples import HAS_MOVED, WENT_UP, build_examples, split_by_date
from wickline.models.linear import LinearModel
from wickline.operators.indicators import frame_moves
from wickline.schemas import CANDLE_KEY
from wickline.sources.files import HadoopPath
from wickline.streaming.sinks import TableSink

logger = logging.getLogger(__name__)

_SCORE_DECIMALS = 4

_MOVES = frame_moves()
_MEAN_MOVE = f"(gains + losses) / {len(_MOVES)}"
_CLOSE_POSITION = (
    "try_divide(2 * close_price - high_price - low_price, high_price - low_price)"
)


def _normalize_move(move: str) -> str:
    """Return SQL scaling a price move by the frame's mean move, so all symbols can share a model."""
    return clip(f"coalesce(try_divide({move}, {_MEAN_MOVE}), 0)", -3, 3)


# Every feature is bounded, non-null, and computed only from the candle's own frame.
FEATURES = {
    **{f"move_{lag}_size": _normalize_move(_MOVES[-lag]) for lag in range(1, 3)},
    **{f"move_{lag}_sign": f"sign{_MOVES[-lag]}" for lag in range(1, 6)},
    "drift": clip("coalesce(try_divide(gains - losses, gains + losses), 0)", -1, 1),
    "body": _normalize_move("close_price - open_price"),
    "close_in_candle": clip(f"coalesce({_CLOSE_POSITION}, 0)", -1, 1),
    "close_in_frame": clip("2 * price_position - 1", -1, 1),
}


def build_direction_examples(candles: DataFrame) -> DataFrame:
    """Build examples with this model's features and the rule-based bullish and bearish points."""
    return build_examples(candles, "bullish_points", "bearish_points", **FEATURES)


def train(examples: DataFrame, model_path: str) -> LinearModel:
    """Fit a logistic regression to the examples whose price moved, and save it."""
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-3)
    model = LinearModel.fit(
        estimator, examples.where(HAS_MOVED), list(FEATURES), WENT_UP
    )
    model.save(examples.sparkSession, model_path)
    return model


def with_up_probability(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add the predicted probability ``p_up`` to a DataFrame that has the feature columns."""
    return with_expressions(df, p_up=f"1 / (1 + exp(-{model.margin}))")


def compute_roc_auc(predictions: DataFrame, **scores: str) -> dict[str, float | None]:
    """Compute the ROC AUC of each score against ``went_up``, counting ties as half.

    Scores are rounded first to limit the number of rows that must be ranked.
    """
    stack_args = ", ".join(
        f"'{name}', round(double({score}), {_SCORE_DECIMALS})"
        for name, score in scores.items()
    )
    score_counts = (
        predictions.selectExpr(
            "went_up", f"stack({len(scores)}, {stack_args}) AS (name, score)"
        )
        .groupBy("name", "score")
        .agg(
            *aliased_columns(
                rises="double(count_if(went_up))", falls="double(count_if(NOT went_up))"
            )
        )
    )
    ranked = with_expressions(
        score_counts,
        beaten="sum(falls) OVER (PARTITION BY name ORDER BY score) - falls / 2",
    )
    auc_sql = "try_divide(sum(rises * beaten), sum(rises) * sum(falls))"
    return dict.fromkeys(scores) | dict(
        ranked.groupBy("name").agg(expr(auc_sql)).collect()
    )


def train_and_evaluate(candles: DataFrame, output_dir: str) -> DataFrame:
    """Train on the earlier dates and return predictions for the held-out dates.

    Writes ``model.json`` and ``quality.json`` (model and rule-based AUC) to ``output_dir``.
    """
    split = split_by_date(build_direction_examples(candles))
    model = train(split.train, f"{output_dir}/model.json")
    predictions = with_expressions(
        with_up_probability(split.test.where(HAS_MOVED), model), went_up=WENT_UP
    )
    rule_score = "bullish_points - bearish_points"
    metrics = compute_roc_auc(predictions, model_auc="p_up", rules_auc=rule_score)
    HadoopPath(candles.sparkSession, f"{output_dir}/quality.json").write_line(
        json.dumps(metrics)
    )
    logger.info("direction on held-out dates: %s", metrics)
    return predictions.select(*CANDLE_KEY, "went_up", "p_up")


class DirectionSink(TableSink):
    """Appends a saved model's prediction for each full frame. Requires ``features=FEATURES``."""

    schema = """
        symbol string, window_start timestamp_ntz, seq bigint, close_price double, p_up double"""

    def __init__(self, spark: SparkSession, model_path: str, path: str):
        super().__init__(spark, path)
        self.model = LinearModel.load(spark, model_path)

    def rows(self, signals: DataFrame) -> DataFrame:
        return with_up_probability(signals.where("warm"), self.model)
