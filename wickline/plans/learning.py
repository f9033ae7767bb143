"""Queries that train models on the candle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.models import anomalies, confidence, direction, regimes, volume
from wickline.plans.inputs import load_candles, load_indicators
from wickline.sources.files import materialize, new_scratch_path


def learned_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for whether the next candle closes higher and score the held-out dates."""
    output_dir = new_scratch_path(spark, "direction")
    return direction.train_and_evaluate(load_candles(spark, data_dir), output_dir)


def learned_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a price rise per rule combination and evaluate on later dates."""
    return confidence.compute_pattern_rates(load_candles(spark, data_dir))


def learned_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of the next candle's volume and forecast the held-out dates."""
    model_path = f"{new_scratch_path(spark, 'volume')}/model.json"
    return volume.train_and_test(load_candles(spark, data_dir), model_path)


def learned_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all indicator frames into four market regimes."""
    features = materialize(
        regimes.frame_points(load_indicators(spark, data_dir)), "frame-points"
    )
    centroids = regimes.fit_centroids(features)
    regimes.save_centroids(
        spark, centroids, f"{new_scratch_path(spark, 'regimes')}/centres.json"
    )
    return regimes.with_regime(features, centroids)


def learned_candle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline candle profile per symbol and score each candle's deviation from it."""
    profiles_path = new_scratch_path(spark, "candle-profiles")
    return anomalies.fit_and_flag_anomalies(
        load_candles(spark, data_dir), profiles_path
    )
