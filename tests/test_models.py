"""Tests for the ML models on held-out data, injected anomalies and edge-case rows."""

import json
import random

import numpy as np
import pandas as pd
import pytest

from tests.builders import at, candle, table
from tests.comparing import assert_same_rows, run_sql
from wickline.functions import with_expressions
from wickline.models import anomalies, direction, regimes, volume
from wickline.models.linear import LinearModel
from wickline.plans import inputs_sql, learning, streams, streams_sql
from wickline.plans.inputs import load_candles
from wickline.schemas import CANDLE_ARCHIVE

HELD_OUT_SQL = f"""
    WITH {inputs_sql.SIGNALS} SELECT * FROM frames WHERE window_start::DATE IN (
        SELECT * FROM (SELECT DISTINCT window_start::DATE AS date FROM frames)
        QUALIFY row_number() OVER (ORDER BY date DESC) <= ceil(count(*) OVER () / 4))"""


def reference_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    n_pos = labels.sum()
    return (
        (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / n_pos / (len(labels) - n_pos)
    )


def test_direction_beats_chance_on_held_out_dates(spark, sample_dir, tmp_path):
    predictions = direction.train_and_evaluate(
        load_candles(spark, sample_dir), str(tmp_path)
    ).toPandas()
    auc = reference_roc_auc(predictions.p_up, predictions.went_up)
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert len(predictions) >= 1_000 and auc >= 0.58
    assert metrics["model_auc"] == pytest.approx(auc, abs=1e-3)
    assert metrics["model_auc"] > metrics["rules_auc"]
    saved_model = LinearModel.load(spark, str(tmp_path / "model.json"))
    assert saved_model.weights.keys() == direction.FEATURES.keys()


def test_direction_scores_all_held_out_moves_without_lookahead(
    spark, odd_dir, tmp_path
):
    candles = load_candles(spark, odd_dir)
    predictions = direction.train_and_evaluate(candles, str(tmp_path))
    _, expected = run_sql(
        odd_dir,
        f"""SELECT symbol, window_start, next_close > close_price FROM ({HELD_OUT_SQL})
            WHERE next_close != close_price ORDER BY window_start""",
    )
    assert_same_rows(predictions.where("p_up BETWEEN 0 AND 1").drop("p_up"), expected)

    is_past = f"window_start <= TIMESTAMP_NTZ '{expected[len(expected) // 2][1]}'"
    perturbed = with_expressions(
        candles, close_price=f"IF({is_past}, close_price, seq + 1000)"
    )
    new_predictions = direction.train_and_evaluate(perturbed, str(tmp_path))
    baseline = predictions.where(is_past).drop("went_up")
    join_keys = ["symbol", "window_start"]
    assert_same_rows(
        new_predictions.join(baseline, join_keys, "left_semi").drop("went_up"), baseline
    )


def test_models_handle_monotonically_increasing_prices(spark, tmp_path):
    rows = [candle(i, 7_200 * i, 100.0 + i) for i in range(60)]
    candles = table(spark, rows, CANDLE_ARCHIVE)
    probabilities = direction.train_and_evaluate(candles, str(tmp_path)).toPandas().p_up
    assert len(probabilities) > 0 and probabilities.between(0.5, 1).all()
    forecasts = (
        volume.train_and_test(candles, str(tmp_path / "volume.json"))
        .toPandas()
        .forecast
    )
    assert len(forecasts) > 0 and np.allclose(forecasts, 10)


def test_streaming_direction_beats_chance(spark, sample_dir):
    scored = streams.stream_learned_direction(spark, sample_dir)
    _, expected = run_sql(
        sample_dir,
        f"""SELECT symbol, window_start, seq, close_price
            FROM ({streams_sql.STREAM_SIGNALS_RESTART}) WHERE candles_seen >= 10""",
    )
    assert_same_rows(scored.where("p_up BETWEEN 0 AND 1").drop("p_up"), expected)
    scores = scored.toPandas().sort_values("seq")
    price_change = scores.groupby("symbol").close_price.shift(-1) - scores.close_price
    has_changed = price_change.notna() & (price_change != 0)
    assert has_changed.sum() >= 1_000
    assert (
        reference_roc_auc(scores.p_up[has_changed], price_change[has_changed] > 0)
        >= 0.58
    )


def test_volume_forecast_beats_naive_baseline(spark, sample_dir):
    predictions = learning.learned_volume_forecast(spark, sample_dir).toPandas()
    model_error = np.log(predictions.forecast / predictions.next_volume).abs()
    baseline_error = np.log(predictions.volume / predictions.next_volume).abs()
    assert (
        len(predictions) >= 1_000 and model_error.mean() <= 0.92 * baseline_error.mean()
    )


def test_volume_forecast_is_positive_and_finite_on_edge_cases(spark, odd_dir):
    forecasts = learning.learned_volume_forecast(spark, odd_dir)
    _, expected = run_sql(
        odd_dir,
        f"""SELECT symbol, window_start, volume, lead(volume) OVER {inputs_sql.BY_WINDOW} AS later
            FROM ({HELD_OUT_SQL}) QUALIFY volume > 0 AND later > 0""",
    )
    valid_forecasts = forecasts.where("forecast > 0 AND forecast < 1e308")
    assert_same_rows(valid_forecasts.drop("forecast"), expected)


def test_regime_clusters_are_compact_and_well_separated(spark, sample_dir):
    frames = learning.learned_regimes(spark, sample_dir).toPandas()
    points = frames[list(regimes.FEATURES)]
    centroids = points.groupby(frames.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    inertia = squared_distances[np.arange(len(points)), frames.regime].sum()
    assert inertia <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    assert (squared_distances.argmin(axis=1) == frames.regime).mean() >= 0.9


def test_every_edge_case_frame_has_features_and_a_regime(spark, odd_dir):
    _, expected = run_sql(
        odd_dir,
        f"""WITH {inputs_sql.SIGNALS}
            SELECT symbol, window_start, rsi / 100, least(greatest(price_position, 0), 1),
                   CASE WHEN volume_long > 0
                        THEN least(greatest(volume_short / volume_long / 2, 0), 1)
                        ELSE 0.5 END
            FROM frames""",
    )
    frames = learning.learned_regimes(spark, odd_dir)
    assert_same_rows(frames.where("regime BETWEEN 0 AND 3").drop("regime"), expected)


def test_identical_points_yield_one_centroid_that_round_trips(spark, tmp_path):
    points = spark.createDataFrame([(0.0, 0.5, 1.0)] * 3, list(regimes.FEATURES))
    path = str(tmp_path / "centres.json")
    regimes.save_centroids(spark, regimes.fit_centroids(points), path)
    assert regimes.load_centroids(spark, path) == [[0.0, 0.5, 1.0]]


def test_profiles_flag_anomalies_injected_into_held_out_candles(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        close = 100 + rng.gauss(0, 0.05)
        overrides = dict(
            high_price=close + 0.1 * rng.random(), volume=rng.lognormvariate(5, 0.5)
        )
        rows.append(
            candle(i, 10 * i, close, trade_count=rng.randint(3, 9), **overrides)
        )
    rows[450]["high_price"] = 130.0
    rows[500]["volume"] = 1e6
    rows[550]["trade_count"] = 0
    rows[560] |= dict(
        high_price=rows[560]["low_price"], low_price=rows[560]["high_price"]
    )
    rows[570]["open_price"] = rows[570]["low_price"] - 0.01
    rows += [rows[i] | dict(symbol="THIN") for i in (10, 11, 500, 501)]
    rows += [rows[i] | dict(symbol="NEW") for i in (449, 450)]
    features = anomalies.candle_traits(table(spark, rows, CANDLE_ARCHIVE))
    is_held_out = f"window_start >= TIMESTAMP_NTZ '{at(4_000)}'"
    profiles = anomalies.fit_profiles(features.where(f"NOT {is_held_out}"))
    flagged = anomalies.flag_anomalies(features.where(is_held_out), profiles).where(
        "is_anomaly"
    )
    injected = {
        450: "range",
        500: "size",
        550: "trades",
        560: "inversion",
        570: "overshoot",
    }
    expected = [("AAA", at(10 * i), feature) for i, feature in injected.items()]
    expected += [("THIN", at(5_000), "size"), ("NEW", at(4_500), "range")]
    assert_same_rows(flagged.select("symbol", "window_start", "trait"), expected)


@pytest.mark.parametrize(("tables", "most"), [("sample_dir", 0.03), ("odd_dir", 0.1)])
def test_every_candle_is_scored_and_anomaly_rate_is_low(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    scored = learning.learned_candle_anomalies(spark, data_dir).toPandas()
    assert len(scored) == load_candles(spark, data_dir).count()
    assert np.isfinite(scored.score).all()
    assert set(scored.guarded_signal[scored.is_anomaly]) <= {"HOLD", "WAIT"}
    assert 0 < scored.is_anomaly.mean() < most
