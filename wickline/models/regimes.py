"""Market regimes, learned by k-means clustering of indicator features across all symbols."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, expr

from wickline.functions import with_expressions, aliased_columns
from wickline.functions.numbers import clip
from wickline.schemas import CANDLE_KEY
from wickline.session import cached
from wickline.sources.files import HadoopPath

NUM_REGIMES = 4

# Every feature is scaled to [0, 1].
FEATURES = {
    "strength": clip("rsi / 100", 0, 1),
    "range_place": clip("price_position", 0, 1),
    "activity": clip(
        "IF(volume_long > 0, try_divide(volume_short, 2 * volume_long), 0.5D)", 0, 1
    ),
}

_CELLS_PER_AXIS = 40

Centroids = Sequence[Sequence[float]]


def frame_points(indicators: DataFrame) -> DataFrame:
    """Return the candle key and ``FEATURES`` for each full frame."""
    return indicators.select(*CANDLE_KEY, *aliased_columns(**FEATURES))


def fit_centroids(points: DataFrame, num_regimes: int = NUM_REGIMES) -> Centroids:
    """Fit k-means and return the centroids in ascending order of ``strength``.

    Points are binned into a fine grid and the model is fitted on the cell means, weighted by count.
    Every point contributes, but the history is scanned only once and the iterations run on a table
    of bounded size.
    """
    grid = [expr(f"floor({name} * {_CELLS_PER_AXIS})") for name in FEATURES]
    mean = array_to_vector(array(*(avg(name) for name in FEATURES))).alias("features")
    cells = (
        points.groupBy(*grid)
        .agg(mean, *aliased_columns(weight="count(*)"))
        .select("features", "weight")
    )
    with cached(cells):
        if len(first_cells := cells.take(num_regimes + 1)) <= num_regimes:
            return sorted(cell.features.tolist() for cell in first_cells) or [
                [0.5] * len(FEATURES)
            ]
        model = KMeans(
            k=num_regimes, weightCol="weight", seed=0, maxIter=50, tol=2e-3
        ).fit(cells)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def save_centroids(spark: SparkSession, centroids: Centroids, path: str) -> None:
    """Write the centroids as a JSON list, ordered by regime index."""
    named_centroids = [dict(zip(FEATURES, centroid)) for centroid in centroids]
    HadoopPath(spark, path).write_line(json.dumps(named_centroids))


def load_centroids(spark: SparkSession, path: str) -> Centroids:
    """Load the centroids written by ``save_centroids``."""
    centroids_json = HadoopPath(spark, path).read_line()
    if centroids_json is None:
        raise FileNotFoundError(path)
    return [
        [centroid[name] for name in FEATURES] for centroid in json.loads(centroids_json)
    ]


def with_regime(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``regime``, the index of the nearest centroid."""
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    with_distances = with_expressions(points, distances=f"array({distances})")
    nearest_index = "int(array_position(distances, array_min(distances)) - 1)"
    return with_expressions(with_distances, regime=nearest_index).drop("distances")
