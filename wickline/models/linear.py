"""Linear models that are fitted with Spark ML, saved as JSON and applied as SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from wickline.functions import aliased_columns
from wickline.sources.files import HadoopPath

# Clamp the intercept, which is infinite for a classifier trained on a single class.
_MAX_INTERCEPT = 30.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Predictor,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
    ) -> LinearModel:
        """Fit the estimator on all examples. Empty input gives a model whose margin is always 0."""
        if examples.isEmpty():
            return cls(0.0, dict.fromkeys(features, 0.0))
        vectors = array_to_vector(array(*features)).alias("features")
        fitted = estimator.fit(
            examples.select(vectors, *aliased_columns(label=f"double({label})"))
        )
        intercept = min(max(fitted.intercept, -_MAX_INTERCEPT), _MAX_INTERCEPT)
        return cls(
            intercept, dict(zip(features, fitted.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        model_json = HadoopPath(spark, path).read_line()
        if model_json is None:
            raise FileNotFoundError(path)
        return cls(**json.loads(model_json))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one line of JSON."""
        HadoopPath(spark, path).write_line(json.dumps(asdict(self)))

    @property
    def margin(self) -> str:
        """SQL expression for the intercept plus the weighted sum of a row's features."""
        terms = (f"{weight!r}D * `{name}`" for name, weight in self.weights.items())
        return f"({self.intercept!r}D + {' + '.join(terms)})"
