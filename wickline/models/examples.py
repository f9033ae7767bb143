"""Training examples from historical candles, and the time-based train/test split for all models."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import lead

from wickline.operators.series import CANDLE_SERIES, apply_sliding_window
from wickline.operators.signals import with_signal
from wickline.schemas import CANDLE_KEY
from wickline.settings import FRAME_SIZE
from wickline.sources.files import materialize

TEST_FRACTION = 0.25

HAS_MOVED = "next_close != close_price"
WENT_UP = "next_close > close_price"

_LEAD_COLUMNS = {
    "next_start": "window_start",
    "next_close": "close_price",
    "next_volume": "volume",
}


@dataclass(frozen=True)
class TrainTestSplit:
    """Test examples from the latest dates, and training examples that end before those dates."""

    train: DataFrame
    test: DataFrame

    def where(self, condition: str) -> TrainTestSplit:
        return TrainTestSplit(self.train.where(condition), self.test.where(condition))


def build_examples(candles: DataFrame, *columns: str, **features: str) -> DataFrame:
    """Pair each clean candle that has a full frame with the next candle's start, close and volume.

    ``columns`` are signal columns to keep and ``features`` are SQL expressions over the frame. The
    result is materialized because training reads it several times.
    """

    def add_features_and_targets(df: DataFrame, window: WindowSpec) -> DataFrame:
        targets = {
            name: lead(column).over(window) for name, column in _LEAD_COLUMNS.items()
        }
        return with_signal(df.withColumns(targets), window, **features)

    df = apply_sliding_window(
        candles, CANDLE_SERIES, add_features_and_targets, before=FRAME_SIZE - 1, after=1
    ).where("warm")
    output_columns = (
        *CANDLE_KEY,
        "close_price",
        "volume",
        *_LEAD_COLUMNS,
        *columns,
        *features,
    )
    return materialize(df.select(*output_columns), "examples")


def split_cutoff_sql(df: DataFrame, test_fraction: float = TEST_FRACTION) -> str:
    """Return a SQL timestamp for the start of the latest ``test_fraction`` of distinct dates."""
    dates_df = df.selectExpr("to_date(window_start)").distinct()
    dates = sorted(day for (day,) in dates_df.collect()) or [date.min]
    return f"TIMESTAMP_NTZ '{dates[-math.ceil(test_fraction * len(dates))]}'"


def split_by_date(
    examples: DataFrame, test_fraction: float = TEST_FRACTION
) -> TrainTestSplit:
    """Hold out the latest dates. Training excludes examples whose next candle falls on them."""
    cutoff = split_cutoff_sql(examples, test_fraction)
    return TrainTestSplit(
        train=examples.where(f"next_start < {cutoff}"),
        test=examples.where(f"window_start >= {cutoff}"),
    )
